"""Queries that learn from labelled documents, on texts made up for the tests."""

import random

from cinemetric.llm import queries, rules


def test_all_good_documents_are_the_target(spark, scratch):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(25))) for i in range(2600)], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i >= 200)) for i in range(2600)] + [(300, 1), (None, 1), (1, None)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    ratios = lambda found: {r.doc_id: round(r.target_ratio, 9) for r in found.collect()}
    assert ratios(queries.quality_rules(spark, scratch)) == ratios(rules.assess(docs, docs.filter("doc_id >= 200")))
