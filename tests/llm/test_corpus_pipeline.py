"""Stages of corpus preparation that depend on each other, on texts made up for the tests."""

import corpus_pipeline


def text_of(name: str, words: int = 80) -> str:
    return " ".join(f"{name}{i}" for i in range(words))


def test_a_shared_line_stays_in_one_document(spark):
    line = "A line that several documents share"
    texts = {1: text_of("a"), 2: text_of("b"), 4: text_of("c"), 5: text_of("c")}
    docs = spark.createDataFrame([(i, f"{t}\n{line}") for i, t in texts.items()], "doc_id long, text string")
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_copies):
        docs = stage(spark, docs, "")
    found = {r.doc_id: r.text for r in docs.collect()}
    assert found.keys() == {1, 2, 5} and [i for i, t in found.items() if line in t] == [5]


def test_a_document_delivered_twice_keeps_its_text(spark, scratch):
    rows = [(1, text_of("a")), (2, text_of("b")), (2, text_of("b")), (None, "no id"), (None, "no id"), (3, None), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = [(r.doc_id, r.length) for r in corpus_pipeline.run(spark, scratch).collect()]
    assert sorted(i or 0 for i, _ in found) == [0, 0, 1, 2, 3]
    assert all(n > 80 for i, n in found if i in (1, 2))


def test_only_characters_split_by_a_cut_go(spark):
    passage = text_of("p")  # the characters around it share a byte, which is cut with it
    texts = {1: f"one é{passage}é 1", 2: f"two ©{passage}è 2", 3: "unreadable \ufffd from the start", 4: f"\ufffd {passage}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found == {1: "one  1", 2: "two  2", 3: texts[3], 4: "\ufffd "}
