"""Report datasets over small marts built in the test (made-up values)."""

from pyspark.sql import functions as F

from cinemetric import __main__ as cli
from cinemetric.plans import reports


def _system(spark):
    rows = [(i, 5, f"T{i}" if i % 4 else None, 2000, float(i % 7) / 4, "good") for i in range(60)]
    schema = "movie_id bigint, record_count bigint, title string, year_movie int, mae double, prediction_quality string"
    return (
        spark.createDataFrame(rows, schema)
        .withColumn("avg_system_pred", F.lit(3.0))
        .withColumn("avg_actual_rating", F.lit(3.5))
        .withColumn("mean_bias", F.lit(-0.5))
    )


def test_pages_follow_error_then_id_order(spark):
    system = _system(spark)
    everything = sorted((r["mae"], r["movie_id"]) for r in system.collect())
    expected_titles = {r["movie_id"]: r["title"] for r in system.collect()}
    pages = [reports.movie_error_table(system, page).collect() for page in range(4)]
    assert [len(p) for p in pages] == [25, 25, 10, 0]
    got = [(r["mae"], r["title"]) for p in pages for r in p]
    assert got == [(mae, expected_titles[movie]) for mae, movie in everything]


def test_best_and_worst_ranks(spark):
    system = _system(spark)
    out = reports.best_worst_movies(system, 3).collect()
    best = [(r["rank"], r["movie_id"]) for r in out if r["group"] == "best"]
    worst = [(r["rank"], r["movie_id"]) for r in out if r["group"] == "worst"]
    assert best == [(1, 0), (2, 7), (3, 14)]
    assert worst == [(1, 6), (2, 13), (3, 20)]


def test_shares_are_null_when_a_strategy_has_no_counts(spark):
    summary = spark.createDataFrame(
        [("popularity", 3, 1, 0), ("trending", 0, 0, 0)],
        "source_label string, seen_count bigint, not_seen_count bigint, no_response_count bigint",
    )
    shares = {(r["source_label"], r["response_type"]): r["pct"] for r in
              reports.engagement_share(reports.engagement_breakdown(summary)).collect()}
    assert shares[("popularity", "Seen")] == 75.0 and shares[("popularity", "No Response")] == 0.0
    assert shares[("trending", "Seen")] is None


def test_command_line_lists_every_job():
    names = cli.available()
    assert {"genre_ratings", "quality_report", "item_similarity", "clean_movies"} <= set(names)
    assert cli.main(["--list"]) == 0
