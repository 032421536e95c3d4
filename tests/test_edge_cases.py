"""Edge cases of cleaning, the latest-answer pick, tiers and checks (made-up rows)."""

import math
import random

from pyspark.sql import functions as F

from cinemetric.operators import quality
from cinemetric.plans import gold, silver
from feeds import bronze

BELIEF = (1, 1, 1, None, 4.0, 4.0, 3, 1700000000, 0, 1, 4.0)


def test_month_column_spelled_movie_idx(spark):
    raw = bronze(spark, "beliefs", [BELIEF]).withColumnRenamed("month_idx", "movie_idx")
    expected = silver.clean_beliefs(bronze(spark, "beliefs", [BELIEF])).collect()
    assert silver.clean_beliefs(raw).collect() == expected


def test_tie_on_time_picks_the_same_row_in_any_order(spark):
    a = (1, 1, 1, None, 4.0, 3.0, 3, 1700000000, 0, 1, 4.0)
    b = (1, 1, 0, None, None, 2.5, 5, 1700000000, 0, 1, 4.0)
    picks = set()
    for order in ([a, b], [b, a]):
        rows = bronze(spark, "beliefs", order).repartition(2)
        picks.add(tuple(silver.latest_beliefs(silver.clean_beliefs(rows)).collect()[0]))
    assert len(picks) == 1
    assert next(iter(picks))[2] == "seen"  # 'seen' > 'not_seen' decides the tie


def test_null_time_ranks_below_any_time(spark):
    timed = (1, 1, 0, None, None, 2.5, 5, 1600000000, 0, 1, 4.0)
    untimed = (1, 1, 1, None, 4.0, 3.0, 3, None, 0, 1, 4.0)
    beliefs = silver.clean_beliefs(bronze(spark, "beliefs", [untimed, timed]))
    latest = silver.latest_beliefs(beliefs).collect()
    assert len(latest) == 1 and latest[0]["is_seen_label"] == "not_seen"
    report = {(r["table_name"], r["column_name"], r["rule"]): r["failures"] for r in quality.quality_report(
        {"clean_beliefs": beliefs}, [quality.Rule("clean_beliefs", "recorded_at", "not_null")]).collect()}
    assert report == {("clean_beliefs", "recorded_at", "not_null"): 1}


def test_null_and_repeated_genres(spark):
    movies = silver.clean_movies(bronze(spark, "movies", [(1, "A (2000)", None), (2, "B (2001)", "Drama|Drama|imax|")]))
    got = sorted((r["movie_id"], r["is_imax"], r["genre"]) for r in movies.collect())
    assert got == [(1, None, None), (2, False, ""), (2, False, "Drama"), (2, False, "Drama"), (2, False, "imax")]


def test_title_year_rules(spark):
    movies = silver.clean_movies(
        bronze(spark, "movies", [(1, "Replay (1984) (2003)", "Drama"), (2, "Range (1990-1995)", "Drama"), (3, "Plain", "Drama")])
    )
    got = sorted((r["movie_id"], r["title"], r["year_movie"]) for r in movies.collect())
    assert got == [(1, "Replay (1984)", 1984), (2, "Range (1990-1995)", None), (3, "Plain", None)]


def test_rating_parsing(spark):
    raw = bronze(
        spark,
        "rating_history",
        [
            (1, 1, "-1", "1700000000"),
            (1, 2, " 3.5", "later"),
            (1, 3, "4,5", "1700000000"),
            (1, 4, "NaN", " 1700000000 "),
            (1, 5, "NA", "1700000000"),
            (1, 6, None, "1700000000"),
            (1, 7, "3.5d", "1700000000"),
            (1, 8, "1e0", "1441494078000"),
        ],
    )
    empty = bronze(spark, "additional_ratings", [])
    # Millisecond values read as seconds land in year 47649, beyond Python's
    # datetime, so times are checked as epoch seconds and day numbers.
    out = silver.clean_ratings(raw, empty).select(
        "movie_id", "rating", F.unix_seconds("rated_at").alias("secs"), F.unix_date("rated_date").alias("day")
    )
    got = {r["movie_id"]: r for r in out.collect()}
    assert sorted(got) == [1, 2, 4, 8]
    assert got[1]["rating"] == -1.0 and got[1]["secs"] == 1700000000
    assert got[2]["rating"] == 3.5 and got[2]["secs"] is None and got[2]["day"] is None
    assert math.isnan(got[4]["rating"]) and got[4]["day"] == 1700000000 // 86400
    assert got[8]["rating"] == 1.0 and got[8]["secs"] == 1441494078000


def test_watch_date_forms(spark):
    rows = [(1, i, 1, text, 4.0, None, None, 1700000000, 0, 1, 4.0) for i, text in enumerate(
        ["2022-09-14", "2022-09", "2022", " 2022-09-14 ", "14/09/2022", "soon", "2022-02-30", "2022-9-1"])]
    got = {r["movie_id"]: r["watch_date"] for r in silver.clean_beliefs(bronze(spark, "beliefs", rows)).collect()}
    iso = {k: (v.isoformat() if v else None) for k, v in got.items()}
    assert iso == {0: "2022-09-14", 1: "2022-09-01", 2: "2022-01-01", 3: "2022-09-14", 4: None, 5: None, 6: None, 7: None}


def test_epochs_stay_an_hour_apart_in_any_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(1, 1, "4.0", "1699162200"), (1, 2, "4.0", "1699165800")]
        out = silver.clean_ratings(bronze(spark, "rating_history", rows), bronze(spark, "additional_ratings", []))
        secs = sorted(r[0] for r in out.select(F.unix_seconds("rated_at")).collect())
        dates = {r[0].isoformat() for r in out.select("rated_date").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert secs[1] - secs[0] == 3600
    assert dates == {"2023-11-05"}


def test_quality_tiers_use_unrounded_error(spark):
    def rows(movie, errors):
        return [(u, movie, 1, None, 3.0, None, None, 1700000000, 0, 1, 3.0 + e) for u, e in enumerate(errors)]

    beliefs = silver.clean_beliefs(
        bronze(spark, "beliefs", rows(1, [0.50004] * 5) + rows(2, [1.0] * 5) + rows(3, [1.125] * 5))
    )
    movies = silver.clean_movies(bronze(spark, "movies", []))
    got = {r["movie_id"]: (r["mae"], r["prediction_quality"]) for r in gold.system_vs_actual(beliefs, movies).collect()}
    assert got == {1: (0.5, "fair"), 2: (1.0, "fair"), 3: (1.125, "poor")}


def test_predictions_only_on_unseen_rows(spark):
    beliefs = silver.clean_beliefs(
        bronze(spark, "beliefs", [(1, 1, 0, None, None, 3.0, 2, 1700000000, 0, 1, 4.0), (2, 1, 1, None, 4.0, None, None, 1700000000, 0, 1, 4.0)])
    )
    elicitation = silver.clean_elicitation_set(bronze(spark, "elicitation_set", [(1, 0, 1, 1690000000)]))
    assert gold.user_belief_accuracy(beliefs).count() == 0
    summary = gold.elicitation_source_summary(elicitation, beliefs).collect()
    assert summary[0]["avg_user_prediction_mae"] is None


def test_checks_report_planted_faults(spark):
    marts = spark.createDataFrame([(1, "good"), (1, "great"), (2, None)], "movie_id bigint, prediction_quality string")
    assert [tuple(r) for r in quality.check_unique(marts, "movie_id").collect()] == [(1, 2)]
    assert [tuple(r) for r in quality.check_accepted_values(marts, "prediction_quality", ["good", "fair", "poor"]).collect()] == [("great", 1)]
    assert quality.check_not_null(marts, "prediction_quality").count() == 1


def test_empty_feeds_give_empty_results_with_schema(spark):
    raw = {feed: bronze(spark, feed, []) for feed in
           ["movies", "rating_history", "additional_ratings", "beliefs", "elicitation_set", "recommendations"]}
    from cinemetric.plans import layers
    tables = layers.unstored_tables(raw.__getitem__)
    assert all(df.count() == 0 for df in tables.values())
    assert tables["genre_ratings"].columns == gold.GENRE_COLUMNS


def test_results_ignore_partitioning(spark):
    rng = random.Random(7)
    rows = [(rng.randint(1, 20), rng.randint(1, 5), rng.choice([1, 0, -1]), None, rng.choice([None, 1.0, 3.5]),
             rng.choice([None, 2.0]), rng.randint(1, 5), rng.choice([None, 1700000000, 1700000001]), 0, 1, 3.0)
            for _ in range(300)]
    base = bronze(spark, "beliefs", rows)
    one = silver.latest_beliefs(silver.clean_beliefs(base.coalesce(1))).collect()
    many = silver.latest_beliefs(silver.clean_beliefs(base.repartition(7))).collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)
