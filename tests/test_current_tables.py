"""Quality reports on stored tables, and small cases of the comparisons (rows made up for the tests)."""

import datetime as dt
import os

import pytest

from cinemetric import jobs
from cinemetric.plans import comparisons
from cinemetric.sources.feeds import FEEDS
from feeds import bronze

ANSWERS = "user_id long, source_group int, is_seen_label string, system_predict_rating double, user_elicit_rating double"


def test_report_rebuilds_only_after_a_change(spark, scratch):
    folder = f"{scratch}/bronze"
    for feed in FEEDS:
        bronze(spark, feed, []).write.parquet(f"{folder}/{feed}.parquet")
    bronze(spark, "movies", [(1, "A (1999)", "Drama")]).write.mode("append").parquet(f"{folder}/movies.parquet")
    versions = lambda: len(os.listdir(f"{jobs.Inputs(spark, folder).root().removeprefix('file:')}/gold/genre_ratings"))
    failures = lambda: {(r.table_name, r.column_name): r.failures for r in jobs.quality_report(spark, folder).where("rule = 'not_null'").collect()}
    assert failures()["clean_movies", "movie_id"] == 0 and versions() == 1
    assert failures()["clean_movies", "movie_id"] == 0 and versions() == 1
    bronze(spark, "movies", [(None, "B (1999)", "Drama")]).write.mode("append").parquet(f"{folder}/movies.parquet")
    assert failures()["clean_movies", "movie_id"] == 1 and versions() == 2


def test_differences_between_strategies(spark):
    seen = lambda user, group, error: (user, group, "seen", 3.0 + error, 3.0)
    rows = [seen(1, 1, 1.0), seen(1, 1, 0.0), seen(2, 1, -1.0), seen(1, 2, 2.0), seen(3, 2, 1.0), seen(4, 9, 0.5), (1, 1, "not_seen", 9.0, 0.0), seen(None, 1, 2.0), seen(1, None, 2.0), (5, 1, "seen", None, 1.0)]
    found = {(r.source_a, r.source_b): tuple(r)[2:] for r in comparisons.strategy_error_differences(spark.createDataFrame(rows, ANSWERS)).collect()}
    # Means are 2/3, 3/2 and 1/2.  User 1 adds -1/9 to the first and 1/4 to the second.
    spread = ((-1 / 9 - 1 / 4) ** 2 + (1 / 9) ** 2 + (1 / 4) ** 2) ** 0.5
    assert found[1, 2] == pytest.approx((3, 2, 2 / 3 - 3 / 2, spread, 5 / 6 > 1.96 * spread))
    assert found[2, 9] == pytest.approx((2, 1, 1.0, (2 / 16) ** 0.5, True)) and len(found) == 3


def test_concentration_counts_movies_never_shown(spark):
    at = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    movies = spark.createDataFrame([(i % 4,) for i in range(8)] + [(None,)], "movie_id long")
    recs = lambda ids: spark.createDataFrame([(i, at) for i in ids] + [(77, at), (1, None)], "movie_id long, recommended_at timestamp")
    gini = lambda ids: tuple(comparisons.recommendation_concentration(recs(ids), movies).first())[1:]
    assert gini([0, 1, 2, 3]) == (4, 4, 1.0, 0.0)
    assert gini([2, 2, 2]) == (3, 1, 0.25, 0.75)
    assert gini([0, 1, 1, 1]) == (4, 2, 0.5, pytest.approx((2 * (1 + 1 + 3 + 3 + 2)) / (2 * 4 * 4)))
