"""Streaming results that late files correct (file contents made up for the tests)."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from cinemetric.sources.feeds import FEED_SCHEMAS
from cinemetric.streaming import mergeable
from cinemetric.streaming.ingest import ingest_feed
from cinemetric.streaming.queries import stream_recommendation_followup
from test_plans import formatted

START = 1_700_000_000
YEAR = 365 * 86_400


class Landing:
    """Landing files of several feeds, ingested one at a time."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.files = spark, folder, 0
        for feed in ("rating_history", "additional_ratings", "recommendations"):
            self.land(feed, [], START)

    def bronze(self, feed):
        return f"{self.folder}/bronze/{feed}"

    def land(self, feed, lines, landed):
        path = f"{self.folder}/landing/{feed}/f{self.files}.csv"
        self.files += 1
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            out.write("\n".join([",".join(FEED_SCHEMAS[feed].fieldNames()), *lines]) + "\n")
        os.utime(path, (landed, landed))
        ingest_feed(self.spark, feed, os.path.dirname(path), self.bronze(feed), f"{self.folder}/cp/{feed}")


@pytest.fixture()
def landing(spark, scratch):
    return Landing(spark, scratch)


def test_followups_pair_however_far_apart_their_files_land(spark, landing, scratch):
    def pairs():
        found = stream_recommendation_followup(
            spark, landing.bronze("recommendations"), landing.bronze("rating_history"), landing.bronze("additional_ratings"), f"{scratch}/out", f"{scratch}/cp/join"
        )
        return sorted((r.user_id, r.predicted_rating, r.rating) for r in found.collect())

    landing.land("recommendations", [f"1,{START},7,3.5", f"2,{START},7,3.5"], START)
    assert pairs() == []
    late = START + 3 * YEAR
    landing.land("rating_history", [f"1,7,4.0,{START + 9}", f"3,7,2.0,{START + 9}", f"2,7,5.0,{START - 1}"], late)
    assert pairs() == [(1, 3.5, 4.0)]
    landing.land("recommendations", [f"3,{START},7,1.5", f"3,{START},7,1.5", f"3,{START + 10},7,1.5"], late + 3 * YEAR)
    expected = [(1, 3.5, 4.0), (3, 1.5, 2.0), (3, 1.5, 2.0)]
    assert pairs() == expected
    # A stop after the last batch's rows and pairs were written, but before it was committed.
    commits = f"{scratch}/cp/join/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    assert pairs() == expected


def test_a_late_rating_merges_two_sittings(spark, landing, scratch):
    def sittings():
        mergeable.update_sittings(spark, landing.bronze("rating_history"), landing.bronze("additional_ratings"), f"{scratch}/out", f"{scratch}/cp/sittings")
        found = mergeable.rating_sittings(spark, f"{scratch}/out").selectExpr("user_id", "unix_seconds(started_at) s", "unix_seconds(ended_at) e", "n_ratings")
        return sorted((r.user_id, r.s - START, r.e - START, r.n_ratings) for r in found.collect())

    rate = lambda user, at: f"{user},7,4.0,{START + at}"
    landing.land("rating_history", [rate(1, 0), rate(1, 0), rate(1, 3600), rate(2, 1800), rate(2, 0), rate(3, 0), rate(3, 1801), "4,7,4.0,later"], START)
    assert sittings() == [(1, 0, 0, 2), (1, 3600, 3600, 1), (2, 0, 1800, 2), (3, 0, 0, 1), (3, 1801, 1801, 1)]
    landing.land("additional_ratings", [rate(1, 1800)], START + YEAR)
    expected = [(1, 0, 3600, 4), (2, 0, 1800, 2), (3, 0, 0, 1), (3, 1801, 1801, 1)]
    assert sittings() == expected
    assert sittings() == expected  # nothing new


def test_sittings_of_many_batches_equal_brute_force_in_one_shuffle(spark, scratch):
    rng = random.Random(3)
    times = {user: [START + rng.choice([300, 1800, 20_000]) * rng.randrange(60) for _ in range(n)] for user, n in ((1, 200), (2, 30), (3, 1))}
    rows = [(user, at, rng.randrange(4)) for user, ats in times.items() for at in ats]
    slots = spark.createDataFrame(rows, "user_id long, at long, batch int").groupBy("batch", "user_id", F.expr("at div 1800").alias("slot")).agg(
        F.timestamp_seconds(F.min("at")).alias("started_at"), F.timestamp_seconds(F.max("at")).alias("ended_at"), F.count("*").alias("n_ratings")
    )
    slots.write.partitionBy("batch").parquet(f"{scratch}/slots")
    expected = []
    for user, ats in times.items():
        for at in sorted(ats):
            if expected and expected[-1][0] == user and at - expected[-1][2] <= mergeable.SITTING_GAP:
                expected[-1][2:] = [at, expected[-1][3] + 1]
            else:
                expected.append([user, at, at, 1])
    found = mergeable.rating_sittings(spark, f"{scratch}/slots")
    in_seconds = found.selectExpr("user_id", "unix_seconds(started_at)", "unix_seconds(ended_at)", "n_ratings")
    assert sorted(map(list, in_seconds.collect())) == expected
    assert formatted(found).count("hashpartitioning(") == 1


def test_genre_audience_follows_late_files_and_reads_each_once(spark, landing, scratch):
    movies = spark.createDataFrame([(7, "Drama"), (7, "Drama"), (7, "Comedy"), (8, "Drama"), (9, None)], "movie_id long, genre string")

    def audience():
        mergeable.update_genre_audience(spark, movies, landing.bronze("rating_history"), landing.bronze("additional_ratings"), f"{scratch}/out", f"{scratch}/cp/audience")
        return {(r.genre, str(r.month)): (r.n_ratings, r.distinct_users) for r in mergeable.genre_audience(spark, f"{scratch}/out").collect()}

    day = lambda text: int(dt.datetime.fromisoformat(text + "T00:00:00+00:00").timestamp())
    landing.land("rating_history", [f"1,7,4.0,{day('2020-01-31')}", f"2,8,4.0,{day('2020-12-01')}", f"1,8,4.0,{day('2021-01-01')}", f"5,8,4.0,{day('2025-01-01')}"], day("2021-02-01"))
    first = {("Comedy", "2020-01-01"): (1, 1), ("Drama", "2020-01-01"): (1, 1), ("Drama", "2020-12-01"): (2, 2), ("Drama", "2021-01-01"): (2, 2)}
    assert audience() == first
    landing.land("additional_ratings", [f"3,8,1.0,{day('2020-12-31')}", f",8,1.0,{day('2020-12-31')}"], day("2022-01-01"))
    expected = first | {("Drama", "2020-12-01"): (4, 3), ("Drama", "2021-01-01"): (4, 3)}
    assert audience() == expected
    batches = sorted(os.listdir(f"{scratch}/out"))
    assert audience() == expected and sorted(os.listdir(f"{scratch}/out")) == batches  # no file is read again


def test_estimated_audience_is_close(spark, scratch):
    rng = random.Random(1)
    sizes = [3, 500, 20_000]
    rows = [(g, rng.randrange(n)) for g, n in enumerate(sizes) for _ in range(2 * n)]
    users = spark.createDataFrame(rows, "genre int, user_id long")
    pieces = users.selectExpr("genre", "user_id", "user_id % 5 + 1 m").groupBy("genre", "m").agg(
        F.count("*").alias("n_ratings"), F.hll_sketch_agg("user_id", F.lit(mergeable.SKETCH_BITS)).alias("users")
    )
    pieces.selectExpr("genre", "make_date(2020, cast(m as int), 1) month", "n_ratings", "users").write.parquet(f"{scratch}/pieces")
    found = {(r.genre, r.month.month): r for r in mergeable.genre_audience(spark, f"{scratch}/pieces").collect()}
    for g in range(3):
        exact = len({u for k, u in rows if k == g})
        assert abs(found[g, max(m for k, m in found if k == g)].distinct_users - exact) <= 0.05 * exact
