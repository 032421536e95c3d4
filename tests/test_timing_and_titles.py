"""Rating history around recommendations, and films listed twice."""

import datetime as dt
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from cinemetric import jobs
from cinemetric.plans import timing, titles
from oracle import differences, duck_connection
from test_plans import formatted

RECS = "user_id long, movie_id long, recommended_at timestamp, predicted_rating double"
RATINGS = "user_id long, movie_id long, rating double, rated_at timestamp"


def at(day: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_match_reference_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    con = duck_connection(folder)
    assert differences(jobs.movie_score_when_recommended(spark, folder), con, timing.MOVIE_SCORE_WHEN_RECOMMENDED_SQL) == []
    rounded = "round(share_rated, 9) AS share_rated"
    curve = jobs.time_to_rating_curve(spark, folder).selectExpr("day", "at_risk", "n_rated", rounded)
    assert differences(curve, con, f"SELECT day, at_risk, n_rated, {rounded} FROM ({timing.TIME_TO_RATING_CURVE_SQL})") == []


def test_only_earlier_ratings_count(spark):
    ratings = spark.createDataFrame(
        [(1, 7, 4.0, at(0.5)), (1, 7, 2.0, at(0.5)), (None, 7, 3.0, at(1.5)), (2, 7, float("nan"), at(0)), (2, 7, 5.0, None), (2, None, 5.0, at(0)), (3, 8, 1.0, at(9))],
        RATINGS,
    )
    recs = spark.createDataFrame([(9, 7, at(d), None) for d in (0.5, 1.2, 1.5, 1.6, 1.6, 400)] + [(None, 8, at(1), 3.5), (9, None, at(1), 1.0), (9, 7, None, 1.0)], RECS)
    found = sorted((r.movie_id, r.n_ratings, r.mean_rating or 0) for r in timing.movie_score_when_recommended(recs, ratings).collect())
    assert found == [(7, 0, 0), (7, 2, 3.0), (7, 2, 3.0), (7, 3, 3.0), (7, 3, 3.0), (7, 3, 3.0), (8, 0, 0)]


def test_only_days_with_recommendations_are_joined_and_times_shuffled_once(spark):
    moment = at(3.5) + dt.timedelta(microseconds=7)
    ratings = spark.createDataFrame([(u, 7, float(u), at(d)) for u, d in ((1, 0), (2, 1), (3, 2), (4, 3.4), (5, 3.6), (5, 8))] + [(1, 8, 1.0, at(0))], RATINGS)
    recs = spark.createDataFrame([(None, 7, moment, 2.5), (None, 7, moment, 2.5), (9, 7, at(-1), None)], RECS)
    scored = timing.movie_score_when_recommended(recs, ratings)
    found = sorted((r.us, r.user_id, r.predicted_rating, r.n_ratings, r.mean_rating) for r in scored.withColumn("us", F.unix_micros("recommended_at")).collect())
    us = lambda time: int((time - at(0)) / dt.timedelta(microseconds=1)) + int(at(0).timestamp()) * 1_000_000
    assert found == [(us(at(-1)), 9, None, 0, None), *[(us(moment), None, 2.5, 4, 2.5)] * 2]
    plan = formatted(scored)
    assert any("Condition" in line and "_asked" in line for line in plan.splitlines())
    assert "_w0" not in plan  # the name Spark gives to a converted time it adds for a window


def test_open_recommendations_are_no_failures(spark):
    # Four recommendations ten days before the end: one rated at once, one after three days, two not yet; one more is a day old.
    recs = spark.createDataFrame([(u, 1, at(0), None) for u in (1, 2, 3, 4, 4)] + [(5, 1, at(9), None), (6, 1, at(11), None)], RECS)
    ratings = spark.createDataFrame([(1, 1, 4.0, at(0)), (2, 1, 4.0, at(3.5)), (2, 1, 4.0, at(5)), (3, 1, 4.0, at(-1)), (4, 1, 4.0, at(12))], RATINGS)
    landed = spark.createDataFrame([(at(10),), (at(2),)], "load_ts timestamp")
    found = [tuple(r) for r in timing.time_to_rating_curve(recs, ratings, landed).orderBy("day").collect()]
    assert [f[:3] for f in found] == [(0, 5, 1), (3, 3, 1)]
    assert [f[3] for f in found] == pytest.approx([0.2, 1 - 0.8 * 2 / 3])
    assert timing.time_to_rating_curve(recs, ratings, landed.limit(0)).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def close_pairs(rows) -> dict[tuple[int, int], int]:
    bare = lambda t: "".join(c for c in t.lower() if unicodedata.category(c)[0] in "LMN")
    known = sorted({(i, y, bare(t)) for i, t, y in rows if None not in (i, t, y)})
    found = {}
    for i, year, a in known:
        for j, other_year, b in known:
            if i < j and year == other_year and a and b and abs(len(a) - len(b)) * 5 <= max(len(a), len(b)):
                distance = edits(a, b)
                if 5 * distance <= max(len(a), len(b)):
                    found[i, j] = min(distance, found.get((i, j), distance))
    return found


def test_close_titles_equal_brute_force(spark):
    rng = random.Random(2)
    rows = [(1, "Amélie!", 2001), (2, "Amelie", 2001), (3, "AMÉLIE", 2001), (4, "Amélie", 2002), (5, "...", 2001), (6, "?", 2001), (7, None, 2001), (8, "It", None), (9, "It", 1990), (10, "I T", 1990), (11, "Up", 1990), (None, "Up", 1990)]
    for i in range(100, 400):
        letters = rng.choice(["ab", "abcdef"])
        title = list("".join(rng.choices(letters, k=rng.choice([4, 5, 9, 10, 14, 20, 33]))))
        for movie_id in (i, i + 1000):
            rows.append((movie_id, "".join(title), 1999))
            for _ in range(rng.randint(0, 5)):
                place = rng.randrange(len(title))
                title[place : place + rng.randint(0, 1)] = rng.choices(letters, k=rng.randint(0, 1))
                title = title or ["a"]
    rows += [(100, "Another title", 1999), (2000, "Another title 2", 1999)]
    movies = spark.createDataFrame([(*r, "x") for r in rows], "movie_id long, title string, year_movie int, genre string")
    found = {(r.movie_id, r.other_movie_id): r.distance for r in titles.duplicate_catalogue_titles(movies).collect()}
    assert found == close_pairs(rows)


def test_close_titles_of_the_catalogue(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in jobs.clean_movies(spark, folder).select("movie_id", "title", "year_movie").distinct().collect()]
    found = {(r.movie_id, r.other_movie_id): r.distance for r in jobs.duplicate_catalogue_titles(spark, folder).collect()}
    assert found == close_pairs(rows)


def test_pieces_of_titles_are_not_broadcast(spark):
    plan = formatted(titles.close_titles(spark.createDataFrame([(1999, "amelie")], "year_movie int, text string")))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
