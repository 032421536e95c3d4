"""Every exact job against its reference SQL on tables built here with heavy skew.

One movie, one user and one repeated line each hold about a third of the
ratings; odd values (NULL ids, NaN, text in number fields, far-off times) are
mixed in.  All rows are made up for the test.
"""

import datetime as dt
import random

import pytest

from feeds import bronze
from oracle import differences, duck_connection
from test_reference_sql import CASES

FEEDS = ["movies", "rating_history", "additional_ratings", "beliefs", "elicitation_set", "recommendations"]


def _load(month):
    return dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=31 * month)


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    rng = random.Random(11)
    folder = str(tmp_path_factory.mktemp("skewed"))
    genres = ["Drama", "Comedy", "Drama|IMAX", "(no genres listed)", None, "drama| Comedy||Action", "IMAX"]
    movies = [(m, f"Film {m} ({1990 + m % 30})", rng.choice(genres)) for m in range(1, 40)]
    movies += [(5, "Film 5 (1995) (2001)", "Action|Action"), (None, "No id", "Drama"), ("RESCUED", "x,y")]
    texts = ["4.0", "3.5", "5", " 2.5", "NaN", "NA", "4,5", "-1", "10", None]
    times = ["1700000000", "1700086400", " 1700172800 ", "later", None, "1441494078000"]
    ratings = []
    for i in range(1500):
        kind = i % 3
        if kind == 0:  # the hot movie
            row = (rng.randint(1, 60), 1, rng.choice(texts), rng.choice(times))
        elif kind == 1:  # the hot user
            row = (7, rng.randint(1, 45), rng.choice(texts), rng.choice(times))
        else:  # one line delivered over and over
            row = (3, 2, "4.5", "1700000000")
        ratings.append(row)
    ratings += [(None, 3, "3.0", "1700000000"), (4, None, "3.0", "1700000000"), ("RESCUED", "u9,1,4.0,1")]
    beliefs = []
    for i in range(900):
        user = 7 if i % 3 == 0 else rng.randint(1, 30)
        movie = 1 if i % 3 == 1 else rng.randint(1, 20)
        seen = rng.choice([1, 0, -1, 7, None])
        beliefs.append((user, movie, seen, rng.choice([None, "2023-05-01", "2023-05", "soon", "01/02/2023"]),
                        rng.choice([None, 2.0, 3.5, 4.0, float("nan")]), rng.choice([None, 3.0, 4.5]),
                        rng.choice([None, 1, 3, 5]), rng.choice([1700000000, 1700000000, 1700003600, None]),
                        rng.randint(0, 2), rng.choice([1, 2, 3, 4, 5, 9, None]), rng.choice([None, 2.5, 3.75])))
    elicitation = [(m, mo, rng.choice([1, 2, 3, 4, 5, 6, None]), 1690000000) for m in range(1, 20) for mo in range(3)]
    elicitation += [(1, 0, 2, 1690000000), (1, 0, 2, 1690000000), (None, 1, 1, None)]
    recs = [(7 if i % 2 else rng.randint(1, 30), 1699900000 + 3600 * (i % 50), rng.choice([1, 2, 3, rng.randint(1, 40)]),
             rng.choice([None, 3.0, 4.25, 5.5])) for i in range(600)]
    recs += [(None, 1700000000, 1, 3.0), ("RESCUED", "bad,1,1,1")]
    rows = {"movies": movies, "rating_history": ratings[:1200], "additional_ratings": ratings[1200:],
            "beliefs": beliefs, "elicitation_set": elicitation, "recommendations": recs}
    for feed in FEEDS:
        parts = [bronze(spark, feed, rows[feed][k::3], file_name=f"{feed}_{k}.csv", load_ts=_load(k)) for k in range(3)]
        df = parts[0].unionByName(parts[1]).unionByName(parts[2])
        df.write.parquet(f"{folder}/{feed}.parquet")
    return folder, duck_connection(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_skewed_tables_match_reference_sql(spark, skewed, job, sql):
    folder, con = skewed
    assert differences(job(spark, folder), con, sql) == []
