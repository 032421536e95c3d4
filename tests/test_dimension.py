"""Movie dimension upserts (made-up catalogue rows)."""

import datetime as dt

from cinemetric.plans import dimension
from feeds import bronze

T0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def _file(spark, name, days, rows):
    return bronze(spark, "movies", rows, file_name=name, load_ts=T0 + dt.timedelta(days=days))


def test_file_by_file_equals_all_at_once(spark):
    files = [
        _file(spark, "m_full.csv", 0, [(1, "A (2000)", "Drama"), (2, "B (2001)", "Comedy"), (3, "C", None)]),
        _file(spark, "m_02.csv", 31, [(2, "B, edited (2001)", "Comedy|Drama"), (2, "B, other (2001)", None), (None, "x", "y")]),
        _file(spark, "m_03a.csv", 59, [(1, "A (2000)", "Drama"), ("RESCUED", "bad,line")]),
        _file(spark, "m_03b.csv", 59, [(3, None, "Horror")]),
    ]
    current = None
    for f in files:
        current = dimension.merge_movie_dimension(dimension.delivered_movies(f), current)
    everything = files[0]
    for f in files[1:]:
        everything = everything.unionByName(f)
    at_once = dimension.merge_movie_dimension(dimension.delivered_movies(everything))
    got = sorted(tuple(r)[:4] for r in current.collect())
    assert got == sorted(tuple(r)[:4] for r in at_once.collect())
    assert got == [
        (1, "A (2000)", "Drama", "m_03a.csv"),
        (2, "B, other (2001)", None, "m_02.csv"),  # greatest title of the latest file wins
        (3, None, "Horror", "m_03b.csv"),  # same time, later file name
    ]
