"""A small end-to-end case whose outputs were worked out by hand."""

import pytest

from cinemetric.operators import quality
from cinemetric.plans import layers, silver
from feeds import bronze


@pytest.fixture(scope="module")
def raw(spark):
    movies = bronze(
        spark,
        "movies",
        [
            (1, "Harbor Lights (1995)", "Drama|Comedy"),
            (2, "Deep Orbit, The (2010) ", "Action|IMAX"),
            (3, "Untitled Reel", "(no genres listed)"),
            (4, "Replay (1984) (2003)", "IMAX"),
            ("RESCUED", "bad,Broken Row (2000),Drama"),
        ],
    )
    history = bronze(
        spark,
        "rating_history",
        [
            (1, 1, "4.0", "1700000000"),
            (1, 1, "3.0", "1700000100"),
            (2, 1, "NA", "1700000000"),
            (2, 2, "5.0", "1700000000"),
            (3, 3, "2.0", "1700000000"),
            (3, 99, "1.0", "1700000000"),
        ],
    )
    additional = bronze(
        spark, "additional_ratings", [(4, 1, "4.5", "1700000000"), ("RESCUED", "bad,2,1.0,1700000000")]
    )
    beliefs = bronze(
        spark,
        "beliefs",
        [
            (1, 1, 0, None, None, 3.0, 2, 1700000000, 0, 3, 4.0),
            (1, 1, 1, "2023-12-01", 4.0, 3.5, 4, 1703000000, 1, 1, 4.5),
            (2, 1, 1, "soon", 3.0, 4.0, 3, 1703000000, 1, 1, 3.5),
            (3, 1, 1, None, 5.0, None, None, 1703000000, 1, 1, 4.0),
            (4, 1, 1, None, 2.0, 2.0, 5, 1703000000, 1, 1, 2.0),
            (5, 1, 1, None, 3.5, None, None, 1703000000, 1, 1, 4.0),
            (6, 1, 1, None, 1.0, 1.0, 1, 1700000000, 0, 3, 5.0),
            (6, 1, -1, None, None, None, None, 1703000000, 1, 1, 3.0),
            (1, 2, 1, None, 5.0, 3.0, 2, 1703000000, 1, 5, 4.0),
            (2, 2, 0, None, None, 2.5, 1, 1703000000, 1, 5, 3.0),
            (3, 2, 7, None, None, None, None, 1703000000, 1, 5, 3.5),
            (1, 3, 0, None, None, 4.0, 3, 1706000000, 2, 2, 3.0),
        ],
    )
    elicitation = bronze(
        spark,
        "elicitation_set",
        [(1, 0, 3, 1699000000), (1, 1, 1, 1702000000), (2, 1, 5, 1702000000), (2, 1, 4, 1702000000), (3, 1, 9, 1702000000)],
    )
    recs = bronze(spark, "recommendations", [(1, 1700000000, 2, 4.25), ("RESCUED", "bad,1700000000,1,3.0")])
    return {
        "movies": movies,
        "rating_history": history,
        "additional_ratings": additional,
        "beliefs": beliefs,
        "elicitation_set": elicitation,
        "recommendations": recs,
    }


@pytest.fixture(scope="module")
def built(raw):
    return layers.unstored_tables(raw.__getitem__)


def test_row_counts(built):
    counts = {name: built[name].count() for name in layers.SILVER_TABLES}
    assert counts == {
        "clean_movies": 5,
        "clean_ratings": 6,
        "clean_beliefs": 12,
        "clean_elicitation_set": 5,
        "clean_recommendations": 1,
    }
    assert silver.latest_beliefs(built["clean_beliefs"]).count() == 10


def test_clean_movies(built):
    got = [tuple(r) for r in built["clean_movies"].collect()]
    assert len(got) == 5
    assert set(got) == {
        (1, "Harbor Lights", 1995, False, "Drama"),
        (1, "Harbor Lights", 1995, False, "Comedy"),
        (2, "Deep Orbit, The", 2010, True, "Action"),
        (3, "Untitled Reel", None, False, None),
        (4, "Replay (1984)", 1984, True, None),
    }


def test_genre_ratings(built):
    got = {r["genre"]: tuple(r)[1:] for r in built["genre_ratings"].collect()}
    assert got == {
        "Action": (1, 1, 1, 5.0, 5.0, 5.0, None, 100.0),
        "Comedy": (3, 1, 2, 3.8333, 3.0, 4.5, 0.7638, 66.67),
        "Drama": (3, 1, 2, 3.8333, 3.0, 4.5, 0.7638, 66.67),
    }


def test_system_vs_actual(built):
    got = [tuple(r) for r in built["system_vs_actual"].collect()]
    assert got == [(1, 5, 5, 3.6, 3.5, 0.5, 0.3536, 0.1, "good", "Harbor Lights", 1995)]


def test_user_belief_accuracy(built):
    got = {r["user_id"]: tuple(r)[1:] for r in built["user_belief_accuracy"].collect()}
    assert got == {
        4: (1, 0.0, None, 0.0, 5.0, 100.0),
        2: (1, 1.0, None, 1.0, 3.0, 0.0),
        1: (2, 1.25, 1.0607, 2.0, 3.0, 50.0),
    }


def test_elicitation_source_summary(built):
    got = {r["source_label"]: tuple(r)[1:] for r in built["elicitation_source_summary"].collect()}
    assert got == {
        "popularity": (6, 1, 6, 5, 0, 1, 3.1667, 4.0, 3.5, 3.5, 0.5),
        "serendipity": (3, 1, 3, 1, 1, 0, 2.75, 1.5, 5.0, 3.5, 2.0),
        "trending": (3, 1, 3, 1, 1, 0, 2.75, 1.5, 5.0, 3.5, 2.0),
    }


def test_all_rules_pass(built):
    report = quality.quality_report(built).collect()
    assert len(report) == 38
    assert [r for r in report if not r["passed"]] == []
