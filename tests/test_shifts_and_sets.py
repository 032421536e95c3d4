"""Best runs and common sets against brute force, on values made up for the tests."""

import random
from itertools import combinations
from math import log, prod

import pytest

from cinemetric import jobs
from cinemetric.plans import shifts, together

ANSWERS = "movie_id long, month_idx int, is_seen_label string, system_predict_rating double, user_elicit_rating double"


def runs_of(rows: list[tuple[int, float]]) -> list[tuple]:
    """The cheapest cut of the months into runs, found by trying all cuts."""
    months = sorted({m for m, _ in rows})
    errors = {m: [e for k, e in rows if k == m] for m in months}
    spread = lambda es: sum((e - sum(es) / len(es)) ** 2 for e in es)
    penalty = 2 * spread([e for _, e in rows]) / len(rows) * log(len(rows))
    options = []
    for k in range(len(months)):
        for cuts in combinations(range(1, len(months)), k):
            parts = [months[a:b] for a, b in zip((0, *cuts), (*cuts, len(months)), strict=True)]
            total = sum(spread([e for m in p for e in errors[m]]) + penalty for p in parts)
            options.append((total, len(parts), cuts, parts))
    lowest = min(o[0] for o in options)
    parts = min((o for o in options if o[0] < lowest + 1e-9), key=lambda o: o[1:3])[3]
    return [(i, p[0], p[-1], sum(len(errors[m]) for m in p)) for i, p in enumerate(parts, 1)]


def test_runs_equal_brute_force(spark):
    rng = random.Random(5)
    answers = {}
    for movie in range(60):
        months = rng.sample(range(24), rng.randint(1, 9))
        shift = rng.choice([0, 12, 30])
        answers[movie] = [(m, rng.choice([0.0, 0.25, 0.5]) + 2 * (m > shift)) for m in months for _ in range(rng.randint(1, 6))]
    answers[100] = [(m, 1.0) for m in range(6)]  # no spread at all: every cut costs nothing
    rows = [(i, m, "seen", 1.0 + e, 1.0) for i, own in answers.items() for m, e in own]
    odd = [(1, 3, "not_seen", 1.0, 5.0), (1, None, "seen", 1.0, 5.0), (None, 3, "seen", 1.0, 5.0), (1, 3, "seen", float("nan"), 1.0), (1, 3, "seen", None, 1.0)]
    found = {}
    for r in shifts.accuracy_change_points(spark.createDataFrame(rows + odd, ANSWERS)).collect():
        found.setdefault(r.movie_id, []).append(r)
    assert found.keys() == {i for i, own in answers.items() if len(own) >= 5}
    for i, own in found.items():
        own.sort(key=lambda r: r.run)
        assert [tuple(r)[1:5] for r in own] == runs_of(answers[i])
        for r in own:
            inside = [e for m, e in answers[i] if r.first_month <= m <= r.last_month]
            assert r.mae == pytest.approx(sum(inside) / len(inside))
    assert sum(len(own) > 1 for own in found.values()) > 5


def test_sets_equal_brute_force(spark):
    rng = random.Random(6)
    likes = {u: {m for m in range(12) if rng.random() < (0.5 if m % 3 == u % 3 else 0.12)} for u in range(80)}
    rows = [(u, m, 4.0) for u, own in likes.items() for m in own] + [(u, 50, 3.5) for u in range(90)]
    training = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    count = lambda movies: sum(own.issuperset(movies) for own in likes.values())
    expected = {}
    for size in range(2, 13):
        for movies in combinations(range(12), size):
            if 20 * count(movies) >= 90:
                expected[movies] = (count(movies), count(movies) / 90 / prod(count([m]) / 90 for m in movies))
    found = {tuple(r.movies): (r.n_users, r.lift) for r in together.movies_liked_together(training).collect()}
    assert found.keys() == expected.keys() and len(expected) > 10
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)
    assert together.movies_liked_together(training.limit(0)).count() == 0


def test_jobs_run_on_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert jobs.accuracy_change_points(spark, folder).count() > 0
    sets = {tuple(r.movies) for r in jobs.movies_liked_together(spark, folder).collect()}
    assert all(subset in sets for s in sets for subset in combinations(s, len(s) - 1) if len(subset) > 1)
