"""Months in which the recommender's error for a movie shifts to another level.

Errors are reduced to a count, a mean and a sum of squares per movie and month
first, so a movie's history is a short list however many users answered.  The
best way to cut that list into runs is then found exactly, by dynamic
programming over its months.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions import columns as C

LEAST_ANSWERS = 5
EQUAL = 1e-9  # totals closer than this are ties
RUNS = "movie_id long, run int, first_month int, last_month int, n_answers long, mae double"


def best_runs(counts: list[int], sums: list[float], squares: list[float], penalty: float) -> list[tuple[int, int]]:
    """First and last place of the runs with the lowest total cost.

    A run costs the sum of its squared distances from its mean, plus
    ``penalty``.  Among equal totals fewer runs win, then earlier starts.
    """
    n = len(counts)
    ahead = [[0.0], [0.0], [0.0]]
    for own, column in zip(ahead, (counts, sums, squares), strict=True):
        for value in column:
            own.append(own[-1] + value)

    def cost(a: int, b: int) -> float:
        k, total, square = (own[b] - own[a] for own in ahead)
        return max(square - total * total / k, 0.0) + penalty

    # From the back, so that of equally good cuts the earliest start is known when it is chosen.
    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])] * n + [(0.0, 0, [])]
    for a in reversed(range(n)):
        chosen = None
        for b in range(a + 1, n + 1):
            rest = best[b]
            option = (cost(a, b) + rest[0], rest[1] + 1, [b, *rest[2]])
            if chosen is None or option[0] < chosen[0] - EQUAL or (option[0] <= chosen[0] + EQUAL and option[1:] < chosen[1:]):
                chosen = option
        best[a] = chosen
    ends = best[0][2]
    return [(a, b - 1) for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def accuracy_change_points(latest: DataFrame) -> DataFrame:
    """Runs of survey months with one level of error, per movie with enough answers.

    ``latest`` holds each user's latest answer per movie.  A new run has to
    lower the squared error by more than 2 V ln(n), with n answers of variance V
    in all; movies without a shift have one run.
    """
    error = F.abs(F.col("system_predict_rating") - F.col("user_elicit_rating"))
    rows = latest.where(
        (F.col("is_seen_label") == "seen") & F.col("movie_id").isNotNull() & F.col("month_idx").isNotNull()
        & C.finite(F.col("system_predict_rating")) & C.finite(F.col("user_elicit_rating"))
    ).select("movie_id", "month_idx", error.alias("e"))
    per_month = rows.groupBy("movie_id", "month_idx").agg(F.count("*").alias("n"), F.sum("e").alias("total"), F.sum(F.col("e") * F.col("e")).alias("square"))
    histories = (
        per_month.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("month_idx", "n", "total", "square"))).alias("months"), F.sum("n").alias("all"))
        .where(F.col("all") >= LEAST_ANSWERS).select("movie_id", *(F.col(f"months.{c}").alias(c) for c in ("month_idx", "n", "total", "square")))
    )

    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for movie_id, month, n, total, square in batch.itertuples(index=False):
                answers = sum(n)
                variance = max(sum(square) / answers - (sum(total) / answers) ** 2, 0.0)
                for run, (a, b) in enumerate(best_runs(n, total, square, 2 * variance * log(answers)), 1):
                    own = sum(n[a : b + 1])
                    found.append((movie_id, run, month[a], month[b], own, sum(total[a : b + 1]) / own))
            yield pd.DataFrame(found, columns=[c.split()[0] for c in RUNS.split(", ")])

    return histories.mapInPandas(segment, RUNS)
