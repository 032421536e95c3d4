"""Recommendations by taste, on ratings made up for the test."""

import random

import numpy as np

from cinemetric.operators.relational import numbered

SCHEMA = "user_id long, movie_id long, rating double"


def test_numbers_follow_the_order_without_gaps(spark):
    values = [(i * 7919 % 1000, i) for i in range(1000)]
    rows = numbered(spark.createDataFrame(values, "a int, b int").repartition(6), "n", "a").collect()
    assert sorted((r.n, r.a) for r in rows) == [(i + 1, i) for i in range(1000)]
    assert numbered(spark.createDataFrame([], "a int"), "n", "a").count() == 0
