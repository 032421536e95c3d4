"""Approximate queries and fitted models against exact brute-force answers."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinemetric import jobs
from cinemetric.jobs import Inputs
from cinemetric.plans import gold, models, ratings


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_sketched_distinct_counts_within_five_percent(spark, folder):
    exact = {r["genre"]: r for r in jobs._genre_mart(spark, folder).collect()}
    approx = jobs.approx_genre_distinct_users(spark, folder).collect()
    assert {r["genre"] for r in approx} == set(exact)
    for r in approx:
        e = exact[r["genre"]]
        assert r["total_ratings"] == e["total_ratings"]
        assert abs(r["approx_distinct_users"] - e["distinct_users"]) <= 0.05 * e["distinct_users"]
        assert abs(r["approx_distinct_movies"] - e["distinct_movies"]) <= 0.05 * e["distinct_movies"]


def test_monthly_active_users_within_five_percent(spark, folder):
    src = Inputs(spark, folder)
    acts = ratings._activity(src.ratings(), src.beliefs(), src.recommendations()).where(
        F.col("user_id").isNotNull() & F.col("event_at").isNotNull()
    )
    exact = {
        r["month"]: (r["n"], r["users"])
        for r in acts.groupBy(F.unix_date(F.trunc(F.to_date("event_at"), "month")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("users"))
        .collect()
    }
    # Months are compared as day numbers: millisecond times read as seconds
    # fall in years Python dates cannot hold.
    got = jobs.approx_monthly_active_users(spark, folder).withColumn("month", F.unix_date("month")).collect()
    assert len(got) == len(exact)
    for r in got:
        n, users = exact[r["month"]]
        assert r["n_events"] == n and abs(r["approx_users"] - users) <= 0.05 * users


def test_quartiles_have_allowed_ranks(spark, folder):
    src = Inputs(spark, folder)
    rows = gold.genre_join(src.movies(), src.ratings()).where(~F.isnan("rating")).select("genre", "rating").toPandas()
    for r in jobs.approx_rating_quantiles_by_genre(spark, folder).collect():
        values = np.sort(rows.loc[rows.genre == r["genre"], "rating"].to_numpy())
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            first = np.searchsorted(values, v, "left") + 1
            last = np.searchsorted(values, v, "right")
            assert first <= last, "estimate must be a rating of the genre"
            assert max(first - q * n, q * n - last, 0) <= 0.01 * n


def test_top_rated_movies_bounds(spark, folder):
    clean = Inputs(spark, folder).ratings().where(F.col("movie_id").isNotNull())
    counts = clean.groupBy("movie_id").count().toPandas().set_index("movie_id")["count"]
    total = int(counts.sum())
    c20 = int(counts.sort_values(ascending=False).iloc[19])
    got = {r["movie_id"]: r["est_count"] for r in jobs.approx_top_rated_movies(spark, folder).collect()}
    assert len(got) == 20
    for movie, est in got.items():
        assert abs(est - counts[movie]) <= 0.001 * total
        assert counts[movie] >= c20 - 0.002 * total
    for movie, c in counts.items():
        if c > c20 + 0.002 * total:
            assert movie in got


def _brute_force_biases(train: pd.DataFrame, iterations=10, lam_i=25.0, lam_u=10.0):
    mu = train.rating.mean()
    r = train.rating - mu
    bu = pd.Series(0.0, index=train.user_id.unique())
    for _ in range(iterations):
        bi = (r - train.user_id.map(bu)).groupby(train.movie_id).sum() / (lam_i + train.groupby("movie_id").size())
        bu = (r - train.movie_id.map(bi)).groupby(train.user_id).sum() / (lam_u + train.groupby("user_id").size())
    return mu, bi, bu


def test_bias_model_matches_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.001"
    train = ratings.training_ratings(Inputs(spark, folder).latest_ratings()).toPandas()
    mu, bi, bu = _brute_force_biases(train)
    model = jobs.bias_baseline_model(spark, folder).toPandas()
    glob = model[model.entity == "global"].iloc[0]
    assert glob.bias == pytest.approx(mu) and glob.n == len(train)
    movies = model[model.entity == "movie"].set_index("id").bias
    users = model[model.entity == "user"].set_index("id").bias
    assert movies.sort_index().to_numpy() == pytest.approx(bi.sort_index().to_numpy(), abs=1e-9)
    assert users.sort_index().to_numpy() == pytest.approx(bu.sort_index().to_numpy(), abs=1e-9)


def test_bias_model_computes_its_ratings_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    rows = spark.range(300).selectExpr("id % 20 AS user_id", "id % 15 AS movie_id", "1.0D + id % 5 AS rating")
    model = models.bias_baseline_model(rows.mapInPandas(count, rows.schema), iterations=2)
    assert model.where("entity = 'global'").first()["n"] == 300
    assert computed.value == 300


def test_rating_prediction_beats_movie_means(spark, folder):
    src = Inputs(spark, folder)
    train = ratings.training_ratings(src.latest_ratings())
    preds = jobs.rating_prediction_model(spark, folder).toPandas()
    assert len(preds) > 0 and preds.prediction.between(0.5, 5.0).all()
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("m")).toPandas().set_index("movie_id").m
    model_mae = (preds.prediction - preds.user_elicit_rating).abs().mean()
    baseline_mae = (preds.movie_id.map(means) - preds.user_elicit_rating).abs().mean()
    assert model_mae <= baseline_mae and model_mae <= 1.0


def test_calibration_matches_least_squares(spark, folder):
    rows = gold.system_error_rows(Inputs(spark, folder).latest()).select(
        "source_group", "system_predict_rating", "user_elicit_rating"
    ).toPandas()
    got = {r["source_group"]: r for r in jobs.system_prediction_calibration(spark, folder).collect()}
    for group, part in rows.groupby(rows.source_group.fillna(-999), dropna=False):
        key = None if group == -999 else int(group)
        s, y = part.system_predict_rating.to_numpy(), part.user_elicit_rating.to_numpy()
        r = got[key]
        assert r["n"] == len(part)
        if len(part) >= 2 and s.min() != s.max():
            slope, intercept = np.polyfit(s, y, 1)
            assert r["slope"] == pytest.approx(slope, rel=1e-9, abs=1e-9)
            assert r["intercept"] == pytest.approx(intercept, rel=1e-9, abs=1e-9)
            assert r["mae_after"] == pytest.approx(round(np.abs(intercept + slope * s - y).mean(), 4), abs=1e-4)
            assert r["mae_after"] <= r["mae_before"] + 1e-4
        else:
            assert r["slope"] is None and r["intercept"] is None
