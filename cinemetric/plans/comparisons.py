"""Whether strategies really differ in error, and how widely the recommender spreads over the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions import columns as C
from cinemetric.plans.silver import SILVER_CTES_SQL

SURE = 1.96  # standard errors that chance exceeds in one of twenty cases


def strategy_error_differences(latest: DataFrame) -> DataFrame:
    """Difference in mean recommender error between every two selection strategies, with its standard error.

    Answers of one user are not independent, so the standard error adds up what
    each user contributes to the difference.  ``differs`` is true where the
    difference is more than chance explains.
    """
    error = F.abs(F.col("system_predict_rating") - F.col("user_elicit_rating"))
    rows = latest.where(
        (F.col("is_seen_label") == "seen") & F.col("user_id").isNotNull() & F.col("source_group").isNotNull()
        & C.finite(F.col("system_predict_rating")) & C.finite(F.col("user_elicit_rating"))
    )
    per_user = rows.groupBy("user_id", "source_group").agg(F.count("*").alias("k"), F.sum(error).alias("total"))
    strategies = per_user.groupBy("source_group").agg(F.sum("k").alias("n"), (F.sum("total") / F.sum("k")).alias("mean"))
    # What a user adds to a strategy's mean beyond the mean itself; these add up to zero.
    shares = per_user.join(strategies, "source_group").select("user_id", "source_group", ((F.col("total") - F.col("k") * F.col("mean")) / F.col("n")).alias("share"))
    own = shares.groupBy("user_id").agg(F.collect_list(F.struct("source_group", "share")).alias("own"))  # a row per strategy at most
    products = (
        own.select("own", F.explode("own").alias("a")).select("a", F.explode("own").alias("b")).where("a.source_group <= b.source_group")
        .groupBy(F.col("a.source_group").alias("a"), F.col("b.source_group").alias("b")).agg(F.sum(F.col("a.share") * F.col("b.share")).alias("product"))
    )
    squares = products.where("a = b").select(F.col("a").alias("source_group"), F.col("product").alias("square"))
    listed = strategies.join(squares, "source_group").agg(F.collect_list(F.struct("source_group", "n", "mean", "square")).alias("all"))
    pairs = (
        listed.select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b")).where("a.source_group < b.source_group")
        .select(
            F.col("a.source_group").alias("source_a"), F.col("b.source_group").alias("source_b"), F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"),
            (F.col("a.mean") - F.col("b.mean")).alias("difference"), (F.col("a.square") + F.col("b.square")).alias("_squares"),
        )
    )
    shared = products.where("a < b").select(F.col("a").alias("source_a"), F.col("b").alias("source_b"), "product")
    variance = F.col("_squares") - 2 * F.coalesce("product", F.lit(0.0))
    return (
        pairs.join(shared, ["source_a", "source_b"], "left").withColumn("std_error", F.sqrt(F.greatest(variance, F.lit(0.0))))
        .select("source_a", "source_b", "n_a", "n_b", "difference", "std_error", (F.abs("difference") > SURE * F.col("std_error")).alias("differs"))
    )


def recommendation_concentration(recs: DataFrame, movies: DataFrame) -> DataFrame:
    """Per month, the share of the catalogue that was recommended and how unevenly.

    ``gini`` is 0 where all movies are shown equally often and near 1 where few
    get everything; movies never shown count as well.
    """
    catalogue = movies.where("movie_id is not null").select("movie_id").distinct()
    size = F.lit(catalogue.count())
    shown = recs.where("recommended_at is not null").groupBy(C.utc_month(F.col("recommended_at")).alias("month"), "movie_id").agg(F.count("*").alias("times"))
    # Movies shown equally often share their ranks' sum, so a month needs one row per number of times.
    levels = shown.join(catalogue, "movie_id").groupBy("month", "times").agg(F.count("*").alias("movies"))
    month, upwards = Window.partitionBy("month"), Window.partitionBy("month").orderBy("times")
    below = size - F.sum("movies").over(month) + F.sum("movies").over(upwards) - F.col("movies")
    ranks = F.col("movies") * F.col("below") + F.col("movies") * (F.col("movies") + 1) / 2
    totals = levels.withColumn("below", below).groupBy("month").agg(
        F.sum(F.col("movies") * F.col("times")).alias("n_recommendations"), F.sum("movies").alias("n_movies"), F.sum(ranks * F.col("times")).alias("_ranked")
    )
    gini = (2 * F.col("_ranked") / F.col("n_recommendations") - size - 1) / size
    return totals.select("month", "n_recommendations", "n_movies", (F.col("n_movies") / size).alias("coverage"), gini.alias("gini"))


# Reference SQL (DuckDB) ------------------------------------------------------

STRATEGY_ERROR_DIFFERENCES_SQL = SILVER_CTES_SQL + f"""
, errors AS (
  SELECT user_id, source_group AS g, abs(system_predict_rating - user_elicit_rating) AS e FROM latest_beliefs
  WHERE is_seen_label = 'seen' AND user_id IS NOT NULL AND source_group IS NOT NULL
    AND isfinite(system_predict_rating) AND isfinite(user_elicit_rating)
)
, means AS (SELECT g, count(*) AS n, avg(e) AS m FROM errors GROUP BY g)
, pairs AS (SELECT a.g AS ga, b.g AS gb, a.n AS na, b.n AS nb, a.m AS ma, b.m AS mb FROM means a JOIN means b ON a.g < b.g)
, users AS (
  SELECT ga, gb, sum(CASE WHEN g = ga THEN (e - ma) / na ELSE (mb - e) / nb END) AS share
  FROM pairs JOIN errors ON g IN (ga, gb) GROUP BY ga, gb, user_id
)
, spread AS (SELECT ga, gb, sqrt(sum(share * share)) AS s FROM users GROUP BY ga, gb)
SELECT ga AS source_a, gb AS source_b, na AS n_a, nb AS n_b, ma - mb AS difference, s AS std_error, abs(ma - mb) > {SURE} * s AS differs
FROM pairs JOIN spread USING (ga, gb)
"""
RECOMMENDATION_CONCENTRATION_SQL = SILVER_CTES_SQL + """
, catalogue AS (SELECT DISTINCT movie_id FROM clean_movies WHERE movie_id IS NOT NULL)
, shown AS (
  SELECT CAST(date_trunc('month', recommended_at) AS DATE) AS month, movie_id, count(*) AS times
  FROM clean_recommendations SEMI JOIN catalogue USING (movie_id) WHERE recommended_at IS NOT NULL GROUP BY ALL
)
, filled AS (
  SELECT month, c.movie_id, coalesce(times, 0) AS times
  FROM (SELECT DISTINCT month FROM shown) CROSS JOIN catalogue c LEFT JOIN shown USING (month, movie_id)
)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY times) AS place, count(*) OVER (PARTITION BY month) AS size FROM filled)
SELECT month, CAST(sum(times) AS BIGINT) AS n_recommendations, count(CASE WHEN times > 0 THEN 1 END) AS n_movies,
       count(CASE WHEN times > 0 THEN 1 END) / any_value(size) AS coverage,
       sum((2 * place - size - 1) * times) / (any_value(size) * sum(times)) AS gini
FROM ranked GROUP BY month
"""
