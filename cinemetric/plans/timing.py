"""Recommendations set against the time at which ratings arrived.

Both jobs bring ratings and recommendations of the same key together in one
shuffle and read the answer off windows over time, instead of joining every
recommendation with every rating of its movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions import columns as C
from cinemetric.plans.silver import SILVER_CTES_SQL

DAY_SECONDS = 86_400


def movie_score_when_recommended(recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each recommendation with the number and mean of its movie's ratings before that moment.

    A movie's earlier ratings are those of earlier days, taken from running
    totals per movie and day, and those of the same day, from a window over that
    day alone.  So no task sorts all ratings of one popular movie.  Repeated
    rows count each; a movie without earlier ratings gets 0 and NULL.
    """
    # Times stay microseconds up to the end: windows ordered by a converted time would shuffle both forms of it.
    day = F.floor(F.unix_seconds(F.timestamp_micros("at")) / DAY_SECONDS).alias("_day")
    rated = ratings.where(F.col("movie_id").isNotNull() & F.col("rated_at").isNotNull() & C.finite(F.col("rating"))).select(
        F.col("movie_id"), F.unix_micros("rated_at").alias("at"), F.col("rating").alias("_rating")
    )
    shown = recs.where(F.col("movie_id").isNotNull() & F.col("recommended_at").isNotNull()).select(
        "movie_id", F.unix_micros("recommended_at").alias("at"), "user_id", "predicted_rating", F.lit(True).alias("_shown")
    )
    sums = lambda n, total: [F.sum(n).alias("_n"), F.sum(total).alias("_sum")]
    # Days on which a movie was only recommended have a total of nothing, so every recommendation finds its day.
    per_day = (
        rated.select("movie_id", day, F.lit(1).alias("n"), F.col("_rating").alias("total"), F.lit(False).alias("_shown"))
        .unionByName(shown.select("movie_id", day, F.lit(0).alias("n"), F.lit(0.0).alias("total"), "_shown"))
        .groupBy("movie_id", "_day").agg(*sums("n", "total"), F.max("_shown").alias("_asked"))
    )
    earlier = Window.partitionBy("movie_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before_day = per_day.select(
        "movie_id", "_day", F.sum("_n").over(earlier).alias("_n"), F.sum("_sum").over(earlier).alias("_sum"), "_asked"
    ).where("_asked").drop("_asked")  # no recommendation asks for the other days
    so_far = Window.partitionBy("movie_id", "_day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    same_day = (
        rated.unionByName(shown, allowMissingColumns=True).withColumn("_day", day)
        .withColumn("_n_today", F.count("_rating").over(so_far)).withColumn("_sum_today", F.sum("_rating").over(so_far))
        .where("_shown")
    )
    n = F.coalesce("_n", F.lit(0)) + F.col("_n_today")
    total = F.coalesce("_sum", F.lit(0.0)) + F.coalesce("_sum_today", F.lit(0.0))
    return same_day.join(before_day, ["movie_id", "_day"]).select(
        "user_id", "movie_id", F.timestamp_micros("at").alias("recommended_at"), "predicted_rating",
        n.cast("bigint").alias("n_ratings"), F.when(n > 0, total / n).alias("mean_rating"),
    )


def time_to_rating_curve(recs: DataFrame, ratings: DataFrame, landed: DataFrame) -> DataFrame:
    """Share of recommendations rated within so many days, by the product-limit estimate.

    A recommendation that its user has not rated by the end, the latest
    ``load_ts`` of ``landed``, is open: it counts among those at risk up to its
    age and then leaves, neither rated nor failed.
    """
    end = F.lit(landed.agg(F.max(F.unix_micros("load_ts"))).first()[0]).cast("bigint")
    keys = ["user_id", "movie_id"]
    known = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("at").isNotNull()
    times = lambda rows, at, shown: rows.select(*keys, F.unix_micros(at).alias("at"), F.lit(shown).alias("_shown")).where(known)
    both = times(recs, "recommended_at", True).unionByName(times(ratings, "rated_at", False)).where(F.col("at") <= end).distinct()
    onward = Window.partitionBy(*keys).orderBy("at").rangeBetween(0, Window.unboundedFollowing)
    first = F.min(F.when(~F.col("_shown"), F.col("at"))).over(onward)
    days = F.floor((F.coalesce("_rated", end) - F.col("at")) / (DAY_SECONDS * 1_000_000)).cast("int")
    per_day = (
        both.withColumn("_rated", first).where("_shown")
        .groupBy(days.alias("day")).agg(F.count("*").alias("_all"), F.count("_rated").alias("n_rated"))
    )
    # From here on there is one row per day of age.
    later, so_far = Window.orderBy(F.desc("day")), Window.orderBy("day")
    at_risk = per_day.withColumn("at_risk", F.sum("_all").over(later)).where("n_rated > 0")
    still_open = F.product(1 - F.col("n_rated") / F.col("at_risk")).over(so_far)
    return at_risk.select("day", "at_risk", "n_rated", (1 - still_open).alias("share_rated"))


# Reference SQL (DuckDB) ------------------------------------------------------

MOVIE_SCORE_WHEN_RECOMMENDED_SQL = SILVER_CTES_SQL + """
, scored AS (SELECT movie_id, rated_at, rating FROM clean_ratings WHERE isfinite(rating) AND rated_at IS NOT NULL)
, moments AS (
  SELECT m.movie_id, m.recommended_at, count(s.rating) AS n_ratings, avg(s.rating) AS mean_rating
  FROM (SELECT DISTINCT movie_id, recommended_at FROM clean_recommendations) m
  LEFT JOIN scored s ON s.movie_id = m.movie_id AND epoch_us(s.rated_at) < epoch_us(m.recommended_at)
  GROUP BY ALL
)
SELECT r.user_id, r.movie_id, r.recommended_at, r.predicted_rating, m.n_ratings, m.mean_rating
FROM clean_recommendations r JOIN moments m USING (movie_id, recommended_at)
"""
TIME_TO_RATING_CURVE_SQL = SILVER_CTES_SQL + """
, landed AS (
  SELECT epoch_us(max(load_ts)) AS last FROM (SELECT load_ts FROM rating_history UNION ALL SELECT load_ts FROM additional_ratings)
)
, shown AS (
  SELECT DISTINCT user_id, movie_id, epoch_us(recommended_at) AS since, last FROM clean_recommendations, landed
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND epoch_us(recommended_at) <= last
)
, followed AS (
  SELECT s.since, s.last, min(epoch_us(r.rated_at)) AS rated
  FROM shown s LEFT JOIN clean_ratings r
    ON r.user_id = s.user_id AND r.movie_id = s.movie_id AND epoch_us(r.rated_at) BETWEEN s.since AND s.last
  GROUP BY s.user_id, s.movie_id, s.since, s.last
)
, aged AS (SELECT (coalesce(rated, last) - since) // 86400000000 AS day, rated FROM followed)
, risks AS (SELECT day, sum(count(*)) OVER (ORDER BY day DESC) AS at_risk, count(rated) AS n_rated FROM aged GROUP BY day)
SELECT CAST(day AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, n_rated,
       1 - product(1 - n_rated / at_risk) OVER (ORDER BY day) AS share_rated
FROM risks WHERE n_rated > 0
"""
