"""Recommendation log against the ratings users gave afterwards.

Recommendations and ratings meet on (user, movie), a key whose groups stay
small even for the hot movie, because the user varies.  Repeated rows are
collapsed to one with a multiplicity first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions import columns as C
from cinemetric.plans.silver import SILVER_CTES_SQL
from cinemetric.plans.silver import sql_round as _r

# Follow-up window after a recommendation: 30 days in seconds.
FOLLOWUP_SECONDS = 2_592_000


def _known(rows: DataFrame, at: str) -> DataFrame:
    """Rows with both ids and a time."""
    return rows.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col(at).isNotNull())


def _timed_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with ids and a time, one row per (user, movie, time).

    Only the lowest rating at a given time can matter to the matching below,
    so copies and same-second re-ratings collapse first (map-side), and a
    heavily repeated rating never reaches the matching as more than one row.
    """
    return (
        _known(ratings, "rated_at")
        .groupBy(F.col("user_id").alias("_user"), F.col("movie_id").alias("_movie"), "rated_at")
        .agg(F.min("rating").alias("rating"))
    )


def _with_next_rating(recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Recommendations with the user's next rating of the movie, if any: recommended_at, predicted_rating, copies, next.

    ``next`` holds at (microseconds) and rating, the lower one at equal times.
    Both sides meet in a window over time instead of a join, and repeated rows
    travel as one.
    """
    shown = _known(recs, "recommended_at").select(
        "user_id", "movie_id", F.unix_micros("recommended_at").alias("at"), "recommended_at", "predicted_rating", F.lit(None).cast("double").alias("rating")
    )
    rated = _known(ratings, "rated_at").select(
        "user_id", "movie_id", F.unix_micros("rated_at").alias("at"), F.lit(None).cast("timestamp").alias("recommended_at"), F.lit(None).cast("double").alias("predicted_rating"), "rating"
    )
    events = shown.unionByName(rated)
    both = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))
    onward = Window.partitionBy("user_id", "movie_id").orderBy("at").rangeBetween(0, Window.unboundedFollowing)
    following = F.min(F.when(F.col("recommended_at").isNull(), F.struct("at", "rating"))).over(onward)
    return both.withColumn("next", following).where(F.col("recommended_at").isNotNull())


def recommendation_followup(recs: DataFrame, ratings: DataFrame, window_seconds: int = FOLLOWUP_SECONDS) -> DataFrame:
    """Share of recommendations the user rated within the window, per month."""
    in_time = F.col("next.at") - F.col("at") <= window_seconds * 1_000_000
    out = _with_next_rating(recs, ratings).groupBy(C.utc_month(F.col("recommended_at")).alias("month")).agg(
        F.sum("copies").alias("n_recommendations"), F.coalesce(F.sum(F.when(in_time, F.col("copies"))), F.lit(0)).alias("n_followed")
    )
    return out.withColumn("follow_rate", C.ratio(F.col("n_followed"), F.col("n_recommendations")))


def recommendation_error(recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Error and bias of logged scores against the user's next rating of the movie; unrated ones drop out."""
    paired = _with_next_rating(recs, ratings).where(F.col("predicted_rating").isNotNull() & F.col("next").isNotNull())
    d, copies = F.col("predicted_rating") - F.col("next.rating"), F.col("copies")
    n = F.sum(copies)
    out = paired.groupBy(C.utc_month(F.col("recommended_at")).alias("month")).agg(
        n.alias("n_pairs"), (F.sum(F.abs(d) * copies) / n).alias("_mae"), (F.sum(d * copies) / n).alias("_bias")
    )
    return out.select("month", "n_pairs", C.r(F.col("_mae"), 4).alias("mae"), C.r(F.col("_bias"), 4).alias("mean_bias"))


def recommendation_novelty(recs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user, recommendations of movies they had already rated.

    Only each (user, movie)'s first rating time matters, so ratings shrink to
    that aggregate before the join.
    """
    rows = recs.where(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("recommended_at").isNotNull()
    ).select("user_id", "movie_id", "recommended_at")
    first = (
        _timed_ratings(ratings)
        .groupBy("_user", "_movie")
        .agg(F.min("rated_at").alias("_first_rated"))
        .withColumnRenamed("_user", "user_id")
        .withColumnRenamed("_movie", "movie_id")
    )
    joined = rows.join(first, ["user_id", "movie_id"], "left")
    already = F.col("_first_rated") < F.col("recommended_at")
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_recommendations"),
        F.count(F.when(already, 1)).alias("n_already_rated"),
        F.count_distinct("movie_id").alias("distinct_movies"),
    )


# Reference SQL (DuckDB) ------------------------------------------------------

_TIMED_RECS = """
, timed_recs AS (
  SELECT *, row_number() OVER () AS rid FROM clean_recommendations
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND recommended_at IS NOT NULL
)
, timed_ratings AS (
  SELECT * FROM clean_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL
)
"""

RECOMMENDATION_FOLLOWUP_SQL = SILVER_CTES_SQL + _TIMED_RECS + f"""
, flagged AS (
  SELECT r.recommended_at, EXISTS (
    SELECT 1 FROM timed_ratings t
    WHERE t.user_id = r.user_id AND t.movie_id = r.movie_id
      AND epoch_us(t.rated_at) BETWEEN epoch_us(r.recommended_at)
                                   AND epoch_us(r.recommended_at) + 2592000000000) AS followed
  FROM timed_recs r
)
SELECT CAST(date_trunc('month', CAST(recommended_at AS DATE)) AS DATE) AS month,
       count(*) AS n_recommendations, count(CASE WHEN followed THEN 1 END) AS n_followed,
       {_r('CAST(count(CASE WHEN followed THEN 1 END) AS DOUBLE) / count(*)', 4)} AS follow_rate
FROM flagged GROUP BY month
"""
RECOMMENDATION_ERROR_SQL = SILVER_CTES_SQL + _TIMED_RECS + f"""
, pairs AS (
  SELECT r.rid, r.recommended_at, r.predicted_rating, t.rating,
         row_number() OVER (PARTITION BY r.rid ORDER BY t.rated_at, t.rating) AS k
  FROM timed_recs r JOIN timed_ratings t
    ON t.user_id = r.user_id AND t.movie_id = r.movie_id AND t.rated_at >= r.recommended_at
  WHERE r.predicted_rating IS NOT NULL
)
SELECT CAST(date_trunc('month', CAST(recommended_at AS DATE)) AS DATE) AS month, count(*) AS n_pairs,
       {_r('avg(abs(predicted_rating - rating))', 4)} AS mae, {_r('avg(predicted_rating - rating)', 4)} AS mean_bias
FROM pairs WHERE k = 1 GROUP BY month
"""
RECOMMENDATION_NOVELTY_SQL = SILVER_CTES_SQL + _TIMED_RECS + """
SELECT user_id, count(*) AS n_recommendations,
       count(CASE WHEN EXISTS (SELECT 1 FROM timed_ratings t WHERE t.user_id = r.user_id AND t.movie_id = r.movie_id
                        AND t.rated_at < r.recommended_at) THEN 1 END) AS n_already_rated,
       count(DISTINCT movie_id) AS distinct_movies
FROM timed_recs r GROUP BY user_id
"""
