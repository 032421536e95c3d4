"""The four marts built from the silver tables.

Plan shapes, with scale in mind:

* ``genre_ratings`` joins ratings (the largest table; one movie can hold a
  large share of it) to the movie-genre rows.  The join is left to the
  planner: adaptive execution broadcasts the catalogue side when its measured
  size is under the broadcast threshold and otherwise splits the hot movie's
  partition (skew join).  The grouping by genre aggregates partially on the
  map side, so the final shuffle carries one row per genre and task.
* The three belief marts start from ``latest_beliefs``, a grouping by
  (user, movie) whose groups are small; then each aggregates by one key with
  map-side partial aggregation before its shuffle.
* ``system_vs_actual`` aggregates before it joins the catalogue, so the join
  sees one row per movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions import columns as C
from cinemetric.operators.relational import count_if
from cinemetric.plans.silver import SILVER_CTES_SQL
from cinemetric.plans.silver import sql_round as _r

SOURCE_SUMMARY_COLUMNS = [
    "total_belief_records",
    "distinct_movies",
    "distinct_users",
    "seen_count",
    "not_seen_count",
    "no_response_count",
    "avg_predict_rating",
    "avg_certainty",
    "avg_actual_rating",
    "avg_system_pred",
    "avg_user_prediction_mae",
]

GENRE_COLUMNS = [
    "genre",
    "total_ratings",
    "distinct_movies",
    "distinct_users",
    "avg_rating",
    "min_rating",
    "max_rating",
    "stddev_rating",
    "pct_high_ratings",
]


def genre_join(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings joined to every movie-genre row that has a genre.

    A rating counts once per matching movie-genre row, so repeated catalogue
    rows and repeated genres count it again; ratings of unknown movies drop.
    """
    genres = movies.where(F.col("genre").isNotNull()).select("movie_id", "genre")
    return ratings.join(genres, "movie_id", "inner")


def genre_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating volume, level and spread per genre.

    Two exact distinct counts in one grouping make Spark triple every joined
    rating (Expand).  Instead the big grouping keeps one distinct count
    (users) and the number of rated movies per genre comes from a per-movie
    aggregate of the ratings, one row per movie, joined to the catalogue.

    Ratings meet all genres of their movie in one row and are then brought
    together by user, in tasks of even size, so that a task counts each of its
    users once per genre rather than once per rating.  The join comes first: one
    by shuffle would scatter the users again.
    """
    rating = F.col("rating")
    n = F.count(F.lit(1))
    titles = movies.where(F.col("genre").isNotNull()).select("movie_id", "genre")
    listed = titles.groupBy("movie_id").agg(F.collect_list("genre").alias("_genres"))
    by_user = ratings.join(listed, "movie_id", "inner").select("user_id", "rating", "_genres").hint("rebalance", "user_id")
    stats = by_user.select("user_id", "rating", F.explode("_genres").alias("genre")).groupBy("genre").agg(
        n.alias("total_ratings"),
        F.count_distinct("user_id").alias("distinct_users"),
        C.r(F.avg(rating), 4).alias("avg_rating"),
        C.r(F.min(rating), 1).alias("min_rating"),
        C.r(F.max(rating), 1).alias("max_rating"),
        C.r(F.stddev_samp(rating), 4).alias("stddev_rating"),
        C.pct(count_if(rating >= 4.0), n).alias("pct_high_ratings"),
    )
    rated = ratings.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    distinct_movies = (
        titles.join(rated, "movie_id", "left_semi")
        .groupBy("genre")
        .agg(F.count_distinct("movie_id").alias("distinct_movies"))
    )
    return stats.join(distinct_movies, "genre", "inner").select(*GENRE_COLUMNS)


def seen_with(latest: DataFrame, *required: str) -> DataFrame:
    """Latest answers labelled 'seen' that carry every ``required`` value."""
    cond = F.col("is_seen_label") == "seen"
    for column in required:
        cond = cond & F.col(column).isNotNull()
    return latest.where(cond)


def system_error_rows(latest: DataFrame) -> DataFrame:
    """Seen latest answers with both ratings, and d = system - elicited."""
    rows = seen_with(latest, "system_predict_rating", "user_elicit_rating")
    return rows.withColumn(
        "d", F.col("system_predict_rating") - F.col("user_elicit_rating")
    )


def system_vs_actual(latest: DataFrame, movies: DataFrame, min_records: int = 5) -> DataFrame:
    """Error, bias and quality tier of system predictions per movie."""
    d = F.col("d")
    metrics = (
        system_error_rows(latest)
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct("user_id").alias("distinct_users"),
            C.r(F.avg("system_predict_rating"), 4).alias("avg_system_pred"),
            C.r(F.avg("user_elicit_rating"), 4).alias("avg_actual_rating"),
            F.avg(F.abs(d)).alias("_mae"),
            C.r(F.stddev_samp(F.abs(d)), 4).alias("stddev_error"),
            C.r(F.avg(d), 4).alias("mean_bias"),
        )
        .where(F.col("record_count") >= min_records)
    )
    titles = movies.select("movie_id", "title", "year_movie").distinct()
    # A NULL movie id is a group of its own and finds no title.
    joined = metrics.join(titles, "movie_id", "left")
    return joined.select(
        "movie_id",
        "record_count",
        "distinct_users",
        "avg_system_pred",
        "avg_actual_rating",
        C.r(F.col("_mae"), 4).alias("mae"),
        "stddev_error",
        "mean_bias",
        C.quality_tier(F.col("_mae")).alias("prediction_quality"),
        "title",
        "year_movie",
    )


def user_prediction_rows(latest: DataFrame) -> DataFrame:
    """Seen latest answers with the user's own prediction; e = |elicited - predicted|."""
    rows = seen_with(latest, "user_elicit_rating", "user_predict_rating")
    return rows.withColumn(
        "e", F.abs(F.col("user_elicit_rating") - F.col("user_predict_rating"))
    )


def error_profile(rows: DataFrame, key: str, certainty: str = "user_certainty") -> DataFrame:
    """Per-``key`` count, MAE, spread, worst error, certainty and accuracy share of ``e``."""
    e = F.col("e")
    n = F.count(F.lit(1))
    return rows.groupBy(key).agg(
        n.alias("rated_movies_count"),
        C.r(F.avg(e), 4).alias("mean_absolute_error"),
        C.r(F.stddev_samp(e), 4).alias("stddev_error"),
        C.r(F.max(e), 1).alias("max_error"),
        C.r(F.avg(certainty), 4).alias("avg_certainty"),
        C.pct(count_if(e <= 0.5), n).alias("pct_accurate_predictions"),
    )


def user_belief_accuracy(latest: DataFrame) -> DataFrame:
    """How well each user predicts the rating they then give."""
    return error_profile(user_prediction_rows(latest), "user_id")


def elicitation_source_summary(
    elicitation: DataFrame, latest: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """Response mix, certainty and accuracy of latest answers per strategy.

    Every elicitation row (repeats included) joins the latest answers of the
    same movie and month; NULL keys never match.  ``by`` adds grouping keys
    in front of the strategy (``("month_idx",)`` gives one row per month).
    """
    label = F.col("is_seen_label")
    seen = label == "seen"
    both = seen & F.col("user_predict_rating").isNotNull() & F.col("user_elicit_rating").isNotNull()
    offered = elicitation.select("movie_id", "month_idx", "source_label")
    joined = offered.join(latest, ["movie_id", "month_idx"], "inner")
    keys = [*by, "source_label"]
    stats = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_belief_records"),
        F.count_distinct("user_id").alias("distinct_users"),
        count_if(seen).alias("seen_count"),
        count_if(label == "not_seen").alias("not_seen_count"),
        count_if(label == "no_response").alias("no_response_count"),
        C.r(F.avg("user_predict_rating"), 4).alias("avg_predict_rating"),
        C.r(F.avg("user_certainty"), 4).alias("avg_certainty"),
        C.r(F.avg(F.when(seen, F.col("user_elicit_rating"))), 4).alias("avg_actual_rating"),
        C.r(F.avg("system_predict_rating"), 4).alias("avg_system_pred"),
        C.r(
            F.avg(F.when(both, F.abs(F.col("user_predict_rating") - F.col("user_elicit_rating")))), 4
        ).alias("avg_user_prediction_mae"),
    )
    # A second exact distinct count in the grouping above would make Spark
    # triple the joined rows; answered movies come from the offered rows that
    # have any latest answer, a semi-join against distinct (movie, month) keys.
    answered = latest.select("movie_id", "month_idx").distinct()
    movies = (
        offered.join(answered, ["movie_id", "month_idx"], "left_semi")
        .groupBy(*keys)
        .agg(F.count_distinct("movie_id").alias("distinct_movies"))
    )
    return stats.join(movies, keys, "inner").select(*keys, *SOURCE_SUMMARY_COLUMNS)


# Reference SQL (DuckDB) ------------------------------------------------------

# Aggregates of the strategy summary over the joined answers (es_join below).
SOURCE_SUMMARY_AGGREGATES_SQL = f"""count(*) AS total_belief_records, count(DISTINCT movie_id) AS distinct_movies,
         count(DISTINCT user_id) AS distinct_users,
         count(CASE WHEN is_seen_label = 'seen' THEN 1 END) AS seen_count,
         count(CASE WHEN is_seen_label = 'not_seen' THEN 1 END) AS not_seen_count,
         count(CASE WHEN is_seen_label = 'no_response' THEN 1 END) AS no_response_count,
         {_r('avg(user_predict_rating)', 4)} AS avg_predict_rating,
         {_r('avg(user_certainty)', 4)} AS avg_certainty,
         {_r("avg(CASE WHEN is_seen_label = 'seen' THEN user_elicit_rating END)", 4)} AS avg_actual_rating,
         {_r('avg(system_predict_rating)', 4)} AS avg_system_pred,
         {_r("avg(CASE WHEN is_seen_label = 'seen' AND user_predict_rating IS NOT NULL AND user_elicit_rating IS NOT NULL THEN abs(user_predict_rating - user_elicit_rating) END)", 4)}
           AS avg_user_prediction_mae"""

GOLD_CTES_SQL = SILVER_CTES_SQL + f"""
, genre_join AS (
  SELECT r.*, m.genre FROM clean_ratings r
  JOIN (SELECT movie_id, genre FROM clean_movies WHERE genre IS NOT NULL) m ON r.movie_id = m.movie_id
)
, genre_ratings AS (
  SELECT genre, count(*) AS total_ratings, count(DISTINCT movie_id) AS distinct_movies,
         count(DISTINCT user_id) AS distinct_users, {_r('avg(rating)', 4)} AS avg_rating,
         {_r('min(rating)', 1)} AS min_rating, {_r('max(rating)', 1)} AS max_rating,
         {_r('stddev_samp(rating)', 4)} AS stddev_rating,
         {_r('CAST(count(CASE WHEN rating >= 4.0 THEN 1 END) AS DOUBLE) * 100.0 / count(*)', 2)} AS pct_high_ratings
  FROM genre_join GROUP BY genre
)
, sys_rows AS (
  SELECT *, system_predict_rating - user_elicit_rating AS d FROM latest_beliefs
  WHERE is_seen_label = 'seen' AND system_predict_rating IS NOT NULL AND user_elicit_rating IS NOT NULL
)
, sys_metrics AS (
  SELECT movie_id, count(*) AS record_count, count(DISTINCT user_id) AS distinct_users,
         {_r('avg(system_predict_rating)', 4)} AS avg_system_pred,
         {_r('avg(user_elicit_rating)', 4)} AS avg_actual_rating, avg(abs(d)) AS mae_raw,
         {_r('stddev_samp(abs(d))', 4)} AS stddev_error, {_r('avg(d)', 4)} AS mean_bias
  FROM sys_rows GROUP BY movie_id HAVING count(*) >= 5
)
, system_vs_actual AS (
  SELECT s.movie_id, record_count, distinct_users, avg_system_pred, avg_actual_rating,
         {_r('mae_raw', 4)} AS mae, stddev_error, mean_bias,
         CASE WHEN mae_raw <= 0.5 THEN 'good' WHEN mae_raw <= 1.0 THEN 'fair' ELSE 'poor' END
           AS prediction_quality,
         t.title, t.year_movie
  FROM sys_metrics s
  LEFT JOIN (SELECT DISTINCT movie_id, title, year_movie FROM clean_movies) t ON s.movie_id = t.movie_id
)
, user_rows AS (
  SELECT *, abs(user_elicit_rating - user_predict_rating) AS e FROM latest_beliefs
  WHERE is_seen_label = 'seen' AND user_elicit_rating IS NOT NULL AND user_predict_rating IS NOT NULL
)
, user_belief_accuracy AS (
  SELECT user_id, count(*) AS rated_movies_count, {_r('avg(e)', 4)} AS mean_absolute_error,
         {_r('stddev_samp(e)', 4)} AS stddev_error, {_r('max(e)', 1)} AS max_error,
         {_r('avg(user_certainty)', 4)} AS avg_certainty,
         {_r('CAST(count(CASE WHEN e <= 0.5 THEN 1 END) AS DOUBLE) * 100.0 / count(*)', 2)} AS pct_accurate_predictions
  FROM user_rows GROUP BY user_id
)
, es_join AS (
  SELECT e.source_label, b.* FROM clean_elicitation_set e
  JOIN latest_beliefs b ON e.movie_id = b.movie_id AND e.month_idx = b.month_idx
)
, elicitation_source_summary AS (
  SELECT source_label, {SOURCE_SUMMARY_AGGREGATES_SQL}
  FROM es_join GROUP BY source_label
)
"""

GENRE_RATINGS_SQL = GOLD_CTES_SQL + "SELECT * FROM genre_ratings"
SYSTEM_VS_ACTUAL_SQL = GOLD_CTES_SQL + "SELECT * FROM system_vs_actual"
USER_BELIEF_ACCURACY_SQL = GOLD_CTES_SQL + "SELECT * FROM user_belief_accuracy"
ELICITATION_SOURCE_SUMMARY_SQL = GOLD_CTES_SQL + "SELECT * FROM elicitation_source_summary"
