"""Cleaning jobs: bronze feeds to typed silver tables.

Every job first drops the lines ingestion flagged as malformed, then types and
renames the columns.  None removes duplicates; repeated and re-delivered lines
stay, as the marts define their counts over the rows as delivered.  All of it
is row-local work (no shuffle) except the latest-answer pick.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions import columns as C
from cinemetric.operators.relational import latest_per_key, tagged, union_all, well_formed

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "rated_date", "source_table"]
BELIEF_COLUMNS = [
    "user_id",
    "movie_id",
    "is_seen_label",
    "watch_date",
    "user_elicit_rating",
    "user_predict_rating",
    "system_predict_rating",
    "user_certainty",
    "recorded_at",
    "month_idx",
    "source_group",
]

# Order that decides the latest answer of a user about a movie: newest time
# first, then the other columns, each descending with NULL last.
LATEST_BELIEF_ORDER = [
    "recorded_at",
    "is_seen_label",
    "watch_date",
    "user_elicit_rating",
    "user_predict_rating",
    "system_predict_rating",
    "user_certainty",
    "month_idx",
    "source_group",
]


def clean_movies(raw: DataFrame) -> DataFrame:
    """One row per movie and genre, year split from the title, IMAX flagged.

    ``IMAX`` and ``(no genres listed)`` are dropped from the genre list; a
    movie left with no genre (or a NULL list) keeps one row with NULL genre.
    Repeated genres give repeated rows.
    """
    movies = well_formed(raw).select(
        F.col("movieId").alias("movie_id"),
        C.title_without_year(F.col("title")).alias("title"),
        C.year_of_title(F.col("title")).alias("year_movie"),
        C.genre_list(F.col("genres")).alias("_genres"),
    )
    kept = F.filter(F.col("_genres"), lambda g: ~g.isin(*C.NON_GENRES))
    return movies.select(
        "movie_id",
        "title",
        "year_movie",
        F.array_contains(F.col("_genres"), "IMAX").alias("is_imax"),
        F.explode_outer(F.when(F.size(kept) > 0, kept)).alias("genre"),
    )


def _typed_ratings(raw: DataFrame, tag: str, carry: Sequence[str]) -> DataFrame:
    rows = well_formed(raw).select(
        F.col("userId").alias("user_id"),
        F.col("movieId").alias("movie_id"),
        C.lenient_double(F.col("rating")).alias("rating"),
        C.lenient_epoch_seconds(F.col("tstamp")).alias("rated_at"),
        *carry,
    )
    return tagged(rows.where(F.col("rating").isNotNull()), "source_table", tag)


def clean_ratings(history: DataFrame, additional: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Both rating feeds as one typed table, tagged with the feed of each row.

    Rows whose rating is not a number are dropped; no range check is applied.
    A rating time that is not whole seconds becomes NULL.  ``carry`` names
    bronze columns (such as ``load_ts``) to keep at the end.
    """
    both = union_all(
        [
            _typed_ratings(history, C.RATING_FEED_TAGS[0], carry),
            _typed_ratings(additional, C.RATING_FEED_TAGS[1], carry),
        ]
    )
    return both.withColumn("rated_date", C.utc_date(F.col("rated_at"))).select(*RATING_COLUMNS, *carry)


def clean_beliefs(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed survey answers with the seen code labelled and the watch date parsed (``carry`` as above)."""
    month = "month_idx" if "month_idx" in raw.columns else "movie_idx"
    return well_formed(raw).select(
        F.col("userId").cast("bigint").alias("user_id"),
        F.col("movieId").cast("bigint").alias("movie_id"),
        C.label_code(F.col("isSeen"), C.SEEN_LABELS).alias("is_seen_label"),
        C.lenient_date(F.col("watchDate")).alias("watch_date"),
        F.col("userElicitRating").cast("double").alias("user_elicit_rating"),
        F.col("userPredictRating").cast("double").alias("user_predict_rating"),
        F.col("systemPredictRating").cast("double").alias("system_predict_rating"),
        F.col("userCertainty").cast("int").alias("user_certainty"),
        C.epoch_to_timestamp(F.col("tstamp").cast("bigint")).alias("recorded_at"),
        F.col(month).cast("int").alias("month_idx"),
        F.col("source").cast("int").alias("source_group"),
        *carry,
    )


def clean_elicitation_set(raw: DataFrame) -> DataFrame:
    """Typed monthly elicitation set with each strategy code labelled."""
    return well_formed(raw).select(
        F.col("movieId").cast("bigint").alias("movie_id"),
        F.col("month_idx").cast("int").alias("month_idx"),
        C.label_code(F.col("source"), C.STRATEGY_LABELS).alias("source_label"),
        C.epoch_to_timestamp(F.col("tstamp").cast("bigint")).alias("presented_at"),
    )


def clean_recommendations(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed recommendation log with epoch times converted (``carry`` as above)."""
    return well_formed(raw).select(
        F.col("userId").cast("bigint").alias("user_id"),
        F.col("movieId").cast("bigint").alias("movie_id"),
        F.col("predictedRating").cast("double").alias("predicted_rating"),
        C.epoch_to_timestamp(F.col("tstamp").cast("bigint")).alias("recommended_at"),
        *carry,
    )


def latest_beliefs(beliefs: DataFrame) -> DataFrame:
    """Each user's latest answer per movie (NULL ids form their own keys).

    The pick happens before any filter, so a newer non-response hides an
    older rating.
    """
    return latest_per_key(beliefs, ["user_id", "movie_id"], LATEST_BELIEF_ORDER)


# Reference SQL (DuckDB) ------------------------------------------------------
# The same cleaning written as SQL over the bronze tables (views named after
# the feeds).  Other modules append their own SELECT to these CTEs.


def sql_round(expr: str, places: int) -> str:
    """Half-up rounding of a double in DuckDB, through its shortest decimal text."""
    return (
        f"(CASE WHEN isfinite({expr}) THEN "
        f"round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), {places})::DOUBLE "
        f"ELSE {expr} END)"
    )


_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"
_EPOCH = "CASE WHEN {0} BETWEEN -9223372036854 AND 9223372036854 THEN to_timestamp({0}) END"

SILVER_CTES_SQL = f"""
WITH
clean_movies AS (
  SELECT movie_id, title, year_movie, is_imax,
         UNNEST(CASE WHEN len(kept) > 0 THEN kept ELSE [NULL::VARCHAR] END) AS genre
  FROM (
    SELECT movieId AS movie_id,
           trim(regexp_replace(title, '\\s*\\([0-9]{{4}}\\)\\s*$', '')) AS title,
           CAST(NULLIF(regexp_extract(title, '\\(([0-9]{{4}})\\)', 1), '') AS INTEGER) AS year_movie,
           list_contains(string_split(genres, '|'), 'IMAX') AS is_imax,
           list_filter(string_split(genres, '|'), lambda g: g NOT IN ('IMAX', '(no genres listed)')) AS kept
    FROM movies WHERE _rescued_data IS NULL)
),
rating_rows AS (
  SELECT userId, movieId, {_TRIM.format('rating')} AS rt, {_TRIM.format('tstamp')} AS tt,
         'rating_history' AS source_table
  FROM rating_history WHERE _rescued_data IS NULL
  UNION ALL
  SELECT userId, movieId, {_TRIM.format('rating')}, {_TRIM.format('tstamp')}, 'additional_rating'
  FROM additional_ratings WHERE _rescued_data IS NULL
),
rating_typed AS (
  SELECT userId AS user_id, movieId AS movie_id,
         CASE WHEN regexp_matches(rt, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                OR regexp_matches(lower(rt), '^(nan|[+-]?infinity)$')
              THEN TRY_CAST(rt AS DOUBLE) END AS rating,
         CASE WHEN regexp_matches(tt, '^[+-]?[0-9]+$') THEN TRY_CAST(tt AS BIGINT) END AS secs,
         source_table
  FROM rating_rows
),
clean_ratings AS (
  SELECT user_id, movie_id, rating, {_EPOCH.format('secs')} AS rated_at,
         CASE WHEN secs BETWEEN -9223372036854 AND 9223372036854
              THEN DATE '1970-01-01' + CAST(floor(secs / 86400) AS INTEGER) END AS rated_date,
         source_table
  FROM rating_typed WHERE rating IS NOT NULL
),
clean_beliefs AS (
  SELECT userId AS user_id, movieId AS movie_id,
         CASE isSeen WHEN 1 THEN 'seen' WHEN 0 THEN 'not_seen' WHEN -1 THEN 'no_response'
              ELSE 'unknown' END AS is_seen_label,
         CASE WHEN regexp_matches(wd, '^[0-9]{{4}}$') THEN TRY_CAST(wd || '-01-01' AS DATE)
              WHEN regexp_matches(wd, '^[0-9]{{4}}-[0-9]{{2}}$') THEN TRY_CAST(wd || '-01' AS DATE)
              WHEN regexp_matches(wd, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(wd AS DATE)
         END AS watch_date,
         userElicitRating AS user_elicit_rating, userPredictRating AS user_predict_rating,
         systemPredictRating AS system_predict_rating, userCertainty AS user_certainty,
         {_EPOCH.format('tstamp')} AS recorded_at, month_idx, source AS source_group
  FROM (SELECT *, {_TRIM.format('watchDate')} AS wd FROM beliefs) WHERE _rescued_data IS NULL
),
clean_elicitation_set AS (
  SELECT movieId AS movie_id, month_idx,
         CASE source WHEN 1 THEN 'popularity' WHEN 2 THEN 'highly_rated' WHEN 3 THEN 'popular_recent'
              WHEN 4 THEN 'trending' WHEN 5 THEN 'serendipity' ELSE 'unknown' END AS source_label,
         {_EPOCH.format('tstamp')} AS presented_at
  FROM elicitation_set WHERE _rescued_data IS NULL
),
clean_recommendations AS (
  SELECT userId AS user_id, movieId AS movie_id, predictedRating AS predicted_rating,
         {_EPOCH.format('tstamp')} AS recommended_at
  FROM recommendations WHERE _rescued_data IS NULL
),
latest_beliefs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, movie_id
      ORDER BY recorded_at DESC NULLS LAST, is_seen_label DESC NULLS LAST, watch_date DESC NULLS LAST,
               user_elicit_rating DESC NULLS LAST, user_predict_rating DESC NULLS LAST,
               system_predict_rating DESC NULLS LAST, user_certainty DESC NULLS LAST,
               month_idx DESC NULLS LAST, source_group DESC NULLS LAST) AS rn
    FROM clean_beliefs) WHERE rn = 1
)
"""

CLEAN_MOVIES_SQL = SILVER_CTES_SQL + "SELECT * FROM clean_movies"
CLEAN_RATINGS_SQL = SILVER_CTES_SQL + "SELECT * FROM clean_ratings"
CLEAN_BELIEFS_SQL = SILVER_CTES_SQL + "SELECT * FROM clean_beliefs"
CLEAN_ELICITATION_SET_SQL = SILVER_CTES_SQL + "SELECT * FROM clean_elicitation_set"
CLEAN_RECOMMENDATIONS_SQL = SILVER_CTES_SQL + "SELECT * FROM clean_recommendations"
LATEST_BELIEFS_SQL = SILVER_CTES_SQL + "SELECT * FROM latest_beliefs"
