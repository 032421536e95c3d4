"""Movie dimension: the newest delivered version of each catalogue entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.operators.relational import latest_per_key, well_formed
from cinemetric.plans.silver import SILVER_CTES_SQL

DIMENSION_COLUMNS = ["movie_id", "title", "genres", "file_name", "load_ts"]
# Which delivered row of a movie wins: latest file (load time, then name),
# then the greatest title and genres of that file, NULL lowest.
DIMENSION_ORDER = ["load_ts", "file_name", "title", "genres"]


def delivered_movies(raw: DataFrame) -> DataFrame:
    """Well-formed catalogue rows with a movie id, as dimension candidates."""
    return (
        well_formed(raw)
        .where(F.col("movieId").isNotNull())
        .select(F.col("movieId").alias("movie_id"), "title", "genres", "file_name", "load_ts")
    )


def merge_movie_dimension(delivered: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert delivered catalogue rows into ``current`` (or build it anew).

    The winner rule is a maximum, so merging file by file in load order and
    merging everything at once give the same dimension.
    """
    rows = delivered if current is None else current.select(*DIMENSION_COLUMNS).unionByName(delivered)
    return latest_per_key(rows, ["movie_id"], DIMENSION_ORDER)


def movie_dimension_history(delivered: DataFrame) -> DataFrame:
    """Every version of each movie's title and genres with the time it was valid.

    Files apply in order of load time and name.  A file that repeats a movie's
    current texts changes nothing; any other opens a new version.  A movie has
    at most one row per file, so no window partition outgrows the file count.
    """
    file = Window.partitionBy("movie_id").orderBy("load_ts", "file_name")
    states = delivered.groupBy("movie_id", "load_ts", "file_name").agg(F.max(F.struct("title", "genres")).alias("state"))
    opened = states.withColumn("before", F.lag("state").over(file)).where(~F.col("state").eqNullSafe(F.col("before")))
    return opened.select(
        "movie_id",
        F.row_number().over(file).alias("version"),
        "state.title",
        "state.genres",
        F.col("load_ts").alias("valid_from"),
        F.lead("load_ts").over(file).alias("valid_to"),
    )


# Reference SQL (DuckDB), to follow the cleaning CTEs -------------------------

DIMENSION_CTE_SQL = """
, movie_dimension AS (
  SELECT movie_id, title, genres, file_name, load_ts FROM (
    SELECT movieId AS movie_id, title, genres, file_name, load_ts,
           row_number() OVER (PARTITION BY movieId
                              ORDER BY load_ts DESC NULLS LAST, file_name DESC NULLS LAST,
                                       title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
    FROM movies WHERE _rescued_data IS NULL AND movieId IS NOT NULL)
  WHERE rn = 1
)
"""

MERGE_MOVIE_DIMENSION_SQL = SILVER_CTES_SQL + DIMENSION_CTE_SQL + "SELECT * FROM movie_dimension"
MOVIE_DIMENSION_HISTORY_SQL = """
WITH states AS (
  SELECT movieId AS movie_id, load_ts, file_name, title, genres,
         row_number() OVER (PARTITION BY movieId, load_ts, file_name ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
  FROM movies WHERE _rescued_data IS NULL AND movieId IS NOT NULL
),
changes AS (
  SELECT *, row_number() OVER w AS nth, lag(title) OVER w AS old_title, lag(genres) OVER w AS old_genres
  FROM states WHERE rn = 1 WINDOW w AS (PARTITION BY movie_id ORDER BY load_ts, file_name)
)
SELECT movie_id, CAST(row_number() OVER v AS INTEGER) AS version, title, genres, load_ts AS valid_from, lead(load_ts) OVER v AS valid_to
FROM changes WHERE nth = 1 OR title IS DISTINCT FROM old_title OR genres IS DISTINCT FROM old_genres
WINDOW v AS (PARTITION BY movie_id ORDER BY load_ts, file_name)
"""
