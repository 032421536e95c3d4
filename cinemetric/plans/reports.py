"""Dashboard datasets and the analyses built on the marts.

Each function takes a mart (a small table: one row per genre, movie or
strategy) and projects, reshapes or ranks it.  Top-k lists sort with
``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k merged on
one task, so it never sorts the whole mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions import columns as C
from cinemetric.plans.gold import GOLD_CTES_SQL, SOURCE_SUMMARY_AGGREGATES_SQL
from cinemetric.plans.silver import sql_round as _r

ERROR_COLUMNS = [
    "title", "year_movie", "mae", "avg_system_pred", "avg_actual_rating", "mean_bias", "prediction_quality", "record_count",
]
RESPONSE_TYPES = [("Seen", "seen_count"), ("Not Seen", "not_seen_count"), ("No Response", "no_response_count")]


def bias_by_source(summary: DataFrame) -> DataFrame:
    """System prediction against actual rating per strategy."""
    return summary.select("source_label", "avg_system_pred", "avg_actual_rating")


def quality_distribution(system: DataFrame) -> DataFrame:
    """Number of per-movie rows in each prediction quality tier present."""
    return system.groupBy("prediction_quality").agg(F.count(F.lit(1)).alias("movie_count"))


def _error_order() -> list:
    return [F.asc("mae"), F.asc("movie_id"), F.asc_nulls_first("title")]


def movie_error_table(system: DataFrame, page: int = 0, page_size: int = 25) -> DataFrame:
    """One page of the per-movie error table, lowest error first."""
    ordered = system.orderBy(*_error_order())
    return ordered.offset(page * page_size).limit(page_size).select(*ERROR_COLUMNS)


def beliefs_by_source(summary: DataFrame) -> DataFrame:
    """Answers collected per strategy, largest first."""
    return summary.select("source_label", "total_belief_records").orderBy(
        F.desc("total_belief_records"), F.asc("source_label")
    )


def engagement_breakdown(summary: DataFrame) -> DataFrame:
    """Seen, not-seen and no-response counts per strategy, as three rows each."""
    renamed = summary.select(
        "source_label", *[F.col(src).alias(name) for name, src in RESPONSE_TYPES]
    )
    return renamed.unpivot(
        "source_label", [name for name, _ in RESPONSE_TYPES], "response_type", "count"
    )


def genre_heatmap(genres: DataFrame) -> DataFrame:
    """Spread and share of high ratings per genre."""
    return genres.select("stddev_rating", "genre", "pct_high_ratings")


def genre_volume_quality(genres: DataFrame) -> DataFrame:
    """Rating volume against average rating per genre."""
    return genres.select("genre", "total_ratings", "avg_rating")


def best_worst_movies(system: DataFrame, k: int = 10) -> DataFrame:
    """The k movies with the lowest and the k with the highest error.

    Ties go to the lower movie id, then the title (NULL first); a movie can
    be in both groups.
    """
    columns = ["movie_id", "title", "year_movie", "mae", "record_count", "prediction_quality"]
    tie = [F.asc("movie_id"), F.asc_nulls_first("title")]
    best = system.orderBy(F.asc("mae"), *tie).limit(k)
    worst = system.orderBy(F.desc("mae"), *tie).limit(k)

    def ranked(df: DataFrame, group: str, first) -> DataFrame:
        # The frame holds at most k rows, so one window partition is fine.
        w = Window.orderBy(first, *tie)
        return df.select(
            F.lit(group).alias("group"), F.row_number().over(w).alias("rank"), *columns
        )

    return ranked(best, "best", F.asc("mae")).unionByName(ranked(worst, "worst", F.desc("mae")))


def engagement_share(breakdown: DataFrame) -> DataFrame:
    """Each response type as a percentage of its strategy's three counts."""
    total = F.sum("count").over(Window.partitionBy("source_label"))
    return breakdown.select(
        "source_label",
        "response_type",
        "count",
        C.pct(F.col("count"), F.when(total != 0, total)).alias("pct"),
    )


def genre_quadrants(genres: DataFrame) -> DataFrame:
    """Place each genre against the median volume and median rating.

    A genre below the median volume but above the median rating is a sleeper
    hit.  Each median is a scalar subquery over the mart, evaluated once.
    """
    rating = F.col("avg_rating")
    usable = F.when(rating.isNotNull() & ~F.isnan(rating), rating)
    median_volume = genres.agg(F.median("total_ratings")).scalar()
    median_rating = genres.agg(F.median(usable)).scalar()
    above_volume = F.col("total_ratings") > median_volume
    above_rating = F.when(usable.isNotNull(), rating > median_rating)
    return genres.select(
        "genre",
        "total_ratings",
        "avg_rating",
        above_volume.alias("above_median_volume"),
        above_rating.alias("above_median_rating"),
        (~above_volume & above_rating).alias("is_sleeper_hit"),
    )


def reliable_raters(accuracy: DataFrame, max_mae: float = 0.5, min_movies: int = 5) -> DataFrame:
    """Users with low prediction error backed by enough rated movies."""
    return accuracy.where(
        (F.col("mean_absolute_error") <= max_mae) & (F.col("rated_movies_count") >= min_movies)
    )


# Reference SQL (DuckDB) ------------------------------------------------------

_ENGAGEMENT_CTE = """
, engagement_breakdown AS (
  SELECT source_label, 'Seen' AS response_type, seen_count AS count FROM elicitation_source_summary
  UNION ALL
  SELECT source_label, 'Not Seen', not_seen_count FROM elicitation_source_summary
  UNION ALL
  SELECT source_label, 'No Response', no_response_count FROM elicitation_source_summary
)
"""

BIAS_BY_SOURCE_SQL = GOLD_CTES_SQL + (
    "SELECT source_label, avg_system_pred, avg_actual_rating FROM elicitation_source_summary"
)
QUALITY_DISTRIBUTION_SQL = GOLD_CTES_SQL + (
    "SELECT prediction_quality, count(*) AS movie_count FROM system_vs_actual GROUP BY prediction_quality"
)
MOVIE_ERROR_TABLE_SQL = GOLD_CTES_SQL + """
SELECT title, year_movie, mae, avg_system_pred, avg_actual_rating, mean_bias, prediction_quality, record_count
FROM system_vs_actual ORDER BY mae, movie_id, title NULLS FIRST LIMIT 25 OFFSET 0
"""
BELIEFS_BY_SOURCE_SQL = GOLD_CTES_SQL + """
SELECT source_label, total_belief_records FROM elicitation_source_summary
ORDER BY total_belief_records DESC, source_label
"""
ENGAGEMENT_BREAKDOWN_SQL = GOLD_CTES_SQL + _ENGAGEMENT_CTE + "SELECT * FROM engagement_breakdown"
GENRE_HEATMAP_SQL = GOLD_CTES_SQL + "SELECT stddev_rating, genre, pct_high_ratings FROM genre_ratings"
GENRE_VOLUME_QUALITY_SQL = GOLD_CTES_SQL + "SELECT genre, total_ratings, avg_rating FROM genre_ratings"
BEST_WORST_MOVIES_SQL = GOLD_CTES_SQL + """
SELECT * FROM (
  SELECT 'best' AS "group",
         CAST(row_number() OVER (ORDER BY mae, movie_id, title NULLS FIRST) AS INTEGER) AS rank,
         movie_id, title, year_movie, mae, record_count, prediction_quality
  FROM system_vs_actual) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'worst' AS "group",
         CAST(row_number() OVER (ORDER BY mae DESC, movie_id, title NULLS FIRST) AS INTEGER) AS rank,
         movie_id, title, year_movie, mae, record_count, prediction_quality
  FROM system_vs_actual) WHERE rank <= 10
"""
ENGAGEMENT_SHARE_SQL = GOLD_CTES_SQL + _ENGAGEMENT_CTE + f"""
SELECT source_label, response_type, count,
       {_r('CAST(count AS DOUBLE) * 100.0 / NULLIF(sum(count) OVER (PARTITION BY source_label), 0)', 2)} AS pct
FROM engagement_breakdown
"""
GENRE_QUADRANTS_SQL = GOLD_CTES_SQL + """
, medians AS (
  SELECT median(total_ratings) AS mv,
         median(CASE WHEN NOT isnan(avg_rating) THEN avg_rating END) AS mr
  FROM genre_ratings
)
SELECT genre, total_ratings, avg_rating,
       total_ratings > mv AS above_median_volume,
       CASE WHEN avg_rating IS NOT NULL AND NOT isnan(avg_rating) THEN avg_rating > mr END AS above_median_rating,
       (NOT (total_ratings > mv))
         AND (CASE WHEN avg_rating IS NOT NULL AND NOT isnan(avg_rating) THEN avg_rating > mr END)
         AS is_sleeper_hit
FROM genre_ratings, medians
"""
RELIABLE_RATERS_SQL = GOLD_CTES_SQL + """
SELECT * FROM user_belief_accuracy WHERE mean_absolute_error <= 0.5 AND rated_movies_count >= 5
"""
STRATEGY_SUMMARY_BY_MONTH_SQL = GOLD_CTES_SQL + f"""
SELECT month_idx, source_label, {SOURCE_SUMMARY_AGGREGATES_SQL}
FROM es_join GROUP BY month_idx, source_label
"""
