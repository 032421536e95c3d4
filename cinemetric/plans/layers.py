"""Full rebuilds of the silver and gold layers, and the built-table checks.

Each layer is written in full as new versions, so a rerun replaces rather than
doubles its tables.  The gold build stores the latest answers once and
shares them among the three belief marts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators import quality
from cinemetric.operators.relational import union_all
from cinemetric.plans import gold, silver
from cinemetric.plans.gold import GOLD_CTES_SQL
from cinemetric.plans.silver import SILVER_CTES_SQL
from cinemetric.sources.tables import read_table, write_and_read, write_table

SILVER_TABLES = ["clean_movies", "clean_ratings", "clean_beliefs", "clean_elicitation_set", "clean_recommendations"]
MART_TABLES = ["genre_ratings", "system_vs_actual", "user_belief_accuracy", "elicitation_source_summary"]


def silver_frames(raw: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """The five cleaned tables from a function giving each bronze feed."""
    return {
        "clean_movies": silver.clean_movies(raw("movies")),
        "clean_ratings": silver.clean_ratings(raw("rating_history"), raw("additional_ratings")),
        "clean_beliefs": silver.clean_beliefs(raw("beliefs")),
        "clean_elicitation_set": silver.clean_elicitation_set(raw("elicitation_set")),
        "clean_recommendations": silver.clean_recommendations(raw("recommendations")),
    }


def mart_frames(tables: Mapping[str, DataFrame], latest: DataFrame) -> dict[str, DataFrame]:
    """The four marts from the cleaned tables and the latest answers."""
    return {
        "genre_ratings": gold.genre_ratings(tables["clean_movies"], tables["clean_ratings"]),
        "system_vs_actual": gold.system_vs_actual(latest, tables["clean_movies"]),
        "user_belief_accuracy": gold.user_belief_accuracy(latest),
        "elicitation_source_summary": gold.elicitation_source_summary(tables["clean_elicitation_set"], latest),
    }


def row_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: its name and number of rows."""
    return union_all(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
            for name, df in frames.items()
        ]
    )


def write_all(frames: Mapping[str, DataFrame], root: str, layer: str) -> dict[str, DataFrame]:
    """Overwrite several independent tables of one layer; return the stored tables.

    The writes are submitted as concurrent Spark jobs, so small tables do not
    leave the cluster idle while one of them finishes.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
        stored = {name: pool.submit(write_and_read, df, root, layer, name) for name, df in frames.items()}
        return {name: job.result() for name, job in stored.items()}


def build_silver(raw: Callable[[str], DataFrame], root: str) -> dict[str, DataFrame]:
    """Overwrite the five silver tables under ``root``; return the stored tables."""
    return write_all(silver_frames(raw), root, "silver")


def build_gold(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Overwrite the four marts under ``root`` from the stored silver tables."""
    tables = {name: read_table(spark, root, "silver", name) for name in SILVER_TABLES}
    latest = write_and_read(silver.latest_beliefs(tables["clean_beliefs"]), root, "work", "latest_beliefs")
    return write_all(mart_frames(tables, latest), root, "gold")


def built_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The stored silver and gold tables under ``root``, by query name."""
    out = {name: read_table(spark, root, "silver", name) for name in SILVER_TABLES}
    out.update({name: read_table(spark, root, "gold", name) for name in MART_TABLES})
    return out


def current_tables(spark: SparkSession, raw: Callable[[str], DataFrame], root: str, state: str) -> dict[str, DataFrame]:
    """The stored silver and gold tables under ``root``, rebuilt first unless they were built from ``state``.

    ``state`` describes the bronze files.  It is stored after a complete build, so one
    that stopped midway is done again.
    """
    try:
        built_from = read_table(spark, root, "work", "built_from").first()["state"]
    except FileNotFoundError:
        built_from = None
    if built_from != state:
        build_silver(raw, root)
        build_gold(spark, root)
        write_table(spark.range(1).select(F.lit(state).alias("state")), root, "work", "built_from")
    return built_tables(spark, root)


def unstored_tables(raw: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Silver and gold tables as plans over the bronze feeds, nothing stored."""
    tables = silver_frames(raw)
    tables.update(mart_frames(tables, silver.latest_beliefs(tables["clean_beliefs"])))
    return tables


# Reference SQL (DuckDB) ------------------------------------------------------


def _count_sql(names: list[str]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in names)


BUILD_SILVER_LAYER_SQL = SILVER_CTES_SQL + _count_sql(SILVER_TABLES)
BUILD_GOLD_LAYER_SQL = GOLD_CTES_SQL + _count_sql(MART_TABLES)
QUALITY_REPORT_SQL = GOLD_CTES_SQL + quality.report_sql()
CHECK_NOT_NULL_SQL = SILVER_CTES_SQL + "SELECT * FROM clean_ratings WHERE rated_at IS NULL"
CHECK_UNIQUE_SQL = GOLD_CTES_SQL + """
SELECT movie_id AS value, count(*) AS n FROM system_vs_actual WHERE movie_id IS NOT NULL
GROUP BY movie_id HAVING count(*) >= 2
"""
CHECK_ACCEPTED_VALUES_SQL = SILVER_CTES_SQL + """
SELECT source_label AS value, count(*) AS n FROM clean_elicitation_set
WHERE source_label IS NOT NULL
  AND source_label NOT IN ('popularity', 'highly_rated', 'popular_recent', 'trending', 'serendipity', 'unknown')
GROUP BY source_label
"""
