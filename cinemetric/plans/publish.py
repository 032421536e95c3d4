"""Tables for SQL users and dashboards: every layer by name, all charts from one state."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetric.operators.relational import union_all
from cinemetric.plans import layers, reports
from cinemetric.sources.tables import publish_table, read_table, write_and_read

BRONZE_NAMES = {
    "movies": "br_movies",
    "rating_history": "br_user_rating_history",
    "additional_ratings": "br_ratings_for_additional_users",
    "beliefs": "br_belief_data",
    "elicitation_set": "br_movie_elicitation_set",
    "recommendations": "br_user_recommendation_history",
}


def column_profile(df: DataFrame, schema: str, name: str) -> DataFrame:
    """One row per column of a table: its place and type, all rows and NULLs."""
    counts = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)])
    columns = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(kind).alias("data_type"), F.col(f"n{i}").alias("n"))
            for i, (c, kind) in enumerate(df.dtypes)
        ]
    )
    return counts.select("rows", F.explode(columns).alias("c")).select(
        F.lit(schema).alias("schema_name"), F.lit(name).alias("table_name"), "c.column_name", "c.position", "c.data_type",
        F.col("rows").alias("row_count"), (F.col("rows") - F.col("c.n")).alias("null_count"),
    )


def publish_layers(raw: Callable[[str], DataFrame], root: str) -> DataFrame:
    """Store all bronze, silver and gold tables by name; profile their columns.

    Later layers are built from the published earlier ones.
    """
    bronze = {feed: publish_table(raw(feed), root, "01_bronze", name) for feed, name in BRONZE_NAMES.items()}
    silver = {
        name: publish_table(df, root, "02_silver", name.replace("clean_", "stg_")) for name, df in layers.silver_frames(bronze.__getitem__).items()
    }
    latest = write_and_read(layers.silver.latest_beliefs(silver["clean_beliefs"]), root, "work", "latest_beliefs")
    gold = {name: publish_table(df, root, "03_gold", f"gold_{name}") for name, df in layers.mart_frames(silver, latest).items()}
    return union_all(
        [column_profile(bronze[feed], "01_bronze", name) for feed, name in BRONZE_NAMES.items()]
        + [column_profile(df, "02_silver", name.replace("clean_", "stg_")) for name, df in silver.items()]
        + [column_profile(df, "03_gold", f"gold_{name}") for name, df in gold.items()]
    )


def _measures(df: DataFrame, dataset: str, label: str) -> DataFrame:
    """The numeric columns of a dataset as rows of dataset, label, measure and value."""
    names = [f.name for f in df.schema if isinstance(f.dataType, T.NumericType) and f.name not in (label, "year_movie")]
    numbers = df.select(F.col(label).cast("string").alias("label"), *[F.col(c).cast("double") for c in names])
    return numbers.unpivot("label", names, "measure", "value").select(F.lit(dataset).alias("dataset"), "label", "measure", "value")


def refresh_dashboard(marts: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Store the marts, then all seven chart datasets built from them; return the datasets' numbers."""
    genres, system, sources = (
        write_and_read(marts[name], root, "gold", name) for name in ("genre_ratings", "system_vs_actual", "elicitation_source_summary")
    )
    datasets = {
        "bias_by_source": (reports.bias_by_source(sources), "source_label"),
        "quality_distribution": (reports.quality_distribution(system), "prediction_quality"),
        "movie_error_table": (system.select("movie_id", *reports.ERROR_COLUMNS), "movie_id"),
        "beliefs_by_source": (reports.beliefs_by_source(sources), "source_label"),
        "genre_heatmap": (reports.genre_heatmap(genres), "genre"),
        "genre_volume_quality": (reports.genre_volume_quality(genres), "genre"),
    }
    shown = [_measures(write_and_read(df, root, "dashboard", name), name, label) for name, (df, label) in datasets.items()]
    responses = write_and_read(reports.engagement_breakdown(sources), root, "dashboard", "engagement_breakdown")
    shown.append(
        responses.select(
            F.lit("engagement_breakdown").alias("dataset"), F.col("source_label").alias("label"),
            F.col("response_type").alias("measure"), F.col("count").cast("double").alias("value"),
        )
    )
    return union_all(shown).distinct()  # a movie listed under several titles has the same numbers under each
