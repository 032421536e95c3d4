"""The whole job in layer order: ingest, rebuild silver and gold, check quality.

A lake folder holds ``bronze/<feed>`` (streamed in), ``checkpoints/<feed>``,
and the ``silver``, ``work`` and ``gold`` tables.  Every model is rebuilt
even when a rule fails; the rules only report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cinemetric.operators import quality
from cinemetric.plans import layers
from cinemetric.session import prepare_session
from cinemetric.sources.feeds import FEEDS
from cinemetric.streaming.ingest import finish_ingest, read_bronze_dir, run_report, start_ingest


def bronze_dir(lake: str, feed: str) -> str:
    return f"{lake}/bronze/{feed}"


def ingest_all_feeds(spark: SparkSession, landing_dirs: Mapping[str, str], lake: str) -> DataFrame:
    """Refresh all six bronze tables from their landing folders, one checkpoint each.

    The six streams run concurrently and share the cluster.  Returns per
    feed the lines, malformed lines and files this run added.
    """
    prepare_session(spark)
    started = {
        feed: start_ingest(spark, feed, landing_dirs[feed], bronze_dir(lake, feed), f"{lake}/checkpoints/{feed}")
        for feed in FEEDS
    }
    runs = [finish_ingest(spark, feed, *started[feed], bronze_dir(lake, feed)) for feed in FEEDS]
    return run_report(spark, runs)


def bronze_reader(spark: SparkSession, lake: str):
    return lambda feed: read_bronze_dir(spark, feed, bronze_dir(lake, feed))


def full_refresh(spark: SparkSession, landing_dirs: Mapping[str, str], lake: str) -> DataFrame:
    """Ingest new landing files, rebuild silver then gold, evaluate the 38 rules."""
    ingest_all_feeds(spark, landing_dirs, lake)  # all files are in once it returns; its report would read them again
    layers.build_silver(bronze_reader(spark, lake), lake)
    layers.build_gold(spark, lake)
    return quality.quality_report(layers.built_tables(spark, lake))


# Reference SQL (DuckDB) ------------------------------------------------------

INGEST_ALL_FEEDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, count(*) AS lines_added, count(_rescued_data) AS rescued_lines, "
    f"count(DISTINCT file_name) AS files_added FROM {feed}"
    for feed in FEEDS
)
FULL_REFRESH_SQL = layers.QUALITY_REPORT_SQL
