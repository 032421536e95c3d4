"""Incremental ingestion of landing CSV folders into bronze tables.

Each feed is a Structured Streaming query: a CSV file source with the feed's
declared schema (headers checked against it), malformed lines captured whole
in ``_rescued_data``, file lineage added from the hidden ``_metadata``
column, and Spark's own Parquet file sink.  The checkpoint remembers which
files were consumed, so a rerun adds nothing and a new file adds only its own
lines.  The sink lists the files of committed micro-batches in a log beside
the table, and batch and streaming readers follow that log: whatever a stopped
run left behind is never read, and a retried micro-batch counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetric.operators.relational import union_all
from cinemetric.session import path_exists, prepare_session
from cinemetric.sources.feeds import FEED_SCHEMAS, HEADER_ALIASES, RESCUE_COL, bronze_schema

# Files per micro-batch: a large landing backlog is consumed in bounded
# batches (each committed on its own) rather than one huge batch.
FILES_PER_BATCH = 1000
# Spark's file source skips new files more than a week older than the newest
# one it has seen; feeds deliver old files late, so no file is too old.
ANY_AGE = "36500d"


@dataclass(frozen=True)
class IngestRun:
    """The files that one run of a feed's ingestion added to its bronze table."""

    feed: str
    files: tuple[str, ...]


def landing_schema(feed: str) -> T.StructType:
    """Declared CSV schema of ``feed`` plus the rescue column."""
    return T.StructType([*FEED_SCHEMAS[feed].fields, T.StructField(RESCUE_COL, T.StringType(), True)])


def _without_headers(feed: str, rows: DataFrame) -> DataFrame:
    """Drop header lines, which a typed schema rescues like malformed ones.

    Every accepted spelling of the feed's header goes; a line that holds other
    column names, or the same in another order, fails the read.
    """
    names = FEED_SCHEMAS[feed].fieldNames()
    spellings = [names, *([alias if n == name else n for n in names] for alias, name in HEADER_ALIASES[feed].items())]
    line = F.lower(F.translate(F.col(RESCUE_COL), '"\r', ""))
    accepted = line.isin(*[",".join(s).lower() for s in spellings])
    known = F.array(*[F.lit(n.lower()) for n in names])
    # Two fields that are column names make a header; no data line has them.
    header = F.size(F.array_intersect(F.split(line, ","), known)) >= 2
    wrong = F.raise_error(F.concat(F.lit(f"header of {feed} does not match its declared columns: "), F.col(RESCUE_COL)))
    return rows.where(F.when(F.col(RESCUE_COL).isNull(), True).when(accepted, False).when(header, wrong).otherwise(True))


def read_landing(
    spark: SparkSession,
    feed: str,
    landing_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of bronze rows from a feed's landing folder, oldest files first.

    The CSV header of every file must match the declared names and order
    (``enforceSchema`` off), otherwise the read fails instead of silently
    binding columns by position.  Where a column has a second accepted name,
    the files of one folder may mix both spellings.  Doubled quotes escape quotes in fields.
    Spark type-checks only the columns a query requires, so this stream must
    be stored whole (as ``ingest_feed`` does) before anything filters on the
    rescue column; downstream streams read the stored bronze table.
    """
    prepare_session(spark)
    mixed = feed in HEADER_ALIASES
    reader = (
        spark.readStream.schema(landing_schema(feed))
        .option("header", not mixed)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", RESCUE_COL)
        .option("escape", '"')
        .option("latestFirst", False)
        .option("maxFileAge", ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.csv(landing_dir)
    if mixed:
        rows = _without_headers(feed, rows)
    return rows.select(
        *FEED_SCHEMAS[feed].fieldNames(),
        RESCUE_COL,
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("load_ts"),
    )


def _committed_files(spark: SparkSession, feed: str, bronze_dir: str) -> set[str]:
    """The files of the feed's bronze table, none before its first ingestion."""
    return set(read_bronze_dir(spark, feed, bronze_dir).inputFiles()) if path_exists(spark, bronze_dir) else set()


def start_ingest(
    spark: SparkSession,
    feed: str,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
):
    """Start the ingestion stream of one feed; returns (query, files of the table so far)."""
    before = _committed_files(spark, feed, bronze_dir)
    query = (
        read_landing(spark, feed, landing_dir, max_files_per_trigger)
        .writeStream.queryName(f"ingest_{feed}")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .format("parquet")
        .start(bronze_dir)
    )
    return query, before


def finish_ingest(spark: SparkSession, feed: str, query, before: set[str], bronze_dir: str) -> IngestRun:
    """Wait for a started ingestion stream; report the files it committed."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"ingestion of {feed} failed: {exc}")
    return IngestRun(feed, tuple(sorted(_committed_files(spark, feed, bronze_dir) - before)))


def ingest_feed(
    spark: SparkSession,
    feed: str,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> IngestRun:
    """Append the landing files not yet consumed to the feed's bronze table."""
    query, before = start_ingest(spark, feed, landing_dir, bronze_dir, checkpoint_dir, max_files_per_trigger)
    return finish_ingest(spark, feed, query, before, bronze_dir)


def read_bronze_stream(
    spark: SparkSession, feed: str, bronze_dir: str, max_files: int | None = FILES_PER_BATCH
) -> DataFrame:
    """The stored bronze table of a feed as a stream of its committed files."""
    reader = spark.readStream.schema(bronze_schema(feed)).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(bronze_dir)


def read_bronze_dir(spark: SparkSession, feed: str, bronze_dir: str) -> DataFrame:
    """The stored bronze table of a feed (all committed micro-batches)."""
    return spark.read.schema(bronze_schema(feed)).parquet(bronze_dir)


def run_report(spark: SparkSession, runs: list[IngestRun]) -> DataFrame:
    """Per feed: lines, malformed lines and landing files added by the given runs."""
    parts = []
    for run in runs:
        schema = bronze_schema(run.feed)
        added = spark.read.schema(schema).parquet(*run.files) if run.files else spark.createDataFrame([], schema)
        parts.append(
            added.agg(
                F.count(F.lit(1)).alias("lines_added"),
                F.count(F.col(RESCUE_COL)).alias("rescued_lines"),
                F.count_distinct("file_name").alias("files_added"),
            ).select(F.lit(run.feed).alias("feed"), "lines_added", "rescued_lines", "files_added")
        )
    return union_all(parts)


def _feed_job(feed: str):
    def ingest(spark: SparkSession, landing: str, out: str) -> IngestRun:
        return ingest_feed(spark, feed, landing, f"{out}/table", f"{out}/_checkpoint")

    ingest.__name__ = f"ingest_{feed}"
    ingest.__doc__ = (
        f"Append new {feed} landing files under ``landing`` to the bronze table "
        f"``out/table`` (checkpoint in ``out/_checkpoint``)."
    )
    return ingest


ingest_movies = _feed_job("movies")
ingest_rating_history = _feed_job("rating_history")
ingest_additional_ratings = _feed_job("additional_ratings")
ingest_beliefs = _feed_job("beliefs")
ingest_elicitation_set = _feed_job("elicitation_set")
ingest_recommendations = _feed_job("recommendations")
