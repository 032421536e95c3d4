"""Incremental maintenance of the silver rating table from the bronze feeds.

Instead of rebuilding, each run appends the cleaned rows of bronze files it
has not processed before.  A small log of processed files (feed, file name,
load time, run number) remembers what was done.  A run writes its rows into
its own ``run=<n>`` partition with overwrite and only then logs its files, so
a run interrupted before logging is simply redone under the same number: no
row is added twice and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.plans import silver
from cinemetric.session import path_exists
from cinemetric.sources.feeds import read_bronze

RUN_COL = "run"
LOG_COLUMNS = "feed string, file_name string, load_ts timestamp, run bigint"


def processed_files(spark: SparkSession, table: str) -> DataFrame:
    log = f"{table}/_files"
    if path_exists(spark, log):
        return spark.read.parquet(log)
    return spark.createDataFrame([], LOG_COLUMNS)


def append_new_rating_files(spark: SparkSession, history: DataFrame, additional: DataFrame, table: str) -> int:
    """Clean and append the rows of files not yet in ``table``'s file log.

    Returns the number of new files processed by this run.
    """
    log = processed_files(spark, table)
    feeds = {"rating_history": history, "additional_ratings": additional}
    files = None
    for feed, df in feeds.items():
        listed = df.select(F.lit(feed).alias("feed"), "file_name", "load_ts").distinct()
        files = listed if files is None else files.unionByName(listed)
    new_files = files.join(log.select("feed", "file_name"), ["feed", "file_name"], "left_anti")
    n_files = new_files.count()
    if n_files == 0:
        return 0
    last = log.agg(F.max(RUN_COL)).first()[0]
    run = 0 if last is None else last + 1
    fresh = {
        feed: df.join(new_files.where(F.col("feed") == feed).select("file_name"), "file_name", "left_semi")
        for feed, df in feeds.items()
    }
    cleaned = silver.clean_ratings(fresh["rating_history"], fresh["additional_ratings"])
    cleaned.write.mode("overwrite").parquet(f"{table}/{RUN_COL}={run}")
    new_files.withColumn(RUN_COL, F.lit(run).cast("bigint")).write.mode("append").parquet(f"{table}/_files")
    return n_files


def read_incremental_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The maintained rating table: rows of every logged run."""
    done = processed_files(spark, table).select(RUN_COL).distinct()
    if not path_exists(spark, table):
        return silver.clean_ratings(
            spark.createDataFrame([], "userId bigint, movieId bigint, rating string, tstamp string, _rescued_data string"),
            spark.createDataFrame([], "userId bigint, movieId bigint, rating string, tstamp string, _rescued_data string"),
        )
    stored = spark.read.option("basePath", table).parquet(f"{table}/{RUN_COL}=*")
    return stored.join(done, RUN_COL, "left_semi").select(*silver.RATING_COLUMNS)


def clean_ratings_incremental(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Bring ``table`` up to date with the bronze rating feeds in ``folder``."""
    append_new_rating_files(
        spark, read_bronze(spark, folder, "rating_history"), read_bronze(spark, folder, "additional_ratings"), table
    )
    return read_incremental_ratings(spark, table)
