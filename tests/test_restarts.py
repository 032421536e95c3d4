"""Restarts after a stop: no line lost, none repeated (file contents made up for the tests)."""

import os

import pytest
from pyspark.sql import functions as F

from cinemetric.plans import silver
from cinemetric.streaming.incremental import RUN_COL, clean_ratings_incremental
from cinemetric.streaming.ingest import ingest_feed, read_bronze_dir
from cinemetric.streaming.queries import stream_daily_rating_counts
from feeds import bronze

HEADER = "userId,movieId,rating,tstamp"


def _landing(folder, files):
    os.makedirs(folder, exist_ok=True)
    for i, lines in enumerate(files):
        path = os.path.join(folder, f"r_{i}.csv")
        with open(path, "w") as out:
            out.write("\n".join([HEADER, *lines]) + "\n")
        os.utime(path, (1700000000 + i, 1700000000 + i))


@pytest.mark.parametrize("listed", [True, False], ids=["after-the-table-log", "before-the-table-log"])
def test_readers_see_a_retried_batch_once(spark, scratch, listed):
    """A stop after a batch's files were written, with or without their entry in the table's log."""
    landing, bronze_dir, checkpoint = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/cp"
    _landing(landing, [[f"{i},{j},4.0,1700000000" for j in range(5)] for i in range(4)])
    none = f"{scratch}/none"
    os.makedirs(none)
    ingest_feed(spark, "additional_ratings", none, f"{scratch}/additional", f"{scratch}/cp-additional")

    def counted():
        return [tuple(r)[1:] for r in stream_daily_rating_counts(
            spark, bronze_dir, f"{scratch}/additional", f"{scratch}/daily", f"{scratch}/cp-daily").collect()]

    ingest_feed(spark, "rating_history", landing, bronze_dir, checkpoint, max_files_per_trigger=1)
    logs = [f"{checkpoint}/commits", *([] if listed else [f"{bronze_dir}/_spark_metadata"])]
    for log in logs:  # as a run leaves them that stopped in its last batch
        for name in ("3", ".3.crc"):
            if os.path.exists(f"{log}/{name}"):
                os.remove(f"{log}/{name}")
    seen = 20 if listed else 15
    assert read_bronze_dir(spark, "rating_history", bronze_dir).count() == seen
    assert counted() == [(seen, seen)]
    ingest_feed(spark, "rating_history", landing, bronze_dir, checkpoint, max_files_per_trigger=1)
    stored = read_bronze_dir(spark, "rating_history", bronze_dir)
    assert stored.count() == stored.select("userId", "movieId").distinct().count() == 20
    assert counted() == [(20, 20)]


def test_incremental_run_redone_after_a_stop_before_logging(spark, scratch):
    tables = f"{scratch}/tables"
    history = bronze(spark, "rating_history", [(1, 1, "4.0", "1700000000"), (2, 1, "3.0", "1700000000")], file_name="a.csv")
    history.write.parquet(f"{tables}/rating_history.parquet")
    bronze(spark, "additional_ratings", []).write.parquet(f"{tables}/additional_ratings.parquet")
    table = f"{scratch}/silver"
    # A run that wrote its rows but stopped before logging its files.
    silver.clean_ratings(history, bronze(spark, "additional_ratings", [])).write.parquet(f"{table}/{RUN_COL}=0")
    got = clean_ratings_incremental(spark, tables, table)
    assert got.count() == 2
    assert sorted(r[0] for r in got.select("user_id").collect()) == [1, 2]
    assert spark.read.parquet(f"{table}/_files").where(F.col(RUN_COL) == 0).count() == 1
