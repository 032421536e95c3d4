"""Session settings and the shared working folder used by the jobs.

The jobs never depend on the session time zone for their results (dates and
months are derived from epoch seconds in UTC), but they pin the session to UTC
so that timestamps print the same everywhere.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC display, adaptive execution with
# runtime skew splitting (one movie can hold a large share of all ratings) and
# partition coalescing.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A compressed rating is a few bytes in a shuffle and hundreds in a grouping, so tasks take less than the default 64 MB.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Adaptive execution merges shuffle partitions up to that size but does not split them, so shuffles start with many:
    # with few, sorts and groupings in a task would grow with the tables.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    # Answers are sorted in the tasks that read them, at over ten times their size in the file.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Rows kept with ``persist`` are split and merged into tasks of even size too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``JOB_CONF`` to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever file system the path names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from the session's checkpoint dir.

    On a cluster this is the ``spark.checkpoint.dir`` the cluster names; it must
    be set.  A local session without one (tests, a laptop) gets a fresh
    temporary folder, registered as its checkpoint dir.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="cinemetric-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


@contextmanager
def without_old_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, each finished query's shuffle files are removed at once, not at some later garbage collection.

    For jobs in steps that each store their result with ``checkpoint``; anything not
    stored must not be read again from an earlier step's shuffle.
    """
    shared_dir(spark)
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Within it, the session shuffles into ``count`` partitions; None changes nothing."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, before if count is None else str(count))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def lake_root(spark: SparkSession, source_folder: str) -> str:
    """Stable folder for the layers built from one input folder.

    It lives under the configured ``spark.checkpoint.dir`` itself (Spark adds
    a per-application folder below it for checkpoints), so rebuilding from
    the same input, in this or a later session, adds a version to the same
    tables.
    """
    tag = hashlib.sha1(source_folder.rstrip("/").encode()).hexdigest()[:12]
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/cinemetric-lake-{tag}"
