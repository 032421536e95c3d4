"""Reusable relational building blocks of the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.session import shared_dir
from cinemetric.sources.feeds import RESCUE_COL


def well_formed(raw: DataFrame) -> DataFrame:
    """Keep bronze rows whose line parsed cleanly (rescue column NULL)."""
    return raw.where(F.col(RESCUE_COL).isNull())


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order``, compared left to right.

    Each ordering column ranks NULL below every value, and NaN above every
    number.  The pick is a ``max`` over a struct, so it is an ordinary
    aggregation: partial maxima are taken before the shuffle, a hot key costs
    one row per map task, and exact repeats collapse to one.  Columns not in
    ``keys`` or ``order`` must not exist (the order decides the whole row).
    """
    rest = [c for c in df.columns if c not in keys]
    missing = [c for c in rest if c not in order]
    if missing:
        raise ValueError(f"columns not ordered: {missing}")
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order]).select(
        *df.columns
    )


def numbered(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Add ``name``: 1, 2, ... in the given order, without gaps and without gathering all rows in one task.

    Rows are range-partitioned and numbered within their partitions; the counts
    of earlier partitions, one row each, are added.
    """
    shared_dir(df.sparkSession)
    # The checkpoint fixes which partition each row is in.
    ranged = (
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    )
    parts = ranged.groupBy("_part").agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
    earlier = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(parts.select("_part", (earlier - F.col("_first") + 1).alias("_start")))
    return ranged.join(starts, "_part").withColumn(name, F.col("_row") + F.col("_start")).select(*df.columns, name)


def tagged(df: DataFrame, column: str, tag: str) -> DataFrame:
    """Add a constant column recording where the rows came from."""
    return df.withColumn(column, F.lit(tag))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def count_if(predicate: Column) -> Column:
    """Number of rows where ``predicate`` is true (NULL counts as false)."""
    return F.count(F.when(predicate, 1))
