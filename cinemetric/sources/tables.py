"""Layered table store: silver and gold tables as Parquet folders.

A table lives at ``<root>/<layer>/<name>``, each write in a version folder of
its own.  Readers take the newest complete version, so a write that stops
midway changes nothing, and a result that reads an earlier version stays
valid after a rebuild.  The stored copy also cuts the lineage of what was
computed before it.  Earlier versions stay until their owner removes them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from cinemetric.session import path_exists


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_table(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Make the rows of ``df`` the newest version of ``layer.name``; returns its folder."""
    path = f"{table_path(root, layer, name)}/version={time.time_ns():020d}"
    df.write.parquet(path)
    return path


def newest_version(spark: SparkSession, root: str, layer: str, name: str) -> str:
    """Folder of the newest version that was written completely."""
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, layer, name))
    fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted((s.getPath().toString() for s in fs.listStatus(table)), reverse=True) if fs.exists(table) else []
    for path in found:
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    raise FileNotFoundError(f"no complete version of {layer}.{name} under {root}")


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    return spark.read.parquet(newest_version(spark, root, layer, name))


def write_and_read(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Store ``df`` as ``layer.name`` and return the stored table."""
    return df.sparkSession.read.parquet(write_table(df, root, layer, name))


def publish_table(df: DataFrame, root: str, schema: str, name: str) -> DataFrame:
    """Store ``df`` and let SQL users read it as ``schema.name``; returns the named table.

    The name moves to the new version only once that is complete.
    """
    spark = df.sparkSession
    path, full = write_table(df, root, schema, name), f"`{schema}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
    stored = spark.read.parquet(path)
    if spark.catalog.tableExists(full) and spark.table(full).dtypes == stored.dtypes:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {full}")  # drops the name alone; its files stay
        spark.catalog.createTable(full, path=path, source="parquet", schema=stored.schema)
    spark.catalog.refreshTable(full)
    return spark.table(full)
