"""Compare a Spark DataFrame with reference SQL run by DuckDB on the same tables.

Rows are compared as multisets.  Timestamps become epoch microseconds and
dates epoch days on both sides, so values outside Python's datetime range
compare too; doubles compare with a tiny relative tolerance and NaN equals NaN.
"""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["movies", "rating_history", "additional_ratings", "beliefs", "elicitation_set", "recommendations"]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    described = con.execute(f"DESCRIBE ({sql})").fetchall()
    exprs = []
    for name, kind, *_ in described:
        q = f'"{name}"'
        if kind.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif kind == "DATE":
            exprs.append(f"({q} - DATE '1970-01-01') AS {q}")
        else:
            exprs.append(q)
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return [d[0] for d in described], rows


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(field.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(field.name))
    return df.columns, [tuple(r) for r in df.select(*cols).collect()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.12g}")
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "__float__") and not isinstance(v, str):
        return _norm(float(v))
    return v


def differences(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences between the DataFrame and the SQL result."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    if s != d:
        only_s = list((s - d).elements())[:limit]
        only_d = list((d - s).elements())[:limit]
        problems.append(f"{len(s_rows)} vs {len(d_rows)} rows; only spark: {only_s}; only sql: {only_d}")
    return problems
