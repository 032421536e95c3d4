"""Audits of the raw feeds and the cleaned tables: malformed lines, copies,
late files, orphan ids and conflicting entries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetric.functions import columns as C
from cinemetric.operators.relational import count_if, union_all
from cinemetric.plans.silver import SILVER_CTES_SQL
from cinemetric.sources.feeds import FEED_SCHEMAS, FEEDS, LINEAGE_COLS, RESCUE_COL

# An event is late when it happened more than 32 days before its file landed.
LATE_SECONDS = 2_764_800


def quarantine_malformed(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every malformed landing line of every feed, with its origin."""
    return union_all(
        [
            df.where(F.col(RESCUE_COL).isNotNull()).select(
                F.lit(feed).alias("feed"),
                F.col(RESCUE_COL).alias("payload"),
                "file_name",
                "load_ts",
            )
            for feed, df in raw.items()
        ]
    )


def rescued_records(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct rescue payloads of each feed, the NULL value included."""
    return union_all(
        [df.select(F.lit(feed).alias("feed"), F.col(RESCUE_COL)).distinct() for feed, df in raw.items()]
    )


def row_count_reconciliation(history: DataFrame, additional: DataFrame, clean: DataFrame) -> DataFrame:
    """Row counts of both raw rating feeds and of the cleaned union."""

    def counted(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")

    return union_all(
        [counted("rating_history", history), counted("additional_ratings", additional), counted("clean_ratings", clean)]
    )


def orphan_references(movies: DataFrame, cleaned: Mapping[str, DataFrame]) -> DataFrame:
    """Cleaned rows naming a movie missing from the catalogue, per table.

    Each table first shrinks to one row per movie id with its row count, so
    the anti-join against the catalogue sees no hot key.
    """
    catalogue = movies.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    out = []
    for name, df in cleaned.items():
        per_movie = df.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_rows"))
        orphans = per_movie.join(catalogue, "movie_id", "left_anti")
        out.append(
            orphans.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count("movie_id").alias("orphan_movies"),
            ).select(F.lit(name).alias("table_name"), "orphan_rows", "orphan_movies")
        )
    return union_all(out)


def duplicate_lines_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated lines per feed: within a file and across re-delivered files.

    Three nested groupings, each partial on the map side: exact rows with
    their copies, then contents (lineage dropped) with their distinct rows,
    then totals.  A heavily copied line never travels as more than one
    partial row per task.
    """
    out = []
    for feed, df in raw.items():
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        content = [c for c in df.columns if c not in LINEAGE_COLS]
        contents = rows.groupBy(*content).agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
        )
        out.append(
            contents.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.count(F.lit(1)).alias("distinct_contents"),
            ).select(F.lit(feed).alias("feed"), "total_rows", "distinct_rows", "distinct_contents")
        )
    return union_all(out)


def _event_seconds(feed: str, df: DataFrame):
    ts = F.col("tstamp")
    if isinstance(df.schema["tstamp"].dataType, T.StringType):
        t = C.strip_edges(ts)
        return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
    return ts.cast("bigint")


def late_rows_report(raw: Mapping[str, DataFrame], late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per landing file: rows, rows with an event time, late rows, oldest event."""
    out = []
    exact = T.DecimalType(38, 0)
    for feed, df in raw.items():
        secs = _event_seconds(feed, df)
        rows = df.where(F.col(RESCUE_COL).isNull()).select(
            "file_name", "load_ts", secs.alias("_event")
        )
        gap = F.unix_micros(F.col("load_ts")).cast(exact) - F.col("_event").cast(exact) * 1_000_000
        out.append(
            rows.groupBy("file_name").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count("_event").alias("timed_rows"),
                count_if(gap > late_seconds * 1_000_000).alias("late_rows"),
                C.epoch_to_timestamp(F.min("_event")).alias("oldest_event"),
            ).select(F.lit(feed).alias("feed"), "file_name", "rows", "timed_rows", "late_rows", "oldest_event")
        )
    return union_all(out)


def elicitation_set_conflicts(elicitation: DataFrame) -> DataFrame:
    """Movies offered under two or more strategies in the same month.

    The label list per (month, movie) is bounded by the strategy vocabulary.
    """
    keyed = elicitation.where(F.col("movie_id").isNotNull() & F.col("month_idx").isNotNull())
    return (
        keyed.groupBy("month_idx", "movie_id")
        .agg(
            F.count_distinct("source_label").alias("n_labels"),
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("source_label")).alias("labels"),
        )
        .where(F.col("n_labels") >= 2)
    )


# Reference SQL (DuckDB) ------------------------------------------------------


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


QUARANTINE_MALFORMED_SQL = _union(
    [
        f"SELECT '{feed}' AS feed, _rescued_data AS payload, file_name, load_ts FROM {feed} "
        "WHERE _rescued_data IS NOT NULL"
        for feed in FEEDS
    ]
)
RESCUED_RECORDS_SQL = _union(
    [f"SELECT DISTINCT '{feed}' AS feed, _rescued_data FROM {feed}" for feed in FEEDS]
)
ROW_COUNT_RECONCILIATION_SQL = SILVER_CTES_SQL + """
SELECT 'rating_history' AS table_name, count(*) AS row_count FROM rating_history
UNION ALL SELECT 'additional_ratings', count(*) FROM additional_ratings
UNION ALL SELECT 'clean_ratings', count(*) FROM clean_ratings
"""
ORPHAN_REFERENCES_SQL = SILVER_CTES_SQL + _union(
    [
        f"SELECT '{table}' AS table_name, count(*) AS orphan_rows, count(DISTINCT movie_id) AS orphan_movies "
        f"FROM {table} WHERE movie_id IS NULL OR movie_id NOT IN "
        "(SELECT movie_id FROM clean_movies WHERE movie_id IS NOT NULL)"
        for table in ["clean_ratings", "clean_beliefs", "clean_elicitation_set", "clean_recommendations"]
    ]
)
DUPLICATE_LINES_REPORT_SQL = _union(
    [
        f"SELECT '{feed}' AS feed, (SELECT count(*) FROM {feed}) AS total_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {feed})) AS distinct_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(FEED_SCHEMAS[feed].fieldNames())}, _rescued_data "
        f"FROM {feed})) AS distinct_contents"
        for feed in FEEDS
    ]
)


def _late_sql(feed: str) -> str:
    if feed in ("rating_history", "additional_ratings"):
        t = "regexp_replace(tstamp, '^\\s+|\\s+$', '', 'g')"
        ev = f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS BIGINT) END"
    else:
        ev = "tstamp"
    return (
        f"SELECT '{feed}' AS feed, file_name, count(*) AS rows, count(ev) AS timed_rows, "
        "count(CASE WHEN CAST(epoch_us(load_ts) AS HUGEINT) - CAST(ev AS HUGEINT) * 1000000 > 2764800000000 THEN 1 END) AS late_rows, "
        "CASE WHEN min(ev) BETWEEN -9223372036854 AND 9223372036854 THEN to_timestamp(min(ev)) END AS oldest_event "
        f"FROM (SELECT file_name, load_ts, {ev} AS ev FROM {feed} WHERE _rescued_data IS NULL) GROUP BY file_name"
    )


LATE_ROWS_REPORT_SQL = _union(
    [_late_sql(feed) for feed in ["rating_history", "additional_ratings", "beliefs", "recommendations"]]
)
ELICITATION_SET_CONFLICTS_SQL = SILVER_CTES_SQL + """
SELECT month_idx, movie_id, count(DISTINCT source_label) AS n_labels, count(*) AS n_rows,
       list_sort(list_distinct(list(source_label))) AS labels
FROM clean_elicitation_set WHERE movie_id IS NOT NULL AND month_idx IS NOT NULL
GROUP BY month_idx, movie_id HAVING count(DISTINCT source_label) >= 2
"""
