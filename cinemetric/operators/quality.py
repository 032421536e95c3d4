"""Declarative data-quality rules: not NULL, unique and accepted values.

A rule set is evaluated with one aggregation per table for the NULL and
accepted-value rules, plus one grouping per uniqueness rule, and reported as
one row per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetric.functions import columns as C
from cinemetric.operators.relational import union_all


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    rule: str  # not_null, unique or accepted_values
    values: tuple[str, ...] = ()


def _as_text(df: DataFrame, column: str):
    col = F.col(column)
    if isinstance(df.schema[column].dataType, T.BooleanType):
        return F.when(col, "true").when(~col, "false")
    return col.cast("string")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (NaN is a value), all columns kept."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` found in two or more rows, with counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values of ``column`` outside ``values`` (compared as text)."""
    text = _as_text(df, column)
    return (
        df.select(text.alias("value"))
        .where(F.col("value").isNotNull() & ~F.col("value").isin(*values))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# The declared rules on the silver and gold tables: 29 not-NULL, 4 unique and
# 5 accepted-value rules.
DECLARED_RULES: list[Rule] = [
    *[Rule("clean_movies", c, "not_null") for c in ("movie_id", "title", "is_imax")],
    Rule("clean_movies", "is_imax", "accepted_values", ("true", "false")),
    *[Rule("clean_ratings", c, "not_null") for c in ("user_id", "movie_id", "rating", "rated_at", "source_table")],
    Rule("clean_ratings", "source_table", "accepted_values", tuple(C.RATING_FEED_TAGS)),
    *[Rule("clean_beliefs", c, "not_null") for c in ("user_id", "movie_id", "is_seen_label", "recorded_at")],
    Rule("clean_beliefs", "is_seen_label", "accepted_values", tuple(C.SEEN_LABEL_VALUES)),
    *[Rule("clean_elicitation_set", c, "not_null") for c in ("movie_id", "month_idx", "source_label")],
    Rule("clean_elicitation_set", "source_label", "accepted_values", tuple(C.STRATEGY_LABEL_VALUES)),
    *[Rule("clean_recommendations", c, "not_null") for c in ("user_id", "movie_id", "recommended_at")],
    *[Rule("genre_ratings", c, "not_null") for c in ("genre", "total_ratings", "avg_rating")],
    Rule("genre_ratings", "genre", "unique"),
    *[Rule("user_belief_accuracy", c, "not_null") for c in ("user_id", "rated_movies_count", "mean_absolute_error")],
    Rule("user_belief_accuracy", "user_id", "unique"),
    *[Rule("system_vs_actual", c, "not_null") for c in ("movie_id", "record_count", "mae")],
    Rule("system_vs_actual", "movie_id", "unique"),
    Rule("system_vs_actual", "prediction_quality", "accepted_values", tuple(C.QUALITY_TIERS)),
    *[Rule("elicitation_source_summary", c, "not_null") for c in ("source_label", "total_belief_records")],
    Rule("elicitation_source_summary", "source_label", "unique"),
]


def _split_rule_name(stacked: DataFrame) -> DataFrame:
    parts = F.split(F.col("_rule"), "/")
    return stacked.select(
        parts[0].alias("table_name"),
        parts[1].alias("column_name"),
        parts[2].alias("rule"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule] = DECLARED_RULES) -> DataFrame:
    """Evaluate ``rules`` on ``tables``: one row per rule with its failures.

    NULL and accepted-value rules of one table share a single aggregation,
    turned into rows by an unpivot; each uniqueness rule is a grouping on
    its column.
    """
    parts: list[DataFrame] = []
    for table in dict.fromkeys(r.table for r in rules):
        df = tables[table]
        mine = [r for r in rules if r.table == table]
        aggs = []
        for r in mine:
            name = f"{r.table}/{r.column}/{r.rule}"
            if r.rule == "not_null":
                aggs.append(F.count(F.when(F.col(r.column).isNull(), 1)).alias(name))
            elif r.rule == "accepted_values":
                text = _as_text(df, r.column)
                aggs.append(F.count_distinct(F.when(~text.isin(*r.values), text)).alias(name))
        if aggs:
            counts = df.agg(*aggs)
            names = [a for a in counts.columns]
            parts.append(_split_rule_name(counts.unpivot([], names, "_rule", "failures")))
        for r in mine:
            if r.rule == "unique":
                repeated = check_unique(df, r.column).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(
                    _split_rule_name(repeated.withColumn("_rule", F.lit(f"{r.table}/{r.column}/{r.rule}")))
                )
    return union_all(parts).withColumn("passed", F.col("failures") == 0)


# Reference SQL (DuckDB): the same rules over the built tables, given as CTEs.


def rule_sql(rule: Rule) -> str:
    """One report row for ``rule`` as a SELECT over its table."""
    head = f"SELECT '{rule.table}' AS table_name, '{rule.column}' AS column_name, '{rule.rule}' AS rule, "
    col = f'"{rule.column}"'
    if rule.rule == "not_null":
        return head + f"count(CASE WHEN {col} IS NULL THEN 1 END) AS failures FROM {rule.table}"
    if rule.rule == "unique":
        return head + (
            f"(SELECT count(*) FROM (SELECT {col} FROM {rule.table} WHERE {col} IS NOT NULL "
            f"GROUP BY {col} HAVING count(*) >= 2)) AS failures"
        )
    values = ", ".join(f"'{v}'" for v in rule.values)
    return head + (
        f"count(DISTINCT CASE WHEN CAST({col} AS VARCHAR) NOT IN ({values}) THEN CAST({col} AS VARCHAR) END) "
        f"AS failures FROM {rule.table}"
    )


def report_sql(rules: Sequence[Rule] = DECLARED_RULES) -> str:
    """SELECT of the whole report (to follow CTEs that define every table)."""
    body = "\nUNION ALL\n".join(rule_sql(r) for r in rules)
    return f"SELECT *, failures = 0 AS passed FROM (\n{body}\n)"
