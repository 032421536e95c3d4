"""Users over time: retention by cohort, and survey answers against logged ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions import columns as C
from cinemetric.operators.relational import union_all
from cinemetric.plans.gold import seen_with
from cinemetric.plans.ratings import LATEST_RATING_PER_USER_MOVIE_SQL, training_ratings
from cinemetric.plans.silver import SILVER_CTES_SQL
from cinemetric.plans.silver import sql_round as _r


def user_retention(ratings: DataFrame, beliefs: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Per cohort of new users, how many are active again in each later month.

    Each input carries ``load_ts``; times after it are misread and left out.
    Activity is reduced to one row per user and month before users are
    grouped, so a very active user costs no more than their months.
    """
    times = [(ratings, "rated_at"), (beliefs, "recorded_at"), (recommendations, "recommended_at")]
    months = union_all(
        [
            df.where(F.col("user_id").isNotNull() & (F.col(at) <= F.col("load_ts"))).select("user_id", C.utc_month(F.col(at)).alias("month"))
            for df, at in times
        ]
    ).distinct()
    users = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("_months"))
    since = F.round(F.months_between("_month", "cohort_month")).cast("int")
    active = (
        users.select("cohort_month", F.explode("_months").alias("_month"))
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Every user of a cohort is active in its first month.
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month", "months_since", cohort.alias("cohort_users"), "active_users",
        C.ratio(F.col("active_users"), cohort).alias("retention"),
    )


def survey_rating_agreement(latest: DataFrame, latest_ratings: DataFrame) -> DataFrame:
    """How often each reported rating goes with each logged rating of the same user and movie."""
    reported = F.col("user_elicit_rating")
    answers = seen_with(latest, "user_elicit_rating").where(~F.isnan(reported) & (F.abs(reported) != float("inf")))
    logged = training_ratings(latest_ratings, "source_table")
    return (
        answers.select("user_id", "movie_id", reported.alias("survey_rating"))
        .join(logged.withColumnRenamed("rating", "logged_rating"), ["user_id", "movie_id"])
        .groupBy("source_table", "survey_rating", "logged_rating")
        .agg(F.count(F.lit(1)).alias("n_pairs"))
    )


# Reference SQL (DuckDB) ------------------------------------------------------

_SECONDS = "CASE WHEN {0} BETWEEN -9223372036854 AND 9223372036854 THEN {0} END"
_RATED = """
  SELECT userId AS u, CASE WHEN regexp_matches(trim(tstamp), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(tstamp) AS BIGINT) END AS s, load_ts
  FROM {0} WHERE _rescued_data IS NULL
    AND (regexp_matches(trim(rating), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
         OR regexp_matches(lower(trim(rating)), '^(nan|[+-]?infinity)$'))
"""
USER_RETENTION_SQL = f"""
WITH activity AS (
  {_RATED.format('rating_history')} UNION ALL {_RATED.format('additional_ratings')}
  UNION ALL SELECT userId, tstamp, load_ts FROM beliefs WHERE _rescued_data IS NULL
  UNION ALL SELECT userId, tstamp, load_ts FROM recommendations WHERE _rescued_data IS NULL
),
months AS (
  SELECT DISTINCT u, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(s / 86400) AS INTEGER)) AS DATE) AS m
  FROM activity WHERE u IS NOT NULL AND s <= epoch_us(load_ts) / 1000000.0
),
users AS (SELECT u, min(m) AS cohort_month FROM months GROUP BY u),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM users GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, cohort_users,
       count(*) AS active_users, {_r('CAST(count(*) AS DOUBLE) / cohort_users', 4)} AS retention
FROM months JOIN users USING (u) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, m, cohort_users
"""
SURVEY_RATING_AGREEMENT_SQL = SILVER_CTES_SQL + f"""
SELECT r.source_table, b.user_elicit_rating AS survey_rating, r.rating AS logged_rating, count(*) AS n_pairs
FROM latest_beliefs b JOIN ({LATEST_RATING_PER_USER_MOVIE_SQL}) r
  ON b.user_id = r.user_id AND b.movie_id = r.movie_id
WHERE b.is_seen_label = 'seen' AND isfinite(b.user_elicit_rating) AND isfinite(r.rating)
GROUP BY ALL
"""
