"""Analyses of survey answers beyond the three belief marts.

All start from cleaned answers; the per-(user, movie) pick is an aggregation
with small groups, and every result groups by a low-cardinality key (movie,
month, strategy code, certainty), aggregating partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions import columns as C
from cinemetric.operators.relational import count_if, latest_per_key
from cinemetric.plans.gold import GOLD_CTES_SQL, error_profile, seen_with, system_error_rows, user_prediction_rows
from cinemetric.plans.silver import SILVER_CTES_SQL
from cinemetric.plans.silver import sql_round as _r
from cinemetric.plans.silver import BELIEF_COLUMNS, LATEST_BELIEF_ORDER


def accuracy_drift(latest: DataFrame) -> DataFrame:
    """System prediction error and bias per movie and survey month."""
    d = F.col("d")
    return system_error_rows(latest).groupBy("movie_id", "month_idx").agg(
        F.count(F.lit(1)).alias("record_count"),
        C.r(F.avg(F.abs(d)), 4).alias("mae"),
        C.r(F.avg(d), 4).alias("mean_bias"),
    )


def belief_outcome_accuracy(beliefs: DataFrame) -> DataFrame:
    """How well users predicted a movie before they saw it.

    For each user and movie the latest answer is paired with the last earlier
    'not_seen' answer that carried a prediction.  Both picks are maxima over
    the same (user, movie) group, so one aggregation does both: the latest
    answer is the group's maximum, and a 'not_seen' row can never equal a
    'seen' latest row, so every candidate lies strictly before it.
    """
    order = [F.col(c) for c in LATEST_BELIEF_ORDER]
    candidate = (F.col("is_seen_label") == "not_seen") & F.col("user_predict_rating").isNotNull()
    picks = beliefs.groupBy("user_id", "movie_id").agg(
        F.max(F.struct(*order)).alias("latest"),
        F.max(F.when(candidate, F.struct(*order))).alias("before"),
    )
    rows = picks.where(
        (F.col("latest.is_seen_label") == "seen")
        & F.col("latest.user_elicit_rating").isNotNull()
        & F.col("before").isNotNull()
    ).select(
        "user_id",
        F.abs(F.col("latest.user_elicit_rating") - F.col("before.user_predict_rating")).alias("e"),
        F.col("before.user_certainty").alias("user_certainty"),
    )
    return error_profile(rows, "user_id")


def system_vs_actual_by_source(latest: DataFrame) -> DataFrame:
    """System prediction error and bias per belief strategy code."""
    d = F.col("d")
    n = F.count(F.lit(1))
    return system_error_rows(latest).groupBy("source_group").agg(
        n.alias("record_count"),
        F.count_distinct("movie_id").alias("distinct_movies"),
        C.r(F.avg(F.abs(d)), 4).alias("mae"),
        C.r(F.avg(d), 4).alias("mean_bias"),
        C.pct(count_if(F.abs(d) <= 0.5), n).alias("pct_good"),
    )


def certainty_calibration(latest: DataFrame) -> DataFrame:
    """Prediction accuracy of users per stated certainty."""
    e = F.col("e")
    n = F.count(F.lit(1))
    return user_prediction_rows(latest).groupBy("user_certainty").agg(
        n.alias("n"),
        C.r(F.avg(e), 4).alias("mae"),
        C.pct(count_if(e <= 0.5), n).alias("pct_accurate"),
    )


def user_vs_system_accuracy(latest: DataFrame) -> DataFrame:
    """Per survey month, whether users or the recommender predict better."""
    rows = seen_with(latest, "user_elicit_rating", "user_predict_rating", "system_predict_rating")
    eu = F.abs(F.col("user_elicit_rating") - F.col("user_predict_rating"))
    es = F.abs(F.col("user_elicit_rating") - F.col("system_predict_rating"))
    n = F.count(F.lit(1))
    return rows.groupBy("month_idx").agg(
        n.alias("n"),
        C.r(F.avg(eu), 4).alias("user_mae"),
        C.r(F.avg(es), 4).alias("system_mae"),
        C.pct(count_if(eu < es), n).alias("pct_user_better"),
    )


def system_error_by_genre(latest: DataFrame, movies: DataFrame) -> DataFrame:
    """Recommender error and bias per genre of the rated movie.

    Seen latest answers with both ratings join the movie-genre rows that
    have a genre (a movie counts once per genre row, as in the genre mart).
    """
    d = F.col("d")
    n = F.count(F.lit(1))
    genres = movies.where(F.col("genre").isNotNull()).select("movie_id", "genre")
    return system_error_rows(latest).join(genres, "movie_id").groupBy("genre").agg(
        n.alias("record_count"),
        F.count_distinct("movie_id").alias("distinct_movies"),
        C.r(F.avg(F.abs(d)), 4).alias("mae"),
        C.r(F.avg(d), 4).alias("mean_bias"),
        C.pct(count_if(F.abs(d) <= 0.5), n).alias("pct_good"),
    )


def value_domain(df: DataFrame, column: str = "user_elicit_rating") -> DataFrame:
    """Distinct values of ``column`` (by default the elicited rating), NULL and NaN once each."""
    return df.select(column).distinct()


def watch_date_failures(raw: DataFrame) -> DataFrame:
    """Watch-date texts the cleaning could not read as a date, with counts."""
    text = F.col("watchDate")
    failed = raw.where(
        F.col("_rescued_data").isNull() & text.isNotNull() & C.lenient_date(text).isNull()
    )
    return failed.groupBy(text.alias("watch_date_text")).agg(
        F.count(F.lit(1)).alias("n"), count_if(F.col("isSeen") == 1).alias("seen_rows")
    )


def belief_timestamp_ties(beliefs: DataFrame) -> DataFrame:
    """Answers of one user and movie in the same second with differing content.

    Exact copies collapse first (partial aggregation), so a heavily repeated
    answer costs one row per map task.
    """
    timed = beliefs.where(F.col("recorded_at").isNotNull())
    copies = timed.groupBy(*BELIEF_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy("user_id", "movie_id", "recorded_at")
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_distinct") >= 2)
    )


def system_bias_trend_by_genre(latest: DataFrame, movies: DataFrame) -> DataFrame:
    """Recommender bias per genre and survey month; each answer counts once per genre of its movie."""
    genres = movies.where(F.col("genre").isNotNull()).select("movie_id", "genre").distinct()
    # Answers are added up per movie and month first, so a hot movie joins as a few rows.
    per_movie = system_error_rows(latest).groupBy("movie_id", "month_idx").agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("d"))
    return per_movie.join(genres, "movie_id").groupBy("genre", "month_idx").agg(
        F.sum("n").alias("record_count"), C.r(F.sum("d") / F.sum("n"), 4).alias("mean_bias")
    )


def belief_revisions(beliefs: DataFrame) -> DataFrame:
    """Each answer beside the same user's answer about the movie in the nearest earlier month."""
    keys = ["user_id", "movie_id", "month_idx"]
    monthly = latest_per_key(beliefs.dropna(subset=keys), keys, [c for c in LATEST_BELIEF_ORDER if c not in keys])
    before = lambda c: F.lag(c).over(Window.partitionBy("user_id", "movie_id").orderBy("month_idx"))
    seen, earlier = F.col("seen_label"), F.col("previous_seen_label")
    return (
        monthly.select(
            *keys,
            before("month_idx").alias("previous_month_idx"),
            before("is_seen_label").alias("previous_seen_label"),
            F.col("is_seen_label").alias("seen_label"),
            (F.col("user_predict_rating") - before("user_predict_rating")).alias("predict_shift"),
            (F.col("user_elicit_rating") - before("user_elicit_rating")).alias("elicit_shift"),
        )
        .where(F.col("previous_month_idx").isNotNull())
        .select(
            *keys, "previous_month_idx", "previous_seen_label", "seen_label",
            (seen.isin("seen", "not_seen") & earlier.isin("seen", "not_seen") & (seen != earlier)).alias("seen_flip"),
            "predict_shift", "elicit_shift",
        )
    )


# Reference SQL (DuckDB) ------------------------------------------------------

_PCT = "CAST(count(CASE WHEN {0} THEN 1 END) AS DOUBLE) * 100.0 / count(*)"
_ORDER_ASC = (
    "recorded_at NULLS FIRST, is_seen_label NULLS FIRST, watch_date NULLS FIRST, "
    "user_elicit_rating NULLS FIRST, user_predict_rating NULLS FIRST, system_predict_rating NULLS FIRST, "
    "user_certainty NULLS FIRST, month_idx NULLS FIRST, source_group NULLS FIRST"
)

ACCURACY_DRIFT_SQL = GOLD_CTES_SQL + f"""
SELECT movie_id, month_idx, count(*) AS record_count, {_r('avg(abs(d))', 4)} AS mae, {_r('avg(d)', 4)} AS mean_bias
FROM sys_rows GROUP BY movie_id, month_idx
"""
SYSTEM_VS_ACTUAL_BY_SOURCE_SQL = GOLD_CTES_SQL + f"""
SELECT source_group, count(*) AS record_count, count(DISTINCT movie_id) AS distinct_movies,
       {_r('avg(abs(d))', 4)} AS mae, {_r('avg(d)', 4)} AS mean_bias,
       {_r(_PCT.format('abs(d) <= 0.5'), 2)} AS pct_good
FROM sys_rows GROUP BY source_group
"""
CERTAINTY_CALIBRATION_SQL = GOLD_CTES_SQL + f"""
SELECT user_certainty, count(*) AS n, {_r('avg(e)', 4)} AS mae, {_r(_PCT.format('e <= 0.5'), 2)} AS pct_accurate
FROM user_rows GROUP BY user_certainty
"""
USER_VS_SYSTEM_ACCURACY_SQL = SILVER_CTES_SQL + f"""
, rows AS (
  SELECT month_idx, abs(user_elicit_rating - user_predict_rating) AS eu,
         abs(user_elicit_rating - system_predict_rating) AS es
  FROM latest_beliefs
  WHERE is_seen_label = 'seen' AND user_elicit_rating IS NOT NULL AND user_predict_rating IS NOT NULL
    AND system_predict_rating IS NOT NULL
)
SELECT month_idx, count(*) AS n, {_r('avg(eu)', 4)} AS user_mae, {_r('avg(es)', 4)} AS system_mae,
       {_r(_PCT.format('eu < es'), 2)} AS pct_user_better
FROM rows GROUP BY month_idx
"""
VALUE_DOMAIN_SQL = SILVER_CTES_SQL + "SELECT DISTINCT user_elicit_rating FROM clean_beliefs"
WATCH_DATE_FAILURES_SQL = SILVER_CTES_SQL + """
, parsed AS (
  SELECT watchDate, isSeen, wd,
         CASE WHEN regexp_matches(wd, '^[0-9]{4}$') THEN TRY_CAST(wd || '-01-01' AS DATE)
              WHEN regexp_matches(wd, '^[0-9]{4}-[0-9]{2}$') THEN TRY_CAST(wd || '-01' AS DATE)
              WHEN regexp_matches(wd, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(wd AS DATE) END AS d
  FROM (SELECT *, regexp_replace(watchDate, '^\\s+|\\s+$', '', 'g') AS wd FROM beliefs)
  WHERE _rescued_data IS NULL AND watchDate IS NOT NULL
)
SELECT watchDate AS watch_date_text, count(*) AS n, count(CASE WHEN isSeen = 1 THEN 1 END) AS seen_rows
FROM parsed WHERE d IS NULL GROUP BY watchDate
"""
BELIEF_TIMESTAMP_TIES_SQL = SILVER_CTES_SQL + """
, copies AS (SELECT *, count(*) AS c FROM clean_beliefs WHERE recorded_at IS NOT NULL GROUP BY ALL)
SELECT user_id, movie_id, recorded_at, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM copies GROUP BY user_id, movie_id, recorded_at HAVING count(*) >= 2
"""
BELIEF_OUTCOME_ACCURACY_SQL = SILVER_CTES_SQL + f"""
, paired AS (
  SELECT *,
         last_value(CASE WHEN is_seen_label = 'not_seen' AND user_predict_rating IS NOT NULL
                         THEN {{'p': user_predict_rating, 'c': user_certainty}} END IGNORE NULLS)
           OVER (PARTITION BY user_id, movie_id ORDER BY {_ORDER_ASC}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY recorded_at DESC NULLS LAST, is_seen_label DESC NULLS LAST,
                                     watch_date DESC NULLS LAST, user_elicit_rating DESC NULLS LAST,
                                     user_predict_rating DESC NULLS LAST, system_predict_rating DESC NULLS LAST,
                                     user_certainty DESC NULLS LAST, month_idx DESC NULLS LAST,
                                     source_group DESC NULLS LAST) AS rn
  FROM clean_beliefs
)
, outcome_rows AS (
  SELECT user_id, abs(user_elicit_rating - before.p) AS e, before.c AS certainty FROM paired
  WHERE rn = 1 AND is_seen_label = 'seen' AND user_elicit_rating IS NOT NULL AND before IS NOT NULL
)
SELECT user_id, count(*) AS rated_movies_count, {_r('avg(e)', 4)} AS mean_absolute_error,
       {_r('stddev_samp(e)', 4)} AS stddev_error, {_r('max(e)', 1)} AS max_error,
       {_r('avg(certainty)', 4)} AS avg_certainty, {_r(_PCT.format('e <= 0.5'), 2)} AS pct_accurate_predictions
FROM outcome_rows GROUP BY user_id
"""
SYSTEM_ERROR_BY_GENRE_SQL = GOLD_CTES_SQL + f"""
SELECT m.genre, count(*) AS record_count, count(DISTINCT s.movie_id) AS distinct_movies,
       {_r('avg(abs(d))', 4)} AS mae, {_r('avg(d)', 4)} AS mean_bias,
       {_r(_PCT.format('abs(d) <= 0.5'), 2)} AS pct_good
FROM sys_rows s JOIN (SELECT movie_id, genre FROM clean_movies WHERE genre IS NOT NULL) m ON s.movie_id = m.movie_id
GROUP BY m.genre
"""
SYSTEM_BIAS_TREND_BY_GENRE_SQL = GOLD_CTES_SQL + f"""
SELECT m.genre, s.month_idx, count(*) AS record_count, {_r('avg(d)', 4)} AS mean_bias
FROM sys_rows s JOIN (SELECT DISTINCT movie_id, genre FROM clean_movies WHERE genre IS NOT NULL) m ON s.movie_id = m.movie_id
GROUP BY m.genre, s.month_idx
"""
BELIEF_REVISIONS_SQL = SILVER_CTES_SQL + f"""
, monthly AS (
  SELECT *, lead(1) OVER (PARTITION BY user_id, movie_id, month_idx ORDER BY {_ORDER_ASC}) IS NULL AS kept
  FROM clean_beliefs WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND month_idx IS NOT NULL
),
paired AS (
  SELECT *, lag(month_idx) OVER w AS previous_month_idx, lag(is_seen_label) OVER w AS previous_seen_label,
         user_predict_rating - lag(user_predict_rating) OVER w AS predict_shift,
         user_elicit_rating - lag(user_elicit_rating) OVER w AS elicit_shift
  FROM monthly WHERE kept WINDOW w AS (PARTITION BY user_id, movie_id ORDER BY month_idx)
)
SELECT user_id, movie_id, month_idx, previous_month_idx, previous_seen_label, is_seen_label AS seen_label,
       (previous_seen_label, is_seen_label) IN (('seen', 'not_seen'), ('not_seen', 'seen')) AS seen_flip,
       predict_shift, elicit_shift
FROM paired WHERE previous_month_idx IS NOT NULL
"""
