"""Analyses of the cleaned rating table.

The rating table is the largest input and one movie may hold a large share of
it.  Every grouping here aggregates partially on the map side, so the hot
movie reaches the shuffle as one partial row per task; joins to the
catalogue see either per-movie aggregates or go through the genre join,
whose hot key adaptive execution splits or broadcasts around.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions import columns as C
from cinemetric.operators.relational import count_if, union_all
from cinemetric.plans.dimension import DIMENSION_CTE_SQL
from cinemetric.plans.gold import GOLD_CTES_SQL, genre_join
from cinemetric.plans.silver import SILVER_CTES_SQL
from cinemetric.plans.silver import sql_round as _r

# Relative standard error asked of the distinct-count sketches: a 5% bound on
# the estimate then sits five standard errors out.
SKETCH_RSD = 0.01


def latest_rating_per_user_movie(ratings: DataFrame) -> DataFrame:
    """One current rating per user and movie, with the number of ratings.

    Greatest time wins (NULL lowest); ties go to the greater rating (NaN
    above numbers), then to the main feed.
    """
    main_first = F.when(F.col("source_table") == "rating_history", 1).otherwise(0)
    pick = F.max(F.struct(F.col("rated_at"), F.col("rating"), main_first.alias("_main"), F.col("source_table")))
    return ratings.groupBy("user_id", "movie_id").agg(
        pick.alias("_best"), F.count(F.lit(1)).alias("n_ratings")
    ).select(
        "user_id",
        "movie_id",
        F.col("_best.rating").alias("rating"),
        F.col("_best.rated_at").alias("rated_at"),
        F.col("_best.source_table").alias("source_table"),
        "n_ratings",
    )


def training_ratings(latest_ratings: DataFrame, *carry: str) -> DataFrame:
    """Latest ratings usable for fitting: known ids and a finite rating (``carry`` names more columns to keep)."""
    rating = F.col("rating")
    return latest_ratings.where(
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & rating.isNotNull()
        & ~F.isnan(rating)
        & (F.abs(rating) != float("inf"))
    ).select("user_id", "movie_id", "rating", *carry)


def movie_rating_summary(ratings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per-movie volume, level and rating period, with the current title."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("total_ratings"),
        F.count_distinct("user_id").alias("distinct_users"),
        C.r(F.avg("rating"), 4).alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    titles = dimension.select(
        "movie_id",
        C.title_without_year(F.col("title")).alias("title"),
        C.year_of_title(F.col("title")).alias("year_movie"),
    )
    return per_movie.join(titles, "movie_id", "left")


def top_movies_per_genre(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k most-rated movies of each genre with their average rating.

    The rank filter lets Spark keep only the top k per genre inside each task
    before the shuffle (window group limit), so a large genre never travels
    whole.
    """
    per_movie = genre_join(movies, ratings).groupBy("genre", "movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), C.r(F.avg("rating"), 4).alias("avg_rating")
    )
    w = Window.partitionBy("genre").orderBy(F.desc("n_ratings"), F.asc("movie_id"))
    return (
        per_movie.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("genre", "rank", "movie_id", "n_ratings", "avg_rating")
    )


def genre_rating_trend(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Genre rating volume and level per UTC calendar year of rating."""
    rating = F.col("rating")
    n = F.count(F.lit(1))
    joined = genre_join(movies, ratings).withColumn("rating_year", F.year(C.utc_date(F.col("rated_at"))))
    return joined.groupBy("genre", "rating_year").agg(
        n.alias("total_ratings"),
        F.count_distinct("user_id").alias("distinct_users"),
        C.r(F.avg(rating), 4).alias("avg_rating"),
        C.pct(count_if(rating >= 4.0), n).alias("pct_high_ratings"),
    )


def rating_distribution_by_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Histogram of rating values per genre, with each value's share."""
    counts = genre_join(movies, ratings).groupBy("genre", "rating").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the histogram (genres x distinct values), not ratings.
    total = F.sum("n").over(Window.partitionBy("genre"))
    return counts.select("genre", "rating", "n", C.ratio(F.col("n"), total).alias("share"))


def monthly_rating_volume(ratings: DataFrame) -> DataFrame:
    """Monthly rating volume, active users and average rating per feed."""
    return ratings.groupBy("source_table", C.utc_month(F.col("rated_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("active_users"),
        C.r(F.avg("rating"), 4).alias("avg_rating"),
    )


def _activity(ratings: DataFrame, beliefs: DataFrame, recommendations: DataFrame) -> DataFrame:
    return union_all(
        [
            ratings.select("user_id", F.col("rated_at").alias("event_at"), F.lit("rating").alias("kind")),
            beliefs.select("user_id", F.col("recorded_at").alias("event_at"), F.lit("answer").alias("kind")),
            recommendations.select(
                "user_id", F.col("recommended_at").alias("event_at"), F.lit("recommendation").alias("kind")
            ),
        ]
    )


def user_activity_summary(ratings: DataFrame, beliefs: DataFrame, recommendations: DataFrame) -> DataFrame:
    """One profile row per user across ratings, answers and recommendations."""
    kind = F.col("kind")
    return (
        _activity(ratings, beliefs, recommendations)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count_if(kind == "rating").alias("n_ratings"),
            count_if(kind == "answer").alias("n_answers"),
            count_if(kind == "recommendation").alias("n_recommendations"),
            F.min("event_at").alias("first_activity"),
            F.max("event_at").alias("last_activity"),
        )
    )


def approx_monthly_active_users(ratings: DataFrame, beliefs: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Activity rows and estimated distinct users per UTC month (HyperLogLog++)."""
    rows = _activity(ratings, beliefs, recommendations).where(
        F.col("user_id").isNotNull() & F.col("event_at").isNotNull()
    )
    return rows.groupBy(C.utc_month(F.col("event_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct("user_id", SKETCH_RSD).alias("approx_users"),
    )


def approx_genre_distinct_users(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Genre volume with sketched distinct users and movies.

    The sketches merge map-side like sums, so no (genre, user) pairs are
    shuffled, unlike an exact distinct count.
    """
    return genre_join(movies, ratings).groupBy("genre").agg(
        F.count(F.lit(1)).alias("total_ratings"),
        F.approx_count_distinct("user_id", SKETCH_RSD).alias("approx_distinct_users"),
        F.approx_count_distinct("movie_id", SKETCH_RSD).alias("approx_distinct_movies"),
    )


def approx_rating_quantiles_by_genre(
    movies: DataFrame, ratings: DataFrame, quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)
) -> DataFrame:
    """Quartiles of ratings per genre (NaN left out), as nearest-rank values.

    Ratings first collapse to a histogram per (genre, rating) with map-side
    partial counts, so the rows never travel; each genre's window then runs
    over its distinct rating values only (a handful on a star scale).  For
    quantile q the answer is the rating whose rank span lies nearest to
    q * n, the lower rating on ties, so it is always a rating that occurs.
    """
    rows = genre_join(movies, ratings).where(~F.isnan("rating"))
    hist = rows.groupBy("genre", "rating").agg(F.count(F.lit(1)).alias("_c"))
    by_value = Window.partitionBy("genre").orderBy("rating")
    spans = hist.select(
        "genre",
        "rating",
        F.sum("_c").over(by_value.rowsBetween(Window.unboundedPreceding, 0)).alias("_last"),
        F.sum("_c").over(Window.partitionBy("genre")).alias("_n"),
        "_c",
    ).withColumn("_first", F.col("_last") - F.col("_c") + 1)
    picks = []
    for i, q in enumerate(quantiles):
        target = F.col("_n") * F.lit(q)
        distance = F.greatest(F.col("_first") - target, target - F.col("_last"), F.lit(0.0))
        picks.append(F.min_by("rating", F.struct(distance, F.col("rating"))).alias(f"_q{i}"))
    out = spans.groupBy("genre").agg(F.first("_n").alias("n"), *picks)
    names = ["p25", "p50", "p75"] if len(quantiles) == 3 else [f"q{i}" for i in range(len(quantiles))]
    return out.select("genre", "n", *[F.col(f"_q{i}").alias(name) for i, name in enumerate(names)])


def approx_top_rated_movies(ratings: DataFrame, k: int = 20) -> DataFrame:
    """The k most-rated movies with their counts.

    Per-movie counts aggregate map-side, so the hot movie is one partial row
    per task; the counts are exact, which the estimate bound allows.
    """
    counts = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    return counts.orderBy(F.desc("est_count"), F.asc("movie_id")).limit(k)


def rating_out_of_range(ratings: DataFrame) -> DataFrame:
    """Ratings off the half-star scale 0.5..5.0, per feed and value."""
    rating = F.col("rating")
    on_scale = (~F.isnan(rating)) & rating.between(0.5, 5.0) & (rating * 2 == F.floor(rating * 2))
    return ratings.where(~on_scale).groupBy("source_table", "rating").agg(F.count(F.lit(1)).alias("n"))


def elicitation_coverage(elicitation: DataFrame, beliefs: DataFrame) -> DataFrame:
    """Offered movies that got any answer, per month and strategy."""
    offered = (
        elicitation.where(F.col("movie_id").isNotNull() & F.col("month_idx").isNotNull())
        .select("month_idx", "source_label", "movie_id")
        .distinct()
    )
    answered = beliefs.select("movie_id", "month_idx").distinct().withColumn("_answered", F.lit(1))
    joined = offered.join(answered, ["movie_id", "month_idx"], "left")
    return joined.groupBy("month_idx", "source_label").agg(
        F.count(F.lit(1)).alias("offered_movies"),
        F.count("_answered").alias("answered_movies"),
    ).withColumn("coverage", C.ratio(F.col("answered_movies"), F.col("offered_movies")))


# Reference SQL (DuckDB) ------------------------------------------------------

_PCT = "CAST(count(CASE WHEN {0} THEN 1 END) AS DOUBLE) * 100.0 / count(*)"
_ACTIVITY_CTE = """
, activity AS (
  SELECT user_id, rated_at AS event_at, 'rating' AS kind FROM clean_ratings
  UNION ALL SELECT user_id, recorded_at, 'answer' FROM clean_beliefs
  UNION ALL SELECT user_id, recommended_at, 'recommendation' FROM clean_recommendations
)
"""

LATEST_RATING_PER_USER_MOVIE_SQL = SILVER_CTES_SQL + """
SELECT user_id, movie_id, rating, rated_at, source_table, n_ratings FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_ratings,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY rated_at DESC NULLS LAST, rating DESC,
                                     CASE WHEN source_table = 'rating_history' THEN 1 ELSE 0 END DESC) AS rn
  FROM clean_ratings) WHERE rn = 1
"""
MOVIE_RATING_SUMMARY_SQL = SILVER_CTES_SQL + DIMENSION_CTE_SQL + f"""
, per_movie AS (
  SELECT movie_id, count(*) AS total_ratings, count(DISTINCT user_id) AS distinct_users,
         {_r('avg(rating)', 4)} AS avg_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
  FROM clean_ratings GROUP BY movie_id
)
SELECT p.*, trim(regexp_replace(d.title, '\\s*\\([0-9]{{4}}\\)\\s*$', '')) AS title,
       CAST(NULLIF(regexp_extract(d.title, '\\(([0-9]{{4}})\\)', 1), '') AS INTEGER) AS year_movie
FROM per_movie p LEFT JOIN movie_dimension d ON p.movie_id = d.movie_id
"""
TOP_MOVIES_PER_GENRE_SQL = GOLD_CTES_SQL + f"""
SELECT genre, rank, movie_id, n_ratings, avg_rating FROM (
  SELECT genre, movie_id, n_ratings, avg_rating,
         CAST(row_number() OVER (PARTITION BY genre ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank
  FROM (SELECT genre, movie_id, count(*) AS n_ratings, {_r('avg(rating)', 4)} AS avg_rating
        FROM genre_join GROUP BY genre, movie_id))
WHERE rank <= 10
"""
GENRE_RATING_TREND_SQL = GOLD_CTES_SQL + f"""
SELECT genre, CAST(year(rated_date) AS INTEGER) AS rating_year, count(*) AS total_ratings,
       count(DISTINCT user_id) AS distinct_users, {_r('avg(rating)', 4)} AS avg_rating,
       {_r(_PCT.format('rating >= 4.0'), 2)} AS pct_high_ratings
FROM genre_join GROUP BY genre, rating_year
"""
RATING_DISTRIBUTION_BY_GENRE_SQL = GOLD_CTES_SQL + f"""
SELECT genre, rating, n, {_r('CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY genre)', 4)} AS share
FROM (SELECT genre, rating, count(*) AS n FROM genre_join GROUP BY genre, rating)
"""
MONTHLY_RATING_VOLUME_SQL = SILVER_CTES_SQL + f"""
SELECT source_table, CAST(date_trunc('month', rated_date) AS DATE) AS month, count(*) AS n_ratings,
       count(DISTINCT user_id) AS active_users, {_r('avg(rating)', 4)} AS avg_rating
FROM clean_ratings GROUP BY source_table, month
"""
USER_ACTIVITY_SUMMARY_SQL = SILVER_CTES_SQL + _ACTIVITY_CTE + """
SELECT user_id, count(CASE WHEN kind = 'rating' THEN 1 END) AS n_ratings, count(CASE WHEN kind = 'answer' THEN 1 END) AS n_answers,
       count(CASE WHEN kind = 'recommendation' THEN 1 END) AS n_recommendations,
       min(event_at) AS first_activity, max(event_at) AS last_activity
FROM activity WHERE user_id IS NOT NULL GROUP BY user_id
"""
RATING_OUT_OF_RANGE_SQL = SILVER_CTES_SQL + """
SELECT source_table, rating, count(*) AS n FROM clean_ratings
WHERE NOT (NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2))
GROUP BY source_table, rating
"""
ELICITATION_COVERAGE_SQL = SILVER_CTES_SQL + f"""
, offered AS (
  SELECT DISTINCT month_idx, source_label, movie_id FROM clean_elicitation_set
  WHERE movie_id IS NOT NULL AND month_idx IS NOT NULL
)
, answered AS (SELECT DISTINCT movie_id, month_idx FROM clean_beliefs)
SELECT month_idx, source_label, count(*) AS offered_movies, count(a.movie_id) AS answered_movies,
       {_r('CAST(count(a.movie_id) AS DOUBLE) / count(*)', 4)} AS coverage
FROM offered o LEFT JOIN answered a USING (movie_id, month_idx)
GROUP BY month_idx, source_label
"""
