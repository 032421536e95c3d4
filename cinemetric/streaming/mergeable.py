"""Results kept up to date from new rating files alone, as pieces that can be merged.

Every micro-batch adds a small summary of its own rows, in a partition that a
retry overwrites; readers merge the summaries.  As merging does not depend on
order, late files correct what is already stored, and a restart counts no file
twice.  The checkpoint remembers which files were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.functions import columns as C
from cinemetric.plans import silver
from cinemetric.plans.gold import GOLD_CTES_SQL
from cinemetric.streaming.ingest import read_bronze_stream
from cinemetric.streaming.queries import add_batches, rating_stream

AUDIENCE_MONTHS = 12
SKETCH_BITS = 14  # 2**14 registers: a standard error below one percent
SITTING_GAP = 1_800  # seconds


def update_genre_audience(spark: SparkSession, movies: DataFrame, history_dir: str, additional_dir: str, table: str, checkpoint: str) -> None:
    """Add the rating files not read before to ``table``: per genre and month a count and a sketch of users.

    ``movies`` is the cleaned catalogue.  Ratings dated after their file landed
    are misread times and left out.
    """
    ratings = silver.clean_ratings(
        read_bronze_stream(spark, "rating_history", history_dir), read_bronze_stream(spark, "additional_ratings", additional_dir), ["load_ts"]
    )
    dated = ratings.where("rated_at <= load_ts").select("movie_id", "user_id", C.utc_month(F.col("rated_at")).alias("month"))
    genres = movies.where("movie_id is not null and genre is not null").select("movie_id", "genre").distinct()

    def summary(batch: DataFrame) -> DataFrame:
        return batch.join(genres, "movie_id").groupBy("genre", "month").agg(
            F.count("*").alias("n_ratings"), F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users")
        )

    add_batches(dated, "genre_audience", checkpoint, table, summary)


def genre_audience(spark: SparkSession, table: str, months: int = AUDIENCE_MONTHS) -> DataFrame:
    """Ratings and distinct users of each genre in the ``months`` months up to each month with ratings.

    Counts are exact, distinct users estimated.
    """
    # Each stored month counts towards its own total and those of the months after it.
    towards = spark.read.parquet(table).withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    totals = towards.groupBy("genre", F.add_months("month", F.col("later")).alias("month")).agg(
        F.sum("n_ratings").alias("n_ratings"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("distinct_users"), F.min("later").alias("_own")
    )
    return totals.where("_own = 0").drop("_own")


def update_sittings(spark: SparkSession, history_dir: str, additional_dir: str, table: str, checkpoint: str) -> None:
    """Add the rating files not read before to ``table``: first and last time and count per user and half-hour."""
    ratings = rating_stream(spark, history_dir, additional_dir).where("user_id is not null and rated_at is not null")

    def summary(batch: DataFrame) -> DataFrame:
        # All ratings of one slot lie in one sitting, so a very active user's rows need not meet in one task.
        slot = F.floor(F.unix_seconds("rated_at") / SITTING_GAP).alias("slot")
        return batch.groupBy("user_id", slot).agg(F.min("rated_at").alias("started_at"), F.max("rated_at").alias("ended_at"), F.count("*").alias("n_ratings")).drop("slot")

    add_batches(ratings.select("user_id", "rated_at"), "rating_sittings", checkpoint, table, summary)


def rating_sittings(spark: SparkSession, table: str) -> DataFrame:
    """Sittings of all users: ratings at most ``SITTING_GAP`` seconds after the one before belong together.

    A user's stored summaries meet once, in order of time.  What came before a
    sitting and what came before the next one give its end and its count.
    """
    in_order = Window.partitionBy("user_id").orderBy("started_at")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    overall = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summaries = spark.read.parquet(table).select(
        "user_id", "started_at",
        F.max("ended_at").over(before).alias("_ended"), F.coalesce(F.sum("n_ratings").over(before), F.lit(0)).alias("_n"),
        F.max("ended_at").over(overall).alias("_last"), F.sum("n_ratings").over(overall).alias("_all"),
    )
    pause = F.unix_micros("started_at") - F.unix_micros("_ended")
    first = summaries.where(F.coalesce(pause > SITTING_GAP * 1_000_000, F.lit(True)))
    following = lambda column, at_end: F.coalesce(F.lead(column).over(in_order), at_end)
    return first.select(
        "user_id", "started_at", following("_ended", "_last").alias("ended_at"), (following("_n", "_all") - F.col("_n")).alias("n_ratings")
    )


# Reference SQL (DuckDB); the users of the first query are exact --------------

GENRE_AUDIENCE_SQL = GOLD_CTES_SQL + """
, landed AS (SELECT * FROM rating_history UNION ALL SELECT * FROM additional_ratings)
, dated AS (
  SELECT userId AS user_id, movieId AS movie_id, date_trunc('month', make_timestamp(try_cast(trim(tstamp) AS BIGINT) * 1000000)) AS month
  FROM landed
  WHERE _rescued_data IS NULL AND try_cast(trim(rating) AS DOUBLE) IS NOT NULL
    AND regexp_full_match(trim(tstamp), '[+-]?[0-9]+') AND try_cast(trim(tstamp) AS BIGINT) * 1000000 <= epoch_us(load_ts)
)
, joined AS (
  SELECT g.genre, d.month, d.user_id FROM dated d
  JOIN (SELECT DISTINCT movie_id, genre FROM clean_movies WHERE genre IS NOT NULL) g USING (movie_id)
)
SELECT m.genre, CAST(m.month AS DATE) AS month, count(*) AS n_ratings, count(DISTINCT j.user_id) AS distinct_users
FROM (SELECT DISTINCT genre, month FROM joined) m
JOIN joined j ON j.genre = m.genre AND j.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY ALL
"""
RATING_SITTINGS_SQL = silver.SILVER_CTES_SQL + f"""
, timed AS (
  SELECT user_id, rated_at, epoch_us(rated_at) - lag(epoch_us(rated_at)) OVER (PARTITION BY user_id ORDER BY epoch_us(rated_at)) AS pause
  FROM clean_ratings WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
)
, numbered AS (
  SELECT user_id, rated_at, count(CASE WHEN pause IS NULL OR pause > {SITTING_GAP}000000 THEN 1 END)
         OVER (PARTITION BY user_id ORDER BY epoch_us(rated_at)) AS sitting
  FROM timed
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_ratings
FROM numbered GROUP BY user_id, sitting
"""
