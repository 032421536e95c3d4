"""Streaming analyses over the bronze tables.

Each query reads the stored bronze tables as streams (their micro-batch
files, oldest first; ingestion keeps landing CSV lines whole there), cleans
them exactly as the batch jobs do (cleaning is row-local, so the same
functions apply to streaming DataFrames) and keeps its result in a table
through a checkpointed ``foreachBatch`` sink.  ``availableNow`` runs consume
what has arrived and stop; a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators.relational import count_if, latest_per_key
from cinemetric.plans import silver
from cinemetric.plans.gold import GOLD_CTES_SQL, genre_join
from cinemetric.session import shuffle_partitions
from cinemetric.streaming.ingest import FILES_PER_BATCH, read_bronze_stream

BATCH_COL = "batch"
# Counts per day are a few thousand rows at most, however many ratings come in.  Every
# partition of such state is a task in every micro-batch and reports its own metrics.
DAILY_STATE_PARTITIONS = 4


def _run(stream: DataFrame, name: str, checkpoint: str, sink, mode: str, partitions: int | None = None) -> None:
    """Consume what has arrived; ``partitions`` sets the number of shuffled tasks (the session's by default)."""
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(sink)
    )
    # A stream copies the session's settings when it starts.
    with shuffle_partitions(stream.sparkSession, partitions):
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"{name} failed: {query.exception()}")


def _replace(out: str):
    """Sink that replaces the table with each batch's complete result."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return write


def add_batches(stream: DataFrame, name: str, checkpoint: str, table: str, result) -> None:
    """Write ``result`` of each micro-batch to its own partition of ``table``, which a retry overwrites."""

    def write(batch: DataFrame, batch_id: int) -> None:
        result(batch).write.mode("overwrite").parquet(f"{table}/{BATCH_COL}={batch_id}")

    _run(stream, name, checkpoint, write, "append")


def rating_stream(
    spark: SparkSession, history_dir: str, additional_dir: str, max_files: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Cleaned ratings of both feeds as one stream."""
    history = read_bronze_stream(spark, "rating_history", history_dir, max_files)
    additional = read_bronze_stream(spark, "additional_ratings", additional_dir, max_files)
    return silver.clean_ratings(history, additional)


def stream_daily_rating_counts(
    spark: SparkSession, history_dir: str, additional_dir: str, out: str, checkpoint: str
) -> DataFrame:
    """Daily rating counts over both feeds; late files still count.

    State is one row per day, kept without a watermark so that no late row
    is dropped; the table is replaced by the full result after each batch.
    """
    ratings = rating_stream(spark, history_dir, additional_dir)
    counts = ratings.where(F.col("rated_at").isNotNull()).groupBy("rated_date").agg(
        F.count(F.lit(1)).alias("n_ratings"), count_if(F.col("rating") >= 4.0).alias("high_ratings")
    )
    _run(counts, "daily_rating_counts", checkpoint, _replace(out), "complete", DAILY_STATE_PARTITIONS)
    return spark.read.parquet(out)


def stream_genre_rating_totals(
    spark: SparkSession, movies: DataFrame, history_dir: str, additional_dir: str, out: str, checkpoint: str
) -> DataFrame:
    """Running per-genre totals: rating streams joined to the static catalogue."""
    joined = genre_join(movies, rating_stream(spark, history_dir, additional_dir))
    totals = joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("total_ratings"),
        count_if(F.col("rating") >= 4.0).alias("high_ratings"),
        F.sum("rating").alias("rating_sum"),
    )
    _run(totals, "genre_rating_totals", checkpoint, _replace(out), "complete")
    return spark.read.parquet(out)


def stream_latest_beliefs(spark: SparkSession, beliefs_dir: str, out: str, checkpoint: str) -> DataFrame:
    """Latest answer per (user, movie) as a streaming upsert.

    Each micro-batch reduces its own rows to one per key and appends them as
    partition ``batch=<id>`` (overwritten on retry); the table is read back
    with the same winner rule, which is a maximum and so independent of the
    order the files arrived in.  An older late answer never wins.
    """
    beliefs = silver.clean_beliefs(read_bronze_stream(spark, "beliefs", beliefs_dir))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        silver.latest_beliefs(batch).write.mode("overwrite").parquet(f"{out}/{BATCH_COL}={batch_id}")

    _run(beliefs, "latest_beliefs", checkpoint, upsert, "append")
    return read_upserted_beliefs(spark, out)


def read_upserted_beliefs(spark: SparkSession, out: str) -> DataFrame:
    """Current latest answers from the upsert table."""
    stored = spark.read.parquet(out).select(*silver.BELIEF_COLUMNS)
    return latest_per_key(stored, ["user_id", "movie_id"], silver.LATEST_BELIEF_ORDER)


FOLLOWUP_SECONDS = 2_592_000  # 30 days


def _follows(recs: DataFrame, rates: DataFrame) -> DataFrame:
    """Recommendations with the ratings that the same user gave the movie within ``FOLLOWUP_SECONDS``."""
    recs = recs.select("user_id", "movie_id", F.col("at").alias("recommended_at"), F.col("value").alias("predicted_rating"))
    rates = rates.select("user_id", "movie_id", F.col("at").alias("rated_at"), F.col("value").alias("rating"))
    waited = F.unix_micros("rated_at") - F.unix_micros("recommended_at")
    return recs.join(rates, ["user_id", "movie_id"]).where(waited.between(0, FOLLOWUP_SECONDS * 1_000_000))


def stream_recommendation_followup(
    spark: SparkSession,
    recommendations_dir: str,
    history_dir: str,
    additional_dir: str,
    out: str,
    checkpoint: str,
) -> DataFrame:
    """Recommendations joined with the ratings that followed within 30 days, as both stream in.

    The files of a pair may land in any order and any time apart, so no row may
    be forgotten.  Instead of join state that grows for good, each micro-batch
    stores its rows under ``out``/rows and joins them with each other and with
    the other side's rows of earlier batches.  Rows and pairs of a batch have
    partitions of their own, rewritten on retry, so a restart repeats no pair.
    """
    event = lambda rows, shown, at, value: rows.select("user_id", "movie_id", F.col(at).alias("at"), F.col(value).alias("value"), F.lit(shown).alias("shown"))
    recs = silver.clean_recommendations(read_bronze_stream(spark, "recommendations", recommendations_dir))
    both = event(recs, True, "recommended_at", "predicted_rating").unionByName(
        event(rating_stream(spark, history_dir, additional_dir), False, "rated_at", "rating")
    )
    known = both.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("at").isNotNull())

    def pair(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/rows/{BATCH_COL}={batch_id}")
        rows = spark.read.parquet(f"{out}/rows")
        new, earlier = rows.where(F.col(BATCH_COL) == batch_id), rows.where(F.col(BATCH_COL) < batch_id)
        upto = rows.where(F.col(BATCH_COL) <= batch_id)
        pairs = _follows(new.where("shown"), upto.where("not shown")).unionByName(_follows(earlier.where("shown"), new.where("not shown")))
        pairs.write.mode("overwrite").parquet(f"{out}/pairs/{BATCH_COL}={batch_id}")

    _run(known, "recommendation_followup", checkpoint, pair, "append")
    return spark.read.parquet(f"{out}/pairs").select("user_id", "movie_id", "recommended_at", "predicted_rating", "rated_at", "rating")


def stream_rating_counts_with_watermark(
    spark: SparkSession,
    history_dir: str,
    additional_dir: str,
    out: str,
    checkpoint: str,
    window: str = "1 day",
    delay: str = "30 days",
    files_per_batch: int = 8,
) -> DataFrame:
    """Windowed rating counts that drop rows later than the watermark.

    Bronze files are read a few per micro-batch in arrival order, so the watermark
    advances with the data and rows arriving more than ``delay`` behind the
    newest rating seen are dropped (Spark applies the cut-off of the previous
    micro-batch); windows are appended once the watermark closes them.  Times in
    the future (milliseconds read as seconds) are no ratings' times: they are left
    out, or the watermark would pass every real rating.
    """
    ratings = rating_stream(spark, history_dir, additional_dir, max_files=files_per_batch).where(
        F.col("rated_at") <= F.current_timestamp()
    )
    counts = (
        ratings.withWatermark("rated_at", delay)
        .groupBy(F.window("rated_at", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_ratings")
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/{BATCH_COL}={batch_id}")

    _run(counts, "rating_counts_with_watermark", checkpoint, append, "append", DAILY_STATE_PARTITIONS)
    return spark.read.parquet(out).select("window_start", "window_end", "n_ratings")


# Reference SQL (DuckDB) of the final results, which equal batch queries ------

STREAM_DAILY_RATING_COUNTS_SQL = silver.SILVER_CTES_SQL + """
SELECT rated_date, count(*) AS n_ratings, count(CASE WHEN rating >= 4.0 THEN 1 END) AS high_ratings
FROM clean_ratings WHERE rated_at IS NOT NULL GROUP BY rated_date
"""
STREAM_GENRE_RATING_TOTALS_SQL = GOLD_CTES_SQL + """
SELECT genre, count(*) AS total_ratings, count(CASE WHEN rating >= 4.0 THEN 1 END) AS high_ratings,
       sum(rating) AS rating_sum
FROM genre_join GROUP BY genre
"""
STREAM_LATEST_BELIEFS_SQL = silver.LATEST_BELIEFS_SQL
STREAM_RECOMMENDATION_FOLLOWUP_SQL = silver.SILVER_CTES_SQL + """
SELECT r.user_id, r.movie_id, r.recommended_at, r.predicted_rating, t.rated_at, t.rating
FROM clean_recommendations r JOIN clean_ratings t
  ON r.user_id = t.user_id AND r.movie_id = t.movie_id
 AND epoch_us(t.rated_at) BETWEEN epoch_us(r.recommended_at) AND epoch_us(r.recommended_at) + 2592000000000
"""
