"""Rating models fitted with DataFrame aggregations.

* ``bias_baseline_model`` fits r ~ mu + b_user + b_movie by alternating
  regularised means.  Each half-step is a join of the ratings with the other
  side's biases and a grouping; the biases are one row per movie or user,
  so the planner may broadcast them when small and otherwise shuffle-joins.
  Lineage is cut after every half-step with a reliable checkpoint (short
  plans are also the fastest here), so a lost executor recomputes at most
  one half-step, not the whole fit.
* ``system_prediction_calibration`` is an ordinary least-squares line per
  strategy code from five sums (closed form, one aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions import columns as C
from cinemetric.operators.relational import numbered
from cinemetric.plans.gold import seen_with, system_error_rows
from cinemetric.session import shared_dir

# Shrinkage of the movie and user biases towards zero (pseudo-counts).
MOVIE_SHRINKAGE = 25.0
USER_SHRINKAGE = 10.0
ITERATIONS = 10
RATING_RANGE = (0.5, 5.0)


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder, ending its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Largest bias table broadcast to the rating side; beyond it the update is a
# shuffle join.  A bias row is an id, a double and a count (~32 bytes).
BROADCAST_BYTES = 256 * 1024 * 1024
BIAS_ROW_BYTES = 32


def _side(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast the bias table when its row count proves it small enough."""
    return F.broadcast(df) if rows * BIAS_ROW_BYTES <= BROADCAST_BYTES else df


def bias_baseline_model(
    training: DataFrame,
    iterations: int = ITERATIONS,
    movie_shrinkage: float = MOVIE_SHRINKAGE,
    user_shrinkage: float = USER_SHRINKAGE,
) -> DataFrame:
    """Global mean plus user and movie biases by alternating updates.

    ``training`` holds user_id, movie_id and a finite rating.  Output rows:
    ('global', 0, mu, n), then one per movie and per user with its bias and
    rating count.

    The ratings are stored once, and the residuals are kept twice: brought
    together by user and by movie, in tasks of even size.  A half-step adds up
    one side's residuals in the copy brought together by it, so a task holds
    few sums and passes on little more than one per key, while a hot movie or
    user may still be spread over tasks.  The other side's biases (one row per
    user or movie) are broadcast when their counted size allows, else joined by
    shuffle.
    """
    spark = training.sparkSession
    known = _cut(training.select("user_id", "movie_id", "rating"))
    stats = known.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n")).first()
    mu, total = stats["mu"], stats["n"]
    resid = known.select("user_id", "movie_id", (F.col("rating") - F.lit(mu).cast("double")).alias("_r"))
    by_user, by_movie = (resid.hint("rebalance", key).persist() for key in ("user_id", "movie_id"))
    users = _cut(by_user.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).withColumn("bias", F.lit(0.0)))
    # Row counts of the two bias tables decide whether they may be broadcast.
    n_users = users.count()
    n_movies = by_movie.select("movie_id").distinct().count()
    movies = None
    for _ in range(iterations):
        bu = _side(users.select("user_id", F.col("bias").alias("_bu")), n_users)
        movies = (
            by_movie.join(bu, "user_id")
            .groupBy("movie_id")
            .agg(
                (F.sum(F.col("_r") - F.col("_bu")) / (F.lit(movie_shrinkage) + F.count(F.lit(1)))).alias("bias"),
                F.count(F.lit(1)).alias("n"),
            )
        )
        movies = _cut(movies)  # read by the user step and, at the end, by the result
        bi = _side(movies.select("movie_id", F.col("bias").alias("_bi")), n_movies)
        users = (
            by_user.join(bi, "movie_id")
            .groupBy("user_id")
            .agg(
                (F.sum(F.col("_r") - F.col("_bi")) / (F.lit(user_shrinkage) + F.count(F.lit(1)))).alias("bias"),
                F.count(F.lit(1)).alias("n"),
            )
        )
        users = _cut(users)
    by_user.unpersist()
    by_movie.unpersist()
    head = spark.createDataFrame(
        [("global", 0, None if mu is None else float(mu), int(total))],
        "entity string, id bigint, bias double, n bigint",
    )
    return head.unionByName(
        movies.select(F.lit("movie").alias("entity"), F.col("movie_id").alias("id"), "bias", "n")
    ).unionByName(users.select(F.lit("user").alias("entity"), F.col("user_id").alias("id"), "bias", "n"))


def rating_prediction_model(training: DataFrame, latest: DataFrame) -> DataFrame:
    """Predict users' survey ratings from their rating history.

    Fits the bias baseline on ``training`` and scores every seen latest
    answer with an elicited rating whose user and movie both occur in
    training.
    """
    model = bias_baseline_model(training)
    targets = seen_with(latest, "user_elicit_rating").select("user_id", "movie_id", "user_elicit_rating")
    mu = model.where(F.col("entity") == "global").select("bias").first()["bias"]
    movie = model.where(F.col("entity") == "movie").select(F.col("id").alias("movie_id"), F.col("bias").alias("_bi"))
    user = model.where(F.col("entity") == "user").select(F.col("id").alias("user_id"), F.col("bias").alias("_bu"))
    low, high = RATING_RANGE
    raw = F.lit(mu) + F.col("_bi") + F.col("_bu")
    return (
        targets.join(movie, "movie_id", "inner")
        .join(user, "user_id", "inner")
        .select(
            "user_id",
            "movie_id",
            "user_elicit_rating",
            F.least(F.greatest(raw, F.lit(low)), F.lit(high)).alias("prediction"),
        )
    )


def recommend_movies(training: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies each user in ``training`` has not rated that the bias model expects them to like best.

    For one user the model orders movies by their bias alone, so all users
    share one ranking and differ in what they have rated.  The m-th unrated
    movie lies m + j places down, where j rated ones come before it; only a
    user's rated movies near the top matter, and no user meets every movie.
    """
    model = _cut(bias_baseline_model(training))
    mu = model.where(F.col("entity") == "global").first()["bias"]
    movies = model.where(F.col("entity") == "movie").select(F.col("id").alias("movie_id"), F.col("bias").alias("_bi"))
    users = model.where(F.col("entity") == "user").select(F.col("id").alias("user_id"), F.col("bias").alias("_bu"))
    place = _cut(numbered(movies, "_place", F.desc("_bi"), F.asc("movie_id")))
    rated = ratings.select("user_id", "movie_id").distinct().join(place.select("movie_id", "_place"), "movie_id")
    before = F.col("_place") - F.row_number().over(Window.partitionBy("user_id").orderBy("_place"))  # unrated places above
    near = rated.select("user_id", before.alias("_above")).where(F.col("_above") < k)
    skipped = near.groupBy("user_id").agg(F.collect_list("_above").alias("_above"))
    free = (
        users.join(skipped, "user_id", "left")
        .withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(k))))
        .withColumn("_place", F.col("rank") + F.coalesce(F.size(F.filter("_above", lambda a: a < F.col("rank"))), F.lit(0)))
    )
    low, high = RATING_RANGE
    expected = F.least(F.greatest(F.lit(mu) + F.col("_bu") + F.col("_bi"), F.lit(low)), F.lit(high))
    return free.join(place, "_place").select("user_id", "rank", "movie_id", expected.alias("predicted_rating"))


def system_prediction_calibration(latest: DataFrame) -> DataFrame:
    """Least-squares line y ~ a + b*s per strategy code, with MAE before and after.

    The line comes from five sums in one aggregation; the coefficients (one
    row per strategy code) then join back for the corrected error.  A group
    with fewer than two rows or a constant prediction has no line.
    """
    rows = system_error_rows(latest).select(
        "source_group", F.col("system_predict_rating").alias("s"), F.col("user_elicit_rating").alias("y")
    )
    s, y = F.col("s"), F.col("y")
    fits = rows.groupBy("source_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(s).alias("_ss"),
        F.sum(y).alias("_sy"),
        F.sum(s * s).alias("_sss"),
        F.sum(s * y).alias("_ssy"),
        F.min(s).alias("_smin"),
        F.max(s).alias("_smax"),
    )
    n = F.col("n").cast("double")
    sxx = F.col("_sss") - F.col("_ss") * F.col("_ss") / n
    sxy = F.col("_ssy") - F.col("_ss") * F.col("_sy") / n
    fitted = (F.col("n") >= 2) & (F.col("_smin") != F.col("_smax"))
    coef = fits.select(
        "source_group",
        "n",
        F.when(fitted, (F.col("_sy") - (sxy / sxx) * F.col("_ss")) / n).alias("intercept"),
        F.when(fitted, sxy / sxx).alias("slope"),
    )
    # One coefficient row per strategy code; NULL codes form a group, hence
    # the null-safe key.
    coef = coef.withColumnRenamed("source_group", "_group")
    joined = rows.join(coef, F.col("source_group").eqNullSafe(F.col("_group")))
    after = F.abs(F.col("intercept") + F.col("slope") * s - y)
    errors = joined.groupBy("source_group").agg(
        F.first("n").alias("n"),
        F.first("intercept").alias("intercept"),
        F.first("slope").alias("slope"),
        C.r(F.avg(F.abs(s - y)), 4).alias("mae_before"),
        C.r(F.avg(after), 4).alias("mae_after"),
    )
    return errors.select("source_group", "n", "intercept", "slope", "mae_before", "mae_after")
