"""Groups of movies that many users like together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.session import shared_dir

LIKED = 4.0
LEAST_PERCENT = 5


def movies_liked_together(training: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Sets of two or more movies that ``least_percent`` percent of all users like in full.

    ``training`` has user_id, movie_id and a finite rating, one row per pair.
    ``lift`` tells how many times more users like the whole set than would if
    they liked its movies independently.  Movies that too few users like can't be
    in any set, so they are left out before users' lists are formed; Spark ML then
    grows the sets from pattern trees, one per part of the movies.
    """
    shared_dir(training.sparkSession)
    known = training.select("user_id", "movie_id", (F.col("rating") >= LIKED).alias("liked")).checkpoint()
    users = known.select("user_id").distinct().count()
    liked = known.where("liked").select("user_id", "movie_id").distinct()
    least = -(-users * least_percent // 100)
    popular = liked.groupBy("movie_id").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    lists = liked.join(popular, "movie_id").groupBy("user_id").agg(F.collect_list("movie_id").alias("items")).checkpoint()
    # The model counts against the lists it is given; half a user less keeps rounding from raising the limit.
    support = min(1.0, max(least - 0.5, 0.0) / max(lists.count(), 1))
    sets = FPGrowth(itemsCol="items", minSupport=support).fit(lists).freqItemsets.where(F.size("items") > 1)
    found = sets.select(F.array_sort("items").alias("movies"), F.col("freq").alias("n_users"))
    share = F.col("n").cast("double") / users
    expected = (
        found.select("movies", "n_users", F.explode("movies").alias("movie_id")).join(popular, "movie_id")
        .groupBy("movies", "n_users").agg(F.product(share).alias("_expected"))
    )
    return expected.select("movies", "n_users", (F.col("n_users") / users / F.col("_expected")).alias("lift"))
