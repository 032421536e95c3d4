"""Physical plan shapes that matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from cinemetric import jobs
from cinemetric.plans import gold


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


BATCH_JOBS = [
    jobs.latest_beliefs, jobs.genre_ratings, jobs.system_vs_actual, jobs.user_belief_accuracy,
    jobs.elicitation_source_summary, jobs.best_worst_movies, jobs.engagement_share, jobs.genre_quadrants,
    jobs.accuracy_drift, jobs.belief_outcome_accuracy, jobs.latest_rating_per_user_movie,
    jobs.movie_rating_summary, jobs.top_movies_per_genre, jobs.genre_rating_trend,
    jobs.rating_distribution_by_genre, jobs.user_activity_summary, jobs.approx_genre_distinct_users,
    jobs.approx_rating_quantiles_by_genre, jobs.approx_top_rated_movies, jobs.elicitation_coverage,
    jobs.recommendation_followup, jobs.recommendation_error, jobs.recommendation_novelty, jobs.quality_report,
    jobs.orphan_references, jobs.duplicate_lines_report, jobs.late_rows_report, jobs.system_prediction_calibration,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_cross_join_and_no_python(spark, folder, job):
    text = formatted(job(spark, folder))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                     "FlatMapGroupsInPandas", "MapInPandas"):
        assert operator not in text


def test_rescued_filter_and_columns_reach_the_scan(spark, folder):
    text = formatted(jobs._genre_mart(spark, folder))
    assert "PushedFilters: [IsNull(_rescued_data)" in text
    assert "file_path" not in text.split("ReadSchema")[1].split("\n")[0]


def test_latest_pick_aggregates_before_its_shuffle(spark, folder):
    text = formatted(jobs.latest_beliefs(spark, folder))
    before_exchange = text.split("Exchange")[0]
    assert "partial_max" in text and ("SortAggregate" in before_exchange or "HashAggregate" in before_exchange)


def test_top_movies_limits_each_genre_before_the_shuffle(spark, folder):
    text = formatted(jobs.top_movies_per_genre(spark, folder))
    assert "WindowGroupLimit" in text


def test_genre_grouping_is_partial_then_final(spark, folder):
    text = formatted(jobs._genre_mart(spark, folder))
    assert "partial_count" in text


@pytest.mark.parametrize(
    "job", [jobs._genre_mart, jobs._source_mart, jobs.movie_rating_summary, jobs.genre_rating_trend],
    ids=lambda j: j.__name__,
)
def test_groupings_do_not_triple_rows(spark, folder, job):
    assert "Expand" not in formatted(job(spark, folder))


def test_ratings_meet_by_user_before_the_genre_grouping(spark, folder):
    src = jobs.Inputs(spark, folder)
    plan = formatted(gold.genre_ratings(src.movies(), src.ratings()))
    assert "hashpartitioning(user_id" in plan and "REBALANCE_PARTITIONS_BY_COL" in plan


def test_a_shuffled_catalogue_join_leaves_users_together(spark, folder):
    src = jobs.Inputs(spark, folder)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = formatted(gold.genre_ratings(src.movies(), src.ratings()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "REBALANCE_PARTITIONS_BY_COL" in plan
    assert "hashpartitioning(genre" in plan and not re.search(r"hashpartitioning\(genre#\d+L?, user_id", plan)


def test_shuffled_tasks_stay_small(spark, folder):
    jobs.Inputs(spark, folder)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


def test_shuffles_start_with_more_partitions_than_the_session_names(spark, folder):
    src = jobs.Inputs(spark, folder)
    plan = formatted(gold.genre_ratings(src.movies(), src.ratings()))
    counts = [int(n) for n in re.findall(r"hashpartitioning\([^)]*, (\d+)\)", plan)]
    assert counts and min(counts) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_large_file_is_read_in_small_tasks(spark, scratch):
    jobs.Inputs(spark, scratch)
    (spark.range(0, 12_000_000, 1, 1).select(F.xxhash64("id").alias("v"))
     .write.option("parquet.block.size", 8 << 20).parquet(f"{scratch}/t.parquet"))
    before = spark.conf.get("spark.sql.files.minPartitionNum", None)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(f"{scratch}/t.parquet").rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum") if before is None else spark.conf.set("spark.sql.files.minPartitionNum", before)
