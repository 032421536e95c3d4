"""Layer-store placement and parameterised checks."""

from cinemetric import jobs
from cinemetric.session import lake_root, shared_dir


def test_lake_is_stable_per_input_folder(spark):
    a1, a2 = lake_root(spark, "/data/a"), lake_root(spark, "/data/a/")
    b = lake_root(spark, "/data/b")
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    assert a1 == a2 != b
    assert a1.startswith(base.rstrip("/") + "/cinemetric-lake-")


def test_checks_take_table_and_column(spark, data_root):
    folder = f"{data_root}/odd"
    assert jobs.check_unique(spark, folder, "genre_ratings", "genre").count() == 0
    labels = jobs.check_accepted_values(spark, folder, "clean_beliefs", "is_seen_label").collect()
    assert labels == []
    odd = jobs.check_accepted_values(spark, folder, "clean_beliefs", "is_seen_label", ("seen",)).collect()
    assert {r["value"] for r in odd} <= {"not_seen", "no_response", "unknown"} and odd
    nulls = jobs.check_not_null(spark, folder, "clean_movies", "is_imax")
    assert nulls.columns == ["movie_id", "title", "year_movie", "is_imax", "genre"]
    assert all(r["is_imax"] is None for r in nulls.collect())
