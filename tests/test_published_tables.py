"""Named tables, dashboard data and recommendations, against the jobs they are built from."""

from pyspark.sql import functions as F

from cinemetric import jobs


def test_layers_are_readable_by_name_and_survive_a_rebuild(spark, data_root):
    folder = f"{data_root}/odd"
    rows = jobs.publish_layers(spark, folder)
    first = sorted(map(tuple, rows.collect()))
    assert len({r[:2] for r in first}) == 15
    held = spark.table("`02_silver`.stg_movies")
    assert held.count() == jobs.clean_movies(spark, folder).count()
    for schema, table, column, position, kind, n, nulls in first[::9]:
        df = spark.table(f"`{schema}`.{table}")
        assert df.dtypes[position - 1] == (column, kind)
        assert (df.count(), df.where(F.col(column).isNull()).count()) == (n, nulls)
    assert sorted(map(tuple, jobs.publish_layers(spark, folder).collect())) == first
    assert held.count() > 0 and rows.count() == len(first)


def test_dashboard_holds_the_numbers_of_its_queries(spark, data_root):
    folder = f"{data_root}/odd"
    rows = jobs.refresh_dashboard(spark, folder)
    assert rows.columns == ["dataset", "label", "measure", "value"]
    assert rows.count() == rows.select("dataset", "label", "measure").distinct().count()
    got = {(r["label"], r["measure"]): r["value"] for r in rows.where("dataset = 'engagement_breakdown'").collect()}
    assert got == {(r["source_label"], r["response_type"]): r["count"] for r in jobs.engagement_breakdown(spark, folder).collect()}
    got = {r["label"]: r["value"] for r in rows.where("dataset = 'genre_volume_quality' and measure = 'total_ratings'").collect()}
    assert got == {r["genre"]: r["total_ratings"] for r in jobs.genre_volume_quality(spark, folder).collect()}


def test_recommendations_are_the_best_unrated_movies(spark, data_root):
    folder = f"{data_root}/sf0.001"
    src = jobs.Inputs(spark, folder)
    train = jobs.ratings.training_ratings(src.latest_ratings()).toPandas()
    rated = src.ratings().select("user_id", "movie_id").distinct().toPandas().groupby("user_id")["movie_id"].agg(set)
    model = jobs.bias_baseline_model(spark, folder).where("entity = 'movie'").toPandas()
    order = model.sort_values(["bias", "id"], ascending=[False, True])["id"].tolist()
    got = jobs.recommend_movies(spark, folder).toPandas().sort_values(["user_id", "rank"]).groupby("user_id")["movie_id"].agg(list)
    expected = {u: [m for m in order if m not in rated[u]][:10] for u in train["user_id"].unique()}
    assert got.to_dict() == {u: movies for u, movies in expected.items() if movies}


def test_checks_take_the_table_of_any_job(spark, data_root):
    folder = f"{data_root}/odd"
    assert jobs.check_unique(spark, folder, "movie_rating_summary", "movie_id").count() == 0
    assert jobs.check_not_null(spark, folder, "latest_beliefs", "recorded_at").columns == jobs.latest_beliefs(spark, folder).columns
