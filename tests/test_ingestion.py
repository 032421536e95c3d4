"""CSV ingestion, layered refresh and streaming jobs on small landing folders.

All file contents below are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from cinemetric.plans import silver
from cinemetric.streaming import queries as streams, refresh
from cinemetric.streaming.incremental import clean_ratings_incremental
from cinemetric.streaming.ingest import ingest_feed, read_bronze_dir
from cinemetric.streaming.refresh import bronze_dir, full_refresh, ingest_all_feeds
from feeds import bronze

HEADERS = {
    "movies": "movieId,title,genres",
    "rating_history": "userId,movieId,rating,tstamp",
    "additional_ratings": "userId,movieId,rating,tstamp",
    "beliefs": "userId,movieId,isSeen,watchDate,userElicitRating,userPredictRating,userCertainty,tstamp,month_idx,source,systemPredictRating",
    "elicitation_set": "movieId,month_idx,source,tstamp",
    "recommendations": "userId,tstamp,movieId,predictedRating",
}
LINES = {
    "movies": ['1,Harbor Lights (1995),Drama|Comedy', '2,"Deep Orbit, The (2010) ",Action|IMAX',
               '3,"Say ""Hi"" (2001)",Comedy', 'm4,Broken (2000),Drama', '5,Too,Many,Fields'],
    "rating_history": ["1,1,4.0,1700000000", "1,1,3.0,1700000100", "2,1,NA,1700000000", '2,2,"4,5",1700000000',
                       "u3,1,3.0,1700000000", "3,2,3.0", "1,1,4.0,1700000000"],
    "additional_ratings": ["4,1,4.5,1700000000", "4,2, 3.5,later"],
    "beliefs": ["1,1,1,2023-12-01,4.0,3.5,4,1703000000,1,1,4.5", "2,1,0,,,4.0,high,1703000000,1,1,3.5",
                "3,1,-1,,,,,1703000000,1,1,3.0"],
    "elicitation_set": ["1,1,1,1702000000", "1,1,4,1702000000", "2,x,1,1702000000"],
    "recommendations": ["1,1700000000,2,4.25", "1,1700000000,2,4.25", "bad,1700000000,1,3.0"],
}


def write_csv(folder, name, header, lines, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write("\n".join([header, *lines]) + "\n")
    os.utime(path, (mtime, mtime))
    return path


@pytest.fixture()
def landing(scratch):
    dirs = {}
    for feed, lines in LINES.items():
        dirs[feed] = f"{scratch}/landing/{feed}"
        write_csv(dirs[feed], f"{feed}_2024-01.csv", HEADERS[feed], lines, 1704067200)
    return dirs


def test_ingest_flags_bad_lines_and_keeps_good_ones(spark, landing, scratch):
    run = ingest_feed(spark, "movies", landing["movies"], f"{scratch}/bronze", f"{scratch}/cp")
    assert run.files
    rows = read_bronze_dir(spark, "movies", f"{scratch}/bronze").collect()
    assert len(rows) == 5
    good = {r["movieId"]: (r["title"], r["genres"]) for r in rows if r["_rescued_data"] is None}
    assert good == {
        1: ("Harbor Lights (1995)", "Drama|Comedy"),
        2: ("Deep Orbit, The (2010) ", "Action|IMAX"),
        3: ('Say "Hi" (2001)', "Comedy"),
    }
    bad = sorted(r["_rescued_data"] for r in rows if r["_rescued_data"] is not None)
    assert bad == ["5,Too,Many,Fields", "m4,Broken (2000),Drama"]
    assert {r["file_name"] for r in rows} == {"movies_2024-01.csv"}
    assert all(r["file_path"].endswith("/landing/movies/movies_2024-01.csv") for r in rows)
    assert {int(r["load_ts"].timestamp()) for r in rows} == {1704067200}


def test_rerun_adds_nothing_and_new_file_adds_its_lines(spark, landing, scratch):
    args = ("rating_history", landing["rating_history"], f"{scratch}/bronze", f"{scratch}/cp")
    ingest_feed(spark, *args)
    assert read_bronze_dir(spark, "rating_history", f"{scratch}/bronze").count() == 7
    again = ingest_feed(spark, *args)
    assert again.files == ()
    assert read_bronze_dir(spark, "rating_history", f"{scratch}/bronze").count() == 7
    write_csv(landing["rating_history"], "rating_history_2024-02.csv", HEADERS["rating_history"],
              ["9,9,5.0,1706745600", "9,9,5.0,1706745600"], 1706745600)
    ingest_feed(spark, *args)
    stored = read_bronze_dir(spark, "rating_history", f"{scratch}/bronze")
    assert stored.count() == 9
    assert stored.where(F.col("file_name") == "rating_history_2024-02.csv").count() == 2


def test_new_file_far_older_than_the_newest_is_read(spark, scratch):
    folder, newest = f"{scratch}/landing/r", 1706745600
    args = ("rating_history", folder, f"{scratch}/bronze", f"{scratch}/cp")
    write_csv(folder, "new.csv", HEADERS["rating_history"], ["1,1,4.0,1700000000"], newest)
    ingest_feed(spark, *args)
    write_csv(folder, "old.csv", HEADERS["rating_history"], ["2,1,4.0,1690000000", "3,1,4.0,1690000001"], newest - 60 * 86400)
    ingest_feed(spark, *args)
    assert read_bronze_dir(spark, "rating_history", f"{scratch}/bronze").count() == 3


def test_header_out_of_order_fails(spark, scratch):
    folder = f"{scratch}/landing/elicitation_set"
    write_csv(folder, "e.csv", "month_idx,movieId,source,tstamp", ["1,1,1,1702000000"], 1704067200)
    with pytest.raises(Exception):
        ingest_feed(spark, "elicitation_set", folder, f"{scratch}/bronze", f"{scratch}/cp")


def test_belief_files_may_mix_both_names_of_the_month(spark, scratch):
    folder = f"{scratch}/landing/beliefs"
    args = ("beliefs", folder, f"{scratch}/bronze", f"{scratch}/cp")
    write_csv(folder, "a.csv", HEADERS["beliefs"].replace("month_idx", "movie_idx"), LINES["beliefs"][:1], 1704067200)
    write_csv(folder, "b.csv", HEADERS["beliefs"], LINES["beliefs"], 1704067201)
    ingest_feed(spark, *args)
    rows = read_bronze_dir(spark, "beliefs", f"{scratch}/bronze").collect()
    assert sorted((r["file_name"], r["month_idx"]) for r in rows if r["_rescued_data"] is None) == [("a.csv", 1), ("b.csv", 1), ("b.csv", 1)]
    assert [r["_rescued_data"] for r in rows if r["_rescued_data"] is not None] == [LINES["beliefs"][1]]
    write_csv(folder, "c.csv", HEADERS["beliefs"].replace("month_idx", "month"), LINES["beliefs"], 1704067202)
    with pytest.raises(Exception, match="does not match"):
        ingest_feed(spark, *args)


def test_ingest_all_and_full_refresh(spark, landing, scratch):
    lake = f"{scratch}/lake"
    report = {r["feed"]: tuple(r)[1:] for r in ingest_all_feeds(spark, landing, lake).collect()}
    assert report == {
        "movies": (5, 2, 1),
        "rating_history": (7, 2, 1),
        "additional_ratings": (2, 0, 1),
        "beliefs": (3, 1, 1),
        "elicitation_set": (3, 1, 1),
        "recommendations": (3, 1, 1),
    }
    second = {r["feed"]: tuple(r)[1:] for r in ingest_all_feeds(spark, landing, lake).collect()}
    assert set(second.values()) == {(0, 0, 0)}
    rules = full_refresh(spark, landing, lake).collect()
    assert len(rules) == 38
    failed = {(r["table_name"], r["column_name"]) for r in rules if not r["passed"]}
    assert failed == {("clean_ratings", "rated_at")}  # the 'later' time
    rerun = full_refresh(spark, landing, lake).collect()
    assert sorted(map(tuple, rerun)) == sorted(map(tuple, rules))


def test_full_refresh_reads_no_table_for_the_ingestion_report(spark, landing, scratch, monkeypatch):
    lake = f"{scratch}/lake"
    counted = spark.range(1).select(F.raise_error(F.lit("the ingestion report was counted")))
    monkeypatch.setattr(refresh, "run_report", lambda spark, runs: counted)
    assert full_refresh(spark, landing, lake).count() == 38
    lines = {feed: read_bronze_dir(spark, feed, bronze_dir(lake, feed)).count() for feed in landing}
    assert lines == {"movies": 5, "rating_history": 7, "additional_ratings": 2, "beliefs": 3, "elicitation_set": 3, "recommendations": 3}


def test_incremental_ratings_equal_full_rebuild(spark, scratch):
    first = bronze(spark, "rating_history", [(1, 1, "4.0", "1700000000"), (1, 2, "NA", "1")], file_name="a.csv")
    second = bronze(spark, "rating_history", [(2, 1, "3.5", "1700000500")], file_name="b.csv")
    extra = bronze(spark, "additional_ratings", [(5, 1, "1.0", "1700000000")], file_name="c.csv")
    for i, df in enumerate([first, second, extra]):
        df.write.mode("append").parquet(f"{scratch}/tables/{'additional_ratings' if i == 2 else 'rating_history'}.parquet")
    table = f"{scratch}/silver"
    got = clean_ratings_incremental(spark, f"{scratch}/tables", table)
    again = clean_ratings_incremental(spark, f"{scratch}/tables", table)
    full = silver.clean_ratings(first.unionByName(second), extra)
    assert got.count() == again.count() == 3
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))


def test_streams_equal_batch_results(spark, landing, scratch):
    lake = f"{scratch}/lake"
    ingest_all_feeds(spark, landing, lake)
    history, additional = bronze_dir(lake, "rating_history"), bronze_dir(lake, "additional_ratings")
    ratings = silver.clean_ratings(read_bronze_dir(spark, "rating_history", history),
                                   read_bronze_dir(spark, "additional_ratings", additional))
    daily = streams.stream_daily_rating_counts(spark, history, additional, f"{scratch}/daily", f"{scratch}/cp1")
    expected = ratings.where(F.col("rated_at").isNotNull()).groupBy("rated_date").agg(
        F.count(F.lit(1)), F.count(F.when(F.col("rating") >= 4.0, 1)))
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, expected.collect()))
    beliefs_dir = bronze_dir(lake, "beliefs")
    latest = streams.stream_latest_beliefs(spark, beliefs_dir, f"{scratch}/latest", f"{scratch}/cp2")
    batch = silver.latest_beliefs(silver.clean_beliefs(read_bronze_dir(spark, "beliefs", beliefs_dir)))
    assert sorted(map(repr, latest.collect())) == sorted(map(repr, batch.collect()))


def test_watermark_drops_late_rows_and_keeps_open_windows_back(spark, scratch):
    day = 1700006400  # a UTC midnight
    land = f"{scratch}/landing"
    write_csv(land + "/h", "h1.csv", HEADERS["rating_history"], [f"1,1,4.0,{day + 60}", f"2,1,3.0,{day + 120}", f"2,2,3.0,{day}000"], day + 86400)
    write_csv(land + "/h", "h2.csv", HEADERS["rating_history"], [f"3,1,4.0,{day + 100 * 86400}", f"3,2,4.0,{day}000"], day + 101 * 86400)
    # Spark drops late rows against the watermark of the previous batch, so
    # the late row comes one file later.
    write_csv(land + "/h", "h3.csv", HEADERS["rating_history"],
              [f"4,1,4.0,{day - 40 * 86400}", f"5,1,2.0,{day + 101 * 86400}"], day + 102 * 86400)
    write_csv(land + "/a", "a1.csv", HEADERS["additional_ratings"], [], day + 86400)
    lake = f"{scratch}/lake"
    ingest_feed(spark, "rating_history", land + "/h", bronze_dir(lake, "rating_history"), f"{lake}/cp/h",
                max_files_per_trigger=1)
    ingest_feed(spark, "additional_ratings", land + "/a", bronze_dir(lake, "additional_ratings"), f"{lake}/cp/a")
    out = streams.stream_rating_counts_with_watermark(
        spark, bronze_dir(lake, "rating_history"), bronze_dir(lake, "additional_ratings"),
        f"{scratch}/out", f"{scratch}/cp", files_per_batch=1,
    )
    got = [(int(r["window_start"].timestamp()), r["n_ratings"]) for r in out.collect()]
    # The day of file 1 closed once file 2 moved the watermark past it; the
    # 40-day-late row fell behind the watermark; the newest day stays open.
    assert got == [(day, 2)]
    # A few daily counts take few tasks per micro-batch, whatever the session's shuffles use.
    state = [part for part in os.listdir(f"{scratch}/cp/state/0") if part.isdigit()]
    assert len(state) == streams.DAILY_STATE_PARTITIONS < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_stream_static_genre_totals_equal_batch(spark, landing, scratch):
    lake = f"{scratch}/lake"
    ingest_all_feeds(spark, landing, lake)
    history, additional = bronze_dir(lake, "rating_history"), bronze_dir(lake, "additional_ratings")
    movies = silver.clean_movies(read_bronze_dir(spark, "movies", bronze_dir(lake, "movies")))
    got = streams.stream_genre_rating_totals(spark, movies, history, additional, f"{scratch}/g", f"{scratch}/cp")
    ratings = silver.clean_ratings(read_bronze_dir(spark, "rating_history", history),
                                   read_bronze_dir(spark, "additional_ratings", additional))
    from cinemetric.plans.gold import genre_join
    expected = genre_join(movies, ratings).groupBy("genre").agg(
        F.count(F.lit(1)), F.count(F.when(F.col("rating") >= 4.0, 1)), F.sum("rating"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
