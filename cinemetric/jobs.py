"""Runnable jobs: one function per report or table, taking (spark, folder).

``folder`` holds the six bronze feed tables as ``<feed>.parquet``.  Jobs that
maintain a silver or gold table write it under the layer store of that
folder (see ``cinemetric.session.lake_root``) and return the stored table;
the others return a DataFrame for the caller to show, write or collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetric.operators import quality
from cinemetric.plans import (
    activity,
    audits,
    beliefs,
    comparisons,
    dimension,
    gold,
    layers,
    models,
    publish,
    ratings,
    recommendations,
    reports,
    silver,
    shifts,
    similarity,
    timing,
    titles,
    together,
)
from cinemetric.session import lake_root, prepare_session
from cinemetric.sources.feeds import FEEDS, bronze_state, read_bronze
from cinemetric.streaming import incremental
from cinemetric.sources.tables import write_and_read


class Inputs:
    """Lazily cleaned views of one folder of bronze tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare_session(spark)
        self.folder = folder

    def raw(self, feed: str) -> DataFrame:
        return read_bronze(self.spark, self.folder, feed)

    def raw_all(self) -> dict[str, DataFrame]:
        return {feed: self.raw(feed) for feed in FEEDS}

    def movies(self) -> DataFrame:
        return silver.clean_movies(self.raw("movies"))

    def ratings(self) -> DataFrame:
        return silver.clean_ratings(self.raw("rating_history"), self.raw("additional_ratings"))

    def beliefs(self) -> DataFrame:
        return silver.clean_beliefs(self.raw("beliefs"))

    def elicitation(self) -> DataFrame:
        return silver.clean_elicitation_set(self.raw("elicitation_set"))

    def recommendations(self) -> DataFrame:
        return silver.clean_recommendations(self.raw("recommendations"))

    def latest(self) -> DataFrame:
        return silver.latest_beliefs(self.beliefs())

    def latest_ratings(self) -> DataFrame:
        return ratings.latest_rating_per_user_movie(self.ratings())

    def root(self) -> str:
        return lake_root(self.spark, self.folder)

    def store(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        return write_and_read(df, self.root(), layer, name)


# Silver and gold layers ------------------------------------------------------


def _silver_job(name: str, spark: SparkSession, folder: str) -> DataFrame:
    src = Inputs(spark, folder)
    return src.store(layers.silver_frames(src.raw)[name], "silver", name)


def clean_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movie catalogue as one row per movie and genre (stored in silver)."""
    return _silver_job("clean_movies", spark, folder)


def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Both rating feeds as one typed, tagged table (stored in silver)."""
    return _silver_job("clean_ratings", spark, folder)


def clean_beliefs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed survey answers (stored in silver)."""
    return _silver_job("clean_beliefs", spark, folder)


def clean_elicitation_set(spark: SparkSession, folder: str) -> DataFrame:
    """Typed monthly elicitation set (stored in silver)."""
    return _silver_job("clean_elicitation_set", spark, folder)


def clean_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Typed recommendation log (stored in silver)."""
    return _silver_job("clean_recommendations", spark, folder)


def clean_ratings_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Silver ratings kept up to date by appending only files not seen before."""
    src = Inputs(spark, folder)
    return incremental.clean_ratings_incremental(src.spark, folder, f"{src.root()}/silver/clean_ratings_incremental")


def latest_beliefs(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest answer per movie."""
    return Inputs(spark, folder).latest()


def build_silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all five silver tables in full; report their row counts."""
    src = Inputs(spark, folder)
    return layers.row_counts(layers.build_silver(src.raw, src.root()))


def build_gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver, then the four marts in full; report the marts' row counts."""
    src = Inputs(spark, folder)
    layers.build_silver(src.raw, src.root())
    return layers.row_counts(layers.build_gold(src.spark, src.root()))


def genre_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating volume, level and spread per genre (stored in gold)."""
    src = Inputs(spark, folder)
    return src.store(gold.genre_ratings(src.movies(), src.ratings()), "gold", "genre_ratings")


def system_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Recommender error, bias and tier per movie (stored in gold)."""
    src = Inputs(spark, folder)
    return src.store(gold.system_vs_actual(src.latest(), src.movies()), "gold", "system_vs_actual")


def user_belief_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How well each user predicts their own rating (stored in gold)."""
    src = Inputs(spark, folder)
    return src.store(gold.user_belief_accuracy(src.latest()), "gold", "user_belief_accuracy")


def elicitation_source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Response mix and accuracy per elicitation strategy (stored in gold)."""
    src = Inputs(spark, folder)
    return src.store(
        gold.elicitation_source_summary(src.elicitation(), src.latest()), "gold", "elicitation_source_summary"
    )


def publish_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze, silver and gold table stored under its name for SQL users; lists all columns."""
    src = Inputs(spark, folder)
    return publish.publish_layers(src.raw, src.root())


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """All chart datasets rebuilt from marts stored in the same run."""
    src = Inputs(spark, folder)
    marts = {"genre_ratings": _genre_mart, "system_vs_actual": _system_mart, "elicitation_source_summary": _source_mart}
    return publish.refresh_dashboard({name: mart(spark, folder) for name, mart in marts.items()}, src.root())


# Dashboard data and analyses of the marts ---------------------------------


def _genre_mart(spark: SparkSession, folder: str) -> DataFrame:
    src = Inputs(spark, folder)
    return gold.genre_ratings(src.movies(), src.ratings())


def _system_mart(spark: SparkSession, folder: str) -> DataFrame:
    src = Inputs(spark, folder)
    return gold.system_vs_actual(src.latest(), src.movies())


def _source_mart(spark: SparkSession, folder: str) -> DataFrame:
    src = Inputs(spark, folder)
    return gold.elicitation_source_summary(src.elicitation(), src.latest())


def bias_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """System prediction against actual rating per elicitation strategy."""
    return reports.bias_by_source(_source_mart(spark, folder))


def quality_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of per-movie error rows in each prediction quality tier."""
    return reports.quality_distribution(_system_mart(spark, folder))


def movie_error_table(spark: SparkSession, folder: str, page: int = 0) -> DataFrame:
    """One page (25 rows) of the per-movie error table, lowest error first."""
    return reports.movie_error_table(_system_mart(spark, folder), page)


def beliefs_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Survey answers per elicitation strategy, largest first."""
    return reports.beliefs_by_source(_source_mart(spark, folder))


def engagement_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Seen, not-seen and no-response counts per strategy, as rows."""
    return reports.engagement_breakdown(_source_mart(spark, folder))


def genre_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Spread and share of high ratings per genre."""
    return reports.genre_heatmap(_genre_mart(spark, folder))


def genre_volume_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rating volume against average rating per genre."""
    return reports.genre_volume_quality(_genre_mart(spark, folder))


def best_worst_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k movies with the lowest and the highest system prediction error."""
    return reports.best_worst_movies(_system_mart(spark, folder), k)


def engagement_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each response type as a percentage of its strategy's three counts."""
    return reports.engagement_share(reports.engagement_breakdown(_source_mart(spark, folder)))


def genre_quadrants(spark: SparkSession, folder: str) -> DataFrame:
    """Genres placed against the median volume and median rating (sleeper hits)."""
    return reports.genre_quadrants(genre_ratings(spark, folder))  # stored, as it is read three times


def reliable_raters(spark: SparkSession, folder: str, max_mae: float = 0.5, min_movies: int = 5) -> DataFrame:
    """Users whose own predictions are accurate over enough movies."""
    src = Inputs(spark, folder)
    return reports.reliable_raters(gold.user_belief_accuracy(src.latest()), max_mae, min_movies)


# Survey answer analyses -----------------------------------------------------


def accuracy_drift(spark: SparkSession, folder: str) -> DataFrame:
    """System prediction error and bias per movie and survey month."""
    return beliefs.accuracy_drift(Inputs(spark, folder).latest())


def belief_outcome_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How well users predicted a movie before seeing it."""
    return beliefs.belief_outcome_accuracy(Inputs(spark, folder).beliefs())


def system_vs_actual_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """System prediction error and bias per belief strategy code."""
    return beliefs.system_vs_actual_by_source(Inputs(spark, folder).latest())


def certainty_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of users' own predictions per stated certainty."""
    return beliefs.certainty_calibration(Inputs(spark, folder).latest())


def user_vs_system_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per survey month, whether users or the recommender predict better."""
    return beliefs.user_vs_system_accuracy(Inputs(spark, folder).latest())


def system_error_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Recommender prediction error and bias per genre of the rated movie."""
    src = Inputs(spark, folder)
    return beliefs.system_error_by_genre(src.latest(), src.movies())


def strategy_summary_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Response mix, certainty and accuracy per survey month and strategy."""
    src = Inputs(spark, folder)
    return gold.elicitation_source_summary(src.elicitation(), src.latest(), by=("month_idx",))


def system_bias_trend_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Recommender bias per genre and survey month."""
    src = Inputs(spark, folder)
    return beliefs.system_bias_trend_by_genre(src.latest(), src.movies())


def belief_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How users change their answer about a movie when asked again in a later month."""
    return beliefs.belief_revisions(Inputs(spark, folder).beliefs())


def survey_rating_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings reported in the survey against the ratings logged for the same movies."""
    src = Inputs(spark, folder)
    return activity.survey_rating_agreement(src.latest(), src.latest_ratings())


def value_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct elicited ratings, to spot values off the rating scale."""
    return beliefs.value_domain(Inputs(spark, folder).beliefs())


def watch_date_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Watch-date texts the cleaning could not read, with counts."""
    return beliefs.watch_date_failures(Inputs(spark, folder).raw("beliefs"))


def belief_timestamp_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Answers of one user and movie in the same second with different content."""
    return beliefs.belief_timestamp_ties(Inputs(spark, folder).beliefs())


def system_prediction_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares correction of system predictions per strategy code."""
    return models.system_prediction_calibration(Inputs(spark, folder).latest())


# Rating analyses -----------------------------------------------------------


def latest_rating_per_user_movie(spark: SparkSession, folder: str) -> DataFrame:
    """One current rating per user and movie."""
    return Inputs(spark, folder).latest_ratings()


def merge_movie_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Newest delivered version of each movie (stored as the movie dimension)."""
    src = Inputs(spark, folder)
    merged = dimension.merge_movie_dimension(dimension.delivered_movies(src.raw("movies")))
    return src.store(merged, "silver", "movie_dimension")


def movie_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered version of each movie with its time span (stored in silver)."""
    src = Inputs(spark, folder)
    return src.store(dimension.movie_dimension_history(dimension.delivered_movies(src.raw("movies"))), "silver", "movie_dimension_history")


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-movie rating volume, level and period with the current title."""
    src = Inputs(spark, folder)
    dim = dimension.merge_movie_dimension(dimension.delivered_movies(src.raw("movies")))
    return ratings.movie_rating_summary(src.ratings(), dim)


def top_movies_per_genre(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most-rated movies of each genre."""
    src = Inputs(spark, folder)
    return ratings.top_movies_per_genre(src.movies(), src.ratings(), k)


def genre_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Genre rating volume and level per calendar year."""
    src = Inputs(spark, folder)
    return ratings.genre_rating_trend(src.movies(), src.ratings())


def rating_distribution_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of rating values per genre."""
    src = Inputs(spark, folder)
    return ratings.rating_distribution_by_genre(src.movies(), src.ratings())


def monthly_rating_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rating volume, active users and average rating per feed."""
    return ratings.monthly_rating_volume(Inputs(spark, folder).ratings())


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per user across ratings, answers and recommendations."""
    src = Inputs(spark, folder)
    return ratings.user_activity_summary(src.ratings(), src.beliefs(), src.recommendations())


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new users who are active again in later months."""
    src, landed = Inputs(spark, folder), ["load_ts"]
    return activity.user_retention(
        silver.clean_ratings(src.raw("rating_history"), src.raw("additional_ratings"), landed),
        silver.clean_beliefs(src.raw("beliefs"), landed),
        silver.clean_recommendations(src.raw("recommendations"), landed),
    )


def approx_monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active users per month (sketch)."""
    src = Inputs(spark, folder)
    return ratings.approx_monthly_active_users(src.ratings(), src.beliefs(), src.recommendations())


def approx_genre_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Genre volume with sketched distinct users and movies."""
    src = Inputs(spark, folder)
    return ratings.approx_genre_distinct_users(src.movies(), src.ratings())


def approx_rating_quantiles_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Rating quartiles per genre."""
    src = Inputs(spark, folder)
    return ratings.approx_rating_quantiles_by_genre(src.movies(), src.ratings())


def approx_top_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most-rated movies with their counts."""
    return ratings.approx_top_rated_movies(Inputs(spark, folder).ratings())


def rating_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings off the half-star scale, per feed and value."""
    return ratings.rating_out_of_range(Inputs(spark, folder).ratings())


def elicitation_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Offered movies that got any answer, per month and strategy."""
    src = Inputs(spark, folder)
    return ratings.elicitation_coverage(src.elicitation(), src.beliefs())


def bias_baseline_model(spark: SparkSession, folder: str) -> DataFrame:
    """Global mean plus user and movie biases fitted on the latest ratings."""
    src = Inputs(spark, folder)
    return models.bias_baseline_model(ratings.training_ratings(src.latest_ratings()))


def item_similarity(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top-k co-rating cosine neighbours of each movie (latest ratings)."""
    src = Inputs(spark, folder)
    return similarity.item_similarity(ratings.training_ratings(src.latest_ratings()), k)


def rating_prediction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted survey ratings from the bias model fitted on rating history."""
    src = Inputs(spark, folder)
    return models.rating_prediction_model(ratings.training_ratings(src.latest_ratings()), src.latest())


def recommend_movies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k unrated movies that each user should like best."""
    src = Inputs(spark, folder)
    return models.recommend_movies(ratings.training_ratings(src.latest_ratings()), src.ratings(), k)


# Recommendations -------------------------------------------------------------


def recommendation_followup(spark: SparkSession, folder: str) -> DataFrame:
    """Share of recommendations rated within 30 days, per month."""
    src = Inputs(spark, folder)
    return recommendations.recommendation_followup(src.recommendations(), src.ratings())


def recommendation_error(spark: SparkSession, folder: str) -> DataFrame:
    """Error and bias of recommendation scores against the next rating."""
    src = Inputs(spark, folder)
    return recommendations.recommendation_error(src.recommendations(), src.ratings())


def recommendation_novelty(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, recommendations of movies already rated."""
    src = Inputs(spark, folder)
    return recommendations.recommendation_novelty(src.recommendations(), src.ratings())


# Quality checks and audits ---------------------------------------------------


def _table(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The table that the named job of this module builds."""
    return globals()[job](spark, folder)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 38 declared rules on the stored silver and gold tables, which are rebuilt first if bronze has changed."""
    src = Inputs(spark, folder)
    return quality.quality_report(layers.current_tables(src.spark, src.raw, src.root(), bronze_state(src.spark, folder)))


def check_not_null(spark: SparkSession, folder: str, table: str = "clean_ratings", column: str = "rated_at") -> DataFrame:
    """Rows of the table that a job builds violating a not-NULL rule."""
    return quality.check_not_null(_table(spark, folder, table), column)


def check_unique(spark: SparkSession, folder: str, table: str = "system_vs_actual", column: str = "movie_id") -> DataFrame:
    """Values of a key column found in two or more rows."""
    return quality.check_unique(_table(spark, folder, table), column)


def check_accepted_values(
    spark: SparkSession,
    folder: str,
    table: str = "clean_elicitation_set",
    column: str = "source_label",
    values: tuple[str, ...] | None = None,
) -> DataFrame:
    """Values of a column outside its accepted list."""
    if values is None:
        values = next(r.values for r in quality.DECLARED_RULES if r.table == table and r.column == column and r.values)
    return quality.check_accepted_values(_table(spark, folder, table), column, values)


def quarantine_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed landing lines of all feeds (stored as the quarantine table)."""
    src = Inputs(spark, folder)
    return src.store(audits.quarantine_malformed(src.raw_all()), "silver", "quarantine")


def rescued_records(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct malformed-line payloads per feed."""
    return audits.rescued_records(Inputs(spark, folder).raw_all())


def row_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of both raw rating feeds and the cleaned union."""
    src = Inputs(spark, folder)
    return audits.row_count_reconciliation(src.raw("rating_history"), src.raw("additional_ratings"), src.ratings())


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows naming a movie missing from the catalogue, per table."""
    src = Inputs(spark, folder)
    return audits.orphan_references(
        src.movies(),
        {
            "clean_ratings": src.ratings(),
            "clean_beliefs": src.beliefs(),
            "clean_elicitation_set": src.elicitation(),
            "clean_recommendations": src.recommendations(),
        },
    )


def duplicate_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines per feed, within files and across re-deliveries."""
    return audits.duplicate_lines_report(Inputs(spark, folder).raw_all())


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file, rows whose event is well before the file landed."""
    src = Inputs(spark, folder)
    feeds = ["rating_history", "additional_ratings", "beliefs", "recommendations"]
    return audits.late_rows_report({feed: src.raw(feed) for feed in feeds})


def elicitation_set_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Movies offered under several strategies in the same month."""
    return audits.elicitation_set_conflicts(Inputs(spark, folder).elicitation())


def movie_score_when_recommended(spark: SparkSession, folder: str) -> DataFrame:
    """Each recommendation with its movie's rating count and mean at that moment."""
    src = Inputs(spark, folder)
    return timing.movie_score_when_recommended(src.recommendations(), src.ratings())


def time_to_rating_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of recommendations rated, by days since, with those not yet rated as open."""
    src = Inputs(spark, folder)
    landed = src.raw("rating_history").select("load_ts").unionByName(src.raw("additional_ratings").select("load_ts"))
    return timing.time_to_rating_curve(src.recommendations(), src.ratings(), landed)


def duplicate_catalogue_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of movie ids that are probably the same film."""
    return titles.duplicate_catalogue_titles(Inputs(spark, folder).movies())


def accuracy_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of survey months with one level of recommender error, per movie."""
    return shifts.accuracy_change_points(Inputs(spark, folder).latest())


def movies_liked_together(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of movies that at least a twentieth of all users like in full."""
    return together.movies_liked_together(ratings.training_ratings(Inputs(spark, folder).latest_ratings()))


def strategy_error_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the recommender's error differs between selection strategies by more than chance."""
    return comparisons.strategy_error_differences(Inputs(spark, folder).latest())


def recommendation_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, how much of the catalogue was recommended and how unevenly."""
    src = Inputs(spark, folder)
    return comparisons.recommendation_concentration(src.recommendations(), src.movies())
