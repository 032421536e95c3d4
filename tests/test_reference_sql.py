"""Every exact job against its reference SQL, run by DuckDB on the same tables."""

import pytest

from cinemetric import jobs
from cinemetric.plans import activity, audits, beliefs, comparisons, dimension, gold, layers, ratings, recommendations, reports, silver
from oracle import differences, duck_connection

CASES = [
    (jobs.clean_movies, silver.CLEAN_MOVIES_SQL),
    (jobs.clean_ratings, silver.CLEAN_RATINGS_SQL),
    (jobs.clean_beliefs, silver.CLEAN_BELIEFS_SQL),
    (jobs.clean_elicitation_set, silver.CLEAN_ELICITATION_SET_SQL),
    (jobs.clean_recommendations, silver.CLEAN_RECOMMENDATIONS_SQL),
    (jobs.latest_beliefs, silver.LATEST_BELIEFS_SQL),
    (jobs.clean_ratings_incremental, silver.CLEAN_RATINGS_SQL),
    (jobs.build_silver_layer, layers.BUILD_SILVER_LAYER_SQL),
    (jobs.build_gold_layer, layers.BUILD_GOLD_LAYER_SQL),
    (jobs.genre_ratings, gold.GENRE_RATINGS_SQL),
    (jobs.system_vs_actual, gold.SYSTEM_VS_ACTUAL_SQL),
    (jobs.user_belief_accuracy, gold.USER_BELIEF_ACCURACY_SQL),
    (jobs.elicitation_source_summary, gold.ELICITATION_SOURCE_SUMMARY_SQL),
    (jobs.bias_by_source, reports.BIAS_BY_SOURCE_SQL),
    (jobs.quality_distribution, reports.QUALITY_DISTRIBUTION_SQL),
    (jobs.movie_error_table, reports.MOVIE_ERROR_TABLE_SQL),
    (jobs.beliefs_by_source, reports.BELIEFS_BY_SOURCE_SQL),
    (jobs.engagement_breakdown, reports.ENGAGEMENT_BREAKDOWN_SQL),
    (jobs.genre_heatmap, reports.GENRE_HEATMAP_SQL),
    (jobs.genre_volume_quality, reports.GENRE_VOLUME_QUALITY_SQL),
    (jobs.best_worst_movies, reports.BEST_WORST_MOVIES_SQL),
    (jobs.engagement_share, reports.ENGAGEMENT_SHARE_SQL),
    (jobs.genre_quadrants, reports.GENRE_QUADRANTS_SQL),
    (jobs.reliable_raters, reports.RELIABLE_RATERS_SQL),
    (jobs.accuracy_drift, beliefs.ACCURACY_DRIFT_SQL),
    (jobs.belief_outcome_accuracy, beliefs.BELIEF_OUTCOME_ACCURACY_SQL),
    (jobs.system_vs_actual_by_source, beliefs.SYSTEM_VS_ACTUAL_BY_SOURCE_SQL),
    (jobs.certainty_calibration, beliefs.CERTAINTY_CALIBRATION_SQL),
    (jobs.user_vs_system_accuracy, beliefs.USER_VS_SYSTEM_ACCURACY_SQL),
    (jobs.value_domain, beliefs.VALUE_DOMAIN_SQL),
    (jobs.system_error_by_genre, beliefs.SYSTEM_ERROR_BY_GENRE_SQL),
    (jobs.strategy_summary_by_month, reports.STRATEGY_SUMMARY_BY_MONTH_SQL),
    (jobs.watch_date_failures, beliefs.WATCH_DATE_FAILURES_SQL),
    (jobs.belief_timestamp_ties, beliefs.BELIEF_TIMESTAMP_TIES_SQL),
    (jobs.latest_rating_per_user_movie, ratings.LATEST_RATING_PER_USER_MOVIE_SQL),
    (jobs.merge_movie_dimension, dimension.MERGE_MOVIE_DIMENSION_SQL),
    (jobs.movie_rating_summary, ratings.MOVIE_RATING_SUMMARY_SQL),
    (jobs.top_movies_per_genre, ratings.TOP_MOVIES_PER_GENRE_SQL),
    (jobs.genre_rating_trend, ratings.GENRE_RATING_TREND_SQL),
    (jobs.rating_distribution_by_genre, ratings.RATING_DISTRIBUTION_BY_GENRE_SQL),
    (jobs.monthly_rating_volume, ratings.MONTHLY_RATING_VOLUME_SQL),
    (jobs.user_activity_summary, ratings.USER_ACTIVITY_SUMMARY_SQL),
    (jobs.rating_out_of_range, ratings.RATING_OUT_OF_RANGE_SQL),
    (jobs.elicitation_coverage, ratings.ELICITATION_COVERAGE_SQL),
    (jobs.recommendation_followup, recommendations.RECOMMENDATION_FOLLOWUP_SQL),
    (jobs.recommendation_error, recommendations.RECOMMENDATION_ERROR_SQL),
    (jobs.recommendation_novelty, recommendations.RECOMMENDATION_NOVELTY_SQL),
    (jobs.quality_report, layers.QUALITY_REPORT_SQL),
    (jobs.check_not_null, layers.CHECK_NOT_NULL_SQL),
    (jobs.check_unique, layers.CHECK_UNIQUE_SQL),
    (jobs.check_accepted_values, layers.CHECK_ACCEPTED_VALUES_SQL),
    (jobs.quarantine_malformed, audits.QUARANTINE_MALFORMED_SQL),
    (jobs.rescued_records, audits.RESCUED_RECORDS_SQL),
    (jobs.row_count_reconciliation, audits.ROW_COUNT_RECONCILIATION_SQL),
    (jobs.orphan_references, audits.ORPHAN_REFERENCES_SQL),
    (jobs.duplicate_lines_report, audits.DUPLICATE_LINES_REPORT_SQL),
    (jobs.late_rows_report, audits.LATE_ROWS_REPORT_SQL),
    (jobs.elicitation_set_conflicts, audits.ELICITATION_SET_CONFLICTS_SQL),
    (jobs.movie_dimension_history, dimension.MOVIE_DIMENSION_HISTORY_SQL),
    (jobs.belief_revisions, beliefs.BELIEF_REVISIONS_SQL),
    (jobs.system_bias_trend_by_genre, beliefs.SYSTEM_BIAS_TREND_BY_GENRE_SQL),
    (jobs.user_retention, activity.USER_RETENTION_SQL),
    (jobs.survey_rating_agreement, activity.SURVEY_RATING_AGREEMENT_SQL),
    (jobs.strategy_error_differences, comparisons.STRATEGY_ERROR_DIFFERENCES_SQL),
    (jobs.recommendation_concentration, comparisons.RECOMMENDATION_CONCENTRATION_SQL),
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck_connection(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_reference_sql(spark, tables, job, sql):
    folder, con = tables
    assert differences(job(spark, folder), con, sql) == []
