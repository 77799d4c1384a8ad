"""Check that every query expressible in SQL matches its DuckDB reference result."""

import pytest

from modelyard.queries import (
    features,
    features_sql,
    ingest,
    ingest_sql,
    metrics,
    metrics_sql,
    monitoring,
    monitoring_sql,
    selection,
    selection_sql,
    serving,
    serving_sql,
    splits,
    splits_sql,
)
from tests.support import assert_matches_sql, recorded_plans

REFERENCE_SQL_BY_QUERY = {
    ingest.ingest_table: ingest_sql.INGESTED_SUBSCRIBERS,
    ingest.ingest_parquet: ingest_sql.INGESTED_SUBSCRIBERS,
    ingest.ingest_custom_reader: ingest_sql.REQUEST_RECORDS,
    ingest.ingest_current_version: ingest_sql.CURRENT_VERSION_ROWS,
    splits.split_ordered: splits_sql.SPLIT_BY_SIGN_UP,
    splits.write_splits: splits_sql.REPEATED_SPLIT_SIZES,
    features.features_and_label: features_sql.FEATURES_AND_LABEL,
    features.infer_task_type: features_sql.LABEL_KINDS,
    features.validate_transform: features_sql.TRANSFORMED_SHAPES,
    features.fit_transform_splits: features_sql.TRANSFORMED_ROWS,
    features.impute_median: features_sql.FILLED_SPEND,
    features.one_hot: features_sql.PLAN_INDICATORS,
    features.flag_high_value: features_sql.HIGH_SPEND_FLAGS,
    features.transform_stats: features_sql.TRANSFORM_STATS,
    features.write_transformed: features_sql.TRANSFORMED_TABLE_SUMMARIES,
    metrics.compute_metrics: metrics_sql.METRICS_BY_TASK,
    metrics.metric_accuracy: metrics_sql.ACCURACY,
    metrics.metric_f1_binary: metrics_sql.BINARY_F1,
    metrics.metric_f1_macro: metrics_sql.MACRO_F1,
    metrics.metric_mae: metrics_sql.MEAN_ABSOLUTE_ERROR,
    metrics.metric_mse: metrics_sql.MEAN_SQUARED_ERROR,
    metrics.metric_r2: metrics_sql.R_SQUARED_BY_SPLIT,
    metrics.metric_rmse: metrics_sql.RMSE_PIVOTED_BY_SPLIT,
    selection.best_trial_per_family: selection_sql.BEST_TRIAL_PER_FAMILY,
    selection.best_run_in_batch: selection_sql.BEST_RUN_IN_BATCH,
    selection.evaluate_holdout: selection_sql.NEW_CHALLENGERS,
    selection.champion_challenger: selection_sql.PROMOTION_DECISIONS,
    selection.threshold_gate: selection_sql.THRESHOLD_CHECKS,
    selection.evaluate_custom_metric: selection_sql.MEDIAN_ERROR_RANKING,
    selection.promotion_replay: selection_sql.REPLAYED_PROMOTIONS,
    selection.deploy_champion: selection_sql.DEPLOYMENTS,
    serving.check_request_signature: serving_sql.REQUEST_VALIDATION_RESULTS,
    serving.score_champion: serving_sql.CHAMPION_PREDICTIONS,
    serving.log_inferences: serving_sql.SCORED_RECORDS,
    serving.score_and_monitor: serving_sql.CHAMPION_PROFILE,
    monitoring.parse_payload: monitoring_sql.FIRST_PREDICTIONS,
    monitoring.parse_all_predictions: monitoring_sql.ALL_PREDICTIONS,
    monitoring.filter_successful: monitoring_sql.SUCCESSFUL_PREDICTIONS,
    monitoring.attach_model_version: monitoring_sql.PREDICTIONS_WITH_VERSION,
    monitoring.usage_summary: monitoring_sql.DAILY_USAGE,
    monitoring.daily_profile: monitoring_sql.DAILY_PROFILE,
    monitoring.version_profile: monitoring_sql.VERSION_PROFILE,
    monitoring.daily_drift: monitoring_sql.DAY_TO_DAY_DRIFT,
    monitoring.baseline_drift: monitoring_sql.DRIFT_FROM_FIRST_REQUEST,
    monitoring.validation_drift: monitoring_sql.DRIFT_FROM_VALIDATION,
    monitoring.monitor_setup: monitoring_sql.PROFILE_WITH_DRIFT,
    monitoring.monitor_refresh: monitoring_sql.REFRESHED_PROFILE,
}

QUERIES_WITH_LARGE_INPUT_PLAN = [
    splits.split_ordered,
    features.fit_transform_splits,
    selection.evaluate_holdout,
    selection.evaluate_custom_metric,
    serving.score_champion,
    serving.log_inferences,
    monitoring.daily_profile,
    monitoring.version_profile,
    monitoring.daily_drift,
    monitoring.baseline_drift,
    monitoring.validation_drift,
    monitoring.monitor_refresh,
]


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_sql(spark, folder, query):
    with recorded_plans(spark) as plans:
        assert_matches_sql(query(spark, folder), REFERENCE_SQL_BY_QUERY[query], folder)
    plan = "".join(plans)
    assert "Scan parquet" in plan
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.mark.usefixtures("nothing_fits")
@pytest.mark.parametrize("query", QUERIES_WITH_LARGE_INPUT_PLAN)
def test_large_input_plan_matches_sql(spark, small_folder, query):
    assert_matches_sql(
        query(spark, small_folder), REFERENCE_SQL_BY_QUERY[query], small_folder
    )
