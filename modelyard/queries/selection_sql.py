"""DuckDB reference SQL for the selection, promotion and deployment queries."""

from modelyard.queries.tables_sql import (
    CHAMPION_ROUTES,
    R_SQUARED,
    SCORECARD_PREDICTION,
)

_SCORED_TRIALS = """(
    SELECT *, if(metric IN ('accuracy', 'f1', 'r2'), -score, score) AS loss
    FROM (
        SELECT *, if(primary_metric = 'f1_score', 'f1', primary_metric) AS metric, metrics[metric] AS score FROM trials
    )
    WHERE metric IN ('accuracy', 'f1', 'r2', 'mae', 'mse', 'rmse') AND isfinite(score)
)"""

_SCORED_VERSIONS = f"""(
    SELECT model_name, version, promoted_at, count(y) AS n_test,
           sqrt(avg((y - p) ^ 2)) AS rmse, {R_SQUARED} AS r2, median(abs(y - p)) AS median_ae
    FROM (SELECT *, target AS y, {SCORECARD_PREDICTION} AS p FROM model_versions LEFT JOIN test_set ON isfinite(target))
    GROUP BY ALL
)"""

BEST_TRIAL_PER_FAMILY = f"""
SELECT experiment, batch_id, family, metric, run_id, trial_number, score,
       array_to_string([key || '=' || coalesce(params[key], '') FOR key IN list_sort(map_keys(params))], ',')
       AS best_params,
       count(*) OVER (PARTITION BY experiment, batch_id, family, metric) AS n_scored
FROM {_SCORED_TRIALS}
QUALIFY row_number() OVER (PARTITION BY experiment, batch_id, family, metric ORDER BY loss, trial_number, run_id) = 1
"""

BEST_RUN_IN_BATCH = f"""
SELECT experiment, batch_id, metric, family, run_id, trial_number, score,
       count(DISTINCT family) OVER (PARTITION BY experiment, batch_id, metric) AS n_families
FROM {_SCORED_TRIALS}
QUALIFY row_number() OVER (PARTITION BY experiment, batch_id, metric ORDER BY loss, family, trial_number, run_id) = 1
"""

NEW_CHALLENGERS = f"""
WITH newest AS (
    SELECT experiment, batch_id FROM trials
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY started_at DESC, batch_id DESC) = 1
),
best AS (
    SELECT *, metrics['rmse'] AS val_rmse FROM trials JOIN newest USING (experiment, batch_id)
    WHERE isfinite(val_rmse) AND isfinite(spend_median) AND isfinite(intercept)
      AND isfinite(spend_weight) AND isfinite(tenure_weight)
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY val_rmse, family, trial_number, run_id) = 1
)
SELECT experiment, batch_id, run_id, family, val_rmse, count(target) AS n_test,
       sqrt(avg((target - {SCORECARD_PREDICTION}) ^ 2)) AS test_rmse,
       1 + coalesce((SELECT max(version) FROM model_versions WHERE model_name = experiment), 0) AS version
FROM best LEFT JOIN test_set ON isfinite(target)
GROUP BY experiment, batch_id, run_id, family, val_rmse
"""

PROMOTION_DECISIONS = f"""
SELECT *,
       champion_version IS NULL OR coalesce(
           isfinite(challenger_rmse) AND isfinite(champion_rmse) AND challenger_rmse < champion_rmse * (1 - 1e-9), false
       ) AS promoted,
       if(promoted, challenger_version, champion_version) AS new_champion
FROM (
    SELECT model_name, max(version) AS challenger_version,
           max(version) FILTER (promoted_at IS NOT NULL) AS champion_version,
           last(rmse ORDER BY version) AS challenger_rmse,
           last(rmse ORDER BY version) FILTER (promoted_at IS NOT NULL) AS champion_rmse
    FROM {_SCORED_VERSIONS} GROUP BY model_name
)
"""

THRESHOLD_CHECKS = f"""
WITH scored AS {_SCORED_VERSIONS}
SELECT model_name, version, 'rmse' AS metric, rmse AS score, 5000::DOUBLE AS threshold,
       coalesce(rmse <= 5000, false) AS passed
FROM scored
UNION ALL SELECT model_name, version, 'r2', r2, 0, coalesce(r2 >= 0 AND NOT isnan(r2), false) FROM scored
"""

MEDIAN_ERROR_RANKING = f"""
SELECT model_name, version, n_test, median_ae AS score,
       coalesce(isfinite(score), false) AND row_number() OVER (PARTITION BY model_name ORDER BY score, version) = 1
       AS is_best
FROM {_SCORED_VERSIONS}
"""

REPLAYED_PROMOTIONS = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version) AS turn FROM {_SCORED_VERSIONS}
),
replay AS (
    SELECT model_name, turn, true AS promoted, version AS champion_after, r2 AS champion_r2 FROM numbered WHERE turn = 1
    UNION ALL
    SELECT model_name, turn, wins, if(wins, version, champion_after), if(wins, r2, champion_r2)
    FROM (
        SELECT rival.*, champion_after, champion_r2,
               coalesce(isfinite(r2) AND isfinite(champion_r2) AND r2 - champion_r2 > 1e-9, false) AS wins
        FROM replay JOIN numbered AS rival ON rival.model_name = replay.model_name AND rival.turn = replay.turn + 1
    )
)
SELECT model_name, version, r2, promoted, champion_after, promoted_at IS NOT NULL AS was_promoted
FROM numbered JOIN replay USING (model_name, turn)
"""

DEPLOYMENTS = f"""
WITH before AS (
    SELECT * FROM served_entities
    QUALIFY row_number() OVER (PARTITION BY endpoint_name ORDER BY change_time DESC, served_entity_id DESC) = 1
)
SELECT endpoint_name, coalesce(model_name, entity_name) AS model_name, coalesce(version, entity_version) AS version,
       entity_version AS previous_version,
       CASE WHEN entity_name IS NULL THEN 'created' WHEN run_id IS NULL THEN 'untouched' ELSE 'updated' END AS action
FROM before FULL JOIN {CHAMPION_ROUTES} USING (endpoint_name)
"""
