"""DuckDB reference SQL for the label and feature queries."""

from modelyard.queries.tables_sql import ALL_SPLITS

_TRANSFORMED = f"""(
    WITH fitted AS (
        SELECT median(monthly_spend) FILTER (NOT isnan(monthly_spend)) AS m,
               coalesce(list_sort(list(DISTINCT plan_type) FILTER (plan_type IS NOT NULL)), []) AS plans
        FROM train_set
    )
    SELECT *, coalesce(isnan(monthly_spend), true) AS was_missing,
           CASE WHEN was_missing THEN m ELSE monthly_spend END AS spend,
           coalesce(spend > 2 * m, false)::INTEGER AS spend_is_high,
           list_position(plans, plan_type) AS plan_no,
           rpad(coalesce(repeat('0', plan_no - 1) || '1', ''), len(plans)::INTEGER, '0') AS plan_flags
    FROM (SELECT *, (SELECT m FROM fitted) AS m, (SELECT plans FROM fitted) AS plans FROM {ALL_SPLITS})
)"""

FEATURES_AND_LABEL = """
SELECT account_id, target AS label, 4 AS n_features,
       if(isnan(monthly_spend), NULL, monthly_spend) AS feature_0, tenure_months::DOUBLE AS feature_1,
       support_tickets::DOUBLE AS feature_2, if(isnan(usage_hours), NULL, usage_hours) AS feature_3
FROM train_set
"""

LABEL_KINDS = """
WITH labels AS (
    SELECT 'target' AS label_name, target::VARCHAR AS value, isfinite(target) AS valid,
           target <> floor(target) AS fractional
    FROM train_set
    UNION ALL SELECT 'target_floor', floor(target)::VARCHAR, isfinite(target), false FROM train_set
    UNION ALL SELECT 'churned', churned::VARCHAR, churned IS NOT NULL, false FROM train_set
    UNION ALL SELECT 'next_action', next_action, next_action IS NOT NULL, false FROM train_set
    UNION ALL SELECT 'signed_up_at', NULL, signed_up_at IS NOT NULL, false FROM train_set
)
SELECT label_name,
       CASE WHEN label_name = 'signed_up_at' THEN 'unknown'
            WHEN bool_or(fractional) FILTER (valid) THEN 'continuous'
            WHEN count(DISTINCT value) FILTER (valid) <= 2 THEN 'binary'
            ELSE 'multiclass' END AS label_kind,
       CASE label_kind WHEN 'unknown' THEN NULL WHEN 'continuous' THEN 'regression' ELSE 'classification' END
       AS task_type,
       count(*) FILTER (valid IS NOT TRUE) AS n_invalid,
       task_type IS NOT NULL AND n_invalid = 0 AS trainable
FROM labels GROUP BY label_name
"""

TRANSFORMED_SHAPES = f"""
SELECT 'identity' AS transformer, split, count(*) AS n_rows, 5 AS n_cols FROM {ALL_SPLITS} GROUP BY split
UNION ALL SELECT 'example', split, count(*), 5 + max(len(plans))::INTEGER FROM {_TRANSFORMED} GROUP BY split
"""

TRANSFORMED_ROWS = f"""
SELECT split, account_id, spend AS monthly_spend, spend_is_high, plan_flags, tenure_months, target FROM {_TRANSFORMED}
"""

FILLED_SPEND = (
    f"SELECT split, account_id, was_missing, spend AS monthly_spend FROM {_TRANSFORMED}"
)

PLAN_INDICATORS = f"""
SELECT split, account_id, plan_flags, 'plan_type_' || plans[plan_no] AS hot_name FROM {_TRANSFORMED}
"""

HIGH_SPEND_FLAGS = f"SELECT split, account_id, spend_is_high FROM {_TRANSFORMED}"

TRANSFORM_STATS = f"""
SELECT split, count(*) AS transform_input_rows, 5 AS transform_input_cols,
       count(*) AS transform_output_rows, 5 + max(len(plans))::INTEGER AS transform_output_cols,
       4 * count(*) - count(spend) - count(tenure_months) - count(support_tickets)
       - count(*) FILTER (NOT isnan(usage_hours)) AS transform_output_nulls_total
FROM {_TRANSFORMED} GROUP BY split
"""

TRANSFORMED_TABLE_SUMMARIES = f"""
SELECT split, count(*) AS n_rows, 11 + max(len(plans))::INTEGER AS n_cols, sum(spend_is_high)::BIGINT AS n_high,
       count(*) - count(plan_no) AS n_no_plan, sum(spend) AS spend_sum,
       'true' AS data_transformed, 'Transformer' AS transformer
FROM {_TRANSFORMED} GROUP BY split
"""
