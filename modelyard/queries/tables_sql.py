"""Pieces of DuckDB SQL that the ``*_sql`` modules share.

Those modules state the result of a query a second time, independently, and the tests compare the two.
"""

ALL_SPLITS = """(
    SELECT 'train' AS split, * FROM train_set
    UNION ALL SELECT 'val', * FROM val_set
    UNION ALL SELECT 'test', * FROM test_set
)"""

# Over a row that has both a scorecard's coefficients and an account's features.
SCORECARD_PREDICTION = """(
    intercept + spend_weight * CASE WHEN isfinite(monthly_spend) THEN monthly_spend ELSE spend_median END
    + tenure_weight * coalesce(tenure_months, 0) + coalesce(plan_weights[plan_type], 0)
)"""

# Over a group of labels y and predictions p.
R_SQUARED = """CASE
    WHEN count(y) < 2 THEN NULL
    WHEN min(y) = max(y) THEN CAST(bool_and(y = p) AS DOUBLE)
    ELSE 1 - avg((y - p) ^ 2) / var_pop(y)
END"""

# Over a row that has its rank from 1 and the number n of all rows.
SPLIT_BY_RANK = """CASE
    WHEN rank <= n - ceil(n / 4) THEN 'train' WHEN rank <= n - ceil(ceil(n / 4) / 2) THEN 'val' ELSE 'test'
END"""

PROMOTED_VERSIONS = """(
    SELECT *, replace(model_name, '.', '-') || '-endpoint' AS endpoint_name
    FROM model_versions WHERE promoted_at IS NOT NULL
)"""

CHAMPIONS = f"(SELECT * FROM {PROMOTED_VERSIONS} QUALIFY version = max(version) OVER (PARTITION BY model_name))"

CHAMPION_ROUTES = f"(SELECT * FROM {CHAMPIONS} QUALIFY model_name = min(model_name) OVER (PARTITION BY endpoint_name))"

# Defines `requests`, one row per distinct request, and `records`, one per element of its array.
PARSED_REQUESTS = """
requests AS (
    SELECT *, CASE WHEN json_type(body, '$.dataframe_records') = 'ARRAY'
                   THEN json_array_length(body, '$.dataframe_records') ELSE 0 END::INTEGER AS n_records
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(request) THEN request END AS body FROM scoring_requests)
),
records AS (
    SELECT request_id, position::INTEGER AS position,
           record ->> 'plan_type' AS plan_type,
           TRY_CAST(record ->> 'monthly_spend' AS DOUBLE) AS monthly_spend,
           TRY_CAST(record ->> 'tenure_months' AS DOUBLE) AS tenure_months,
           json_type(record) IS DISTINCT FROM 'OBJECT'
           OR coalesce(json_type(record, '$.plan_type'), 'NULL') NOT IN ('NULL', 'VARCHAR')
           OR coalesce(json_type(record, '$.monthly_spend'), 'NULL') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
           OR coalesce(json_type(record, '$.tenure_months'), 'NULL') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
           AS is_bad
    FROM (
        SELECT request_id, position, json_extract(body, '$.dataframe_records[' || position || ']') AS record
        FROM (SELECT request_id, body, unnest(range(n_records)) AS position FROM requests)
    )
),
served_records AS (SELECT * EXCLUDE (is_bad) FROM records QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY request_id))
"""

# The log with `predictions`, one per element and null where that is no finite number, and the first of them.
PARSED_LOG = """(
    SELECT *, predictions[1] AS prediction FROM (
        SELECT *, served_entity_id AS model_id, CAST(timezone('UTC', request_time) AS DATE) AS window_day,
               list_transform(
                   json_extract_string(CASE WHEN json_valid(response) THEN response END, '$.predictions[*]'),
                   lambda x: CASE WHEN isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END
               ) AS predictions,
               coalesce(json_array_length(CASE WHEN json_valid(request) THEN request END, '$.dataframe_records'), 0)
               AS records
        FROM inference_log
    )
)"""
