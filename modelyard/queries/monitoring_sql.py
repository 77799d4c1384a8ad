"""DuckDB reference SQL for the monitoring queries."""

from modelyard.queries.tables_sql import PARSED_LOG, SCORECARD_PREDICTION

_REQUEST_COLUMNS = "request_id, request_time AS timestamp, model_id"

# Equal-width bin index (0-9). Expects a value column x and range bounds lo and hi.
_BIN = "CASE WHEN hi = lo THEN 0 ELSE least(9, greatest(0, floor(10 * (x - lo) / (hi - lo)))) END"

# Aggregate expression for the proportion of rows in each bin. Expects a bin column.
_BIN_PROPORTIONS = (
    "["
    + ", ".join(f"count(*) FILTER (bin = {bin_id}) / count(*)" for bin_id in range(10))
    + "]"
)

# PSI and KS statistic. Expects the bin proportion lists a (actual) and e (expected).
_DRIFT_METRICS = """
    list_sum([
        (greatest(a[i], 1e-6) - greatest(e[i], 1e-6)) * ln(greatest(a[i], 1e-6) / greatest(e[i], 1e-6))
        FOR i IN range(1, len(e) + 1)
    ]) AS psi,
    list_max([abs(list_sum(a[1:i]) - list_sum(e[1:i])) FOR i IN range(1, len(e) + 1)]) AS ks
"""

FIRST_PREDICTIONS = f"SELECT {_REQUEST_COLUMNS}, prediction FROM {PARSED_LOG}"

ALL_PREDICTIONS = f"""
SELECT {_REQUEST_COLUMNS}, unnest(range(len(predictions)))::INTEGER AS position, unnest(predictions) AS prediction
FROM {PARSED_LOG}
"""

SUCCESSFUL_PREDICTIONS = f"{FIRST_PREDICTIONS} WHERE status_code = 200"

PREDICTIONS_WITH_VERSION = f"""
SELECT {_REQUEST_COLUMNS}, entity_name AS model_name, entity_version AS model_version, prediction
FROM {PARSED_LOG} JOIN served_entities USING (served_entity_id)
"""

DAILY_USAGE = f"""
SELECT model_id, window_day, count(*) AS n_requests, sum(records)::BIGINT AS n_records,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS n_errors
FROM {PARSED_LOG} GROUP BY ALL
"""

DAILY_PROFILE = f"""
SELECT model_id, window_day, count(*) AS n_rows, count(*) - count(prediction) AS n_null,
       avg(prediction) AS mean, stddev_samp(prediction) AS stddev, min(prediction) AS min_value,
       quantile_cont(prediction, 0.25) AS q1, median(prediction) AS median, quantile_cont(prediction, 0.75) AS q3,
       max(prediction) AS max_value
FROM {PARSED_LOG} GROUP BY ALL
"""

VERSION_PROFILE = f"""
WITH requests AS (
    SELECT DISTINCT * EXCLUDE (logged_at) FROM {PARSED_LOG} JOIN served_entities USING (served_entity_id)
    WHERE status_code = 200
)
SELECT entity_name AS model_name, entity_version AS model_version, window_day,
       count(DISTINCT request_no) AS n_requests, count(x) AS n_predictions,
       avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
FROM (
    SELECT *, unnest(list_concat(predictions, [NULL])) AS x
    FROM (SELECT *, row_number() OVER () AS request_no FROM requests)
)
GROUP BY ALL
"""

DAY_TO_DAY_DRIFT = f"""
WITH ranged AS (
    SELECT model_id, window_day, prediction AS x, min(x) OVER model AS lo, max(x) OVER model AS hi
    FROM {PARSED_LOG} WHERE prediction IS NOT NULL WINDOW model AS (PARTITION BY model_id)
),
days AS (
    SELECT model_id, window_day, count(*) AS n, avg(x) AS mean, {_BIN_PROPORTIONS} AS a
    FROM (SELECT *, {_BIN} AS bin FROM ranged) GROUP BY model_id, window_day
)
SELECT model_id, window_day, n, previous_day, mean_change, {_DRIFT_METRICS}
FROM (
    SELECT *, lag(window_day) OVER earlier AS previous_day, mean - lag(mean) OVER earlier AS mean_change,
           lag(a) OVER earlier AS e
    FROM days WINDOW earlier AS (PARTITION BY model_id ORDER BY window_day)
)
"""

DRIFT_FROM_FIRST_REQUEST = f"""
WITH answered AS (
    SELECT model_id, window_day, [x FOR x IN predictions IF x IS NOT NULL] AS xs,
           row_number() OVER (PARTITION BY model_id ORDER BY request_time, request_id, response) AS request_no
    FROM {PARSED_LOG} WHERE model_id IS NOT NULL AND list_count(predictions) > 0
),
binned AS (
    SELECT *, {_BIN} AS bin
    FROM (
        SELECT *, min(x) OVER model AS lo, max(x) OVER model AS hi
        FROM (SELECT *, unnest(xs) AS x FROM answered) WINDOW model AS (PARTITION BY model_id)
    )
),
days AS (SELECT model_id, window_day, count(*) AS n, avg(x) AS mean, {_BIN_PROPORTIONS} AS a FROM binned GROUP BY 1, 2),
baselines AS (
    SELECT model_id, count(*) AS n_baseline, avg(x) AS baseline_mean, {_BIN_PROPORTIONS} AS e
    FROM binned WHERE request_no = 1 GROUP BY model_id
)
SELECT model_id, window_day, n, n_baseline, mean, baseline_mean, {_DRIFT_METRICS} FROM days JOIN baselines USING (model_id)
"""

DRIFT_FROM_VALIDATION = f"""
WITH expected AS (
    SELECT served_entity_id AS model_id, {SCORECARD_PREDICTION} AS x, min(x) OVER model AS lo, max(x) OVER model AS hi
    FROM (
        SELECT *, unnest((SELECT list(val_set) FROM val_set), max_depth := 2)
        FROM served_entities JOIN model_versions ON model_name = entity_name AND version = entity_version
    )
    WINDOW model AS (PARTITION BY served_entity_id)
),
baselines AS (
    SELECT model_id, lo, hi, avg(x) AS baseline_mean, {_BIN_PROPORTIONS} AS e
    FROM (SELECT *, {_BIN} AS bin FROM expected) GROUP BY model_id, lo, hi
),
served AS (
    SELECT model_id, window_day, prediction AS x FROM {PARSED_LOG} WHERE status_code = 200 AND prediction IS NOT NULL
),
days AS (
    SELECT model_id, window_day, count(*) AS n, avg(x) AS mean, {_BIN_PROPORTIONS} AS a
    FROM (SELECT *, {_BIN} AS bin FROM served JOIN baselines USING (model_id)) GROUP BY model_id, window_day
)
SELECT model_id, window_day, n, mean - baseline_mean AS mean_change, {_DRIFT_METRICS}
FROM days JOIN baselines USING (model_id)
"""

PROFILE_WITH_DRIFT = f"""
SELECT model_id, window_day, n_rows, n_null, mean, stddev,
       mean - lag(mean IGNORE NULLS) OVER (PARTITION BY model_id ORDER BY window_day) AS mean_change
FROM ({DAILY_PROFILE})
"""

REFRESHED_PROFILE = f"""
SELECT model_id, window_day, count(*) AS n_rows, avg(prediction) AS mean, median(prediction) AS median,
       CASE WHEN bool_and(early) THEN 'unchanged' WHEN bool_or(early) THEN 'updated' ELSE 'inserted' END AS change
FROM (SELECT *, logged_at < TIMESTAMPTZ '2025-03-25 00:00:00+00' AS early FROM {PARSED_LOG}) GROUP BY ALL
"""
