"""DuckDB reference SQL for the request and scoring queries."""

from modelyard.queries.tables_sql import (
    CHAMPION_ROUTES,
    CHAMPIONS,
    PARSED_REQUESTS,
    SCORECARD_PREDICTION,
)

REQUEST_VALIDATION_RESULTS = f"""
WITH {PARSED_REQUESTS},
bad AS (SELECT request_id, count(*) AS n, min(position) AS first_bad FROM records WHERE is_bad GROUP BY request_id)
SELECT request_id,
       CASE WHEN body IS NULL THEN 'not_json' WHEN n_records = 0 THEN 'no_records'
            WHEN n > 0 THEN 'bad_record' ELSE 'ok' END AS verdict,
       n_records, coalesce(n, 0)::INTEGER AS n_bad, first_bad
FROM requests LEFT JOIN bad USING (request_id)
"""

CHAMPION_PREDICTIONS = f"""
SELECT model_name, version, endpoint_name, account_id, {SCORECARD_PREDICTION} AS prediction
FROM (SELECT *, unnest((SELECT list(champion) FROM {CHAMPIONS} AS champion), max_depth := 2) FROM subscribers)
"""

SCORED_RECORDS = f"""
WITH {PARSED_REQUESTS}
SELECT requests.request_id, coalesce(position, -1) AS position, request_time,
       CASE WHEN model_name IS NULL THEN 404 WHEN position IS NULL THEN 400 ELSE 200 END AS status_code,
       model_name, version, CASE WHEN position IS NOT NULL THEN {SCORECARD_PREDICTION} END AS prediction
FROM requests LEFT JOIN {CHAMPION_ROUTES} USING (endpoint_name)
LEFT JOIN served_records ON served_records.request_id = requests.request_id AND model_name IS NOT NULL
"""

CHAMPION_PROFILE = f"""
SELECT model_name, CAST(timezone('UTC', request_time) AS DATE) AS window_day, version,
       count(*) AS n_requests, count(*) FILTER (status_code <> 200) AS n_errors,
       avg(prediction) AS mean, min(prediction) AS min_value, max(prediction) AS max_value
FROM ({SCORED_RECORDS}) WHERE status_code <> 404 AND position <= 0 GROUP BY ALL
"""
