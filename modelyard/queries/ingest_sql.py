"""DuckDB reference SQL for the ingestion jobs."""

from modelyard.queries.tables_sql import PARSED_REQUESTS

INGESTED_SUBSCRIBERS = "SELECT * FROM subscribers"

REQUEST_RECORDS = f"""
WITH {PARSED_REQUESTS}
SELECT request_id, request_time, position, plan_type, monthly_spend, tenure_months
FROM scoring_requests JOIN served_records USING (request_id)
"""

CURRENT_VERSION_ROWS = """
SELECT * EXCLUDE (group_no) FROM delta_rows
WHERE group_no IN (SELECT group_no FROM delta_commits GROUP BY group_no HAVING arg_max(is_add, commit_no))
"""
