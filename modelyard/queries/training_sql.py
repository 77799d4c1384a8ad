"""DuckDB reference SQL for the queries whose models can be expressed in SQL."""

from modelyard.queries.tables_sql import R_SQUARED, SPLIT_BY_RANK

SAVED_FOREST_PREDICTIONS = """
WITH RECURSIVE accounts AS (SELECT DISTINCT * FROM test_set),
walks AS (
    SELECT account_id, root.* FROM accounts JOIN forest_nodes AS root ON root.node_no = 1
    UNION ALL
    SELECT account_id, child.*
    FROM (
        SELECT walks.*, CASE feature WHEN 'monthly_spend' THEN monthly_spend WHEN 'tenure_months' THEN tenure_months
                                     WHEN 'support_tickets' THEN support_tickets ELSE usage_hours END AS x
        FROM walks JOIN accounts USING (account_id)
        WHERE feature IN ('monthly_spend', 'tenure_months', 'support_tickets', 'usage_hours') AND NOT isnan(threshold)
    ) AS parent
    JOIN forest_nodes AS child ON child.tree_no = parent.tree_no
     AND child.node_no = 2 * parent.node_no + coalesce(x > parent.threshold AND NOT isnan(x), false)::INTEGER
),
ends AS (SELECT account_id, tree_no, arg_max(node_value, node_no) AS value FROM walks GROUP BY ALL)
SELECT account_id, prediction
FROM test_set LEFT JOIN (SELECT account_id, avg(value) AS prediction FROM ends GROUP BY ALL) USING (account_id)
"""

SPEND_MODEL_BY_SPLIT = f"""
WITH splits AS (
    SELECT {SPLIT_BY_RANK} AS split,
           CASE WHEN isfinite(monthly_spend) THEN monthly_spend END AS spend,
           CASE WHEN isfinite(target) THEN target END AS y
    FROM (
        SELECT *, row_number() OVER (ORDER BY md5('42:' || account_id), account_id) AS rank, count(*) OVER () AS n
        FROM subscribers
    )
),
filled AS (SELECT *, coalesce(spend, (SELECT median(spend) FROM splits WHERE split = 'train')) AS x FROM splits),
line AS (SELECT regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope FROM filled WHERE split = 'train')
SELECT split, count(*) AS n_rows, count(y) AS n_scored,
       avg(abs(y - p)) AS mae, sqrt(avg((y - p) ^ 2)) AS rmse, {R_SQUARED} AS r2
FROM (SELECT *, (SELECT intercept FROM line) + (SELECT slope FROM line) * x AS p FROM filled)
GROUP BY split
"""
