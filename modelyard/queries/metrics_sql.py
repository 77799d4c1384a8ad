"""DuckDB reference SQL for the metric queries."""

from modelyard.queries.tables_sql import R_SQUARED

_REGRESSION_ROWS = "(SELECT * FROM scored_rows WHERE isfinite(y) AND isfinite(p))"
_CLASSIFICATION_ROWS = (
    "(SELECT * FROM scored_rows WHERE y_class IS NOT NULL AND p_class IS NOT NULL)"
)

# Unnest each row into two: one for its true class and one for its predicted class.
_CLASS_OCCURRENCES = f"""(
    SELECT run_id, split_name, unnest([y_class, p_class]) AS class, (y_class = p_class)::INTEGER AS correct
    FROM {_CLASSIFICATION_ROWS}
)"""

METRICS_BY_TASK = f"""
WITH tasks AS (
    SELECT run_id, if(count(y_class) > 0, 'classification', 'regression') AS task_type FROM scored_rows GROUP BY run_id
),
measured AS (
    SELECT run_id, 'regression' AS task_type, count(*) AS n,
           avg(abs(y - p)) AS mae, sqrt(avg((y - p) ^ 2)) AS rmse, {R_SQUARED} AS r2
    FROM {_REGRESSION_ROWS} GROUP BY run_id
    UNION ALL BY NAME
    SELECT run_id, 'classification' AS task_type, (sum(mentions) // 2)::BIGINT AS n,
           sum(hits) / sum(mentions) AS accuracy,
           CASE WHEN count(*) > 2 THEN avg(hits / mentions)
                WHEN bool_or(class = '1') THEN avg(hits / mentions) FILTER (class = '1')
                WHEN count(*) = 1 THEN 0 END AS f1
    FROM (SELECT run_id, class, count(*) AS mentions, sum(correct) AS hits FROM {_CLASS_OCCURRENCES} GROUP BY ALL)
    GROUP BY run_id
)
SELECT run_id, task_type, coalesce(n, 0) AS n, accuracy, f1, mae, rmse, r2
FROM tasks LEFT JOIN measured USING (run_id, task_type)
"""

ACCURACY = f"""
SELECT run_id, split_name, count(*) AS n, count(*) FILTER (y_class = p_class) AS n_correct, n_correct / n AS accuracy
FROM {_CLASSIFICATION_ROWS} GROUP BY run_id, split_name
"""

BINARY_F1 = f"""
SELECT run_id, split_name, tp, fp, fn,
       CASE WHEN tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) WHEN n_classes = 1 THEN 0 END AS f1
FROM (
    SELECT run_id, split_name, list_unique(list(y_class) || list(p_class)) AS n_classes,
           count(*) FILTER (y_class = '1' AND p_class = '1') AS tp,
           count(*) FILTER (y_class <> '1' AND p_class = '1') AS fp,
           count(*) FILTER (y_class = '1' AND p_class <> '1') AS fn
    FROM {_CLASSIFICATION_ROWS} GROUP BY run_id, split_name
)
WHERE n_classes <= 2
"""

MACRO_F1 = f"""
SELECT run_id, split_name, (sum(mentions) // 2)::BIGINT AS n, count(*) AS n_classes, avg(f1) AS f1_macro
FROM (SELECT run_id, split_name, class, count(*) AS mentions, avg(correct) AS f1 FROM {_CLASS_OCCURRENCES} GROUP BY ALL)
GROUP BY run_id, split_name
"""

MEAN_ABSOLUTE_ERROR = f"SELECT run_id, split_name, count(*) AS n, avg(abs(y - p)) AS mae FROM {_REGRESSION_ROWS} GROUP BY ALL"

MEAN_SQUARED_ERROR = f"SELECT run_id, split_name, count(*) AS n, avg((y - p) ^ 2) AS mse FROM {_REGRESSION_ROWS} GROUP BY ALL"

R_SQUARED_BY_SPLIT = f"SELECT run_id, split_name, count(*) AS n, {R_SQUARED} AS r2 FROM {_REGRESSION_ROWS} GROUP BY ALL"

RMSE_PIVOTED_BY_SPLIT = f"""
SELECT run_id,
       count(*) FILTER (split_name = 'val') AS n_val, sqrt(avg((y - p) ^ 2) FILTER (split_name = 'val')) AS val_rmse,
       count(*) FILTER (split_name = 'test') AS n_test, sqrt(avg((y - p) ^ 2) FILTER (split_name = 'test')) AS test_rmse
FROM {_REGRESSION_ROWS} GROUP BY run_id
"""
