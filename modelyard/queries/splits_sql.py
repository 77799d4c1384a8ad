"""DuckDB reference SQL for the split results that do not depend on random sampling."""

from modelyard.queries.tables_sql import SPLIT_BY_RANK

SPLIT_BY_SIGN_UP = f"""
SELECT {SPLIT_BY_RANK} AS split, * EXCLUDE (rank, n)
FROM (
    SELECT *, row_number() OVER (ORDER BY signed_up_at NULLS FIRST, account_id) AS rank, count(*) OVER () AS n
    FROM subscribers
)
"""

REPEATED_SPLIT_SIZES = """
WITH sizes AS (SELECT count(*) AS n, (3 * n + 9) // 10 AS held_out, (held_out + 2) // 3 AS test FROM subscribers)
SELECT 1 AS round_no, 'train' AS split, n - held_out AS n_rows FROM sizes
UNION ALL SELECT 1, 'val', held_out - test FROM sizes
UNION ALL SELECT 1, 'test', test FROM sizes
UNION ALL SELECT 2, 'train', n - (n + 9) // 10 FROM sizes
UNION ALL SELECT 2, 'val', 0
UNION ALL SELECT 2, 'test', (n + 9) // 10 FROM sizes
"""
