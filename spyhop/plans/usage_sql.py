"""DuckDB reference queries for testing :mod:`spyhop.plans.usage`."""

from spyhop.operators.usage_sql import RUNNING_USAGE_CTE
from spyhop.sources.feed_sql import FEED_CTE

INGEST_RUN_REPORT = f"""
WITH {FEED_CTE}, {RUNNING_USAGE_CTE},
counts AS (
    SELECT response_id, count(*) AS all_rows, count(*) FILTER (len(gaps) = 0) AS whole_rows
    FROM checked GROUP BY ALL
),
gap_counts AS (
    SELECT response_id, field, count(*) AS gap_rows
    FROM (SELECT response_id, unnest(gaps) AS field FROM checked) GROUP BY ALL
),
widest_gaps AS (SELECT response_id, max(gap_rows) AS gap_rows FROM gap_counts GROUP BY ALL)
SELECT response_id, address, owner,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'refused'
            WHEN document IS NULL THEN 'broken'
            WHEN json_type(document, '$.result.rows') IS DISTINCT FROM 'ARRAY' THEN 'no_result'
            WHEN gap_rows = all_rows THEN 'missing_column'
            ELSE 'loaded' END AS outcome,
       coalesce(all_rows, 0) AS rows_before, coalesce(whole_rows, 0) AS rows_after,
       charge, before_usage, after_usage
FROM metered LEFT JOIN counts USING (response_id) LEFT JOIN widest_gaps USING (response_id)
"""
