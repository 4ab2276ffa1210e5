"""DuckDB reference query for testing the output table of :mod:`spyhop.streaming.pages`."""

from spyhop.sources.pages_sql import HOLDING_PAGES_CTE

STREAM_PAGE_CHAINS = f"""
WITH {HOLDING_PAGES_CTE},
spam AS (
    SELECT owner_address, run_ts, count(*) AS marked
    FROM (SELECT owner_address, run_ts, unnest(items) AS e FROM holding_live)
    WHERE (e ->> 'isSpam') = 'true'
    GROUP BY ALL
)
SELECT owner_address, run_ts, live_pages AS pages, elements AS collections,
       coalesce(marked, 0) AS spam_collections
FROM holding_chains LEFT JOIN spam USING (owner_address, run_ts)
WHERE complete
QUALIFY run_ts = max(run_ts) OVER (PARTITION BY owner_address)
"""
