"""DuckDB reference queries for testing :mod:`spyhop.reports.owners`."""

from spyhop.sources.inputs_sql import STORED_TRADES_CTE
from spyhop.sources.pages_sql import OWNER_PAGES_CTE

_SNAPSHOTS_CTE = f"""
WITH {OWNER_PAGES_CTE},
snapshots AS (
    SELECT contract, run_ts,
           list_distinct(flatten(list(json_extract_string(document, '$.owners[*]')))) AS reported
    FROM owner_live SEMI JOIN (SELECT * FROM owner_chains WHERE complete) USING (contract, run_ts)
    GROUP BY ALL
)"""

OWNER_CHURN = f"""
{_SNAPSHOTS_CTE},
steps AS (
    SELECT *, lag(run_ts) OVER w AS previous_run, lag(reported) OVER w AS previous
    FROM snapshots WINDOW w AS (PARTITION BY contract ORDER BY run_ts)
)
SELECT contract, run_ts, len(reported) AS owners, previous_run,
       CASE WHEN previous_run IS NOT NULL THEN len(list_intersect(reported, previous)) END AS kept,
       len(reported) - kept AS gained, len(previous) - kept AS lost
FROM steps
"""

OWNERS_AGAINST_TRADES = f"""
{_SNAPSHOTS_CTE}, {STORED_TRADES_CTE},
latest_buyers AS (
    SELECT contract, run_ts, buyer
    FROM (SELECT contract, run_ts FROM snapshots)
    JOIN stored ON nft_contract_address = contract AND block_time <= run_ts
    WHERE token_id IS NOT NULL AND buyer IS NOT NULL
    QUALIFY block_time = max(block_time) OVER (PARTITION BY contract, run_ts, token_id)
),
both_sets AS (
    SELECT *, coalesce(buyers, []) AS implied
    FROM snapshots
    LEFT JOIN (
        SELECT contract, run_ts, list(DISTINCT buyer) AS buyers FROM latest_buyers GROUP BY ALL
    ) USING (contract, run_ts)
)
SELECT contract, run_ts, len(list_intersect(reported, implied)) AS in_both,
       len(reported) - in_both AS only_reported, len(implied) - in_both AS only_implied,
       (SELECT count(*) FROM blacklist WHERE list_contains(reported, participant)) AS listed_owners
FROM both_sets
"""
