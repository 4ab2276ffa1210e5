"""DuckDB reference queries for testing the output tables of :mod:`spyhop.streaming.alerts`."""

from spyhop.operators.trades_sql import SALES_CTE
from spyhop.operators.wash_sql import WASH_GROUPS_CTE
from spyhop.operators.whales_sql import NOT_BLACKLISTED

STREAM_WASH_ALERTS = f"""
WITH {WASH_GROUPS_CTE}
SELECT month, nft_contract_address, token_id, participant1, participant2, trade_count,
       times[2] AS alert_time, times[-1] AS last_time,
       (count(*) FILTER ({NOT_BLACKLISTED}))::INT AS new_wallets
FROM wash_members
GROUP BY ALL
"""

STREAM_BLACKLISTED_TRADES = f"""
WITH {SALES_CTE}
SELECT block_time, side, address, written_date, counterparty, nft_contract_address, token_id,
       amount_usd
FROM legs JOIN blacklist ON participant = address
"""

STREAM_BUYING_SWEEPS = f"""
WITH {SALES_CTE},
gaps AS (
    SELECT *, block_time - lag(block_time) OVER (
               PARTITION BY buyer, nft_contract_address ORDER BY block_time
           ) AS gap
    FROM sales WHERE buyer IS NOT NULL AND nft_contract_address IS NOT NULL
),
sessions AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTES) OVER (
               PARTITION BY buyer, nft_contract_address ORDER BY block_time
           ) AS session
    FROM gaps
)
SELECT buyer, nft_contract_address, min(block_time) AS first_time, max(block_time) AS last_time,
       count(*) AS trade_count, coalesce(sum(amount_usd), 0) AS spent_usd
FROM sessions
GROUP BY buyer, nft_contract_address, session
HAVING count(*) >= 5
"""
