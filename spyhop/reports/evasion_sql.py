"""Brute-force DuckDB reference queries for testing :mod:`spyhop.reports.evasion`."""

from spyhop.operators.trades_sql import SALES_CTE
from spyhop.operators.wash_sql import DISTINCT_SALES_CTE, WASH_GROUPS_CTE

ROLLING_WASH_PAIRS = f"""
WITH {WASH_GROUPS_CTE},
counted AS (
    SELECT *, count(*) OVER (
               PARTITION BY nft_contract_address, token_id, participant1, participant2
               ORDER BY block_time RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND CURRENT ROW
           ) AS in_span
    FROM marked WHERE identified
)
SELECT nft_contract_address, token_id, participant1, participant2, max(in_span) AS peak_trades,
       min(block_time) FILTER (in_span >= 2) AS first_hit, NOT bool_or(is_wash) AS missed_by_month
FROM counted
GROUP BY ALL
HAVING max(in_span) >= 2
"""

ROUND_TRIP_TRADES = f"""
WITH {DISTINCT_SALES_CTE}
SELECT s.nft_contract_address, s.token_id, s.seller, s.buyer, s.block_time AS sold_at,
       s.price AS sold_usd, r.block_time AS returned_at, r.price AS returned_usd
FROM distinct_sales s
JOIN distinct_sales r
  ON r.nft_contract_address = s.nft_contract_address AND r.token_id = s.token_id
 AND r.seller = s.buyer AND r.buyer = s.seller
 AND r.block_time > s.block_time AND r.block_time <= s.block_time + INTERVAL 168 HOURS
WHERE s.buyer <> s.seller
QUALIFY row_number() OVER (
    PARTITION BY s.nft_contract_address, s.token_id, s.seller, s.buyer, s.block_time
    ORDER BY r.block_time
) = 1
"""

CROSS_TOKEN_SWAPS = f"""
WITH {SALES_CTE}
SELECT month, participant1, participant2,
       count(DISTINCT (nft_contract_address, token_id)) AS tokens,
       count(*) FILTER (seller = participant1) AS sales_by_1,
       count(*) FILTER (seller = participant2) AS sales_by_2,
       coalesce(sum(amount_usd) FILTER (seller = participant1), 0) AS usd_by_1,
       coalesce(sum(amount_usd) FILTER (seller = participant2), 0) AS usd_by_2,
       count(*) > tokens AS repeats_a_token
FROM sales
WHERE identified AND buyer <> seller
GROUP BY month, participant1, participant2
HAVING tokens >= 2 AND sales_by_1 > 0 AND sales_by_2 > 0
"""
