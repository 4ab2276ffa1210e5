"""DuckDB reference queries for testing :mod:`spyhop.reports.collections`."""

from spyhop.operators.trades_sql import SALES_CTE
from spyhop.operators.wash_sql import DISTINCT_SALES_CTE
from spyhop.operators.whales_sql import NOT_BLACKLISTED

TRENDING_COLLECTIONS = f"""
WITH {SALES_CTE},
calendar AS (
    SELECT unnest(generate_series(min(day) + 13, max(day), INTERVAL 1 DAY))::DATE AS day FROM sales
),
buyers AS (
    SELECT c.day, nft_contract_address,
           count(DISTINCT address) FILTER (l.day > c.day - 7) AS buyers_now,
           count(DISTINCT address) FILTER (l.day <= c.day - 7) AS buyers_before
    FROM calendar c JOIN legs l ON l.day BETWEEN c.day - 13 AND c.day
    WHERE side = 'buyer' AND nft_contract_address IS NOT NULL AND {NOT_BLACKLISTED}
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY day ORDER BY gain DESC, nft_contract_address))::INT
          AS place
FROM (SELECT *, buyers_now - buyers_before AS gain FROM buyers)
WHERE gain > 0
QUALIFY place <= 20
"""

TOKEN_OWNERSHIP_HISTORY = f"""
WITH {DISTINCT_SALES_CTE}
SELECT nft_contract_address, token_id, row_number() OVER w AS sale_no, buyer AS holder,
       block_time AS valid_from, lead(block_time) OVER w AS valid_to,
       price AS paid_usd, lead(price) OVER w AS next_usd,
       coalesce(seller <> lag(buyer) OVER w, false) AS chain_break
FROM distinct_sales
WINDOW w AS (PARTITION BY nft_contract_address, token_id ORDER BY block_time, seller, buyer)
"""
