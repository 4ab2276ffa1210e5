"""DuckDB reference queries for testing :mod:`spyhop.reports.prices`."""

from spyhop.operators.holdings_sql import HISTORY_CTE
from spyhop.operators.trades_sql import SALES_CTE

COLLECTION_DAILY_CANDLES = f"""
WITH {SALES_CTE}
SELECT nft_contract_address, day,
       first(price ORDER BY block_time, price) AS open_usd, max(price) AS high_usd,
       min(price) AS low_usd, last(price ORDER BY block_time, price) AS close_usd,
       median(price) AS median_usd, sum(amount_usd) / sum(number_of_items) AS average_usd,
       count(*) AS trade_count
FROM (SELECT *, amount_usd / number_of_items AS price FROM sales)
WHERE nft_contract_address IS NOT NULL AND amount_usd > 0 AND number_of_items > 0
  AND NOT EXISTS (SELECT 1 FROM blacklist WHERE participant = buyer)
  AND NOT EXISTS (SELECT 1 FROM blacklist WHERE participant = seller)
GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
WITH {SALES_CTE},
singles AS (
    SELECT * FROM sales WHERE nft_contract_address IS NOT NULL AND number_of_items = 1 AND usd > 0
),
medians AS (
    SELECT nft_contract_address, month,
           (amounts[(n + 1) // 2] + amounts[n // 2 + 1]) * 0.5 AS middle
    FROM (
        SELECT nft_contract_address, month, count(*) AS n, list(usd ORDER BY usd) AS amounts
        FROM singles GROUP BY ALL
    )
    WHERE n >= 10
)
SELECT block_time, nft_contract_address, token_id, buyer, seller, usd::DOUBLE AS amount_usd,
       middle::DOUBLE AS median_usd, if(usd > middle, 'high', 'low') AS direction
FROM singles JOIN medians USING (nft_contract_address, month)
WHERE usd > 10 * middle OR 10 * usd < middle
"""

FILL_MISSING_USD = f"""
WITH {SALES_CTE},
quotes AS (
    SELECT currency_symbol, block_time AS quote_time,
           sum(amount_usd) / sum(amount_original) AS quote
    FROM sales WHERE amount_original > 0 AND amount_usd > 0 GROUP BY ALL
)
SELECT block_time, nft_contract_address, token_id, s.currency_symbol, amount_original,
       CASE WHEN block_time <= quote_time + INTERVAL 24 HOURS THEN quote_time END AS quoted_at,
       CASE WHEN quoted_at IS NOT NULL THEN quote END AS rate,
       amount_original * rate AS estimated_usd
FROM sales s
ASOF LEFT JOIN quotes q ON q.currency_symbol = s.currency_symbol AND block_time >= quote_time
WHERE amount_usd IS NULL
"""

TRADES_AGAINST_FLOOR = f"""
WITH {SALES_CTE}, {HISTORY_CTE},
floors AS (
    SELECT contract_address, data_created_at + INTERVAL 24 HOURS AS known_at,
           max(floor_price) AS quote
    FROM held WHERE floor_price > 0 GROUP BY ALL
)
SELECT nft_contract_address, day, count(*) AS trade_count,
       count(*) FILTER (amount_usd < quote) AS below_floor,
       avg(amount_usd / quote) AS mean_ratio, max(amount_usd / quote) AS max_ratio
FROM sales ASOF JOIN floors ON contract_address = nft_contract_address AND block_time >= known_at
WHERE amount_usd > 0 AND number_of_items = 1 AND block_time <= known_at + INTERVAL 168 HOURS
GROUP BY ALL
"""
