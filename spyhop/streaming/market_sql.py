"""DuckDB reference queries for testing the output tables of :mod:`spyhop.streaming.market`."""

from spyhop.operators.trades_sql import SALES_CTE
from spyhop.operators.whales_sql import WHALES_CTE

STREAM_DAILY_WHALES = f"""
WITH {WHALES_CTE}
SELECT day, 'buyer' AS side, bought_rank::INT AS place, address, total_bought_amount AS total_usd
FROM whales WHERE bought_rank <= 100
UNION ALL
SELECT day, 'seller', sold_rank::INT, address, total_sold_amount FROM whales WHERE sold_rank <= 100
"""

STREAM_MARKET_WINDOWS = f"""
WITH {SALES_CTE}
SELECT market, window_start, window_start + INTERVAL 6 HOURS AS window_end,
       count(*) AS trade_count, coalesce(sum(amount_usd), 0) AS volume_usd,
       max(amount_usd) AS max_usd
FROM (
    SELECT *, date_trunc('hour', block_time) - to_hours(unnest(range(6))) AS window_start
    FROM sales WHERE loaded_at <= block_time + INTERVAL 72 HOURS
)
GROUP BY market, window_start
"""

STREAM_TOKEN_OWNERS = f"""
WITH {SALES_CTE}
SELECT nft_contract_address, token_id, buyer AS holder, block_time AS acquired_at,
       amount_usd AS paid_usd,
       count(*) OVER (PARTITION BY nft_contract_address, token_id) AS trade_count
FROM sales
WHERE nft_contract_address IS NOT NULL AND token_id IS NOT NULL AND buyer IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY nft_contract_address, token_id
    ORDER BY block_time DESC, buyer DESC, amount_usd DESC NULLS LAST
) = 1
"""
