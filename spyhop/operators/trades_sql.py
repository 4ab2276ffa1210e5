"""DuckDB reference queries used to test :mod:`spyhop.operators.trades`."""

from spyhop.schemas import TRADE
from spyhop.sources.feed_sql import FEED_CTE
from spyhop.sources.inputs_sql import STORED_TRADES_CTE

TRADE_COLUMNS = ", ".join(TRADE.names)

DERIVED_FROM_STORED_CTE = """
sales AS (
    SELECT *, block_time::DATE AS day, date_trunc('month', block_time)::DATE AS month,
           date_trunc('week', block_time)::DATE AS week,
           coalesce(amount_usd::DECIMAL(28, 6), 0) AS usd,
           least(buyer, seller) AS participant1, greatest(buyer, seller) AS participant2,
           nft_contract_address IS NOT NULL AND token_id IS NOT NULL
               AND buyer IS NOT NULL AND seller IS NOT NULL AS identified
    FROM stored
),
legs AS (
    SELECT *, 'buyer' AS side, buyer AS address, seller AS counterparty
    FROM sales WHERE buyer IS NOT NULL
    UNION ALL
    SELECT *, 'seller', seller, buyer FROM sales WHERE seller IS NOT NULL
)"""

SALES_CTE = f"{STORED_TRADES_CTE}, {DERIVED_FROM_STORED_CTE}"

DROP_INCOMPLETE_ROWS = f"WITH {FEED_CTE} SELECT * FROM clean"

SELECT_TRADE_COLUMNS = f"WITH {FEED_CTE} SELECT {TRADE_COLUMNS} FROM feed"

AUDIT_ROW_COUNTS = f"""
WITH {FEED_CTE}
SELECT (SELECT count(*) FROM feed) AS rows_before, (SELECT count(*) FROM clean) AS rows_after
"""

SORT_TRADES_BY_TIME = (
    f"WITH {STORED_TRADES_CTE} SELECT * FROM stored ORDER BY block_time"
)

FILTER_TRADE_DAY = f"""
WITH {STORED_TRADES_CTE}
SELECT * FROM stored WHERE block_time::DATE = (SELECT max(block_time)::DATE FROM stored)
"""

RUN_PERIODS = f"""
WITH {STORED_TRADES_CTE}
SELECT DISTINCT loaded_at AS run_ts, date_trunc('month', loaded_at)::DATE AS month,
       loaded_at::DATE - 1 AS day
FROM stored
"""
