"""DuckDB reference queries for testing :mod:`spyhop.plans.ingest`."""

from spyhop.operators.trades_sql import SALES_CTE, TRADE_COLUMNS
from spyhop.schemas import TRADE
from spyhop.sources.feed_sql import FEED_CTE

_NO_NULLS = " AND ".join(f"{name} IS NOT NULL" for name in TRADE.names)

INGEST_TRADES = f"WITH {FEED_CTE} SELECT {TRADE_COLUMNS} FROM clean"

BACKFILL_TRADE_WAREHOUSE = f"""
WITH {SALES_CTE}
SELECT day, count(*) AS rows_read, count(*) FILTER (whole) AS rows_stored,
       count(*) FILTER (NOT whole) AS rows_quarantined,
       sum(if(whole, usd, 0))::DOUBLE AS stored_usd,
       min(block_time) FILTER (whole) AS first_time, max(block_time) FILTER (whole) AS last_time
FROM (
    SELECT *, {_NO_NULLS} AND NOT isnan(amount_usd) AND NOT isnan(amount_original) AS whole
    FROM sales
)
GROUP BY day
"""

APPEND_NEW_TRADES = f"""
WITH {FEED_CTE},
combined AS (
    SELECT block_time::DATE AS day, amount_usd, NULL::DATE AS fetch_day FROM trades
    UNION ALL
    SELECT block_time::DATE, amount_usd, fetched_at::DATE FROM clean
)
SELECT day, count(*) - count(fetch_day) AS rows_before, count(fetch_day) AS rows_added,
       count(*) FILTER (fetch_day > day + 1) AS late_added, count(*) AS rows_after,
       coalesce(sum(amount_usd::DECIMAL(28, 6)), 0)::DOUBLE AS usd_after
FROM combined
GROUP BY day
"""
