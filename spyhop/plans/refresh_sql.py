"""DuckDB reference queries for testing :mod:`spyhop.plans.refresh`."""

from spyhop.operators.trades_sql import (
    DERIVED_FROM_STORED_CTE,
    SALES_CTE,
    TRADE_COLUMNS,
)
from spyhop.operators.wash_sql import PAIRS_CTE
from spyhop.operators.whales_sql import MART_COLUMNS, build_top_100_sql
from spyhop.sources.feed_sql import FEED_CTE

WASH_FILTERED_WHALES_CTE = f"""{PAIRS_CTE},
whales AS ({build_top_100_sql("address NOT IN (SELECT participant FROM extended)")})"""

HONEST_WHALES = (
    f"WITH {SALES_CTE}, {WASH_FILTERED_WHALES_CTE} SELECT {MART_COLUMNS} FROM whales"
)

REFRESH_ALL_MARTS = f"""
WITH {FEED_CTE},
stored AS (
    SELECT * EXCLUDE (loaded_at) REPLACE (block_time::TIMESTAMP AS block_time) FROM trades
    UNION ALL BY NAME
    SELECT {TRADE_COLUMNS} FROM clean
),
{DERIVED_FROM_STORED_CTE}, {WASH_FILTERED_WHALES_CTE}
SELECT {MART_COLUMNS} FROM whales
"""
