"""DuckDB reference queries used to test :mod:`spyhop.plans.database`."""

from spyhop.operators.trades_sql import SALES_CTE
from spyhop.plans.holdings_sql import WHALE_HOLDINGS_CTE
from spyhop.plans.refresh_sql import WASH_FILTERED_WHALES_CTE

PUBLISHED_ROW_COUNTS = f"""
WITH {SALES_CTE}, {WASH_FILTERED_WHALES_CTE}, {WHALE_HOLDINGS_CTE}
SELECT 'wash_pairs' AS table_name, count(*) AS row_count FROM pairs
UNION ALL SELECT 'blacklist', count(*) FROM extended
UNION ALL SELECT 'whales', count(*) FROM whales
UNION ALL SELECT 'seller_holdings', count(*) FROM whale_holdings WHERE side = 'seller'
UNION ALL SELECT 'buyer_holdings', count(*) FROM whale_holdings WHERE side = 'buyer'
UNION ALL SELECT 'usage_ledger', count(*) FROM usage_ledger
"""
