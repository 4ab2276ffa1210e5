"""DuckDB reference queries for testing :mod:`spyhop.plans.wash`."""

from spyhop.operators.trades_sql import SALES_CTE
from spyhop.operators.wash_sql import PAIRS_CTE

WASH_TRADE_PAIRS = f"WITH {SALES_CTE}, {PAIRS_CTE} SELECT * FROM pairs"

UPDATE_BLACKLIST = f"WITH {SALES_CTE}, {PAIRS_CTE} SELECT * FROM extended"
