"""DuckDB reference queries used to test :mod:`spyhop.plans.holdings`."""

from spyhop.operators.holdings_sql import HOLDINGS_CTE, ISO_RUN_TIME
from spyhop.operators.whales_sql import LISTINGS_CTE, WHALES_CTE
from spyhop.sources.pages_sql import OWNER_PAGES_CTE

WHALE_HOLDINGS_CTE = f"""{LISTINGS_CTE}, {HOLDINGS_CTE},
whale_holdings AS (
    SELECT l.side, h.*
    FROM holdings h
    JOIN listings l
      ON l.address = h.owner_address AND l.run_ts - INTERVAL 1 DAY = h.data_created_at
)"""

_WHALE_HOLDINGS_SELECT = f"WITH {WHALES_CTE}, {WHALE_HOLDINGS_CTE} SELECT * EXCLUDE (side) FROM whale_holdings"

SELLER_HOLDINGS = f"{_WHALE_HOLDINGS_SELECT} WHERE side = 'seller'"

BUYER_HOLDINGS = f"{_WHALE_HOLDINGS_SELECT} WHERE side = 'buyer'"

LOAD_ALL_HOLDINGS = f"WITH {HOLDINGS_CTE} SELECT * FROM holdings"

CONTRACT_OWNERS = f"""
WITH {OWNER_PAGES_CTE}
SELECT unnest(items) ->> '$' AS owner_address, contract, {ISO_RUN_TIME} AS data_created_at
FROM owner_live JOIN tracked_contracts USING (contract)
"""
