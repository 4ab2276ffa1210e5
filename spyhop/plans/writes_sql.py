"""DuckDB reference queries for testing :mod:`spyhop.plans.writes`."""

from spyhop.operators.holdings_sql import HISTORY_CTE
from spyhop.operators.usage_sql import USAGE_LEDGER
from spyhop.sources.inputs_sql import STORED_TRADES_CTE

APPEND_TABLE = f"""
WITH {STORED_TRADES_CTE} SELECT *, date_trunc('month', block_time)::DATE AS month FROM stored
"""

APPEND_JSON_COLUMNS = f"""
WITH {HISTORY_CTE}
SELECT day AS snapshot_day, owner_address, contract_address, floor_price AS floor,
       try(display_nft ->> 'tokenId') AS display_token_id,
       try((image ->> 'size')::BIGINT) AS image_size
FROM history
"""

UPDATE_BY_KEY = f"SELECT address, owner, usage FROM ({USAGE_LEDGER})"
