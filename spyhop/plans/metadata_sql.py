"""DuckDB reference queries for testing :mod:`spyhop.plans.metadata`."""

from spyhop.operators.holdings_sql import HISTORY_CTE

COLLECTION_METADATA_HISTORY = f"""
WITH {HISTORY_CTE},
states AS (
    SELECT contract_address, day, max(collection_name) AS collection_name,
           max(floor_price) AS floor_price, bool_or(is_spam) AS is_spam
    FROM held GROUP BY contract_address, day
),
starts AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY contract_address ORDER BY day)
    QUALIFY lag(day) OVER w IS NULL
         OR collection_name IS DISTINCT FROM lag(collection_name) OVER w
         OR floor_price IS DISTINCT FROM lag(floor_price) OVER w
         OR is_spam IS DISTINCT FROM lag(is_spam) OVER w
)
SELECT contract_address, row_number() OVER v AS version, collection_name, floor_price, is_spam,
       day AS valid_from, lead(day) OVER v AS valid_to
FROM starts
WINDOW v AS (PARTITION BY contract_address ORDER BY day)
"""
