"""DuckDB reference queries used to test :mod:`spyhop.reports.quality`."""

from string import ascii_lowercase, ascii_uppercase

from spyhop.operators.trades_sql import SALES_CTE
from spyhop.schemas import FEED_ROW
from spyhop.sources.feed_sql import FEED_CTE
from spyhop.sources.pages import COLLECTION_FIELDS
from spyhop.sources.pages_sql import HOLDING_PAGES_CTE, OWNER_PAGES_CTE

PAGE_CHAIN_AUDIT = f"""
WITH {HOLDING_PAGES_CTE}, {OWNER_PAGES_CTE}
SELECT 'holdings' AS source, owner_address AS fetch_key, * EXCLUDE (owner_address, complete)
FROM holding_chains
UNION ALL
SELECT 'owners', * EXCLUDE (complete) FROM owner_chains
"""

HOLDING_FIELD_DRIFT = f"""
WITH {HOLDING_PAGES_CTE},
runs AS (
    SELECT run_ts, coalesce(sum(len(items)), 0)::BIGINT AS elements
    FROM holding_distinct GROUP BY ALL
),
sightings AS (
    SELECT run_ts, e, unnest(list_distinct(json_keys(e))) AS field
    FROM (SELECT run_ts, unnest(items) AS e FROM holding_distinct)
),
fields AS (SELECT field, min(run_ts) AS first_seen FROM sightings GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(run_ts) FROM runs)) AS run_ts FROM fields)
SELECT run_ts, field, elements, count(e) AS present,
       count(e ->> ('/' || field)) AS non_null,
       field IN {COLLECTION_FIELDS} AS declared, first_seen
FROM grid JOIN runs USING (run_ts) LEFT JOIN sightings USING (run_ts, field)
GROUP BY run_ts, field, elements, first_seen
"""

FEED_FIELD_GAPS = f"""
WITH {FEED_CTE}
SELECT fetched_at::DATE AS fetch_day, field, count(*) AS elements,
       count(*) FILTER (list_contains(gaps, field)) AS missing,
       count(*) FILTER (gaps = [field]) AS only_missing,
       coalesce(sum(amount_usd) FILTER (gaps = [field]), 0) AS lost_usd
FROM (SELECT *, unnest({FEED_ROW.names}) AS field FROM checked)
GROUP BY ALL
"""

WALLET_SPELLING_AUDIT = f"""
WITH {SALES_CTE},
mentions AS (
    SELECT *, translate(trim(address, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS wallet,
           address IN (SELECT participant FROM blacklist) AS on_list
    FROM (
        SELECT address, amount_usd, true AS is_leg FROM legs
        UNION ALL
        SELECT participant, NULL, false FROM blacklist
    )
),
judged AS (SELECT *, bool_or(on_list) OVER (PARTITION BY wallet) AS listed FROM mentions)
SELECT wallet, count(DISTINCT address) AS spellings, count(*) FILTER (is_leg) AS legs,
       count(*) FILTER (is_leg AND address <> wallet) AS odd_legs, listed,
       count(*) FILTER (listed AND NOT on_list) AS escaped_legs,
       coalesce(sum(amount_usd) FILTER (listed AND NOT on_list), 0) AS escaped_usd
FROM judged
GROUP BY wallet, listed
HAVING count(DISTINCT address) >= 2
"""
