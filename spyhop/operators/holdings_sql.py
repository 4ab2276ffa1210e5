"""DuckDB reference queries used to test :mod:`spyhop.operators.holdings`."""

from spyhop.operators.holdings import COLUMN_NAMES
from spyhop.sources.pages_sql import (
    HOLDING_PAGES_CTE,
    SCAN_HOLDING_PAGES,
    SCAN_OWNER_PAGES,
)


def _parse_number_sql(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[-+0-9.eE ]+'), TRY_CAST({expr} AS DOUBLE), NULL)"


ISO_RUN_TIME = "strftime(run_ts, '%Y-%m-%dT%H:%M:%S.%f+00:00')"

HOLDINGS_CTE = f"""{HOLDING_PAGES_CTE},
holdings AS (
    SELECT owner_address,
           e ->> 'name' AS collection_name,
           e ->> 'openSeaSlug' AS opensea_slug,
           e ->> 'openSea' AS opensea_floor_price,
           e ->> 'externalUrl' AS external_url,
           e ->> 'twitterUsername' AS twitter_username,
           e ->> 'discordUrl' AS discord_url,
           e ->> 'contract' AS contract,
           {_parse_number_sql("(e ->> 'totalBalance')")} AS total_balance,
           {_parse_number_sql("(e ->> 'numDistinctTokensOwned')")} AS num_distinct_tokens_owned,
           TRY_CAST(e ->> 'isSpam' AS BOOLEAN) AS is_spam,
           e ->> 'displayNft' AS display_nft,
           e ->> 'image' AS image,
           run_ts - INTERVAL 1 DAY AS data_created_at,
           e ->> '$.contract.address' AS contract_address,
           TRY_CAST(e ->> '$.openSea.floorPrice' AS DOUBLE) AS floor_price
    FROM (SELECT owner_address, run_ts, unnest(items) AS e FROM holding_live)
)"""

HISTORY_CTE = """
history AS (
    SELECT * REPLACE (data_created_at::TIMESTAMP AS data_created_at),
           data_created_at::DATE AS day,
           try(contract ->> 'address') AS contract_address,
           try((opensea_floor_price ->> 'floorPrice')::DOUBLE) AS floor_price
    FROM holding_history
),
held AS (SELECT * FROM history WHERE contract_address IS NOT NULL)"""

_RENAMES = ", ".join(f'"{field}" AS {column}' for field, column in COLUMN_NAMES.items())

RENAME_HOLDING_COLUMNS = f"SELECT * RENAME ({_RENAMES}) FROM ({SCAN_HOLDING_PAGES})"

DROP_OPTIONAL_COLUMN = f"SELECT * EXCLUDE (bannerImageUrl) FROM ({SCAN_HOLDING_PAGES})"

COERCE_NUMERIC = f"""
SELECT owner_address, run_ts, page_no, collection_name,
       {_parse_number_sql("total_balance")} AS total_balance,
       {_parse_number_sql("num_distinct_tokens_owned")} AS num_distinct_tokens_owned
FROM ({RENAME_HOLDING_COLUMNS})
"""

STAMP_PREVIOUS_DAY = f"""
SELECT owner_address, run_ts, page_no, collection_name, run_ts - INTERVAL 1 DAY AS data_created_at
FROM ({RENAME_HOLDING_COLUMNS})
"""

STAMP_UTC_ISO = f"""
SELECT owner_address, contract, {ISO_RUN_TIME} AS data_created_at FROM ({SCAN_OWNER_PAGES})
"""

UNION_BATCHES = f"""
WITH {HOLDINGS_CTE}
SELECT * REPLACE (data_created_at::TIMESTAMP AS data_created_at) FROM holding_history
UNION ALL BY NAME
SELECT * FROM holdings
"""
