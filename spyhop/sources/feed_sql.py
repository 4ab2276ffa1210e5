"""DuckDB reference queries for :mod:`spyhop.sources.feed`, used to verify results in tests."""

from spyhop.schemas import FEED_ROW

_FIELDS = ", ".join(FEED_ROW.names)
_MISSING_FIELD_CASES = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in FEED_ROW.names
)

RESPONSES_CTE = """
answers AS (
    SELECT DISTINCT response_id, address, fetched_at::TIMESTAMP AS fetched_at, status,
           CASE WHEN status = 200 AND json_valid(body) THEN body END AS document
    FROM trade_responses
),
responses AS (
    SELECT *, coalesce(round_even(
               TRY_CAST(document ->> '$.result.metadata.datapoint_count' AS BIGINT) / 1000, 0
           ), 0)::BIGINT AS charge
    FROM answers
)"""

FEED_CTE = f"""{RESPONSES_CTE},
elements AS (
    SELECT response_id, fetched_at, unnest(items) AS e,
           (generate_subscripts(items, 1) - 1)::INT AS row_no
    FROM (SELECT *, json_extract(document, '$.result.rows[*]') AS items FROM responses)
),
feed AS (
    SELECT response_id, fetched_at, row_no,
           try_strptime(e ->> 'block_time', '%Y-%m-%d %H:%M:%S.%g UTC') AS block_time,
           TRY_CAST(e ->> 'number_of_items' AS BIGINT) AS number_of_items,
           nullif(TRY_CAST(e ->> 'amount_original' AS DOUBLE), 'NaN') AS amount_original,
           nullif(TRY_CAST(e ->> 'amount_usd' AS DOUBLE), 'NaN') AS amount_usd,
           e ->> 'token_id' AS token_id,
           e ->> 'buyer' AS buyer,
           e ->> 'market' AS market,
           e ->> 'trade_category' AS trade_category,
           e ->> 'trade_type' AS trade_type,
           e ->> 'seller' AS seller,
           e ->> 'blockchain' AS blockchain,
           e ->> 'currency_symbol' AS currency_symbol,
           e ->> 'nft_contract_address' AS nft_contract_address,
           TRY_CAST(e ->> 'block_number' AS BIGINT) AS block_number,
           e ->> 'collection' AS collection
    FROM elements
),
checked AS (SELECT *, list_distinct([{_MISSING_FIELD_CASES}]) AS gaps FROM feed),
clean AS (SELECT response_id, fetched_at, row_no, {_FIELDS} FROM checked WHERE len(gaps) = 0)"""

SCAN_TRADE_RESPONSES = f"WITH {FEED_CTE} SELECT * FROM feed"
