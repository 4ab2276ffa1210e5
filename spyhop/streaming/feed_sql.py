"""DuckDB reference queries for testing the output tables of :mod:`spyhop.streaming.feed`."""

from spyhop.operators.trades_sql import TRADE_COLUMNS
from spyhop.operators.usage_sql import RUNNING_USAGE_CTE
from spyhop.sources.feed_sql import FEED_CTE, RESPONSES_CTE

STREAM_INGEST_TRADES = (
    f"WITH {FEED_CTE} SELECT response_id, row_no, {TRADE_COLUMNS} FROM clean"
)

STREAM_USAGE_METER = f"""
WITH {RESPONSES_CTE}, {RUNNING_USAGE_CTE}
SELECT address, count(*) AS responses, count(*) FILTER (status IS DISTINCT FROM 200) AS refused,
       sum(charge)::BIGINT AS charge, (any_value(usage) + sum(charge))::BIGINT AS usage,
       min(fetched_at) FILTER (before_usage <= 2000 AND after_usage > 2000) AS exhausted_at
FROM metered SEMI JOIN usage_ledger USING (address)
GROUP BY address
"""
