"""DuckDB reference queries used to test :mod:`spyhop.reports.upkeep`."""

from spyhop.operators.trades_sql import SALES_CTE
from spyhop.operators.wash_sql import WASH_GROUPS_CTE
from spyhop.operators.whales_sql import IS_LATE_ARRIVAL
from spyhop.sources.feed_sql import FEED_CTE

REPEATED_RESPONSE_BODIES = f"""
WITH {FEED_CTE},
loads AS (
    SELECT *,
           row_number() OVER (PARTITION BY document ORDER BY fetched_at, response_id) > 1 AS again
    FROM responses JOIN (SELECT response_id, count(*) AS kept FROM clean GROUP BY ALL)
    USING (response_id)
)
SELECT min(fetched_at) AS fetched_at, min(response_id) FILTER (NOT again) AS response_id,
       count(*) FILTER (again) AS repeats, (sum(kept) FILTER (again))::BIGINT AS repeated_trades,
       (sum(charge) FILTER (again))::BIGINT AS wasted_credits
FROM loads
GROUP BY document
HAVING bool_or(again)
"""

LOAD_LATENESS = f"""
WITH {SALES_CTE}
SELECT month, market, count(*) AS trade_count, count(*) FILTER (late) AS late_trades,
       coalesce(sum(amount_usd) FILTER (late), 0) AS late_usd,
       late_usd / nullif(sum(amount_usd), 0) AS late_usd_share,
       max(loaded_at::DATE - day)::INT AS most_days_to_load
FROM (SELECT *, {IS_LATE_ARRIVAL} AS late FROM sales)
GROUP BY month, market
"""

BLACKLIST_REVIEW = f"""
WITH {WASH_GROUPS_CTE},
entries AS (
    SELECT participant AS address, written_date,
           (SELECT max(block_time) FROM legs l WHERE l.address = participant) AS last_trade,
           (SELECT coalesce(sum(trade_count), 0)::BIGINT FROM wash_members m
            WHERE m.address = participant) AS wash_trades,
           (SELECT max(month) FROM wash_members m WHERE m.address = participant) AS last_flagged
    FROM blacklist
)
SELECT *, CASE WHEN last_flagged > written_date THEN 'continuing'
               WHEN wash_trades > 0 THEN 'stopped'
               WHEN last_trade IS NOT NULL THEN 'never_flagged'
               ELSE 'never_traded' END AS finding
FROM entries
"""
