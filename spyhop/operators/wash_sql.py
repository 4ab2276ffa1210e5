"""DuckDB reference queries used to test :mod:`spyhop.operators.wash`."""

from spyhop.operators.trades_sql import SALES_CTE

PAIRS_CTE = """
bounded AS (
    SELECT *, month AS start_date, last_day(month) AS end_date
    FROM sales WHERE month IN (SELECT day FROM sales)
),
pair_counts AS (
    SELECT start_date, end_date, nft_contract_address, token_id, participant1, participant2,
           count(*) AS trade_count
    FROM bounded GROUP BY ALL
),
pairs AS (SELECT * FROM pair_counts WHERE trade_count >= 2),
members AS (SELECT start_date, unnest([participant1, participant2]) AS participant FROM pairs),
flagged AS (
    SELECT participant, min(start_date) AS written_date
    FROM members WHERE participant IS NOT NULL GROUP BY ALL
),
extended AS (
    SELECT * FROM blacklist
    UNION ALL
    SELECT * FROM flagged ANTI JOIN blacklist USING (participant)
)"""

WASH_GROUPS_CTE = f"""{SALES_CTE},
marked AS (
    SELECT *, CASE WHEN identified THEN count(*) OVER (
               PARTITION BY identified, month, nft_contract_address, token_id,
                            participant1, participant2
           ) END AS pair_trades,
           coalesce(pair_trades >= 2, false) AS is_wash
    FROM sales
),
wash_groups AS (
    SELECT month, nft_contract_address, token_id, participant1, participant2,
           count(*) AS trade_count, coalesce(sum(amount_usd), 0) AS volume_usd,
           list(block_time ORDER BY block_time) AS times
    FROM marked WHERE is_wash GROUP BY ALL
),
wash_members AS (
    SELECT *, unnest(list_distinct([participant1, participant2])) AS address FROM wash_groups
)"""

DISTINCT_SALES_CTE = f"""{SALES_CTE},
distinct_sales AS (
    SELECT nft_contract_address, token_id, seller, buyer, block_time, max(amount_usd) AS price
    FROM sales WHERE identified GROUP BY ALL
)"""

_WASH_MART_CTES = f"WITH {SALES_CTE}, {PAIRS_CTE}"

MONTH_BOUNDS = f"""
WITH {SALES_CTE} SELECT DISTINCT month AS start_date, last_day(month) AS end_date FROM sales
"""

MONTH_ANCHOR = f"{_WASH_MART_CTES} SELECT DISTINCT start_date, end_date FROM bounded"

JOIN_MONTH_RANGE = f"""
{_WASH_MART_CTES}
SELECT * EXCLUDE (day, month, week, usd, participant1, participant2, identified) FROM bounded
"""

CANONICAL_PAIR = (
    f"WITH {SALES_CTE} SELECT buyer, seller, participant1, participant2 FROM sales"
)

COUNT_PAIR_TRADES = f"{_WASH_MART_CTES} SELECT * FROM pair_counts"

FILTER_REPEAT_PAIRS = f"{_WASH_MART_CTES} SELECT * FROM pairs"

FILTER_PAIR_MONTH = f"{_WASH_MART_CTES} SELECT * FROM pairs WHERE start_date = (SELECT max(month) FROM sales)"

EXPLODE_PARTICIPANTS = f"{_WASH_MART_CTES} SELECT * FROM members"

FIRST_FLAGGED_DATE = f"{_WASH_MART_CTES} SELECT * FROM flagged"
