"""DuckDB reference queries used to test :mod:`spyhop.reports.wallets`."""

from spyhop.operators.trades_sql import SALES_CTE
from spyhop.operators.whales_sql import NOT_BLACKLISTED

WALLET_PROFILES = f"""
WITH {SALES_CTE},
markets AS (
    SELECT address, first(market ORDER BY uses DESC, market) AS main_market
    FROM (SELECT address, market, count(*) AS uses FROM legs WHERE market IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT address, min(block_time) AS first_seen, max(block_time) AS last_seen,
       count(DISTINCT day) AS active_days,
       count(*) FILTER (side = 'buyer') AS buys, count(*) FILTER (side = 'seller') AS sells,
       coalesce(sum(amount_usd) FILTER (side = 'buyer'), 0) AS bought_usd,
       coalesce(sum(amount_usd) FILTER (side = 'seller'), 0) AS sold_usd,
       count(DISTINCT nft_contract_address) AS collections,
       count(DISTINCT counterparty) FILTER (counterparty <> address) AS partners,
       main_market, written_date AS listed_on
FROM legs LEFT JOIN markets USING (address) LEFT JOIN blacklist ON participant = address
GROUP BY ALL
"""

WALLET_COHORT_RETENTION = f"""
WITH {SALES_CTE},
activity AS (SELECT DISTINCT address, week FROM legs WHERE {NOT_BLACKLISTED}),
members AS (SELECT address, min(week) AS cohort_week FROM activity GROUP BY ALL),
chances AS (
    SELECT *, unnest(range(((SELECT max(week) FROM sales) - cohort_week) // 7 + 1))::INT
              AS weeks_since
    FROM members
)
SELECT cohort_week, weeks_since, count(*) AS cohort_wallets, count(a.week) AS active_wallets,
       count(a.week) / count(*) AS retention
FROM chances c
LEFT JOIN activity a ON a.address = c.address AND a.week = cohort_week + 7 * weeks_since
GROUP BY ALL
"""

BLACKLIST_EXPOSURE = f"""
WITH {SALES_CTE},
dealings AS (
    SELECT address, counterparty, count(*) AS trades, sum(usd) AS usd,
           counterparty IN (SELECT participant FROM blacklist) AS listed
    FROM legs WHERE buyer <> seller AND {NOT_BLACKLISTED} GROUP BY address, counterparty
)
SELECT address, count(*) FILTER (listed) AS listed_partners,
       (sum(trades) FILTER (listed))::BIGINT AS listed_trades,
       (sum(usd) FILTER (listed))::DOUBLE AS listed_usd, sum(usd)::DOUBLE AS total_usd,
       listed_usd / nullif(total_usd, 0) AS exposure,
       first(counterparty ORDER BY usd DESC, counterparty) FILTER (listed) AS main_partner
FROM dealings
GROUP BY address
HAVING bool_or(listed)
"""
