"""DuckDB reference queries for testing :mod:`spyhop.reports.portfolios`."""

from spyhop.operators.holdings_sql import HISTORY_CTE

_POSITIONS_CTE = f"""
WITH {HISTORY_CTE},
positions AS (
    SELECT day, owner_address, contract_address, max(total_balance) AS balance,
           max(floor_price) AS floor_usd, coalesce(bool_or(is_spam), false) AS spam
    FROM held GROUP BY ALL
)"""

PORTFOLIO_VALUES = f"""
{_POSITIONS_CTE}
SELECT day, owner_address, count(*) AS positions, count(*) FILTER (spam) AS spam_positions,
       count(worth) AS priced_positions, coalesce(sum(worth), 0) AS value_usd,
       max(worth) / sum(worth) AS top_share
FROM (
    SELECT *, CASE WHEN NOT spam AND balance > 0 AND floor_usd > 0 THEN balance * floor_usd END
              AS worth
    FROM positions
)
GROUP BY ALL
"""

COLLECTIONS_HELD_BY_SIDE = f"""
WITH {HISTORY_CTE},
counts AS (
    SELECT day, contract_address,
           count(DISTINCT owner_address) FILTER (side = 'seller') AS seller_holders,
           count(DISTINCT owner_address) FILTER (side = 'buyer') AS buyer_holders,
           count(DISTINCT owner_address) AS holders
    FROM held WHERE is_spam IS NOT true
    GROUP BY GROUPING SETS ((day, contract_address), (day))
)
SELECT c.*, c.seller_holders / nullif(d.seller_holders, 0) AS seller_share,
       c.buyer_holders / nullif(d.buyer_holders, 0) AS buyer_share,
       row_number() OVER (PARTITION BY c.day ORDER BY c.holders DESC, c.contract_address) AS place
FROM counts c JOIN counts d ON d.day = c.day AND d.contract_address IS NULL
WHERE c.contract_address IS NOT NULL
"""

HOLDING_CHANGES = f"""
{_POSITIONS_CTE},
steps AS (
    SELECT *, lag(day) OVER (PARTITION BY owner_address ORDER BY day) AS previous_day
    FROM (SELECT DISTINCT owner_address, day FROM positions)
    QUALIFY previous_day IS NOT NULL
),
earlier AS (
    SELECT s.*, contract_address, balance AS old_balance, true AS was_held
    FROM steps s JOIN positions p ON p.owner_address = s.owner_address AND p.day = s.previous_day
),
later AS (
    SELECT s.*, contract_address, balance AS new_balance, true AS is_held
    FROM steps s JOIN positions p ON p.owner_address = s.owner_address AND p.day = s.day
)
SELECT owner_address, day, contract_address, previous_day,
       CASE WHEN was_held IS NULL THEN 'opened' WHEN is_held IS NULL THEN 'closed'
            WHEN new_balance > old_balance THEN 'increased'
            WHEN new_balance < old_balance THEN 'decreased' END AS change,
       old_balance, new_balance
FROM earlier FULL JOIN later USING (owner_address, day, previous_day, contract_address)
WHERE change IS NOT NULL
"""
