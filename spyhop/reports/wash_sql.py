"""DuckDB reference queries used to test :mod:`spyhop.reports.wash`."""

from spyhop.operators.trades_sql import SALES_CTE, TRADE_COLUMNS
from spyhop.operators.wash_sql import WASH_GROUPS_CTE
from spyhop.operators.whales_sql import NOT_BLACKLISTED

FLAG_WASH_TRADES = f"""
WITH {WASH_GROUPS_CTE}
SELECT block_time, nft_contract_address, token_id, buyer, seller, amount_usd, pair_trades, is_wash,
       coalesce(buyer IN (SELECT participant FROM blacklist), false) AS buyer_listed,
       coalesce(seller IN (SELECT participant FROM blacklist), false) AS seller_listed
FROM marked
"""

WASH_PAIRS_BY_RANGE = f"""
WITH {SALES_CTE}
SELECT range_id, start_date, end_date, nft_contract_address, token_id, participant1, participant2,
       count(*) AS trade_count
FROM date_ranges JOIN sales ON day BETWEEN start_date AND end_date
GROUP BY ALL
HAVING count(*) >= 2
"""

WASH_VOLUME_BY_COLLECTION = f"""
WITH {WASH_GROUPS_CTE},
volumes AS (
    SELECT month, nft_contract_address, count(*) AS trade_count,
           count(*) FILTER (is_wash) AS wash_trades,
           sum(usd) AS volume, sum(if(is_wash, usd, 0)) AS wash
    FROM marked WHERE nft_contract_address IS NOT NULL GROUP BY ALL
)
SELECT month, nft_contract_address, trade_count, wash_trades,
       volume::DOUBLE AS volume_usd, wash::DOUBLE AS wash_usd,
       wash / nullif(volume, 0) AS wash_share,
       (SELECT count(DISTINCT address) FROM wash_members m
        WHERE m.month = v.month AND m.nft_contract_address = v.nft_contract_address)
           AS wash_wallets,
       row_number() OVER (
           PARTITION BY month ORDER BY volume DESC, nft_contract_address
       ) AS raw_rank,
       row_number() OVER (
           PARTITION BY month ORDER BY volume - wash DESC, nft_contract_address
       ) AS clean_rank
FROM volumes v
"""

MARKET_VOLUME_ROLLUP = f"""
WITH {WASH_GROUPS_CTE}
SELECT CASE grouping(month, blockchain, market)
           WHEN 0 THEN 'market' WHEN 1 THEN 'blockchain' WHEN 3 THEN 'month' ELSE 'all'
       END AS level,
       month, blockchain, market, count(*) AS trade_count,
       coalesce(sum(amount_usd), 0) AS volume_usd,
       coalesce(sum(amount_usd) FILTER (is_wash), 0) AS wash_usd,
       count(DISTINCT buyer) AS buyers
FROM marked
GROUP BY ROLLUP (month, blockchain, market)
HAVING count(*) > 0
"""

WASH_THRESHOLD_SWEEP = f"""
WITH {WASH_GROUPS_CTE}
SELECT n::INT AS min_trades, count(g.trade_count) AS wash_groups,
       coalesce(sum(g.trade_count), 0)::BIGINT AS trade_count,
       coalesce(sum(g.volume_usd), 0) AS volume_usd,
       (SELECT count(DISTINCT address) FROM wash_members m WHERE m.trade_count >= n) AS wallets,
       (SELECT count(DISTINCT address) FROM wash_members m
        WHERE m.trade_count >= n AND {NOT_BLACKLISTED}) AS new_wallets
FROM range(2, 11) thresholds(n) LEFT JOIN wash_groups g ON g.trade_count >= n
GROUP BY n
"""

REPLAYED_LOAD_FALSE_FLAGS = f"""
WITH {WASH_GROUPS_CTE},
judged AS (
    SELECT *, loaded_at > min(loaded_at) OVER (PARTITION BY {TRADE_COLUMNS}) AS replay
    FROM marked WHERE is_wash
),
verdicts AS (
    SELECT participant1, participant2, count(*) FILTER (replay) AS replays,
           count(*) FILTER (NOT replay) < 2 AS is_false
    FROM judged GROUP BY month, nft_contract_address, token_id, participant1, participant2
)
SELECT address, count(*) FILTER (is_false) AS false_groups,
       count(*) FILTER (NOT is_false) AS true_groups,
       (sum(replays) FILTER (is_false))::BIGINT AS replayed_rows, bool_and(is_false) AS cleared
FROM (SELECT *, unnest(list_distinct([participant1, participant2])) AS address FROM verdicts)
GROUP BY address
HAVING bool_or(is_false)
"""
