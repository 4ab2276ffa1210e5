"""DuckDB reference queries used to test :mod:`spyhop.reports.whales`."""

from spyhop.operators.trades_sql import SALES_CTE
from spyhop.operators.whales_sql import (
    NOT_BLACKLISTED,
    WHALES_CTE,
    build_ranking_sql,
    build_top_100_sql,
)

WALLET_DAILY_RANKS = f"""
WITH {SALES_CTE}
SELECT *, false AS listed FROM ({build_ranking_sql()})
UNION ALL BY NAME
SELECT * EXCLUDE (sold_rank, bought_rank), true AS listed FROM ({build_ranking_sql(f"NOT {NOT_BLACKLISTED}")})
"""

_NOT_YET_BLACKLISTED = (
    "address NOT IN (SELECT participant FROM blacklist WHERE written_date <= day)"
)

WHALES_POINT_IN_TIME = f"""
WITH {SALES_CTE}
SELECT w.*, written_date AS listed_later
FROM ({build_top_100_sql(_NOT_YET_BLACKLISTED)}) w LEFT JOIN blacklist ON participant = address
"""

WHALE_STREAKS = f"""
WITH {WHALES_CTE},
first_days AS (
    SELECT address, day AS first_day FROM whales w
    WHERE NOT EXISTS (SELECT 1 FROM whales v WHERE v.address = w.address AND v.day = w.day - 1)
),
streaks AS (
    SELECT w.address, first_day, max(day) AS last_day, count(*) AS days,
           min(least(sold_rank, bought_rank)) AS best_rank
    FROM whales w ASOF JOIN first_days f ON w.address = f.address AND w.day >= f.first_day
    GROUP BY ALL
)
SELECT *, first_day - lag(last_day) OVER (PARTITION BY address ORDER BY first_day) - 1 AS days_away
FROM streaks
"""

WHALE_COLLECTION_FLOWS = f"""
WITH {WHALES_CTE},
flows AS (
    SELECT t.day, nft_contract_address,
           count(DISTINCT b.address) AS whale_buyers, count(DISTINCT s.address) AS whale_sellers,
           sum(if(b.address IS NULL, 0, usd)) AS bought, sum(if(s.address IS NULL, 0, usd)) AS sold,
           sum(usd)::DOUBLE AS volume_usd
    FROM sales t
    LEFT JOIN whales b ON b.day = t.day AND b.address = t.buyer
    LEFT JOIN whales s ON s.day = t.day AND s.address = t.seller
    WHERE nft_contract_address IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (bought, sold), bought::DOUBLE AS bought_usd, sold::DOUBLE AS sold_usd,
       (bought - sold)::DOUBLE AS net_usd
FROM flows
WHERE whale_buyers + whale_sellers > 0
"""

COLLECTION_TOP_TRADERS = f"""
WITH {SALES_CTE},
volumes AS (SELECT month, nft_contract_address, sum(usd) AS volume FROM sales GROUP BY ALL),
traders AS (
    SELECT month, nft_contract_address, side, address, count(*) AS trade_count, sum(usd) AS amount
    FROM legs WHERE {NOT_BLACKLISTED} GROUP BY ALL
)
SELECT month, nft_contract_address, side,
       (row_number() OVER (
           PARTITION BY month, nft_contract_address, side ORDER BY amount DESC, address
       ))::INT AS place,
       address, trade_count, amount::DOUBLE AS total_usd, amount / nullif(volume, 0) AS volume_share
FROM traders JOIN volumes USING (month, nft_contract_address)
QUALIFY place <= 10
"""

ROLLING_WEEK_WHALES = f"""
WITH {SALES_CTE},
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM sales
),
totals AS (
    SELECT c.day, address, sum(if(side = 'buyer', usd, 0)) AS bought,
           sum(if(side = 'seller', usd, 0)) AS sold, count(DISTINCT l.day) AS active_days
    FROM calendar c JOIN legs l ON l.day BETWEEN c.day - 6 AND c.day
    WHERE {NOT_BLACKLISTED}
    GROUP BY ALL
)
SELECT day, address, bought::DOUBLE AS bought_usd, sold::DOUBLE AS sold_usd, active_days,
       row_number() OVER (PARTITION BY day ORDER BY bought DESC, address) AS bought_rank,
       row_number() OVER (PARTITION BY day ORDER BY sold DESC, address) AS sold_rank
FROM totals
QUALIFY least(bought_rank, sold_rank) <= 100
"""

DAILY_VOLUME_CONCENTRATION = f"""
WITH {SALES_CTE},
totals AS (SELECT day, side, address, sum(usd) AS usd FROM legs WHERE {NOT_BLACKLISTED} GROUP BY ALL),
differences AS (
    SELECT day, side, sum(abs(a.usd - b.usd)) AS difference
    FROM totals a JOIN totals b USING (day, side) GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER w AS nth, sum(usd) OVER w AS so_far,
           sum(usd) OVER (PARTITION BY day, side) AS volume
    FROM totals WINDOW w AS (PARTITION BY day, side ORDER BY usd DESC, address)
)
SELECT day, side, count(*) AS wallets, volume::DOUBLE AS volume_usd,
       sum(usd) FILTER (nth <= 100) / nullif(volume, 0) AS top100_share,
       min(nth) FILTER (volume > 0 AND so_far >= volume - so_far) AS half_wallets,
       difference / nullif(volume, 0) / (2 * count(*)) AS gini
FROM ranked JOIN differences USING (day, side)
GROUP BY day, side, volume, difference
"""
