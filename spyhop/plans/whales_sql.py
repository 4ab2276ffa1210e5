"""DuckDB reference queries for testing :mod:`spyhop.plans.whales`."""

from spyhop.operators.whales_sql import (
    LISTINGS_CTE,
    IS_LATE_ARRIVAL,
    NOT_BLACKLISTED,
    WHALES_CTE,
    build_top_100_sql,
)

_ON_TIME_FILTER = f"{NOT_BLACKLISTED} AND NOT {IS_LATE_ARRIVAL}"

LATE_TRADE_RESTATEMENT = f"""
WITH {WHALES_CTE}, first_ranked AS ({build_top_100_sql(_ON_TIME_FILTER)})
SELECT day, address,
       CASE WHEN o.sold_rank IS NULL THEN 'entered' WHEN n.sold_rank IS NULL THEN 'left'
            ELSE 'moved' END AS change,
       o.sold_rank AS old_sold_rank, o.bought_rank AS old_bought_rank,
       n.sold_rank AS new_sold_rank, n.bought_rank AS new_bought_rank
FROM first_ranked o FULL JOIN whales n USING (day, address)
WHERE o.sold_rank IS DISTINCT FROM n.sold_rank OR o.bought_rank IS DISTINCT FROM n.bought_rank
"""

WHALE_FETCH_LIST = f"""
WITH {WHALES_CTE}, {LISTINGS_CTE}
SELECT run_ts, side, address, count(*) AS times_listed, min(rank) AS best_rank,
       (SELECT count(DISTINCT page_no) FROM holding_pages p
        WHERE p.owner_address = l.address AND p.run_ts::TIMESTAMP = l.run_ts) AS pages_landed
FROM listings l
GROUP BY run_ts, side, address
"""
