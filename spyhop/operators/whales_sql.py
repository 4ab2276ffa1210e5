"""DuckDB reference queries used to test :mod:`spyhop.operators.whales`."""

from spyhop.operators.trades_sql import SALES_CTE

NOT_BLACKLISTED = "address NOT IN (SELECT participant FROM blacklist)"
IS_LATE_ARRIVAL = "loaded_at > day + INTERVAL '25 hours 45 minutes'"


def build_ranking_sql(condition: str = NOT_BLACKLISTED) -> str:
    """Build a query for daily totals and ranks over the ``legs`` rows matching ``condition``."""
    return f"""
    SELECT day, address, bought::DOUBLE AS total_bought_amount, sold::DOUBLE AS total_sold_amount,
           row_number() OVER (PARTITION BY day ORDER BY sold DESC, address) AS sold_rank,
           row_number() OVER (PARTITION BY day ORDER BY bought DESC, address) AS bought_rank
    FROM (
        SELECT day, address, sum(if(side = 'buyer', usd, 0)) AS bought,
               sum(if(side = 'seller', usd, 0)) AS sold
        FROM legs WHERE {condition} GROUP BY ALL
    )"""


def build_top_100_sql(condition: str = NOT_BLACKLISTED) -> str:
    """Build the :func:`build_ranking_sql` query, filtered to the top 100 wallets on either side."""
    return f"SELECT * FROM ({build_ranking_sql(condition)}) WHERE least(sold_rank, bought_rank) <= 100"


MART_COLUMNS = "day::TIMESTAMP AS date, * EXCLUDE (day)"

WHALES_CTE = f"{SALES_CTE}, whales AS ({build_top_100_sql()})"

LISTINGS_CTE = """
listings AS (
    SELECT run_ts, side, address, rank
    FROM (SELECT DISTINCT run_ts::TIMESTAMP AS run_ts FROM holding_pages)
    JOIN (
        SELECT day, address, unnest(['seller', 'buyer']) AS side,
               unnest([sold_rank, bought_rank]) AS rank
        FROM whales
    ) ON day >= run_ts::DATE - 1
    WHERE rank <= 100
)"""

_SIDE_TOTALS_CTES = f"""
WITH {SALES_CTE},
bought AS (
    SELECT day::TIMESTAMP AS date, buyer AS address,
           sum(amount_usd::DECIMAL(28, 6))::DOUBLE AS total_bought_amount
    FROM sales GROUP BY ALL
),
sold AS (
    SELECT day::TIMESTAMP AS date, seller AS address,
           sum(amount_usd::DECIMAL(28, 6))::DOUBLE AS total_sold_amount
    FROM sales GROUP BY ALL
)"""

SUM_BOUGHT = f"{_SIDE_TOTALS_CTES} SELECT * FROM bought"

SUM_SOLD = f"{_SIDE_TOTALS_CTES} SELECT * FROM sold"

JOIN_BUY_SELL_TOTALS = (
    f"{_SIDE_TOTALS_CTES} SELECT * FROM bought FULL JOIN sold USING (date, address)"
)

COALESCE_TOTALS = f"""
SELECT date, address, coalesce(total_bought_amount, 0) AS total_bought_amount,
       coalesce(total_sold_amount, 0) AS total_sold_amount
FROM ({JOIN_BUY_SELL_TOTALS})
"""

RANK_WALLETS = f"WITH {SALES_CTE} SELECT {MART_COLUMNS} FROM ({build_ranking_sql()})"

EXCLUDE_BLACKLISTED = f"SELECT * EXCLUDE (sold_rank, bought_rank) FROM ({RANK_WALLETS})"

DAILY_WHALES = (
    f"WITH {WHALES_CTE} SELECT {MART_COLUMNS} FROM whales ORDER BY date, address"
)

TOP_SELLERS = f"""
WITH {WHALES_CTE}, {LISTINGS_CTE} SELECT run_ts, address FROM listings WHERE side = 'seller'
"""

TOP_BUYERS = f"""
WITH {WHALES_CTE}, {LISTINGS_CTE} SELECT run_ts, address FROM listings WHERE side = 'buyer'
"""
