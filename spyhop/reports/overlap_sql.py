"""Brute-force DuckDB reference queries for testing :mod:`spyhop.reports.overlap`."""

from spyhop.operators.holdings_sql import HISTORY_CTE

CO_HELD_COLLECTIONS = f"""
WITH {HISTORY_CTE},
holdings AS (
    SELECT *, count(*) OVER (PARTITION BY contract_address) AS holders
    FROM (SELECT DISTINCT owner_address, contract_address FROM held WHERE is_spam IS NOT true)
)
SELECT a.contract_address AS contract_a, b.contract_address AS contract_b,
       count(*) AS both_holders, a.holders AS holders_a, b.holders AS holders_b,
       count(*) * (SELECT count(DISTINCT owner_address) FROM holdings) / (a.holders * b.holders)
           AS lift,
       count(*) / (a.holders + b.holders - count(*)) AS jaccard
FROM holdings a
JOIN holdings b ON a.owner_address = b.owner_address AND a.contract_address < b.contract_address
GROUP BY a.contract_address, b.contract_address, a.holders, b.holders
HAVING count(*) >= 3
"""

SIMILAR_PORTFOLIOS = f"""
WITH {HISTORY_CTE},
holdings AS (
    SELECT *, count(*) OVER (PARTITION BY owner_address) AS size
    FROM (SELECT DISTINCT owner_address, contract_address FROM held)
    QUALIFY size >= 5
)
SELECT a.owner_address AS wallet_a, b.owner_address AS wallet_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM holdings a
JOIN holdings b ON a.contract_address = b.contract_address AND a.owner_address < b.owner_address
GROUP BY a.owner_address, b.owner_address, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
"""
