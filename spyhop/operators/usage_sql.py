"""DuckDB reference queries used to test :mod:`spyhop.operators.usage`."""

from spyhop.sources.feed_sql import RESPONSES_CTE

_CREDENTIAL_ORDER = "ORDER BY owner DESC NULLS FIRST, address"

RUNNING_USAGE_CTE = """
metered AS (
    SELECT *, (usage + sum(charge) OVER (
               PARTITION BY address ORDER BY fetched_at, response_id
           ))::BIGINT AS after_usage,
           after_usage - charge AS before_usage
    FROM responses LEFT JOIN usage_ledger USING (address)
)"""

RESPONSE_COST = f"WITH {RESPONSES_CTE} SELECT * EXCLUDE (document) FROM responses"

METER_USAGE = (
    f"SELECT address, sum(charge)::BIGINT AS charge FROM ({RESPONSE_COST}) GROUP BY ALL"
)

FILTER_QUOTA_HEADROOM = "SELECT * FROM usage_ledger WHERE 2500 - usage >= 500"

FIRST_ELIGIBLE_CREDENTIALS = f"""
SELECT *, (row_number() OVER ({_CREDENTIAL_ORDER}))::INT AS pick_order
FROM ({FILTER_QUOTA_HEADROOM})
QUALIFY pick_order <= 3
"""

USAGE_LEDGER = f"""
WITH charged AS (
    SELECT address, owner, coalesce(m.charge, 0) AS charge,
           l.usage + coalesce(m.charge, 0) AS usage
    FROM usage_ledger l LEFT JOIN ({METER_USAGE}) m USING (address)
),
judged AS (SELECT *, coalesce(usage <= 2000, false) AS has_quota FROM charged),
numbered AS (SELECT *, row_number() OVER (PARTITION BY has_quota {_CREDENTIAL_ORDER}) AS nth FROM judged)
SELECT * EXCLUDE (nth), CASE WHEN has_quota AND nth <= 3 THEN nth::INT END AS pick_order
FROM numbered
"""
