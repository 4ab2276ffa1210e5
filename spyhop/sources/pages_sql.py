"""DuckDB reference queries for :mod:`spyhop.sources.pages`, used to verify results in tests."""

from spyhop.sources.pages import COLLECTION_FIELDS

_PAGES_CTE_TEMPLATE = """
{name}_landed AS (
    SELECT * REPLACE (run_ts::TIMESTAMP AS run_ts),
           CASE WHEN json_valid(body) THEN body END AS document,
           CASE WHEN json_type(document, '$.{array}') = 'ARRAY'
                THEN json_extract(document, '$.{array}[*]') END AS items,
           nullif(coalesce(document ->> 'pageKey', document ->> 'page_key'), '') AS next_page
    FROM {name}_pages
),
{name}_distinct AS (
    SELECT *, coalesce(
               next_page = lag(next_page) OVER (PARTITION BY {key}, run_ts ORDER BY page_no), false
           ) AS repeats,
           count(*) OVER (PARTITION BY {key}, run_ts) AS pages_landed
    FROM (SELECT DISTINCT * FROM {name}_landed)
),
{name}_live AS (
    SELECT * FROM {name}_distinct p
    WHERE NOT EXISTS (
        SELECT 1 FROM {name}_distinct q
        WHERE q.{key} = p.{key} AND q.run_ts = p.run_ts AND q.page_no < p.page_no
          AND (q.next_page IS NULL OR q.repeats)
    )
),
{name}_chains AS (
    SELECT {key}, run_ts, pages_landed, count(*) AS live_pages,
           coalesce(sum(len(items)), 0)::BIGINT AS elements,
           list(page_no::BIGINT ORDER BY page_no) <> range(count(*)) AS has_gap,
           last(CASE WHEN document IS NULL THEN 'broken' WHEN items IS NULL THEN 'no_array'
                     WHEN next_page IS NULL THEN 'complete' WHEN repeats THEN 'loop'
                     ELSE 'unfinished' END ORDER BY page_no) AS ending,
           NOT has_gap AND ending = 'complete' AND count(items) = count(*) AS complete
    FROM {name}_live
    GROUP BY {key}, run_ts, pages_landed
)"""

HOLDING_PAGES_CTE = _PAGES_CTE_TEMPLATE.format(
    name="holding", key="owner_address", array="collections"
)
OWNER_PAGES_CTE = _PAGES_CTE_TEMPLATE.format(
    name="owner", key="contract", array="owners"
)

_COLLECTION_COLUMNS = ", ".join(
    f"e ->> '{name}' AS \"{name}\"" for name in COLLECTION_FIELDS
)

SCAN_HOLDING_PAGES = f"""
WITH {HOLDING_PAGES_CTE}
SELECT owner_address, run_ts, page_no, {_COLLECTION_COLUMNS}
FROM (SELECT owner_address, run_ts, page_no, unnest(items) AS e FROM holding_landed)
"""

SCAN_OWNER_PAGES = f"""
WITH {OWNER_PAGES_CTE}
SELECT contract, run_ts, page_no, unnest(items) ->> '$' AS owner_address FROM owner_landed
"""

TRIM_PAGE_CHAIN = f"""
WITH {HOLDING_PAGES_CTE} SELECT owner_address, run_ts, page_no, body FROM holding_live
"""

LOOKUP_PAGES_BY_KEY = """
SELECT contract, run_ts::TIMESTAMP AS run_ts, page_no, body
FROM owner_pages JOIN tracked_contracts USING (contract)
"""
