"""DuckDB reference queries for :mod:`spyhop.sources.inputs`, used to verify results in tests.

All ``_sql`` modules expect the input tables as views and a session time zone of UTC. Names ending
in ``_CTE`` are common table expressions reused by other queries.
"""

STORED_TRADES_CTE = """
stored AS (
    SELECT * REPLACE (block_time::TIMESTAMP AS block_time, loaded_at::TIMESTAMP AS loaded_at)
    FROM trades
)"""

SCAN_TABLE = f"WITH {STORED_TRADES_CTE} SELECT * FROM stored"
