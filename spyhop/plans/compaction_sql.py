"""DuckDB reference query used to test :mod:`spyhop.plans.compaction`."""

COMPACTED_DAYS = """
SELECT block_time::DATE AS day, count(*) AS row_count, count(DISTINCT loaded_at) AS loads,
       max(loaded_at)::TIMESTAMP AS last_loaded_at,
       coalesce(sum(amount_usd::DECIMAL(28, 6)), 0)::DOUBLE AS volume_usd,
       loads AS files_before, ceil(row_count / 1000000)::BIGINT AS files_after
FROM trades GROUP BY day
"""
