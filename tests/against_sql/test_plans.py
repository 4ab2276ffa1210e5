"""Check the :mod:`spyhop.plans` queries against their reference SQL."""

import pytest

from spyhop.operators.usage_sql import USAGE_LEDGER
from spyhop.operators.whales_sql import DAILY_WHALES
from spyhop.plans import (
    compaction,
    compaction_sql,
    ingest,
    ingest_sql,
    metadata,
    metadata_sql,
    refresh,
    refresh_sql,
    usage,
    usage_sql,
    wash,
    wash_sql,
    whales,
    whales_sql,
    writes,
    writes_sql,
)
from tests.compare import assert_matches_sql

SQL = {
    compaction.query_compact_trade_warehouse: compaction_sql.COMPACTED_DAYS,
    ingest.query_ingest_trades: ingest_sql.INGEST_TRADES,
    ingest.query_backfill_trade_warehouse: ingest_sql.BACKFILL_TRADE_WAREHOUSE,
    ingest.query_append_new_trades: ingest_sql.APPEND_NEW_TRADES,
    metadata.query_collection_metadata_history: metadata_sql.COLLECTION_METADATA_HISTORY,
    refresh.query_refresh_all_marts: refresh_sql.REFRESH_ALL_MARTS,
    refresh.query_honest_whales: refresh_sql.HONEST_WHALES,
    usage.query_update_usage_ledger: USAGE_LEDGER,
    usage.query_ingest_run_report: usage_sql.INGEST_RUN_REPORT,
    wash.query_wash_trade_pairs: wash_sql.WASH_TRADE_PAIRS,
    wash.query_update_blacklist: wash_sql.UPDATE_BLACKLIST,
    whales.query_daily_whales: DAILY_WHALES,
    whales.query_late_trade_restatement: whales_sql.LATE_TRADE_RESTATEMENT,
    whales.query_whale_fetch_list: whales_sql.WHALE_FETCH_LIST,
    writes.query_append_table: writes_sql.APPEND_TABLE,
    writes.query_append_json_columns: writes_sql.APPEND_JSON_COLUMNS,
    writes.query_append_nonempty: DAILY_WHALES,
    writes.query_insert_if_absent: wash_sql.UPDATE_BLACKLIST,
    writes.query_update_by_key: writes_sql.UPDATE_BY_KEY,
}

pytestmark = pytest.mark.parametrize("query", SQL)


def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL[query], sample_dir)
