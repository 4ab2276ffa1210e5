"""Check the :mod:`spyhop.operators` queries against their reference SQL."""

import pytest

from spyhop.operators import (
    holdings,
    holdings_sql,
    trades,
    trades_sql,
    wash,
    wash_sql,
    whales,
    whales_sql,
)
from tests.compare import assert_matches_sql

SQL = {
    holdings.query_rename_holding_columns: holdings_sql.RENAME_HOLDING_COLUMNS,
    holdings.query_drop_optional_column: holdings_sql.DROP_OPTIONAL_COLUMN,
    holdings.query_coerce_numeric: holdings_sql.COERCE_NUMERIC,
    holdings.query_stamp_previous_day: holdings_sql.STAMP_PREVIOUS_DAY,
    holdings.query_stamp_utc_iso: holdings_sql.STAMP_UTC_ISO,
    holdings.query_union_batches: holdings_sql.UNION_BATCHES,
    trades.query_drop_incomplete_rows: trades_sql.DROP_INCOMPLETE_ROWS,
    trades.query_select_trade_columns: trades_sql.SELECT_TRADE_COLUMNS,
    trades.query_audit_row_counts: trades_sql.AUDIT_ROW_COUNTS,
    trades.query_sort_trades_by_time: trades_sql.SORT_TRADES_BY_TIME,
    trades.query_filter_trade_day: trades_sql.FILTER_TRADE_DAY,
    trades.query_run_periods: trades_sql.RUN_PERIODS,
    wash.query_month_bounds: wash_sql.MONTH_BOUNDS,
    wash.query_month_anchor: wash_sql.MONTH_ANCHOR,
    wash.query_join_month_range: wash_sql.JOIN_MONTH_RANGE,
    wash.query_canonical_pair: wash_sql.CANONICAL_PAIR,
    wash.query_count_pair_trades: wash_sql.COUNT_PAIR_TRADES,
    wash.query_filter_repeat_pairs: wash_sql.FILTER_REPEAT_PAIRS,
    wash.query_filter_pair_month: wash_sql.FILTER_PAIR_MONTH,
    wash.query_explode_participants: wash_sql.EXPLODE_PARTICIPANTS,
    wash.query_first_flagged_date: wash_sql.FIRST_FLAGGED_DATE,
    whales.query_sum_bought: whales_sql.SUM_BOUGHT,
    whales.query_sum_sold: whales_sql.SUM_SOLD,
    whales.query_join_buy_sell_totals: whales_sql.JOIN_BUY_SELL_TOTALS,
    whales.query_coalesce_totals: whales_sql.COALESCE_TOTALS,
    whales.query_exclude_blacklisted: whales_sql.EXCLUDE_BLACKLISTED,
    whales.query_rank_wallets: whales_sql.RANK_WALLETS,
    whales.query_top_k_either_rank: whales_sql.DAILY_WHALES,
    whales.query_sort_whales_by_date: whales_sql.DAILY_WHALES,
    whales.query_top_sellers: whales_sql.TOP_SELLERS,
    whales.query_top_buyers: whales_sql.TOP_BUYERS,
}

pytestmark = pytest.mark.parametrize("query", SQL)


def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL[query], sample_dir)
