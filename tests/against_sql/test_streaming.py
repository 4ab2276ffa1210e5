"""Check the :mod:`spyhop.streaming` queries against their reference SQL."""

import pytest

from spyhop.streaming import (
    alerts,
    alerts_sql,
    feed,
    feed_sql,
    market,
    market_sql,
    pages,
    pages_sql,
)
from tests.compare import assert_matches_sql

SQL = {
    alerts.query_stream_wash_alerts: alerts_sql.STREAM_WASH_ALERTS,
    alerts.query_stream_blacklisted_trades: alerts_sql.STREAM_BLACKLISTED_TRADES,
    alerts.query_stream_buying_sweeps: alerts_sql.STREAM_BUYING_SWEEPS,
    feed.query_stream_ingest_trades: feed_sql.STREAM_INGEST_TRADES,
    feed.query_stream_usage_meter: feed_sql.STREAM_USAGE_METER,
    market.query_stream_daily_whales: market_sql.STREAM_DAILY_WHALES,
    market.query_stream_market_windows: market_sql.STREAM_MARKET_WINDOWS,
    market.query_stream_token_owners: market_sql.STREAM_TOKEN_OWNERS,
    pages.query_stream_page_chains: pages_sql.STREAM_PAGE_CHAINS,
}

pytestmark = pytest.mark.parametrize("query", SQL)


def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL[query], sample_dir)
