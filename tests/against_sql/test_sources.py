"""Check the :mod:`spyhop.sources` queries against their reference SQL."""

import pytest

from spyhop.sources import feed, feed_sql, inputs, inputs_sql, pages, pages_sql
from tests.compare import assert_matches_sql

SQL = {
    feed.query_scan_trade_responses: feed_sql.SCAN_TRADE_RESPONSES,
    inputs.query_scan_table: inputs_sql.SCAN_TABLE,
    pages.query_scan_holding_pages: pages_sql.SCAN_HOLDING_PAGES,
    pages.query_scan_owner_pages: pages_sql.SCAN_OWNER_PAGES,
    pages.query_trim_page_chain: pages_sql.TRIM_PAGE_CHAIN,
    pages.query_lookup_pages_by_key: pages_sql.LOOKUP_PAGES_BY_KEY,
}

pytestmark = pytest.mark.parametrize("query", SQL)


def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL[query], sample_dir)
