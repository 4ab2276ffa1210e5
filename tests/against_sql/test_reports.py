"""Check the :mod:`spyhop.reports` queries against their reference SQL."""

import pytest

from spyhop.reports import (
    collections,
    collections_sql,
    evasion,
    evasion_sql,
    overlap,
    overlap_sql,
    owners,
    owners_sql,
    portfolios,
    portfolios_sql,
    prices,
    prices_sql,
    quality,
    quality_sql,
    upkeep,
    upkeep_sql,
    wallets,
    wallets_sql,
    wash,
    wash_sql,
    whales,
    whales_sql,
)
from tests.compare import assert_matches_sql

SQL = {
    collections.query_trending_collections: collections_sql.TRENDING_COLLECTIONS,
    collections.query_token_ownership_history: collections_sql.TOKEN_OWNERSHIP_HISTORY,
    evasion.query_rolling_wash_pairs: evasion_sql.ROLLING_WASH_PAIRS,
    evasion.query_round_trip_trades: evasion_sql.ROUND_TRIP_TRADES,
    evasion.query_cross_token_swaps: evasion_sql.CROSS_TOKEN_SWAPS,
    overlap.query_co_held_collections: overlap_sql.CO_HELD_COLLECTIONS,
    overlap.query_similar_portfolios: overlap_sql.SIMILAR_PORTFOLIOS,
    owners.query_owner_churn: owners_sql.OWNER_CHURN,
    owners.query_owners_against_trades: owners_sql.OWNERS_AGAINST_TRADES,
    portfolios.query_portfolio_values: portfolios_sql.PORTFOLIO_VALUES,
    portfolios.query_collections_held_by_side: portfolios_sql.COLLECTIONS_HELD_BY_SIDE,
    portfolios.query_holding_changes: portfolios_sql.HOLDING_CHANGES,
    prices.query_collection_daily_candles: prices_sql.COLLECTION_DAILY_CANDLES,
    prices.query_price_outliers: prices_sql.PRICE_OUTLIERS,
    prices.query_fill_missing_usd: prices_sql.FILL_MISSING_USD,
    prices.query_trades_against_floor: prices_sql.TRADES_AGAINST_FLOOR,
    quality.query_page_chain_audit: quality_sql.PAGE_CHAIN_AUDIT,
    quality.query_holding_field_drift: quality_sql.HOLDING_FIELD_DRIFT,
    quality.query_feed_field_gaps: quality_sql.FEED_FIELD_GAPS,
    quality.query_wallet_spelling_audit: quality_sql.WALLET_SPELLING_AUDIT,
    upkeep.query_repeated_response_bodies: upkeep_sql.REPEATED_RESPONSE_BODIES,
    upkeep.query_load_lateness: upkeep_sql.LOAD_LATENESS,
    upkeep.query_blacklist_review: upkeep_sql.BLACKLIST_REVIEW,
    wallets.query_wallet_profiles: wallets_sql.WALLET_PROFILES,
    wallets.query_wallet_cohort_retention: wallets_sql.WALLET_COHORT_RETENTION,
    wallets.query_blacklist_exposure: wallets_sql.BLACKLIST_EXPOSURE,
    wash.query_flag_wash_trades: wash_sql.FLAG_WASH_TRADES,
    wash.query_wash_pairs_by_range: wash_sql.WASH_PAIRS_BY_RANGE,
    wash.query_wash_volume_by_collection: wash_sql.WASH_VOLUME_BY_COLLECTION,
    wash.query_market_volume_rollup: wash_sql.MARKET_VOLUME_ROLLUP,
    wash.query_wash_threshold_sweep: wash_sql.WASH_THRESHOLD_SWEEP,
    wash.query_replayed_load_false_flags: wash_sql.REPLAYED_LOAD_FALSE_FLAGS,
    whales.query_wallet_daily_ranks: whales_sql.WALLET_DAILY_RANKS,
    whales.query_whales_point_in_time: whales_sql.WHALES_POINT_IN_TIME,
    whales.query_whale_streaks: whales_sql.WHALE_STREAKS,
    whales.query_whale_collection_flows: whales_sql.WHALE_COLLECTION_FLOWS,
    whales.query_collection_top_traders: whales_sql.COLLECTION_TOP_TRADERS,
    whales.query_rolling_week_whales: whales_sql.ROLLING_WEEK_WHALES,
    whales.query_daily_volume_concentration: whales_sql.DAILY_VOLUME_CONCENTRATION,
}

pytestmark = pytest.mark.parametrize("query", SQL)


def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), SQL[query], sample_dir)
