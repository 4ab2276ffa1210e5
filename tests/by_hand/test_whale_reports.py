"""Tests for wallet rankings, covering ties, zero totals and the top-100 cutoff."""

from datetime import date

from spyhop.operators.whales import query_top_buyers
from spyhop.plans.whales import query_whale_fetch_list
from spyhop.reports import wallets, whales
from tests.builders import collection, holding_page, listed, trade

DAY = "2024-03-31"
# 101 tied buyers, so the address tie-breaker excludes the last one from the top 100.
TIED_BUYER_TRADES = [trade(DAY, None, f"w{i:03}", 1) for i in range(101)]
PAGES = [
    holding_page(wallet, 0, [collection()])
    for wallet in ("w000", "w099", "w099", "w100")
]


def test_daily_ranks_skip_blacklisted_wallets_and_break_ties_by_address(check):
    trades = [
        trade(DAY, "x", "b", 0.1),
        trade(DAY, "x", "b", 0.2),
        trade(DAY, "a", "a", 0.3),
    ]
    expected = [
        ("03-31", "a", 0.3, 0.3, False, 1, 1),
        ("03-31", "b", 0.3, 0.0, False, 2, 2),
        ("03-31", "x", 0.0, 0.3, True, None, None),
    ]
    check(
        whales.query_wallet_daily_ranks, expected, trades=trades, blacklist=listed("x")
    )


def test_blacklist_entry_takes_effect_on_listing_date(check):
    trades = [trade("2024-01-31", "a", "b"), trade("2024-02-01", "a", "b")]
    expected = [
        ("01-31", "a", 0.0, 10.0, 1, 2, "02-01"),
        ("01-31", "b", 10.0, 0.0, 2, 1, None),
        ("02-01", "b", 10.0, 0.0, 1, 1, None),
    ]
    blacklist = listed("a", on=date(2024, 2, 1))
    check(
        whales.query_whales_point_in_time, expected, trades=trades, blacklist=blacklist
    )


def test_reports_streaks_and_gap_lengths(check):
    trades = [trade(f"2024-01-0{day}", None, "a") for day in (1, 2, 5)]
    trades.append(trade("2024-01-05", "b", "b", 99))
    expected = [
        ("a", "01-01", "01-02", 2, 1, None),
        ("a", "01-05", "01-05", 1, 2, 2),
        ("b", "01-05", "01-05", 1, 1, None),
    ]
    check(whales.query_whale_streaks, expected, trades=trades)


def test_flows_include_only_whales_but_volume_includes_all_wallets(check):
    trades = [
        *TIED_BUYER_TRADES,
        trade(DAY, "w000", "x", 7),
        trade(DAY, None, "w000", 5, contract=None),
    ]
    expected = [("03-31", "c", 100, 1, 100.0, 7.0, 93.0, 108.0)]
    check(
        whales.query_whale_collection_flows,
        expected,
        trades=trades,
        blacklist=listed("x"),
    )


def test_top_traders_are_limited_to_ten_and_shares_use_total_volume(check):
    trades = [*TIED_BUYER_TRADES[:11], trade(DAY, "s", "x", 9)]
    expected = [
        ("03-01", "c", "buyer", i + 1, f"w00{i}", 1, 1.0, 0.05) for i in range(10)
    ]
    expected.append(("03-01", "c", "seller", 1, "s", 1, 9.0, 0.45))
    check(
        whales.query_collection_top_traders,
        expected,
        trades=trades,
        blacklist=listed("x"),
    )


def test_rolling_week_window_excludes_trade_on_eighth_day(check):
    trades = [trade("2024-01-01", "a", "b"), trade("2024-01-03", None, "b", 1)]
    trades.append(trade("2024-01-08", None, None))
    expected = [
        ("01-07", "a", 0.0, 10.0, 1, 2, 1),
        ("01-07", "b", 11.0, 0.0, 2, 1, 2),
        ("01-08", "b", 1.0, 0.0, 1, 1, 1),
    ]
    check(
        whales.query_rolling_week_whales, expected, "day >= '2024-01-07'", trades=trades
    )


def test_concentration_handles_exact_half_share_and_zero_volume(check):
    trades = [
        trade(DAY, None, wallet, usd)
        for wallet, usd in {"a": 3, "b": 2, "c": 1}.items()
    ]
    trades.append(trade(DAY, "s", None, None))
    expected = [
        ("03-31", "buyer", 3, 6.0, 1.0, 1, 8 / 36),
        ("03-31", "seller", 1, 0.0, None, None, None),
    ]
    check(whales.query_daily_volume_concentration, expected, trades=trades)


def test_top_buyers_appear_once_per_day_starting_day_before_run(check):
    trades = [
        *TIED_BUYER_TRADES,
        trade("2024-04-01", None, "w000"),
        trade("2024-03-30 23:59", None, "early"),
    ]
    expected = [("04-01 03:00", f"w{i:03}") for i in (0, *range(100))]
    check(query_top_buyers, expected, trades=trades, holding_pages=PAGES)


def test_fetch_list_counts_days_and_distinct_pages(check):
    expected = [
        ("04-01 03:00", side, *wallet_stats)
        for side in ("buyer", "seller")
        for wallet_stats in (("w098", 1, 99, 0), ("w099", 2, 1, 1))
    ]
    trades = [*TIED_BUYER_TRADES, trade("2024-04-02", None, "w099")]
    check(
        query_whale_fetch_list,
        expected,
        "address > 'w097'",
        trades=trades,
        holding_pages=PAGES,
    )


def test_profile_counts_both_legs_of_self_trade_but_no_counterparty(check):
    trades = [
        trade("2024-01-01 08:00", "a", "a", 5, market="z"),
        trade("2024-01-01 09:00", "a", None, None, contract=None),
        trade("2024-01-03", "b", "a", 2, contract="d"),
    ]
    expected = [
        ("a", "01-01 08:00", "01-03", 2, 2, 2, 7.0, 5.0, 2, 1, "stall", None),
        ("b", "01-03", "01-03", 1, 0, 1, 0.0, 2.0, 1, 1, "stall", "12-01"),
    ]
    check(wallets.query_wallet_profiles, expected, trades=trades, blacklist=listed("b"))


def test_cohorts_start_on_monday_and_include_inactive_weeks(check):
    trades = [trade("2024-01-07 23:59:59", "a", "b"), trade("2024-01-08", "a", "c")]
    trades.append(trade("2024-01-15", "x", None))
    expected = [
        ("01-01", 0, 2, 2, 1.0),
        ("01-01", 1, 2, 1, 0.5),
        ("01-01", 2, 2, 0, 0.0),
    ]
    expected += [("01-08", 0, 1, 1, 1.0), ("01-08", 1, 1, 0, 0.0)]
    check(
        wallets.query_wallet_cohort_retention,
        expected,
        trades=trades,
        blacklist=listed("x"),
    )


def test_exposure_breaks_ties_by_lowest_counterparty_address(check):
    trade_args = [
        ("a", "y", 5),
        ("x", "a", 5),
        ("a", "b", 30),
        ("a", "a", 9),
        ("x", "c", None),
    ]
    trades = [trade(DAY, *args) for args in trade_args]
    expected = [("a", 2, 2, 10.0, 40.0, 0.25, "x"), ("c", 1, 1, 0.0, 0.0, None, "x")]
    check(
        wallets.query_blacklist_exposure,
        expected,
        trades=trades,
        blacklist=listed("x", "y"),
    )
