"""Boundary-condition tests for the wash trading and rule evasion reports."""

from datetime import date

from spyhop.reports import evasion, upkeep, wash
from tests.builders import at, listed, trade

JANUARY, FEBRUARY = "2024-01-05", "2024-02-05"
TRADES = [
    trade(JANUARY, "a", "b", 30),
    trade(JANUARY, "b", "a", None, market=None),
    trade(JANUARY, "a", None, 10),
    trade(JANUARY, "x", "b", 20, contract="d"),
    trade(FEBRUARY, "a", "b", 0),
]


def test_rolling_pairs_include_trades_exactly_720_hours_apart(check):
    trades = [trade("2024-01-15", "b", "a", token=token) for token in "1233"]
    trades += [trade("2024-02-14", "a", "b", token=token) for token in "13"]
    trades += [trade("2024-02-14 00:00:01", "a", "b", token="2")]
    expected = [
        ("c", "1", "a", "b", 2, "02-14", True),
        ("c", "3", "a", "b", 3, "01-15", False),
    ]
    check(evasion.query_rolling_wash_pairs, expected, trades=trades)


def test_round_trip_requires_strictly_later_return_within_168_hours(check):
    return_times = {"1": "2024-01-08", "2": "2024-01-08 00:00:01", "3": "2024-01-01"}
    trades = [
        trade("2024-01-01", "a", "b", usd, token)
        for token in return_times
        for usd in (5, 7)
    ]
    trades += [
        trade(time, "b", "a", None, token) for token, time in return_times.items()
    ]
    expected = [("c", "1", "a", "b", "01-01", 7.0, "01-08", None)]
    check(evasion.query_round_trip_trades, expected, trades=trades)


def test_swap_requires_both_directions_and_two_tokens(check):
    trades = [
        *TRADES,
        trade(JANUARY, "b", "x", 4, contract="e"),
        trade(FEBRUARY, "a", "b", 1, "2"),
    ]
    expected = [("01-01", "b", "x", 2, 1, 1, 4.0, 20.0, False)]
    check(evasion.query_cross_token_swaps, expected, trades=trades)


def test_every_trade_is_labelled(check):
    expected = [
        ("01-05", "c", "1", "b", "a", 30.0, 2, True, False, True),
        ("01-05", "c", "1", "a", "b", None, 2, True, True, False),
        ("01-05", "c", "1", None, "a", 10.0, None, False, False, True),
        ("01-05", "d", "1", "b", "x", 20.0, 1, False, False, False),
        ("02-05", "c", "1", "b", "a", 0.0, 1, False, False, True),
    ]
    check(wash.query_flag_wash_trades, expected, trades=TRADES, blacklist=listed("a"))


def test_date_ranges_are_inclusive_and_invalid_ranges_match_nothing(check):
    jan_5, feb_5 = date(2024, 1, 5), date(2024, 2, 5)
    bounds = [
        (jan_5, jan_5),
        (jan_5, feb_5),
        (feb_5, jan_5),
        (jan_5, None),
        (feb_5, feb_5),
    ]
    ranges = [
        {"range_id": i, "start_date": start, "end_date": end}
        for i, (start, end) in enumerate(bounds)
    ]
    expected = [
        (0, "01-05", "01-05", "c", "1", "a", "b", 2),
        (1, "01-05", "02-05", "c", "1", "a", "b", 3),
        (1, "01-05", "02-05", "c", "1", "a", "a", 2),
    ]
    trades = [*TRADES, trade("2024-02-05 23:59:59", "a", "a")]
    check(wash.query_wash_pairs_by_range, expected, trades=trades, date_ranges=ranges)


def test_excluding_wash_volume_changes_collection_ranks(check):
    expected = [
        ("01-01", "c", 3, 2, 40.0, 30.0, 0.75, 2, 1, 2),
        ("01-01", "d", 1, 0, 20.0, 0.0, 0.0, 0, 2, 1),
        ("02-01", "c", 1, 0, 0.0, 0.0, None, 0, 1, 1),
    ]
    check(wash.query_wash_volume_by_collection, expected, trades=TRADES)


def test_rollup_distinguishes_null_market_from_subtotal(check):
    expected = [
        ("market", "01-01", "chain", "stall", 3, 60.0, 30.0, 1),
        ("market", "01-01", "chain", None, 1, 0.0, 0.0, 1),
        ("blockchain", "01-01", "chain", None, 4, 60.0, 30.0, 2),
        ("month", "01-01", None, None, 4, 60.0, 30.0, 2),
        ("all", None, None, None, 4, 60.0, 30.0, 2),
    ]
    check(wash.query_market_volume_rollup, expected, trades=TRADES[:4])


def test_threshold_sweep_includes_thresholds_with_no_flags(check):
    trades = TRADES + [trade(FEBRUARY, "a", "a", 1)] * 3
    expected = [(2, 2, 5, 33.0, 2, 1), (3, 1, 3, 3.0, 1, 0)]
    expected += [(threshold, 0, 0, 0.0, 0, 0) for threshold in range(4, 11)]
    check(
        wash.query_wash_threshold_sweep, expected, trades=trades, blacklist=listed("a")
    )


def test_only_duplicates_from_later_loads_count_as_replays(check):
    trades = [trade(JANUARY, "a", "b", None), *[trade(JANUARY, "b", "x")] * 2]
    trades += [trade(JANUARY, "a", "b", None, loaded_at=at("2024-01-09"))] * 2
    expected = [("a", 1, 0, 2, True), ("b", 1, 1, 2, False)]
    check(wash.query_replayed_load_false_flags, expected, trades=trades)


def test_counts_all_groups_of_wallet_with_false_positive_group(check):
    replay_time = at("2024-03-01")
    replayed_trades = [
        trade(JANUARY, "m", "m"),
        trade(JANUARY, "m", "n"),
        trade(JANUARY, "m", "o"),
    ]
    trades = replayed_trades + [
        row | {"loaded_at": replay_time} for row in replayed_trades
    ]
    trades += [trade(JANUARY, "o", "m")]
    trades += [trade(FEBRUARY, *pair) for pair in ("am", "ma", "mz", "zm", "az", "za")]
    # These two trades are distinct, but their hashes collide because hashing skips nulls.
    trades += [trade(JANUARY, "m", "p", market=None, trade_category="x")]
    trades += [
        trade(JANUARY, "m", "p", market="x", trade_category=None, loaded_at=replay_time)
    ]
    expected = [("m", 2, 4, 2, False), ("n", 1, 0, 1, True)]
    check(wash.query_replayed_load_false_flags, expected, trades=trades)


def test_no_false_positives_without_replayed_loads(check):
    check(wash.query_replayed_load_false_flags, [], trades=TRADES)


def test_blacklist_review_classifies_every_entry(check):
    blacklist = listed("a", "x", "nobody") + listed("b", on=date(2024, 1, 1))
    expected = [
        ("a", "12-01", "02-05", 2, "01-01", "continuing"),
        ("b", "01-01", "02-05", 2, "01-01", "stopped"),
        ("x", "12-01", "01-05", 0, None, "never_flagged"),
        ("nobody", "12-01", None, 0, None, "never_traded"),
    ]
    check(upkeep.query_blacklist_review, expected, trades=TRADES, blacklist=blacklist)
