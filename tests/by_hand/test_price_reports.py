"""Boundary tests for the price and collection reports."""

from spyhop.reports import collections, prices
from tests.builders import holding, listed, trade


def test_candles_break_timestamp_ties_by_unit_price(check):
    trades = [
        trade("2024-01-01 01:00", None, "b", 8, number_of_items=2),
        trade("2024-01-01 01:00", "a", "b", 9),
        trade("2024-01-01 02:00", "a", "b", 1),
        trade("2024-01-01 02:00", "a", "b", 2),
        trade("2024-01-01 03:00", "x", "b", 99),
        trade("2024-01-01 03:00", "a", "b", 99, number_of_items=0),
    ]
    expected = [("c", "01-01", 4.0, 9.0, 1.0, 2.0, 3.0, 4.0, 4)]
    check(
        prices.query_collection_daily_candles,
        expected,
        trades=trades,
        blacklist=listed("x"),
    )


def test_price_at_exactly_ten_times_median_is_not_an_outlier(check):
    amounts = [0.069999, 0.07, *[0.7] * 6, 7, 7.000001]
    trades = [trade("2024-01-01", "a", "b", usd) for usd in amounts]
    trades += [trade("2024-02-01", "a", "b", usd) for usd in amounts[1:]]
    sale = "01-01", "c", "1", "b", "a"
    expected = [(*sale, 0.069999, 0.7, "low"), (*sale, 7.000001, 0.7, "high")]
    check(prices.query_price_outliers, expected, trades=trades)


def test_exchange_rate_is_valid_for_24_hours_inclusive(check):
    times = "01-01 23:59:59", "01-02", "01-03", "01-03 00:00:01"
    trades = [
        trade(f"2024-{time}", "a", "b", None, amount_original=2.0) for time in times
    ]
    trades += [
        trade("2024-01-02", "a", "b", 2),
        trade("2024-01-02", "a", "b", amount_original=3.0),
    ]
    quotes = [(None,) * 3, *[("01-02", 3.0, 6.0)] * 2, (None,) * 3]
    expected = [
        (time, "c", "1", "COIN", 2.0, *quote) for time, quote in zip(times, quotes)
    ]
    check(prices.query_fill_missing_usd, expected, trades=trades)


def test_floor_price_takes_effect_after_24_hours_and_is_valid_for_168_hours(check):
    amounts = {
        "02 02:59:59": 1,
        "02 03:00": 10,
        "02 04:00": 5,
        "09 03:00": 30,
        "09 03:00:01": 1,
    }
    trades = [trade(f"2024-03-{time}", "a", "b", usd) for time, usd in amounts.items()]
    history = [holding("w", "c", floor=floor) for floor in (4, 10)]
    expected = [("c", "03-02", 2, 1, 0.75, 1.0), ("c", "03-09", 1, 0, 3.0, 3.0)]
    check(
        prices.query_trades_against_floor,
        expected,
        trades=trades,
        holding_history=history,
    )


def test_trending_compares_two_weeks_and_breaks_ties_by_contract(check):
    purchases = "01 a flat,08 b flat,07 a c,08 a c,14 b c,14 b c,14 x c,09 a d".split(
        ","
    )
    trades = [
        trade(f"2024-01-{day}", "s", buyer, contract=contract)
        for day, buyer, contract in map(str.split, purchases)
    ]
    expected = [("01-14", 1, "c", 2, 1, 1), ("01-14", 2, "d", 1, 0, 1)]
    check(
        collections.query_trending_collections,
        expected,
        trades=trades,
        blacklist=listed("x"),
    )


def test_ownership_history_deduplicates_sales_and_flags_custody_gaps(check):
    trades = [trade("2024-01-01", "a", "b", usd) for usd in (1, 3)]
    trades += [trade("2024-01-02", "x", "y", None), trade("2024-01-02", "b", "c", 5)]
    expected = [
        ("c", "1", 1, "b", "01-01", "01-02", 3.0, 5.0, False),
        ("c", "1", 2, "c", "01-02", "01-02", 5.0, None, False),
        ("c", "1", 3, "y", "01-02", None, None, None, True),
    ]
    check(collections.query_token_ownership_history, expected, trades=trades)
