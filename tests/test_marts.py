"""Tests for wash pairs, the blacklist and the whale mart against one month of hand-computed results."""

from datetime import date

import pytest
from spyhop.operators.blacklist import exclude_blacklisted
from spyhop.operators.wash import wash_trade_pairs
from spyhop.plans import refresh
from spyhop.plans.ingest import TradeWarehouse
from spyhop.plans.refresh_sql import REFRESH_ALL_MARTS
from spyhop.plans.wash import store_wash_pairs, update_blacklist
from spyhop.plans.whales import restate_late_days, store_daily_whales, get_whales_table
from spyhop.sources.tables import EmptyResultError, PartitionedTable
from tests.builders import (
    SimulatedCrash,
    at,
    create_input_df,
    listed,
    inject_crash_once,
    trade,
)
from tests.compare import collect_sorted_rows

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
THE_15TH = date(2024, 1, 15)

CASES = {
    "there and back": [("01-01", "A", "B", 10), ("01-05", "B", "A", 10)],
    "the same way twice": [("01-06", "C", "D", 5), ("01-31", "C", "D", 5)],
    "two self-trades": [("01-07", "E", "E", 1), ("01-08", "E", "E", 1)],
    "one self-trade": [("01-09", "F", "F", 1)],
    "a circle of three": [
        ("01-10", "G", "H", 2),
        ("01-11", "H", "I", 2),
        ("01-12", "I", "G", 2),
    ],
    "one token there": [("01-13", "J", "K", 3)],
    "another token back": [("01-13", "K", "J", 3)],
    "different months": [("01-20", "L", "M", 4), ("02-01", "M", "L", 4)],
    "after the last midnight": [("01-21", "N", "O", 6), ("01-31 12:00", "O", "N", 6)],
    "a listed seller": [("01-15", "A", "P", 100)],
    "a tie on sales": [("01-15", "Q", "R", 40), ("01-15 09:00", "R", "P", 40)],
    "both sides at once": [("01-15", "S", "S", 5)],
}
TRADES = [
    trade(f"2024-{time}", seller, buyer, usd, token=case)
    for case, sales in CASES.items()
    for time, seller, buyer, usd in sales
]
WHALES = [
    ("P", 140, 0, 4, 1),
    ("Q", 0, 40, 1, 4),
    ("R", 40, 40, 2, 2),
    ("S", 5, 5, 3, 3),
]


@pytest.fixture
def trades(spark):
    return create_input_df(spark, "trades", TRADES)


@pytest.fixture
def blacklist(spark):
    return create_input_df(spark, "blacklist", listed("A"))


def pairs(mart_df) -> list[str]:
    return [
        first + second
        for first, second in collect_sorted_rows(
            mart_df, "participant1", "participant2"
        )
    ]


def test_detects_wash_pairs(spark, trades):
    assert pairs(wash_trade_pairs(trades)) == ["AB", "CD", "EE", "NO"]
    assert pairs(wash_trade_pairs(trades, day_grain=False)) == ["AB", "CD", "EE"]
    assert pairs(wash_trade_pairs(trades, min_trades=3)) == []
    without_first_day_df = create_input_df(spark, "trades", TRADES[1:])
    assert pairs(wash_trade_pairs(without_first_day_df)) == []
    assert pairs(wash_trade_pairs(without_first_day_df, require_anchor=False)) == [
        "CD",
        "EE",
        "NO",
    ]


def test_rerun_overwrites_only_its_month_even_if_result_is_empty(spark, warehouse):
    trades_df = create_input_df(
        spark, "trades", TRADES + [trade("2024-02-01", "X", "Y")] * 2
    )
    store_wash_pairs(trades_df, warehouse, [JANUARY, FEBRUARY])
    assert pairs(store_wash_pairs(trades_df, warehouse, FEBRUARY)) == [
        "AB",
        "CD",
        "EE",
        "NO",
        "XY",
    ]
    assert pairs(
        store_wash_pairs(trades_df, warehouse, at("2024-01-20"), min_trades=9)
    ) == ["XY"]


def test_blacklist_update_never_overwrites_existing_entries(
    spark, blacklist, warehouse, monkeypatch
):
    trades_df = create_input_df(
        spark, "trades", TRADES + [trade("2024-02-01", "B", None)] * 2
    )
    update_blacklist(trades_df, warehouse, FEBRUARY, blacklist)
    inject_crash_once(monkeypatch, PartitionedTable, "insert_if_absent")
    with pytest.raises(SimulatedCrash):
        update_blacklist(trades_df, warehouse, JANUARY)
    expected = [
        ("A", date(2023, 12, 1)),
        ("B", FEBRUARY),
        *[(w, JANUARY) for w in "CDENO"],
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                update_blacklist(trades_df, warehouse, JANUARY, blacklist)
            )
            == expected
        )


@pytest.mark.usefixtures("at_any_size")
def test_ranks_top_k_whales_per_day(trades, blacklist, warehouse):
    for k, expected in {100: WHALES, 2: WHALES[:3], 1: WHALES[:2]}.items():
        mart_df = store_daily_whales(
            trades, blacklist, warehouse, at("2024-01-16 01:45"), k=k
        )
        assert collect_sorted_rows(mart_df.drop("date")) == expected


def test_ranks_whales_per_timestamp_without_day_grain(trades, blacklist, warehouse):
    mart_df = store_daily_whales(
        trades, blacklist, warehouse, THE_15TH, k=1, day_grain=False
    )
    whales_by_hour = [
        (ts.hour, wallet)
        for ts, wallet in collect_sorted_rows(mart_df, "date", "address")
    ]
    assert whales_by_hour == [(0, "P"), (0, "Q"), (9, "P"), (9, "R")]


def test_empty_whale_result_raises_and_writes_nothing(
    spark, trades, blacklist, warehouse
):
    rows_before = collect_sorted_rows(
        store_daily_whales(trades, blacklist, warehouse, THE_15TH)
    )
    with pytest.raises(EmptyResultError):
        store_daily_whales(
            trades,
            create_input_df(spark, "blacklist", listed(None)),
            warehouse,
            THE_15TH,
        )
    assert (
        collect_sorted_rows(get_whales_table(spark, warehouse).read().drop("day"))
        == rows_before
    )


def test_exclude_blacklisted_follows_sql_not_in_semantics(spark):
    wallets_df = spark.createDataFrame([("a",), ("b",), (None,)], "address string")
    for entries, expected in {
        (): [None, "a", "b"],
        ("a",): ["b"],
        ("a", None): [],
    }.items():
        result_df = exclude_blacklisted(
            wallets_df, create_input_df(spark, "blacklist", listed(*entries))
        )
        assert [address for (address,) in collect_sorted_rows(result_df)] == expected


def test_restatement_rewrites_only_partitions_with_late_trades(
    spark, trades, blacklist, warehouse
):
    initial_files = store_daily_whales(
        trades, blacklist, warehouse, [JANUARY, THE_15TH]
    ).inputFiles()
    late_trade = trade("2024-01-15", "R", "T", 1, loaded_at=at("2024-01-16 01:45:01"))
    all_trades_df = create_input_df(spark, "trades", [*TRADES, late_trade])
    assert restate_late_days(
        all_trades_df, blacklist, warehouse, at("2024-01-17")
    ).isEmpty()
    changes_df = restate_late_days(all_trades_df, blacklist, warehouse)
    expected = [("Q", "moved"), ("R", "moved"), ("T", "entered")]
    assert collect_sorted_rows(changes_df, "address", "change") == expected

    mart_df = get_whales_table(spark, warehouse).read()
    rebuilt_df = store_daily_whales(
        all_trades_df, blacklist, f"{warehouse}-anew", [JANUARY, THE_15TH]
    )
    assert collect_sorted_rows(mart_df.drop("day")) == collect_sorted_rows(rebuilt_df)
    (unchanged_file,) = set(initial_files) & set(mart_df.inputFiles())
    assert f"day={JANUARY}" in unchanged_file
