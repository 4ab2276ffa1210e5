"""Tests for the bytes each job moves per trade when its lookups are too large to broadcast."""

import json
from datetime import timedelta
from random import Random
from typing import NamedTuple

import pytest

from spyhop.catalog import discover_queries
from spyhop.scale.joins import MAX_BROADCAST_ROWS_SETTING
from tests.builders import at, listed, read_rows, settings, trade, write_tables

TRADE_COUNT = 20_000


class TaskMetrics(NamedTuple):
    """Total bytes shuffled, spilled and written by all tasks, and the peak memory of any task."""

    moved: int
    memory: int


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory) -> str:
    """Write trades across two calendar months, with 2% duplicates. All addresses are synthetic."""
    rng = Random(5)
    wallets, contracts = (
        [f"0x{rng.randbytes(20).hex()}" for _ in range(n)] for n in (800, 200)
    )
    rows = []
    for i in range(TRADE_COUNT):
        community = rng.randrange(4)
        block_time = at("2024-01-28") + timedelta(seconds=rng.randrange(8 * 86_400))
        seller, buyer = rng.sample(wallets[community::4], 2)
        token = str(rng.randrange(1000))
        contract = rng.choice(contracts[community::4])
        new_trade = trade(
            block_time, seller, buyer, rng.randrange(1, 500), token, contract
        )
        rows.append(rows[-1] if i % 50 == 1 else new_trade)
    data_dir = tmp_path_factory.mktemp("market")
    return write_tables(data_dir, trades=rows, blacklist=listed(*wallets[:8]))


@pytest.fixture(scope="module")
def washed_market_dir(market_dir, tmp_path_factory) -> str:
    """Write a same-size dataset where each sale has a reverse trade or, rarely, a replayed copy."""
    sales = read_rows(market_dir, "trades")[::2]
    matches = [
        sale | {"buyer": sale["seller"], "seller": sale["buyer"]} for sale in sales
    ]
    matches[::200] = [sale | {"loaded_at": at("2024-03-01")} for sale in sales[::200]]
    return write_tables(tmp_path_factory.mktemp("washed"), trades=sales + matches)


@pytest.fixture
def cost_of(spark, market_dir, tmp_path):
    """Return a function that runs a query by name and reads its task metrics from the event log."""

    def measure_query(
        name: str, broadcast_rows: int = 0, data_dir: str = market_dir
    ) -> TaskMetrics:
        sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
        log_conf = sc.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            name,
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            log_conf.set("spark.eventLog.rolling.enabled", "false"),
        )
        broadcast_conf = {
            MAX_BROADCAST_ROWS_SETTING: str(broadcast_rows),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        listener.start()
        sc.addSparkListener(listener)
        try:
            with settings(spark, broadcast_conf):
                result_df = discover_queries()[name](spark, data_dir)
                result_df.write.format("noop").mode("overwrite").save()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (tmp_path / name).read_text().splitlines())
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
        bytes_moved = sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            + task["Disk Bytes Spilled"]
            + task["Output Metrics"]["Bytes Written"]
            for task in tasks
        )
        return TaskMetrics(
            bytes_moved, max(task["Peak Execution Memory"] for task in tasks)
        )

    return measure_query


def test_community_detection_iterations_do_not_shuffle_edges(cost_of):
    assert cost_of("wallet_communities").moved < 400 * TRADE_COUNT


def test_rolling_wash_pairs_shuffle_only_repeated_trades(cost_of):
    assert cost_of("rolling_wash_pairs").moved < 60 * TRADE_COUNT


def test_pagerank_shuffles_numeric_ids_instead_of_addresses(cost_of):
    assert cost_of("wallet_pagerank").moved < 300 * TRADE_COUNT


def test_blacklist_distance_partitions_edges_once(cost_of):
    assert cost_of("blacklist_distance").moved < 160 * TRADE_COUNT


def test_round_trips_shuffle_only_repeated_trades(cost_of):
    assert cost_of("round_trip_trades").moved < 60 * TRADE_COUNT


def test_recommendation_training_does_not_shuffle_addresses(cost_of):
    assert cost_of("collection_recommendations").moved < 50 * TRADE_COUNT


def test_cycle_detection_uses_hashed_keys(cost_of):
    assert cost_of("three_wallet_cycles").moved < 200 * TRADE_COUNT


def test_profiles_count_distinct_values_over_narrow_rows(cost_of):
    assert cost_of("wallet_profiles").moved < 120 * TRADE_COUNT


def test_compaction_merges_small_partitions_without_shuffle(cost_of):
    assert cost_of("compact_trade_warehouse").moved < 175 * TRADE_COUNT


def test_replay_detection_shuffles_only_repeated_trades(cost_of):
    assert cost_of("replayed_load_false_flags").moved < 60 * TRADE_COUNT


def test_replay_detection_does_not_shuffle_full_rows_of_wash_trades_loaded_once(
    cost_of, washed_market_dir
):
    assert (
        cost_of("replayed_load_false_flags", data_dir=washed_market_dir).moved
        < 80 * TRADE_COUNT
    )


def test_anomaly_signals_are_counted_over_narrow_rows(cost_of):
    assert cost_of("wallet_anomaly_scores").moved < 280 * TRADE_COUNT


def test_wash_flagging_shuffles_non_wash_trades_only_on_write(cost_of):
    assert cost_of("flag_wash_trades").moved < 300 * TRADE_COUNT


def test_volume_rollup_does_not_shuffle_non_wash_trades(cost_of):
    assert cost_of("market_volume_rollup").moved < 90 * TRADE_COUNT


def test_buying_sweeps_stream_shuffles_each_batch_once(cost_of):
    assert cost_of("stream_buying_sweeps").moved < 280 * TRADE_COUNT


def test_wash_alerts_stream_stores_first_trade_of_pair_without_shuffle(cost_of):
    assert cost_of("stream_wash_alerts").moved < 200 * TRADE_COUNT


def test_risk_features_avoid_per_trade_groups(cost_of):
    assert cost_of("wash_risk_model").moved < 70 * TRADE_COUNT


def test_wash_mart_shuffles_only_repeated_trades(cost_of):
    assert cost_of("wash_trade_pairs").moved < 20 * TRADE_COUNT
