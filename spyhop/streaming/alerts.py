"""Streaming trade alerts for wash trading pairs, blacklisted wallets and buying sweeps.

Trades can arrive weeks late, so these queries do not use watermarks, which would drop them.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from spyhop.functions.money import total
from spyhop.functions.periods import to_micros, shift_timestamp, utc_month
from spyhop.functions.wallets import PAIR_COLUMNS, all_not_null
from spyhop.operators.blacklist import flag_blacklisted
from spyhop.operators.trades import collect_distinct_dates, explode_trade_legs
from spyhop.operators.wash import (
    WASH_GROUP_KEYS,
    filter_repeat_pairs,
    first_flagged_date,
    get_identified_trades,
)
from spyhop.plans.wash import get_blacklist_table
from spyhop.scale.lineage import cached, materialize
from spyhop.scale.ranking import top_k
from spyhop.scale.sieve import BloomFilter
from spyhop.scale.skew import split_hot_groups
from spyhop.schemas import CONTRACT, DATE, DOUBLE, INT, LONG, TEXT, TIMESTAMP, schema
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_input
from spyhop.sources.tables import PartitionedTable
from spyhop.streaming.keyed import TOMBSTONE_COLUMN, KeyedTable, MonthlyState
from spyhop.streaming.runner import await_queries, replay_input, start

SWEEP_GAP = timedelta(minutes=10)
SWEEP_TRADES = 5

_WASH_GROUP = schema(
    month=DATE,
    nft_contract_address=TEXT,
    token_id=TEXT,
    participant1=TEXT,
    participant2=TEXT,
    trade_count=LONG,
)
_PAIR_STATE = schema(
    _WASH_GROUP, first_time=TIMESTAMP, alert_time=TIMESTAMP, last_time=TIMESTAMP
)
_WASH_ALERTS = schema(
    _WASH_GROUP, alert_time=TIMESTAMP, last_time=TIMESTAMP, new_wallets=INT
)
_BLACKLIST_ALERTS = schema(
    block_time=TIMESTAMP,
    side=TEXT,
    address=TEXT,
    written_date=DATE,
    counterparty=TEXT,
    nft_contract_address=TEXT,
    token_id=TEXT,
    amount_usd=DOUBLE,
)
_BUYER_COLLECTION_KEY = ("buyer", CONTRACT)
_SESSION_KEY = [*_BUYER_COLLECTION_KEY, "last_time"]
_SESSIONS = schema(
    buyer=TEXT,
    nft_contract_address=TEXT,
    first_time=TIMESTAMP,
    last_time=TIMESTAMP,
    trade_count=LONG,
    spent_usd=DOUBLE,
)


def wash_alerts_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the wash alerts table, with one row per wash group."""
    return KeyedTable(spark, f"{warehouse}/wash_alerts", _WASH_ALERTS, WASH_GROUP_KEYS)


def _update_pair_state(prior_state: DataFrame, new_trades: DataFrame) -> DataFrame:
    """Merge ``new_trades`` into each group's count, two earliest times and latest time."""
    block_time = col("block_time")
    prior_times = explode(array_compact(array("first_time", "alert_time")))
    all_times = new_trades.unionByName(
        prior_state.select(*WASH_GROUP_KEYS, prior_times.alias("block_time"))
    )
    second_time = F.max(when(col("place") == 2, block_time))
    earliest_times = (
        top_k(all_times, WASH_GROUP_KEYS, [block_time], 2)
        .groupBy(*WASH_GROUP_KEYS)
        .agg(F.min(block_time).alias("first_time"), second_time.alias("alert_time"))
    )
    return (
        new_trades.withColumns({"trade_count": lit(1), "last_time": block_time})
        .unionByName(prior_state, allowMissingColumns=True)
        .groupBy(*WASH_GROUP_KEYS)
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.max("last_time").alias("last_time"),
        )
        .join(earliest_times, list(WASH_GROUP_KEYS))
    )


def _init_pair_state(singletons: DataFrame) -> DataFrame:
    """Return the state that :func:`_update_pair_state` would produce for single-trade groups."""
    return singletons.select(
        *WASH_GROUP_KEYS,
        lit(1).alias("trade_count"),
        col("block_time").alias("first_time"),
        lit(None).alias("alert_time"),
        col("block_time").alias("last_time"),
    )


def start_wash_alerts(
    trades: DataFrame, blacklist: DataFrame, warehouse: str, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert an alert in the micro-batch with a pair's second trade, and blacklist its wallets.

    ``new_wallets`` counts an alert's wallets that are not in the initial ``blacklist``.
    """
    spark = trades.sparkSession
    pair_state = MonthlyState(
        spark, f"{warehouse}/pair_counts", _PAIR_STATE, WASH_GROUP_KEYS
    )
    alerts_table = wash_alerts_table(spark, warehouse)
    blacklist_table = get_blacklist_table(spark, warehouse)
    blacklist_table.insert_if_absent(blacklist, "participant")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            get_identified_trades(batch_df).select(*WASH_GROUP_KEYS, "block_time")
        ) as new_trades:
            months = collect_distinct_dates(new_trades, col("month"))
            group_keys = new_trades.select(*WASH_GROUP_KEYS)
            prior_state = materialize(
                pair_state.read(months, batch_id, matching=group_keys)
            )
            # Most trades are the first in their group, so they are written without a shuffle.
            repeat_filter = BloomFilter.of_repeats(
                group_keys.union(prior_state.select(*WASH_GROUP_KEYS)), WASH_GROUP_KEYS
            )
            repeat_candidates, singletons = repeat_filter.split(
                new_trades, WASH_GROUP_KEYS
            )
            updated_state = materialize(
                _update_pair_state(prior_state, repeat_candidates)
            )
            pair_state.upsert(
                updated_state.unionByName(_init_pair_state(singletons)), batch_id
            )

        repeat_pairs = filter_repeat_pairs(updated_state)
        alerts = repeat_pairs
        for wallet in PAIR_COLUMNS:
            alerts = flag_blacklisted(alerts, blacklist, wallet, f"{wallet}_listed")
        unlisted = [
            when(~col(f"{wallet}_listed"), col(wallet)) for wallet in PAIR_COLUMNS
        ]
        new_wallets = array_size(array_distinct(array_compact(array(*unlisted))))
        alerts_table.upsert(alerts.withColumn("new_wallets", new_wallets), batch_id)
        flagged_wallets = first_flagged_date(
            repeat_pairs.withColumnRenamed("month", "start_date")
        )
        blacklist_table.insert_if_absent(flagged_wallets, "participant")

    return [
        start(
            trades.writeStream.foreachBatch(process_batch),
            warehouse,
            "wash_alerts",
            every,
        )
    ]


def blacklisted_trades_table(spark: SparkSession, warehouse: str) -> PartitionedTable:
    """Return the blacklist alerts table, with one row per trade and blacklisted party."""
    return PartitionedTable(spark, f"{warehouse}/blacklisted_trades", _BLACKLIST_ALERTS)


def start_blacklisted_trades(
    trades: DataFrame, blacklist: DataFrame, warehouse: str, every: str | None = None
) -> list[StreamingQuery]:
    """Append an alert for each side of a trade whose wallet is in ``blacklist``."""
    blacklisted_wallets = blacklist.withColumnRenamed("participant", "address")
    alerts = (
        explode_trade_legs(trades)
        .join(blacklisted_wallets, "address")
        .select(*_BLACKLIST_ALERTS.names)
    )
    path = blacklisted_trades_table(trades.sparkSession, warehouse).path
    writer = alerts.writeStream.format("parquet").option("path", path)
    return [start(writer, warehouse, "blacklisted_trades", every)]


def buying_sweeps_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the buying sweeps table, which includes sweeps that may still be in progress."""
    return KeyedTable(spark, f"{warehouse}/buying_sweeps", _SESSIONS, _SESSION_KEY)


def _aggregate_intervals_by_slot(intervals: DataFrame) -> DataFrame:
    """Pre-aggregate intervals by start time into tumbling windows of length ``SWEEP_GAP``.

    Intervals that start in the same window always belong to the same session. The time range
    therefore bounds a wallet's number of intervals and sessions, regardless of how much it buys.
    """
    slot = expr(f"unix_micros(first_time) div {to_micros(SWEEP_GAP)}").alias("slot")
    by_slot = intervals.groupBy(*_BUYER_COLLECTION_KEY, "resumed", slot)
    return by_slot.agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("trade_count").alias("trade_count"),
        F.sum("spent_usd").alias("spent_usd"),
    ).drop("slot")


def _purchases_to_intervals(purchases: DataFrame) -> DataFrame:
    """Convert purchases to time intervals, pre-aggregating only hot keys too large for one task."""
    intervals = purchases.select(
        *_BUYER_COLLECTION_KEY,
        lit(False).alias("resumed"),
        col("block_time").alias("first_time"),
        col("block_time").alias("last_time"),
        lit(1).alias("trade_count"),
        zeroifnull("amount_usd").alias("spent_usd"),
    )
    normal_df, hot_df = split_hot_groups(intervals, _BUYER_COLLECTION_KEY)
    return (
        normal_df
        if hot_df is None
        else normal_df.unionByName(_aggregate_intervals_by_slot(hot_df))
    )


def _merge_sessions(prior_sessions: DataFrame, new_intervals: DataFrame) -> DataFrame:
    """Sessionize by buyer and collection, merging intervals at most ``SWEEP_GAP`` apart.

    A session is marked ``resumed`` if it includes one of the ``prior_sessions``.
    """
    combined = prior_sessions.withColumn("resumed", lit(True)).unionByName(
        new_intervals
    )
    intervals = _aggregate_intervals_by_slot(
        combined.repartition(*_BUYER_COLLECTION_KEY)
    )
    window = Window.partitionBy(*_BUYER_COLLECTION_KEY).orderBy("first_time")
    max_prior_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "breaks", col("first_time") > shift_timestamp(max_prior_end, SWEEP_GAP)
        )
        .withColumn("session", count_if("breaks").over(window))
        .groupBy(*_BUYER_COLLECTION_KEY, "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("spent_usd").alias("spent_usd"),
            bool_or("resumed").alias("resumed"),
        )
        .drop("session")
    )


def start_buying_sweeps(
    trades: DataFrame, warehouse: str, every: str | None = None
) -> list[StreamingQuery]:
    """Upsert each session of five or more purchases from one collection, at most ten minutes apart.

    Shorter sessions are also kept in state, because a late trade can merge two into a sweep. State
    is partitioned by session end month, so a micro-batch skips months too early for it to affect.
    """
    spark = trades.sparkSession
    state_schema = schema(_SESSIONS, month=DATE)
    session_state = MonthlyState(
        spark, f"{warehouse}/buying_sessions", state_schema, _SESSION_KEY
    )
    sweeps_table = buying_sweeps_table(spark, warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.filter(all_not_null(*_BUYER_COLLECTION_KEY)).select(
            *_BUYER_COLLECTION_KEY, "block_time", "amount_usd"
        )
        with cached(valid_df) as purchases:
            update_sessions(purchases, batch_id)

    def update_sessions(purchases: DataFrame, batch_id: int) -> None:
        (min_month,) = purchases.agg(
            F.min(utc_month(shift_timestamp("block_time", -SWEEP_GAP)))
        ).first()
        months = [
            month
            for month in session_state.months()
            if min_month and month >= min_month
        ]
        prior_sessions = materialize(
            session_state.read(
                months, batch_id, matching=purchases.select(*_BUYER_COLLECTION_KEY)
            )
        )
        with cached(
            _merge_sessions(
                prior_sessions.drop("month"), _purchases_to_intervals(purchases)
            )
        ) as merged:
            superseded = prior_sessions.join(
                merged.filter("resumed"), _SESSION_KEY, "left_anti"
            )
            changes = merged.withColumn("month", utc_month("last_time")).unionByName(
                materialize(superseded.withColumn(TOMBSTONE_COLUMN, lit(True))),
                allowMissingColumns=True,
            )
            session_state.upsert(changes, batch_id)
            sweeps_table.upsert(
                changes.filter(col("trade_count") >= SWEEP_TRADES), batch_id
            )

    return [
        start(
            trades.writeStream.foreachBatch(process_batch),
            warehouse,
            "buying_sweeps",
            every,
        )
    ]


def query_stream_wash_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trades as a stream and return the wash alerts."""
    warehouse = new_scratch_path(spark, "warehouse")
    trades = replay_input(spark, data_dir, "trades")
    await_queries(
        start_wash_alerts(trades, read_input(spark, data_dir, "blacklist"), warehouse)
    )
    return wash_alerts_table(spark, warehouse).read()


def query_stream_blacklisted_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trades as a stream and return the alerts for blacklisted parties."""
    warehouse = new_scratch_path(spark, "warehouse")
    trades = replay_input(spark, data_dir, "trades")
    await_queries(
        start_blacklisted_trades(
            trades, read_input(spark, data_dir, "blacklist"), warehouse
        )
    )
    return blacklisted_trades_table(spark, warehouse).read()


def query_stream_buying_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trades as a stream and return the buying sweeps."""
    warehouse = new_scratch_path(spark, "warehouse")
    await_queries(
        start_buying_sweeps(replay_input(spark, data_dir, "trades"), warehouse)
    )
    return buying_sweeps_table(spark, warehouse).read()
