"""Streaming market aggregates: daily leaderboards, sliding-window volumes and token owners."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, trunc, window
from pyspark.sql.streaming import StreamingQuery

from spyhop.functions.money import MONEY_TOTAL, total
from spyhop.functions.periods import resolve_run_months, shift_timestamp, utc_day
from spyhop.functions.wallets import all_not_null
from spyhop.operators.blacklist import drop_blacklisted
from spyhop.operators.trades import collect_trade_days
from spyhop.operators.whales import TOTAL_COLUMNS, WHALES_PER_SIDE, wallet_totals
from spyhop.scale.lineage import materialize
from spyhop.scale.ranking import descending_sort_keys, top_k
from spyhop.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    TOKEN_KEYS,
    TRADES,
    schema,
)
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_input
from spyhop.sources.tables import PartitionedTable
from spyhop.streaming.keyed import KeyedTable, MonthlyState
from spyhop.streaming.runner import await_queries, replay_input, start

MAX_LOAD_DELAY = timedelta(hours=72)

_WALLET_DAY_KEY = ("day", "address")
_WALLET_TOTALS = schema(
    month=DATE, day=DATE, address=TEXT, **dict.fromkeys(TOTAL_COLUMNS, MONEY_TOTAL)
)
_LEADERBOARDS = schema(day=DATE, side=TEXT, place=INT, address=TEXT, total_usd=DOUBLE)
_WINDOWS = schema(
    market=TEXT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    trade_count=LONG,
    volume_usd=DOUBLE,
    max_usd=DOUBLE,
)
_TOKEN_OWNERS = schema(
    nft_contract_address=TEXT,
    token_id=TEXT,
    holder=TEXT,
    acquired_at=TIMESTAMP,
    paid_usd=DOUBLE,
    trade_count=LONG,
)


def leaderboards_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the leaderboards table. Each micro-batch replaces all rows for its affected days."""
    return KeyedTable(spark, f"{warehouse}/leaderboards", _LEADERBOARDS, ["day"])


def start_daily_whales(
    trades: DataFrame, blacklist: DataFrame, warehouse: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that maintains each day's top 100 non-blacklisted buyers and sellers.

    Late trades are always included, regardless of the delay.
    """
    spark = trades.sparkSession
    totals_state = MonthlyState(
        spark, f"{warehouse}/wallet_totals", _WALLET_TOTALS, _WALLET_DAY_KEY
    )
    leaderboards = leaderboards_table(spark, warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = drop_blacklisted(
            wallet_totals(batch_df, day=utc_day()), blacklist, "address"
        )
        affected_days = collect_trade_days(batch_df)
        existing_df = totals_state.read(
            resolve_run_months(affected_days), batch_id
        ).filter(col("day").isin(affected_days))
        daily_totals_df = materialize(
            incoming_df.withColumn("changed", lit(True))
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*_WALLET_DAY_KEY)
            .agg(
                *[F.sum(name).alias(name) for name in TOTAL_COLUMNS],
                F.max("changed").alias("changed"),
            )
            .withColumn("month", trunc("day", "month"))
        )
        # Sort by day so later batches can use data skipping to avoid reading unaffected days.
        totals_state.upsert(
            daily_totals_df.filter("changed").sortWithinPartitions("day"), batch_id
        )
        side_columns = [
            col(name).alias(side)
            for name, side in zip(TOTAL_COLUMNS, ("buyer", "seller"))
        ]
        side_totals_df = daily_totals_df.unpivot(
            list(_WALLET_DAY_KEY), side_columns, "side", "total_usd"
        )
        sort_keys = [*descending_sort_keys(side_totals_df, "total_usd"), "address"]
        leaderboards.upsert(
            top_k(side_totals_df, ["day", "side"], sort_keys, WHALES_PER_SIDE), batch_id
        )

    return [
        start(
            trades.writeStream.foreachBatch(process_batch),
            warehouse,
            "daily_whales",
            every,
        )
    ]


def market_windows_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the table of sliding-window aggregates per market."""
    return KeyedTable(
        spark, f"{warehouse}/market_windows", _WINDOWS, ["market", "window_start"]
    )


def too_late_trades_table(spark: SparkSession, warehouse: str) -> PartitionedTable:
    """Return the table of trades excluded from the windows for exceeding ``MAX_LOAD_DELAY``."""
    return PartitionedTable(spark, f"{warehouse}/too_late_trades", TRADES)


def start_market_windows(
    trades: DataFrame, warehouse: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start streams that maintain each market's volume over six-hour windows sliding hourly.

    Trades loaded too late go to a separate table. Lateness is based on each trade's ``loaded_at``
    rather than a watermark, which would make the result depend on arrival order.
    """
    spark = trades.sparkSession
    is_too_late = col("loaded_at") > shift_timestamp("block_time", MAX_LOAD_DELAY)
    windows_df = (
        trades.filter(~is_too_late)
        .groupBy("market", window("block_time", "6 hours", "1 hour"))
        .agg(
            count("*").alias("trade_count"),
            total("amount_usd").alias("volume_usd"),
            F.max("amount_usd").alias("max_usd"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
    upsert = market_windows_table(spark, warehouse).upsert
    windows_writer = windows_df.writeStream.outputMode("update").foreachBatch(upsert)
    late_trades_path = too_late_trades_table(spark, warehouse).path
    late_trades_writer = (
        trades.filter(is_too_late)
        .writeStream.format("parquet")
        .option("path", late_trades_path)
    )
    return [
        start(windows_writer, warehouse, "market_windows", every),
        start(late_trades_writer, warehouse, "too_late_trades", every),
    ]


def token_owners_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the table of each token's latest buyer and sale price."""
    return KeyedTable(spark, f"{warehouse}/token_owners", _TOKEN_OWNERS, TOKEN_KEYS)


def start_token_owners(
    trades: DataFrame, warehouse: str, every: str | None = None
) -> list[StreamingQuery]:
    """Start a stream that upserts the latest sale of each token.

    An older sale that arrives out of order only increments the trade count.
    """
    table = token_owners_table(trades.sparkSession, warehouse)
    sales_df = trades.filter(all_not_null(*TOKEN_KEYS, "buyer")).select(
        *TOKEN_KEYS, "buyer", "block_time", "amount_usd", lit(1)
    )

    def aggregate_by_token(df: DataFrame) -> DataFrame:
        latest_sale = F.max(struct("acquired_at", "holder", "paid_usd")).alias("latest")
        tokens_df = df.groupBy(*TOKEN_KEYS).agg(
            latest_sale, F.sum("trade_count").alias("trade_count")
        )
        return tokens_df.select(*TOKEN_KEYS, "latest.*", "trade_count")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            aggregate_by_token(batch_df.toDF(*_TOKEN_OWNERS.names))
        )
        existing_df = table.read(
            before=batch_id, matching=incoming_df.select(*TOKEN_KEYS)
        )
        table.upsert(aggregate_by_token(incoming_df.unionByName(existing_df)), batch_id)

    return [
        start(
            sales_df.writeStream.foreachBatch(process_batch),
            warehouse,
            "token_owners",
            every,
        )
    ]


def query_stream_daily_whales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trades as a stream and return the daily leaderboards."""
    warehouse = new_scratch_path(spark, "warehouse")
    trades = replay_input(spark, data_dir, "trades")
    await_queries(
        start_daily_whales(trades, read_input(spark, data_dir, "blacklist"), warehouse)
    )
    return leaderboards_table(spark, warehouse).read()


def query_stream_market_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trades as a stream and return each market's sliding-window aggregates."""
    warehouse = new_scratch_path(spark, "warehouse")
    await_queries(
        start_market_windows(replay_input(spark, data_dir, "trades"), warehouse)
    )
    return market_windows_table(spark, warehouse).read()


def query_stream_token_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trades as a stream and return each token's latest buyer and sale price."""
    warehouse = new_scratch_path(spark, "warehouse")
    await_queries(
        start_token_owners(replay_input(spark, data_dir, "trades"), warehouse)
    )
    return token_owners_table(spark, warehouse).read()
