"""Streaming queries over trade feed responses: trade ingestion and credential usage metering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from spyhop.operators.usage import has_quota, response_charges, with_running_usage
from spyhop.plans.ingest import TradeWarehouse
from spyhop.scale.lineage import materialize
from spyhop.schemas import INT, LONG, TEXT, TIMESTAMP, TRADE, schema
from spyhop.session import new_scratch_path
from spyhop.sources.feed import is_successful_response
from spyhop.sources.inputs import read_input
from spyhop.streaming.keyed import KeyedTable
from spyhop.streaming.runner import await_queries, replay_input, start

_CHARGES = schema(
    response_id=LONG, address=TEXT, fetched_at=TIMESTAMP, status=INT, charge=LONG
)
_METER = schema(
    address=TEXT,
    responses=LONG,
    refused=LONG,
    charge=LONG,
    usage=LONG,
    exhausted_at=TIMESTAMP,
)


def start_ingest_trades(
    responses: DataFrame, warehouse: str, every: str | None = None
) -> list[StreamingQuery]:
    """Load responses into the :class:`TradeWarehouse` as they arrive.

    The warehouse tracks loaded responses, so it ignores late duplicates and replayed batches.
    """
    trade_warehouse = TradeWarehouse(responses.sparkSession, warehouse)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        trade_warehouse.load(batch_df)

    return [
        start(
            responses.writeStream.foreachBatch(load_batch),
            warehouse,
            "ingest_trades",
            every,
        )
    ]


def usage_meter_table(spark: SparkSession, warehouse: str) -> KeyedTable:
    """Return the usage meter table, with one row per ledger credential that has been used."""
    return KeyedTable(spark, f"{warehouse}/usage_meter", _METER, ["address"])


def start_usage_meter(
    responses: DataFrame, ledger: DataFrame, warehouse: str, every: str | None = None
) -> list[StreamingQuery]:
    """Track each credential's usage and the time at which it exhausted its quota.

    A late response can make that time earlier, so all charges are retained, and usage for the
    credentials in each micro-batch is recomputed from their full charge history.
    """
    spark = responses.sparkSession
    charges_table = KeyedTable(
        spark,
        f"{warehouse}/metered_responses",
        _CHARGES,
        ["response_id"],
        bucket_by=["address"],
    )
    meter_table = usage_meter_table(spark, warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_charges = materialize(
            response_charges(batch_df).join(ledger, "address", "left_semi")
        )
        charges_table.upsert(new_charges, batch_id)
        charge_history = materialize(
            charges_table.read(matching=new_charges.select("address").distinct())
        )
        exhausts_quota = has_quota("before_usage") & ~has_quota("after_usage")
        usage = with_running_usage(charge_history, ledger).groupBy("address")
        usage = usage.agg(
            count("*").alias("responses"),
            count_if(~is_successful_response()).alias("refused"),
            F.sum("charge").alias("charge"),
            max_by("after_usage", struct("fetched_at", "response_id")).alias("usage"),
            F.min(when(exhausts_quota, col("fetched_at"))).alias("exhausted_at"),
        )
        meter_table.upsert(usage, batch_id)

    return [
        start(
            responses.writeStream.foreachBatch(process_batch),
            warehouse,
            "usage_meter",
            every,
        )
    ]


def query_stream_ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the responses as a stream and return the clean trades with their response IDs."""
    warehouse = new_scratch_path(spark, "warehouse")
    await_queries(
        start_ingest_trades(replay_input(spark, data_dir, "trade_responses"), warehouse)
    )
    return (
        TradeWarehouse(spark, warehouse)
        .trades()
        .select("response_id", "row_no", *TRADE.names)
    )


def query_stream_usage_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the responses as a stream and return the usage meter."""
    warehouse = new_scratch_path(spark, "warehouse")
    responses = replay_input(spark, data_dir, "trade_responses")
    await_queries(
        start_usage_meter(
            responses, read_input(spark, data_dir, "usage_ledger"), warehouse
        )
    )
    return usage_meter_table(spark, warehouse).read()
