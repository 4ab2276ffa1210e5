"""Maintain the trade feed's usage ledger and report quota usage per response."""

from pyspark.sql import DataFrame, SparkSession

from spyhop.operators.usage import (
    QUOTA,
    RESERVE,
    response_charges,
    usage_ledger,
    with_running_usage,
)
from spyhop.scale.lineage import materialize
from spyhop.schemas import LONG, TEXT, TIMESTAMP, schema
from spyhop.session import new_scratch_path
from spyhop.sources.feed import decode_responses, deduplicate_responses
from spyhop.sources.inputs import read_inputs
from spyhop.sources.tables import PartitionedTable, publish

CHARGES = schema(response_id=LONG, address=TEXT, fetched_at=TIMESTAMP, charge=LONG)


def get_charges_table(spark: SparkSession, warehouse: str) -> PartitionedTable:
    """Return the charges table, which has one row per charged response."""
    return PartitionedTable(spark, f"{warehouse}/usage_charges", CHARGES)


def update_usage_ledger(
    opening_ledger: DataFrame,
    responses: DataFrame,
    warehouse: str,
    quota: int = QUOTA,
    reserve: int = RESERVE,
) -> DataFrame:
    """Record the charges for a batch of responses, then publish and return the updated ledger.

    The ledger is recomputed as ``opening_ledger`` plus all recorded charges, deduplicated by
    response ID. Pass the same opening ledger with every batch to keep the update idempotent.
    """
    charges_table = get_charges_table(opening_ledger.sparkSession, warehouse)
    charges_table.insert_if_absent(response_charges(responses), "response_id")
    ledger = usage_ledger(opening_ledger, charges_table.read(), quota, reserve)
    return publish(ledger, f"{warehouse}/usage_ledger")


def ingest_run_report(
    opening_ledger: DataFrame, responses: DataFrame, warehouse: str
) -> DataFrame:
    """Publish one row per response with its outcome, row counts and quota usage.

    Running usage is ``opening_ledger`` plus the charges for responses fetched earlier, whether in
    this batch or already recorded in the warehouse. Responses fetched later do not affect it.
    """
    current_batch = materialize(
        deduplicate_responses(decode_responses(responses).drop("body", "rows"))
    )
    stored_charges = get_charges_table(opening_ledger.sparkSession, warehouse).read()
    other_batches = stored_charges.join(current_batch, "response_id", "left_anti")
    all_charges = current_batch.unionByName(other_batches, allowMissingColumns=True)
    report = with_running_usage(all_charges, opening_ledger).dropna(subset="outcome")
    report = report.select(
        "response_id",
        "address",
        "owner",
        "outcome",
        "rows_before",
        "rows_after",
        "charge",
        "before_usage",
        "after_usage",
    )
    return publish(report, f"{warehouse}/ingest_run_report")


def query_update_usage_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the charges for the landed responses and return the stored ledger."""
    opening_ledger, responses = read_inputs(
        spark, data_dir, "usage_ledger", "trade_responses"
    )
    return update_usage_ledger(
        opening_ledger, responses, new_scratch_path(spark, "warehouse")
    )


def query_ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the ingestion report for all landed responses."""
    opening_ledger, responses = read_inputs(
        spark, data_dir, "usage_ledger", "trade_responses"
    )
    return ingest_run_report(
        opening_ledger, responses, new_scratch_path(spark, "warehouse")
    )
