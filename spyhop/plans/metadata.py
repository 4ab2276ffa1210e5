"""SCD Type 2 history of each collection's name, floor price and spam flag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct

from spyhop.functions.periods import is_on_days, utc_day
from spyhop.operators.holdings import get_identified_holdings
from spyhop.operators.trades import collect_distinct_dates
from spyhop.scale.lineage import materialize
from spyhop.schemas import BOOLEAN, DATE, DOUBLE, LONG, TEXT, schema
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_input
from spyhop.sources.tables import PartitionedTable, VersionedTable

TRACKED_COLUMNS = ("collection_name", "floor_price", "is_spam")
DAILY_STATES = schema(
    contract_address=TEXT,
    collection_name=TEXT,
    floor_price=DOUBLE,
    is_spam=BOOLEAN,
    day=DATE,
)
VERSIONS = schema(
    contract_address=TEXT,
    version=LONG,
    collection_name=TEXT,
    floor_price=DOUBLE,
    is_spam=BOOLEAN,
    valid_from=DATE,
    valid_to=DATE,
)


def build_daily_states(snapshots: DataFrame) -> DataFrame:
    """Return one row per collection and day, resolving conflicts with each column's maximum."""
    grouped = get_identified_holdings(snapshots).groupBy("contract_address", "day")
    return grouped.agg(*[F.max(name).alias(name) for name in TRACKED_COLUMNS])


def merge_scd2_versions(versions: DataFrame, states: DataFrame) -> DataFrame:
    """Merge later ``states`` into ``versions``; each change closes a version and opens the next."""
    existing_states = versions.select(
        "contract_address", col("valid_from").alias("day"), *TRACKED_COLUMNS
    )
    all_states = existing_states.unionByName(states)
    # With at most one row per collection and day, window size is independent of holder count.
    window = Window.partitionBy("contract_address").orderBy("day")
    state = struct(*TRACKED_COLUMNS)
    return (
        all_states.withColumn("changed", ~state.eqNullSafe(lag(state).over(window)))
        .filter("changed")
        .select(
            "contract_address",
            row_number().over(window).alias("version"),
            *TRACKED_COLUMNS,
            col("day").alias("valid_from"),
            lead("day").over(window).alias("valid_to"),
        )
    )


def merge_collection_metadata(snapshots: DataFrame, warehouse: str) -> DataFrame:
    """Merge complete daily holdings snapshots into the SCD2 table and return all versions.

    Daily states are persisted and versions are recomputed from the earliest day in the batch, so
    the merge is idempotent and days may arrive out of order.
    """
    spark = snapshots.sparkSession
    versions_table = VersionedTable(spark, f"{warehouse}/collection_metadata", VERSIONS)
    states_table = PartitionedTable(
        spark, f"{warehouse}/collection_states", DAILY_STATES, ["day"]
    )
    states = materialize(build_daily_states(snapshots))
    if days := collect_distinct_dates(states, col("day")):
        states_table.replace(states, day=days)
        prior_versions = versions_table.read().filter(col("valid_from") < days[0])
        versions_table.publish(
            merge_scd2_versions(
                prior_versions, states_table.read().filter(col("day") >= days[0])
            )
        )
    return versions_table.read()


def query_collection_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all but the latest day, merge that day incrementally and return the SCD2 history."""
    history = read_input(spark, data_dir, "holding_history")
    days = collect_distinct_dates(history, utc_day("data_created_at"))
    is_latest = is_on_days("data_created_at", days[-1:])
    warehouse = new_scratch_path(spark, "warehouse")
    merge_collection_metadata(history.filter(~is_latest), warehouse)
    return merge_collection_metadata(history.filter(is_latest), warehouse)
