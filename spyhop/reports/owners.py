"""Reports on contract ownership. Only snapshots with no missing pages are compared."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from spyhop.operators.blacklist import flag_blacklisted
from spyhop.scale.asof import join_asof_forward
from spyhop.scale.joins import join_group_aggregates
from spyhop.scale.lineage import materialize
from spyhop.schemas import CONTRACT
from spyhop.sources.inputs import read_input, read_inputs
from spyhop.sources.pages import OWNERS_SOURCE, scan_owner_pages

SNAPSHOT_KEYS = ("contract", "snapshot_no")


def get_complete_snapshots(pages: DataFrame) -> DataFrame:
    """Return the complete page chains, numbered chronologically per contract and materialized."""
    contract_window = Window.partitionBy("contract")
    complete_chains = OWNERS_SOURCE.chains(OWNERS_SOURCE.heads(pages)).filter(
        "complete"
    )
    return materialize(
        complete_chains.select(
            *OWNERS_SOURCE.chain,
            "live_pages",
            row_number().over(contract_window.orderBy("run_ts")).alias("snapshot_no"),
            lag("run_ts").over(contract_window.orderBy("run_ts")).alias("previous_run"),
            count("*").over(contract_window).cast("int").alias("snapshots"),
        )
    )


def get_reported_owners(pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the non-null owners on each snapshot's live pages, including duplicates."""
    snapshot_pages = join_group_aggregates(
        pages, snapshots, OWNERS_SOURCE.chain, "live_pages"
    )
    live_pages = snapshot_pages.filter(col("page_no") < col("live_pages"))
    owners = scan_owner_pages(live_pages).select(
        *SNAPSHOT_KEYS, col("owner_address").alias("address")
    )
    return owners.dropna()


def infer_owners_from_trades(trades: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the latest buyers of each token as of each snapshot, including duplicates.

    Only a token's last sale between two snapshots matters. Its buyers are forward-filled as the
    owners from the next snapshot until the token is sold again.
    """
    token_keys = ["contract", "token_id"]
    block_time = col("block_time")
    valid_trades = trades.select(
        col(CONTRACT).alias("contract"), "token_id", block_time, "buyer"
    ).dropna()
    snapshot_times = snapshots.selectExpr(
        "contract", "run_ts AS block_time", "snapshot_no", "snapshots"
    )
    sales = materialize(
        join_asof_forward(valid_trades, snapshot_times, ["contract"], "block_time")
        .filter(isnotnull("match"))
        .select(
            *token_keys, "match.snapshot_no", "match.snapshots", block_time, "buyer"
        )
    )
    next_sale_snapshot = lead("snapshot_no").over(
        Window.partitionBy(*token_keys).orderBy("snapshot_no")
    )
    last_sales = (
        sales.groupBy(*token_keys, "snapshot_no", "snapshots")
        .agg(F.max(block_time).alias("last_time"), count("*").alias("sales"))
        .withColumn("held_through", coalesce(next_sale_snapshot - 1, "snapshots"))
        .drop("snapshots")
    )
    return (
        join_group_aggregates(sales, last_sales, [*token_keys, "snapshot_no"], "sales")
        .filter(block_time >= col("last_time"))
        .withColumn("snapshot_no", explode(sequence("snapshot_no", "held_through")))
        .select(*SNAPSHOT_KEYS, col("buyer").alias("address"))
    )


def owner_churn(pages: DataFrame) -> DataFrame:
    """Count the owners gained, lost and retained since each contract's previous snapshot."""
    snapshots = get_complete_snapshots(pages)
    snapshot_offset = col("step")
    in_current = col("now")
    in_previous = col("before")
    counts = (
        get_reported_owners(pages, snapshots)
        .withColumn("step", explode(lit([0, 1])))
        .groupBy(
            "contract",
            (col("snapshot_no") + snapshot_offset).alias("snapshot_no"),
            "address",
        )
        .agg(
            bool_or(snapshot_offset == 0).alias("now"),
            bool_or(snapshot_offset == 1).alias("before"),
        )
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count_if(in_current).alias("owners"),
            count_if(in_current & ~in_previous).alias("gained"),
            count_if(in_previous & ~in_current).alias("lost"),
            count_if(in_current & in_previous).alias("kept"),
        )
    )
    churn_columns = [
        when(isnotnull("previous_run"), col(name)).alias(name)
        for name in ("gained", "lost", "kept")
    ]
    snapshot_counts = snapshots.join(counts, list(SNAPSHOT_KEYS), "left").fillna(0)
    return snapshot_counts.select(
        *OWNERS_SOURCE.chain, "owners", "previous_run", *churn_columns
    )


def owners_against_trades(
    pages: DataFrame, trades: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Reconcile reported and trade-inferred owners per snapshot, and count blacklisted owners."""
    snapshots = get_complete_snapshots(pages)
    reported_owners = get_reported_owners(pages, snapshots).withColumn(
        "on_page", lit(True)
    )
    inferred_owners = infer_owners_from_trades(trades, snapshots).withColumn(
        "on_page", lit(False)
    )
    owners = (
        reported_owners.unionByName(inferred_owners)
        .groupBy(*SNAPSHOT_KEYS, "address")
        .agg(
            bool_or("on_page").alias("reported"),
            (~bool_and("on_page")).alias("implied"),
        )
    )
    is_reported = col("reported")
    is_implied = col("implied")
    metric_conditions = {
        "in_both": is_reported & is_implied,
        "only_reported": ~is_implied,
        "only_implied": ~is_reported,
        "listed_owners": is_reported & col("listed"),
    }
    counts = (
        flag_blacklisted(owners, blacklist)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            ]
        )
    )
    snapshot_counts = snapshots.join(counts, list(SNAPSHOT_KEYS), "left").fillna(0)
    return snapshot_counts.select(*OWNERS_SOURCE.chain, *metric_conditions)


def query_owner_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many owners each contract gained, lost and retained between snapshots."""
    return owner_churn(read_input(spark, data_dir, "owner_pages"))


def query_owners_against_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each owner snapshot with the trade history."""
    tables = read_inputs(spark, data_dir, "owner_pages", "trades", "blacklist")
    return owners_against_trades(*tables)
