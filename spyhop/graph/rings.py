"""Wash rings: connected components of the graph of wash-trading pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spyhop.functions.money import total
from spyhop.functions.wallets import PAIR_COLUMNS
from spyhop.graph.components import connected_components
from spyhop.operators.wash import wash_groups
from spyhop.scale.joins import join_group_aggregates
from spyhop.scale.lineage import materialize, materialize_as_table
from spyhop.sources.inputs import read_input


def find_wash_rings(trades: DataFrame) -> DataFrame:
    """Return each wash trader with its ring's ID (the smallest member address) and totals."""
    sum_exprs = [total("trade_count").alias("trade_count"), total("usd").alias("usd")]
    groups = wash_groups(trades, usd=total("amount_usd"))
    edges = materialize_as_table(groups.groupBy(*PAIR_COLUMNS).agg(*sum_exprs))
    # Attribute each edge's trades to its first wallet to avoid double counting in ring totals.
    wallet_totals = edges.groupBy(col("participant1").alias("node")).agg(*sum_exprs)
    components = connected_components(edges.select(*PAIR_COLUMNS).toDF("src", "dst"))
    members = materialize(components.join(wallet_totals, "node", "left"))
    ring_aggs = {
        "ring_id": F.min("node"),
        "ring_wallets": count("*"),
        "ring_trades": total("trade_count"),
        "ring_usd": total("usd"),
    }
    rings = members.groupBy("label").agg(
        *[expr.alias(name) for name, expr in ring_aggs.items()]
    )
    wallets = members.select(col("node").alias("address"), "label")
    return join_group_aggregates(wallets, rings, ["label"], "ring_wallets").select(
        "address", *ring_aggs
    )


def query_wash_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of wallets connected by wash trades."""
    return find_wash_rings(read_input(spark, data_dir, "trades"))
