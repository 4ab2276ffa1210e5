"""Collection recommendations for regular buyers, based on purchases by similar buyers.

Buyers and collections are co-clustered on the bipartite purchase graph, with the cluster ID in the
``taste`` column. Buyers and collections are alternately reassigned to the cluster that maximises
modularity, until convergence (Barber, 2007). Each cluster then ranks collections by how many of
its buyers bought them.

No cross join of buyers and collections is needed. For a buyer that owns ``n`` collections, the top
ten new ones are within the first ``n + 10`` of its cluster's ranking or of the popularity ranking.
Reading only those gives the exact result at a cost linear in the number of purchases. To keep
shuffles small, buyers are keyed by numeric ID and collections by popularity rank until the
recommendations are written.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnull,
    lit,
    log2,
    sequence,
    struct,
    xxhash64,
)

from spyhop.functions.money import total
from spyhop.models.quality import report_metrics, with_age
from spyhop.scale.joins import GroupAggregates, join_group_aggregates, join_lookup
from spyhop.scale.lineage import (
    materialize,
    materialize_as_table,
    materialize_with_metrics,
)
from spyhop.scale.numbering import HashIdEncoder
from spyhop.scale.ordered import order_within_groups, row_number
from spyhop.scale.ranking import rank_all, top_k
from spyhop.schemas import CONTRACT
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_input
from spyhop.sources.tables import publish

HELD_OUT_DAYS = 14
MIN_COLLECTIONS = 3
NUM_RECOMMENDATIONS = 10
# Clustering has converged once a pass improves modularity by less than this.
TOLERANCE = 0.002

PURCHASE_KEY = ["address", "popularity"]


def _rank_by_popularity(
    interactions: DataFrame, contract_encoder: HashIdEncoder
) -> GroupAggregates:
    """Return each ``collection``'s contract and ``popularity`` rank by training-period buyers."""
    counts = interactions.groupBy("collection").agg(
        count_if(col("trades") > 0).alias("buyers"), count("*").alias("size")
    )
    decoded = counts.filter("buyers > 0").join(
        contract_encoder.table("collection", CONTRACT), "collection"
    )
    single_group = decoded.withColumn("list", lit("all"))
    ranked = rank_all(single_group, ["list"], CONTRACT, {"popularity": "buyers"})
    return GroupAggregates(ranked.drop("list"), ["collection"], "size")


def _assign_clusters(
    edges: DataFrame,
    neighbors: DataFrame,
    neighbor_col: str,
    node_col: str,
    total_weight: int,
) -> tuple[DataFrame, float]:
    """Return each node's best cluster, given those of ``neighbors``, and the new modularity."""
    volumes = neighbors.groupBy("taste").agg(
        F.sum("degree").alias("volume"), count("*").alias("size")
    )
    neighbor_clusters = join_group_aggregates(
        neighbors, volumes, ["taste"], "size"
    ).drop("size")
    degree = col(f"{node_col}_degree").alias("degree")
    gain = (col("weight") - col("degree") * (col("volume") / total_weight)).alias(
        "surplus"
    )
    assignments, metrics = materialize_with_metrics(
        materialize_as_table,
        join_group_aggregates(edges, neighbor_clusters, [neighbor_col], "degree")
        .groupBy(node_col, degree, "taste", "volume")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(node_col, "degree")
        .agg(F.max(struct(gain, "taste")).alias("best")),
        surplus=total(col("best.surplus").cast("decimal(28,6)")),
    )
    return (
        assignments.select(node_col, "degree", "best.taste"),
        float(metrics["surplus"]) / total_weight,
    )


def cluster_buyers(purchases: DataFrame, contracts: DataFrame) -> DataFrame:
    """Assign each ``address`` a cluster (``taste``), starting from one cluster per collection."""
    # Log-scale the weights so repeat purchases count for more but high-volume bots don't dominate.
    edges = purchases.select(*PURCHASE_KEY, (floor(log2("trades")) + 1).alias("weight"))
    for node_col in PURCHASE_KEY:
        degrees = edges.groupBy(node_col).agg(
            F.sum("weight").alias(f"{node_col}_degree")
        )
        edges = join_group_aggregates(edges, degrees, [node_col], f"{node_col}_degree")
    edges, metrics = materialize_with_metrics(
        materialize_as_table, edges, whole=total("weight")
    )
    total_weight = max(metrics["whole"], 1)
    prev_modularity = -1.0
    degrees = edges.selectExpr("popularity", "popularity_degree AS degree").distinct()
    initial_clusters = contracts.select("popularity", xxhash64(CONTRACT).alias("taste"))
    collections = degrees.join(initial_clusters, "popularity")
    while True:
        buyers, modularity = _assign_clusters(
            edges, collections, "popularity", "address", total_weight
        )
        if modularity < prev_modularity + TOLERANCE:
            return buyers.drop("degree")
        collections, prev_modularity = _assign_clusters(
            edges, buyers, "address", "popularity", total_weight
        )


def score_candidates(purchases: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each regular buyer's unowned candidates for ranking by ``score`` or ``popularity``.

    ``purchases`` counts ``trades`` per ``address`` and collection, with collections keyed by
    ``popularity`` rank. ``contracts`` maps each rank to its contract.
    """
    owned_counts = purchases.groupBy("address").agg(count("*").alias("owned"))
    clusters = cluster_buyers(purchases, contracts)
    buyers = GroupAggregates(
        clusters.join(owned_counts, "address"), ["address"], "owned"
    )
    scores = (
        buyers.join(purchases)
        .groupBy("taste", "popularity")
        .agg(count("*").alias("score"))
    )
    rankings = order_within_groups(
        materialize(scores), ["taste"], [desc("score"), "popularity"]
    )
    candidate_rank = explode(sequence(lit(1), col("owned") + NUM_RECOMMENDATIONS))
    buyer_ranks = buyers.figures.filter(col("owned") >= MIN_COLLECTIONS).withColumn(
        "nth", candidate_rank
    )
    cluster_candidates = join_lookup(
        buyer_ranks, rankings.add(nth=row_number()).rows(), ["taste", "nth"]
    )
    popular_candidates = buyer_ranks.filter(col("nth") <= contracts.count()).select(
        "address", col("nth").alias("popularity"), lit(0).alias("score")
    )
    return (
        cluster_candidates.select(*PURCHASE_KEY, "score")
        .unionByName(popular_candidates)
        .unionByName(purchases.select(*PURCHASE_KEY), allowMissingColumns=True)
        .groupBy(*PURCHASE_KEY)
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .filter(~col("is_owned"))
        .drop("is_owned")
    )


def collection_recommendations(trades: DataFrame, model_dir: str) -> DataFrame:
    """Write and return the top ten new collections for each regular buyer.

    The last two weeks are held out from training, and ``hit`` marks recommendations bought in
    that period. The hit count is reported against a most-popular baseline.
    """
    is_held_out = col("age") < HELD_OUT_DAYS
    purchases = with_age(trades).dropna(subset=["buyer", CONTRACT])
    buyer_encoder, contract_encoder = (
        HashIdEncoder(purchases.select(name)) for name in ("buyer", CONTRACT)
    )
    interactions = materialize_as_table(
        contract_encoder.encode(buyer_encoder.encode(purchases, "buyer"), CONTRACT)
        .groupBy(col("buyer").alias("address"), col(CONTRACT).alias("collection"))
        .agg(count_if(~is_held_out).alias("trades"), bool_or(is_held_out).alias("hit"))
    )
    popularity = _rank_by_popularity(interactions, contract_encoder)
    ranks = popularity.figures.select("popularity", CONTRACT)
    interactions = materialize_as_table(
        popularity.join(interactions).select(*PURCHASE_KEY, "trades", "hit")
    )
    candidates = score_candidates(
        interactions.filter(col("trades") > 0).drop("hit"), ranks
    )
    hits = interactions.filter("hit").drop("trades")
    candidates = materialize_as_table(
        candidates.join(hits, PURCHASE_KEY, "left").fillna(False)
    )

    def recommend(*order_by: Column | str) -> DataFrame:
        return top_k(candidates, ["address"], order_by, NUM_RECOMMENDATIONS).select(
            *PURCHASE_KEY, "place", "hit"
        )

    top_ranked = materialize_as_table(
        buyer_encoder.decode(recommend(desc("score"), "popularity"), "address")
    )
    top_ranked = join_lookup(top_ranked, ranks, ["popularity"]).select(
        "address", "place", CONTRACT, "hit"
    )
    recommendations = publish(top_ranked, f"{model_dir}/suggestions")
    baseline = recommend("popularity").select(col("hit").alias("baseline_hit"))
    report_metrics(
        recommendations.unionByName(baseline, allowMissingColumns=True),
        model_dir,
        hits=count_if("hit"),
        baseline_hits=count_if("baseline_hit"),
    )
    return recommendations


def query_collection_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten recommended collections for each regular buyer."""
    trades = read_input(spark, data_dir, "trades")
    return collection_recommendations(trades, new_scratch_path(spark, "model"))
