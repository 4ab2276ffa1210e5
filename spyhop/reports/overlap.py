"""Reports on holder overlap between collections and portfolio similarity between wallets."""

from fractions import Fraction
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_min,
    array_size,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from spyhop.functions.money import safe_divide
from spyhop.operators.holdings import get_identified_holdings, exclude_spam
from spyhop.scale.joins import (
    GroupAggregates,
    join_group_aggregates,
    join_in_blocks,
    join_lookup,
    generate_group_pairs,
)
from spyhop.scale.lineage import materialize
from spyhop.scale.ranking import top_k
from spyhop.sources.inputs import read_input

# Probability that a pair exactly at the threshold shares no LSH band. It drops quickly above that.
LSH_FALSE_NEGATIVE_RATE = 0.001
# Use the longest bands that such a pair still matches with this probability, to limit false positives.
_BAND_MATCH_PROBABILITY = 0.1
_MAX_BAND_ROWS = 16


def get_distinct_holdings(history: DataFrame) -> DataFrame:
    """Return the distinct (``wallet``, ``contract``) pairs across all days, materialized."""
    holdings = get_identified_holdings(history).select(
        col("owner_address").alias("wallet"), col("contract_address").alias("contract")
    )
    return materialize(holdings.distinct())


def _with_group_count(df: DataFrame, key: str, count_col: str) -> DataFrame:
    return join_group_aggregates(
        df, df.groupBy(key).agg(count("*").alias(count_col)), [key], count_col
    )


def _hash_portfolios(holdings: DataFrame) -> DataFrame:
    """Compute the ``size`` and 128-bit hash (``portfolio``) of each wallet's set of contracts."""
    hashes = [bit_xor(xxhash64(lit(seed), "contract")) for seed in (1, 2)]
    return holdings.groupBy("wallet").agg(
        count("*").alias("size"), concat_ws(":", *map(F.hex, hashes)).alias("portfolio")
    )


def _suffix_columns(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})


def co_held_collections(history: DataFrame, min_holders: int = 3) -> DataFrame:
    """Find pairs of non-spam collections with at least ``min_holders`` holders in common.

    A qualifying pair must have a common holder outside the ``min_holders - 1`` largest holders of
    both collections. Candidate pairs are therefore generated from the remaining holdings only, so
    a wallet that holds nearly everything generates none. Wallets with identical remaining sets are
    deduplicated and weighted by their count. The largest holders are then looked up for each
    candidate pair.
    """
    holdings = get_distinct_holdings(exclude_spam(history))
    wallet_count = holdings.select("wallet").distinct().count()
    holdings_with_size = _with_group_count(holdings, "wallet", "size").withColumn(
        "holder", struct("size", "wallet")
    )
    contract_stats = _get_largest_holders(holdings_with_size, min_holders)
    remaining_holdings = materialize(
        contract_stats.join(holdings_with_size)
        .filter(~array_contains("largest", col("holder")))
        .select("wallet", "contract")
    )
    portfolios = _hash_portfolios(remaining_holdings).groupBy("portfolio", "size")
    portfolios = portfolios.agg(
        F.min("wallet").alias("wallet"), count("*").alias("copies")
    )
    weighted_holdings = join_group_aggregates(
        remaining_holdings, portfolios.drop("portfolio"), ["wallet"], "size"
    )
    candidates = (
        generate_group_pairs(weighted_holdings, ["wallet", "copies"], "contract")
        .groupBy("contract_a", "contract_b")
        .agg(F.sum("copies").alias("paired"))
    )
    for side in "ab":
        side_stats = _suffix_columns(
            contract_stats.figures, side, "contract", "holders", "largest"
        )
        candidates = candidates.join(side_stats, f"contract_{side}")
    common_holders, holders_a, holders_b = map(
        col, ("both_holders", "holders_a", "holders_b")
    )
    return (
        _count_common_holders(candidates, holdings)
        .filter(common_holders >= min_holders)
        .select(
            "contract_a",
            "contract_b",
            common_holders,
            holders_a,
            holders_b,
            (
                safe_divide(common_holders, holders_a)
                * safe_divide(lit(wallet_count), holders_b)
            ).alias("lift"),
            safe_divide(common_holders, holders_a + holders_b - common_holders).alias(
                "jaccard"
            ),
        )
    )


def _get_largest_holders(
    holdings_with_size: DataFrame, min_holders: int
) -> GroupAggregates:
    """Return each qualifying collection's holder count and ``min_holders - 1`` largest holders."""
    largest_holders = (
        top_k(holdings_with_size, ["contract"], [desc("holder")], min_holders)
        .groupBy("contract")
        .agg(
            collect_list(when(col("place") < min_holders, col("holder"))).alias(
                "largest"
            )
        )
    )
    holder_counts = holdings_with_size.groupBy("contract").agg(
        count("*").alias("holders")
    )
    eligible_contracts = holder_counts.filter(col("holders") >= min_holders).join(
        largest_holders, "contract"
    )
    return GroupAggregates(eligible_contracts, ["contract"], "holders")


def _count_common_holders(candidates: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute ``both_holders`` as ``paired`` plus the largest holders that hold both collections."""

    def build_lookup_keys(side: str, other_side: str) -> Column:
        """Build lookup keys for the largest holders of ``side`` below ``other_side``'s size cutoff."""
        below_cutoff = F.filter(
            f"largest_{side}",
            lambda holder: holder < array_min(f"largest_{other_side}"),
        )
        contract = col(f"contract_{other_side}").alias("contract")
        return transform(
            below_cutoff, lambda h: struct(h["wallet"].alias("wallet"), contract)
        )

    pair_columns = "contract_a", "contract_b", "holders_a", "holders_b"
    known_count = col("paired") + array_size(array_intersect("largest_a", "largest_b"))
    lookup_keys = inline_outer(
        concat(build_lookup_keys("a", "b"), build_lookup_keys("b", "a"))
    )
    return (
        candidates.select(*pair_columns, known_count.alias("known"), lookup_keys)
        # Avoid skew: pairs with nothing to look up would otherwise all share a null join key.
        .withColumn("contract", coalesce("contract", "contract_a"))
        .join(holdings.withColumn("found", lit(True)), ["wallet", "contract"], "left")
        .groupBy(*pair_columns)
        .agg((F.max("known") + count("found")).alias("both_holders"))
    )


def similar_portfolios(
    history: DataFrame, threshold: Fraction = Fraction(7, 10), min_size: int = 5
) -> DataFrame:
    """Find wallet pairs whose collection sets have a Jaccard similarity of at least ``threshold``.

    Wallets with identical sets are deduplicated into one portfolio and always match each other.
    Pairs of distinct portfolios are found with MinHash LSH and then verified exactly. The expected
    fraction of missed pairs is at most ``LSH_FALSE_NEGATIVE_RATE``.
    """
    holdings = get_distinct_holdings(history)
    wallet_portfolios = GroupAggregates(
        _hash_portfolios(holdings).filter(col("size") >= min_size), ["wallet"], "size"
    )
    portfolio_contracts = materialize(
        wallet_portfolios.join(holdings).drop("wallet").distinct()
    )
    wallet_counts = wallet_portfolios.figures.groupBy("portfolio", "size").count()
    identical_pairs = wallet_counts.filter(col("count") > 1).select(
        col("portfolio").alias("portfolio_a"),
        col("portfolio").alias("portfolio_b"),
        col("size").alias("shared"),
        lit(1.0).alias("jaccard"),
    )
    similar_pairs = _find_similar_pairs(portfolio_contracts, threshold).unionByName(
        identical_pairs
    )
    wallets = wallet_portfolios.figures.select("portfolio", "wallet")
    wallets_a, wallets_b = (
        _suffix_columns(wallets, side, *wallets.columns) for side in "ab"
    )
    is_canonical_pair = (col("portfolio_a") != col("portfolio_b")) | (
        col("wallet_a") < col("wallet_b")
    )
    return (
        join_in_blocks(
            materialize(similar_pairs.join(wallets_a, "portfolio_a")),
            wallets_b,
            "portfolio_b",
        )
        .filter(is_canonical_pair)
        .select(
            least("wallet_a", "wallet_b").alias("wallet_a"),
            greatest("wallet_a", "wallet_b").alias("wallet_b"),
            "shared",
            "jaccard",
        )
    )


def find_candidate_pairs(
    portfolio_contracts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find portfolio pairs whose MinHash signatures match in at least one LSH band."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    band_sizes = range(1, _MAX_BAND_ROWS + 1)
    rows_per_band = max(
        (size for size in band_sizes if threshold**size >= _BAND_MATCH_PROBABILITY),
        default=1,
    )
    num_bands = ceil(
        log(LSH_FALSE_NEGATIVE_RATE)
        / log(max(1 - threshold**rows_per_band, LSH_FALSE_NEGATIVE_RATE))
    )
    min_hashes = [
        F.min(xxhash64("hashed", "band", lit(row))) for row in range(rows_per_band)
    ]
    buckets = materialize(
        portfolio_contracts.select("portfolio", xxhash64("contract").alias("hashed"))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("portfolio", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
    return (
        generate_group_pairs(buckets, ["bucket"], "portfolio").drop("bucket").distinct()
    )


def _find_similar_pairs(
    portfolio_contracts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the LSH candidate pairs whose exact Jaccard similarity meets ``threshold``."""
    candidates = materialize(find_candidate_pairs(portfolio_contracts, threshold))
    sizes = portfolio_contracts.select("portfolio", "size").distinct()
    for side in "ab":
        side_sizes = _suffix_columns(sizes, side, *sizes.columns)
        candidates = join_lookup(candidates, side_sizes, [f"portfolio_{side}"])

    def meets_threshold(numerator: Column, denominator: Column) -> Column:
        return numerator * threshold.denominator >= denominator * threshold.numerator

    contracts_a, contracts_b = (
        _suffix_columns(portfolio_contracts.drop("size"), side, "portfolio")
        for side in "ab"
    )
    passes_size_filter = meets_threshold(
        least("size_a", "size_b"), greatest("size_a", "size_b")
    )
    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        candidates.filter(passes_size_filter)
        .join(contracts_a, "portfolio_a")
        .join(contracts_b, ["portfolio_b", "contract"])
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
        .filter(meets_threshold(col("shared"), union_size))
        .select(
            "portfolio_a",
            "portfolio_b",
            "shared",
            safe_divide("shared", union_size).alias("jaccard"),
        )
    )


def query_co_held_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of collections held by the same whales."""
    return co_held_collections(read_input(spark, data_dir, "holding_history"))


def query_similar_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of wallets with nearly identical holdings."""
    return similar_portfolios(read_input(spark, data_dir, "holding_history"))
