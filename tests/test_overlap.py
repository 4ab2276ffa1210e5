"""Tests for portfolio similarity recall, candidate pruning and pair generation in large groups."""

from fractions import Fraction
from itertools import combinations
from random import Random

from pyspark.sql.functions import col, explode, expr, lit, pmod, when, xxhash64

from spyhop.reports.overlap import find_candidate_pairs, similar_portfolios
from spyhop.scale.joins import generate_group_pairs
from tests.builders import create_input_df, holding
from tests.compare import collect_sorted_rows


def test_recall_against_brute_force(spark):
    rng, portfolios = Random(0), {}
    for cluster_id in range(100):
        contract_pool = rng.sample(range(500), 22)
        portfolios |= {
            f"{cluster_id}-{n}": set(rng.sample(contract_pool, 17)) for n in range(5)
        }
    expected = {
        (wallet_a, wallet_b, len(portfolios[wallet_a] & portfolios[wallet_b]))
        for wallet_a, wallet_b in combinations(sorted(portfolios), 2)
        if len(portfolios[wallet_a] & portfolios[wallet_b]) >= 14
    }
    rows = [
        holding(wallet, str(c))
        for wallet, contracts in portfolios.items()
        for c in contracts
    ]
    result_df = similar_portfolios(create_input_df(spark, "holding_history", rows))
    actual = set(collect_sorted_rows(result_df, "wallet_a", "wallet_b", "shared"))
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 200


def test_candidate_count_scales_linearly_with_wallet_count(spark):
    def count_candidates(num_wallets: int) -> int:
        """Count candidate pairs among synthetic portfolios.

        Each wallet draws 10 of 500 contracts. Wallets are generated in pairs that differ in one draw.
        """
        df = spark.range(num_wallets).withColumn("nth", explode(lit(list(range(10)))))
        hash_key = when(col("nth") == 0, -col("id")).otherwise(expr("id div 2"))
        contract = pmod(xxhash64(hash_key, "nth"), lit(500)).alias("contract")
        portfolios_df = df.select(col("id").alias("portfolio"), contract)
        return find_candidate_pairs(portfolios_df, Fraction(7, 10)).count()

    assert 500 <= count_candidates(1000) <= 510
    assert 5000 <= count_candidates(10_000) <= 5500


def test_large_group_generates_each_pair_exactly_once(spark, at_any_size):
    df = spark.range(604).selectExpr("id", "greatest(id div 3, 199) AS wallet")
    expected = [(199, *pair) for pair in combinations(range(600), 2)]
    expected += [(200, *pair) for pair in combinations(range(600, 603), 2)]
    assert sorted(generate_group_pairs(df, ["wallet"], "id").collect()) == expected
