"""Tests that the Bloom filter never produces false negatives."""

import pytest

from spyhop.scale import sieve


@pytest.mark.parametrize(("max_words", "most_strangers"), [(2**20, 500), (16, 45_000)])
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, max_words, most_strangers
):
    monkeypatch.setattr(sieve, "_MAX_WORDS", max_words)
    df = spark.range(50_000)
    candidates_df, rejected_df = sieve.BloomFilter.of(
        df.filter("id % 10 = 0"), ["id"]
    ).split(df, ["id"])
    assert candidates_df.filter("id % 10 = 0").count() == 5000
    assert (
        candidates_df.count() == 50_000 - rejected_df.count() <= 5000 + most_strangers
    )
