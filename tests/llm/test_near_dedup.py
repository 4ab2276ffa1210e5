"""Test near-duplicate connected components against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from spyhop.llm import linking
from spyhop.llm.near_dedup import (
    drop_near_duplicates,
    near_duplicate_groups,
    query_near_dedup,
)
from spyhop.llm.odd_sketch import Similarity
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.builders import (
    create_corpus_df,
    document,
    make_documents,
    make_edge_case_documents,
    prose,
    replace_words,
    read_sample_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_near_dedup(rows: list[dict]) -> list[tuple]:
    shingle_sets = {row["doc_id"]: shingles(row["text"]) for row in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return [
        (i, len(shingle_sets[i]), min(group), i == min(group))
        for i, group in groups.items()
    ]


@pytest.fixture
def still_loose(monkeypatch) -> list[int]:
    """Record, per search pass, how many members still need comparing with their entire group."""
    original_tile = linking._tile_loose_members
    counts = []

    def tile_and_record_count(members_df, *args):
        counts.append(members_df.filter("is_loose").select("node").distinct().count())
        return original_tile(members_df, *args)

    monkeypatch.setattr(linking, "_tile_loose_members", tile_and_record_count)
    return counts


def test_sketches_estimate_high_similarity_accurately():
    similarity, rmse = Similarity(), {}
    for length, true_similarity in ((304, 0.75), (384, 0.95)):
        texts = [
            prose(seed, word_count)
            for seed in range(200)
            for word_count in (404, length)
        ]
        sketches = b"".join(
            similarity.sign(pa.array(texts)).field("sketch").to_pylist()
        )
        sketches = np.frombuffer(sketches, np.uint64).reshape(len(texts), -1)
        estimates = similarity.estimate(sketches[0::2], sketches[1::2])
        assert estimates.min() > similarity.least_estimate()
        assert (
            similarity.estimate(sketches[0], sketches[2:]).max()
            < similarity.least_estimate()
        )
        rmse[true_similarity] = np.sqrt(np.mean((estimates - true_similarity) ** 2))
    assert rmse[0.75] < 0.036 and rmse[0.95] < 0.017


def test_duplicate_group_needs_one_comparison_per_member():
    comparisons = []

    def all_similar(_node, candidates):
        comparisons.extend(candidates)
        return np.ones(len(candidates), bool)

    assert not linking.find_component_roots(np.zeros(1000, bool), all_similar).any()
    assert len(comparisons) == 999


def test_query_matches_brute_force(spark, larger_sample_dir):
    expected = brute_force_near_dedup(read_sample_rows(larger_sample_dir))
    assert_same_rows(
        collect_sorted_rows(query_near_dedup(spark, larger_sample_dir)), expected
    )


def test_threshold_is_exact_and_matches_are_transitive(spark):
    texts = [prose(1, 104), prose(1, 79), prose(1, 61), prose(2, 104), prose(2, 78)]
    texts += ["One  two\n", "one TWO", "one two three", "É", "é", "", None]
    actual = collect_sorted_rows(
        near_duplicate_groups(create_corpus_df(spark, make_documents(texts))),
        *RESULT_COLUMNS,
    )
    assert [row[1] for row in actual] == [100, 75, 57, 100, 74, 1, 1, 1, 1, 1, 0, 0]
    assert [row[2] for row in actual] == [0, 0, 0, 3, 4, 5, 5, 7, 8, 9, 10, 11]


@pytest.mark.parametrize("block_bytes", [10**7, 30_000])
def test_large_groups_with_outliers_match_brute_force(spark, block_bytes):
    rng, texts = Random(0), [prose(0, 150)]
    for variant in range(400):
        parent = texts[0] if variant < 200 else rng.choice(texts)
        changed_positions = rng.sample(range(150), rng.randint(0, 7))
        texts.append(replace_words(parent, changed_positions, f"v{variant}"))
    rng.shuffle(texts)
    expected = brute_force_near_dedup(make_documents(texts))
    assert 30 < sum(is_kept for *_, is_kept in expected) < 300
    groups_df = near_duplicate_groups(
        create_corpus_df(spark, make_documents(texts)), block_bytes=block_bytes
    )
    assert_same_rows(collect_sorted_rows(groups_df, *RESULT_COLUMNS), expected)


def test_shared_boilerplate_avoids_all_pairs_comparison(spark, still_loose):
    texts = [f"{prose(0, 120)} {prose(seed, 45)}" for seed in range(1, 401)]
    texts += [replace_words(text, [130, 150]) for text in texts[:5]]
    groups_df = near_duplicate_groups(
        create_corpus_df(spark, make_documents(texts)), block_bytes=30_000
    )
    assert_same_rows(
        collect_sorted_rows(groups_df, *RESULT_COLUMNS),
        brute_force_near_dedup(make_documents(texts)),
    )
    # A few sketch blocks are compared without pruning. Only the five near-duplicate pairs are compared by text.
    sketch_pass_count, text_pass_count = still_loose
    assert sketch_pass_count < 60 and text_pass_count <= 10


def test_long_revision_chain_avoids_all_pairs_comparison(spark, still_loose):
    words = prose(0, 6150).split()
    # Each revision shifts by ten words. Skipping two puts the similarity just below the threshold.
    texts = [" ".join(words[10 * i : 10 * i + 150]) for i in range(600) if i % 100 > 1]
    texts += [replace_words(prose(1, 150), [position]) for position in range(40)]
    Random(0).shuffle(texts)
    expected = brute_force_near_dedup(make_documents(texts))
    assert sum(is_kept for *_, is_kept in expected) == 7
    groups_df = near_duplicate_groups(
        create_corpus_df(spark, make_documents(texts)), block_bytes=60_000
    )
    assert_same_rows(collect_sorted_rows(groups_df, *RESULT_COLUMNS), expected)
    assert max(still_loose) < 40


def test_handles_edge_case_rows(spark, at_any_size):
    rows = make_edge_case_documents()
    longest_text = max((row["text"] or "" for row in rows), key=len)
    duplicates = [
        document(None, prose(5)),
        document(10, prose(2)),
        document(11, f"{longest_text} end"),
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, rows + duplicates), "kept", "digest"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [None, None, -7, 1, 2, 3, 4, 5, 6, 6, 8, 9, 10, 2**63 - 1]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(create_corpus_df(spark, [])).collect() == []
