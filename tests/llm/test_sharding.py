"""Test that shards are balanced by bytes, co-locate identical texts, and move little data on rebalance."""

import zlib
from collections import Counter, defaultdict

import pytest

from spyhop.llm.sharding import (
    SlotMapStore,
    assign_shards,
    rebalance_slots,
    query_sharding,
    shard_documents,
    write_shards,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.builders import (
    create_corpus_df,
    make_documents,
    make_edge_case_documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)


def assert_contiguous_positions(shard_positions: list[tuple]) -> None:
    row_counts = Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, i) for shard in sorted(row_counts) for i in range(row_counts[shard])
    ]


def assert_balanced_shards(sharded_df, shard_count: int) -> None:
    bytes_by_shard = dict(sharded_df.groupBy("shard").sum("size").collect())
    assert sorted(bytes_by_shard) == list(range(shard_count))
    assert max(bytes_by_shard.values()) <= 1.03 * min(bytes_by_shard.values())


def test_query_assigns_every_document_to_a_shard(spark, larger_sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(larger_sample_dir)
    }
    result_df = query_sharding(spark, larger_sample_dir)
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "bytes", None) for i, text in texts.items()
    ]
    actual = collect_sorted_rows(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    )
    assert_same_rows(actual, expected)
    assert_contiguous_positions(collect_sorted_rows(result_df, "shard", "slot"))
    assert_balanced_shards(result_df, 8)
    shards_by_text = defaultdict(set)
    for doc_id, shard in collect_sorted_rows(result_df, "doc_id", "shard"):
        shards_by_text[texts[doc_id]].add(shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_skewed_text_is_spread_across_shards_and_saved_in_slot_map(spark, warehouse):
    docs_df = create_corpus_df(
        spark,
        make_documents([prose(0)] * 400 + [prose(seed) for seed in range(1, 801)]),
    )
    store = SlotMapStore(spark, warehouse)
    slot_map = store.rebalance(docs_df)
    assert (store.read(), len(slot_map.spread_texts)) == (slot_map, 1)
    assert_balanced_shards(assign_shards(docs_df, slot_map), 8)
    reassigned_df = assign_shards(docs_df.repartition(7), store.read())
    assert collect_sorted_rows(reassigned_df) == collect_sorted_rows(
        assign_shards(docs_df, slot_map)
    )


def test_adding_shard_moves_little_data_and_retains_previous_version(spark, warehouse):
    docs_df = create_corpus_df(
        spark, make_documents(prose(seed, 10 + seed % 90) for seed in range(1500))
    )
    store = SlotMapStore(spark, warehouse)
    old_map = store.rebalance(docs_df, 8)
    new_map = store.rebalance(docs_df, 9)
    assert (old_map.version, new_map.version, store.read(1)) == (1, 2, old_map)
    before_df, after_df = (
        assign_shards(docs_df, slot_map) for slot_map in (old_map, new_map)
    )
    assert_balanced_shards(after_df, 9)
    assignment_pairs = zip(
        *[
            collect_sorted_rows(df, "doc_id", "size", "shard")
            for df in (before_df, after_df)
        ]
    )
    bytes_by_moved = Counter()
    for (_, size, old_shard), (_, _, new_shard) in assignment_pairs:
        bytes_by_moved[old_shard != new_shard] += size
    assert bytes_by_moved[True] <= 0.115 * bytes_by_moved.total()


def test_rebalance_moves_slots_only_when_needed():
    assert rebalance_slots([5, 4, 3, 2, 0], 2) == [0, 1, 1, 0, 0]
    assert rebalance_slots([5, 4, 3, 2], 2, [1, 0, 0, 1]) == [1, 0, 0, 1]
    assert rebalance_slots([9, 4, 3, 2], 2, [1, 0, 0, 1]) == [1, 0, 0, 0]
    assert rebalance_slots([5, 4, 3, 2], 2, [0, 1, 2, 2]) == [0, 1, 1, 0]


def test_handles_edge_case_rows(spark, warehouse, at_any_size):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, make_edge_case_documents()), "Shard", "size"
    )
    sharded_df = shard_documents(docs_df, warehouse)
    texts = [(row["doc_id"], row["text"] or "") for row in make_edge_case_documents()]
    expected = [(doc_id, len(text.encode()) + 1, "extra") for doc_id, text in texts]
    assert_same_rows(
        collect_sorted_rows(sharded_df, "doc_id", "size", "before"), expected
    )
    assert_contiguous_positions(collect_sorted_rows(sharded_df, "shard", "position"))


def test_shard_files_are_sorted_by_position(spark, tmp_path, warehouse):
    sharded_df = shard_documents(
        create_corpus_df(spark, make_documents(map(prose, range(50)))), warehouse, 2
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    files = list(tmp_path.glob("out/shard=*/*.parquet"))
    positions_by_file = [
        [row["position"] for row in spark.read.parquet(str(file)).collect()]
        for file in files
    ]
    assert sum(map(len, positions_by_file)) == 50
    assert all(
        positions == list(range(positions[0], positions[-1] + 1))
        for positions in positions_by_file
    )


def test_empty_input_returns_empty_result(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        SlotMapStore(spark, warehouse).read()
    assert shard_documents(create_corpus_df(spark, []), warehouse).collect() == []
