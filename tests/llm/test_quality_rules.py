"""Test text statistics, fixed quality rules, and decision lists learned from labels."""

from collections import Counter
from random import Random

from pyspark.sql.functions import expr, lit, pmod, xxhash64

from spyhop.llm.decision_list import learn_decision_list
from spyhop.llm.quality_rules import (
    drop_low_quality,
    evaluate_quality,
    query_quality_rules,
    sample_labels,
    compute_text_statistics,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.builders import (
    create_corpus_df,
    make_documents,
    make_edge_case_documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
    write_corpus,
)

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def create_labels_df(spark, *rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def brute_force_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark, sample_dir):
    rng = Random(0)
    repetitive_texts = [
        " ".join(rng.choices(["a", "a", "#\n"], k=length)) for length in range(70)
    ]
    rows = (
        make_edge_case_documents()
        + read_sample_rows(sample_dir)
        + make_documents(repetitive_texts)
    )
    stats_df = compute_text_statistics(
        with_conflicting_columns(create_corpus_df(spark, rows), "counts", "n_words")
    )
    expected = [(row["doc_id"], *brute_force_counts(row["text"])) for row in rows]
    assert_same_rows(collect_sorted_rows(stats_df, "doc_id", *COUNT_COLUMNS), expected)


def test_only_fixed_rules_apply_without_labels(spark):
    repeated_text = f"{prose(1, 9)} {prose(1, 9)}"
    texts = [
        prose(2, 19),
        prose(2, 20),
        f"{repeated_text} {prose(3, 41)}",
        f"{repeated_text} {prose(3, 42)}",
        None,
    ]
    evaluated_df = evaluate_quality(
        create_corpus_df(spark, make_documents(texts)), create_labels_df(spark)
    )
    assert [
        is_kept for _, is_kept in collect_sorted_rows(evaluated_df, "doc_id", "kept")
    ] == [False, True] * 2 + [False]


def test_learns_conjunctions_from_noisy_labels(spark):
    x, y, z, noise = (pmod(xxhash64("id", lit(n)), lit(100)) for n in range(4))
    features_df = spark.range(6000).select(
        "id", x.alias("x"), y.alias("y"), z.alias("z")
    )
    true_label = expr("x > 60 AND y <= 30 OR z > 90")
    model = learn_decision_list(
        features_df.filter("id < 4000"), ["x", "y", "z"], true_label != (noise < 3)
    )
    rule_features = sorted(
        sorted({condition.feature for condition in rule}) for rule in model.rules
    )
    assert rule_features == [["x", "y"], ["z"]]
    assert (
        features_df.filter("id >= 4000")
        .filter(model.first_match().isNotNull() != true_label)
        .count()
        < 20
    )


def test_rules_generalize_to_holdout_documents(spark, larger_sample_dir, tmp_path):
    labels = [
        (r["doc_id"], r["quality"])
        for r in read_sample_rows(larger_sample_dir, "labels")
    ]
    data_dir = write_corpus(tmp_path, read_sample_rows(larger_sample_dir), labels[::2])
    evaluated_df = query_quality_rules(spark, data_dir)
    kept_by_id = dict(
        collect_sorted_rows(evaluated_df.filter("NOT base_failed"), "doc_id", "kept")
    )
    holdout = [
        (doc_id, quality) for doc_id, quality in labels[1::2] if doc_id in kept_by_id
    ]
    low_quality_kept, clean_kept = (
        [kept_by_id[i] for i, quality in holdout if quality == label]
        for label in (0, 1)
    )
    assert sum(clean_kept) >= 0.99 * len(clean_kept)
    assert sum(low_quality_kept) < 0.1 * len(low_quality_kept)


def test_label_sample_is_bounded_deterministic_and_valid(spark):
    docs_df = spark.range(0, 3000, 2).toDF("doc_id")
    labels_df = spark.range(3000).selectExpr(
        "id AS doc_id", "nullif(id % 3, 2) AS quality"
    )
    valid_labels = [
        (doc_id, doc_id % 3) for doc_id in range(0, 3000, 2) if doc_id % 3 < 2
    ]
    assert (
        collect_sorted_rows(sample_labels(docs_df, labels_df, len(valid_labels)))
        == valid_labels
    )
    sample = collect_sorted_rows(sample_labels(docs_df, labels_df, 100))
    assert len(sample) == 100 and set(sample) < set(valid_labels)
    assert (
        collect_sorted_rows(
            sample_labels(docs_df.union(docs_df), labels_df.repartition(5), 100)
        )
        == sample
    )


def test_rules_learned_from_sample_filter_all_rows_without_shuffle(
    spark, as_if_large, tmp_path, capsys
):
    texts = [prose(i) if i % 3 else prose(i).replace(" ", " ### ") for i in range(300)]
    data_dir = write_corpus(tmp_path, make_documents(texts))
    labels_df = create_labels_df(spark, *[(i, int(i % 3 > 0)) for i in range(200)])
    filtered_df = drop_low_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet"), labels_df, 60
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (i,) for i in range(300) if i % 3
    ]
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == 1 and "Exchange" not in plan and "Python" not in plan
    )


def test_handles_edge_case_rows_and_labels(spark, at_any_size):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, make_edge_case_documents()), "kept", "quality"
    )
    labels_df = create_labels_df(spark, (None, 0), (4, None), (5, 1), (5, 1), (77, 0))
    filtered_df = drop_low_quality(
        docs_df, with_conflicting_columns(labels_df, "n_words")
    )
    assert filtered_df.columns == docs_df.columns
    expected = [
        (row["doc_id"],)
        for row in make_edge_case_documents()
        if len(split_words(row["text"])) >= 20
    ]
    assert_same_rows(collect_sorted_rows(filtered_df, "doc_id"), expected)


def test_empty_input_returns_empty_result(spark):
    assert (
        drop_low_quality(
            create_corpus_df(spark, []), create_labels_df(spark, (1, 0))
        ).collect()
        == []
    )
