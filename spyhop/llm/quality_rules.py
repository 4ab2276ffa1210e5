"""Quality filtering by two fixed rules and a learned decision list, with built-in functions only.

The decision list is trained on a bounded sample of the labelled documents. Applying it takes a
single pass over the corpus, with no shuffle or materialization.

Statistics cover the full text, regardless of length. A null or empty text has no words, so all its
statistics are 0 and it fails the fixed rules.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    count,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spyhop.functions.parsing import evaluate_once
from spyhop.llm.corpus import (
    WORD_PATTERN,
    prevent_inlining,
    read_table,
    text_or_empty,
    row_struct,
    words,
)
from spyhop.llm.decision_list import DecisionList, learn_decision_list
from spyhop.scale.lineage import materialize_as_table, materialize_with_metrics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SYMBOL_PATTERN = "[#*$%&|<>]"
MAX_LABELS = 50_000

# Features available to rules besides the word count, as (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}
FEATURES = ("n_words", *RATIOS)


def _window_hashes(tokens: Column) -> Column:
    """Hash every sliding window by repeatedly combining the hashes of two smaller windows."""
    hashes, width = tokens, 1
    while width < WINDOW_WORDS:
        step = min(width, WINDOW_WORDS - width)
        hashes = _hash_pairs(hashes, step)
        width = width + step
    return hashes


def _hash_pairs(values: Column, step: int) -> Column:
    def hash_shifted_pairs(elements: Column) -> Column:
        pair_count = size(elements) - step
        slices = F.slice(elements, 1, pair_count), F.slice(
            elements, step + 1, pair_count
        )
        return zip_with(*slices, lambda left, right: xxhash64(left, right))

    return evaluate_once(values, hash_shifted_pairs)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by any window that occurs more than once."""
    starts = sequence(lit(1), size(tokens) - WINDOW_WORDS + 1)

    def window_at(start: Column) -> Column:
        window = concat_ws(" ", F.slice(tokens, start, WINDOW_WORDS))
        return struct(window.alias("window"), start.alias("start"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            neighbours = [get(sorted_windows, i + step)["window"] for step in (-1, 1)]
            return entry["window"].isin(neighbours)

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        new_word_counts = transform(
            sorted_starts,
            lambda start, i: least(
                start - get(sorted_starts, i - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    # Distinct hashes imply distinct windows, so most texts can skip building and sorting them.
    all_distinct = size(array_distinct(_window_hashes(tokens))) == size(starts)
    duplicate_starts = evaluate_once(
        sort_array(transform(starts, window_at)), find_duplicate_starts
    )
    return (
        when(size(tokens) <= WINDOW_WORDS, 0)
        .when(all_distinct, 0)
        .otherwise(evaluate_once(duplicate_starts, count_covered_words))
    )


def _compute_text_counts(text: Column) -> Column:
    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_stutters": size(
                F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
            ),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return zip_with(array(words(text)), array(lines_with_words), build_counts)[0]


def compute_text_statistics(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``doc_id``, ``passthrough_cols``, text counts and :data:`RATIOS` for each row."""
    ratios = {
        name: col(numerator) / greatest(col(denominator), lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    counts_df = docs.select(
        "doc_id",
        *passthrough_cols,
        prevent_inlining(_compute_text_counts(text_or_empty())).alias("counts"),
    )
    return counts_df.select("*", "counts.*").drop("counts").withColumns(ratios)


def sample_labels(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Sample the ``quality`` labels of at most ``max_labels`` documents by hashing ``doc_id``.

    Null labels and labels of unknown or null ids are ignored. If an id has several labels, the
    lowest is used.
    """
    min_labels = (
        labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna()
    )
    matched_labels = min_labels.join(docs.select("doc_id").distinct(), "doc_id")
    matched_labels, metrics = materialize_with_metrics(
        materialize_as_table, matched_labels, labels=count("*")
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter so that each task does not send its own top ``max_labels`` rows to the final merge.
    candidates = matched_labels.filter(sample_key * metrics["labels"] <= 2 * max_labels)
    return candidates.orderBy(sample_key, "doc_id").limit(max_labels)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> DecisionList:
    """Learn rules that flag documents whose ``quality`` is 0, training on :func:`sample_labels`.

    Statistics are computed only for the sample. Without usable labels, no rules are learned.
    """
    sample = broadcast(sample_labels(docs, labels, max_labels))
    examples = compute_text_statistics(
        docs.select("doc_id", "text").join(sample, "doc_id"), "quality"
    )
    return learn_decision_list(examples, FEATURES, col("quality") == 0)


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, the learned ``rule`` that flags the row if any, and ``kept``."""
    is_too_short = col("n_words") < MIN_WORDS
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    rule_results = {
        "base_failed": is_too_short | is_repetitive,
        "rule": rules.first_match(),
    }
    passes_rules = ~col("base_failed") & isnull("rule")
    return statistics.withColumns(rule_results).withColumn("kept", passes_rules)


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Return each row's statistics and rule results, training on at most ``max_labels`` ids.

    Results depend only on the text, so duplicate rows get the same result and null ids are safe.
    Other columns are ignored, whatever their names. Empty input produces empty output.
    """
    rules = learn_quality_rules(docs, labels, max_labels)
    return apply_quality_rules(compute_text_statistics(docs), rules)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Filter to the rows that pass :func:`evaluate_quality`, keeping all columns without a join."""
    rules = learn_quality_rules(docs, labels, max_labels)
    evaluated_df = apply_quality_rules(
        compute_text_statistics(docs, row_struct()), rules
    )
    return evaluated_df.filter("kept").select("row.*")


def query_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, filter result and the learned rule that flags it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(docs, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )
