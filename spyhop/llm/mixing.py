"""Mix data sources to target weights, with exact word budgets.

A source's budget consists of full epochs plus a remainder. For the remainder, its documents are
ordered by a seeded hash, and prefix sums of their word counts locate the cutoff word. The plan
therefore has one row per source, and applying it shuffles no text unless there are too many sources
to broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
)

from spyhop.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    read_table,
    text_or_empty,
    row_struct,
    words,
)
from spyhop.llm.prefix_sums import random_key, with_prefix_sum
from spyhop.scale.joins import GroupAggregates
from spyhop.scale.lineage import (
    materialize,
    materialize_as_table,
    materialize_with_metrics,
)
from spyhop.scale.ordered import order_within_groups, row_number

DEFAULT_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

Weights = Mapping[str | None, float] | Sequence[float]


def _sampling_columns(seed: int) -> list[Column]:
    """Return ``pool``, the source as a null-safe join and sort key, and the random ``order``."""
    source_key = struct(isnull("source").alias("is_null"), "source")
    return [source_key.alias("pool"), random_key(seed, "doc_id", "text").alias("order")]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        weights_df = sources.sparkSession.createDataFrame(
            [
                ((source is None, source), float(weight))
                for source, weight in weights.items()
            ],
            "pool struct<is_null: boolean, source: string>, weight double",
        )
        return sources.join(weights_df, "pool", "left").fillna(0.0, ["weight"])
    weight_index = ((col("nth") - 1) % len(values)).cast("int")
    ordered = order_within_groups(sources.withColumn("all", lit(0)), ["all"], ["pool"])
    weight = lit([float(value) for value in values])[weight_index].alias("weight")
    return ordered.add(nth=row_number()).rows().select(*sources.columns, weight)


def _with_word_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate words by weight, redistributing the excess from sources capped at ``max_epochs``."""
    sources, metrics = materialize_with_metrics(
        materialize, sources, words=F.sum("source_size")
    )
    total_budget = share * (metrics["words"] or 0)
    cap = col("source_size") * max_epochs
    allocation, prev_capped_count = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        capped_count, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if capped_count <= prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(allocation, cap.cast("double")))
        allocation = col("weight") * (total_budget - capped_words) / uncapped_weight
        prev_capped_count = capped_count


class MixingPlan:
    """Sampling plan for mixing ``docs``, which must have ``doc_id``, ``text`` and ``source``.

    ``weights`` is either a mapping from source to weight, with missing sources defaulting to 0, or
    a sequence cycled over the sources in code point order. The total budget is ``share`` times the
    corpus word count, allocated by weight. Each source is capped at ``max_epochs`` times its size,
    and the excess is redistributed to the others.

    A null source is treated as a separate source and sorts last. Sizes are word counts of the full
    text, so null and empty texts contribute nothing. Null ids are sampled like any other. Rows with
    the same id, text and source are treated identically: if the cutoff falls on them, they split
    the remaining words evenly, rounded down. Empty input produces empty output. Other columns never
    affect the plan.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights = DEFAULT_WEIGHTS,
        share: float = 1.0,
        max_epochs: int = MAX_EPOCHS,
        seed: int = 0,
    ):
        self._docs, self._seed = docs, seed
        word_count = size(words(text_or_empty())).cast("long").alias("size")
        self._sized = materialize_as_table(
            docs.select("doc_id", word_count, *_sampling_columns(seed))
        )
        sources = self._sized.groupBy("pool").agg(
            F.sum("size").alias("source_size"), count("*").alias("documents")
        )
        budgets = (
            _with_word_targets(_with_weights(sources, weights), share, max_epochs)
            .withColumn("budget", F.round("target").cast("long"))
            .withColumn("epochs", expr("budget div greatest(source_size, 1)"))
            .withColumn("remainder", col("budget") - col("epochs") * col("source_size"))
        )
        self._plan = GroupAggregates(
            budgets.join(self._cuts(budgets), "pool", "left"), ["pool"], "documents"
        )

    def _cuts(self, budgets: DataFrame) -> DataFrame:
        """Return each source's final-epoch cutoff: the sort key and the words to take at it."""
        key_totals = self._sized.groupBy("pool", "order").agg(
            F.sum("size").alias("words"), count("*").alias("copies")
        )
        prefix_sums = with_prefix_sum(key_totals, "pool", "order", col("words"))
        return (
            GroupAggregates(
                budgets.select("pool", "remainder", "documents"), ["pool"], "documents"
            )
            .join(prefix_sums)
            .withColumn("wanted", col("remainder") - col("before"))
            .filter(col("wanted").between(1, col("words")))
            .selectExpr(
                "pool", "`order` AS cut_order", "wanted div copies AS cut_words"
            )
        )

    def report(self) -> DataFrame:
        """Return each row's ``size`` and words ``taken``, with its source's size and target."""
        last_epoch_words = (
            when(col("order") < col("cut_order"), col("size"))
            .when(col("order") == col("cut_order"), least("cut_words", "size"))
            .otherwise(0)
        )
        words_taken = (col("epochs") * col("size") + last_epoch_words).alias("taken")
        with_plan = self._plan.join(self._sized)
        return with_plan.select(
            "doc_id", "size", "source_size", "target", words_taken, "pool.source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset with the input columns, one row per time a document is sampled.

        The document at each source's cutoff is truncated after the last word within the budget.
        """
        non_empty_docs = self._docs.filter(col("text").rlike(WORD_PATTERN))
        keyed = non_empty_docs.select(row_struct(), *_sampling_columns(self._seed))
        is_cutoff = (col("order") == col("cut_order")) & (col("cut_words") > 0)
        in_last_epoch = when(
            (col("order") < col("cut_order")) | is_cutoff, 1
        ).otherwise(0)
        spaced_words = regexp_extract_all(
            "row.text", lit(f"\\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
        )
        truncated_text = array_join(
            F.slice(spaced_words, 1, col("cut_words").cast("int")), ""
        )
        truncated_row = col("row").withField("text", truncated_text)
        if "n_chars" in self._docs.columns:
            length = F.length(truncated_text).cast(
                self._docs.schema["n_chars"].dataType
            )
            truncated_row = truncated_row.withField("n_chars", length)
        is_partial = (
            is_cutoff
            & (col("epoch") > col("epochs"))
            & (col("cut_words") < size(spaced_words))
        )
        return (
            self._plan.join(keyed, salt_by=["order"])
            .withColumn("times", col("epochs") + in_last_epoch)
            .filter(col("times") > 0)
            .withColumn("epoch", explode(sequence(lit(1), "times")))
            .select(when(is_partial, truncated_row).otherwise(col("row")).alias("row"))
            .select("row.*")
        )


def query_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, cycling weights 5, 2, 1 over the sources."""
    return MixingPlan(read_table(spark, data_dir, "documents")).report()
