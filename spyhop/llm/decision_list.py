"""Decision lists learned by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995).

A rule is a conjunction of threshold conditions. It is grown one condition at a time on two thirds
of the examples, then pruned to the prefix that scores best on the remaining third. The examples it
covers are removed before the next rule is grown. All counts are Spark aggregations over the full
dataset; the driver only collects a histogram with at most 90 bins per feature and power of ten.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import isclose, log2

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    log10,
    pmod,
    rint,
    when,
    xxhash64,
)

from spyhop.scale.lineage import materialize_as_table, materialize_with_metrics

MIN_COVERAGE = 0.002
MIN_PRECISION = 0.7

_MIN_EXAMPLES = 2


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    operator: str
    threshold: float

    def __str__(self) -> str:
        return f"`{self.feature}` {self.operator} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(map(str, rule)) or "true"


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A row is flagged by its first matching rule, if there is one."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Build a Spark SQL ``CASE`` that returns the text of the first matching rule, or null."""
        cases = [
            f"WHEN {rule} THEN '{rule.replace('`', '')}'"
            for rule in map(_rule_to_sql, self.rules)
        ]
        return "\n".join(["CASE", *cases, "END"]) if cases else "CAST(NULL AS STRING)"

    def first_match(self) -> Column:
        """Return the :meth:`sql` expression as a Column."""
        return expr(self.sql())


def _bin_feature(feature: str) -> Column:
    """Round a feature to two significant digits, which bins any scale without scanning the data."""
    value = col(feature).cast("double")
    bin_width = F.pow(10.0, floor(log10(F.abs(value))) - 1)
    return (
        when(value != 0, rint(value / bin_width) * bin_width)
        .otherwise(0.0)
        .alias(feature)
    )


def _candidate_splits(
    bins: Sequence[Row], min_flagged: float
) -> Iterator[tuple[float, Condition]]:
    """Yield ``(score, condition)`` for splits at the midpoints of one feature's adjacent bins.

    The score is the FOIL gain times ``1 + margin``, where the margin is the gap between the two
    bins as a fraction of the distance between the means on either side. With few labels, many
    features separate the classes by chance, so the margin favours splits that will generalise.
    """
    total_flagged = sum(row["flagged"] for row in bins)
    total_rows = sum(row["rows"] for row in bins)
    total_sum = sum(row["value"] * row["rows"] for row in bins)
    flagged_below = rows_below = sum_below = 0
    for lower, upper in pairwise(bins):
        low, high = lower["value"], upper["value"]
        flagged_below = flagged_below + lower["flagged"]
        rows_below = rows_below + lower["rows"]
        sum_below += low * lower["rows"]
        if isclose(low, high):
            continue
        mean_above = (total_sum - sum_below) / (total_rows - rows_below)
        margin = (high - low) / (mean_above - sum_below / rows_below)
        counts_by_operator = {
            "<=": (flagged_below, rows_below),
            ">": (total_flagged - flagged_below, total_rows - rows_below),
        }
        for operator, (positives, covered) in counts_by_operator.items():
            if positives >= min_flagged:
                gain = positives * log2(
                    positives / covered * total_rows / total_flagged
                )
                yield gain * (1 + margin), Condition(
                    lower["feature"], operator, (low + high) / 2
                )


def _grow_rule(
    examples: DataFrame, features: Sequence[str], min_flagged: float
) -> Rule:
    """Greedily add the best condition while its score exceeds its description length in bits."""
    rule = ()
    while True:
        histogram = (
            examples.filter(_rule_to_sql(rule))
            .unpivot("_flagged", list(features), "feature", "value")
            .groupBy("feature", "value")
            .agg(count_if("_flagged").alias("flagged"), count("*").alias("rows"))
        )
        by_feature = groupby(
            sorted(histogram.collect()), key=lambda row: row["feature"]
        )
        splits = [
            split
            for _, bins in by_feature
            for split in _candidate_splits(list(bins), min_flagged)
        ]
        score, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if score <= log2(len(splits) + 1):
            return rule
        rule += (condition,)


def _prune_rule(rule: Rule, examples: DataFrame, min_precision: float) -> Rule:
    """Return the prefix that maximises true positives minus false positives on the pruning set.

    Ties go to the shortest prefix. Returns an empty rule if no prefix meets ``min_precision``.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    predicates = [expr(_rule_to_sql(prefix)) for prefix in prefixes]
    counts = [
        array(count_if(pred & col("_flagged")), count_if(pred)) for pred in predicates
    ]
    prefix_scores = {
        prefix: 2 * positives - covered
        for prefix, (positives, covered) in zip(prefixes, examples.agg(*counts).first())
        if positives >= min_precision * covered
    }
    return max(prefix_scores, key=prefix_scores.get, default=())


def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    min_coverage: float = MIN_COVERAGE,
    min_precision: float = MIN_PRECISION,
) -> DecisionList:
    """Learn rules over the numeric ``features`` that flag the examples where ``label`` is true.

    Training stops at the first rule that covers less than ``min_coverage`` of the flagged examples
    or whose precision on the pruning set is below ``min_precision``. Examples with a null label or
    feature are ignored. Duplicate examples land on the same side of the grow/prune split, and ties
    are broken by feature name. The list is empty unless both classes are present.
    """
    in_grow_set = pmod(xxhash64(*features), lit(3)) > 0
    non_null = examples.select(*features, label.alias("_flagged")).dropna()
    binned = non_null.select(
        *map(_bin_feature, features), "_flagged", in_grow_set.alias("_grows")
    )
    remaining, metrics = materialize_with_metrics(
        materialize_as_table,
        binned.hint("rebalance"),
        flagged=count_if(col("_flagged") & col("_grows")),
    )
    min_flagged = max(_MIN_EXAMPLES, min_coverage * metrics["flagged"])
    rules = []
    while rule := _grow_rule(remaining.filter("_grows"), features, min_flagged):
        rule = _prune_rule(rule, remaining.filter("NOT _grows"), min_precision)
        if not rule:
            break
        rules.append(rule)
        remaining = remaining.filter(f"NOT ({_rule_to_sql(rule)})")
    return DecisionList(tuple(rules))
