"""Exact rankings that never sort a hot group in one task.

The inputs are aggregated totals. They are materialized once, which is cheaper than recomputing them.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_min,
    broadcast,
    col,
    collect_list,
    count,
    get,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

from spyhop.scale.joins import GroupAggregates, can_broadcast
from spyhop.scale.lineage import materialize, materialize_with_metrics
from spyhop.scale.ordered import OrderedGroups, row_number
from spyhop.scale.skew import split_hot_groups

_DOUBLE_DIGITS = 15
# The threshold comes from a 1-in-N sample of members, so about N * ``k`` rows per group pass it.
_THRESHOLD_SAMPLE_STRIDE = 16


def descending_sort_keys(rows: DataFrame, score: str) -> list[Column]:
    """Return ascending sort keys that put rows in exact descending order of a non-null ``score``.

    High-precision decimals are slow to compare. They are compared as doubles, which distinguish
    values of up to 15 digits, with a decimal tiebreaker only for larger values.
    """
    negated = -col(score)
    data_type = rows.schema[score].dataType
    if not isinstance(data_type, DecimalType):
        return [negated]
    approx_key = lit(0.0) - col(score).cast("double")
    return [
        approx_key,
        when(F.abs(approx_key) >= 10.0 ** (_DOUBLE_DIGITS - data_type.scale), negated),
    ]


def top_k(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in the column ``place``.

    Each task shuffles only its local top ``k`` rows per group. Spark applies this optimization up
    to ``spark.sql.optimizer.windowGroupLimitThreshold``, so raise that for a ``k`` above 1000.
    """
    row_num = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(place, row_num).filter(col(place) <= k)


def rank_all(
    rows: DataFrame, group: Sequence[str], member_col: str, scores: Mapping[str, str]
) -> DataFrame:
    """Rank all rows in each group from 1 by descending score, breaking ties by ``member_col``.

    ``scores`` maps each output rank column to the score column that it ranks by.
    """
    groups = OrderedGroups(*split_hot_groups(materialize(rows), group), group)
    return _assign_row_numbers(groups, member_col, scores)


def top_k_by_any_score(
    rows: DataFrame,
    group: Sequence[str],
    member_col: str,
    scores: Mapping[str, str],
    k: int,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return the rows of :func:`rank_all` that rank in the top ``k`` by at least one score.

    Group keys, members and scores must not be null, and members must be unique within a group. The
    input is materialized with ``keep``. Groups much larger than ``k`` are not shuffled.
    """
    group_count = approx_count_distinct(xxhash64(*group))
    rows, stats = materialize_with_metrics(
        keep, rows, rows=count("*"), groups=group_count
    )
    max_top_rows = stats["groups"] * k * len(scores)
    if stats["rows"] > _THRESHOLD_SAMPLE_STRIDE * max_top_rows and can_broadcast(
        rows, max_top_rows * len(scores)
    ):
        return _rank_by_counting(rows, group, member_col, scores, k)
    ordinary, hot = split_hot_groups(rows, group)
    ranked = _assign_row_numbers(
        OrderedGroups(ordinary, None, group), member_col, scores
    )
    top_rows = ranked.filter(array_min(array(*scores)) <= k)
    return (
        top_rows
        if hot is None
        else top_rows.unionByName(_rank_by_counting(hot, group, member_col, scores, k))
    )


def _assign_row_numbers(
    groups: OrderedGroups, member_col: str, scores: Mapping[str, str]
) -> DataFrame:
    for rank, score in scores.items():
        order = [*descending_sort_keys(groups.ordinary, score), member_col]
        groups = groups.sorted_by(order).add(**{rank: row_number()})
    return groups.rows()


def _filter_top_k_candidates(
    rows: DataFrame,
    group: Sequence[str],
    member_col: str,
    order: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Prefilter to a small superset of each group's top ``k``, so the rest need no sorting.

    The threshold is the ``k``-th sort key in a sample of members. Any row that sorts after it has
    at least ``k`` rows before it.
    """
    sort_key = struct(*order)
    sample = rows.filter(xxhash64(member_col) % _THRESHOLD_SAMPLE_STRIDE == 0)
    kth_rows = top_k(sample, group, order, k, "_place").filter(col("_place") == k)
    thresholds, stats = materialize_with_metrics(
        materialize, kth_rows.select(*group, sort_key.alias("_bar")), bars=count("*")
    )
    if not stats["bars"] or not can_broadcast(thresholds, stats["bars"]):
        return rows
    is_candidate = isnull("_bar") | (sort_key <= col("_bar"))
    return (
        rows.join(broadcast(thresholds), list(group), "left")
        .filter(is_candidate)
        .select(*rows.columns)
    )


def _rank_by_counting(
    rows: DataFrame,
    group: Sequence[str],
    member_col: str,
    scores: Mapping[str, str],
    k: int,
) -> DataFrame:
    """Rank the top rows of large groups, without shuffling them if the leaderboards can be broadcast.

    A row in the top ``k`` by one score can have any rank by another, so ranks are computed by
    counting. Every row finds its insertion index in a leaderboard, the short sorted array of its
    group's top rows. A top row's rank is the cumulative row count up to and including its index.
    """
    leaderboard_keys = [*group, "_ranking"]
    sort_orders = [
        [*descending_sort_keys(rows, score), member_col] for score in scores.values()
    ]

    def explode_rankings(members: DataFrame) -> DataFrame:
        entries = [
            struct(lit(index).alias("_ranking"), struct(*order).alias("_key"))
            for index, order in enumerate(sort_orders)
        ]
        return members.select("*", inline(array(*entries)))

    top_per_score = [
        top_k(
            _filter_top_k_candidates(rows, group, member_col, order, k),
            group,
            order,
            k,
            "_place",
        )
        for order in sort_orders
    ]
    top_entries = explode_rankings(
        reduce(DataFrame.unionByName, top_per_score).drop("_place").distinct()
    )
    leaderboard_window = Window.partitionBy(*leaderboard_keys).orderBy("_key")
    top_entries, stats = materialize_with_metrics(
        materialize,
        top_entries.withColumn("_slot", F.row_number().over(leaderboard_window) - 1),
        entries=count("*"),
    )
    leaderboards = top_entries.groupBy(*leaderboard_keys).agg(
        sort_array(collect_list("_key")).alias("_board")
    )
    entries = explode_rankings(rows).select(*leaderboard_keys, "_key")
    if can_broadcast(top_entries, stats["entries"]):
        entries = entries.join(broadcast(leaderboards), leaderboard_keys)
    else:
        group_sizes = entries.groupBy(*leaderboard_keys).count()
        salted_join = GroupAggregates(
            group_sizes, leaderboard_keys, "count", allow_broadcast=False
        )
        entries = salted_join.join_scattered(salted_join.scatter(entries), leaderboards)

    ranks = (
        _binary_search_positions(entries, longest_board=k * len(scores))
        .groupBy(*leaderboard_keys, "_slot")
        .agg(count("*").alias("_rows"))
        .withColumn(
            "_rank",
            F.sum("_rows").over(Window.partitionBy(*leaderboard_keys).orderBy("_slot")),
        )
    )
    rank_cols = [
        F.max(when(col("_ranking") == index, col("_rank"))).alias(rank)
        for index, rank in enumerate(scores)
    ]
    return (
        top_entries.join(ranks, [*leaderboard_keys, "_slot"])
        .groupBy(*rows.columns)
        .agg(*rank_cols)
    )


def _binary_search_positions(entries: DataFrame, longest_board: int) -> DataFrame:
    """Add ``_slot``, the number of leaderboard entries before each key, using binary search.

    The loop is unrolled because a higher-order function would fall back from whole-stage codegen,
    and the leaderboard array would then be copied for every row.
    """
    entries = entries.withColumn("_slot", lit(0))
    position = col("_slot")
    for power in reversed(range(longest_board.bit_length())):
        step = 2**power
        precedes_key = get("_board", position + (step - 1)) < col("_key")
        entries = entries.withColumn(
            "_slot", when(precedes_key, position + step).otherwise(position)
        )
    return entries
