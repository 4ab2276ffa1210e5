"""Wash trading reports: flagged trades and volume, threshold sensitivity and false positives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    grouping,
    isnotnull,
    least,
    lit,
    min_by,
    sequence,
    when,
    xxhash64,
)

from spyhop.functions.money import cast_to_doubles, to_money, safe_divide, total
from spyhop.functions.periods import utc_day, utc_month
from spyhop.functions.wallets import PAIR_COLUMNS, canonical_pair
from spyhop.operators.blacklist import flag_blacklisted
from spyhop.operators.trades import get_trade_date_range, collect_distinct_dates
from spyhop.operators.wash import (
    MIN_TRADES,
    WASH_GROUP_KEYS,
    filter_repeat_pairs,
    get_identified_trades,
    is_identified,
    explode_group_wallets,
    wash_groups,
)
from spyhop.scale.joins import (
    GroupAggregates,
    broadcast_if_small,
    can_broadcast,
    prune_singleton_groups,
)
from spyhop.scale.lineage import materialize, materialize_as_table
from spyhop.scale.numbering import HashIdEncoder
from spyhop.scale.ranking import rank_all
from spyhop.scale.sieve import BloomFilter
from spyhop.schemas import CONTRACT, TOKEN_KEYS, TRADE
from spyhop.session import new_scratch_path
from spyhop.sources.inputs import read_input, read_inputs
from spyhop.sources.tables import PartitionedTable


def with_wash_flags(trades: DataFrame) -> DataFrame:
    """Add ``month``, ``is_wash`` and ``pair_trades``, which is null for an unidentified trade."""
    pair_keys = {
        name: when(is_identified(), wallet) for name, wallet in canonical_pair().items()
    }
    keyed = trades.withColumns({"month": utc_month(), **pair_keys})
    # Only wash groups are joined back: any other identified trade is in a group of size one.
    wash_counts = GroupAggregates(wash_groups(trades), WASH_GROUP_KEYS, "trade_count")
    if wash_counts.is_small:
        joined = wash_counts.join(keyed, "left")
    else:
        candidates, unmatched = BloomFilter.of(
            wash_counts.figures, WASH_GROUP_KEYS
        ).split(keyed, WASH_GROUP_KEYS)
        joined = wash_counts.join(candidates, "left").unionByName(
            unmatched, allowMissingColumns=True
        )
    return joined.select(
        *trades.columns,
        "month",
        when(is_identified(), coalesce("trade_count", lit(1))).alias("pair_trades"),
        isnotnull("trade_count").alias("is_wash"),
    )


def _flag_blacklisted_parties(
    trade_rows: DataFrame, blacklist: DataFrame, trades: DataFrame
) -> DataFrame:
    """Add ``buyer_listed`` and ``seller_listed`` to ``trade_rows``, which has one row per trade.

    If the blacklist is too large to broadcast, a Bloom filter limits the shuffle to trades that
    may have a blacklisted party.
    """
    flag_columns = {"buyer": "buyer_listed", "seller": "seller_listed"}

    def add_exact_flags(df: DataFrame, count_in: DataFrame) -> DataFrame:
        for party, flag_column in flag_columns.items():
            df = flag_blacklisted(df, blacklist, party, flag_column, count_in=count_in)
        return df

    def add_bloom_flags(df: DataFrame) -> DataFrame:
        for party, flag_column in flag_columns.items():
            df = bloom_filter.mark(df, [party], flag_column)
        return df

    if can_broadcast(blacklist, blacklist.count()):
        return add_exact_flags(trade_rows, trades)
    bloom_filter = BloomFilter.of(blacklist, ["participant"])
    marked = add_bloom_flags(trade_rows)
    is_candidate = col("buyer_listed") | col("seller_listed")
    candidates = marked.filter(is_candidate).drop(*flag_columns.values())
    return add_exact_flags(
        candidates, add_bloom_flags(trades).filter(is_candidate)
    ).unionByName(marked.filter(~is_candidate))


def flag_wash_trades(
    trades: DataFrame, blacklist: DataFrame, warehouse: str
) -> DataFrame:
    """Write every trade with its wash and blacklist flags, and return the full table.

    ``trades`` must contain complete months, because their partitions are overwritten.
    """
    flagged = with_wash_flags(
        trades.select("block_time", *TOKEN_KEYS, "buyer", "seller", "amount_usd")
    )
    flagged = _flag_blacklisted_parties(flagged, blacklist, trades)
    path = f"{warehouse}/labelled_trades"
    table = PartitionedTable(trades.sparkSession, path, flagged.schema, ["month"])
    table.replace(flagged, month=collect_distinct_dates(trades, utc_month()))
    return table.read().drop("month")


def wash_pairs_by_range(trades: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Return the repeat pairs within each inclusive date range. Ranges may overlap."""
    first_day, last_day = get_trade_date_range(trades)
    start = greatest("start_date", first_day)
    end = least("end_date", last_day)
    is_nonempty = (
        (col("start_date") <= col("end_date")) & first_day.isNotNull() & (start <= end)
    )
    range_days = date_ranges.filter(is_nonempty).withColumn(
        "day", explode(sequence(start, end))
    )
    paired = trades.withColumns(canonical_pair()).select(
        *TOKEN_KEYS, *PAIR_COLUMNS, utc_day().alias("day")
    )
    daily_counts = (
        prune_singleton_groups(paired, [*TOKEN_KEYS, *PAIR_COLUMNS])
        .groupBy(*paired.columns)
        .count()
    )
    range_counts = (
        daily_counts.join(broadcast_if_small(range_days), "day")
        .groupBy("range_id", "start_date", "end_date", *TOKEN_KEYS, *PAIR_COLUMNS)
        .agg(F.sum("count").alias("trade_count"))
    )
    return filter_repeat_pairs(range_counts)


def wash_volume_by_collection(trades: DataFrame) -> DataFrame:
    """Compute monthly total and wash volume per collection, ranked with and without wash trades."""
    keys = ["month", CONTRACT]
    overall_totals = (
        trades.filter(isnotnull(CONTRACT))
        .groupBy(utc_month().alias("month"), CONTRACT)
        .agg(count("*").alias("trade_count"), total(to_money()).alias("volume_usd"))
    )
    is_first_participant = col("address") == col("participant1")
    wash_totals = (
        explode_group_wallets(wash_groups(trades, usd=total(to_money())))
        .groupBy(*keys)
        .agg(
            total("trade_count", where=is_first_participant).alias("wash_trades"),
            total("usd", where=is_first_participant).alias("wash_usd"),
            count_distinct("address").alias("wash_wallets"),
        )
    )
    volumes = overall_totals.join(wash_totals, keys, "left").fillna(0)
    volumes = volumes.withColumn("clean_usd", col("volume_usd") - col("wash_usd"))
    rank_columns = {"raw_rank": "volume_usd", "clean_rank": "clean_usd"}
    return rank_all(volumes, ["month"], CONTRACT, rank_columns).select(
        *keys,
        "trade_count",
        "wash_trades",
        *cast_to_doubles("volume_usd", "wash_usd"),
        safe_divide("wash_usd", "volume_usd").alias("wash_share"),
        "wash_wallets",
        *rank_columns,
    )


def market_volume_rollup(trades: DataFrame) -> DataFrame:
    """Roll up volume, wash volume and distinct buyers by month, chain and market."""
    required_columns = (
        "block_time",
        *TOKEN_KEYS,
        "buyer",
        "seller",
        "amount_usd",
        "blockchain",
        "market",
    )
    dimensions = "month", "blockchain", "market"
    level_labels = [when(grouping(name) == 0, name) for name in reversed(dimensions)]
    # Each buyer is shuffled once per rollup level, so encode buyers as numeric IDs.
    buyer_encoder = HashIdEncoder(trades.select("buyer"))
    return (
        buyer_encoder.encode(with_wash_flags(trades.select(*required_columns)), "buyer")
        .rollup(*dimensions)
        .agg(
            coalesce(*level_labels, lit("all")).alias("level"),
            count("*").alias("trade_count"),
            total("amount_usd").alias("volume_usd"),
            total("amount_usd", where=col("is_wash")).alias("wash_usd"),
            count_distinct("buyer").alias("buyers"),
        )
        .select("level", *dimensions, "trade_count", "volume_usd", "wash_usd", "buyers")
    )


def wash_threshold_sweep(
    trades: DataFrame, blacklist: DataFrame, max_threshold: int = 10
) -> DataFrame:
    """Summarize what the wash rule flags at each minimum trade count from 2 to ``max_threshold``."""
    groups = materialize(wash_groups(trades, usd=total("amount_usd")))
    capped_count = least("trade_count", lit(max_threshold)).cast("int").alias("reach")
    group_metrics = groups.groupBy(capped_count).agg(
        count("*").alias("wash_groups"),
        F.sum("trade_count").alias("trade_count"),
        F.sum("usd").alias("volume_usd"),
    )
    wallets = (
        explode_group_wallets(groups)
        .groupBy("address")
        .agg(F.max("trade_count").alias("trade_count"))
    )
    wallet_metrics = (
        flag_blacklisted(wallets, blacklist)
        .groupBy(capped_count)
        .agg(count("*").alias("wallets"), count_if(~col("listed")).alias("new_wallets"))
    )
    # A placeholder row spans every threshold, so those that flag nothing still get a row of zeros.
    placeholder = trades.sparkSession.range(1).select(lit(max_threshold).alias("reach"))
    metric_columns = (
        "wash_groups",
        "trade_count",
        "volume_usd",
        "wallets",
        "new_wallets",
    )
    return (
        group_metrics.unionByName(wallet_metrics, allowMissingColumns=True)
        .unionByName(placeholder, allowMissingColumns=True)
        .withColumn("min_trades", explode(sequence(lit(MIN_TRADES), "reach")))
        .groupBy("min_trades")
        .agg(*[total(name).alias(name) for name in metric_columns])
    )


def _count_replays(trades: DataFrame) -> DataFrame:
    """Return wash group keys and ``replays`` for each identified trade duplicated by a later load.

    Load times are first compared by trade hash, so full rows are shuffled only for likely replays.
    """
    trade_hashes = trades.groupBy(xxhash64(*TRADE.names)).agg(
        (F.min("loaded_at") < F.max("loaded_at")).alias("several")
    )
    replay_filter = BloomFilter(trade_hashes.filter("several").drop("several"))
    replay_counts = (
        replay_filter.keep(trades, TRADE.names)
        .groupBy(*TRADE.names, "loaded_at")
        .agg(count("loaded_at").alias("copies"))
        .groupBy(*TRADE.names)
        .agg((F.sum("copies") - min_by("copies", "loaded_at")).alias("replays"))
    )
    return (
        get_identified_trades(replay_counts)
        .filter(col("replays") > 0)
        .select(*WASH_GROUP_KEYS, "replays")
    )


def replayed_load_false_flags(trades: DataFrame) -> DataFrame:
    """Find wallets in false-positive wash groups that exist only because a load was replayed.

    Among rows that match on all trade columns, those from the earliest load are genuine and the
    rest are replays. A wallet is ``cleared`` if none of its groups has two or more genuine trades.
    """
    candidates = prune_singleton_groups(get_identified_trades(trades), WASH_GROUP_KEYS)
    replay_counts = materialize_as_table(_count_replays(candidates))
    # A wallet without replays has no false positives, so skip groups where neither wallet has any.
    affected_filter = BloomFilter.of(explode_group_wallets(replay_counts), ["address"])
    for wallet_column in PAIR_COLUMNS:
        candidates = affected_filter.mark(
            candidates, [wallet_column], f"{wallet_column}_affected"
        )
    affected_trades = candidates.filter(
        "participant1_affected OR participant2_affected"
    ).select(
        *WASH_GROUP_KEYS,
        lit(1).alias("trade_count"),
        when(isnotnull("loaded_at"), 1).alias("genuine"),
    )
    replay_deductions = replay_counts.select(
        *WASH_GROUP_KEYS, (-col("replays")).alias("genuine")
    )
    groups = (
        affected_trades.unionByName(replay_deductions, allowMissingColumns=True)
        .groupBy(*WASH_GROUP_KEYS)
        .agg(
            F.sum("trade_count").alias("trade_count"), F.sum("genuine").alias("genuine")
        )
    )
    is_false_positive = col("genuine") < MIN_TRADES
    replayed_rows = col("trade_count") - col("genuine")
    return (
        affected_filter.keep(
            explode_group_wallets(filter_repeat_pairs(groups)), ["address"]
        )
        .groupBy("address")
        .agg(
            count_if(is_false_positive).alias("false_groups"),
            count_if(~is_false_positive).alias("true_groups"),
            total(replayed_rows, where=is_false_positive).alias("replayed_rows"),
        )
        .filter(col("false_groups") > 0)
        .withColumn("cleared", col("true_groups") == 0)
    )


def query_flag_wash_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trade with its wash flag and its buyer and seller blacklist flags."""
    trades, blacklist = read_inputs(spark, data_dir, "trades", "blacklist")
    return flag_wash_trades(trades, blacklist, new_scratch_path(spark, "warehouse"))


def query_wash_pairs_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the wash pairs within each analyst-defined date range."""
    return wash_pairs_by_range(*read_inputs(spark, data_dir, "trades", "date_ranges"))


def query_wash_volume_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each collection's monthly volume is wash trading."""
    return wash_volume_by_collection(read_input(spark, data_dir, "trades"))


def query_market_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and wash volume by month, chain and market, with subtotals."""
    return market_volume_rollup(read_input(spark, data_dir, "trades"))


def query_wash_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the wash rule would flag at each minimum trade count."""
    return wash_threshold_sweep(*read_inputs(spark, data_dir, "trades", "blacklist"))


def query_replayed_load_false_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wallets with false-positive wash flags caused by a replayed load."""
    return replayed_load_false_flags(read_input(spark, data_dir, "trades"))
