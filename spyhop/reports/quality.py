"""Data quality audits: pagination errors, schema drift, missing fields and unnormalized addresses."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    map_keys,
    posexplode_outer,
    struct,
    translate,
    trim,
    try_element_at,
    when,
)

from spyhop.functions.money import total
from spyhop.functions.parsing import JSON_OBJECT_TYPE, members
from spyhop.functions.periods import utc_day
from spyhop.operators.trades import explode_trade_legs
from spyhop.scale.lineage import materialize
from spyhop.schemas import FEED_ROW, TEXT
from spyhop.sources.feed import scan_trade_responses
from spyhop.sources.inputs import read_input, read_inputs
from spyhop.sources.pages import (
    COLLECTION_FIELDS,
    HOLDINGS_SOURCE,
    OWNERS_SOURCE,
    PagedSource,
)


def page_chain_audit(holding_pages: DataFrame, owner_pages: DataFrame) -> DataFrame:
    """Check whether each paginated fetch completed, looped, was truncated or is missing a page."""

    def audit_source(
        source_name: str, source: PagedSource, pages: DataFrame
    ) -> DataFrame:
        chains = source.chains(source.heads(pages)).withColumnRenamed(
            source.key, "fetch_key"
        )
        return chains.select(lit(source_name).alias("source"), "*").drop("complete")

    holdings_audit = audit_source("holdings", HOLDINGS_SOURCE, holding_pages)
    return holdings_audit.unionByName(
        audit_source("owners", OWNERS_SOURCE, owner_pages)
    )


def holding_field_drift(pages: DataFrame) -> DataFrame:
    """For each run, count the collections containing each field seen in any run."""
    collections = HOLDINGS_SOURCE.elements(JSON_OBJECT_TYPE)
    # Every collection is also counted under a null field name, which gives the total for each run.
    field_names = coalesce(map_keys("collection"), array())
    field_counts = materialize(
        pages.dropDuplicates(HOLDINGS_SOURCE.page)
        .select("run_ts", posexplode_outer(collections).alias("position", "collection"))
        .withColumn("collection", members(col("collection")))
        .withColumn("field", explode(array_append(field_names, lit(None).cast(TEXT))))
        .groupBy("run_ts", "field")
        .agg(
            count("position").alias("present"),
            count(try_element_at("collection", "field")).alias("non_null"),
        )
    )
    run_total = struct("run_ts", col("present").alias("elements"))
    all_run_totals = (
        field_counts.filter(isnull("field")).agg(collect_list(run_total)).scalar()
    )
    field_run_pairs = (
        field_counts.filter(isnotnull("field"))
        .groupBy("field")
        .agg(F.min("run_ts").alias("first_seen"))
        .withColumn("runs", all_run_totals)
        .select("field", "first_seen", inline_outer("runs"))
    )
    return (
        field_run_pairs.join(field_counts, ["run_ts", "field"], "left")
        .fillna(0)
        .withColumn("declared", col("field").isin(*COLLECTION_FIELDS))
        .select(
            "run_ts",
            "field",
            "elements",
            "present",
            "non_null",
            "declared",
            "first_seen",
        )
    )


def feed_field_gaps(responses: DataFrame) -> DataFrame:
    """Count nulls per fetch day and feed field, and sum the USD of rows missing only that field."""
    null_fields = array_compact(
        array(*[when(isnull(name), name) for name in FEED_ROW.names])
    )
    null_patterns = (
        scan_trade_responses(responses)
        .groupBy(utc_day("fetched_at").alias("fetch_day"), null_fields.alias("gaps"))
        .agg(count("*").alias("rows"), F.sum("amount_usd").alias("usd"))
    )
    is_missing = array_contains("gaps", col("field"))
    is_only_missing_field = is_missing & (array_size("gaps") == 1)
    return (
        null_patterns.withColumn("field", explode(lit(FEED_ROW.names)))
        .groupBy("fetch_day", "field")
        .agg(
            total("rows").alias("elements"),
            total("rows", where=is_missing).alias("missing"),
            total("rows", where=is_only_missing_field).alias("only_missing"),
            total("usd", where=is_only_missing_field).alias("lost_usd"),
        )
    )


def wallet_spelling_audit(trades: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Find wallets with case or whitespace variants, and count the legs the blacklist misses as a result."""
    legs = explode_trade_legs(trades).select(
        "address", "amount_usd", lit(False).alias("is_entry")
    )
    blacklist_entries = blacklist.select(
        col("participant").alias("address"), lit(True).alias("is_entry")
    )
    address_variants = (
        legs.unionByName(blacklist_entries, allowMissingColumns=True)
        .groupBy("address")
        .agg(
            count_if(~col("is_entry")).alias("legs"),
            total("amount_usd").alias("usd"),
            bool_or("is_entry").alias("on_list"),
        )
        .withColumn(
            "wallet", translate(trim("address"), ascii_uppercase, ascii_lowercase)
        )
    )
    is_blacklisted = bool_or("on_list")
    missed_totals = [
        when(is_blacklisted, total(name, where=~col("on_list")))
        .otherwise(0)
        .alias(f"escaped_{name}")
        for name in ("legs", "usd")
    ]
    wallets = address_variants.groupBy("wallet").agg(
        count("*").alias("spellings"),
        total("legs").alias("legs"),
        total("legs", where=col("address") != col("wallet")).alias("odd_legs"),
        is_blacklisted.alias("listed"),
        *missed_totals,
    )
    return wallets.filter(col("spellings") > 1)


def query_page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of every paginated fetch of holdings and owners."""
    return page_chain_audit(
        *read_inputs(spark, data_dir, "holding_pages", "owner_pages")
    )


def query_holding_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields returned by the holdings service in each run."""
    return holding_field_drift(read_input(spark, data_dir, "holding_pages"))


def query_feed_field_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing feed fields that cause trades to be dropped."""
    return feed_field_gaps(read_input(spark, data_dir, "trade_responses"))


def query_wallet_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wallets whose address appears with inconsistent case or whitespace."""
    return wallet_spelling_audit(*read_inputs(spark, data_dir, "trades", "blacklist"))
