"""Transform decoded API pages into rows of the holdings and owners tables."""

import re
from collections.abc import Iterable, Sequence
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    from_json,
    lit,
    map_filter,
    transform_values,
    try_parse_json,
    when,
)

from spyhop.functions.parsing import (
    as_json_text,
    as_text,
    get_json_field,
    parse_as,
    parse_number,
)
from spyhop.functions.periods import ONE_DAY, shift_timestamp, utc_day, format_utc_iso
from spyhop.schemas import (
    BOOLEAN,
    CONTRACT_OWNERS,
    DOUBLE,
    HOLDING_EXTRAS,
    HOLDING_PAGES,
    HOLDINGS,
)
from spyhop.sources.inputs import read_input
from spyhop.sources.pages import (
    COLLECTION_FIELDS,
    HOLDINGS_SOURCE,
    explode_holding_elements,
    query_scan_holding_pages,
    query_scan_owner_pages,
)

# Maps API field names to warehouse column names.
COLUMN_NAMES = {
    "name": "collection_name",
    "openSeaSlug": "opensea_slug",
    "openSea": "opensea_floor_price",
    "externalUrl": "external_url",
    "twitterUsername": "twitter_username",
    "discordUrl": "discord_url",
    "totalBalance": "total_balance",
    "numDistinctTokensOwned": "num_distinct_tokens_owned",
    "isSpam": "is_spam",
    "displayNft": "display_nft",
}
COUNT_COLUMNS = ("total_balance", "num_distinct_tokens_owned")
JSON_COLUMNS = ("opensea_floor_price", "contract", "display_nft", "image")
VARIANT_COLUMNS = {name: f"{name}_variant" for name in JSON_COLUMNS}

_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def rename_holding_columns(collections: DataFrame) -> DataFrame:
    """Rename API fields to their warehouse column names. Missing fields are ignored."""
    return collections.withColumnsRenamed(COLUMN_NAMES)


def drop_optional_column(collections: DataFrame) -> DataFrame:
    """Drop the banner image column, which only some collections have and no report uses."""
    return collections.drop("bannerImageUrl")


def coerce_numeric(holdings: DataFrame) -> DataFrame:
    """Parse the two count columns from strings. Anything but a decimal number becomes null."""
    return holdings.withColumns(
        {name: parse_number(col(name)) for name in COUNT_COLUMNS}
    )


def stamp_previous_day(holdings: DataFrame) -> DataFrame:
    """Set ``data_created_at`` to one day before the run, as holdings describe that day's whales."""
    return holdings.withColumn("data_created_at", shift_timestamp("run_ts", -ONE_DAY))


def stamp_utc_iso(owners: DataFrame) -> DataFrame:
    """Set ``data_created_at`` to the run timestamp as an ISO 8601 string in UTC."""
    return owners.withColumn("data_created_at", format_utc_iso("run_ts"))


def with_contract_details(holdings: DataFrame) -> DataFrame:
    """Extract ``contract_address`` and ``floor_price`` from their JSON columns."""
    return holdings.withColumns(
        {
            "contract_address": get_json_field("contract", "address"),
            "floor_price": get_json_field("opensea_floor_price", "floorPrice", DOUBLE),
        }
    )


def with_variant_columns(holdings: DataFrame) -> DataFrame:
    """Add a VARIANT copy of each JSON column, so nested values can be read without reparsing.

    The string columns are kept because VARIANT loses precision on integers as large as token IDs.
    """
    return holdings.withColumns(
        {
            variant_col: try_parse_json(name)
            for name, variant_col in VARIANT_COLUMNS.items()
        }
    )


def map_extra_field_names(extra_fields: Sequence[str]) -> dict[str, str]:
    """Map extra fields to snake_case column names, raising if any collide with declared names."""
    columns = {
        field: _CAMEL_CASE_BOUNDARY.sub("_", field).lower() for field in extra_fields
    }
    declared = (
        *COLLECTION_FIELDS,
        *HOLDINGS.names,
        *HOLDING_PAGES.names,
        *HOLDING_EXTRAS.names,
    )
    reserved = {name.lower() for name in declared}
    collisions = [
        field for field, name in columns.items() if {field.lower(), name} & reserved
    ]
    if collisions:
        raise ValueError(f"these extra fields clash with declared ones: {collisions}")
    return columns


@cache
def _build_field_columns(*extra_fields: str) -> dict[str, Column]:
    """Build the expressions that extract each field from an element's tagged ``fields`` map.

    The result is cached because the expressions are slow to build.
    """
    fields, columns = col("fields"), {}
    for name in (*COLLECTION_FIELDS, *extra_fields):
        decode = (
            as_json_text if COLUMN_NAMES.get(name, name) in JSON_COLUMNS else as_text
        )
        columns[name] = decode(fields[name])
    columns["isSpam"] = parse_as(fields["isSpam"], BOOLEAN)
    columns["undeclared"] = transform_values(
        map_filter(fields, lambda name, _: ~name.isin(*COLLECTION_FIELDS)),
        lambda _, value: coalesce(as_json_text(value), lit("null")),
    )
    return columns


def normalise_holdings(pages: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Return one holdings row per collection in ``pages``, with ``undeclared`` fields in a map.

    Each field listed in ``extra_fields`` also gets its own string column.
    """
    extra_names = map_extra_field_names(extra_fields)
    field_cols = _build_field_columns(*extra_fields)
    collections = drop_optional_column(
        explode_holding_elements(pages).withColumns(field_cols)
    )
    typed = coerce_numeric(rename_holding_columns(collections))
    holdings = with_contract_details(stamp_previous_day(typed)).withColumnsRenamed(
        extra_names
    )
    return holdings.select(
        *HOLDINGS.names, *extra_names.values(), *HOLDING_EXTRAS.names
    )


def explode_undeclared_fields(holdings: DataFrame) -> DataFrame:
    """Return one row per holding and undeclared field, or one with null fields if it has none."""
    value_json = col("value_json")
    value_type = (
        when(value_json.startswith('"'), "string")
        .when(value_json.startswith("{"), "object")
        .when(value_json.startswith("["), "array")
        .when(value_json.isin("true", "false"), "boolean")
        .when(value_json == "null", "null")
        .when(value_json.isNotNull(), "number")
    )
    value_text = from_json(concat(lit("["), value_json, lit("]")), "array<string>")[0]
    key_cols = (
        "owner_address",
        "data_created_at",
        "page_no",
        "element_no",
        "contract_address",
    )
    fields = holdings.select(
        *key_cols, explode_outer("undeclared").alias("field", "value_json")
    )
    return fields.select(
        *key_cols,
        "field",
        value_type.alias("value_type"),
        "value_json",
        when(value_type.isin("string", "boolean"), value_text).alias("value_text"),
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), batches)


def get_identified_holdings(history: DataFrame) -> DataFrame:
    """Return stored holdings with a contract address, adding its details and snapshot ``day``."""
    # Drop null addresses with explode, because a filter would parse the JSON a second time.
    address = explode(array_compact(array("contract_address")))
    enriched = with_contract_details(history).withColumn("contract_address", address)
    return enriched.withColumn("day", utc_day("data_created_at"))


def exclude_spam(holdings: DataFrame) -> DataFrame:
    """Drop holdings that the provider marked as spam. Rows with a null ``is_spam`` are kept."""
    return holdings.filter(~col("is_spam").eqNullSafe(True))


def query_rename_holding_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed collections with warehouse column names."""
    return rename_holding_columns(query_scan_holding_pages(spark, data_dir))


def query_drop_optional_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed collections without the banner image column."""
    return drop_optional_column(query_scan_holding_pages(spark, data_dir))


def query_coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two count columns of each landed collection, parsed as numbers."""
    holdings = coerce_numeric(query_rename_holding_columns(spark, data_dir))
    return holdings.select(*HOLDINGS_SOURCE.page, "collection_name", *COUNT_COLUMNS)


def query_stamp_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed collections with their ``data_created_at`` timestamp."""
    holdings = stamp_previous_day(query_rename_holding_columns(spark, data_dir))
    return holdings.select(*HOLDINGS_SOURCE.page, "collection_name", "data_created_at")


def query_stamp_utc_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed owners with the run timestamp as an ISO 8601 string."""
    return stamp_utc_iso(query_scan_owner_pages(spark, data_dir)).select(
        *CONTRACT_OWNERS.names
    )


def query_union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and newly landed holdings, allowing for their different schemas."""
    live_pages = HOLDINGS_SOURCE.live_pages(
        read_input(spark, data_dir, "holding_pages")
    )
    new_holdings = normalise_holdings(live_pages).select(*HOLDINGS.names)
    return union_batches([read_input(spark, data_dir, "holding_history"), new_holdings])
