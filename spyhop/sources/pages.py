"""Decode raw paginated responses from the holdings and owners APIs.

The pages fetched for one key in one run form a *chain*, linked by pagination cursors. Pages can be
duplicated, late or missing, and extra pages can follow the last one, so only *live* pages are used:
those up to and including the first whose cursor is missing, empty or equal to the previous cursor.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    nullif,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from spyhop.functions.money import total
from spyhop.functions.parsing import (
    JSON_OBJECT_TYPE,
    as_text,
    members,
    parse_json_document,
)
from spyhop.scale.ordered import order_within_groups, last_preceding_value, running_sum
from spyhop.schemas import TEXT, schema
from spyhop.sources.inputs import read_input

# Fields returned by the holdings API for each collection.
COLLECTION_FIELDS = (
    "name",
    "openSeaSlug",
    "openSea",
    "externalUrl",
    "twitterUsername",
    "discordUrl",
    "contract",
    "totalBalance",
    "numDistinctTokensOwned",
    "isSpam",
    "displayNft",
    "image",
    "bannerImageUrl",
)


@cache
def _parse_page_body(exact_numbers: bool = False, **parts: DataType) -> Column:
    """Parse the given fields from a page body. Cached because the expression is slow to build."""
    return parse_json_document(col("body"), schema(**parts), exact_numbers)


def _extract_cursor(document: Column) -> Column:
    return nullif(as_text(coalesce(document["pageKey"], document["page_key"])), lit(""))


@dataclass(frozen=True)
class PagedSource:
    """A paginated API, described by its request key column and the array field of its results."""

    key: str
    array: str
    brief_element: DataType

    @property
    def chain(self) -> list[str]:
        """The key columns of a page chain."""
        return [self.key, "run_ts"]

    @property
    def page(self) -> list[str]:
        """The key columns of a page. Rows with the same key are duplicates."""
        return [*self.chain, "page_no"]

    def elements(self, element_type: DataType, exact_numbers: bool = False) -> Column:
        """Parse a page's array as tagged values; null if the body is malformed or has no array."""
        return _parse_page_body(exact_numbers, **{self.array: ArrayType(element_type)})[
            self.array
        ]

    def heads(self, pages: DataFrame, **metrics: Column) -> DataFrame:
        """Return metadata per distinct page: ``broken``, ``cursor`` and the ``elements`` count.

        The cursor is null if empty, and the count is null if the array is missing. Additional
        ``metrics`` can be computed from the ``items`` array column.
        """
        array_field = {self.array: ArrayType(self.brief_element)}
        parsed_df = pages.withColumn(
            "document", _parse_page_body(pageKey=TEXT, page_key=TEXT, **array_field)
        )
        return (
            parsed_df.withColumn("items", col("document")[self.array])
            .select(
                *self.page,
                col("document").isNull().alias("broken"),
                _extract_cursor(col("document")).alias("cursor"),
                array_size("items").cast("long").alias("elements"),
                *[metric.alias(name) for name, metric in metrics.items()],
            )
            .dropDuplicates(self.page)
        )

    def mark_live(self, metadata_df: DataFrame) -> DataFrame:
        """Add the ``repeats`` flag (cursor equals the previous page's) and the ``live`` flag.

        If a page is duplicated, at most one of its rows is live.
        """
        is_duplicate = col("page_no").eqNullSafe(col("before.page_no"))
        cursor_repeats = coalesce(col("cursor") == col("before.cursor"), lit(False))
        stop_flag = (~is_duplicate & (col("cursor").isNull() | cursor_repeats)).cast(
            "int"
        )
        return (
            order_within_groups(metadata_df, self.chain, ["page_no"])
            .add(before=last_preceding_value(struct("page_no", "cursor")))
            .add(stops_so_far=running_sum(stop_flag))
            .rows()
            .withColumns(
                {
                    "repeats": cursor_repeats,
                    "live": ~is_duplicate & (col("stops_so_far") == stop_flag),
                }
            )
            .drop("before", "stops_so_far")
        )

    def live_pages(
        self, pages: DataFrame, flagged_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the deduplicated live pages.

        Pass the :meth:`mark_live` output for their metadata as ``flagged_df`` if it is available.
        Otherwise a single shuffle drops duplicate and trailing pages, without parsing the arrays.
        """
        if flagged_df is not None:
            live_keys = flagged_df.filter("live").select(*self.page)
            return pages.dropDuplicates(self.page).join(
                live_keys, self.page, "left_semi"
            )
        parsed_df = pages.withColumn(
            "cursor", _parse_page_body(pageKey=TEXT, page_key=TEXT)
        )
        cursor_df = parsed_df.withColumn("cursor", _extract_cursor(col("cursor")))
        return self.mark_live(cursor_df).filter("live").select(*pages.columns)

    def chains(self, metadata_df: DataFrame, *sum_cols: str) -> DataFrame:
        """Aggregate to one row per chain: page counts, ``has_gap``, ``ending`` and ``complete``.

        A chain is complete when its live pages are contiguous from 0, all contain the array, and
        the last has no cursor. ``elements`` and ``sum_cols`` are summed over live pages.
        """
        is_live = col("live")
        live_page_no = when(is_live, col("page_no"))
        live_page_count = count_if(is_live)
        has_gap = (F.min(live_page_no) != 0) | (
            F.max(live_page_no) != live_page_count - 1
        )
        page_status = (
            when(col("broken"), "broken")
            .when(col("elements").isNull(), "no_array")
            .when(col("cursor").isNull(), "complete")
            .when(col("repeats"), "loop")
            .otherwise("unfinished")
        )
        final_status = max_by(page_status, live_page_no)
        all_parsed = count_if(is_live & col("elements").isNull()) == 0
        return (
            self.mark_live(metadata_df)
            .groupBy(*self.chain)
            .agg(
                count("*").alias("pages_landed"),
                live_page_count.alias("live_pages"),
                *[
                    total(name, where=is_live).alias(name)
                    for name in ("elements", *sum_cols)
                ],
                has_gap.alias("has_gap"),
                final_status.alias("ending"),
                (~has_gap & all_parsed & (final_status == "complete")).alias(
                    "complete"
                ),
            )
        )


HOLDINGS_SOURCE = PagedSource("owner_address", "collections", schema(isSpam=TEXT))
OWNERS_SOURCE = PagedSource("contract", "owners", TEXT)


def explode_holding_elements(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per collection, with its ``element_no`` and tagged ``fields``."""
    elements = posexplode(
        HOLDINGS_SOURCE.elements(JSON_OBJECT_TYPE, exact_numbers=True)
    )
    exploded_df = pages.select("*", elements.alias("element_no", "fields")).drop("body")
    return exploded_df.withColumn("fields", members(col("fields")))


def scan_holding_pages(pages: DataFrame) -> DataFrame:
    """Return one row per collection per page, with the API's field names and string values.

    Nested objects are returned as JSON strings.
    """
    string_cols = {name: as_text(col("fields")[name]) for name in COLLECTION_FIELDS}
    return (
        explode_holding_elements(pages)
        .withColumns(string_cols)
        .drop("element_no", "fields")
    )


def scan_owner_pages(pages: DataFrame) -> DataFrame:
    """Return one row per owner per page, without normalization or deduplication."""
    owners = pages.withColumn("owner_address", explode(OWNERS_SOURCE.elements(TEXT)))
    return owners.withColumn("owner_address", as_text(col("owner_address"))).drop(
        "body"
    )


def lookup_pages_by_key(pages: DataFrame, keys: DataFrame) -> DataFrame:
    """Inner join ``pages`` with ``keys``. Duplicate keys produce duplicate pages."""
    return pages.join(keys, keys.columns)


def query_scan_holding_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every collection in the raw holdings pages, as sent by the API."""
    return scan_holding_pages(read_input(spark, data_dir, "holding_pages"))


def query_scan_owner_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every owner in the raw owners pages."""
    return scan_owner_pages(read_input(spark, data_dir, "owner_pages"))


def query_trim_page_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live holdings pages, excluding duplicate and trailing pages."""
    return HOLDINGS_SOURCE.live_pages(read_input(spark, data_dir, "holding_pages"))


def query_lookup_pages_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw owners pages for the tracked contracts."""
    pages = read_input(spark, data_dir, "owner_pages")
    return lookup_pages_by_key(pages, read_input(spark, data_dir, "tracked_contracts"))
