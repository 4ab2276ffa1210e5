"""Decode raw API responses from the trade feed."""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_max,
    array_size,
    bround,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    format_string,
    lit,
    map_keys,
    posexplode_outer,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from spyhop.functions.parsing import (
    as_json_text,
    parse_object,
    evaluate_once,
    has_value,
    members,
    parse_as,
    parse_json_document,
    parse_identifier,
)
from spyhop.functions.wallets import all_not_null
from spyhop.schemas import FEED_ROW, LONG, TEXT, TRADE, schema
from spyhop.sources.inputs import read_input

HTTP_OK = 200
DATAPOINTS_PER_CREDIT = 1000

_BILLING = schema(metadata=schema(datapoint_count=TEXT))
_RESULT = schema(
    _BILLING, rows=ArrayType(schema(**dict.fromkeys(FEED_ROW.names, TEXT)))
)


def is_successful_response() -> Column:
    """Return whether a response has status 200. A null status evaluates to false."""
    return col("status").eqNullSafe(HTTP_OK)


def is_malformed_response() -> Column:
    """Return whether a decoded response has status 200 but a body that cannot be loaded."""
    return col("outcome").isin("broken", "no_result", "missing_column")


def is_complete(row: Column) -> Column:
    """Return whether all fields of a decoded feed row are non-null, including unstored ones."""
    return all_not_null(*[row[name] for name in FEED_ROW.names])


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate on ``response_id``, since a response may be delivered more than once."""
    return responses.dropDuplicates(["response_id"])


@cache
def response_cost() -> Column:
    """Return the cost of a response in credits, without decoding its rows."""
    return _compute_credits(
        when(
            is_successful_response(),
            parse_json_document(col("body"), schema(result=_BILLING)),
        )
    )


def _compute_credits(document: Column) -> Column:
    """Compute one credit per 1,000 datapoints, rounded half to even; 0 if the count is missing."""
    datapoints = parse_as(document["result"]["metadata"]["datapoint_count"], LONG)
    credits = bround(datapoints.cast("decimal(20,0)") / DATAPOINTS_PER_CREDIT).cast(
        "long"
    )
    return coalesce(credits, lit(0))


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse each response, adding typed ``rows``, ``outcome``, ``charge`` and row counts.

    Missing, NaN and unparseable fields become null. ``rows_before`` counts all rows and
    ``rows_after`` counts complete rows. The outcome is the first of these that applies:

    * ``refused``: the status is not 200.
    * ``broken``: the body is not valid JSON.
    * ``no_result``: there is no ``result.rows`` array.
    * ``missing_column``: a field is missing from every row, which indicates schema drift.
    * ``loaded``.
    """
    for columns in _decoding_steps():
        responses = responses.withColumns(columns)
    return responses.drop("document")


def _cast_to_schema(row: Column, target_schema: StructType) -> Column:
    def parse_field(name: str) -> Column:
        if name == "token_id":
            return parse_identifier(row[name])
        return parse_as(row[name], target_schema[name].dataType)

    return struct(*[parse_field(name).alias(name) for name in target_schema.names])


def _build_response_metrics(
    has_missing_column: Column, complete_rows: Column, field_count: Column
) -> dict[str, Column]:
    outcome = (
        when(~is_successful_response(), "refused")
        .when(col("document").isNull(), "broken")
        .when(col("rows").isNull(), "no_result")
        .when((array_size("rows") > 0) & has_missing_column, "missing_column")
        .otherwise("loaded")
    )
    return {
        "outcome": outcome,
        "rows_before": _length(col("rows")),
        "rows_after": _length(complete_rows),
        "fields_checked": field_count,
        "charge": _compute_credits(col("document")),
    }


@cache
def _decoding_steps() -> list[dict[str, Column]]:
    """Return the columns to add, in order. Cached, as they are slow to rebuild per micro-batch."""
    document = when(
        is_successful_response(),
        parse_json_document(col("body"), schema(result=_RESULT)),
    )
    typed_rows = transform(
        "document.result.rows", lambda row: _cast_to_schema(row, FEED_ROW)
    )
    has_missing_column = reduce(
        or_, [array_max(f"rows.{name}").isNull() for name in FEED_ROW.names]
    )
    metrics = _build_response_metrics(
        has_missing_column, F.filter("rows", is_complete), lit(len(FEED_ROW))
    )
    return [{"document": document}, {"rows": typed_rows}, metrics]


def screen_responses(responses: DataFrame) -> DataFrame:
    """Like :func:`decode_responses`, but validate rows against every field in their response.

    The required fields are the trade columns plus any field found in any row of the response, so
    new feed fields are validated without being declared. Each row holds the trade columns, the
    sorted names of its ``missing`` fields and, if any are missing, its raw JSON ``content``.
    """

    def validate_row(element: Column, fields: Column) -> Column:
        def with_missing_fields(trade: Column) -> Column:
            null_fields = F.array(
                *[when(trade[name].isNull(), name) for name in TRADE.names]
            )
            missing_extras = F.filter("further", lambda name: ~has_value(fields[name]))
            missing = sort_array(concat(array_compact(null_fields), missing_extras))
            return trade.withField("missing", missing)

        def with_content(row: Column) -> Column:
            content = coalesce(as_json_text(element), lit("null"))
            return row.withField("content", when(size(row["missing"]) > 0, content))

        return evaluate_once(
            evaluate_once(_cast_to_schema(fields, TRADE), with_missing_fields),
            with_content,
        )

    body_schema = schema(result=schema(_BILLING, rows=ArrayType(TEXT)))
    document = when(
        is_successful_response(), parse_json_document(col("body"), body_schema)
    )
    objects = transform(
        "document.result.rows", lambda element: members(parse_object(element))
    )
    extra_fields = array_except(
        flatten(transform("objects", map_keys)), lit(TRADE.names)
    )
    has_missing_column = reduce(
        or_, [array_max(f"rows.{name}").isNull() for name in TRADE.names]
    )
    complete_rows = F.filter("rows", lambda row: size(row["missing"]) == 0)
    return (
        responses.withColumn("document", document)
        .withColumn("objects", objects)
        # Explode so that Spark cannot inline the expression and recompute the names for every row.
        .withColumn("further", explode(F.array(extra_fields)))
        .withColumn("rows", zip_with("document.result.rows", "objects", validate_row))
        .withColumns(
            _build_response_metrics(
                has_missing_column, complete_rows, array_size("further") + len(TRADE)
            )
        )
        .drop("document", "objects", "further")
    )


def _length(array: Column) -> Column:
    return coalesce(array_size(array), lit(0)).cast("long")


def explode_feed_rows(decoded_df: DataFrame) -> DataFrame:
    """Explode responses into feed rows, complete or not, with their response ID and position."""
    # posexplode_outer stops Spark from inferring a filter that would parse each body again.
    exploded_df = decoded_df.select(
        "response_id", "fetched_at", posexplode_outer("rows").alias("row_no", "row")
    )
    rows_df = exploded_df.filter(col("row_no").isNotNull())
    return rows_df.select("response_id", "fetched_at", "row_no", "row.*")


def scan_trade_responses(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Return the feed rows of deduplicated responses. Failed or unparseable responses yield none.

    With ``strict``, a response that a load would quarantine fails the job instead.
    """
    decoded_df = decode_responses(deduplicate_responses(responses))
    if strict:
        error = raise_error(format_string("response %d: %s", "response_id", "outcome"))
        validated_rows = when(is_malformed_response(), error).otherwise(col("rows"))
        decoded_df = decoded_df.withColumn("rows", validated_rows)
    return explode_feed_rows(decoded_df)


def query_scan_trade_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trade feed rows, typed but not yet cleaned."""
    return scan_trade_responses(read_input(spark, data_dir, "trade_responses"))
