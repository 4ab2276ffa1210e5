"""Tests for column expressions: UTC periods, string parsing and exact sums."""

import json
from datetime import UTC, date, datetime, timedelta, timezone

from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import ArrayType

from spyhop.functions import parsing, periods
from spyhop.functions.money import to_money, total
from spyhop.schemas import TEXT, schema
from tests.builders import at
from tests.compare import collect_sorted_rows


def evaluate(spark, build_expr, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    results = (
        df.select("text", build_expr(col("text")).alias("value")).toArrow().to_pylist()
    )
    return {row["text"]: row["value"] for row in results}


def test_periods_use_utc_regardless_of_session_time_zone(spark):
    timestamps = map(
        at, ["2024-03-10 02:30:00.000120", "2024-03-11", "1969-12-31 23:59:59.5"]
    )
    df = spark.createDataFrame([(ts,) for ts in timestamps], "block_time timestamp")
    periods_df = df.select(
        periods.format_utc_iso("block_time"),
        periods.utc_day(),
        periods.utc_week(),
        periods.month_end(periods.utc_month()),
        periods.shift_timestamp("block_time", -periods.ONE_DAY),
    )
    assert [tuple(map(str, row)) for row in collect_sorted_rows(periods_df)] == [
        (
            "1969-12-31T23:59:59.500000+00:00",
            *("1969-12-31", "1969-12-29", "1969-12-31", "1969-12-30 23:59:59.500000"),
        ),
        (
            "2024-03-10T02:30:00.000120+00:00",
            *("2024-03-10", "2024-03-04", "2024-03-31", "2024-03-09 02:30:00.000120"),
        ),
        (
            "2024-03-11T00:00:00.000000+00:00",
            *("2024-03-11", "2024-03-11", "2024-03-31", "2024-03-10 00:00:00"),
        ),
    ]


def test_run_time_resolves_to_previous_day_and_current_month():
    seoul_morning = datetime(2024, 3, 1, 8, tzinfo=timezone(timedelta(hours=9)))
    assert periods.resolve_run_days(seoul_morning) == [date(2024, 2, 28)]
    assert periods.resolve_run_months(seoul_morning) == [date(2024, 2, 1)]
    assert periods.resolve_run_days(datetime(2024, 3, 1, 1, 45)) == [date(2024, 2, 29)]
    assert periods.resolve_run_months(datetime(2024, 3, 1, 1, 40)) == [date(2024, 3, 1)]
    assert periods.resolve_run_months([date(2024, 2, 9), date(2024, 2, 3)]) == [
        date(2024, 2, 1)
    ]
    assert len(periods.days_in_months([date(2024, 2, 1), date(2024, 4, 1)])) == 29 + 30


def test_parse_number_accepts_only_decimal_strings(spark):
    valid = {"12": 12, "1.5": 1.5, "1e3": 1000, " 7 ": 7, "-2": -2, "+.5": 0.5, "3.": 3}
    invalid = dict.fromkeys(
        ["abc", "0x1f", "1d", "NaN", "Infinity", "1,200", "7\n", "", None]
    )
    assert evaluate(spark, parsing.parse_number, valid | invalid) == valid | invalid


def test_parse_instant_requires_full_date_and_time(spark):
    noon = datetime(2024, 4, 1, 12, tzinfo=UTC)
    valid = [
        "2024-04-01 12:00:00.000 UTC",
        "2024-04-01T21:00:00+09:00",
        "2024-04-01 12:00:00",
    ]
    invalid = ["pending", "2024", "12:00", "2024-02-30 12:00:00.000 UTC", "now", ""]
    expected = dict.fromkeys(valid, noon) | dict.fromkeys(invalid)
    assert evaluate(spark, parsing.parse_instant, expected) == expected


def test_parse_json_document_rejects_malformed_json_and_nulls_only_mismatched_fields(
    spark,
):
    json_schema = schema(rows=ArrayType(schema(a=TEXT)), n=TEXT)
    # The malformed documents are synthetic test data.
    malformed = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}}',
        "{'n': 1}",
        '{"rows": [{"a": tru}]}',
        "",
        None,
    ]
    malformed += [
        '{"n": 1},"x":1',
        '{"n": 1},{"ended":true}]}',
        '{"n": 1}],"x":[1',
        '1,"ended"]',
    ]
    expected = dict.fromkeys(malformed) | {
        '{"rows": "[{}]", "n": 2}': {"rows": None, "n": "2"},
        '{"rows": [{"a": 1}, 5], "n": 2}': {
            "rows": [{"a": "1"}, {"a": None}],
            "n": "2",
        },
        '{"rows": {"a": 1}, "n": 2}': {"rows": None, "n": "2"},
        '{"n": ' + "9" * 78 + "}": {"rows": None, "n": "9" * 78},
        "[]": {"rows": None, "n": None},
        "null": {"rows": None, "n": None},
    }
    assert (
        evaluate(
            spark, lambda body: parsing.parse_json_document(body, json_schema), expected
        )
        == expected
    )


def read_field(parser, exact_numbers: bool = False):
    """Return an expression builder that embeds text as a JSON field and reads it with ``parser``."""

    def build_expr(text):
        body = concat(lit('{"field": '), text, lit("}"))
        return parser(
            parsing.parse_json_document(body, schema(field=TEXT), exact_numbers)[
                "field"
            ]
        )

    return build_expr


def test_text_accepts_only_strings_and_identifiers_also_accept_integers(spark):
    strings = {
        json.dumps(text): text
        for text in ["", " a ", "false", "[]", '"NaN"', 'é\\" \\']
    }
    strings[r'"\u0022 \\u0022"'] = r'" \u0022'
    non_strings = dict.fromkeys(
        ['{"a": 1}', "[]", "false", "Infinity", "NaN", "1.5", "null", "7"]
    )
    parse_text = read_field(lambda value: parsing.parse_as(value, TEXT))
    assert evaluate(spark, parse_text, strings | non_strings) == strings | non_strings
    identifiers = strings | non_strings | {"7": "7", "9" * 78: "9" * 78}
    assert (
        evaluate(spark, read_field(parsing.parse_identifier), identifiers)
        == identifiers
    )


def test_as_json_text_preserves_type_and_precision(spark):
    strings = map(
        json.dumps, ['a "b"', "123", "null", "[pending] art", "#1.5", '1.5, " "#2"']
    )
    nested = r'{"a":0.123456789012345678901,"":["","\" 1.5]","\\",-2E+400,{"#":true}]}'
    expected = {text: text for text in [*strings, nested, '{"a":1}', "1.5"]} | {
        "null": None
    }
    assert evaluate(spark, read_field(parsing.as_json_text, True), expected) == expected


def test_money_sums_have_no_floating_point_error(spark):
    amounts_df = spark.createDataFrame(
        [(0.1,), (0.2,), (None,), (4e-7,)], "amount_usd double"
    )
    assert amounts_df.agg(total(to_money()).cast("double")).first()[0] == 0.3
    assert amounts_df.limit(0).agg(total(to_money())).first()[0] == 0
