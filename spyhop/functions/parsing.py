"""Parsers for text from external services. Malformed input yields null and never raises.

Spark reads any JSON value into a string field, which makes the string ``"12"`` and the number
``12`` indistinguishable. To tell them apart, every JSON string is prefixed with a space before
parsing; no other value starts with one. The leaves of a parsed document are these *marked* values.
Read them with :func:`parse_as`, :func:`as_text` or :func:`as_json_text`, and read an object's
entries with :func:`members`.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_from_entries,
    nullif,
    regexp_replace,
    replace,
    reverse,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from spyhop.schemas import BOOLEAN, DOUBLE, TEXT, TIMESTAMP, schema

# Data type for a JSON object whose keys are not known in advance.
JSON_OBJECT_TYPE = MapType(TEXT, TEXT)

# A plain cast is too lenient: it accepts "1d" and "NaN" as numbers and "12:00" as a time today.
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)
_TIMEZONE_PATTERN = r"( UTC|Z|[+-][0-9]{2}:[0-9]{2})"

# Standard JSON, plus the unquoted NaN token that the trade feed sends for an unknown price.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
# The NaN token as read into a string field: unlike a JSON string, it includes quotes.
_BARE_NAN = '"NaN"'
# Captures the text before the next unquoted number with a fraction or exponent, then that number.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"[^"]*+"|[^-"0-9]++|[-0-9]++(?![.eE]))*+)'
    r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,\]}])"
)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double. Allows a sign, fraction, exponent and space padding."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(DOUBLE))


def parse_instant(text: Column) -> Column:
    """Text like ``2024-04-01 12:00:00.000 UTC`` as a timestamp. Without a zone it is in UTC."""
    text_with_tz = when(
        text.rlike(rf"{_TIMESTAMP_PATTERN}{_TIMEZONE_PATTERN}\z"), text
    ).when(text.rlike(rf"{_TIMESTAMP_PATTERN}\z"), concat(text, lit(" UTC")))
    return text_with_tz.try_cast(TIMESTAMP)


def _try_cast_text(text: Column, data_type: DataType) -> Column:
    if data_type == TEXT:
        return nullif(text, lit(_BARE_NAN))
    if data_type == DOUBLE:
        return parse_number(text)
    if data_type == TIMESTAMP:
        return parse_instant(text)
    if data_type == BOOLEAN:
        return when(text == "true", True).when(text == "false", False)
    return text.try_cast(data_type)


def get_json_field(text: Column | str, name: str, data_type: DataType = TEXT) -> Column:
    """Extract a top-level field from a JSON object and cast it to ``data_type``."""
    field = from_json(text, schema(**{name: TEXT}), _JSON_OPTIONS)[name]
    return evaluate_once(field, lambda value: _try_cast_text(value, data_type))


def _extract_string(value: Column) -> Column:
    return when(value.startswith(" "), substr(value, lit(2)))


def parse_as(value: Column, data_type: DataType) -> Column:
    """Cast a marked value to ``data_type``. Text must be a JSON string; numbers may be quoted."""
    return (
        _extract_string(value)
        if data_type == TEXT
        else _try_cast_text(_extract_string(value).otherwise(value), data_type)
    )


def parse_identifier(value: Column) -> Column:
    """Return a marked string or integer as a string, without loss of precision."""
    return _extract_string(value).when(value.rlike(r"^-?[0-9]+\z"), value)


def has_value(value: Column) -> Column:
    """Check that a marked value is not missing, null or an unquoted NaN."""
    # The NaN token loses its quotes when a value is parsed a second time.
    return value.isNotNull() & ~value.isin(_BARE_NAN, "NaN")


def _unmark_json(json: Column) -> Column:
    """Strip the space marker from strings and unquote exact numbers in compact JSON."""
    return regexp_replace(json, r'^#|(?<!\\)(?:(") |"#([^"]*)")', "$1$2")


def as_text(value: Column) -> Column:
    """Return the content of a marked string, or the JSON text of any other marked value."""
    return _extract_string(value).otherwise(_unmark_json(value))


def as_json_text(value: Column) -> Column:
    """Serialize a marked value as JSON, preserving its type. A JSON null becomes SQL null."""
    quoted = to_json(substr(value, lit(2)).cast("variant"))
    return when(value.startswith(" "), quoted).otherwise(_unmark_json(value))


def parse_object(value: Column) -> Column:
    """Parse a marked value as :data:`JSON_OBJECT_TYPE`. Non-objects yield an empty map."""
    return _parse_nested(value, JSON_OBJECT_TYPE)


def members(json_object: Column) -> Column:
    """Map a :data:`JSON_OBJECT_TYPE`'s keys to marked values, keeping the last duplicate key."""

    def build_map(entries: Column) -> Column:
        keys = entries["key"]
        last_per_key = F.filter(
            entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
        )
        deduped = when(array_distinct(keys) == keys, entries).otherwise(last_per_key)
        map_entries = transform(
            deduped, lambda entry: struct(_extract_string(entry["key"]), entry["value"])
        )
        return map_from_entries(reverse(map_entries))

    return evaluate_once(reverse(F.map_entries(json_object)), build_map)


def parse_json_document(
    body: Column, target_schema: StructType, exact_numbers: bool = False
) -> Column:
    """Parse a JSON document into a ``target_schema`` struct, or null if it is not valid JSON.

    Leaf fields of ``target_schema`` must be strings or :data:`JSON_OBJECT_TYPE`, and hold marked
    values. Integers keep full precision. Other numbers are rounded to doubles, unless
    ``exact_numbers`` preserves them verbatim for :func:`as_text` and :func:`as_json_text`. A value
    that does not match the schema becomes null without affecting its siblings. Only documents with
    such a mismatch are parsed twice.
    """

    def parse(marked_json: Column) -> Column:
        # from_json ignores anything after the first value, so wrap the body in an array followed
        # by a sentinel. The sentinel's key has no space marker, so input cannot collide with it.
        fast_path = from_json(
            concat(lit('{"parts":['), marked_json, lit(',{"ended":true}]}')),
            schema(
                parts=ArrayType(
                    schema(_to_marked_schema(target_schema), ended=BOOLEAN)
                ),
                rejected=TEXT,
            ),
            {**_JSON_OPTIONS, "columnNameOfCorruptRecord": "rejected"},
        )
        array_json = concat(lit("["), marked_json, lit(',"ended"]'))
        fallback = evaluate_once(
            from_json(array_json, ArrayType(TEXT), _JSON_OPTIONS),
            lambda values: when(
                get(values, 1) == "ended", _parse_nested(values[0], target_schema)
            ),
        )

        def select_result(parsed: Column) -> Column:
            document, sentinel = (get(parsed["parts"], position) for position in (0, 1))
            is_valid = (
                sentinel["ended"] & parsed["rejected"].isNull() & document.isNotNull()
            )
            return when(
                is_valid, document.dropFields("ended").cast(target_schema)
            ).otherwise(fallback)

        return evaluate_once(fast_path, select_result)

    return evaluate_once(_mark_json_strings(body, exact_numbers), parse)


def _mark_json_strings(body: Column, exact_numbers: bool) -> Column:
    """Prefix each JSON string with a space by inserting one after every quote.

    Escaped backslashes and quotes are first rewritten as Unicode escapes, so that only string
    delimiters match.
    """
    for old, new in ((r"\\", r"\u005c"), (r"\"", r"\u0022"), ('"', '" ')):
        body = replace(body, lit(old), lit(new))
    return (
        regexp_replace(body, _NEXT_FLOAT_PATTERN, '$1"#$2"') if exact_numbers else body
    )


def _to_marked_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_marked_schema(data_type.elementType))
    if isinstance(data_type, StructType):
        return schema(
            **{
                f" {field.name}": _to_marked_schema(field.dataType)
                for field in data_type
            }
        )
    return data_type


def _parse_nested(value: Column, data_type: DataType) -> Column:
    """Parse one nesting level at a time, so a schema mismatch nulls only the affected value."""
    if data_type == TEXT:
        return value
    if isinstance(data_type, ArrayType):
        elements = from_json(
            when(value.startswith("["), value), ArrayType(TEXT), _JSON_OPTIONS
        )
        return transform(
            elements, lambda element: _parse_nested(element, data_type.elementType)
        )
    object_json = when(value.startswith("{"), value).otherwise("{}")
    if data_type == JSON_OBJECT_TYPE:
        return from_json(object_json, data_type, _JSON_OPTIONS)
    shallow_schema = _to_marked_schema(schema(**dict.fromkeys(data_type.names, TEXT)))
    return evaluate_once(
        from_json(object_json, shallow_schema, _JSON_OPTIONS),
        lambda parsed: struct(
            *[
                _parse_nested(parsed[f" {f.name}"], f.dataType).alias(f.name)
                for f in data_type
            ]
        ),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]
