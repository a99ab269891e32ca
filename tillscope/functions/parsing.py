"""Strict parsers for raw text. Each returns null for malformed input instead of raising.

A plain cast would trim whitespace and accept ``1d``, ``inf`` or a date without a time. The regex
patterns accept only the formats expected in an export.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    json_array_length,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    try_to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.types import BooleanType, LongType, StructType

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN)\z"
_PLAIN_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?: UTC)?\z"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,9})?(?: UTC|Z|[+-]\d\d(?::?\d\d)?)?\z"
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'

# Names of the built-in timestamp formats.
PLAIN, ISO = "plain", "iso"

_MICROSECOND = timedelta(microseconds=1)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer, returning null on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column, allow_infinity: bool = False) -> Column:
    """Parse a decimal with an optional exponent, ``NaN`` or, if allowed, a signed ``Infinity``."""
    is_valid = text.rlike(_NUMBER_PATTERN)
    if allow_infinity:
        is_valid |= text.isin("Infinity", "+Infinity", "-Infinity")
    return when(is_valid, text.try_cast("double"))


def parse_timestamp(text: Column, time_format: str = PLAIN) -> Column:
    """Parse a timestamp to UTC, ignoring the session time zone. Assume UTC if it has no offset.

    ``PLAIN`` is ``YYYY-MM-DD HH:MM:SS`` with an optional `` UTC`` suffix. ``ISO`` also accepts a
    ``T`` separator, fractional seconds, and ``Z`` or an offset. Any other format is treated as a
    Spark datetime pattern without a time zone.
    """
    if time_format == PLAIN:
        timestamp_ntz = replace(text, lit(" UTC")).try_cast("timestamp_ntz")
        return when(text.rlike(_PLAIN_TIMESTAMP_PATTERN), timestamp_ntz)
    if time_format == ISO:
        text_with_zone = when(
            text.rlike(r":\d\d:[\d.]+\z"), concat(text, lit("Z"))
        ).otherwise(text)
        instant = when(
            text.rlike(_ISO_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp_ltz")
        )
    else:
        instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{time_format} X"))
    return lit("1970-01-01").cast("timestamp_ntz") + unix_micros(instant) * _MICROSECOND


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line of any length into an array of fields.

    Double-quoted fields may contain commas and escaped (doubled) quotes. Other fields end at the
    next comma, so a line without quotes only needs a plain split.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
            field
        )

    fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def parse_json_integer(document: Column, field_name: str) -> Column:
    """Extract a top-level 64-bit integer field from a well-formed JSON object, or return null.

    Spark stops parsing at the object's closing brace and ignores trailing content. To detect it,
    the document is wrapped in an envelope whose final sentinel field is only reached if there is
    none. Trailing content that would parse as extra envelope fields is rejected by also requiring
    the document to parse as a single array element.
    """
    body_schema = StructType().add(field_name, LongType())
    envelope_schema = (
        StructType().add("body", body_schema).add("complete", BooleanType())
    )
    envelope = concat(lit('{"body":'), document, lit(',"complete":true}'))
    # Bind the envelope to a lambda argument so it is parsed once instead of once per field.
    parsed = array(from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS))
    value = transform(parsed, lambda x: when(x["complete"], x["body"][field_name]))[0]
    return when(json_array_length(concat(lit("["), document, lit("]"))) == 1, value)
