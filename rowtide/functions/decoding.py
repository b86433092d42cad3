"""Decoders that convert payload fields to typed values.

A value that is malformed or overflows its type is *unreadable* and decodes to null; decoders never raise. The payload
format, `plain` or `wire`, is always specified by the caller and never inferred: "1200" is both a valid amount and
valid base64.
"""

from collections.abc import Callable
from typing import NamedTuple

from rowtide.functions.payloads import extract_raw_field, extract_scalar_text
from rowtide.functions.sql import let, matches
from rowtide.functions.times import from_epoch_days, from_epoch_micros
from rowtide.model import AMOUNT, DATE, INTEGER, STRING, STRINGS, TIMESTAMP, VARIANT

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"T\d{2}:\d{2}:\d{2}\.\d{6}"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d{1,4})?"
_BASE64_PATTERN = r"[A-Za-z0-9+/]+={0,2}"


class RawField(NamedTuple):
    """The `value` that the JSON parser produced for the field `name` of `payload`."""

    value: str
    payload: str
    name: str


class TypeDecoder(NamedTuple):
    """The raw type to request from the JSON parser, and a function that converts it to the target type.

    Strings are several times cheaper to process than variants, which are used only where the JSON type or the exact
    digits of a number matter.
    """

    raw_type: str
    decode: Callable[[RawField], str]


DecoderFactory = Callable[[str], TypeDecoder]


def plain(data_type: str) -> TypeDecoder:
    """Return a decoder for the plain format: ISO dates and timestamps, and amounts as JSON numbers or numeric strings.

    Decimals round half away from zero. Other types, such as booleans and structs, follow Spark's variant casts.
    """
    if data_type == STRING:
        return TypeDecoder(STRING, lambda raw: extract_scalar_text(*raw))
    if data_type == DATE:
        return TypeDecoder(
            STRING, lambda raw: _cast_if_matches(raw.value, _DATE_PATTERN, DATE)
        )
    if data_type == TIMESTAMP:
        return TypeDecoder(
            STRING,
            lambda raw: _cast_if_matches(
                raw.value, _DATE_PATTERN + _TIME_PATTERN, TIMESTAMP
            ),
        )
    if data_type == INTEGER:
        return TypeDecoder(VARIANT, lambda raw: _decode_integer(raw.value))
    if data_type == STRINGS:
        return TypeDecoder(VARIANT, lambda raw: _decode_string_array(raw.value))
    if data_type.startswith("decimal"):
        return TypeDecoder(VARIANT, lambda raw: _decode_decimal(raw, data_type))
    return TypeDecoder(VARIANT, lambda raw: f"try_cast({raw.value} AS {data_type})")


def wire(data_type: str) -> TypeDecoder:
    """Return a decoder for the CDC connector's wire format: epoch days, epoch microseconds and base64 cents."""
    if data_type == DATE:
        return TypeDecoder(
            VARIANT,
            lambda raw: let(
                "_days", _decode_integer(raw.value), from_epoch_days("_days")
            ),
        )
    if data_type == TIMESTAMP:
        return TypeDecoder(
            VARIANT,
            lambda raw: let(
                "_micros", _decode_integer(raw.value), from_epoch_micros("_micros")
            ),
        )
    if data_type == AMOUNT:
        return TypeDecoder(VARIANT, lambda raw: _decode_base64_cents(raw.value))
    return plain(data_type)


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return f"IF({matches(text, pattern)}, try_cast({text} AS {data_type}), NULL)"


def _decode_integer(value: str) -> str:
    return (
        f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS bigint), NULL)"
    )


def _decode_string_array(value: str) -> str:
    """Decode an array of non-null strings. A cast alone would coerce numbers to strings and allow null elements."""
    is_string_array = f"schema_of_variant({value}) IN ('ARRAY<STRING>', 'ARRAY<VOID>')"
    items = f"IF({is_string_array}, try_cast({value} AS {STRINGS}), NULL)"
    return let(
        "_items", items, "IF(forall(_items, _item -> _item IS NOT NULL), _items, NULL)"
    )


def _decode_decimal(raw: RawField, data_type: str) -> str:
    """Decode a decimal, re-reading it from the payload if it was parsed as a double.

    A variant stores a number with an exponent or very many digits as a double, which can lose precision.
    """
    variant_type = f"schema_of_variant({raw.value})"
    text = f"IF({variant_type} = 'DOUBLE', {extract_raw_field(raw.payload, raw.name)}, string({raw.value}))"
    from_text = let(
        "_number", text, _cast_if_matches("_number", _NUMBER_PATTERN, data_type)
    )
    return f"IF({variant_type} IN ('STRING', 'BOOLEAN', 'DOUBLE'), {from_text}, try_cast({raw.value} AS {data_type}))"


def _decode_base64_cents(value: str) -> str:
    """Decode an amount from cents stored as a base64-encoded, big-endian two's-complement integer.

    Eighteen decimal digits fit in 15 hex digits, so everything before the last 15 must be sign extension.
    """
    text = f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)"
    hex_digits = f"IF(length(_text) % 4 = 0 AND {matches('_text', _BASE64_PATTERN)}, hex(try_to_binary(_text, 'base64')), NULL)"
    sign_extended = "right(concat(repeat(IF(_hex >= '8', 'F', '0'), 16), _hex), 16)"
    cents = f"try_cast(conv({sign_extended}, 16, -10) AS decimal(20,0))"
    amount = f"IF({matches('_hex', '(?:0*|F*).{0,15}')}, try_cast({cents} * 0.01 AS {AMOUNT}), NULL)"
    return let("_hex", let("_text", text, hex_digits), amount)
