"""Expressions to parse, serialize and edit payloads: source rows stored as JSON object strings."""

import re
from collections.abc import Iterable, Mapping

from rowtide.functions.sql import is_in, let, literal, matches, quoted

PARSE_ERROR = "_parse_error"

_JSON_WHITESPACE = " \t\r\n"
_ASCII_ESCAPE = r"\\u00[2-7]"
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*)'
_MARKED_STRING_OR_NUMBER = r'("(?:[^"\\#]++|\\.|#(?!"))*+)#(")|"#([^"]++)"'
_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'"
_PLAIN_JSON_OPTIONS = "'ignoreNullFields', 'false', 'timestampNTZFormat', " + literal(
    "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
)


def decode_utf8(raw: str) -> str:
    """Decode the bytes `raw` to a string, or null if they are not valid UTF-8.

    Validation takes half as long as parsing the JSON, so it is skipped for ASCII. Only ASCII keeps its byte length when
    decoded as Latin-1, which the JVM does many times faster.
    """
    is_ascii = f"octet_length(decode({raw}, 'ISO-8859-1')) = octet_length({raw})"
    return f"IF({is_ascii}, string({raw}), try_validate_utf8(string({raw})))"


def is_tombstone(raw: str) -> str:
    """Check whether a message value is null, empty or the JSON literal `null`."""
    is_json_null = matches(
        f"string({raw})", f"[{_JSON_WHITESPACE}]*null[{_JSON_WHITESPACE}]*"
    )
    return f"({raw} IS NULL OR length({raw}) = 0 OR (substring({raw}, 1, 1) <> binary('{{') AND {is_json_null}))"


def _drop_last_byte(text: str) -> str:
    return f"string(substring(binary({text}), 1, octet_length({text}) - 1))"


def _is_flat_object(text: str) -> str:
    """Check whether the only closing brace in `text` is its last character, which rules out nested objects."""
    return f"(endswith({text}, '}}') AND NOT contains({_drop_last_byte(text)}, '}}'))"


def _has_no_trailing_content(text: str) -> str:
    """Check that nothing follows the first JSON value in `text`.

    Spark's parsers stop after one value and ignore the rest. No trailing content is valid in both a one-element array
    and an object, so the text is wrapped in each and parsed.
    """
    valid_in_array = f"json_array_length(concat('[', {text}, ']')) <=> 1"
    valid_in_object = f"""json_object_keys(concat('{{"":', {text}, '}}')) IS NOT NULL"""
    return f"({valid_in_array} AND {valid_in_object})"


def parse_value(text: str) -> str:
    """Parse `text` as a variant, returning null unless it is exactly one JSON value."""
    return f"CASE WHEN {_has_no_trailing_content(text)} THEN try_parse_json({text}) END"


def parse_fields(text: str, field_types: Mapping[str, str]) -> str:
    """Parse only the given top-level fields into a struct of strings or variants, plus a `PARSE_ERROR` field.

    If `text` is not exactly one JSON object, the struct is null or its `PARSE_ERROR` is set.
    """
    schema = ", ".join(
        [
            *(f"{quoted(name)} {data_type}" for name, data_type in field_types.items()),
            f"{PARSE_ERROR} string",
        ]
    )
    checked_text = f"CASE WHEN {_is_flat_object(text)} OR {_has_no_trailing_content(text)} THEN {text} END"
    return f"from_json({checked_text}, {literal(schema)}, map({_STRICT_JSON_OPTIONS}, 'columnNameOfCorruptRecord', '{PARSE_ERROR}'))"


def parse_all_fields(payload: str) -> str:
    """Parse all top-level fields of `payload` into a map from name to variant."""
    return f"from_json({payload}, 'map<string, variant>', map({_STRICT_JSON_OPTIONS}))"


def extract_raw_field(payload: str, name: str) -> str:
    """Extract the field `name` as a string, preserving a number exactly as written in `payload`.

    The parsers convert some numbers to doubles, so all numbers are quoted first. This is slow; use it for rare values.
    """
    quoted_numbers = (
        f"""regexp_replace({payload}, {literal(_STRING_OR_NUMBER)}, '"$1$2"')"""
    )
    return f"from_json({quoted_numbers}, 'map<string, string>')[{literal(name)}]"


def extract_scalar_text(text: str, payload: str, name: str) -> str:
    """Return a scalar field as a string, preserving numbers as written. Arrays and objects return null.

    `text` is the parsed value of the field `name`. A parsed array, object or number is indistinguishable from a string
    with the same content, so in those rare cases the field is re-read from `payload`.
    """
    is_string = (
        f"schema_of_variant({parse_all_fields(payload)}[{literal(name)}]) = 'STRING'"
    )
    return f"""CASE
        WHEN startswith({text}, '[') OR startswith({text}, '{{') THEN IF({is_string}, {text}, NULL)
        WHEN {text} < ':' AND (contains({text}, '.') OR {text} IN ('0', '"Infinity"', '"-Infinity"'))
            THEN {extract_raw_field(payload, name)}
        ELSE {text} END"""


def extract_field_names(payload: str) -> str:
    """Return the top-level field names of `payload`, including fields with null values."""
    return f"json_object_keys({payload})"


def field_count(payload: str) -> str:
    """Count the top-level fields of `payload`, including fields with null values."""
    return f"array_size({extract_field_names(payload)})"


def json_type(variant: str) -> str:
    """Return the JSON type of `variant`: 'string', 'number', 'boolean', 'array', 'object' or 'null'."""
    type_names = "map('STR', 'string', 'VOI', 'null', 'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'object')"
    return f"coalesce({type_names}[left(schema_of_variant({variant}), 3)], 'number')"


def to_payload(values: Mapping[str, str]) -> str:
    """Serialize named expressions to a plain-format JSON object, with explicit nulls and no schema envelope."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in values.items())
    return f"to_json(named_struct({pairs}), map({_PLAIN_JSON_OPTIONS}))"


def _filter_fields(payload: str, names: Iterable[str], keep: bool) -> str:
    """Reserialize `payload`, keeping or dropping the named fields and preserving numbers exactly as written.

    Numbers are quoted so the parser leaves them intact. A # prefix on numbers and a # suffix on original strings
    distinguish the two.
    """
    marked_json = (
        f"""regexp_replace({payload}, {literal(_STRING_OR_NUMBER)}, '"$1#$2"')"""
    )
    name_matches = is_in("_name", (f"{name}#" for name in names))
    filtered_json = f"to_json(map_filter({parse_all_fields(marked_json)}, (_name, _value) -> {name_matches if keep else f'NOT {name_matches}'}))"
    return f"regexp_replace({filtered_json}, {literal(_MARKED_STRING_OR_NUMBER)}, '$1$2$3')"


def select_fields(payload: str, names: Iterable[str]) -> str:
    """Return a JSON object with only the named fields of `payload`, skipping any that are missing."""
    return f"coalesce({_filter_fields(payload, names, keep=True)}, '{{}}')"


def set_fields(payload: str, values: Mapping[str, str]) -> str:
    """Add or replace the named fields in the JSON object `payload`, preserving all other fields.

    A flat object is edited as text, which is fast and leaves all other bytes unchanged. If that could miss an existing
    field (nested objects, array values, escaped names), the object is parsed and reserialized instead.
    """
    names = list(values)
    json_prefix = _open_object_by_reserializing(payload, names)
    if all(re.fullmatch(r"\w+", name, re.ASCII) for name in names):
        edited_prefix = _open_object_by_text_edit(payload, names)
        json_prefix = let(
            "_cut",
            edited_prefix,
            f"IF(_cut IS NULL OR _cut RLIKE {literal(_ASCII_ESCAPE)}, {json_prefix}, _cut)",
        )
    return f"concat({json_prefix}, substring({to_payload(values)}, 2))"


def _open_object_by_text_edit(payload: str, names: list[str]) -> str:
    """Strip the named fields and the closing brace from a flat `payload` so that fields can be appended.

    Returns null if a text edit is not enough. In a flat object, a quoted name before a colon can only be a top-level
    field.
    """

    def contains_any_name(text: str) -> str:
        return " OR ".join(f"""contains({text}, '"{name}"')""" for name in names)

    remaining = "_open"
    for name in names:
        field_pattern = rf'"{name}"(?<!\\"{name}")\s*:\s*(?:"[^"\\]*"|[\w.+-]+)\s*,'
        remaining = f"regexp_replace({remaining}, {literal(field_pattern)}, '')"
    stripped_prefix = let(
        "_rest", remaining, f"IF({contains_any_name('_rest')}, NULL, _rest)"
    )
    json_prefix = f"IF({_is_flat_object(payload)} AND contains({payload}, ':'), concat({_drop_last_byte(payload)}, ','), NULL)"
    return let(
        "_open",
        json_prefix,
        f"IF({contains_any_name('_open')}, {stripped_prefix}, _open)",
    )


def _open_object_by_reserializing(payload: str, names: list[str]) -> str:
    """Reserialize any JSON object without the named fields or the closing brace so that fields can be appended.

    An object with duplicate nested keys cannot be parsed, so it keeps all its original fields.
    """
    json_object = f"coalesce({_filter_fields(payload, names, keep=False)}, btrim({payload}, {literal(_JSON_WHITESPACE)}))"
    return let(
        "_whole",
        json_object,
        f"IF(_whole = '{{}}', '{{', concat({_drop_last_byte('_whole')}, ','))",
    )
