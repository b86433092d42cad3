"""Parse JSON payloads into typed columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from rowtide.functions.decoding import DecoderFactory, RawField, plain, wire
from rowtide.functions.payloads import PARSE_ERROR, parse_fields
from rowtide.functions.sql import quoted
from rowtide.model import Feed, Field

PARSED = "parsed"


def get_payload_form(feed: Feed) -> DecoderFactory:
    """Return the decoder factory for the feed's payload format."""
    return wire if feed.wire_form else plain


def with_parsed(
    df: DataFrame,
    payload_col: str,
    fields: Iterable[Field],
    decoder_factory: DecoderFactory = plain,
    alias: str = PARSED,
) -> DataFrame:
    """Parse `payload_col` into a struct `alias` of typed `fields`, or null if the payload is not a JSON object.

    Missing, JSON null and unparseable fields are null. Parsing is wrapped in a single-row generator because the
    optimizer would inline a plain projection into every filter on its result and parse each payload several times.
    """
    decoders = {
        field.name: (plain if field.promoted else decoder_factory)(field.type)
        for field in fields
    }
    field_exprs = [
        f"{decoder.decode(RawField(f'_raw.{quoted(name)}', payload_col, name))} AS {quoted(name)}"
        for name, decoder in decoders.items()
    ]
    raw_expr = parse_fields(
        payload_col, {name: decoder.raw_type for name, decoder in decoders.items()}
    )
    decoded_expr = f"IF(_raw IS NOT NULL AND _raw.{PARSE_ERROR} IS NULL, struct({', '.join(field_exprs)}, _raw AS _raw), NULL)"
    return df.selectExpr(
        "*", f"explode(transform(array({raw_expr}), _raw -> {decoded_expr})) AS {alias}"
    )


def typed_field_expr(field: Field, alias: str = PARSED) -> str:
    """Return an expression that reads `field` from the struct added by `with_parsed`."""
    return f"{alias}.{quoted(field.name)}"


def typed_column_exprs(fields: Iterable[Field], alias: str = PARSED) -> list[str]:
    """Return a `typed_field_expr` for each field, aliased to the field name."""
    return [
        f"{typed_field_expr(field, alias)} AS {quoted(field.name)}" for field in fields
    ]


def unreadable_text_expr(field: Field, alias: str = PARSED) -> str:
    """Return an expression for the raw text of `field` if it is present but failed to parse, otherwise null."""
    return f"IF({typed_field_expr(field, alias)} IS NULL, string({alias}._raw.{quoted(field.name)}), NULL)"


def with_fields(
    df: DataFrame,
    payload_col: str,
    fields: Sequence[Field],
    decoder_factory: DecoderFactory = plain,
) -> DataFrame:
    """Add a typed column for each of `fields`, parsed from `payload_col`."""
    return with_parsed(df, payload_col, fields, decoder_factory).selectExpr(
        f"* EXCEPT ({PARSED})", *typed_column_exprs(fields)
    )
