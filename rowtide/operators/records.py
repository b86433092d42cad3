"""Decode and classify message log records.

There are three kinds of record. A *tombstone* has no value. A *change* is a JSON object on one of the feed's topics
that contains its table's key. Anything else is classified as *broken* and belongs in a dead-letter table.

Rows with the same `POSITION_COLUMNS` are redeliveries of one record. Decoding needs no shuffle and does not
deduplicate them. Callers that count records deduplicate after selecting the columns they need; callers that select
one change per key can skip that step.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.payloads import is_tombstone, parse_value, decode_utf8
from rowtide.functions.routing import op_name, staging_table_name, topic_to_table
from rowtide.functions.sql import case_when, is_in, literal, struct
from rowtide.functions.times import from_epoch_millis
from rowtide.model import (
    CLAIMS,
    DELETED_MARKER,
    FEED,
    OP_CODE,
    SOURCE_MILLIS,
    Feed,
    Field,
    TableSpec,
    names,
)
from rowtide.operators.payloads import (
    PARSED,
    get_payload_form,
    typed_field_expr,
    typed_column_exprs,
    with_parsed,
)
from rowtide.operators.rows import latest_per_key

POSITION_COLUMNS = ("topic", "partition_no", "offset_no")
ARRIVAL_ORDER = ("offset_no", "partition_no")
SOURCE_ORDER = ("source_ts", *ARRIVAL_ORDER)

DEAD_LETTER_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, table_name string, reason string, "
    "broker_ts timestamp_ntz, msg_key binary, msg_value binary"
)


def row_key_expr(feed: Feed, alias: str = PARSED) -> str:
    """Return an expression that selects the row's key by `table_name` from a `with_parsed` struct of `feed.keys`."""
    return case_when(
        "table_name",
        {spec.name: typed_field_expr(spec.key_field, alias) for spec in feed.tables},
    )


def _decode_records(
    records: DataFrame, feed: Feed, fields: Sequence[Field]
) -> DataFrame:
    routed = records.selectExpr(
        "*",
        f"{topic_to_table('topic', feed)} AS table_name",
        f"{decode_utf8('msg_value')} AS payload",
    )
    fields_to_parse = [*feed.keys, OP_CODE, DELETED_MARKER, SOURCE_MILLIS, *fields]
    return with_parsed(
        routed, "payload", fields_to_parse, get_payload_form(feed)
    ).selectExpr(
        "*",
        f"{row_key_expr(feed)} AS id",
        f"{op_name(typed_field_expr(OP_CODE), typed_field_expr(DELETED_MARKER))} AS cdc_op",
        f"{from_epoch_millis(typed_field_expr(SOURCE_MILLIS))} AS source_ts",
        *typed_column_exprs(fields),
    )


def classify_records(
    records: DataFrame, feed: Feed = FEED, fields: Sequence[Field] = ()
) -> DataFrame:
    """Add each record's `kind` ('change', 'tombstone' or 'broken') and, for broken records, the failure `reason`.

    Changes also get the columns produced by `decode_changes`. Downstream steps read them from `payload`, so only
    broken records retain their `msg_key` and `msg_value`.
    """
    kind_expr = f"CASE WHEN id IS NOT NULL THEN 'change' WHEN {is_tombstone('msg_value')} THEN 'tombstone' ELSE 'broken' END"
    reason_expr = f"""CASE
        WHEN kind <> 'broken' THEN NULL
        WHEN table_name IS NULL THEN 'unknown_topic'
        WHEN payload IS NULL THEN 'bad_utf8'
        WHEN {PARSED} IS NOT NULL THEN 'missing_key'
        WHEN {parse_value("payload")} IS NULL THEN 'bad_json'
        ELSE 'not_object' END"""
    with_kind = _decode_records(records, feed, fields).selectExpr(
        "*", f"{kind_expr} AS kind"
    )
    with_reason = with_kind.selectExpr(
        f"* EXCEPT ({PARSED})", f"{reason_expr} AS reason"
    )
    raw_exprs = [
        f"IF(kind = 'broken', {column}, NULL) AS {column}"
        for column in ("msg_key", "msg_value")
    ]
    return with_reason.selectExpr("* EXCEPT (msg_key, msg_value)", *raw_exprs)


def reduce_for_merge(classified: DataFrame, deletes_apart: bool = False) -> DataFrame:
    """Deduplicate the output of `classify_records` for a merge by source time, using a single shuffle.

    Keeps the latest change per id, one copy of each broken record, and one tombstone per table. `deliveries` counts
    the input rows behind each output row. With `deletes_apart`, keeps both the latest delete and the latest
    non-delete change per id, since a soft delete needs the row's last known values.
    """
    group_cols = ["table_name", "kind", "id"]
    value_cols = [
        *SOURCE_ORDER,
        *(
            column
            for column in classified.columns
            if column not in (*group_cols, *SOURCE_ORDER)
        ),
    ]
    group_exprs = [
        f"IF(kind = 'broken', {struct(POSITION_COLUMNS)}, NULL)",
        *(["cdc_op = 'DELETE'"] if deletes_apart else []),
    ]
    grouped = classified.groupBy(*group_cols, *map(expr, group_exprs))
    latest = grouped.agg(
        expr(f"max({struct(value_cols)}) AS picked"), expr("count(*) AS deliveries")
    )
    return latest.selectExpr(*group_cols, "picked.*", "deliveries")


def filter_table_changes(classified: DataFrame, spec: TableSpec) -> DataFrame:
    """Filter the output of `classify_records` to one table's changes."""
    return classified.filter(f"kind = 'change' AND table_name = {literal(spec.name)}")


def decode_changes(
    records: DataFrame, feed: Feed = FEED, fields: Sequence[Field] = ()
) -> DataFrame:
    """Return the changes in `records`, with `table_name`, `payload`, `id`, `cdc_op`, `source_ts` and typed `fields`.

    The topic filter is pushed down to the scan, and only the requested fields are decoded. Supports streaming input.
    """
    return (
        _decode_records(records.filter(is_in("topic", feed.topics)), feed, fields)
        .filter("id IS NOT NULL")
        .drop(PARSED)
    )


def decode_timestamped_changes(records: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Return the changes that have a source timestamp across all tables, without their payloads."""
    changes = decode_changes(records, feed).filter("source_ts IS NOT NULL")
    return changes.selectExpr(
        *POSITION_COLUMNS, "table_name", "id", "cdc_op", "source_ts", "broker_ts"
    )


def decode_table_changes(
    records: DataFrame, spec: TableSpec, fields: Sequence[Field], feed: Feed = FEED
) -> DataFrame:
    """Decode one table's changes, selecting only `id`, `cdc_op`, `SOURCE_ORDER` and `fields`."""
    return decode_changes(records, feed.only(spec), fields).selectExpr(
        "id", "cdc_op", *SOURCE_ORDER, *names(fields)
    )


def get_latest_changes(
    records: DataFrame, spec: TableSpec, fields: Sequence[Field], feed: Feed = FEED
) -> DataFrame:
    """Return one table's latest change per id by source time. Nulls sort lowest; the highest offset breaks ties."""
    return latest_per_key(
        decode_table_changes(records, spec, fields, feed), ["id"], SOURCE_ORDER
    )


def get_claim_timeline(
    records: DataFrame, *columns: str, feed: Feed = FEED
) -> DataFrame:
    """Return the claim changes that have a source timestamp, with the requested claim `columns`."""
    return decode_table_changes(records, CLAIMS, CLAIMS.pick(*columns), feed).filter(
        "source_ts IS NOT NULL"
    )


def dead_letters(classified: DataFrame) -> DataFrame:
    """Return deduplicated broken records from `classify_records`, with target table, failure reason and raw bytes."""
    invalid = classified.filter("kind = 'broken'").selectExpr(
        *POSITION_COLUMNS,
        f"{staging_table_name('table_name')} AS table_name",
        "reason",
        "broker_ts",
        "msg_key",
        "msg_value",
    )
    return invalid.dropDuplicates(list(POSITION_COLUMNS))
