"""Convert CDC envelopes or table snapshots into flat, keyed records.

An envelope holds a row before and after a change. Its *image* is the old row for a delete and the new row otherwise.
A *row change* is an envelope from an included table with a known operation and an image containing the table's key.
Envelopes with the same `log_pos` are duplicates.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from rowtide.functions.decoding import wire
from rowtide.functions.payloads import set_fields, to_payload
from rowtide.functions.routing import partition_for_key
from rowtide.functions.sql import case_when, is_in, literal, quoted
from rowtide.functions.times import epoch_millis, from_epoch_millis
from rowtide.model import (
    DELETED_MARKER,
    FEED,
    OP_CODE,
    OP_NAMES,
    SOURCE_MILLIS,
    STRING,
    PIPELINE_TAG,
    Feed,
    Field,
    TableSpec,
    names,
)
from rowtide.operators.payloads import (
    PARSED,
    typed_column_exprs,
    unreadable_text_expr,
    with_parsed,
)
from rowtide.operators.records import row_key_expr
from rowtide.operators.rows import latest_per_key, union_all
from rowtide.sources.tables import ENVELOPE_SCHEMA, LOG_SCHEMA

PUBLISHED_SCHEMA = f"{LOG_SCHEMA}, log_pos bigint, id string"
TOPIC_LAYOUT = {"schema": PUBLISHED_SCHEMA, "partition_by": ("topic", "partition_no")}
QUARANTINE_SCHEMA = f"{ENVELOPE_SCHEMA}, reason string"


def filter_feed_envelopes(envelopes: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Filter envelopes to the feed's tables, matching on both schema and table name."""
    predicates = [
        f"(source_info.schema_name = {literal(spec.schema)} AND source_info.table_name = {literal(spec.name)})"
        for spec in feed.tables
    ]
    return envelopes.filter(" OR ".join(predicates))


def since(envelopes: DataFrame, start_time: datetime) -> DataFrame:
    """Return envelopes with a source timestamp at or after `start_time`. The filter is pushed down to the scan."""
    return envelopes.filter(f"source_info.ts_ms >= {epoch_millis(start_time)}")


def _unwrap_envelopes(
    envelopes: DataFrame, feed: Feed, fields: Sequence[Field]
) -> DataFrame:
    images = filter_feed_envelopes(envelopes, feed).selectExpr(
        "*",
        "source_info.table_name",
        f"{from_epoch_millis('source_info.ts_ms')} AS source_ts",
        "IF(op = 'd', before_row, after_row) AS image",
    )
    parsed = with_parsed(images, "image", [*feed.keys, *fields], wire)
    return parsed.selectExpr(
        "*", f"{row_key_expr(feed)} AS id", *typed_column_exprs(fields)
    )


def row_changes(
    envelopes: DataFrame, feed: Feed = FEED, fields: Sequence[Field] = ()
) -> DataFrame:
    """Extract row changes with `table_name`, `source_ts`, `image`, `id` and the image's `fields`. Keeps duplicates."""
    return _unwrap_envelopes(
        envelopes.filter(is_in("op", OP_NAMES)), feed, fields
    ).filter("id IS NOT NULL")


def plain_row_changes(envelopes: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Extract row changes, converting the dates, timestamps and amounts in `image` from wire to plain format.

    The consumer expects plain format. Values that cannot be decoded become null.
    """

    def convert_table_changes(spec: TableSpec) -> DataFrame:
        encoded_fields = [field for field in spec.fields if field.type != STRING]
        image_expr = set_fields(
            "image", {name: quoted(name) for name in names(encoded_fields)}
        )
        changes = row_changes(envelopes, feed.only(spec), encoded_fields)
        return changes.selectExpr(
            "log_pos", "op", "source_info", "table_name", "id", f"{image_expr} AS image"
        )

    return union_all(map(convert_table_changes, feed.tables))


def unusable_envelopes(envelopes: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Return deduplicated envelopes from included tables that are not valid row changes, with a rejection `reason`."""
    reason_expr = f"""CASE
        WHEN ({is_in("op", OP_NAMES)}) IS NOT TRUE THEN 'unknown_op'
        WHEN image IS NULL THEN 'no_image'
        WHEN {PARSED} IS NULL THEN 'not_object'
        WHEN id IS NULL THEN 'missing_key' END"""
    classified = _unwrap_envelopes(envelopes, feed, ()).selectExpr(
        *envelopes.columns, f"{reason_expr} AS reason"
    )
    return classified.filter("reason IS NOT NULL").dropDuplicates(["log_pos"])


def decode_row_changes(envelopes: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode all columns of a table's row changes, count each row's unparseable fields and deduplicate."""
    error_count_expr = " + ".join(
        f"int({unreadable_text_expr(field)} IS NOT NULL)" for field in spec.fields
    )
    changes = row_changes(envelopes, FEED.only(spec), spec.fields)
    return changes.selectExpr(
        "log_pos",
        "op",
        "source_ts",
        *names(spec.fields),
        f"{error_count_expr} AS unreadable_fields",
    ).distinct()


def snapshot_to_changes(
    snapshot: DataFrame, spec: TableSpec, started_at: datetime
) -> DataFrame:
    """Convert each snapshot row to a row change with operation `r` and a plain-format image.

    The changes use the snapshot's start time and negative log positions, so they never take precedence over a
    change made while the snapshot was running.
    """
    source_info_expr = (
        f"named_struct('schema_name', {literal(spec.schema)}, 'table_name', {literal(spec.name)}, "
        f"'ts_ms', {literal(epoch_millis(started_at))})"
    )
    return snapshot.selectExpr(
        "-1 - monotonically_increasing_id() AS log_pos",
        "'r' AS op",
        f"{source_info_expr} AS source_info",
        f"{literal(spec.name)} AS table_name",
        f"{spec.key} AS id",
        f"{to_payload({name: quoted(name) for name in names(spec.fields)})} AS image",
    )


def to_records(
    changes: DataFrame, published_at: datetime, feed: Feed = FEED
) -> DataFrame:
    """Flatten row changes into log records (`PUBLISHED_SCHEMA`), without a shuffle.

    The value is the image plus the metadata fields. A delete emits a record marked `__deleted`, followed by a
    tombstone. Offsets derive from `log_pos`, so they preserve source order and are deterministic across runs.
    """
    metadata = {
        OP_CODE.name: "op",
        SOURCE_MILLIS.name: "source_info.ts_ms",
        DELETED_MARKER.name: "string(op = 'd')",
        PIPELINE_TAG.name: literal(feed.tag),
    }
    key_expr = case_when(
        "table_name", {spec.name: to_payload({spec.key: "id"}) for spec in feed.tables}
    )
    topic_expr = case_when(
        "table_name", {spec.name: literal(feed.topic(spec)) for spec in feed.tables}
    )
    with_tombstones = changes.selectExpr(
        "*", "explode(IF(op = 'd', array(false, true), array(false))) AS tombstone"
    )
    return with_tombstones.selectExpr(
        f"binary({key_expr}) AS msg_key",
        f"IF(tombstone, NULL, binary({set_fields('image', metadata)})) AS msg_value",
        f"{topic_expr} AS topic",
        f"{partition_for_key('id', feed.partitions)} AS partition_no",
        "shiftleft(log_pos, 1) | bigint(tombstone) AS offset_no",
        f"{literal(published_at)} AS broker_ts",
        "log_pos",
        "id",
    )


def apply_changes_to_snapshot(
    snapshot: DataFrame, envelopes: DataFrame, spec: TableSpec, started_at: datetime
) -> DataFrame:
    """Apply the changes made since a snapshot started. `log_pos` identifies the change applied to each row.

    Earlier changes are already in the snapshot. The highest log position wins for each key.
    """
    recent_envelopes = since(envelopes, started_at)
    changes = row_changes(recent_envelopes, FEED.only(spec), spec.fields).selectExpr(
        *names(spec.fields), "log_pos", "op"
    )
    latest = latest_per_key(
        snapshot.unionByName(changes, allowMissingColumns=True), [spec.key], ["log_pos"]
    )
    return latest.filter("op IS DISTINCT FROM 'd'").drop("op")
