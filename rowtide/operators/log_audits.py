"""Data quality checks for message log completeness, message keys and ordering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.payloads import decode_utf8
from rowtide.functions.sql import is_in
from rowtide.functions.times import millis_between
from rowtide.model import FEED, Feed
from rowtide.operators.payloads import with_parsed
from rowtide.operators.records import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    SOURCE_ORDER,
    classify_records,
    decode_changes,
    row_key_expr,
    decode_timestamped_changes,
)
from rowtide.operators.rows import earliest_per_key
from rowtide.operators.sequence import (
    next_value,
    with_window_measures,
    max_before,
    previous,
)


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Report redeliveries, offset gaps and the consumer resume offset for each topic partition.

    Offsets are aggregated into 64-bit bitmasks before the shuffle. A gap is either a run of zeros within a bitmask
    or a missing range between adjacent bitmasks.
    """
    bitmasks = records.groupBy(
        "topic", "partition_no", expr("offset_no & -64 AS base")
    ).agg(
        expr("bit_or(shiftleft(1L, int(offset_no & 63))) AS mask"),
        expr("count(*) AS deliveries"),
    )
    offset_ranges = bitmasks.selectExpr("*", "bin(mask) AS bits").selectExpr(
        "topic",
        "partition_no",
        "deliveries",
        "bit_count(mask) AS records",
        "base + (length(bits) - length(btrim(bits, '0'))) AS lowest",
        "base + (length(bits) - 1) AS highest",
        "transform(regexp_extract_all(btrim(bits, '0'), '0+', 0), zeros -> bigint(length(zeros))) AS inner_gaps",
    )
    return (
        with_window_measures(
            offset_ranges,
            ["topic", "partition_no"],
            ["lowest"],
            prior=previous("highest"),
        )
        .selectExpr(
            "*",
            "IF(lowest - prior > 1, array_append(inner_gaps, lowest - prior - 1), inner_gaps) AS gaps",
        )
        .groupBy("topic", "partition_no")
        .agg(
            expr("sum(deliveries) AS deliveries"),
            expr("sum(records) AS records"),
            expr("sum(deliveries - records) AS redelivered"),
            expr("min(lowest) AS first_offset"),
            expr("max(highest) + 1 AS resume_offset"),
            expr("sum(size(gaps)) AS gaps"),
            expr("max(highest) + 1 - min(lowest) - sum(records) AS missing_offsets"),
            expr("coalesce(max(array_max(gaps)), 0) AS largest_gap"),
        )
    )


def find_message_key_errors(records: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Find ids whose changes have a missing or mismatched message key, or span multiple partitions.

    Offsets only order a row's changes within a partition, and log compaction relies solely on the message key.
    """
    changes = decode_changes(records, feed).selectExpr(
        "table_name",
        "id",
        *ARRIVAL_ORDER,
        "msg_key IS NULL AS unkeyed",
        f"{decode_utf8('msg_key')} AS key_text",
    )
    return (
        with_parsed(changes.distinct(), "key_text", feed.keys)
        .groupBy("table_name", "id")
        .agg(
            expr("count(*) AS changes"),
            expr("count_if(unkeyed) AS without_key"),
            expr(
                f"count_if(NOT unkeyed AND NOT id <=> {row_key_expr(feed)}) AS wrong_key"
            ),
            expr("count(DISTINCT partition_no) AS partitions"),
        )
        .filter("without_key > 0 OR wrong_key > 0 OR partitions > 1")
    )


def find_unpaired_deletes(records: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Find deletes with no following tombstone and tombstones with no preceding delete, per partition and message key.

    A 'missing_tombstone' leaves a deleted row in a compacted topic indefinitely. An 'orphan_tombstone' is the only
    evidence of a delete that the consumer never received.
    """
    keyed = records.filter(f"msg_key IS NOT NULL AND {is_in('topic', feed.topics)}")
    role_expr = "IF(kind = 'change' AND cdc_op = 'DELETE', 'delete', kind)"
    classified = classify_records(keyed.selectExpr("*", "msg_key AS key_bytes"), feed)
    events = classified.selectExpr(
        *POSITION_COLUMNS, "key_bytes", "broker_ts", f"{role_expr} AS role"
    ).distinct()
    finding_expr = """CASE
        WHEN role = 'delete' AND NOT next_role <=> 'tombstone' THEN 'missing_tombstone'
        WHEN role = 'tombstone' AND NOT prior_role <=> 'delete' THEN 'orphan_tombstone' END"""
    key_cols = ["topic", "partition_no", "key_bytes"]
    return (
        with_window_measures(
            events,
            key_cols,
            ["offset_no"],
            prior_role=previous("role"),
            next_role=next_value("role"),
        )
        .selectExpr(
            *POSITION_COLUMNS,
            f"{finding_expr} AS finding",
            f"{decode_utf8('key_bytes')} AS msg_key",
            "broker_ts",
        )
        .filter("finding IS NOT NULL")
    )


def find_late_changes(records: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Find changes that arrived out of order, after a newer change to the same row.

    `arrived_last` flags the changes that a merge in arrival order would incorrectly keep.
    """
    changes = (
        decode_changes(records, feed)
        .selectExpr(*POSITION_COLUMNS, "id", "cdc_op", "source_ts")
        .distinct()
    )
    windowed = with_window_measures(
        changes,
        ["topic", "id"],
        ARRIVAL_ORDER,
        newest=max_before("source_ts"),
        next_offset=next_value("offset_no"),
    )
    return windowed.filter("newest > source_ts").selectExpr(
        *changes.columns,
        f"{millis_between('source_ts', 'newest')} AS behind_ms",
        "next_offset IS NULL AS arrived_last",
    )


def find_invalid_transitions(records: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Find invalid CDC operation transitions in source order, after deduplicating resent changes."""
    changes = decode_timestamped_changes(records, feed).selectExpr(
        "topic", "id", "cdc_op", *SOURCE_ORDER
    )
    deduplicated = earliest_per_key(
        changes, ["topic", "id", "cdc_op", "source_ts"], ARRIVAL_ORDER
    )
    anomaly_expr = """CASE
        WHEN prior.cdc_op <> 'DELETE' THEN IF(cdc_op = 'INSERT', 'insert_on_live', NULL)
        WHEN cdc_op = 'DELETE' THEN 'double_delete'
        WHEN cdc_op <> 'INSERT' THEN 'change_after_delete' END"""
    return (
        with_window_measures(
            deduplicated,
            ["topic", "id"],
            SOURCE_ORDER,
            prior=previous("struct(cdc_op, source_ts)"),
        )
        .filter("prior IS NOT NULL")
        .selectExpr(
            *POSITION_COLUMNS,
            "id",
            f"{anomaly_expr} AS anomaly",
            "source_ts",
            "prior.cdc_op AS previous_op",
            "prior.source_ts AS previous_ts",
        )
        .filter("anomaly IS NOT NULL")
    )
