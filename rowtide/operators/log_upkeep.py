"""Message log maintenance: normalization, compaction and dead-letter recovery."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.payloads import (
    field_count,
    is_tombstone,
    json_type,
    parse_value,
    set_fields,
    decode_utf8,
)
from rowtide.functions.routing import staging_table_name, topic_to_table
from rowtide.functions.sql import case_when
from rowtide.model import FEED, VARIANT, Feed, Field
from rowtide.operators.payloads import with_parsed
from rowtide.operators.records import POSITION_COLUMNS, decode_changes, row_key_expr
from rowtide.operators.rows import latest_per_key
from rowtide.operators.staging import stamped_payload_expr


def normalize_changes(
    records: DataFrame, now: datetime, feed: Feed = FEED
) -> DataFrame:
    """Return deduplicated changes with their staging table, id, operation, source time and stamped payload `data`."""
    changes = decode_changes(
        records.drop("msg_key", "broker_ts").distinct(), feed
    ).selectExpr(
        *POSITION_COLUMNS,
        f"{staging_table_name('topic')} AS table_name",
        "id",
        "cdc_op",
        "source_ts AS captured_at",
        f"{stamped_payload_expr(now)} AS data",
    )
    return changes.selectExpr(
        "* EXCEPT (data)", f"{field_count('data')} AS field_count", "data"
    )


def compact_log(records: DataFrame) -> DataFrame:
    """Keep the latest record per topic partition and message key, dropping it if it is a tombstone.

    `superseded` counts the earlier records it replaces. Records without a key are not compacted and supersede nothing.
    """
    key_cols = ["topic", "partition_no", "msg_key"]
    keyed = records.filter("msg_key IS NOT NULL")
    superseded_counts = keyed.groupBy(*key_cols).agg(
        expr("count(DISTINCT offset_no) - 1 AS superseded")
    )
    latest = latest_per_key(keyed, key_cols, ["offset_no"]).join(
        superseded_counts, key_cols
    )
    unkeyed = (
        records.filter("msg_key IS NULL").distinct().selectExpr("*", "0L AS superseded")
    )
    return unkeyed.unionByName(latest).filter(f"NOT {is_tombstone('msg_value')}")


def recovered(dead_letters: DataFrame, feed: Feed = FEED) -> DataFrame:
    """Return the dead letters fixed by a single `repair`, decoded by `decode_changes` at their original offsets.

    'unquote' decodes double-encoded JSON, 'unwrap' extracts the payload from a schema envelope, and
    'key_from_message' fills in the missing row key from the message key.
    """
    routed = dead_letters.selectExpr(
        *POSITION_COLUMNS,
        "broker_ts",
        "msg_key",
        f"{topic_to_table('topic', feed)} AS table_name",
        f"{decode_utf8('msg_key')} AS key_text",
        f"{decode_utf8('msg_value')} AS text",
    ).filter("table_name IS NOT NULL")
    envelopes = with_parsed(
        routed,
        "text",
        [Field("schema", VARIANT), Field("payload", VARIANT)],
        alias="wrapper",
    )
    parsed = with_parsed(
        envelopes, "key_text", feed.keys, alias="message_key"
    ).selectExpr(
        "*",
        f"{parse_value('text')} AS whole",
        f"{row_key_expr(feed, 'message_key')} AS message_id",
    )
    repair_expr = f"""CASE
        WHEN wrapper IS NULL THEN IF({json_type("whole")} = 'string', 'unquote', NULL)
        WHEN wrapper.payload IS NOT NULL THEN IF(wrapper.schema IS NOT NULL, 'unwrap', NULL)
        WHEN message_id IS NOT NULL THEN 'key_from_message' END"""
    set_key_expr = case_when(
        "table_name",
        {
            spec.name: set_fields("text", {spec.key: "message_id"})
            for spec in feed.tables
        },
    )
    value_exprs = {
        "unquote": "string(whole)",
        "unwrap": "to_json(wrapper.payload)",
        "key_from_message": set_key_expr,
    }
    candidates = parsed.selectExpr("*", f"{repair_expr} AS repair").selectExpr(
        "msg_key",
        f"binary({case_when('repair', value_exprs)}) AS msg_value",
        *POSITION_COLUMNS,
        "broker_ts",
        "repair",
    )
    return decode_changes(candidates, feed)
