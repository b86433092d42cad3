"""Jobs that decode, archive, compact and repair the message log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rowtide.functions.payloads import field_count
from rowtide.model import FEED, Feed
from rowtide.operators import log_upkeep
from rowtide.operators.records import (
    POSITION_COLUMNS,
    classify_records,
    dead_letters,
    decode_changes,
)
from rowtide.plans.common import (
    DRAIN,
    RUN_TIME,
    StreamOptions,
    resolve_output_folder,
    open_output_table,
    save,
)
from rowtide.plans.inputs import RECOVERED_TABLE, read_log
from rowtide.sources.scratch import new_scratch_path
from rowtide.sources.tables import LOG_SCHEMA
from rowtide.streaming.relay import LogArchiver
from rowtide.streaming.state import open_dead_letter_table


def change_log_normalize(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    feed: Feed = FEED,
) -> DataFrame:
    """Decode the log into a single table of change events with keys and timestamps, partitioned by target table."""
    changes = log_upkeep.normalize_changes(read_log(spark, data_dir), run_time, feed)
    return save(changes, output, "changes", partition_by=["table_name"])


def dead_letter_records(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = FEED
) -> DataFrame:
    """Idempotently append unprocessable records to the dead-letter table, with the failure reason and original bytes."""
    table = open_dead_letter_table(spark, resolve_output_folder(spark, output))
    invalid_records = dead_letters(classify_records(read_log(spark, data_dir), feed))
    table.append(
        invalid_records.join(table.read_unfolded(), list(POSITION_COLUMNS), "left_anti")
    )
    return table.read().selectExpr(
        *POSITION_COLUMNS,
        "table_name",
        "reason",
        "length(msg_value) AS value_bytes",
        "broker_ts",
    )


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output: str | None = None, feed: Feed = FEED
) -> DataFrame:
    """Recover dead letters, stored or still in the log, whose only defect is a wrapped payload or a missing key.

    They are appended to `recovered_records` with the log schema and their original offsets, so any job that reads the
    log can use them. Unrecoverable records stay in the dead-letter table. Returns all records recovered so far.
    """
    output = resolve_output_folder(spark, output)
    dead_letter_records(spark, data_dir, output, feed)
    dead_letter_table = open_dead_letter_table(spark, output)
    join_keys = list(POSITION_COLUMNS)
    recovered_table = open_output_table(
        spark, output, RECOVERED_TABLE, schema=f"{LOG_SCHEMA}, repair string"
    )
    recovered_table.append(
        log_upkeep.recovered(
            dead_letter_table.read().join(
                recovered_table.read(), join_keys, "left_anti"
            ),
            feed,
        )
    )
    dead_letter_table.replace(
        dead_letter_table.read().join(
            recovered_table.read().select(join_keys), join_keys, "left_anti"
        )
    )
    return decode_changes(recovered_table.read(), feed).selectExpr(
        *POSITION_COLUMNS,
        "repair",
        "id",
        "cdc_op",
        "source_ts AS captured_at",
        f"{field_count('payload')} AS field_count",
    )


def change_log_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the log for backfills: write the last record per key, dropping keys whose last record is a tombstone."""
    compacted = log_upkeep.compact_log(read_log(spark, data_dir))
    stored = save(
        compacted, output, "compacted_log", partition_by=["topic", "partition_no"]
    ).fillna("", "topic")
    return stored.selectExpr(
        *POSITION_COLUMNS, "broker_ts", "length(msg_value) AS value_bytes", "superseded"
    )


def stream_change_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stream: StreamOptions = DRAIN,
    feed: Feed = FEED,
) -> DataFrame:
    """Archive every record exactly once. Returns the archive's totals per topic, partition and day."""
    archiver = LogArchiver(spark, output or new_scratch_path(spark))
    stream.consume_log(archiver, data_dir, feed)
    daily_groups = archiver.read().groupBy("topic", "partition_no", "broker_date")
    return daily_groups.agg(
        expr("count(*) AS records"),
        expr("count_if(msg_value IS NULL) AS null_values"),
        expr("coalesce(sum(length(msg_value)), 0) AS value_bytes"),
        expr("min(offset_no) AS first_offset"),
        expr("max(offset_no) AS last_offset"),
    )
