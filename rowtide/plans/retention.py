"""Data retention jobs: purge delete markers, erase deleted members and restore tables after topic retention expires."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtide.concurrency import run_concurrently
from rowtide.functions.payloads import field_count
from rowtide.functions.routing import staging_table_name, topic_to_table
from rowtide.functions.sql import literal
from rowtide.model import FEED, MEMBERS, UPDATED_AT, Feed, TableSpec
from rowtide.operators import retention
from rowtide.operators.payloads import get_payload_form, with_fields
from rowtide.operators.records import (
    ARRIVAL_ORDER,
    SOURCE_ORDER,
    classify_records,
    dead_letters,
    decode_changes,
    decode_table_changes,
)
from rowtide.operators.rows import latest_per_key, union_all
from rowtide.plans import log, staging, warehouse
from rowtide.plans.common import RUN_TIME, resolve_output_folder, save
from rowtide.plans.inputs import (
    ERASED_TABLE,
    RECOVERED_TABLE,
    has_parquet,
    read_corrections,
    read_log,
    read_staging,
)
from rowtide.sources.scratch import working_tables
from rowtide.streaming.state import open_dead_letter_table


def staging_marker_purge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = datetime(2024, 8, 1),
    retention_hours: float = 24,
    feed: Feed = FEED,
) -> DataFrame:
    """Purge delete markers that are older than the log's retention period and not needed by any change in the log.

    All rows of a purged id are removed so that older versions cannot reappear. Returns the outcome for each staged id.
    """
    output, cutoff = resolve_output_folder(spark, output), run_time - timedelta(
        hours=retention_hours
    )
    records = read_log(spark, data_dir)
    tables = read_staging(spark, f"{output},{data_dir}", feed)

    def purge_table(spec: TableSpec) -> DataFrame:
        classified = retention.classify_delete_markers(
            tables[spec], decode_table_changes(records, spec, (), feed), cutoff
        )
        outcomes = save(classified, output, f"purge_outcomes_{spec.name}")
        retained = retention.exclude_ids(
            tables[spec], outcomes.filter("outcome = 'purged'")
        )
        retained_counts = (
            save(retained, output, f"staging_{spec.name}").groupBy("id").count()
        )
        return outcomes.join(retained_counts, "id", "left").selectExpr(
            f"{staging_table_name(literal(spec.name))} AS table_name",
            *outcomes.columns,
            "coalesce(count, 0) AS rows_left",
        )

    return union_all(
        run_concurrently(spark, *(partial(purge_table, spec) for spec in tables))
    )


def deleted_member_erasure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2025, 1, 1),
    run_time: datetime = RUN_TIME,
    feed: Feed = FEED,
) -> DataFrame:
    """Redact the personal data of members deleted before `cutoff` from the members log, staging and dead letters.

    Keys, offsets and metadata are preserved, so a replay produces the same live members. Claims are retained for audit.
    The inputs and superseded output folders still contain the personal data until their owner removes them. Returns the
    action taken for each record.
    """
    output, feed = resolve_output_folder(spark, output), feed.only(MEMBERS)
    records = read_log(spark, data_dir).filter(f"topic = {literal(*feed.topics)}")
    (staged,), dead_letter_table = read_staging(
        spark, f"{output},{data_dir}", feed
    ).values(), open_dead_letter_table(spark, output)
    with working_tables(spark) as materialize:
        markers = materialize(
            retention.build_erasure_markers(
                staged, records, MEMBERS, cutoff, run_time, feed
            )
        )
        invalid_records = materialize(
            dead_letter_table.folded(
                dead_letter_table.read_unfolded().unionByName(
                    dead_letters(classify_records(records, feed))
                )
            )
        )
        redacted_staging = retention.exclude_ids(staged, markers).unionByName(
            markers, allowMissingColumns=True
        )
        redacted_log, *_ = run_concurrently(
            spark,
            lambda: save(
                retention.redact_log(records, markers, MEMBERS, feed),
                output,
                ERASED_TABLE,
            ),
            lambda: save(redacted_staging, output, "staging_members"),
            lambda: dead_letter_table.replace(
                retention.redact_dead_letters(invalid_records, markers, MEMBERS, feed)
            ),
        )
    detail_exprs = {
        "last_name": "last_name",
        "dob": "dob",
        "field_count": field_count("payload"),
    }
    return classify_records(
        redacted_log, feed, MEMBERS.pick("last_name", "dob")
    ).selectExpr(
        "partition_no",
        "offset_no",
        "subject AS member_id",
        "action",
        *(
            f"IF(kind = 'change', {expr}, NULL) AS {name}"
            for name, expr in detail_exprs.items()
        ),
    )


def archive_restore(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    feed: Feed = FEED,
) -> DataFrame:
    """Restore staging and the daily report from a stored log and its recovered dead letters.

    If `data_dir` still contains the topics, they are archived first; otherwise it may contain any stored log. Returns
    each restored row alongside the change that restoring from the compacted log alone would have selected.
    """
    output, archive_dir = resolve_output_folder(spark, output), data_dir
    if has_parquet(spark, data_dir, "topic_records"):
        archive_dir = f"{output}/archived"
        log.stream_change_archive(spark, data_dir, archive_dir, feed=feed)
    run_concurrently(
        spark,
        lambda: log.change_log_compact(spark, archive_dir, f"{output}/compacted"),
        lambda: log.dead_letter_replay(spark, archive_dir, output, feed),
    )
    log_dirs = f"{output},{archive_dir}"
    staging.staging_merge_soft(spark, log_dirs, output, run_time, feed)
    warehouse.daily_summary_backfill(spark, log_dirs, output, feed)

    row_keys = ["table_name", "id"]
    position_keys = ["table_name", *ARRIVAL_ORDER]
    restored = union_all(
        df.selectExpr(f"{literal(spec.name)} AS table_name", "* EXCEPT (updated_at)")
        for spec, df in read_staging(spark, output, feed).items()
    )
    recovered_positions = read_corrections(
        spark, log_dirs, [RECOVERED_TABLE]
    ).selectExpr(
        f"{topic_to_table('topic', feed)} AS table_name",
        *ARRIVAL_ORDER,
        "true AS repaired",
    )
    compacted = decode_changes(read_log(spark, f"{output}/compacted"), feed).select(
        *row_keys, "cdc_op", *SOURCE_ORDER
    )
    latest_compacted = latest_per_key(compacted, row_keys, SOURCE_ORDER).selectExpr(
        *row_keys, "struct(cdc_op, offset_no) AS other"
    )
    parsed = with_fields(restored, "data", [UPDATED_AT], get_payload_form(feed))
    joined = parsed.join(recovered_positions, position_keys, "left").join(
        latest_compacted, row_keys, "left"
    )
    return joined.selectExpr(
        *row_keys,
        "cdc_op",
        "captured_at",
        "offset_no",
        "repaired IS TRUE AS recovered",
        "updated_at AS row_updated_at",
        "other.cdc_op AS compacted_op",
        "other.offset_no AS compacted_offset_no",
    )
