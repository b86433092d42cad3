"""Change stream metrics: batch sizes, latency, churn and hot keys."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.measures import distinct_sketch
from rowtide.functions.sql import case_when, literal, struct
from rowtide.functions.times import interval_index, millis_between
from rowtide.model import FEED, Feed, TableSpec
from rowtide.operators.quantiles import percentile_expr, rank_values
from rowtide.operators.records import (
    POSITION_COLUMNS,
    SOURCE_ORDER,
    classify_records,
    decode_changes,
    decode_timestamped_changes,
)
from rowtide.operators.rows import union_all
from rowtide.operators.sequence import with_window_measures, sum_before

# Target latency from the source commit to each pipeline stage.
LATENCY_TARGETS_MS = {"topic": 1_000, "staging": 11_000, "conformed": 360_000}

_SKETCH_SHARDS = 64


def batch_counts(records: DataFrame, batch_size: int, feed: Feed = FEED) -> DataFrame:
    """Split deliveries into batches of `batch_size` in arrival order and count each record kind per batch and topic."""
    deliveries = classify_records(records, feed).selectExpr(
        "broker_ts",
        *POSITION_COLUMNS,
        "kind",
        "kind = 'change' AND cdc_op = 'DELETE' AS is_delete",
    )
    return (
        with_window_measures(
            deliveries, [], ["broker_ts", *POSITION_COLUMNS], earlier=sum_before("1")
        )
        .groupBy(expr(f"earlier DIV {batch_size} AS batch_no"), "topic")
        .agg(
            expr("count(*) AS records"),
            expr("count_if(kind = 'change') AS changes"),
            expr("count_if(kind = 'tombstone') AS tombstones"),
            expr("count_if(kind = 'broken') AS broken"),
            expr("count_if(is_delete) AS deletes"),
        )
        .selectExpr("*", "sum(records) OVER (PARTITION BY batch_no) AS batch_records")
    )


def compute_stage_latencies(
    records: DataFrame,
    staging_tables: Iterable[DataFrame],
    conformed: DataFrame,
    feed: Feed = FEED,
) -> DataFrame:
    """Compute exact latency percentiles and the number of changes within target, per stage and source commit date."""

    def compute_lags(
        df: DataFrame, stage: str, start_col: str, end_col: str
    ) -> DataFrame:
        return df.filter(
            f"{start_col} IS NOT NULL AND {end_col} IS NOT NULL"
        ).selectExpr(
            f"'{stage}' AS stage",
            f"date({start_col}) AS source_date",
            f"{millis_between(start_col, end_col)} AS lag_ms",
        )

    changes = (
        decode_timestamped_changes(records, feed)
        .selectExpr(*POSITION_COLUMNS, "source_ts", "broker_ts")
        .distinct()
    )
    stage_lags = [
        compute_lags(changes, "topic", "source_ts", "broker_ts"),
        *(
            compute_lags(staging, "staging", "captured_at", "updated_at")
            for staging in staging_tables
        ),
        compute_lags(conformed, "conformed", "source_ts", "ingested_at"),
    ]
    target_expr = case_when(
        "stage",
        {stage: literal(millis) for stage, millis in LATENCY_TARGETS_MS.items()},
    )
    return (
        rank_values(union_all(stage_lags), ["stage", "source_date"], "lag_ms")
        .groupBy("stage", "source_date")
        .agg(
            expr("sum(frequency) AS measured"),
            expr(f"sum(IF(lag_ms < {target_expr}, frequency, 0)) AS within_target"),
            expr(f"{percentile_expr('lag_ms', 50)} AS p50_ms"),
            expr(f"{percentile_expr('lag_ms', 95)} AS p95_ms"),
            expr("max(lag_ms) AS max_ms"),
        )
    )


def count_missed_by_polling(
    records: DataFrame, poll_seconds: int, feed: Feed = FEED
) -> DataFrame:
    """Count the changes polling would miss per table and day: deletes and versions overwritten between polls."""
    changes = decode_timestamped_changes(records, feed).filter("cdc_op <> 'SNAPSHOT'")
    poll_index_expr = interval_index("source_ts", poll_seconds)
    interval_counts = (
        changes.selectExpr(
            "table_name", "id", *SOURCE_ORDER, "cdc_op = 'DELETE' AS is_delete"
        )
        .distinct()
        .groupBy(
            "table_name",
            "id",
            expr("date(source_ts) AS source_date"),
            expr(poll_index_expr),
        )
        .agg(
            expr("count(*) AS changes"),
            expr("count_if(is_delete) AS deletes"),
            expr(f"int(NOT max_by(is_delete, {struct(SOURCE_ORDER)})) AS visible"),
        )
    )
    return interval_counts.groupBy("table_name", "source_date").agg(
        expr("sum(changes) AS changes"),
        expr("sum(deletes) AS deletes"),
        expr("sum(changes - deletes - visible) AS overwritten"),
        expr("sum(visible) AS visible"),
        expr("sum(changes - visible) / sum(changes) AS missed_share"),
    )


def estimate_changed_keys(
    records: DataFrame, window_days: Sequence[int] = (1, 7, 30), feed: Feed = FEED
) -> DataFrame:
    """Estimate the number of distinct changed ids per table and day over each trailing window in `window_days`.

    Builds one HyperLogLog sketch per day and unions the daily sketches within each window.
    """
    daily_sketches = (
        decode_timestamped_changes(records, feed)
        .groupBy("table_name", expr("date(source_ts) AS source_date"))
        .agg(expr(f"{distinct_sketch('id')} AS ids"))
    )
    window_spec = "PARTITION BY table_name ORDER BY unix_date(source_date)"
    estimate_exprs = [
        f"hll_sketch_estimate(hll_union_agg(ids) OVER ({window_spec} RANGE {days - 1} PRECEDING)) AS ids_{days}d"
        for days in window_days
    ]
    return daily_sketches.selectExpr("table_name", "source_date", *estimate_exprs)


def find_frequent_values(
    records: DataFrame,
    spec: TableSpec,
    columns: Sequence[str],
    min_support: float = 0.01,
    feed: Feed = FEED,
) -> DataFrame:
    """Find values of string `columns` that occur in at least a `min_support` fraction of a table's changes.

    Counts include redeliveries. A single pass builds frequent-items sketches for a fixed number of shards, so only
    sketches are shuffled. The top-k counts are then summed across shards. The sketch size and k are chosen so that
    the frequency error is less than a tenth of `min_support`, and no value below half of `min_support` is reported.
    """
    top_k = math.ceil(20 / min_support)
    top_k_entries = ", ".join(
        f"{literal(column)}, approx_top_k({column}, {top_k}, {4 * top_k})"
        for column in columns
    )
    return (
        decode_changes(records, feed.only(spec), spec.pick(*columns))
        .groupBy(expr(f"pmod(shiftright(offset_no, 20), {_SKETCH_SHARDS})"))
        .agg(expr("count(*) AS changes"), expr(f"map({top_k_entries}) AS tops"))
        .selectExpr("changes", "explode(tops) AS (field_name, top)")
        .selectExpr("changes", "field_name", "posexplode_outer(top) AS (place, entry)")
        .groupBy("field_name", expr("entry.item AS field_value"))
        .agg(
            expr("sum(entry.count) AS changes_estimate"),
            expr("sum(IF(place > 0, 0, changes)) AS changes"),
        )
        .selectExpr(
            "* EXCEPT (changes)",
            "sum(changes) OVER (PARTITION BY field_name) AS total_changes",
        )
        .filter(
            f"field_value IS NOT NULL AND changes_estimate >= {0.75 * min_support} * total_changes"
        )
    )
