"""Row history derived from the change log: versions, point-in-time snapshots and net changes.

A row's changes are ordered by source timestamp, then offset and partition. Changes without a source timestamp cannot
be ordered and are excluded.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.sql import literal, struct
from rowtide.model import CLAIMS, FEED, Feed, TableSpec, names
from rowtide.operators.records import SOURCE_ORDER, decode_changes, decode_table_changes
from rowtide.operators.sequence import (
    next_value,
    with_window_measures,
    previous,
    sum_before,
)
from rowtide.operators.staging import merge_typed_by_source_time


def _decode_row_states(records: DataFrame, spec: TableSpec, feed: Feed) -> DataFrame:
    """Decode each change into the resulting row `state`: a struct of business columns, or null after a delete."""
    changes = decode_table_changes(records, spec, spec.business, feed).filter(
        "source_ts IS NOT NULL"
    )
    state_expr = f"IF(cdc_op = 'DELETE', NULL, {struct(names(spec.business))}) AS state"
    return changes.selectExpr(f"id AS {spec.key}", *SOURCE_ORDER, state_expr)


def build_version_history(
    records: DataFrame, spec: TableSpec, feed: Feed = FEED
) -> DataFrame:
    """Build an SCD Type 2 history: one row per version, valid from its change until the next version or delete.

    No-op changes do not create a version, which also deduplicates redelivered records.
    """
    with_previous = with_window_measures(
        _decode_row_states(records, spec, feed),
        [spec.key],
        SOURCE_ORDER,
        prior=previous("state"),
    )
    state_transitions = with_window_measures(
        with_previous.filter("NOT state <=> prior").drop("prior"),
        [spec.key],
        SOURCE_ORDER,
        earlier_versions=sum_before("int(state IS NOT NULL)"),
        ending=next_value("struct(source_ts, state IS NULL AS deleted)"),
    )
    return state_transitions.filter("state IS NOT NULL").selectExpr(
        spec.key,
        "earlier_versions + 1 AS version_no",
        "source_ts AS valid_from",
        "ending.source_ts AS valid_to",
        "ending.deleted IS TRUE AS ended_by_delete",
        "state.*",
    )


def get_claims_as_of(
    staging: DataFrame, records: DataFrame, as_of: datetime, feed: Feed = FEED
) -> DataFrame:
    """Return the claims that were active just before `as_of`, by source timestamp.

    `arrived_later` flags late-arriving states, logged at or after `as_of`, which a report run then would have missed.
    """
    fields = [CLAIMS.key_field, *CLAIMS.business]
    changes = decode_changes(records, feed.only(CLAIMS), fields).filter(
        f"source_ts < {literal(as_of)}"
    )
    latest = merge_typed_by_source_time(
        staging.filter(f"captured_at < {literal(as_of)}"), changes, fields
    )
    return latest.filter("cdc_op <> 'DELETE' AND claim_id = id").selectExpr(
        *names(fields),
        "source_ts",
        f"(broker_ts >= {literal(as_of)}) IS TRUE AS arrived_later",
    )


def net_changes(
    records: DataFrame, start: datetime, end: datetime, feed: Feed = FEED
) -> DataFrame:
    """Return one INSERT, UPDATE or DELETE per claim whose states just before `start` and just before `end` differ."""
    changes = (
        _decode_row_states(records, CLAIMS, feed)
        .filter(f"source_ts < {literal(end)}")
        .distinct()
    )
    latest_state_expr = f"max_by(state, {struct(SOURCE_ORDER)})"
    boundary_states = changes.groupBy("claim_id").agg(
        expr(f"{latest_state_expr} FILTER (WHERE source_ts < {literal(start)}) AS old"),
        expr(f"{latest_state_expr} AS new"),
        expr(f"count_if(source_ts >= {literal(start)}) AS changes"),
    )
    return boundary_states.filter("NOT old <=> new").selectExpr(
        "claim_id",
        "CASE WHEN old IS NULL THEN 'INSERT' WHEN new IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS net_op",
        "changes",
        "old.claim_status AS old_status",
        "new.claim_status AS new_status",
        "old.paid_amount AS old_paid",
        "new.paid_amount AS new_paid",
    )
