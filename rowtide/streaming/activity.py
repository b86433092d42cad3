"""Streaming jobs that monitor source activity: change volume, update loops and payment reversals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from rowtide.concurrency import run_concurrently
from rowtide.functions.sql import struct
from rowtide.functions.times import (
    interval_index,
    interval_start,
    millis_between,
    seconds_between,
)
from rowtide.model import FEED, Feed
from rowtide.operators.records import (
    ARRIVAL_ORDER,
    SOURCE_ORDER,
    get_claim_timeline,
    decode_timestamped_changes,
)
from rowtide.operators.sequence import with_window_measures, previous
from rowtide.operators.skew import join_lookups
from rowtide.sources.scratch import cached
from rowtide.sources.store import StoredTable
from rowtide.streaming.job import StreamJob
from rowtide.streaming.state import DeliveryLedger, UpsertTable, open_aggregate_table

_OP_COUNTS = {
    "inserts": "INSERT",
    "updates": "UPDATE",
    "deletes": "DELETE",
    "snapshots": "SNAPSHOT",
}


class ChangeRate(StreamJob):
    """Counts changes per table, source-time hour and operation. Late changes count toward the hour they occurred in."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        feed: Feed = FEED,
        delayed_after_seconds: int = 60,
    ):
        super().__init__(spark, output)
        self.feed = feed
        self.delayed_after_seconds = delayed_after_seconds
        aggregations = {
            **dict.fromkeys([*_OP_COUNTS, "delayed"], "sum"),
            "max_lag_ms": "max",
        }
        schema = ", ".join(
            [
                "table_name string, window_start timestamp_ntz",
                *(f"{name} bigint" for name in aggregations),
            ]
        )
        self.metrics = open_aggregate_table(
            spark,
            f"{output}/change_rate",
            schema,
            ["table_name", "window_start"],
            aggregations,
        )
        self._ledger = DeliveryLedger.of_records(spark, output)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with cached(decode_timestamped_changes(batch_df, self.feed)) as changes_df:
            counts_df = self._hourly(self._ledger.unseen(changes_df, version))
            run_concurrently(
                self.spark,
                lambda: self.metrics.append(counts_df, version),
                lambda: self._ledger.record(changes_df, version),
            )

    def _hourly(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy(
            "table_name", expr(f"{interval_start('source_ts', 3600)} AS window_start")
        ).agg(
            *(
                expr(f"count_if(cdc_op = '{op}') AS {name}")
                for name, op in _OP_COUNTS.items()
            ),
            expr(
                f"count_if({seconds_between('source_ts', 'broker_ts')} > {self.delayed_after_seconds}) AS delayed"
            ),
            expr(f"max({millis_between('source_ts', 'broker_ts')}) AS max_lag_ms"),
        )


class EditBursts(StreamJob):
    """Groups each row's changes into sessions: runs of changes less than `gap_seconds` apart in source time.

    Short sessions are also stored, because a late-arriving change can extend one or merge two of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        feed: Feed = FEED,
        gap_seconds: int = 1800,
    ):
        super().__init__(spark, output)
        self.feed = feed
        self.gap_seconds = gap_seconds
        schema = (
            "table_name string, id string, session_start timestamp_ntz, session_end timestamp_ntz, "
            "changes bigint, deletes bigint"
        )
        self.sessions = UpsertTable(
            spark, f"{output}/sessions", schema, ["table_name", "id", "session_start"]
        )
        self._ledger = DeliveryLedger.of_records(spark, output)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with (
            cached(
                decode_timestamped_changes(batch_df, self.feed).filter(
                    "cdc_op <> 'SNAPSHOT'"
                )
            ) as changes_df,
            cached(
                self._fragments(self._ledger.unseen(changes_df, version))
            ) as partial_sessions_df,
        ):
            stored_df = self._within_reach(partial_sessions_df, version - 1)
            sessions_df = self._merged(stored_df.unionByName(partial_sessions_df))
            run_concurrently(
                self.spark,
                lambda: self.sessions.upsert(
                    sessions_df, replacing=stored_df, version=version
                ),
                lambda: self._ledger.record(changes_df, version),
            )

    def bursts(self, min_changes: int = 3) -> DataFrame:
        """Return the sessions with at least `min_changes` changes."""
        return self.sessions.read().filter(f"changes >= {min_changes}")

    def _fragments(self, changes_df: DataFrame) -> DataFrame:
        """Pre-aggregate changes into partial sessions using tumbling windows of `gap_seconds`.

        A row's changes within a window always share a session, so each row has at most one partial session per window.
        """
        window_index = expr(
            f"{interval_index('source_ts', self.gap_seconds)} AS interval_no"
        )
        partial_sessions_df = changes_df.groupBy("table_name", "id", window_index).agg(
            expr("min(source_ts) AS session_start"),
            expr("max(source_ts) AS session_end"),
            expr("count(*) AS changes"),
            expr("count_if(cdc_op = 'DELETE') AS deletes"),
        )
        return partial_sessions_df.drop("interval_no")

    def _within_reach(self, partial_sessions_df: DataFrame, version: int) -> DataFrame:
        """Return the stored sessions within `gap_seconds` of the time range covered by each row's partial sessions.

        Sessions never shrink, so the scan can skip files whose sessions all ended before the earliest lower bound.
        """
        key_columns = ["table_name", "id"]
        gap = f"INTERVAL {self.gap_seconds} SECONDS"
        bounds_df = partial_sessions_df.groupBy(key_columns).agg(
            expr(f"min(session_start) - {gap} AS earliest"),
            expr(f"max(session_end) + {gap} AS latest"),
        )
        (earliest_ts,) = bounds_df.selectExpr("string(min(earliest))").first()
        is_recent = col("session_end") >= lit(earliest_ts).cast("timestamp_ntz")
        stored_df = self.sessions.read_keys(
            bounds_df.select(key_columns), version, is_recent
        )
        overlapping_df = stored_df.join(bounds_df, key_columns).filter(
            "session_end >= earliest AND session_start <= latest"
        )
        return overlapping_df.select(stored_df.columns)

    def _merged(self, partial_sessions_df: DataFrame) -> DataFrame:
        window_spec = "PARTITION BY table_name, id ORDER BY session_start"
        max_previous_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        is_new_session = (
            f"{seconds_between('reached', 'session_start')} >= {self.gap_seconds}"
        )
        return (
            partial_sessions_df.selectExpr("*", f"{max_previous_end} AS reached")
            .selectExpr(
                "*", f"count_if({is_new_session}) OVER ({window_spec}) AS session_no"
            )
            .groupBy("table_name", "id", "session_no")
            .agg(
                expr("min(session_start) AS session_start"),
                expr("max(session_end) AS session_end"),
                expr("sum(changes) AS changes"),
                expr("sum(deletes) AS deletes"),
            )
            .drop("session_no")
        )


class ReversalAlerts(StreamJob):
    """Raises an alert when an approved, paid claim is denied or deleted by its next change in source order.

    A late-arriving change can fall between two others, so each batch also re-evaluates the adjacent stored changes and
    may retract alerts as well as raise them. A redelivered change sorts next to its duplicate and raises no new alert.
    """

    def __init__(self, spark: SparkSession, output: str, feed: Feed = FEED):
        super().__init__(spark, output)
        self.feed = feed
        key_ddl = "partition_no int, offset_no bigint, claim_id string"
        key_columns = ["claim_id", "partition_no", "offset_no"]
        change_ddl = (
            "source_ts timestamp_ntz, reversal string, approved_paid decimal(18,2)"
        )
        alert_ddl = "alert string, reversed_at timestamp_ntz, previous_ts timestamp_ntz, paid_at_risk decimal(18,2)"
        self.alerts = UpsertTable(
            spark, f"{output}/alerts", f"{key_ddl}, {alert_ddl}", key_columns
        )
        self._history = StoredTable(
            spark, f"{output}/history", f"{key_ddl}, {change_ddl}", compact=True
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        is_paid = "cdc_op <> 'DELETE' AND claim_status = 'APPROVED' AND paid_amount > 0"
        changes_df = get_claim_timeline(
            batch_df, "claim_status", "paid_amount", feed=self.feed
        ).selectExpr(
            "id AS claim_id",
            *SOURCE_ORDER,
            "CASE WHEN cdc_op = 'DELETE' THEN 'deleted' WHEN claim_status = 'DENIED' THEN 'denied' END AS reversal",
            f"IF({is_paid}, paid_amount, NULL) AS approved_paid",
        )
        self._history.append(changes_df.distinct(), version)
        new_changes_df = self._history.read_appended(version)
        with cached(self._neighbours(new_changes_df, version - 1)) as adjacent_df:
            affected_keys_df = adjacent_df.filter("side >= 0").select(
                "claim_id", *ARRIVAL_ORDER
            )
            alerts_df = self._alerts(
                new_changes_df.unionByName(adjacent_df.drop("side"))
            )
            self.alerts.upsert(
                alerts_df,
                replacing=self.alerts.read_keys(affected_keys_df, version - 1),
                version=version,
            )

    def _neighbours(self, new_changes_df: DataFrame, version: int) -> DataFrame:
        """Return each claim's stored changes within or adjacent to the range of its new changes.

        `side` is 0 within the range, -1 for the nearest change before it and 1 for the nearest after it. The nearest
        changes are found by aggregation, so the rest of a long history is discarded map-side and never sorted.
        """
        sort_key = struct(SOURCE_ORDER)
        change_struct = struct([*SOURCE_ORDER, "reversal", "approved_paid"])
        bounds_df = new_changes_df.groupBy("claim_id").agg(
            expr(f"min({sort_key}) AS low"), expr(f"max({sort_key}) AS high")
        )
        stored_df = join_lookups(
            self._history.read(version),
            {"claim_id": bounds_df},
            spread_by="offset_no",
            how="inner",
        )
        return (
            stored_df.selectExpr(
                "*", f"int({sort_key} > high) - int({sort_key} < low) AS side"
            )
            .groupBy("claim_id", "side", expr(f"IF(side = 0, {sort_key}, NULL)"))
            .agg(
                expr(
                    f"IF(side < 0, max({change_struct}), min({change_struct})) AS step"
                )
            )
            .select("claim_id", "side", "step.*")
        )

    def _alerts(self, history_df: DataFrame) -> DataFrame:
        with_prior_df = with_window_measures(
            history_df,
            ["claim_id"],
            SOURCE_ORDER,
            prior=previous("struct(source_ts, approved_paid)"),
        )
        return with_prior_df.filter(
            "reversal IS NOT NULL AND prior.approved_paid IS NOT NULL"
        ).selectExpr(
            "partition_no",
            "offset_no",
            "claim_id",
            "reversal AS alert",
            "source_ts AS reversed_at",
            "prior.source_ts AS previous_ts",
            "prior.approved_paid AS paid_at_risk",
        )
