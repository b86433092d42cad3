"""Freshness and backlog alarms for the running warehouse stream."""

import logging
import threading
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark import InheritableThread
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQueryListener

from rowtide.functions.sql import case_when, labels, literal
from rowtide.functions.times import millis_between, utc_now
from rowtide.operators.records import decode_changes
from rowtide.sources.store import StoredTable
from rowtide.streaming.claims import WarehouseStream
from rowtide.streaming.job import StreamJob

log = logging.getLogger(__name__)

AlarmCallback = Callable[[str], None]

# Target latency from the source commit until a change is readable in each layer.
FRESHNESS_TARGETS_MS = {"staging": 10_000, "dynamic": 60_000, "conformed": 300_000}

# A table is stale when more than this fraction of a batch's changes miss the target.
MAX_MISS_RATE = 0.05

# The backlog is considered growing after it increases for this many consecutive batches.
BACKLOG_INCREASE_THRESHOLD = 3

MEASUREMENT_SCHEMA = (
    "version bigint, layer string, table_name string, picked_up_at timestamp_ntz, committed_at timestamp_ntz, "
    "target_ms bigint, changes bigint, missed bigint, max_lag_ms bigint, backlog bigint, alarms string"
)


class _BacklogTrend:
    """Tracks recent backlog sizes to detect sustained growth."""

    def __init__(self) -> None:
        self._sizes: deque[float] = deque(maxlen=BACKLOG_INCREASE_THRESHOLD + 1)

    def grows_with(self, size: float) -> bool:
        self._sizes.append(size)
        return len(self._sizes) > BACKLOG_INCREASE_THRESHOLD and all(
            before < after for before, after in pairwise(self._sizes)
        )


class FreshnessMonitor(StreamJob):
    """Runs a `WarehouseStream`, recording when each batch started and when it became readable in each table.

    Lag is measured from a change's source commit or the monitor's start time, whichever is later. After each batch,
    `on_alarm` is called for stale tables and a growing backlog. Within the `watching` context, it is also called when
    the stream stalls, without waiting for the batch to finish.

    Args:
        count_source: Returns the total number of records the source has received, used to compute the backlog. For
            Kafka, omit it and use `BacklogListener`.
    """

    interval = WarehouseStream.interval

    def __init__(
        self,
        warehouse_stream: WarehouseStream,
        count_source: Callable[[], int] | None = None,
        on_alarm: AlarmCallback = log.warning,
        targets_ms: Mapping[str, int] = FRESHNESS_TARGETS_MS,
    ):
        super().__init__(warehouse_stream.spark, warehouse_stream.output)
        self.watched = warehouse_stream
        self.on_alarm = on_alarm
        self.targets_ms = targets_ms
        self.measurements = StoredTable(
            self.spark, f"{self.output}/freshness", MEASUREMENT_SCHEMA, compact=True
        )
        self._count_source = count_source
        self._started_at = utc_now()
        self._trend = _BacklogTrend()
        self._waiting_since: datetime | None = None
        self._reported_waits: dict[str, datetime] = {}

    @property
    def kind(self) -> str:
        return self.watched.kind

    def apply(self, batch_df: DataFrame, version: int) -> None:
        batch_started_at = utc_now()
        self._waiting_since = self._waiting_since or batch_started_at
        self.watched.apply(batch_df, version)
        self._waiting_since = None

        backlog = self._backlog()
        is_backlog_growing = backlog is not None and self._trend.grows_with(backlog)
        if is_backlog_growing:
            self.on_alarm(
                f"The backlog grew for {BACKLOG_INCREASE_THRESHOLD} batches in a row, to {backlog} records"
            )
        alarms_expr = labels(
            {
                "stale": f"missed > {MAX_MISS_RATE} * changes",
                "backlog_growing": str(is_backlog_growing),
            }
        )
        batch_columns = {
            "version": lit(version),
            "picked_up_at": expr(literal(batch_started_at)),
            "backlog": lit(backlog),
        }
        self.measurements.append(
            self._lags(batch_df).withColumns(
                batch_columns | {"alarms": expr(alarms_expr)}
            ),
            version,
        )
        for stale_row in (
            self.measurements.read_appended(version)
            .filter("contains(alarms, 'stale')")
            .collect()
        ):
            lag_message = f"{stale_row.missed} of {stale_row.changes} changes took over {stale_row.target_ms} ms"
            self.on_alarm(
                f"{lag_message} to reach {stale_row.layer} {stale_row.table_name}"
            )

    @contextmanager
    def watching(self) -> Iterator[None]:
        """Poll for overdue layers while the context is active, even mid-batch. The interval is half the lowest target."""
        stop_event = threading.Event()

        def poll_overdue_layers() -> None:
            while not stop_event.wait(min(self.targets_ms.values()) / 2000):
                self._report_overdue()

        watchdog_thread = InheritableThread(
            poll_overdue_layers, session=self.spark, daemon=True
        )
        watchdog_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            watchdog_thread.join()

    def _report_overdue(self) -> None:
        now = utc_now()
        committed_at = self.watched.committed_at
        # Guard against a race: a batch that commits during the backlog count may have consumed the counted records.
        if (
            self._waiting_since is None
            and self._backlog()
            and committed_at.get("staging", now) <= now
        ):
            self._waiting_since = now
        if (waiting_since := self._waiting_since) is None:
            return
        for layer, target_ms in self.targets_ms.items():
            is_overdue = (
                committed_at.get(layer, waiting_since)
                <= waiting_since
                < now - timedelta(milliseconds=target_ms)
            )
            if is_overdue and self._reported_waits.get(layer) != waiting_since:
                self._reported_waits[layer] = waiting_since
                self.on_alarm(
                    f"Records have been waiting for over {target_ms} ms to reach {layer}"
                )

    def _backlog(self) -> int | None:
        if self._count_source is None:
            return None
        received_count = self._count_source()
        (consumed_count,) = (
            self.watched.staging.batch_counts.read()
            .selectExpr("coalesce(sum(records), 0)")
            .first()
        )
        return max(received_count - consumed_count, 0)

    def _lags(self, batch_df: DataFrame) -> DataFrame:
        """Return one row of lag metrics for each layer and table that the batch changed."""
        committed_at_expr = case_when(
            "layer",
            {layer: literal(ts) for layer, ts in self.watched.committed_at.items()},
        )
        target_expr = case_when(
            "layer",
            {layer: literal(target_ms) for layer, target_ms in self.targets_ms.items()},
        )
        layers_expr = "IF(table_name = 'claims', array('staging', 'dynamic', 'conformed'), array('staging', 'conformed'))"
        lag_expr = f"greatest({millis_between('due_from', 'committed_at')}, 0)"
        return (
            decode_changes(batch_df, self.watched.staging.feed)
            .selectExpr(
                "table_name",
                f"greatest(source_ts, {literal(self._started_at)}) AS due_from",
            )
            .selectExpr("*", f"explode({layers_expr}) AS layer")
            .selectExpr(
                "*",
                f"{committed_at_expr} AS committed_at",
                f"{target_expr} AS target_ms",
            )
            .groupBy("layer", "table_name", "committed_at", "target_ms")
            .agg(
                expr("count(*) AS changes"),
                expr(f"count_if({lag_expr} > target_ms) AS missed"),
                expr(f"max({lag_expr}) AS max_lag_ms"),
            )
        )


class BacklogListener(StreamingQueryListener):
    """Calls `on_alarm` while the consumer lag of any Kafka stream in the session grows over consecutive batches.

    Register it with `spark.streams.addListener`. It also reports any stream that fails.
    """

    def __init__(self, on_alarm: AlarmCallback = log.warning):
        self._on_alarm = on_alarm
        self._trends = defaultdict(_BacklogTrend)

    def onQueryStarted(self, event) -> None:
        self._trends.pop(event.id, None)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        offset_lag = sum(
            float(source.metrics.get("maxOffsetsBehindLatest", 0))
            for source in progress.sources
        )
        if self._trends[progress.id].grows_with(offset_lag):
            self._on_alarm(
                f"Stream {progress.id} is {offset_lag:.0f} records behind and losing ground"
            )

    def onQueryTerminated(self, event) -> None:
        self._trends.pop(event.id, None)
        if event.exception:
            self._on_alarm(
                f"Stream {event.id} failed, so its tables are no longer refreshed"
            )
