"""Freshness and backlog alarms must reflect the observed behaviour of a running stream."""

import threading
from functools import partial
from types import SimpleNamespace

from rowtide import CLAIMS, FEED
from rowtide.functions.times import utc_now
from rowtide.sources.streams import count_records, stream_log
from rowtide.sources.tables import table_path
from rowtide.streaming.claims import WarehouseStream
from rowtide.streaming.freshness import (
    FRESHNESS_TARGETS_MS,
    BacklogListener,
    FreshnessMonitor,
)
from tests.builders import (
    add_file,
    change,
    create_df,
    log,
    collect_sorted,
    write_tables,
)

# High enough that even a slow test machine meets them.
LENIENT_TARGETS_MS = dict.fromkeys(FRESHNESS_TARGETS_MS, 3_600_000)


def create_monitor(spark, data_dir, output, on_alarm, **targets_ms):
    count_source_records = partial(
        count_records, spark, table_path(data_dir, "topic_records")
    )
    return FreshnessMonitor(
        WarehouseStream(spark, output, FEED.only(CLAIMS)),
        count_source_records,
        on_alarm,
        LENIENT_TARGETS_MS | targets_ms,
    )


def test_healthy_stream_records_wall_clock_times_without_alarms(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path,
        files=2,
        topic_records=log(*(change("c", i, f"C{i}") for i in range(3))),
    )
    alarms, start_time = [], utc_now()
    monitor = create_monitor(spark, data_dir, output, alarms.append)
    with monitor.watching():
        monitor.drain(
            stream_log(spark, table_path(data_dir, "topic_records"), batch_size=1)
        )

    metrics_df = monitor.measurements.read()
    assert not alarms
    assert collect_sorted(
        metrics_df.filter("layer = 'dynamic'"), "version", "changes", "backlog"
    ) == [(1, 1, 2), (2, 2, 0)]
    assert all(
        start_time < row.picked_up_at < row.committed_at < utc_now() and not row.alarms
        for row in metrics_df.collect()
    )


def test_stalled_batch_raises_alarm_before_completing(
    spark, tmp_path, output, monkeypatch
):
    records = log(change("c", 1))
    alarms = []
    alarm_raised = threading.Event()

    def on_alarm(message):
        alarms.append(message)
        alarm_raised.set()

    monitor = create_monitor(
        spark, write_tables(tmp_path), output, on_alarm, staging=300
    )
    original_apply = monitor.watched.staging.apply

    def apply_after_alarm(batch, version):
        assert alarm_raised.wait(120)
        original_apply(batch, version)

    monkeypatch.setattr(monitor.watched.staging, "apply", apply_after_alarm)
    with monitor.watching():
        monitor.apply(create_df(spark, "topic_records", records), 1)
    assert alarms == [
        "Records have been waiting for over 300 ms to reach staging",
        "1 of 1 changes took over 300 ms to reach staging claims",
    ]


def test_unconsumed_records_raise_alarm(spark, tmp_path, output):
    alarm_raised = threading.Event()
    data_dir = write_tables(tmp_path, topic_records=log(change("c", 1)))
    with create_monitor(
        spark, data_dir, output, lambda _: alarm_raised.set(), staging=300
    ).watching():
        assert alarm_raised.wait(120)


def test_growing_file_backlog_raises_alarm(spark, tmp_path, output):
    records = log(*(change("u", i) for i in range(8)))
    alarms = []
    data_dir = write_tables(tmp_path)
    monitor = create_monitor(spark, data_dir, output, alarms.append)
    for step in range(4):
        add_file(data_dir, "topic_records", records[2 * step : 2 * step + 2])
        monitor.apply(create_df(spark, "topic_records", [records[step]]), step + 1)
    assert alarms == ["The backlog grew for 3 batches in a row, to 4 records"]
    alarms_df = monitor.measurements.read().filter("alarms <> ''")
    assert set(collect_sorted(alarms_df, "version", "alarms")) == {
        (4, "backlog_growing")
    }


def test_backlog_listener_requires_consecutive_lag_increases():
    alarms = []
    listener = BacklogListener(alarms.append)
    for offset_lag in (5, 9, 2, 3, 4, 8, 1):
        source = SimpleNamespace(metrics={"maxOffsetsBehindLatest": str(offset_lag)})
        listener.onQueryProgress(
            SimpleNamespace(progress=SimpleNamespace(id="ingest", sources=[source]))
        )
    assert alarms == ["Stream ingest is 8 records behind and losing ground"]
