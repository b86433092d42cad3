"""Tests for the command-line interface."""

import json
from datetime import datetime

from rowtide import LEGACY, MEMBERS, Feed, Field, TableSpec, cli
from rowtide.plans import conformed, staging
from rowtide.plans.common import RUN_TIME, StreamOptions


def test_parses_stream_feed_and_rules_options():
    options = "--source kafka://broker:9092 --batch-size 500 --follow --tables members --topic-prefix eu --legacy"
    job, args, job_kwargs = cli.parse_args(
        ["staging_ingest_stream", "tables", "--output", "out", *options.split()]
    )
    assert (job, args.data_dir) == (staging.staging_ingest_stream, "tables")
    assert job_kwargs == {
        "output": "out",
        "feed": Feed((MEMBERS,), "eu"),
        "rules": LEGACY,
        "stream": StreamOptions(
            source="kafka://broker:9092", batch_size=500, follow=True, kafka=[]
        ),
    }


def test_run_time_defaults_to_now():
    assert cli.parse_args(["conformed_resync", "tables"])[2]["run_time"] > RUN_TIME
    assert cli.parse_args(["conformed_resync", "tables", "--run-time", "2025-05-01"])[
        2
    ]["run_time"] == datetime(2025, 5, 1)


def test_parses_fields_to_promote():
    job, _, job_kwargs = cli.parse_args(
        ["schema_drift_promote", "tables", "--fields", "note", "codes:array<string>"]
    )
    assert job is conformed.schema_drift_promote
    assert job_kwargs["fields"] == [Field("note"), Field("codes", "array<string>")]


def test_loads_feed_config_from_json_file(tmp_path):
    table_config = {
        "name": "plans",
        "key_field": "plan_id",
        "business": ["starts:date"],
        "schema": "sales",
    }
    (tmp_path / "west.json").write_text(
        json.dumps({"prefix": "west", "wire_form": True, "tables": [table_config]})
    )
    job_kwargs = cli.parse_args(
        ["multi_feed_stream", "tables", "--log-feeds", str(tmp_path / "west.json")]
    )[2]
    plans_spec = TableSpec(
        "plans", Field("plan_id"), (Field("starts", "date"),), "sales"
    )
    assert job_kwargs["log_feeds"] == [Feed((plans_spec,), "west", wire_form=True)]


def test_runs_job_and_writes_result(spark, sample_dir, output, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", lambda name: type(spark).builder)
    cli.main(["high_cost_members", sample_dir, "--top", "2", "--result", output])
    assert spark.read.parquet(output).selectExpr("max(cost_rank)").first()[0] == 2
