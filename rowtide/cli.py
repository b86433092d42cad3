"""Run any job from the command line. Its options are the job's own parameters."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from rowtide import plans
from rowtide.functions.times import utc_now
from rowtide.model import FEED, LEGACY, STANDARD, STRING, Feed, Field, Rules, TableSpec
from rowtide.plans.common import StreamOptions
from rowtide.session import session_builder

Job = Callable[..., DataFrame]

_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
_HELP = {
    "output": "folder for the job's tables; default: a new one under spark.checkpoint.dir",
    "run_time": "UTC time to stamp rows with; default: now",
}
_TABLES = {spec.name: spec for spec in FEED.tables}


def discover_jobs(modules: Sequence[ModuleType] = ()) -> dict[str, Job]:
    """Return the jobs in `modules`, keyed by name. Defaults to all modules in `rowtide.plans`."""
    plan_modules = pkgutil.iter_modules(plans.__path__, "rowtide.plans.")
    modules = modules or [
        importlib.import_module(module_info.name) for module_info in plan_modules
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def _is_job(member: object) -> bool:
    """Check for a public, non-reader function that requires only `spark` and `data_dir` and returns a DataFrame."""
    if not inspect.isfunction(member) or member.__name__.startswith(("_", "read_")):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _field(text: str) -> Field:
    name, _, data_type = text.partition(":")
    return Field(name, data_type or STRING)


def _feed(path: str) -> Feed:
    """A JSON file with the fields of `Feed`. Its tables have those of `TableSpec`, with columns written NAME:TYPE."""

    def build_table_spec(key_field: str, business: list[str], **kwargs) -> TableSpec:
        return TableSpec(
            key_field=_field(key_field), business=tuple(map(_field, business)), **kwargs
        )

    config = json.loads(Path(path).read_text())
    return Feed(
        **config
        | {"tables": tuple(build_table_spec(**entry) for entry in config["tables"])}
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is StreamOptions:
        parser.add_argument("--source", help="kafka://host:port or a Parquet path")
        parser.add_argument("--topics", nargs="+")
        parser.add_argument(
            "--batch-size", type=int, help="most Kafka records or files per micro-batch"
        )
        parser.add_argument("--progress", help="folder for the stream's progress")
        parser.add_argument(
            "--follow",
            action="store_true",
            help="keep running instead of draining the input",
        )
        parser.add_argument(
            "--interval",
            help="time between batches when following, such as '30 seconds'",
        )
        parser.add_argument(
            "--kafka", nargs=2, action="append", default=[], metavar=("OPTION", "VALUE")
        )
    elif parameter.annotation is Feed:
        parser.add_argument(
            "--tables",
            nargs="+",
            choices=_TABLES,
            default=list(_TABLES),
            help="the include list",
        )
        parser.add_argument("--topic-prefix", default=FEED.prefix)
    elif parameter.annotation is Rules:
        parser.add_argument(
            "--legacy",
            dest=parameter.name,
            action="store_const",
            const=LEGACY,
            default=STANDARD,
        )
    elif parameter.annotation == Sequence[Field]:
        parser.add_argument(
            flag, nargs="+", type=_field, default=parameter.default, metavar="NAME:TYPE"
        )
    elif parameter.annotation == Sequence[Feed]:
        parser.add_argument(
            flag,
            nargs="*",
            type=_feed,
            default=parameter.default,
            metavar="FILE",
            help=_feed.__doc__,
        )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        default = utc_now() if parameter.name == "run_time" else parameter.default
        converter = _PARSERS.get(parameter.annotation, str)
        parser.add_argument(
            flag,
            type=converter,
            default=default,
            help=_HELP.get(parameter.name, f"default: {default}"),
        )


def parse_args(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()
) -> tuple[Job, argparse.Namespace, dict]:
    """Parse `argv` and return the selected job, the parsed arguments and the job's keyword arguments."""
    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(discover_jobs(modules).items()):
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            help="folder that holds the input tables, or several joined by commas",
        )
        subparser.add_argument(
            "--result",
            help="new folder to write the job's result to, instead of showing it",
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter)
    args = parser.parse_args(argv)

    def resolve_value(parameter: inspect.Parameter) -> object:
        if parameter.annotation is StreamOptions:
            return StreamOptions(
                **{
                    option.name: getattr(args, option.name)
                    for option in fields(StreamOptions)
                }
            )
        if parameter.annotation is Feed:
            return Feed(
                tuple(_TABLES[table] for table in args.tables), args.topic_prefix
            )
        return getattr(args, parameter.name)

    return (
        args.job,
        args,
        {
            parameter.name: resolve_value(parameter)
            for parameter in _get_job_parameters(args.job)
        },
    )


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Run one job, and show its result or write it as Parquet."""
    job, args, job_kwargs = parse_args(argv, modules)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    result_df = job(
        session_builder(f"rowtide {job.__name__}").getOrCreate(),
        args.data_dir,
        **job_kwargs,
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()
