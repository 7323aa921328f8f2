"""Command-line interface. Each command's options are generated from its job's keyword-only parameters."""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs import JOBS, STREAMS
from reelrank.runtime import scratch_scope
from reelrank.sources.inputs import stream_folder
from reelrank.sources.wire import stream_text
from reelrank.workspace import Workspace

# Maps each streaming DataFrame parameter to its help text and the input table that provides its schema.
_SOURCES = {
    "lines": ("a folder of text files, or socket://host:port", None),
    "events": ("a folder of Parquet files of rating events", "rating_events"),
    "requests": ("a folder of Parquet files of page requests", "page_requests"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job to completion or start a streaming query. Scratch files are cleaned up on exit."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(f"reelrank {args.name}")
        .config("spark.ui.enabled", args.ui)
        .getOrCreate()
    )
    with scratch_scope(spark):
        (_run_job if args.command == "run" else _run_stream)(spark, args)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = JOBS[args.name]
    result_df = job(spark, args.data_dir, **_get_option_values(job, args))
    if args.result_dir:
        result_df.write.parquet(args.result_dir)
    else:
        result_df.show()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_fn = STREAMS[args.name]
    sources = [
        _open_source(spark, name, getattr(args, name))
        for name in _source_names(start_fn)
    ]
    query = start_fn(
        Workspace(spark, args.data_dir, args.out_dir),
        *sources,
        **_get_option_values(start_fn, args),
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelrank", description="Movie recommendations on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    jobs = commands.add_parser("run", help="run a job to its end").add_subparsers(
        dest="name", metavar="JOB"
    )
    for name, job in JOBS.items():
        command = _add_command(jobs, name, job)
        command.add_argument(
            "--result-dir",
            help="write the result to this new folder instead of showing its start",
        )

    streams = commands.add_parser("follow", help="follow a live stream").add_subparsers(
        dest="name", metavar="STREAM"
    )
    for name, start_fn in STREAMS.items():
        command = _add_command(streams, name, start_fn)
        command.add_argument(
            "--out-dir",
            required=True,
            help="the workspace, which also holds the checkpoint",
        )
        for source in _source_names(start_fn):
            command.add_argument(f"--{source}", required=True, help=_SOURCES[source][0])

    jobs.required = streams.required = True
    return parser


def _add_command(
    subparsers: Any, name: str, function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.add_argument("--data-dir", required=True, help="the folder of input tables")
    command.add_argument(
        "--ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    for param in _get_keyword_only_params(function):
        if dataclasses.is_dataclass(param.default):
            for field in dataclasses.fields(param.default):
                _add_option(
                    command, field.name, field.type, getattr(param.default, field.name)
                )
        else:
            _add_option(command, param.name, param.annotation, param.default)
    return command


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    origin = typing.get_origin(annotation)
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif origin is Sequence:
        kwargs = {"type": typing.get_args(annotation)[0], "nargs": "+"}
    else:
        kwargs = {
            "type": (
                typing.get_args(annotation)[0]
                if origin is types.UnionType
                else annotation
            )
        }
    command.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _get_option_values(function: Callable, args: argparse.Namespace) -> dict[str, Any]:
    def get_value(param: inspect.Parameter) -> Any:
        if dataclasses.is_dataclass(param.default):
            return type(param.default)(
                **{name: getattr(args, name) for name in vars(param.default)}
            )
        return getattr(args, param.name)

    return {
        param.name: get_value(param) for param in _get_keyword_only_params(function)
    }


def _get_keyword_only_params(function: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(function).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _source_names(start_fn: Callable) -> list[str]:
    return [name for name in inspect.signature(start_fn).parameters if name in _SOURCES]


def _open_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    table = _SOURCES[name][1]
    return (
        stream_text(spark, location)
        if table is None
        else stream_folder(spark, location, table)
    )
