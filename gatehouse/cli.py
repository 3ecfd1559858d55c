"""CLI that exposes each plan and streaming job as a subcommand, with its keyword-only arguments as options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gatehouse.plans import (
    accounts,
    anomalies,
    classification,
    cleansing,
    configured,
    delivery,
    eligibility,
    erasure,
    fraud,
    gateway,
    intake,
    journeys,
    metrics,
    outboxes,
    predictions,
    privacy,
    reliability,
    validation,
)
from gatehouse.plans.inputs import SCREENED_DIR_CONFIG_KEY
from gatehouse.records.rules import load_rules
from gatehouse.session import build_session, session_settings
from gatehouse.sources.sinks import replace_table
from gatehouse.sources.transport import load_transport
from gatehouse.streaming import replies, requests
from gatehouse.streaming.runner import StreamOptions

_MODULES = (
    gateway,
    intake,
    configured,
    outboxes,
    delivery,
    cleansing,
    validation,
    classification,
    accounts,
    eligibility,
    journeys,
    privacy,
    erasure,
    metrics,
    reliability,
    fraud,
    anomalies,
    predictions,
    requests,
    replies,
)

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_FILE_OPTIONS = {"rules": load_rules, "transport": load_transport}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="gatehouse",
        description="Run a report or job on a folder of gateway tables.",
    )
    parser.set_defaults(screened=None)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in COMMANDS.items():
        doc = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.split("\n\n")[0].replace("%", "%%"), description=doc
        )
        parameters = inspect.signature(function).parameters
        subparser.add_argument("--input", required=True, help="the folder to read from")
        if "output_dir" in parameters:
            subparser.add_argument(
                "--output",
                required=True,
                help="the folder in which the job keeps its tables",
            )
        else:
            subparser.add_argument(
                "--output", help="a folder to store the report in, under its name"
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        if "rules" in parameters and "options" not in parameters:
            subparser.add_argument(
                "--screened",
                metavar="FOLDER",
                help="where jobs share their screened applications",
            )
        for parameter in parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_cli_option(subparser, parameter)
    return parser


def _add_cli_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if parameter.name in _FILE_OPTIONS:
        loader = _FILE_OPTIONS[parameter.name]
        parser.add_argument(
            flag,
            type=loader,
            default=default,
            required=default is parameter.empty,
            metavar="JSON_FILE",
        )
    elif arg_type is StreamOptions:
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files in one micro-batch"
        )
        parser.add_argument(
            "--poll-seconds",
            type=int,
            help="keep running, and look for new files this often",
        )
        parser.add_argument(
            "--remember-days",
            type=int,
            help="how long to watch for copies; default: for good",
        )
    elif arg_type is bool:
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help=f"default: {default}",
        )
    elif arg_type is date:
        nargs = "+" if typing.get_origin(parameter.annotation) is Sequence else None
        parser.add_argument(
            flag,
            type=date.fromisoformat,
            nargs=nargs,
            default=default,
            metavar="YYYY-MM-DD",
        )
    else:
        parser.add_argument(
            flag, type=arg_type, default=default, help=f"default: {default}"
        )


def run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a parsed command and return its result."""
    function = COMMANDS[args.command]
    parameters = inspect.signature(function).parameters
    kwargs = {name: value for name, value in vars(args).items() if name in parameters}
    if "options" in parameters:
        kwargs["options"] = StreamOptions(
            args.files_per_batch, args.poll_seconds, args.remember_days
        )
    with session_settings(
        spark, {SCREENED_DIR_CONFIG_KEY: args.screened} if args.screened else {}
    ):
        if "output_dir" in parameters:
            return function(spark, args.input, args.output, **kwargs)
        report_df = function(spark, args.input, **kwargs)
    return (
        replace_table(report_df, f"{args.output}/{args.command}")
        if args.output
        else report_df
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command specified in ``argv`` and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    run_command(build_session(f"gatehouse {args.command}"), args).show(
        args.show, truncate=80
    )
