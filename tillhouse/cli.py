"""Command-line interface: ``job`` runs a ``tillhouse.commands`` function and ``plan`` runs a plan.

A function's required parameters become positional arguments; those with defaults become options.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import commands
from tillhouse.lake import Lake
from tillhouse.plans.registry import get_all_plans, get_public_functions
from tillhouse.session import build_session, build_local_session

_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Lake: str,
}
_HELP = {
    "data_dir": "folder that holds the raw tables as NAME.parquet",
    "lake": "root folder to publish under",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command and show the first rows of its result."""
    execute(build_parser().parse_args(argv))


def execute(args: argparse.Namespace) -> None:
    """Run a parsed command in its own Spark session."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    with build_local_session() if args.local else build_session() as spark:
        result_df = run(spark, args)
        if result_df is not None:
            result_df.show(args.show, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job and plan."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run a sales data lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="{job,plan}")
    job_parser = subparsers.add_parser(
        "job", help="run a job on the locations that you name"
    )
    add_commands(job_parser, get_public_functions(commands))
    plan_parser = subparsers.add_parser(
        "plan", help="run a ready-made query on a folder of raw tables"
    )
    add_commands(plan_parser, get_all_plans())
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Call the selected function, writing its result to Parquet if ``--save`` is set."""
    kwargs = {
        param.name: getattr(args, param.name)
        for param in _get_parameters(args.function)
    }
    if kwargs.get("lake"):
        kwargs["lake"] = Lake(args.lake, args.database)
    result_df = args.function(spark, **kwargs)
    if result_df is None or args.save is None:
        return result_df
    result_df.write.parquet(args.save)
    return spark.read.parquet(args.save)


def add_commands(
    parser: argparse.ArgumentParser, functions: Mapping[str, Callable]
) -> None:
    """Add a subcommand for each function, whose first parameter must be the Spark session."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in functions.items():
        docstring = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(function=function)
        for param in _get_parameters(function):
            _add_parameter(command, param)
        command.add_argument(
            "--local", action="store_true", help="run on this machine's cores"
        )
        command.add_argument(
            "--save", metavar="LOCATION", help="write the result as new Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )


def _get_parameters(function: Callable) -> list[inspect.Parameter]:
    _session, *params = inspect.signature(function).parameters.values()
    return params


def _add_parameter(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    # Unwrap the annotation: "date | None" and "tuple[date, ...]" both resolve to date.
    value_type = (*typing.get_args(param.annotation), param.annotation)[0]
    converter = _ARGUMENT_PARSERS.get(value_type, value_type)
    help_text = _HELP.get(param.name)
    if param.default is inspect.Parameter.empty:
        parser.add_argument(param.name, type=converter, help=help_text)
    else:
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            type=converter,
            nargs="*" if typing.get_origin(param.annotation) is tuple else None,
            default=param.default,
            help=help_text or "default: %(default)s",
        )
    if value_type is Lake:
        parser.add_argument(
            "--database", default=Lake.database, help="the lake's catalog name"
        )
