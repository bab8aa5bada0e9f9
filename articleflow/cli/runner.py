"""Parse CLI arguments, run a command and display its result.

Each command is a function. Its parameters other than ``spark`` become options, and its docstring becomes the help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from articleflow.queries.catalog import get_public_functions, summary
from articleflow.scaling.scratch import scratch_scope
from articleflow.session import build_session


def _add_options(
    parser: argparse.ArgumentParser, command: Callable, option_help: Mapping[str, str]
) -> None:
    for name, parameter in inspect.signature(command).parameters.items():
        if name == "spark":
            continue
        flag = "--" + name.replace("_", "-")
        option_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        if option_type is bool:
            parser.add_argument(flag, help=option_help[name], action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(
                flag, help=option_help[name], type=option_type, required=True
            )
        else:
            parser.add_argument(
                flag,
                help=option_help[name],
                type=option_type,
                default=parameter.default,
            )


def build_parser(
    program: str,
    description: str,
    modules: Sequence[ModuleType],
    option_help: Mapping[str, str],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function. ``option_help`` maps parameter names to help text."""
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, command in get_public_functions(*modules).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=summary(command),
            description=inspect.getdoc(command),
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command, option_help)
    return parser


def _run(spark: SparkSession, command: Callable, options: dict) -> None:
    with scratch_scope(spark):
        result = command(spark, **options)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, DataFrame):
            result.show(truncate=60)
        elif result is not None:
            print(result)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse ``argv`` and run the selected command. Its scratch tables are deleted when it finishes."""
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("articleflow").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        _run(build_session(f"{parser.prog} {command.__name__}"), command, options)
    else:
        print(command(**options))
