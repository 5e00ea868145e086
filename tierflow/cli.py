"""Command-line interface with one subcommand per function in `commands`. Exits with a non-zero status on any failure."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from tierflow.catalog import describe_queries
from tierflow.commands import COMMANDS
from tierflow.session import build_session

_MAX_LISTED_CHOICES = 10


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommands and their options from the command signatures."""
    parser = argparse.ArgumentParser(
        prog="tierflow", description="Order-line analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument("--rows", type=int, default=20, help="the result rows to show")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_argparse_options(parameter.annotation),
            )
    query_parser = subparsers.choices["query"]
    query_parser.epilog, query_parser.formatter_class = (
        describe_queries(),
        argparse.RawDescriptionHelpFormatter,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    num_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tierflow").setLevel(logging.INFO)

    spark_conf = dict(options.pop("conf"))
    result_df = command(
        build_session(f"tierflow {command.__name__}", spark_conf), **options
    )
    if result_df is not None:
        result_df.show(num_rows, truncate=False)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the `add_argument` keyword arguments for a type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _argparse_options(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", **_argparse_options(type_args[0])}
    if origin is Literal:
        return {
            "choices": type_args,
            "metavar": "NAME" if len(type_args) > _MAX_LISTED_CHOICES else None,
        }
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": datetime.fromisoformat if annotation is datetime else annotation}
