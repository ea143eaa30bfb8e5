"""Command-line interface with one subcommand per function in ``commands.COMMANDS``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from tillstream.commands import COMMANDS
from tillstream.registry import named_queries
from tillstream.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Run a batch or streaming job."
    )
    subcommands = parser.add_subparsers(dest="name", metavar="COMMAND", required=True)
    subcommands.add_parser("list", help="List the named queries.")
    for command in COMMANDS:
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=_get_docstring_summary(command),
            description=inspect.getdoc(command),
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    name = arguments.pop("name")
    if name == "list":
        for query_name, function in named_queries().items():
            print(f"{query_name:<32} {_get_docstring_summary(function)}")
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("tillstream").setLevel(logging.INFO)
        arguments.pop("command")(build_session(f"tillstream {name}"), **arguments)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a parameter as a positional argument if required, or as an option of its default's type."""
    option = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name, metavar=parameter.name.upper())
    elif default is False:
        parser.add_argument(option, action="store_true")
    elif default == ():
        parser.add_argument(option, action="append", default=[])
    elif default is None:
        parser.add_argument(option)
    else:
        parser.add_argument(
            option, default=default, type=type(default), help=f"default: {default}"
        )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
