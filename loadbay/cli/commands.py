"""How a function becomes a command."""

from argparse import ArgumentParser
from collections.abc import Callable


def add_command(
    commands, function: Callable, *shared_options: ArgumentParser
) -> ArgumentParser:
    """Offer a function of a session and the parsed options under its own name, with its docstring as the help."""
    name = function.__name__.replace("_", "-")
    summary = function.__doc__
    parser = commands.add_parser(
        name, help=summary, description=summary, parents=shared_options
    )
    parser.set_defaults(command=function)
    return parser
