"""Commands that list and run the built-in plans."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from loadbay.cli.commands import add_command
from loadbay.plans import (
    backlog,
    extracts,
    fixed_width,
    landing,
    members,
    months,
    operations,
    sales,
    streams,
)
from loadbay.plans.sandbox import drop_sandboxes

PLAN_MODULES = (
    landing,
    fixed_width,
    extracts,
    backlog,
    months,
    members,
    operations,
    sales,
    streams,
)


def available_plans() -> dict[str, Callable]:
    """Return the built-in plans, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def list_plans(_: SparkSession, __: Namespace) -> None:
    """List the built-in plans with a one-line summary of each."""
    for name, function in available_plans().items():
        print(name, inspect.getdoc(function).partition("\n")[0], sep="\t")


def plan(spark: SparkSession, options: Namespace) -> None:
    """Run a built-in plan on a dataset."""
    try:
        result_df = available_plans()[options.name](spark, options.data_dir)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(truncate=False)
    finally:
        drop_sandboxes(spark)


def add_commands(subparsers) -> None:
    add_command(subparsers, list_plans)
    plan_parser = add_command(subparsers, plan)
    plan_parser.add_argument(
        "name", choices=available_plans(), metavar="name", help="see list-plans"
    )
    plan_parser.add_argument("data_dir", help="folder of Parquet tables")
    plan_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
