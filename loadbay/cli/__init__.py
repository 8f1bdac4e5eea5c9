"""Command-line interface for loading files into tables, maintaining those tables, and running built-in plans."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from loadbay.cli import loads, plans, tables
from loadbay.errors import LoadError, ParameterError
from loadbay.jobs.runs import FAILED, REFUSED, JobFailed, Run
from loadbay.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if any job was refused or failed. Skipped jobs are not errors."""
    parser = argparse.ArgumentParser(prog="loadbay", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (loads, tables, plans):
        module.add_commands(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loadbay").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    spark = SparkSession.getActiveSession() or build_session(settings=spark_conf)
    try:
        runs = options.command(spark, options) or []
    except JobFailed as failure:
        runs = [failure.run]
    except LoadError as error:
        print(REFUSED if isinstance(error, ParameterError) else FAILED, error, sep="\t")
        return 1
    for run in runs:
        print(run.status, run.job.table_name, _format_run_result(run), sep="\t")
    return int(any(run.status in (REFUSED, FAILED) for run in runs))


def _format_run_result(run: Run) -> str:
    if run.error:
        return str(run.error)
    details = [f"load {run.file.delivery_id}", f"archived as {run.archive_key}"]
    if run.change:
        details.append(
            f"{run.change.staged_rows} rows for the months {' '.join(run.change.months) or '(none)'}"
        )
    if run.change and run.change.held_months:
        details.append(f"held back {' '.join(run.change.held_months)}")
    return "\t".join(details)
