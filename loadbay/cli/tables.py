"""Maintenance commands for base tables and the audit table."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from loadbay.cli.commands import add_command
from loadbay.jobs import maintenance
from loadbay.jobs.audit import update_audit_table
from loadbay.sinks.compaction import TARGET_BYTES
from loadbay.sinks.month_table import MonthTable
from loadbay.sinks.run_log import RunLog
from loadbay.sources.storage import Bucket
from loadbay.specs.sales import SALES


def create_base(spark: SparkSession, options: Namespace) -> None:
    """Create a base table from the rows of another table."""
    MonthTable(spark, options.table, options.date_column).create(
        spark.table(options.history)
    )


def delete_months(spark: SparkSession, options: Namespace) -> None:
    """Delete whole months from a base table."""
    _open_base_table(spark, options).delete_months(options.months)


def undo(spark: SparkSession, options: Namespace) -> None:
    """Roll back a load that was run in 'undoable' mode."""
    maintenance.undo(_open_base_table(spark, options), options.load_id, options.force)


def clean_undated(spark: SparkSession, options: Namespace) -> None:
    """Remove duplicate undated rows created by repeated loads."""
    maintenance.deduplicate_undated_rows(_open_base_table(spark, options))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files that repeated loads leave in a base table."""
    _open_base_table(spark, options).compact(options.target_bytes)


def audit(spark: SparkSession, options: Namespace) -> None:
    """Append newly logged runs to an audit table."""
    update_audit_table(RunLog(Bucket(spark, options.log_root)).read(), options.table)


def add_commands(subparsers) -> None:
    table_args = ArgumentParser(add_help=False)
    table_args.add_argument("table", help="the base table's name, as in SQL")

    create_parser = add_command(subparsers, create_base, table_args)
    create_parser.add_argument("history", help="name of the table that holds the rows")
    create_parser.add_argument(
        "--date-column",
        default=SALES.date_column,
        help="the date that puts a row into a month",
    )
    add_command(subparsers, delete_months, table_args).add_argument(
        "months", nargs="+", metavar="yyyyMM"
    )
    undo_parser = add_command(subparsers, undo, table_args)
    undo_parser.add_argument(
        "load_id", help="as printed by the load, and kept in the ledger"
    )
    undo_parser.add_argument(
        "--force",
        action="store_true",
        help="even if that wipes later changes to the same months",
    )
    add_command(subparsers, clean_undated, table_args)
    add_command(subparsers, compact, table_args).add_argument(
        "--target-bytes", type=int, default=TARGET_BYTES
    )
    audit_parser = add_command(subparsers, audit)
    audit_parser.add_argument("table", help="the audit table's name, as in SQL")
    audit_parser.add_argument(
        "--log-root", required=True, help="folder that holds the run log"
    )


def _open_base_table(spark: SparkSession, options: Namespace) -> MonthTable:
    """Open an existing base table. The date column is unused because these commands add no new rows."""
    return MonthTable(spark, options.table, SALES.date_column)
