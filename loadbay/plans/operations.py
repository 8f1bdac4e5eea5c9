"""Load monitoring reports built from the log and archive directories."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.jobs.audit import update_audit_table
from loadbay.operators.archive import (
    find_missed_deliveries,
    number_deliveries,
    parse_entries,
    find_unfinished_runs,
)
from loadbay.operators.run_logs import compute_freshness, find_outages, parse_logs
from loadbay.plans.sandbox import Sandbox
from loadbay.sinks.whole_table import rebuild_working_table
from loadbay.sources.dataset import Dataset


def run_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run logs to an audit table (table, time, status and cause) and return it."""
    sandbox = Sandbox(spark, data_dir)
    return update_audit_table(
        sandbox.data.table("run_logs"), sandbox.warehouse.name("run_audit")
    )


def table_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's run outcomes and the time since its last successful load."""
    return compute_freshness(_read_logs(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's outages (consecutive failures), with their length and time to recovery."""
    return find_outages(_read_logs(spark, data_dir))


def archive_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the archived files as numbered deliveries, flagging previously loaded content, and return the table."""
    deliveries_df = number_deliveries(_entries(spark, data_dir))
    return rebuild_working_table(
        deliveries_df, Sandbox(spark, data_dir).warehouse.name("deliveries")
    )


def archive_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete runs: those logged but not archived, or archived but not logged."""
    return find_unfinished_runs(_read_logs(spark, data_dir), _entries(spark, data_dir))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a table received no file for at least twice its usual delivery interval."""
    return find_missed_deliveries(_entries(spark, data_dir))


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_logs(Dataset(spark, data_dir).table("run_logs"))


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_entries(Dataset(spark, data_dir).table("archive_files"))
