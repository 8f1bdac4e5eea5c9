"""Plans that run each streaming job until it has processed all available data in its source table."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import LayoutError, ParameterError
from loadbay.functions.text import column
from loadbay.plans.feeds import BACKLOG, BILLING
from loadbay.plans.sandbox import Sandbox
from loadbay.sinks.sliced_table import PartitionedTable
from loadbay.specs.job import FIXED_WIDTH, MONTHLY_EXTRACT
from loadbay.streaming.aggregates import (
    start_daily_totals_stream,
    start_failure_alerts_stream,
)
from loadbay.streaming.arrivals import (
    start_month_replace_stream,
    follow_snapshots,
    ingest_extracts,
)
from loadbay.streaming.latest_state import (
    METADATA_COLUMNS,
    latest_state_table,
    upsert_latest,
)


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each accepted extract exactly once and return the typed history records with source file and line."""
    sandbox = Sandbox(spark, data_dir)
    history_table = PartitionedTable(spark, sandbox.warehouse.name("extract_history"))
    arrivals_df = sandbox.data.stream("landing_files")
    jobs = sandbox.data.jobs(MONTHLY_EXTRACT)
    ingest_extracts(
        arrivals_df, jobs, sandbox.site.landing, history_table, sandbox.checkpoint
    ).awaitTermination()
    return history_table.read()


def stream_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace months from the backlog extracts as they arrive and return the base table."""
    sandbox = Sandbox(spark, data_dir)
    job = sandbox.runnable_job(BACKLOG)
    base_table = sandbox.base_table(job)
    start_month_replace_stream(
        sandbox.data.stream("landing_files"), job, sandbox.site, sandbox.checkpoint
    ).awaitTermination()
    return base_table.read()


def stream_fixed_width_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the billing table from the latest snapshot and return it."""
    sandbox = Sandbox(spark, data_dir, FIXED_WIDTH)
    job = sandbox.runnable_job(BILLING)
    with suppress(LayoutError, ParameterError):
        follow_snapshots(
            sandbox.data.stream("landing_files"), job, sandbox.site, sandbox.checkpoint
        ).awaitTermination()
    table_name = sandbox.site.table_name(job)
    return (
        spark.table(table_name)
        if spark.catalog.tableExists(table_name)
        else BILLING.no_rows(sandbox.data, "file_id bigint")
    )


def stream_fixed_width_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert billing records and return the latest state of every account seen, with its file ID and line count."""
    sandbox = Sandbox(spark, data_dir, FIXED_WIDTH)
    accounts_table = latest_state_table(
        spark, sandbox.warehouse.name("accounts"), "account_no"
    )
    lines_df = sandbox.data.stream("fixed_lines")
    job = BILLING.job(sandbox.data)
    with suppress(LayoutError):
        upsert_latest(
            lines_df,
            job,
            sandbox.site.landing,
            "account_no",
            accounts_table,
            sandbox.checkpoint,
        ).awaitTermination()
    accounts_df = (
        accounts_table.read()
        if accounts_table.exists()
        else BILLING.no_rows(sandbox.data, "file_id bigint", "line_count bigint")
    )
    return accounts_df.select(
        *[column(name) for name in accounts_df.columns if name not in METADATA_COLUMNS],
        "file_id",
        "line_count"
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running sales totals per day and club, including late-arriving and undated rows."""
    sandbox = Sandbox(spark, data_dir)
    totals_table = PartitionedTable(spark, sandbox.warehouse.name("daily_totals"))
    start_daily_totals_stream(
        sandbox.data.stream("member_trans"), totals_table, sandbox.checkpoint
    ).awaitTermination()
    return totals_table.read()


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per burst of failures, where each failure occurs within an hour of the previous one."""
    sandbox = Sandbox(spark, data_dir)
    alerts_table = PartitionedTable(spark, sandbox.warehouse.name("failure_alerts"))
    start_failure_alerts_stream(
        sandbox.data.stream("run_logs"), alerts_table, sandbox.checkpoint
    ).awaitTermination()
    return alerts_table.read()
