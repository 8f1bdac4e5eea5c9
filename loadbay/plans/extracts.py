"""Plans for loading and validating sales extracts."""

from contextlib import suppress
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadbay.errors import (
    ColumnCountError,
    ColumnNameError,
    FileCountError,
    HeaderError,
    ParameterError,
)
from loadbay.jobs.maintenance import replace_staged
from loadbay.jobs.monthly_extract import (
    load_monthly_extract,
    load_with_quarantine,
    stage_extract,
)
from loadbay.operators.conform import find_cast_failures
from loadbay.operators.extract_quality import (
    find_broken_records,
    build_quality_report,
    repair_values,
)
from loadbay.operators.extracts import (
    validate_headers,
    text_records,
    with_header_verdicts,
)
from loadbay.operators.landing import candidates
from loadbay.plans.feeds import MEMBER_TRANS
from loadbay.plans.sandbox import BATCH_TIME, Sandbox
from loadbay.session import local_frame
from loadbay.sinks.month_table import TableChange
from loadbay.sinks.whole_table import rebuild_working_table
from loadbay.sources.dataset import Dataset
from loadbay.specs.job import MONTHLY_EXTRACT
from loadbay.specs.sales import SALES

OUTCOME_BY_ERROR = {
    ParameterError: "parameters",
    FileCountError: "file_count",
    ColumnCountError: "column_count",
    ColumnNameError: "column_names",
}


def monthly_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales job on the sales history, and return the base table. A failed run leaves it unchanged."""
    sandbox = Sandbox(spark, data_dir)
    job = MEMBER_TRANS.job(sandbox.data)
    base = sandbox.base_table(job)
    sandbox.run(load_monthly_extract, job)
    return base.read()


def extract_quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales job, quarantining malformed, undated and unparseable records, and return the base table."""
    sandbox = Sandbox(spark, data_dir)
    job = sandbox.runnable_job(MEMBER_TRANS)
    base = sandbox.base_table(job)
    sandbox.run(load_with_quarantine, job)
    return base.read()


def extract_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the staging table from a previous run. It is left unchanged if there is no valid file."""
    sandbox = Sandbox(spark, data_dir)
    job = sandbox.runnable_job(MEMBER_TRANS)
    staged = rebuild_working_table(
        sandbox.data.table("staged_trans"), sandbox.site.table_name(job, "staging")
    )
    with suppress(FileCountError, HeaderError):
        staged = stage_extract(job, sandbox.site, sandbox.site.sole_file(job))
    return staged


def monthly_extract_load_all_jobs(
    spark: SparkSession, data_dir: str, at: datetime = BATCH_TIME
) -> DataFrame:
    """Run every extract job and report the changes to its table. Only the sales job's table is seeded with history."""
    sandbox = Sandbox(spark, data_dir)
    jobs = sandbox.data.jobs(MONTHLY_EXTRACT)
    seeded_tables = {
        job: sandbox.base_table(job)
        for job in jobs
        if job.table_name == MEMBER_TRANS.table_name
    }
    report = []
    for run in sandbox.run_all(
        load_monthly_extract,
        jobs,
        apply=partial(replace_staged, count_deleted=True),
        at=at,
    ):
        outcome = OUTCOME_BY_ERROR[type(run.error)] if run.error else "loaded"
        change = run.change or TableChange([], 0, 0)
        base = (
            seeded_tables.get(run.job)
            if run.error
            else sandbox.site.base_table(run.job)
        )
        row_counts = (
            change.staged_rows,
            change.deleted_rows,
            base.read().count() if base else 0,
        )
        report.append(
            (run.job.table_name, outcome, *row_counts, run.archive_key, run.log_key)
        )
    return local_frame(
        spark,
        report,
        "table_name string, outcome string, staged_rows bigint, deleted_rows bigint, table_rows bigint, "
        "archive_key string, log_key string",
    )


def extract_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of every pending extract: column count, missing or duplicate names, and column order."""
    dataset = Dataset(spark, data_dir)
    pending_files = candidates(
        dataset.table("load_jobs"), dataset.table("landing_files"), MONTHLY_EXTRACT
    )
    headers = validate_headers(dataset.table("extract_lines"), SALES)
    return with_header_verdicts(
        pending_files.select("table_name", "file_id"), headers, SALES
    )


def extract_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all extracts with a valid header as string columns, with each record's file ID and line number."""
    return _read_text_records(spark, data_dir).select(
        "file_id", "line_no", *SALES.sourced_names
    )


def extract_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every date and fee that a load would silently cast to null, with its location, raw value and member."""
    rejects = find_cast_failures(
        _read_text_records(spark, data_dir),
        SALES.types,
        keep=["file_id", "line_no", "memberno"],
    )
    return rejects.select("file_id", "line_no", "column_name", "raw_value", "memberno")


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report control totals and invalid record counts per accepted extract, to reconcile with the sender's figures."""
    return build_quality_report(Dataset(spark, data_dir).table("extract_lines"))


def extract_value_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with an unparseable date or fee, along with the values recovered using common fallback formats."""
    return repair_values(_read_text_records(spark, data_dir))


def extract_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble records split in two by a newline inside a quoted field, for the sender to confirm."""
    return find_broken_records(Dataset(spark, data_dir).table("extract_lines"))


def _read_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_records(Dataset(spark, data_dir).table("extract_lines"), SALES)
