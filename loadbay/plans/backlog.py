"""Plans for backfilling and analyzing a backlog of overlapping extracts."""

from decimal import Decimal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import UnreadableRecordsError
from loadbay.functions.values import TOTAL_TYPE, total
from loadbay.jobs.backlog import backfill, load_strictly
from loadbay.jobs.runs import Run
from loadbay.operators.backlog import find_late_arriving_rows, compute_restatements
from loadbay.operators.conform import conform
from loadbay.operators.extracts import text_records
from loadbay.plans.feeds import BACKLOG
from loadbay.plans.sandbox import Sandbox
from loadbay.session import local_frame
from loadbay.sinks.month_table import MonthTable, undated_partition_name
from loadbay.sinks.sliced_table import PARTITION_COLUMN
from loadbay.sources.dataset import Dataset
from loadbay.sources.landing import build_arrivals_df
from loadbay.specs.sales import SALES

STRICT_REPORT_SCHEMA = f"file_id bigint, outcome string, bad_records bigint, first_bad_line bigint, table_rows bigint, table_fee {TOTAL_TYPE}"


def extract_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the sales history as if each backlog file were loaded in order, and return the base table."""
    sandbox = Sandbox(spark, data_dir)
    job = sandbox.runnable_job(BACKLOG)
    base = sandbox.base_table(job)
    backfill(job, sandbox.site)
    return base.read()


def extract_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog into the sales history in strict mode, and report the outcome and table totals after each file.

    Totals are computed from the stored table, rescanning only the partitions that each file wrote.
    """
    sandbox = Sandbox(spark, data_dir)
    job = sandbox.runnable_job(BACKLOG)
    base = sandbox.base_table(job)
    partition_totals = _collect_partition_totals(base)
    report = []

    def record_run(run: Run) -> None:
        if run.error is None:
            partition_totals.update(
                _collect_partition_totals(
                    base,
                    [*run.change.months, undated_partition_name(run.file.delivery_id)],
                )
            )
            outcome = ("loaded", 0, None)
        elif isinstance(run.error, UnreadableRecordsError):
            outcome = ("bad_values", run.error.bad_records, run.error.first_bad_line)
        else:
            outcome = ("bad_header", None, None)
        row_count = sum(row.rows for row in partition_totals.values())
        fee_total = sum((row.fee for row in partition_totals.values()), Decimal(0))
        report.append((run.file.file_id, *outcome, row_count, fee_total))

    load_strictly(job, sandbox.site, after_each=record_run)
    return local_frame(spark, report, STRICT_REPORT_SCHEMA)


def month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each month's totals changed between successive backlog extracts, and which extract is final."""
    return compute_restatements(*_read_rows_and_arrivals(Dataset(spark, data_dir)))


def extract_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving transactions, first seen after an earlier backlog extract had already covered their date."""
    return find_late_arriving_rows(*_read_rows_and_arrivals(Dataset(spark, data_dir)))


def _read_rows_and_arrivals(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    landing = dataset.landing(BACKLOG.job_kind)
    files = landing.candidates(BACKLOG.job(dataset))
    sales = conform(
        text_records(landing.read_lines(files), SALES),
        SALES,
        keep=["file_id", "line_no"],
    )
    return sales, build_arrivals_df(dataset.spark, files)


def _collect_partition_totals(
    base: MonthTable, partitions: list[str] | None = None
) -> dict[str, Row]:
    totals = (
        base.storage.scan(partitions)
        .groupBy(PARTITION_COLUMN)
        .agg(F.count("*").alias("rows"), total("adminfee").alias("fee"))
    )
    return {row[PARTITION_COLUMN]: row for row in totals.collect()}
