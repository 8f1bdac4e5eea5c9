"""Plans that apply the loaded staging table to the sales history or preview the resulting changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.functions.dates import month_key
from loadbay.jobs import maintenance
from loadbay.operators import months, plausibility
from loadbay.operators.sales_reports import monthly_summary, compute_monthly_totals
from loadbay.plans.sandbox import Sandbox
from loadbay.session import collect_or_checkpoint
from loadbay.sinks.month_table import MonthTable
from loadbay.sinks.summary_table import SummaryTable
from loadbay.sinks.whole_table import rebuild_working_table
from loadbay.sources.dataset import Dataset
from loadbay.specs.sales import CODE_COLUMNS, SALES, TRANSACTION_KEY

DATE_COLUMN = SALES.date_column
STAGED_LOAD_ID = "staging"


def base_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales history to a month-partitioned table and return it with a ``month`` column."""
    return (
        Sandbox(spark, data_dir)
        .base_table()
        .read()
        .withColumn("month", month_key(DATE_COLUMN))
    )


def month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the staged months, append the undated staged rows and return the base table."""
    base_table, staged_df = _stored(spark, data_dir)
    base_table.replace_months(staged_df, STAGED_LOAD_ID)
    return base_table.read()


def month_replace_with_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staging table twice, replacing undated rows like any month, and return the base table."""
    base_table, staged_df = _stored(spark, data_dir)
    base_table.replace_months(staged_df, undated="replace")
    base_table.replace_months(staged_df, undated="replace")
    return base_table.read()


def month_replace_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the staged months, skipping any that would lose over half their rows, and return the base table."""
    base_table, staged_df = _stored(spark, data_dir)
    maintenance.replace_guarded(base_table, staged_df, STAGED_LOAD_ID)
    return base_table.read()


def month_replace_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base table's monthly totals after a replace and again after rolling it back."""
    base_table, staged_df = _stored(spark, data_dir)
    maintenance.replace_with_undo(base_table, staged_df, STAGED_LOAD_ID)
    replaced_totals_df = collect_or_checkpoint(
        compute_monthly_totals(base_table.read()).select(
            F.lit("replaced").alias("phase"), "*"
        )
    )
    maintenance.undo(base_table, STAGED_LOAD_ID)
    return replaced_totals_df.union(
        compute_monthly_totals(base_table.read()).select(F.lit("rolled_back"), "*")
    )


def month_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every staged month from the base table and return the remaining rows."""
    base_table, staged_df = _stored(spark, data_dir)
    maintenance.delete_staged_months(base_table, staged_df)
    return base_table.read()


def staging_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged rows, matching columns by position, and return the base table."""
    base_table, staged_df = _stored(spark, data_dir)
    base_table.append(staged_df, by="position")
    return base_table.read()


def base_table_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged rows, compact the base table and return totals and file statistics per month."""
    base_table, staged_df = _stored(spark, data_dir)
    base_table.append(staged_df)
    stats_before_df = collect_or_checkpoint(
        base_table.files().selectExpr(
            "month", "bytes AS bytes_before", "files AS files_before"
        )
    )
    base_table.compact()
    report_df = compute_monthly_totals(base_table.read()).drop("stamped_rows")
    for stats_df in (
        stats_before_df,
        base_table.files().selectExpr("month", "files AS files_after"),
    ):
        report_df = report_df.join(
            stats_df.withColumnRenamed("month", "stored"), F.expr("month <=> stored")
        ).drop("stored")
    return report_df


def transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged rows by member, date and transaction type, and return the base table."""
    base_table, staged_df = _stored(spark, data_dir)
    maintenance.merge_by_key(base_table, staged_df, STAGED_LOAD_ID, TRANSACTION_KEY)
    return base_table.read()


def undated_rows_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the undated rows accumulated by repeated loads and return the base table."""
    base_table = Sandbox(spark, data_dir).base_table()
    maintenance.deduplicate_undated_rows(base_table)
    return base_table.read()


def monthly_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly sales summary table, incrementally refresh the staged months and return it."""
    base_df, staged_df = _read_base_and_staged(spark, data_dir)
    summary_table = SummaryTable(
        spark,
        Sandbox(spark, data_dir).warehouse.name("monthly_summary"),
        monthly_summary,
    )
    summary_table.renew(base_df)
    summary_table.renew(months.get_affected_month_rows(base_df, staged_df, DATE_COLUMN))
    return summary_table.read()


def month_replace_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the base rows that the replace would delete, with their ``month``, and return the backup table."""
    backup_df = months.get_replaced_rows(
        *_read_base_and_staged(spark, data_dir), DATE_COLUMN
    ).withColumn("month", month_key(DATE_COLUMN))
    return rebuild_working_table(
        backup_df, Sandbox(spark, data_dir).warehouse.name("member_trans_backup")
    )


def month_replace_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the base table would contain after the replace, without writing anything."""
    return months.replace_months(*_read_base_and_staged(spark, data_dir), DATE_COLUMN)


def staged_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the staged rows and day coverage of each month that would be replaced."""
    return months.summarize_months(
        Dataset(spark, data_dir).table("staged_trans"), DATE_COLUMN
    )


def month_replace_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and fees per month before and after the replace."""
    return months.compute_replace_impact(
        *_read_base_and_staged(spark, data_dir), DATE_COLUMN, "adminfee"
    )


def month_replace_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts and deletes of the replace, as a change feed for a table with no primary key."""
    return months.compute_row_diff(
        *_read_base_and_staged(spark, data_dir), DATE_COLUMN, SALES.sourced_names
    )


def month_coverage_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days and clubs that the replace would delete and that have no staged rows."""
    return months.compute_coverage_loss(
        *_read_base_and_staged(spark, data_dir), DATE_COLUMN, "clubno", "adminfee"
    )


def staged_new_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged club, office, campaign and other codes that do not appear in the base table."""
    return plausibility.find_new_codes(
        *_read_base_and_staged(spark, data_dir), CODE_COLUMNS
    )


def staged_fee_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged sales whose fee exceeds 20 times the typical fee for their transaction type."""
    return plausibility.find_fee_outliers(
        *_read_base_and_staged(spark, data_dir), factor=20
    )


def _read_base_and_staged(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.table("member_trans"), dataset.table("staged_trans")


def _stored(spark: SparkSession, data_dir: str) -> tuple[MonthTable, DataFrame]:
    sandbox = Sandbox(spark, data_dir)
    return sandbox.base_table(), sandbox.data.table("staged_trans")
