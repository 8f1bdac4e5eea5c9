"""Plans for analyzing members using the roster and the weekly billing snapshots."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.roster import (
    resolve_member_lineage,
    reconcile_roster_with_sales,
    sales_by_original_member,
)
from loadbay.operators.snapshots import (
    get_latest_records,
    diff_snapshots,
    build_version_history,
)
from loadbay.plans.feeds import BILLING, ROSTER
from loadbay.plans.sandbox import Sandbox
from loadbay.sinks.whole_table import rebuild_working_table
from loadbay.sources.dataset import Dataset
from loadbay.sources.landing import build_arrivals_df
from loadbay.specs.job import FIXED_WIDTH
from loadbay.specs.layout import Layout


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each billing snapshot with the previous one, returning added and dropped accounts and changed fields."""
    return diff_snapshots(
        *_read_billing_inputs(Dataset(spark, data_dir)), key="account_no"
    )


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table with every version of each billing account and its validity period."""
    sandbox = Sandbox(spark, data_dir)
    return rebuild_working_table(
        build_version_history(*_read_billing_inputs(sandbox.data), key="account_no"),
        sandbox.warehouse.name("billing_history"),
    )


def roster_trans_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members with sales but no roster record, with no sales, or with sales under a club other than their own."""
    dataset = Dataset(spark, data_dir)
    return reconcile_roster_with_sales(
        _read_roster(dataset, "club_no"), dataset.table("member_trans")
    )


def member_number_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each roster member's original number by following the chain of reissued numbers."""
    return resolve_member_lineage(
        _read_roster(Dataset(spark, data_dir), "prior_member_no")
    )


def member_lifetime_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by original member number, so that a reissued number does not split a member's history."""
    dataset = Dataset(spark, data_dir)
    return sales_by_original_member(
        resolve_member_lineage(_read_roster(dataset, "prior_member_no")),
        dataset.table("member_trans"),
    )


def _read_billing_inputs(dataset: Dataset) -> tuple[DataFrame, DataFrame, Layout]:
    files, layout = BILLING.files_and_layout(dataset)
    return (
        dataset.landing(FIXED_WIDTH).read_lines(files),
        build_arrivals_df(dataset.spark, files),
        layout,
    )


def _read_roster(dataset: Dataset, *fields: str) -> DataFrame:
    """Read one row per member from the roster file. The result is empty unless there is exactly one file."""
    files, layout = ROSTER.files_and_layout(dataset)
    lines = dataset.landing(FIXED_WIDTH).read_lines(files if len(files) == 1 else [])
    return get_latest_records(lines, layout.only("member_no", *fields), "member_no")
