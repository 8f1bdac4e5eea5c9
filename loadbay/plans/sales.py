"""Reports, estimates and models over the sales history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators import profiling, sales_reports, sketches
from loadbay.operators.fee_model import estimate_fees
from loadbay.operators.volume_forecast import forecast_volumes
from loadbay.plans.sandbox import Sandbox
from loadbay.sinks.summary_table import SummaryTable
from loadbay.sources.dataset import Dataset
from loadbay.specs.sales import SALES

# Start dates of the sales history and of each model's holdout period.
HISTORY_FROM = date(2023, 1, 1)
FORECAST_FROM = date(2025, 9, 1)
FEE_TEST_FROM = date(2025, 7, 1)


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate transactions in the base table and the excess fees they add."""
    return profiling.find_duplicates(
        _read_sales(spark, data_dir), SALES.sourced_names, "adminfee"
    )


def base_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each loaded column for nulls, padding, distinct values and its most frequent value."""
    return profiling.profile_columns(_read_sales(spark, data_dir), SALES.sourced_names)


def office_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by office, with subtotals per sales region, club and month, and a grand total."""
    return sales_reports.compute_office_rollup(_read_sales(spark, data_dir))


def campaign_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales frequency of each person, product and option flag per campaign and channel."""
    return sales_reports.compute_flag_distribution(_read_sales(spark, data_dir))


def top_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five agents by fees for each club and month."""
    return sales_reports.get_top_agents(_read_sales(spark, data_dir), places=5)


def member_latest_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member, with lifetime totals and the latest transaction."""
    return sales_reports.summarize_members(_read_sales(spark, data_dir))


def agent_office_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each agent's office assignments and their date ranges from the sales history."""
    return sales_reports.compute_office_tenures(_read_sales(spark, data_dir))


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct members per club by month, by year and overall, using stored monthly sketches."""
    sandbox = Sandbox(spark, data_dir)
    sketch_table = SummaryTable(
        spark, sandbox.warehouse.name("member_sketches"), sketches.member_sketches
    )
    sketch_table.renew(sandbox.data.table("member_trans"))
    return sketches.estimate_distinct_members(sketch_table.read())


def approx_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fee quantiles per club and transaction type, for setting thresholds on future loads."""
    return sketches.estimate_fee_quantiles(
        _read_sales(spark, data_dir), ["clubno", "transtype"]
    )


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as shared accounts, among the member, agent, office and campaign codes."""
    return sketches.find_heavy_hitters(
        _read_sales(spark, data_dir),
        ["memberno", "agentid", "officeno", "campaigncode"],
    )


def month_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each club's sales count for three holdout months, alongside the actual and prior-year counts."""
    return forecast_volumes(
        _read_sales(spark, data_dir), HISTORY_FROM, FORECAST_FROM, months=3
    )


def missing_fee_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fee for each combination of club, transaction type, campaign type and product."""
    return estimate_fees(_read_sales(spark, data_dir), FEE_TEST_FROM)


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("member_trans")
