"""Month-level replacement and its impact on a table, as plain DataFrame transformations.

A row's *month* is its date as ``yyyyMM``. A row with a null date has no month: it replaces nothing and is never replaced.
:class:`loadbay.sinks.month_table.MonthTable` applies the same replacement to a stored table without reading it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.dates import in_months, month_key
from loadbay.functions.text import column, quoted
from loadbay.functions.values import TOTAL_TYPE, total
from loadbay.operators.joins import join_lookup
from loadbay.session import collect_or_checkpoint


def count_rows_by_month(df: DataFrame, date_column: str) -> dict[str | None, int]:
    """Count rows by month, with null dates under ``None``. Only one row per month is collected to the driver."""
    return dict(df.groupBy(month_key(column(date_column))).count().collect())


def summarize_months(df: DataFrame, date_column: str) -> DataFrame:
    """Return the row count, distinct day count, and first and last date of each month."""
    daily_counts = df.groupBy(column(date_column).alias("day")).count()
    return daily_counts.groupBy(month_key("day").alias("month")).agg(
        F.sum("count").alias("row_count"),
        F.count("day").alias("day_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def get_replaced_rows(
    base: DataFrame, staged: DataFrame, date_column: str
) -> DataFrame:
    """Return the base rows whose month occurs in ``staged``, using a filter instead of a semi join to allow pushdown."""
    return base.where(
        in_months(date_column, filter(None, count_rows_by_month(staged, date_column)))
    )


def get_retained_rows(
    base: DataFrame, staged: DataFrame, date_column: str
) -> DataFrame:
    """Return the base rows whose date is null or whose month does not occur in ``staged``."""
    month_start = F.trunc(column(date_column), "month").alias("month_start")
    staged_months = collect_or_checkpoint(
        staged.select(month_start).dropna().distinct()
    )
    return join_lookup(
        base.select("*", month_start), staged_months, ["month_start"], "left_anti"
    ).drop("month_start")


def replace_months(base: DataFrame, staged: DataFrame, date_column: str) -> DataFrame:
    """Return the retained base rows and all staged rows, without deduplicating."""
    return get_retained_rows(base, staged, date_column).unionByName(staged)


def get_affected_month_rows(
    base: DataFrame, staged: DataFrame, date_column: str
) -> DataFrame:
    """Return all rows in the affected months after replacement, treating null dates as one additional month."""
    is_undated = column(date_column).isNull()
    return (
        staged
        if staged.where(is_undated).isEmpty()
        else staged.unionByName(base.where(is_undated))
    )


def upsert_by_key(base: DataFrame, staged: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all staged rows and the base rows whose key is not in ``staged``. Keys containing a null never match."""
    unmatched_base = join_lookup(
        base, staged.select(*key).dropna().distinct(), key, "left_anti"
    )
    return staged.unionByName(unmatched_base)


def compute_replace_impact(
    base: DataFrame, staged: DataFrame, date_column: str, fee_column: str
) -> DataFrame:
    """Return each month's row count and fee total before and after replacement, and the ``effect`` on that month."""
    is_staged = F.col("is_staged")
    fee = column(fee_column)
    is_undated = F.col("month").isNull()
    monthly_totals = (
        union_base_and_staged(base, staged, [date_column, fee_column])
        .groupBy(month_key(column(date_column)).alias("month"))
        .agg(
            F.count_if(~is_staged).alias("base_rows"),
            F.count_if(is_staged).alias("staged_rows"),
            total(F.when(~is_staged, fee)).alias("fee_before"),
            total(F.when(is_staged, fee)).alias("staged_fee"),
        )
    )
    effect = (
        F.when(F.col("staged_rows") == 0, "kept")
        .when(is_undated, "appended")
        .when(F.col("base_rows") == 0, "added")
        .otherwise("replaced")
    )
    is_base_retained = is_undated | (F.col("staged_rows") == 0)
    fee_after = F.col("staged_fee") + F.when(
        is_base_retained, F.col("fee_before")
    ).otherwise(0)
    return monthly_totals.select(
        "month",
        effect.alias("effect"),
        "base_rows",
        "staged_rows",
        (
            F.col("staged_rows")
            + F.when(is_base_retained, F.col("base_rows")).otherwise(0)
        ).alias("rows_after"),
        "fee_before",
        fee_after.cast(TOTAL_TYPE).alias("fee_after"),
    )


def compute_row_diff(
    base: DataFrame, staged: DataFrame, date_column: str, content_columns: Sequence[str]
) -> DataFrame:
    """Return the ``content_columns`` values whose row counts in the staged months differ before and after replacement."""
    dated_staged = staged.where(column(date_column).isNotNull())
    return (
        union_base_and_staged(
            get_replaced_rows(base, staged, date_column), dated_staged, content_columns
        )
        .groupBy(*content_columns)
        .agg(
            F.count_if(~F.col("is_staged")).alias("base_copies"),
            F.count_if("is_staged").alias("staged_copies"),
        )
        .where(F.col("base_copies") != F.col("staged_copies"))
    )


def compute_coverage_loss(
    base: DataFrame,
    staged: DataFrame,
    date_column: str,
    club_column: str,
    fee_column: str,
) -> DataFrame:
    """Summarize, by month and club, the replaced base rows that have no staged rows for the same day and club."""
    is_staged = F.col("is_staged")
    daily_totals = (
        union_base_and_staged(
            get_replaced_rows(base, staged, date_column),
            staged,
            [date_column, club_column, fee_column],
        )
        .groupBy(column(date_column).alias("day"), club_column)
        .agg(
            F.bool_or(is_staged).alias("is_staged"),
            F.count("*").alias("rows"),
            F.sum(fee_column).alias("fee"),
        )
    )
    lost_day = F.when(~is_staged, F.col("day"))
    return (
        daily_totals.groupBy(month_key("day").alias("month"), club_column)
        .agg(
            F.sum(F.when(~is_staged, F.col("rows"))).alias("lost_rows"),
            F.count(lost_day).alias("lost_days"),
            F.min(lost_day).alias("first_lost"),
            F.max(lost_day).alias("last_lost"),
            total(F.when(~is_staged, F.col("fee"))).alias("lost_fee"),
            (~F.bool_or(is_staged)).alias("club_absent"),
        )
        .where(F.col("lost_days") > 0)
    )


def union_base_and_staged(
    base: DataFrame, staged: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Union the given columns of both tables with an ``is_staged`` flag, so one aggregation compares them without a join."""
    column_names = [quoted(name) for name in column_names]
    return base.selectExpr(*column_names, "false AS is_staged").union(
        staged.selectExpr(*column_names, "true AS is_staged")
    )
