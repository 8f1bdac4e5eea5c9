"""Check staged sales for anomalies against historical data before they replace any of it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import join_lookup
from loadbay.operators.medians import compute_lower_medians
from loadbay.operators.months import union_base_and_staged
from loadbay.session import materialize, collect_or_checkpoint


def find_new_codes(
    base: DataFrame, staged: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Return the values of the given string columns that occur only in ``staged``, with their row count and first date.

    A few new codes indicate new offices or campaigns. Many indicate that the source changed a code list or shifted a column.
    """
    return (
        union_base_and_staged(base, staged, ["transactiondate", *column_names])
        .unpivot(
            ["is_staged", "transactiondate"], list(column_names), "column_name", "code"
        )
        .where(F.col("code").isNotNull())
        .groupBy("column_name", "code")
        .agg(
            F.count("*").alias("row_count"),
            F.min("transactiondate").alias("first_date"),
            F.bool_and("is_staged").alias("is_new"),
        )
        .where("is_new")
        .drop("is_new")
    )


def find_fee_outliers(
    base: DataFrame, staged: DataFrame, factor: int = 20
) -> DataFrame:
    """Return staged sales whose fee or refund exceeds ``factor`` times ``usual_fee``, e.g. from a missing decimal point.

    ``usual_fee`` is the median absolute value of the non-zero base fees of the same transaction type, which is robust
    to outliers in the base. Transaction types with no such fees are skipped.
    """
    abs_fee_counts = (
        base.where(F.col("adminfee") != 0)
        .groupBy("transtype", F.abs("adminfee").alias("size"))
        .count()
    )
    median_fees = compute_lower_medians(
        materialize(abs_fee_counts), ["transtype"], "size"
    ).selectExpr("transtype", "median AS usual_fee")
    return (
        join_lookup(staged, collect_or_checkpoint(median_fees), ["transtype"])
        .where(F.abs("adminfee") > factor * F.col("usual_fee"))
        .select(
            "clubno",
            "memberno",
            "transactiondate",
            "transtype",
            "adminfee",
            "usual_fee",
        )
    )
