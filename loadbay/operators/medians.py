"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.operators.joins import join_lookup
from loadbay.session import collect_or_checkpoint


def compute_lower_medians(
    counts: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    weight_column: str = "count",
) -> DataFrame:
    """Return the weighted ``median`` and the total weight (``support``) of each group with a non-null key.

    The lower of two middle values is used, so the median is always an input value. No task sorts a whole group: the
    first pass buckets values by three significant digits to find the bucket containing the median, and the second
    searches only that bucket. ``counts`` is read twice, so it should be materialized.
    """
    bucketed = counts.withColumn(
        "band",
        F.format_string("%.2e", F.col(value_column).cast("double")).cast("double"),
    )
    median_buckets = (
        bucketed.groupBy(*group_columns, "band")
        .agg(F.sum(weight_column).alias("rows"))
        .withColumn("support", F.sum("rows").over(Window.partitionBy(*group_columns)))
        .withColumn("below", _count_preceding_rows(group_columns, "band"))
        .where(_contains_median(F.col("below")))
        .drop("rows")
    )
    return (
        join_lookup(
            bucketed, collect_or_checkpoint(median_buckets), [*group_columns, "band"]
        )
        .groupBy(
            *group_columns, "support", "below", F.col(value_column).alias("median")
        )
        .agg(F.sum(weight_column).alias("rows"))
        .withColumn(
            "below", F.col("below") + _count_preceding_rows(group_columns, "median")
        )
        .where(_contains_median(F.col("below")))
        .select(*group_columns, "median", "support")
    )


def _count_preceding_rows(group_columns: Sequence[str], order_column: str) -> Column:
    return F.sum("rows").over(
        Window.partitionBy(*group_columns).orderBy(order_column)
    ) - F.col("rows")


def _contains_median(preceding_count: Column) -> Column:
    return (2 * preceding_count < F.col("support")) & (
        2 * (preceding_count + F.col("rows")) >= F.col("support")
    )
