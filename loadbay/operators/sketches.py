"""Approximate aggregations using mergeable sketches. Each task shuffles one small sketch per group instead of raw rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.dates import month_key
from loadbay.functions.text import quoted
from loadbay.functions.values import AMOUNT_TYPE

# 2**14 registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_LG_K = 14

# This size keeps the quantile rank error below 0.15% with 99% confidence.
QUANTILE_SKETCH_SIZE = 2048
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Tracking this many values keeps the count error below 0.1% of the total row count.
MAX_TRACKED_VALUES = 4000

# Per-task sketches are first merged into this many buckets, so that no single task has to merge them all.
MERGE_BUCKETS = 256


def member_sketches(sales: DataFrame) -> DataFrame:
    """Compute the row count and an HLL sketch of member numbers per club and month."""
    member_hash = F.when(F.col("memberno").isNotNull(), F.xxhash64("memberno"))
    return (
        sales.where(F.col("transactiondate").isNotNull())
        .groupBy(month_key("transactiondate").alias("month"), "clubno")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(member_hash, DISTINCT_SKETCH_LG_K).alias("members"),
        )
    )


def estimate_distinct_members(sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per club by month, by year and over ``all`` time, using only :func:`member_sketches`."""
    periods = F.array("month", F.expr("left(month, length(month) - 2)"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("clubno", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members_estimate"),
        )
    )


def estimate_fee_quantiles(
    sales: DataFrame, group_cols: Sequence[str], quantiles: dict[str, float] = QUANTILES
) -> DataFrame:
    """Compute fee count, range and approximate quantiles per group. Sketching integer cents keeps each quantile an actual fee."""
    sketch = F.expr(
        f"kll_sketch_agg_bigint(bigint(adminfee * 100), {QUANTILE_SKETCH_SIZE})"
    )
    partial_sketches = (
        sales.where(F.col("adminfee").isNotNull())
        .withColumn("lane", _merge_bucket_id())
        .groupBy(*group_cols, "lane")
        .agg(
            F.count("*").alias("fees"),
            F.min("adminfee").alias("least"),
            F.max("adminfee").alias("most"),
            sketch.alias("cents"),
        )
    )
    merged_sketches = partial_sketches.groupBy(*group_cols).agg(
        F.sum("fees").alias("fee_count"),
        F.min("least").alias("min_fee"),
        F.max("most").alias("max_fee"),
        F.expr(f"kll_merge_agg_bigint(cents, {QUANTILE_SKETCH_SIZE})").alias("cents"),
    )
    quantile_cols = {
        name: F.expr(f"kll_sketch_get_quantile_bigint(cents, {rank}D) * 0.01BD").cast(
            AMOUNT_TYPE
        )
        for name, rank in quantiles.items()
    }
    return merged_sketches.withColumns(quantile_cols).drop("cents")


def find_heavy_hitters(
    df: DataFrame, column_names: Sequence[str], min_share: float = 0.0075
) -> DataFrame:
    """Find values in the given string columns that are estimated to occur in at least ``min_share`` of all rows.

    The default is midway between 0.5% and 1%: every value above 1% is returned, and none below 0.5%.
    """
    quoted_names = [quoted(name) for name in column_names]
    k = math.ceil(1 / min_share) + 1
    partial_sketches = (
        df.withColumn("lane", _merge_bucket_id())
        .groupBy("lane")
        .agg(
            F.count("*").alias("lane_rows"),
            *[
                F.expr(
                    f"approx_top_k_accumulate({name}, {MAX_TRACKED_VALUES}) AS {name}"
                )
                for name in quoted_names
            ],
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_VALUES}), {k})"
    )
    return (
        partial_sketches.unpivot("lane_rows", quoted_names, "column_name", "sketch")
        .groupBy("column_name")
        .agg(top_k.alias("top"), F.sum("lane_rows").alias("total_rows"))
        .select(
            "column_name",
            F.inline("top").alias("key_value", "rows_estimate"),
            "total_rows",
        )
        .where(
            F.col("key_value").isNotNull()
            & (F.col("rows_estimate") >= min_share * F.col("total_rows"))
        )
    )


def _merge_bucket_id() -> Column:
    return F.spark_partition_id() % MERGE_BUCKETS
