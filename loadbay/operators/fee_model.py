"""Estimate fees that were loaded as null."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.joins import join_lookup
from loadbay.operators.medians import compute_lower_medians
from loadbay.session import materialize

PRODUCT = (
    "plusproductindicator",
    "familyplusindicator",
    "premierproductindicator",
    "familypremierindicator",
)
FEATURES = ("clubno", "transtype", "campaigntype", *PRODUCT)

# Feature sets for grouping similar sales, from the most specific to the global fallback.
FALLBACK_LEVELS = (
    FEATURES,
    ("transtype", "campaigntype", *PRODUCT),
    ("transtype", "campaigntype"),
    ("transtype",),
    (),
)

# Three rows make the median robust to a single outlier, such as a fee that is 100 times too high.
MIN_TRAINING_ROWS = 3


def estimate_fees(sales: DataFrame, train_before: date) -> DataFrame:
    """Return one row per feature combination, with its row counts and an ``estimated_fee``.

    Fees follow a price list with a few extreme outliers, so the estimate is the median fee at the most specific
    fallback level with enough rows. Only sales before ``train_before`` are used for training; later ones are test rows.
    """
    transaction_date = F.col("transactiondate")
    fee = F.col("adminfee")
    row_count = F.col("count")
    role = (
        F.when(fee.isNull(), "missing")
        .when(transaction_date < train_before, "train")
        .when(transaction_date >= train_before, "test")
    )
    counts = materialize(
        sales.groupBy(
            *FEATURES,
            role.alias("role"),
            F.when(transaction_date < train_before, fee).alias("adminfee"),
        ).count()
    )
    training_fees = counts.where(fee.isNotNull()).select(
        _explode_level_keys(), fee, row_count
    )
    has_enough_support = (F.col("support") >= MIN_TRAINING_ROWS) | (
        F.col("level") == len(FALLBACK_LEVELS) - 1
    )
    medians = compute_lower_medians(
        training_fees, ["level", "likeness"], "adminfee"
    ).where(has_enough_support)
    combinations = counts.groupBy(*FEATURES).agg(
        *[
            F.sum(F.when(F.col("role") == name, row_count).otherwise(0)).alias(
                f"{name}_rows"
            )
            for name in ("train", "test", "missing")
        ]
    )
    most_specific_median = F.min_by(
        "median", F.when(F.col("median").isNotNull(), F.col("level"))
    )
    return (
        join_lookup(
            combinations.select("*", _explode_level_keys()),
            medians,
            ["level", "likeness"],
            "left",
        )
        .groupBy(*combinations.columns)
        .agg(most_specific_median.cast("double").alias("estimated_fee"))
    )


def _explode_level_keys() -> Column:
    """Generate one uppercased grouping key per level. Source casing is inconsistent and does not affect the price."""
    keys = [
        F.upper(F.to_json(F.array(*level))) if level else F.lit("")
        for level in FALLBACK_LEVELS
    ]
    return F.posexplode(F.array(*keys)).alias("level", "likeness")
