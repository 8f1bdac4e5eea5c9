"""Track monthly restatements and late-arriving records across overlapping sales extracts.

``records`` holds typed records with their ``file_id``; ``arrivals`` has each file's ``arrival_no`` and ``modified_at``.
Window functions run on aggregates per month and file, never on individual records.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.dates import month_key
from loadbay.functions.values import TOTAL_TYPE, total
from loadbay.operators.joins import join_lookup
from loadbay.session import materialize, collect_or_checkpoint
from loadbay.specs.sales import TRANSACTION_KEY


def compute_restatements(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return one row per month present in each file, with the change from that month's previous version."""
    version_window = Window.partitionBy("month").orderBy("arrival_no")
    return _aggregate_month_versions(records, arrivals).select(
        "month",
        "file_id",
        F.row_number().over(version_window).alias("version_no"),
        "row_count",
        "fee_total",
        (F.col("row_count") - F.lag("row_count").over(version_window)).alias(
            "row_change"
        ),
        (F.col("fee_total") - F.lag("fee_total").over(version_window))
        .cast(TOTAL_TYPE)
        .alias("fee_change"),
        "last_date",
        F.coalesce(F.col("covered_until") > F.col("last_date"), F.lit(False)).alias(
            "went_back"
        ),
        F.lead("file_id").over(version_window).isNull().alias("is_current"),
    )


def find_late_arriving_rows(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Find records whose transaction first appears after an earlier file covered a later date in the same month."""
    key_cols = list(TRANSACTION_KEY)
    records = materialize(records.select("file_id", "line_no", *key_cols, "adminfee"))
    coverage = _aggregate_month_versions(records, arrivals).select(
        "arrival_no", "month", "file_id", "modified_at", "covered_until"
    )
    first_seen = (
        join_lookup(records.dropna(subset=key_cols), arrivals, ["file_id"])
        .groupBy(*key_cols)
        .agg(F.min("arrival_no").alias("arrival_no"))
        .withColumn("month", month_key("transactiondate"))
    )
    late_transactions = (
        join_lookup(
            first_seen, collect_or_checkpoint(coverage), ["arrival_no", "month"]
        )
        .where(F.col("transactiondate") < F.col("covered_until"))
        .select(
            "file_id",
            *key_cols,
            F.datediff(F.col("modified_at").cast("date"), "transactiondate").alias(
                "days_late"
            )
        )
    )
    return join_lookup(records, late_transactions, ["file_id", *key_cols]).select(
        *records.columns, "days_late"
    )


def _aggregate_month_versions(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Aggregate totals by month and file; ``covered_until`` is the month's latest date in any earlier file."""
    totals = records.groupBy(
        month_key("transactiondate").alias("month"), "file_id"
    ).agg(
        F.count("*").alias("row_count"),
        total("adminfee").alias("fee_total"),
        F.max("transactiondate").alias("last_date"),
    )
    preceding_window = (
        Window.partitionBy("month")
        .orderBy("arrival_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = join_lookup(
        totals.where(F.col("last_date").isNotNull()), arrivals, ["file_id"]
    )
    return versions.withColumn(
        "covered_until", F.max("last_date").over(preceding_window)
    )
