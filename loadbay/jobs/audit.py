"""Incremental updates to the run audit table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.run_logs import parse_logs
from loadbay.sinks.sliced_table import (
    PartitionedTable,
    rebalance_for_write,
    with_partition_column,
)


def update_audit_table(raw_logs_df: DataFrame, table_name: str) -> DataFrame:
    """Append missing logs to the audit table and return its contents. This operation is idempotent.

    Daily counts and checksums are compared first, so only keys from days that differ are shuffled.
    """
    audit_table = PartitionedTable(raw_logs_df.sparkSession, table_name)
    logs_df = parse_logs(raw_logs_df)
    if audit_table.exists():
        changed_days = [
            row.day
            for row in _compute_daily_checksums(logs_df)
            .subtract(_compute_daily_checksums(audit_table.read()))
            .collect()
        ]
        is_changed_day = F.col("run_at").cast("date").isin(changed_days)
        existing_df = audit_table.read({str(day.year) for day in changed_days}).where(
            is_changed_day
        )
        logs_df = logs_df.where(is_changed_day).join(
            existing_df, "log_key", "left_anti"
        )
    audit_table.append(
        rebalance_for_write(with_partition_column(logs_df, F.year("run_at")))
    )
    return audit_table.read()


def _compute_daily_checksums(logs_df: DataFrame) -> DataFrame:
    by_day = logs_df.groupBy(F.col("run_at").cast("date").alias("day"))
    return by_day.agg(F.count("*"), F.bit_xor(F.xxhash64("log_key")))
