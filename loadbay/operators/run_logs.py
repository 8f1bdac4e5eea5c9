"""Analyze run logs for freshness, outages and failure bursts.

A table has at most one log per second, because the timestamp is part of the key. Window partitions hold either one day
of one table's logs or one row per day or hour, so their size is bounded regardless of how often a table is polled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.dates import epoch_seconds, seconds_between
from loadbay.functions.object_keys import (
    FAILED_PREFIX,
    SKIPPED_PREFIX,
    SUCCESS_MESSAGE,
    parse_log_key,
)
from loadbay.operators.evaluation import with_projection_barrier
from loadbay.session import materialize

SUCCESS = "SUCCESS"
SKIPPED = "SKIPPED"
FAILED = "FAILED"
UNKNOWN = "UNKNOWN"

STATUS_COUNT_COLUMNS = {
    SUCCESS: "succeeded",
    SKIPPED: "skipped",
    FAILED: "failed",
    UNKNOWN: "unclear",
}


def parse_logs(log_objects: DataFrame) -> DataFrame:
    """Parse each log's table, run time, status and first line of detail. Objects with unparseable keys are dropped."""
    message = F.col("message")
    first_line = F.substring_index(message, "\n", 1)
    status = F.when(message == SUCCESS_MESSAGE, SUCCESS)
    detail = F.lit(None)
    for status_name, prefix in ((SKIPPED, SKIPPED_PREFIX), (FAILED, FAILED_PREFIX)):
        status = status.when(message.startswith(prefix), status_name)
        detail = F.when(
            message.startswith(prefix), F.substr(first_line, F.lit(len(prefix) + 1))
        ).otherwise(detail)
    parsed_columns = {
        **parse_log_key(F.col("log_key")),
        "status": status.otherwise(UNKNOWN),
        "detail": detail,
    }
    logs = with_projection_barrier(
        log_objects.withColumns(parsed_columns).select("log_key", *parsed_columns),
        "run_at",
    )
    return logs.where(F.col("run_at").isNotNull())


def compute_freshness(logs: DataFrame) -> DataFrame:
    """Return each table's run counts by status and the lag from its last success to the latest run of any table."""
    status_summary = logs.groupBy("table_name", "status").agg(
        F.count("*").alias("runs"), F.max("run_at").alias("run_at")
    )
    status_counts = [
        F.sum(F.when(F.col("status") == status, F.col("runs")).otherwise(0)).alias(name)
        for status, name in STATUS_COUNT_COLUMNS.items()
    ]
    table_summary = materialize(
        status_summary.groupBy("table_name").agg(
            *status_counts,
            F.max("run_at").alias("last_run_at"),
            F.max_by("status", "run_at").alias("last_status"),
            F.max(F.when(F.col("status") == SUCCESS, F.col("run_at"))).alias(
                "last_success_at"
            ),
        )
    )
    latest_run_at = table_summary.agg(F.max("last_run_at")).scalar()
    return table_summary.withColumn(
        "stale_seconds", seconds_between(F.col("last_success_at"), latest_run_at)
    )


def find_outages(logs: DataFrame) -> DataFrame:
    """Return one row per outage (a sequence of failures with no success in between), with its recovery time.

    Each outage is keyed by the time of the next successful run. For most failures this is on the same day; failures
    at the end of a day use the table's first success on a later day.
    """
    run_at = F.col("run_at")
    failed_at = F.when(F.col("status") == FAILED, run_at)
    rest_of_day_window = Window.partitionBy("table_name", "day").orderBy(run_at.desc())
    daily_segments = (
        logs.where(F.col("status").isin(SUCCESS, FAILED))
        .withColumn("day", run_at.cast("date"))
        .withColumn(
            "recovered_at",
            F.min(F.when(F.col("status") == SUCCESS, run_at)).over(rest_of_day_window),
        )
        .groupBy("table_name", "day", "recovered_at")
        .agg(
            F.min(failed_at).alias("first_failed_at"),
            F.max(failed_at).alias("last_failed_at"),
            F.count(failed_at).alias("failures"),
        )
    )
    is_unrecovered = F.col("recovered_at").isNull()
    metric_columns = ["first_failed_at", "last_failed_at", "failures"]
    later_days_window = (
        Window.partitionBy("table_name")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end_of_day_segments = (
        daily_segments.groupBy("table_name", "day")
        .agg(
            F.min("recovered_at").alias("first_success"),
            *[
                F.max(F.when(is_unrecovered, F.col(name))).alias(name)
                for name in metric_columns
            ],
        )
        .select(
            "table_name",
            "day",
            F.min("first_success").over(later_days_window).alias("recovered_at"),
            *metric_columns,
        )
    )
    outages = _merge_failures(
        daily_segments.where(~is_unrecovered)
        .union(end_of_day_segments)
        .where("failures > 0"),
        "recovered_at",
    )
    outage_seconds = seconds_between(F.col("first_failed_at"), F.col("recovered_at"))
    return outages.select(
        "table_name",
        *metric_columns,
        "recovered_at",
        outage_seconds.alias("outage_seconds"),
    )


def aggregate_failures_by_window(logs: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate each table's failures into tumbling windows of ``gap_seconds``. Also supports streaming input.

    Failures in the same window are less than ``gap_seconds`` apart, so they belong to the same burst.
    """
    window_index = F.floor(epoch_seconds(F.col("run_at")) / gap_seconds)
    return (
        logs.where(F.col("status") == FAILED)
        .groupBy("table_name", window_index.alias("slot"))
        .agg(
            F.min("run_at").alias("first_failed_at"),
            F.max("run_at").alias("last_failed_at"),
            F.count("*").alias("failures"),
        )
    )


def find_failure_bursts(
    windowed_failures: DataFrame, gap_seconds: int, min_failures: int = 2
) -> DataFrame:
    """Sessionize :func:`aggregate_failures_by_window` output into bursts with gaps shorter than ``gap_seconds``."""
    table_window = Window.partitionBy("table_name").orderBy("slot")
    seconds_since_prev = seconds_between(
        F.lag("last_failed_at").over(table_window), F.col("first_failed_at")
    )
    with_burst_ids = windowed_failures.withColumn(
        "opens", seconds_since_prev >= gap_seconds
    ).withColumn("burst", F.count_if("opens").over(table_window))
    return (
        _merge_failures(with_burst_ids, "burst")
        .where(F.col("failures") >= min_failures)
        .drop("burst")
    )


def _merge_failures(partial_aggregates: DataFrame, group_column: str) -> DataFrame:
    return partial_aggregates.groupBy("table_name", group_column).agg(
        F.min("first_failed_at").alias("first_failed_at"),
        F.max("last_failed_at").alias("last_failed_at"),
        F.sum("failures").alias("failures"),
    )
