"""Reports on past deliveries, derived from archived files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.dates import epoch_seconds
from loadbay.functions.object_keys import parse_archive_key
from loadbay.functions.text import sanitize_name_column
from loadbay.operators.evaluation import with_projection_barrier
from loadbay.operators.joins import join_lookup
from loadbay.operators.ranking import add_group_row_numbers
from loadbay.operators.run_logs import SUCCESS
from loadbay.session import materialize

SECONDS_PER_DAY = 86_400


def parse_entries(objects: DataFrame) -> DataFrame:
    """Parse the table name, timestamp and file name from each archive key, dropping keys that cannot be parsed."""
    key_parts = parse_archive_key(F.col("archive_key"))
    entries = objects.withColumns(key_parts).select(
        "archive_key", *key_parts, "size_bytes", "content_tag"
    )
    return with_projection_barrier(entries, "archived_at").where(
        F.col("archived_at").isNotNull()
    )


def number_deliveries(entries: DataFrame) -> DataFrame:
    """Number each table's entries and link duplicate content to its first occurrence.

    Avoids windows partitioned by table or content alone, as both can be heavily skewed (e.g. by empty files).
    """
    numbered = add_group_row_numbers(
        entries, ["table_name"], ["archived_at", "archive_key"], "delivery_no"
    )
    duplicates = (
        numbered.groupBy("content_tag", "table_name")
        .agg(
            F.min(F.struct("archived_at", "archive_key")).archive_key.alias(
                "first_key"
            ),
            F.count("*").alias("uses"),
        )
        .where(F.col("uses") > 1)
    )
    repeat_of = F.nullif(F.col("first_key"), F.col("archive_key")).alias("repeat_of")
    return join_lookup(
        numbered, duplicates, ["table_name", "content_tag"], "left"
    ).select(
        "archive_key",
        "table_name",
        "archived_at",
        "file_name",
        "size_bytes",
        "delivery_no",
        repeat_of,
    )


def find_unfinished_runs(
    logs: DataFrame, entries: DataFrame, tolerance_seconds: int = 120
) -> DataFrame:
    """Find successful runs with no archived file within ``tolerance_seconds``, and vice versa.

    To avoid a range join, both inputs are deduplicated by table and second, then matched using a range window
    partitioned by table and day. Timestamps near midnight are replicated into the adjacent day.
    """
    log_events = logs.where(F.col("status") == SUCCESS).select(
        F.lit(True), "log_key", "table_name", "run_at"
    )
    archive_events = entries.select(
        F.lit(False),
        "archive_key",
        sanitize_name_column(F.col("table_name")),
        "archived_at",
    )
    events = log_events.union(archive_events).toDF(
        "is_log", "object_key", "table_name", "happened_at"
    )
    events = materialize(
        events.withColumn("second", epoch_seconds(F.col("happened_at")))
    )

    second, is_log = F.col("second"), F.col("is_log")
    days = F.sequence(
        *[
            F.floor((second + offset) / SECONDS_PER_DAY)
            for offset in (-tolerance_seconds, tolerance_seconds)
        ]
    )
    range_window = (
        Window.partitionBy("table_name", "day")
        .orderBy(second)
        .rangeBetween(-tolerance_seconds, tolerance_seconds)
    )
    unmatched_seconds = (
        events.select("table_name", second, is_log)
        .distinct()
        .withColumn("day", F.explode(days))
        .withColumn(
            "one_sided",
            F.min(is_log).over(range_window) == F.max(is_log).over(range_window),
        )
        .where(F.col("one_sided") & (F.col("day") == F.floor(second / SECONDS_PER_DAY)))
        .select("table_name", second)
    )
    finding = F.when(is_log, "not_archived").otherwise("not_logged")
    unmatched_events = join_lookup(
        events, unmatched_seconds, ["table_name", "second"], "left_semi"
    )
    return unmatched_events.select(
        finding.alias("finding"), "object_key", "table_name", "happened_at"
    )


def find_missed_deliveries(entries: DataFrame, factor: int = 2) -> DataFrame:
    """Find gaps between a table's deliveries that are at least ``factor`` times its (lower) median gap.

    Entries are first deduplicated by table and day, so window partitions hold at most one row per day.
    """
    table_window = Window.partitionBy("table_name")
    median_gap = (
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap_days)")
        .over(table_window)
        .cast("int")
    )
    return (
        entries.select(
            "table_name", F.col("archived_at").cast("date").alias("next_delivery")
        )
        .distinct()
        .withColumn(
            "last_delivery",
            F.lag("next_delivery").over(table_window.orderBy("next_delivery")),
        )
        .withColumn("gap_days", F.datediff("next_delivery", "last_delivery"))
        .select(
            "table_name",
            "last_delivery",
            "next_delivery",
            "gap_days",
            median_gap.alias("usual_days"),
        )
        .where(F.col("gap_days") >= factor * F.col("usual_days"))
    )
