"""Change data capture between consecutive full fixed-width snapshots.

``arrivals`` lists the snapshots, as returned by :func:`loadbay.sources.landing.build_arrivals_df`. Lines are first
deduplicated by key and file, so a key's window partition holds at most one row per snapshot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.text import column
from loadbay.operators.fixed_width import parse_fixed_width
from loadbay.operators.joins import join_lookup
from loadbay.specs.layout import Layout


def extract_line_keys(lines: DataFrame, layout: Layout, key: str) -> DataFrame:
    """Extract each line's key field as ``key_value`` and drop lines where it is empty."""
    (field,) = layout.only(key).fields
    key_value = F.trim(F.substring("line_text", field.start, field.width))
    return lines.withColumn("key_value", key_value).where(F.col("key_value") != "")


def get_latest_records(lines: DataFrame, layout: Layout, key: str) -> DataFrame:
    """Return one parsed record per file and key, keeping the last line when a file has duplicate keys."""
    last_line = F.max_by("line_text", "line_no").alias("line_text")
    latest_lines = (
        extract_line_keys(lines, layout, key)
        .groupBy("key_value", "file_id")
        .agg(last_line)
    )
    return parse_fixed_width(latest_lines, layout, keep=["file_id"])


def diff_snapshots(
    lines: DataFrame, arrivals: DataFrame, layout: Layout, key: str
) -> DataFrame:
    """Compare consecutive snapshots and return one row per added key, dropped key and changed field."""

    def build_change(
        condition: Column, file_id_col: str, kind: str, field: str | None = None
    ) -> Column:
        old, new = (
            F.col(record_col)[field] if field else F.lit(None).cast("string")
            for record_col in ("before", "record")
        )
        return F.struct(
            condition.alias("happened"),
            F.col(file_id_col).alias("file_id"),
            F.lit(field).cast("string").alias("field_name"),
            F.lit(kind).alias("change_kind"),
            old.alias("old_value"),
            new.alias("new_value"),
        )

    is_added = F.col("before").isNull() & (F.col("arrival_no") > 1)
    is_dropped = F.col("after").isNull() & F.col("next_file_id").isNotNull()
    changes = [
        build_change(is_added, "file_id", "added"),
        build_change(is_dropped, "next_file_id", "dropped"),
    ]
    for name in layout.names:
        changes.append(
            build_change(
                F.col("before")[name] != F.col("record")[name],
                "file_id",
                "changed",
                name,
            )
        )
    return (
        _with_adjacent_snapshots(lines, arrivals, layout, key)
        .where(is_added | is_dropped | (F.col("before") != F.col("record")))
        .select(column(key), F.inline(F.array(*changes)))
        .where("happened")
        .select(
            "file_id",
            column(key),
            "field_name",
            "change_kind",
            "old_value",
            "new_value",
        )
    )


def build_version_history(
    lines: DataFrame, arrivals: DataFrame, layout: Layout, key: str
) -> DataFrame:
    """Build an SCD Type 2 history: one row and validity period per key and run of consecutive snapshots with equal values."""
    record = F.col("record")
    key_window = Window.partitionBy(column(key)).orderBy("arrival_no")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    version_start = F.when(~record.eqNullSafe(F.col("before")), F.col("modified_at"))
    return (
        _with_adjacent_snapshots(lines, arrivals, layout, key)
        .withColumn(
            "version_no", F.count(version_start).over(cumulative_window).cast("int")
        )
        .withColumn("valid_from", F.max(version_start).over(cumulative_window))
        .where(~record.eqNullSafe(F.col("after")))
        .select(
            "record.*",
            "version_no",
            "valid_from",
            F.col("next_modified_at").alias("valid_to"),
        )
    )


def _with_adjacent_snapshots(
    lines: DataFrame, arrivals: DataFrame, layout: Layout, key: str
) -> DataFrame:
    """Return each key's ``record`` per snapshot, with its records in the snapshots immediately ``before`` and ``after``."""
    key_window = Window.partitionBy(column(key)).orderBy("arrival_no")

    def get_adjacent(offset: int) -> Column:
        is_adjacent = (
            F.lead("arrival_no", offset).over(key_window)
            == F.col("arrival_no") + offset
        )
        return F.when(is_adjacent, F.lead("record", offset).over(key_window))

    records = get_latest_records(lines, layout, key)
    record_structs = records.select(
        "file_id", column(key), F.struct(*map(column, layout.names)).alias("record")
    )
    return join_lookup(record_structs, arrivals, ["file_id"]).withColumns(
        {"before": get_adjacent(-1), "after": get_adjacent(1)}
    )
