"""Validate layouts in bulk, using the rules that :class:`loadbay.specs.layout.Layout` applies to a single layout.

Each window partition and collected list covers one layout, so its size is bounded by a table's column count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.text import matches
from loadbay.specs.layout import POSITION_PATTERN


def validate_layout_fields(layout_fields: DataFrame) -> DataFrame:
    """Return each field's positions, column number, preceding gap (negative for an overlap) and any validation error."""
    start = F.col("field_start")
    end = F.col("field_end")
    has_valid_range = (start >= 1) & (end >= start)
    layout_window = Window.partitionBy("layout_path").orderBy(
        start.asc_nulls_first(), "line_no"
    )
    max_prev_end = F.max(F.when(has_valid_range, end)).over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    name_count = F.count("*").over(
        Window.partitionBy("layout_path", F.lower("field_name"))
    )
    problem = (
        F.when(start.isNull() | end.isNull(), "bad_position")
        .when(~has_valid_range, "bad_range")
        .when(F.coalesce("field_name", F.lit("")) == "", "no_name")
        .when(name_count > 1, "repeated_name")
    )
    return (
        layout_fields.select(
            "layout_path",
            "line_no",
            "field_name",
            _parse_position(F.col("start_pos")).alias("field_start"),
            _parse_position(F.col("end_pos")).alias("field_end"),
        )
        .withColumn("column_no", F.row_number().over(layout_window))
        .withColumn(
            "gap_before",
            F.when(has_valid_range, start - 1 - F.coalesce(max_prev_end, F.lit(0))),
        )
        .withColumn("problem", problem)
    )


def build_layout_report(layout_fields: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return the output of :func:`validate_layout_fields`, plus a row for each empty layout that a job references."""
    empty_layouts = (
        jobs.where(F.col("layout_path") != "")
        .join(layout_fields, "layout_path", "left_anti")
        .select("layout_path", F.lit("empty_layout").alias("problem"))
        .distinct()
    )
    return validate_layout_fields(layout_fields).unionByName(
        empty_layouts, allowMissingColumns=True
    )


def usable_layouts(layout_fields: DataFrame) -> DataFrame:
    """Return one row per valid layout, with ``names``, ``starts``, ``widths``, ``record_width`` and ``gaps``."""
    start = F.col("field_start")
    end = F.col("field_end")
    gap = F.col("gap_before")
    field_struct = F.struct(
        "column_no", "field_name", start, (end - start + 1).alias("width")
    )
    gap_struct = F.when(
        gap > 0, F.struct((start - gap).alias("start"), gap.alias("width"))
    )
    return (
        validate_layout_fields(layout_fields)
        .groupBy("layout_path")
        .agg(
            F.sort_array(F.collect_list(field_struct)).alias("fields"),
            F.collect_list(gap_struct).alias("gaps"),
            F.max(end).alias("record_width"),
            F.count("problem").alias("problems"),
        )
        .where(F.col("problems") == 0)
        .selectExpr(
            "layout_path",
            "fields.field_name AS names",
            "fields.field_start AS starts",
            "fields.width AS widths",
            "record_width",
            "gaps",
        )
    )


def _parse_position(text: Column) -> Column:
    return F.when(matches(text, POSITION_PATTERN), text.try_cast("int"))
