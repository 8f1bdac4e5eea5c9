"""Parse CSV extracts from numbered lines, using each file's own header.

A file's *header* is its first non-blank line. Every later non-blank line is a *record*, even a repeated header.
This differs from Spark's CSV reader, which takes column names from one file and reads all others by position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loadbay.errors import ColumnCountError, ColumnNameError, HeaderError
from loadbay.functions.csv_fields import (
    MAX_FIELDS,
    parse_all_fields,
    field_count,
    field_names,
    parse_fields,
)
from loadbay.functions.text import is_blank
from loadbay.operators.evaluation import with_projection_barrier
from loadbay.operators.joins import join_lookup
from loadbay.session import collect_or_checkpoint
from loadbay.specs.mapping import Mapping

ACCEPTED = "accepted"

# Limit the initial header search to this many lines, so Parquet predicate pushdown can skip nearly all text.
HEADER_SCAN_LINES = 100


def split_by_header(records: DataFrame, header: Sequence[str | None]) -> DataFrame:
    """Split one file's record lines into one string column per header field."""
    if len(header) >= MAX_FIELDS:
        raise ColumnCountError(f"the header has {len(header)} columns")
    names = [
        name or default_name
        for name, default_name in zip(header, field_names(len(header)), strict=True)
    ]
    return (
        records.select(parse_fields(F.col("line_text"), len(names)).alias("fields"))
        .select("fields.*")
        .toDF(*names)
    )


def validate_headers(lines: DataFrame, mapping: Mapping) -> DataFrame:
    """Validate each non-empty file's header, returning one row per file with a ``verdict`` and column ``positions``."""
    leading_lines = lines.where(F.col("line_no") <= HEADER_SCAN_LINES)
    headers = collect_or_checkpoint(
        _classify_headers(
            _find_header_lines(leading_lines, lines.select("file_id").distinct()),
            mapping,
        )
    )
    files_to_rescan = headers.where(F.col("header_line").isNull()).select("file_id")
    if files_to_rescan.isEmpty():
        return headers
    rescanned_headers = _classify_headers(
        _find_header_lines(
            join_lookup(
                lines, collect_or_checkpoint(files_to_rescan), ["file_id"], "left_semi"
            ),
            files_to_rescan,
        ),
        mapping,
    )
    return collect_or_checkpoint(
        headers.where(F.col("header_line").isNotNull()).union(rescanned_headers)
    )


def with_header_verdicts(
    files: DataFrame, headers: DataFrame, mapping: Mapping
) -> DataFrame:
    """Join header validation results to ``files`` on ``file_id``. Empty files are reported as missing every column."""
    empty_file_defaults = {
        "column_count": 0,
        "missing_headers": ",".join(mapping.headers),
        "verdict": "column_count",
    }
    joined = join_lookup(files, headers, ["file_id"], "left")
    return joined.select(*files.columns, *empty_file_defaults, "reordered").fillna(
        empty_file_defaults
    )


def header_error(header: Row | None) -> HeaderError | None:
    """Return the error for a file given its :func:`validate_headers` row (if any), or ``None`` if it is accepted."""
    if header is None or header.verdict == "column_count":
        return ColumnCountError(
            f"the header has {header.column_count if header else 0} columns"
        )
    if header.verdict == "missing_names":
        return ColumnNameError(f"the header lacks {header.missing_headers}")
    return (
        None
        if header.verdict == ACCEPTED
        else ColumnNameError("a spare column repeats the name of another")
    )


def text_records(
    lines: DataFrame, mapping: Mapping, headers: DataFrame | None = None
) -> DataFrame:
    """Parse the records of all accepted files into the mapping's string columns, in one pass without a shuffle.

    The columns of ``lines`` are preserved. ``surplus_fields`` is the record's field count minus the header's, and
    ``spare_filled`` indicates whether a dropped spare column held a value.
    """
    headers = validate_headers(lines, mapping) if headers is None else headers
    return split_records(
        filter_accepted_lines(lines, headers).where("is_record"), mapping
    ).drop("is_record")


def filter_accepted_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the lines of accepted files, with ``is_record`` and the header metadata :func:`split_records` needs."""
    accepted_headers = headers.where(F.col("verdict") == ACCEPTED).select(
        "file_id", "header_line", "column_count", "positions"
    )
    is_record = (F.col("line_no") > F.col("header_line")) & ~is_blank(
        F.col("line_text")
    )
    return (
        join_lookup(lines, collect_or_checkpoint(accepted_headers), ["file_id"])
        .withColumn("is_record", is_record)
        .drop("header_line")
    )


def split_records(records: DataFrame, mapping: Mapping) -> DataFrame:
    """Parse ``line_text`` once and select each column by its position in the source file's header."""
    passthrough_cols = [name for name in records.columns if name != "positions"]
    fields = field_names(max(mapping.widths))
    sourced_count = len(mapping.sourced)
    spare_filled = [
        f"column_count > {i} AND {fields[i]} IS NOT NULL"
        for i in range(sourced_count, len(fields))
    ]
    line_text = F.col("line_text")
    parsed = (
        records.select("*", F.inline(F.array(parse_fields(line_text, len(fields)))))
        .selectExpr("*", f"array({', '.join(fields[:sourced_count])}) AS fields")
        .selectExpr(
            *passthrough_cols,
            *[f"get(fields, get(positions, {i}))" for i in range(sourced_count)],
            " OR ".join(spare_filled) or "false",
        )
        .toDF(*passthrough_cols, *mapping.sourced_names, "spare_filled")
    )
    surplus_fields = field_count(line_text) - F.col("column_count")
    return (
        with_projection_barrier(parsed)
        .withColumn("surplus_fields", surplus_fields)
        .drop("column_count")
    )


def _find_header_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the first non-blank line of each file in ``files``, or nulls if it has none."""
    return (
        lines.where(~is_blank(F.col("line_text")))
        .unionByName(files, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_line"),
            F.min_by("line_text", "line_no").alias("line_text"),
        )
    )


def _classify_headers(header_lines: DataFrame, mapping: Mapping) -> DataFrame:
    sourced_count = len(mapping.sourced)
    expected_headers = F.lit(mapping.headers)
    leading_names = F.slice("names", 1, sourced_count)
    spare_names = F.slice("names", sourced_count + 1, mapping.spare_columns)

    def find_position(header: Column) -> Column:
        return (
            F.coalesce(F.array_position(leading_names, F.lower(header)), F.lit(0)).cast(
                "int"
            )
            - 1
        )

    verdict = (
        F.when(
            ~F.col("column_count").between(min(mapping.widths), max(mapping.widths)),
            "column_count",
        )
        .when(F.col("missing_headers") != "", "missing_names")
        .when(F.arrays_overlap(leading_names, spare_names), "repeated_name")
        .otherwise(ACCEPTED)
    )
    return (
        header_lines.withColumn("names", parse_all_fields(F.lower("line_text")))
        .withColumn("column_count", F.coalesce(F.array_size("names"), F.lit(0)))
        .withColumn("positions", F.transform(expected_headers, find_position))
        .withColumn(
            "missing_headers",
            F.array_join(
                F.filter(expected_headers, lambda _, i: F.col("positions")[i] < 0), ","
            ),
        )
        .select(
            "file_id",
            "header_line",
            "column_count",
            "missing_headers",
            verdict.alias("verdict"),
            F.when(
                verdict == ACCEPTED, F.col("positions") != F.sort_array("positions")
            ).alias("reordered"),
            "positions",
        )
    )
