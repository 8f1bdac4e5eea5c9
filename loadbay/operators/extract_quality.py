"""Compute control totals for sales extracts and repair their dates, fees and split records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.csv_fields import ends_inside_quotes, field_count
from loadbay.functions.text import is_blank
from loadbay.functions.values import (
    read_amount,
    read_date,
    repair_amount,
    repair_date,
    total,
)
from loadbay.operators.conform import unparseable_column_names
from loadbay.operators.evaluation import with_projection_barrier
from loadbay.operators.extracts import (
    filter_accepted_lines,
    validate_headers,
    split_records,
)
from loadbay.operators.joins import join_lookup
from loadbay.operators.ranking import add_group_row_numbers
from loadbay.specs.sales import SALES


def build_quality_report(lines: DataFrame) -> DataFrame:
    """Return control totals and counts of malformed, duplicate and unparseable records for each accepted file.

    Records are parsed and aggregated map-side. To count duplicates, only a digest of each record is shuffled.
    """
    accepted_lines = filter_accepted_lines(lines, validate_headers(lines, SALES))
    parsed = split_records(accepted_lines, SALES).withColumns(
        {
            "day": read_date(F.col("transactiondate")),
            "fee": read_amount(F.col("adminfee")),
        }
    )

    def count_records_where(condition: str) -> Column:
        return F.expr(f"count_if(is_record AND {condition})")

    totals = parsed.groupBy("file_id").agg(
        F.count_if("is_record").alias("record_count"),
        F.count_if(is_blank(F.col("line_text"))).alias("blank_lines"),
        count_records_where("surplus_fields < 0").alias("short_records"),
        count_records_where("surplus_fields > 0").alias("long_records"),
        count_records_where("spare_filled").alias("dropped_values"),
        F.count_if("is_record").alias("repeated_records"),
        count_records_where("day IS NULL").alias("undated_records"),
        count_records_where("day IS NULL AND transactiondate IS NOT NULL").alias(
            "bad_dates"
        ),
        count_records_where("fee IS NULL AND adminfee IS NOT NULL").alias("bad_fees"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        total("fee").alias("fee_total"),
    )
    digest = F.unhex(F.sha2("line_text", 256))
    distinct_counts = (
        accepted_lines.where("is_record")
        .groupBy("file_id")
        .agg(F.count_distinct(digest).alias("firsts"))
    )
    duplicate_count = F.col("record_count") - F.coalesce("firsts", F.lit(0))
    return (
        totals.join(distinct_counts, "file_id", "left")
        .withColumn("repeated_records", duplicate_count)
        .drop("firsts")
    )


def repair_values(raw_records: DataFrame) -> DataFrame:
    """Return records with an unparseable date or fee, repaired where possible, with the state of each value."""
    invalid_records = raw_records.select("file_id", "line_no", *SALES.types).where(
        unparseable_column_names(SALES.types).isNotNull()
    )
    return with_projection_barrier(invalid_records).select(
        "file_id",
        "line_no",
        *_build_repair_columns("transactiondate", "date_state", read_date, repair_date),
        *_build_repair_columns("adminfee", "fee_state", read_amount, repair_amount),
    )


def find_broken_records(lines: DataFrame) -> DataFrame:
    """Find records split in two by a newline inside a quoted field, and reassemble each as ``record_text``.

    Loading such a record produces two rows: one missing its last ``lost_fields`` fields, and one invalid fragment.
    A split is detected when a line ends inside quotes and the next non-blank line closes them and brings the record
    to the header's column count.
    """
    line_text = F.col("line_text")
    records = filter_accepted_lines(lines, validate_headers(lines, SALES)).where(
        "is_record"
    )
    first_fragment = F.when(
        ends_inside_quotes(line_text), F.struct("line_no", "line_text", "column_count")
    )
    next_lines = _find_next_record_lines(
        records.select("file_id", "line_no", first_fragment.alias("head"))
    )
    record_text = F.concat("head.line_text", F.lit("\n"), line_text)
    is_complete = ~ends_inside_quotes(record_text) & (
        field_count(record_text) == F.col("head.column_count")
    )
    return (
        join_lookup(lines, next_lines, ["file_id", "line_no"])
        .where(is_complete)
        .select(
            "file_id",
            "head.line_no",
            F.col("line_no").alias("next_line_no"),
            (F.col("head.column_count") - field_count(F.col("head.line_text"))).alias(
                "lost_fields"
            ),
            record_text.alias("record_text"),
        )
    )


def _find_next_record_lines(records: DataFrame) -> DataFrame:
    """For each record with a ``head``, find the ``line_no`` of the next record in its file, regardless of the gap.

    To avoid shuffling well-formed lines, each block of 64 line numbers is reduced to a bitmask. The next record is
    the next set bit in the same block's mask or, if there is none, the first line of the next non-empty block.
    """
    blocks = records.groupBy("file_id", F.shiftright("line_no", 6).alias("block")).agg(
        F.expr("bit_or(shiftleft(1L, int(line_no & 63)))").alias("mask"),
        F.min("line_no").alias("first_line"),
        F.collect_list("head").alias("heads"),
    )
    ranked_blocks = add_group_row_numbers(blocks, ["file_id"], ["block"], "place")
    fragments = ranked_blocks.select(
        "file_id", "place", "mask", F.explode("heads").alias("head")
    ).withColumn("later", F.expr("mask >>> int(head.line_no & 63) >>> 1"))
    same_block_matches = fragments.where("later != 0").selectExpr(
        "file_id", "head.line_no + bit_count(later ^ (later - 1))", "head"
    )
    next_block_lookup = fragments.where("later = 0").select(
        "file_id", (F.col("place") + 1).alias("place"), "head"
    )
    next_block_matches = join_lookup(
        ranked_blocks, next_block_lookup, ["file_id", "place"]
    ).selectExpr("file_id", "first_line AS line_no", "head")
    return next_block_matches.union(same_block_matches)


def _build_repair_columns(
    value_col: str,
    state_col: str,
    parse: Callable[[Column], Column],
    repair: Callable[[Column], Column],
) -> tuple[Column, Column]:
    raw_value = F.col(value_col)
    parsed = parse(raw_value)
    repaired = repair(raw_value)
    state = (
        F.when(raw_value.isNull(), "missing")
        .when(parsed.isNotNull(), "ok")
        .when(repaired.isNotNull(), "repaired")
        .otherwise("bad")
    )
    return F.coalesce(parsed, repaired).alias(value_col), state.alias(state_col)
