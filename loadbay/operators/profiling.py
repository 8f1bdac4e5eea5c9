"""Data quality checks: duplicate detection and column profiling."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from loadbay.functions.text import column, quoted
from loadbay.functions.values import TOTAL_TYPE
from loadbay.operators.joins import join_lookup

# These types have no hash consistent with equality: Spark cannot hash maps, and hashes collated strings by their bytes.
UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<| collate ")


def find_duplicates(
    df: DataFrame, content_columns: Sequence[str], fee_column: str
) -> DataFrame:
    """Return one row per group of duplicates on ``content_columns``, with its ``copies`` and the extra copies' total fee.

    Most rows are unique, so the first pass counts only their 64-bit hashes. Rows that share a hash are then grouped by
    their values, so hash collisions do not affect the result. ``df`` is read more than once and should come from a
    stored table.
    """
    projected = df.select(*content_columns)
    hashable_columns = [
        column(field.name)
        for field in projected.schema
        if not UNHASHABLE_TYPE_PATTERN.search(field.dataType.simpleString())
    ]
    hashed = projected.withColumn("_digest", F.xxhash64(*hashable_columns))
    duplicate_hashes = (
        hashed.groupBy("_digest").count().where(F.col("count") > 1).select("_digest")
    )
    candidates = join_lookup(hashed, duplicate_hashes, ["_digest"], "left_semi")
    excess_fee = F.col(fee_column) * (F.col("copies") - 1).cast("decimal(19,0)")
    duplicates = (
        candidates.groupBy(*content_columns)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return duplicates.withColumn("excess_fee", excess_fee.cast(TOTAL_TYPE))


def profile_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Compute each column's null, padded and exact distinct counts, maximum length and most frequent value in one scan.

    Values are partially aggregated before the shuffle. Each column is seeded with a zero null count, so an empty table
    still produces a profile.
    """
    unpivot_expr = f"posexplode(array({', '.join(f'string({quoted(name)})' for name in column_names)})) AS (column_no, value)"
    seed_counts = df.sparkSession.range(0, len(column_names), 1, 1).selectExpr(
        "int(id)", "string(NULL)", "0"
    )
    value, frequency = F.col("value"), F.col("uses")
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-frequency, value)))
    return (
        df.selectExpr(unpivot_expr)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("uses"))
        .union(seed_counts)
        .groupBy("column_no")
        .agg(
            F.lit(list(column_names))[F.col("column_no")].alias("column_name"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            F.sum(F.when(value != F.trim(value), frequency).otherwise(0)).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent.value.alias("top_value"),
            F.max(F.when(value.isNotNull(), frequency)).alias("top_count"),
        )
        .drop("column_no")
    )


def profile_completeness(df: DataFrame) -> DataFrame:
    """Compute each column's row count, non-null count and, for string columns, total length in one pass."""

    def build_column_stats(column_no: int, field: StructField) -> Column:
        value = column(field.name)
        total_length = (
            F.coalesce(F.sum(F.length(value)), F.lit(0))
            if isinstance(field.dataType, StringType)
            else F.lit(None)
        )
        return F.struct(
            F.lit(column_no).alias("column_no"),
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(value).alias("value_count"),
            total_length.cast("bigint").alias("text_length"),
        )

    column_stats = F.array(
        *(
            build_column_stats(column_no, field)
            for column_no, field in enumerate(df.schema, start=1)
        )
    )
    return df.agg(column_stats.alias("columns")).select(F.inline("columns"))
