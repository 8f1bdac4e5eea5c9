"""Row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.session import materialize


def add_group_row_numbers(
    df: DataFrame,
    group_columns: Sequence[str],
    order_columns: Sequence[str],
    output_column: str,
) -> DataFrame:
    """Number each group's rows from 1, like a ``row_number`` window. Requires non-null group keys and a unique ordering.

    Rows are range-partitioned evenly, so a large group spans many partitions. Each partition is numbered independently
    and offset by the group's row count in earlier partitions. Only a partition's first group can have an offset, so at
    most one row per partition is broadcast. Checkpointing keeps the sampled range boundaries stable.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_columns, *order_columns).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*group_columns)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_range", *group_columns)
        .count()
        .select(
            "_range",
            *group_columns,
            F.sum("count").over(preceding_window).alias("_shift")
        )
        .where(F.col("_shift").isNotNull())
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range", *group_columns).orderBy(*order_columns)
    )
    with_offsets = partitioned.join(
        F.broadcast(offsets), ["_range", *group_columns], "left"
    )
    return with_offsets.select(
        *df.columns,
        (F.coalesce("_shift", F.lit(0)) + local_row_number).alias(output_column)
    )
