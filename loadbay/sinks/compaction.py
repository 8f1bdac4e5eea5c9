"""Small-file compaction for partitioned tables. Row contents are unchanged."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.errors import LoadError
from loadbay.operators.joins import join_lookup
from loadbay.session import local_frame
from loadbay.sinks.sliced_table import (
    PARTITION_COLUMN,
    PartitionedTable,
    with_partition_column,
)
from loadbay.sinks.warehouse import auxiliary_table_name

TARGET_BYTES = 128 * 1024 * 1024
PENDING = "pending"


def get_file_stats(table: PartitionedTable, group_key: Column) -> DataFrame:
    """Return the partition names, file count and total bytes per ``group_key``. Only file footers are read."""
    if table.transactional:
        raise LoadError(
            f"the files of {table.name} belong to its table format, which has its own way to merge them"
        )
    files_df = (
        table.scan()
        .select(PARTITION_COLUMN, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return files_df.groupBy(group_key.alias("group")).agg(
        F.collect_set(PARTITION_COLUMN).alias("slices"),
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )


def compact(table: PartitionedTable, group_key: Column, target_bytes: int) -> None:
    """Rewrite each partition group that has too many small files as a single partition.

    A group qualifies if it has more files than it would with all but one at half the target size. Its rows are copied
    to a working table, tagged with their target partition and file, before the table is modified. An interrupted run
    has therefore either changed nothing or can be completed by :func:`commit_compaction`.
    """
    commit_compaction(table)
    plan, next_file_no = [], 0
    for stats in get_file_stats(table, group_key).collect():
        if stats.files > 1 + 2 * stats.bytes // target_bytes:
            num_files = math.ceil(stats.bytes / target_bytes)
            plan += [
                (partition, stats.group, next_file_no, num_files)
                for partition in stats.slices
            ]
            next_file_no += num_files
    if not plan:
        return
    plan_df = local_frame(
        table.spark,
        plan,
        f"{PARTITION_COLUMN} string, _new_slice string, _first_file int, _files int",
    )
    source_df = join_lookup(
        table.scan(partition for partition, *_ in plan), plan_df, [PARTITION_COLUMN]
    ).withColumnRenamed(PARTITION_COLUMN, "_old_slice")
    file_no = F.col("_first_file") + F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), "_files"
    )
    assigned_df = source_df.withColumn("_file_no", file_no.cast("int")).drop(
        "_first_file", "_files"
    )
    _get_compaction_table(table).overwrite(
        with_partition_column(assigned_df, F.lit(PENDING))
    )
    commit_compaction(table)


def commit_compaction(table: PartitionedTable) -> None:
    """Replace the original partitions with the rows of a pending compaction, if any. This is idempotent."""
    working_table = _get_compaction_table(table)
    if table.transactional or not working_table.exists() or not working_table.slices():
        return
    pending_df = working_table.read()
    partition_mappings = (
        pending_df.groupBy("_old_slice", "_new_slice").agg(F.max("_file_no")).collect()
    )
    old_partitions, new_partitions, file_numbers = zip(*partition_mappings, strict=True)
    repartitioned_df = pending_df.repartitionById(max(file_numbers) + 1, "_file_no")
    table.overwrite(
        repartitioned_df.drop("_old_slice", "_file_no").withColumnRenamed(
            "_new_slice", PARTITION_COLUMN
        )
    )
    table.drop(set(old_partitions).difference(new_partitions))
    working_table.drop([PENDING])


def _get_compaction_table(table: PartitionedTable) -> PartitionedTable:
    return PartitionedTable(table.spark, auxiliary_table_name(table.name, "compaction"))
