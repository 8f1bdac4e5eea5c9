"""Partitioned tables written with dynamic partition overwrite."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.errors import ColumnCountError, LoadError
from loadbay.functions.text import sql_literal, quoted
from loadbay.session import MAX_FILE_WRITERS_CONF, held_setting, materialize
from loadbay.sinks.catalogs import is_transactional, get_partition_columns
from loadbay.sinks.warehouse import auxiliary_table_name

PARTITION_COLUMN = "load_slice"
TARGET_PARTITION_COLUMN = "target_slice"

# A file counts as small if an average task's rows would fill more than this many files of its size. A write may
# produce this many small files per task, up to MAX_SMALL_FILES in total.
FILES_PER_TASK = 16
MAX_SMALL_FILES = 1000

# A file with this many rows never counts as small, regardless of task size: compacting costs more than reading it as is.
MIN_ROWS_PER_FILE = 10_000

# Maximum concurrent partition writers per task. A task only sorts its remaining rows once it reaches this limit.
MAX_OPEN_FILES = 64


class PartitionedTable:
    """A table partitioned by a single string column, which holds each row's partition (*slice*) name.

    Overwrites replace only the partitions present in the input, so they are idempotent, and a failed write leaves the
    existing rows intact. Partition names consist of letters, digits, underscores and hyphens. The table is stored as
    Parquet unless its catalog has its own table format; see :mod:`loadbay.sinks.catalogs`.

    Tasks keep one Parquet file open per partition. Sorting rows by partition instead, as Spark does by default, would
    spill several times the table's size to disk.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.transactional = is_transactional(spark, name)
        self._known_sliced = False

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def is_sliced(self) -> bool:
        """Return whether the existing table is partitioned by ``PARTITION_COLUMN`` alone."""
        self._known_sliced = self._known_sliced or get_partition_columns(
            self.spark, self.name
        ) == [PARTITION_COLUMN]
        return self._known_sliced

    def create(self, schema: StructType) -> None:
        """Create the empty table, or fail if it exists.

        Parquet tables get the dynamic overwrite option, so an external ``INSERT OVERWRITE`` also keeps other partitions.
        """
        fields = [field for field in schema if field.name != PARTITION_COLUMN]
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
        )
        using_clause = (
            ""
            if self.transactional
            else "USING parquet OPTIONS (partitionOverwriteMode 'dynamic')"
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns_ddl}, {PARTITION_COLUMN} string) {using_clause} PARTITIONED BY ({PARTITION_COLUMN})"
        )
        self._known_sliced = True

    def ensure(self, schema: StructType) -> None:
        """Create the table if it is missing. Raise if its partitioning would make a write replace the whole table."""
        if not self.exists():
            self.create(schema)
        elif not self.is_sliced():
            raise LoadError(
                f"{self.name} is not partitioned by {PARTITION_COLUMN}, so a write would replace all of it"
            )

    def slices(self) -> list[str]:
        """Return the names of all partitions."""
        if self.transactional:
            return collect_partition_names(self.scan())
        return [
            row.partition.partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def sizes(self, partitions: Iterable[str] | None = None) -> dict[str, int]:
        """Count the rows in each non-empty partition, optionally limited to ``partitions``. Reads no data columns."""
        return dict(self.scan(partitions).groupBy(PARTITION_COLUMN).count().collect())

    def scan(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read all or the given partitions, with the partition column. Others are pruned before file listing."""
        df = self.spark.table(self.name)
        return (
            df
            if partitions is None
            else df.where(F.col(PARTITION_COLUMN).isin(list(partitions)))
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Like :meth:`scan`, without the partition column."""
        return self.scan(partitions).drop(PARTITION_COLUMN)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, matching columns by name. Creates the table if it is missing."""
        df = self._fitted(df)
        if self.transactional:
            df.writeTo(self.name).overwritePartitions()
        else:
            statement = f"INSERT OVERWRITE {self.name} WITH (partitionOverwriteMode = 'dynamic') TABLE {{rows}}"
            with held_setting(df.sparkSession, MAX_FILE_WRITERS_CONF, MAX_OPEN_FILES):
                df.sparkSession.sql(statement, rows=df)
        self._refresh_after(df)

    def append(self, df: DataFrame) -> None:
        """Append rows to their partitions, matching columns by name. Creates the table if it is missing."""
        df = self._fitted(df)
        with held_setting(df.sparkSession, MAX_FILE_WRITERS_CONF, MAX_OPEN_FILES):
            df.write.insertInto(self.name)
        self._refresh_after(df)

    def rewrite(self, df: DataFrame, step_id: str) -> list[str]:
        """Overwrite partitions with a ``df`` derived from those same partitions, exactly once per ``step_id``.

        The rows are first written to a staging table under the step ID. A retry reuses the staged rows instead of
        recomputing them, as the source partitions may be gone or already modified. The next step drops the staged rows.
        Returns the names of the partitions written.
        """
        staging = PartitionedTable(
            self.spark, auxiliary_table_name(self.name, "rewrite")
        )
        staged_steps = staging.slices() if staging.exists() else []
        if step_id not in staged_steps:
            staging.drop(staged_steps)
            staging.overwrite(
                with_partition_column(
                    df.withColumnRenamed(PARTITION_COLUMN, TARGET_PARTITION_COLUMN),
                    F.lit(step_id),
                )
            )
        plan = plan_write(
            staging.read([step_id]).withColumnRenamed(
                TARGET_PARTITION_COLUMN, PARTITION_COLUMN
            )
        )
        self.overwrite(plan.rows)
        return list(plan.sizes)

    def upsert(self, df: DataFrame, key: Sequence[str], step_id: str) -> list[str]:
        """Upsert rows by unique key using :meth:`rewrite`, and return the affected partitions.

        Even the initial write is built on a scan of the table, so that it runs in the table's session. A stateful
        stream's session has no adaptive query execution, so every task would write a file for every partition.
        """
        self.ensure(df.schema)
        if not self.slices():
            self.overwrite(rebalance_for_write(self.scan().unionByName(df)))
            return self.slices()
        df = materialize(df)
        affected_partitions = collect_partition_names(df)
        join_condition = [
            F.col(f"old.{quoted(name)}").eqNullSafe(F.col(f"new.{quoted(name)}"))
            for name in key
        ]
        unchanged_df = (
            self.scan(affected_partitions)
            .alias("old")
            .join(df.alias("new"), join_condition, "left_anti")
        )
        self.rewrite(unchanged_df.unionByName(df), step_id)
        return affected_partitions

    def drop(self, partitions: Iterable[str]) -> None:
        """Drop partitions without rewriting any rows."""
        names = [sql_literal(name) for name in partitions]
        if not names:
            return
        if self.transactional:
            self.spark.sql(
                f"DELETE FROM {self.name} WHERE {PARTITION_COLUMN} IN ({', '.join(names)})"
            )
        else:
            partition_specs = ", ".join(
                f"PARTITION ({PARTITION_COLUMN} = {name})" for name in names
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_specs}")

    def _fitted(self, df: DataFrame) -> DataFrame:
        """Ensure the table exists, validate the column count and select the columns in table order."""
        self.ensure(df.schema)
        columns = self.spark.table(self.name).columns
        if len(df.columns) != len(columns):
            raise ColumnCountError(
                f"{len(df.columns)} columns cannot go into the {len(columns)} of {self.name}"
            )
        return df.selectExpr([quoted(name) for name in columns])

    def _refresh_after(self, written_df: DataFrame) -> None:
        """Refresh stale table metadata after a write from another session, such as a streaming micro-batch's."""
        if written_df.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.name)


@dataclass(frozen=True)
class PlannedWrite:
    """A DataFrame that is ready to write, with its row count per partition."""

    rows: DataFrame
    sizes: dict[str, int]


def collect_task_distribution(source_df: DataFrame, *keys: str) -> list[Row]:
    """Collect each key's row count (``rows``), estimated output ``files`` without a shuffle, and ``last_task`` ID."""
    grouped = source_df.select(*keys, F.spark_partition_id().alias("task")).groupBy(
        *keys
    )
    return grouped.agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct("task", rsd=0.1).alias("files"),
        F.max("task").alias("last_task"),
    ).collect()


def plan_write(
    source_df: DataFrame, task_distribution: dict[str, Row] | None = None
) -> PlannedWrite:
    """Decide which rows of a stored table need a shuffle before writing, scanning only the partition column.

    In a large load each task holds many rows per partition and writes them directly, which avoids a shuffle and lets
    many tasks write a huge partition. A sparse partition, such as an outlier month, would get a small file from every
    task, so it goes through :func:`rebalance_for_write`. All rows are rebalanced if there are too few read tasks to
    keep the cluster busy. Pass each partition's :func:`collect_task_distribution` result to skip the scan.
    """
    if task_distribution is None:
        task_distribution = {
            row[PARTITION_COLUMN]: row
            for row in collect_task_distribution(source_df, PARTITION_COLUMN)
        }
    num_tasks = max(
        (row.last_task + 1 for row in task_distribution.values()), default=0
    )
    row_counts = {name: row.rows for name, row in task_distribution.items()}
    if 2 * num_tasks <= source_df.sparkSession.sparkContext.defaultParallelism:
        return PlannedWrite(rebalance_for_write(source_df), row_counts)
    small_file_threshold = min(
        sum(row_counts.values()) / num_tasks / FILES_PER_TASK, MIN_ROWS_PER_FILE
    )
    small_file_counts = {
        name: row.files
        for name, row in task_distribution.items()
        if row.rows < row.files * small_file_threshold
    }
    if sum(small_file_counts.values()) <= min(
        FILES_PER_TASK * num_tasks, MAX_SMALL_FILES
    ):
        return PlannedWrite(source_df, row_counts)
    is_sparse = (
        F.col(PARTITION_COLUMN).isin(list(small_file_counts))
        if len(small_file_counts) < len(row_counts)
        else F.lit(True)
    )
    return PlannedWrite(
        source_df.where(~is_sparse).union(
            rebalance_for_write(source_df.where(is_sparse))
        ),
        row_counts,
    )


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance by the partition column, so adaptive query execution coalesces small partitions and splits large ones."""
    return df.hint("rebalance", PARTITION_COLUMN)


def with_partition_column(df: DataFrame, partition_name: Column) -> DataFrame:
    """Add the partition column, set to ``partition_name`` cast to a string."""
    return df.withColumn(PARTITION_COLUMN, partition_name.cast("string"))


def collect_partition_names(df: DataFrame) -> list[str]:
    """Return the distinct partition names in ``df``."""
    return [
        row[PARTITION_COLUMN]
        for row in df.select(PARTITION_COLUMN).distinct().collect()
    ]
