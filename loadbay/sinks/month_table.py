"""Month-partitioned base tables in which each month can be read, replaced or deleted independently."""

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import BadValuesError, ColumnCountError
from loadbay.functions.dates import month_key
from loadbay.functions.text import column
from loadbay.sinks import compaction
from loadbay.sinks.sliced_table import (
    PARTITION_COLUMN,
    PartitionedTable,
    rebalance_for_write,
    plan_write,
    with_partition_column,
)

UNDATED_PREFIX = "undated-"
LOAD_ID_COLUMN = "_load_id"

UndatedPolicy = Literal["append", "replace", "reject"]


@dataclass(frozen=True)
class TableChange:
    """A load's changes to a base table. ``deleted_rows`` is the prior row count of the replaced months, if counted."""

    months: Sequence[str]
    staged_rows: int
    deleted_rows: int | None = None
    held_months: Sequence[str] = ()


class MonthTable:
    """A table with one partition per month, plus one for the undated rows of each load.

    Undated rows belong to no month, so replacing months does not affect them. Writing them to a per-load partition
    makes "delete the staged months, insert all staged rows" a single idempotent overwrite. A retry after a crash
    creates no duplicates, while a new delivery has a new load ID and so appends its undated rows.

    Unless a method states otherwise, the date column of the input is scanned once before the write, so the input
    should come from a stored table.
    """

    def __init__(self, spark: SparkSession, name: str, date_column: str):
        self.storage = PartitionedTable(spark, name)
        self.spark = spark
        self.name = name
        self.date_column = date_column

    def create(self, history_df: DataFrame) -> "MonthTable":
        """Create and populate the table. Fails if it already exists, and drops the new table if the write fails."""
        self.storage.create(history_df.schema)
        try:
            self.storage.overwrite(
                plan_write(
                    self._sliced(history_df, F.lit(undated_partition_name("history")))
                ).rows
            )
        except Exception:
            self.spark.sql(f"DROP TABLE {self.name}")
            raise
        return self

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``yyyyMM`` months."""
        return self.storage.read(months)

    def read_undated(self) -> DataFrame:
        return (
            self.storage.scan()
            .where(F.col(PARTITION_COLUMN).startswith(UNDATED_PREFIX))
            .drop(PARTITION_COLUMN)
        )

    def replace_months(
        self,
        staged_df: DataFrame,
        load_id: str | None = None,
        undated: UndatedPolicy = "append",
        count_deleted: bool = False,
    ) -> TableChange:
        """Overwrite every month present in ``staged_df``, creating the table if it does not exist.

        Undated staged rows are appended (``append``), replace all existing undated rows (``replace``), or fail the
        load before any write (``reject``). A retry must reuse the ``load_id`` of its first attempt.
        """
        load_id = load_id or uuid.uuid4().hex
        undated_partition = undated_partition_name(load_id)
        write_plan = plan_write(self._sliced(staged_df, F.lit(undated_partition)))
        replace_undated = should_replace_undated(
            undated, undated_partition in write_plan.sizes
        )
        months = sorted(write_plan.sizes.keys() - {undated_partition})
        self.storage.ensure(staged_df.schema)
        self.settle()
        deleted_count = self.read(months).count() if count_deleted else None
        self.storage.overwrite(write_plan.rows)
        if replace_undated:
            self.delete_undated(except_load=load_id)
        return TableChange(months, sum(write_plan.sizes.values()), deleted_count)

    def replace_from_loads(
        self, df: DataFrame, partition_stats: dict[str, Row] | None = None
    ) -> None:
        """Replace months with rows that carry their load ID in ``LOAD_ID_COLUMN``, which is dropped before writing.

        ``df`` is evaluated only once. If it comes from a stored table, passing ``partition_stats`` (the distribution
        of each partition across tasks) may avoid the shuffle.
        """
        df = self._sliced(df, F.concat(F.lit(UNDATED_PREFIX), LOAD_ID_COLUMN)).drop(
            LOAD_ID_COLUMN
        )
        self.settle()
        self.storage.overwrite(
            rebalance_for_write(df)
            if partition_stats is None
            else plan_write(df, partition_stats).rows
        )

    def rewrite_months(self, df: DataFrame, load_id: str) -> None:
        """Replace months with rows derived from those same months. This is idempotent for a given ``load_id``."""
        self.settle()
        self.storage.rewrite(
            self._sliced(df, F.lit(undated_partition_name(load_id))), load_id
        )

    def append(self, df: DataFrame, by: Literal["name", "position"] = "name") -> None:
        """Append ``df``, which must have the same number of columns as the table."""
        columns = self.read().columns
        if len(df.columns) != len(columns):
            raise ColumnCountError(
                f"{len(df.columns)} columns cannot go into the {len(columns)} of {self.name}"
            )
        df = df.toDF(*columns) if by == "position" else df
        self.settle()
        self.storage.append(
            plan_write(self._sliced(df, F.lit(undated_partition_name("appended")))).rows
        )

    def delete_months(self, months: Iterable[str]) -> None:
        """Delete the given ``yyyyMM`` months, ignoring any that are not in the table."""
        self.settle()
        self.storage.drop(set(months).intersection(self.storage.slices()))

    def delete_undated(self, except_load: str) -> None:
        """Delete the undated rows of every load other than ``except_load``."""
        retained_partition = undated_partition_name(except_load)
        self.settle()
        self.storage.drop(
            name
            for name in self.storage.slices()
            if name.startswith(UNDATED_PREFIX) and name != retained_partition
        )

    def files(self) -> DataFrame:
        """Return the number of data ``files`` and their total ``bytes`` per ``month`` (null for undated rows)."""
        stats_df = compaction.get_file_stats(self.storage, _partition_month())
        return stats_df.select(
            F.nullif("group", F.lit(UNDATED_PREFIX)).alias("month"), "files", "bytes"
        )

    def compact(self, target_bytes: int = compaction.TARGET_BYTES) -> None:
        """Compact the months that have too many small files, treating all undated rows as one month.

        Compacted undated rows lose their load ID, so only run this when no load still needs a retry or rollback.
        """
        compaction.compact(self.storage, _partition_month(), target_bytes)

    def settle(self) -> None:
        """Complete any interrupted compaction. This is called before every modification of the table."""
        compaction.commit_compaction(self.storage)

    def _sliced(self, df: DataFrame, undated_partition: Column) -> DataFrame:
        return with_partition_column(
            df, F.coalesce(month_key(column(self.date_column)), undated_partition)
        )


def _partition_month() -> Column:
    return F.when(
        F.col(PARTITION_COLUMN).startswith(UNDATED_PREFIX), UNDATED_PREFIX
    ).otherwise(F.col(PARTITION_COLUMN))


def undated_partition_name(load_id: str) -> str:
    """Return the name of the partition that holds a load's undated rows."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", load_id):
        raise ValueError(
            f"a load id consists of letters, digits, '_' and '-', unlike {load_id!r}"
        )
    return UNDATED_PREFIX + load_id


def should_replace_undated(policy: UndatedPolicy, has_undated: bool) -> bool:
    """Return whether a load should delete the existing undated rows. Raises if the policy rejects the load."""
    if policy not in get_args(UndatedPolicy):
        raise ValueError(f"undated must be one of {get_args(UndatedPolicy)}")
    if has_undated and policy == "reject":
        raise BadValuesError("some rows have no date")
    return has_undated and policy == "replace"
