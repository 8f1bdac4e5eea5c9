"""Externally created base tables, loaded without changing their schema or partitioning."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import ColumnCountError
from loadbay.functions.dates import in_months, month_key
from loadbay.functions.text import column, quoted
from loadbay.session import local_frame, materialize
from loadbay.sinks.catalogs import is_transactional
from loadbay.sinks.month_table import (
    LOAD_ID_COLUMN,
    TableChange,
    MonthTable,
    UndatedPolicy,
    should_replace_undated,
)
from loadbay.sinks.sliced_table import PartitionedTable, with_partition_column
from loadbay.sinks.warehouse import auxiliary_table_name
from loadbay.sinks.whole_table import drop_working_table, rebuild_working_table

PENDING, DONE = "pending", "done-"
JOURNAL_SCHEMA = "load string, undated_after bigint"


class GenericMonthTable:
    """A base table with arbitrary partitioning and no helper column.

    In a transactional table, months are deleted by date range and the new rows are then appended; readers can see the
    state between the two commits. A non-transactional table does not support deletes, so its full new content is
    staged in a working table and then overwrites it. :class:`MonthTable` has neither limitation.

    Replacing a month is idempotent, but appending undated rows is not. A write-ahead journal therefore records each
    change before it starts, along with the loads whose undated rows are committed, so that a retry skips those rows.
    """

    def __init__(self, spark: SparkSession, name: str, date_column: str):
        self.spark = spark
        self.name = name
        self.date_column = date_column
        self._transactional = is_transactional(spark, name)
        self._journal = PartitionedTable(spark, auxiliary_table_name(name, "loads"))
        self._next_content = auxiliary_table_name(name, "next")

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``yyyyMM`` months."""
        df = self.spark.table(self.name)
        return df if months is None else df.where(in_months(self.date_column, months))

    def replace_months(
        self,
        staged_df: DataFrame,
        load_id: str | None = None,
        undated: UndatedPolicy = "append",
        count_deleted: bool = False,
    ) -> TableChange:
        """Like :meth:`MonthTable.replace_months`."""
        return self._replace(
            staged_df.withColumn(LOAD_ID_COLUMN, F.lit(load_id or uuid.uuid4().hex)),
            undated,
            count_deleted,
        )

    def replace_from_loads(
        self, df: DataFrame, task_distribution: dict[str, Row] | None = None
    ) -> None:
        """Like :meth:`MonthTable.replace_from_loads`. All rows are materialized before anything is deleted."""
        self._replace(
            materialize(df) if task_distribution is None else df,
            "append",
            count_deleted=False,
        )

    def _replace(
        self, df: DataFrame, undated: UndatedPolicy, count_deleted: bool
    ) -> TableChange:
        if sorted(map(str.lower, df.drop(LOAD_ID_COLUMN).columns)) != sorted(
            map(str.lower, self.read().columns)
        ):
            raise ColumnCountError(f"the staged columns are not those of {self.name}")
        date_col = column(self.date_column)
        row_counts = df.groupBy(month_key(date_col), LOAD_ID_COLUMN).count().collect()
        months = sorted({month for month, _, _ in row_counts if month})
        undated_counts = {
            load_id: count for month, load_id, count in row_counts if not month
        }
        replace_undated = should_replace_undated(undated, bool(undated_counts))

        committed_loads = self._settle()
        delete_predicate = in_months(self.date_column, months)
        if replace_undated:
            committed_loads, delete_predicate = (
                set(),
                f"{delete_predicate} OR {quoted(self.date_column)} IS NULL",
            )
        pending_counts = {
            load_id: count
            for load_id, count in undated_counts.items()
            if load_id not in committed_loads
        }
        new_df = df.where(
            date_col.isNotNull() | F.col(LOAD_ID_COLUMN).isin(list(pending_counts))
        ).drop(LOAD_ID_COLUMN)
        deleted_count = self.read(months).count() if count_deleted else None
        if self._transactional:
            retained_count = (
                0 if replace_undated or not pending_counts else self._undated_rows()
            )
            self._delete_and_append(
                delete_predicate,
                new_df,
                list(pending_counts),
                retained_count + sum(pending_counts.values()),
            )
        elif months or pending_counts:
            self._rewrite(delete_predicate, new_df, list(pending_counts))
        return TableChange(
            months, sum(count for _, _, count in row_counts), deleted_count
        )

    def _delete_and_append(
        self,
        delete_predicate: str,
        df: DataFrame,
        load_ids: list[str],
        expected_undated_count: int,
    ) -> None:
        if load_ids:
            self._note(load_ids, expected_undated_count)
        self.spark.sql(f"DELETE FROM {self.name} WHERE {delete_predicate}")
        df.writeTo(self.name).append()
        self._settle()

    def _rewrite(
        self, delete_predicate: str, df: DataFrame, load_ids: list[str]
    ) -> None:
        retained_df = self.read().where(f"({delete_predicate}) IS NOT TRUE")
        aligned_df = df.select(
            [column(field.name).cast(field.dataType) for field in retained_df.schema]
        )
        rebuild_working_table(retained_df.union(aligned_df), self._next_content)
        self._note(load_ids or [None], None)
        self._settle()

    def _note(
        self, load_ids: list[str | None], expected_undated_count: int | None
    ) -> None:
        entries_df = local_frame(
            self.spark,
            [(load_id, expected_undated_count) for load_id in load_ids],
            JOURNAL_SCHEMA,
        )
        self._journal.overwrite(with_partition_column(entries_df, F.lit(PENDING)))

    def _settle(self) -> set[str]:
        """Resolve any pending journal change, and return the IDs of loads whose undated rows are committed.

        A non-transactional table is overwritten with its staged content. A transactional append is atomic, so the
        undated row count shows whether it was committed.
        """
        if not self._journal.exists():
            return set()
        if PENDING in self._journal.slices():
            entries_df = self._journal.read([PENDING])
            if not self._transactional:
                static_overwrite = "WITH (partitionOverwriteMode = 'static')"
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} {static_overwrite} TABLE {self._next_content}"
                )
            if (
                not self._transactional
                or entries_df.first().undated_after == self._undated_rows()
            ):
                self._journal.overwrite(
                    with_partition_column(
                        entries_df.dropna(subset="load"), F.concat(F.lit(DONE), "load")
                    )
                )
            self._journal.drop([PENDING])
            drop_working_table(self.spark, self._next_content)
        return {name.removeprefix(DONE) for name in self._journal.slices()}

    def _undated_rows(self) -> int:
        return self.read().where(column(self.date_column).isNull()).count()


def open_base_table(
    spark: SparkSession, name: str, date_column: str
) -> MonthTable | GenericMonthTable:
    """Return the implementation that matches the table's partitioning. A new table is always a :class:`MonthTable`."""
    table = MonthTable(spark, name, date_column)
    is_externally_created = table.storage.exists() and not table.storage.is_sliced()
    return (
        GenericMonthTable(spark, name, date_column) if is_externally_created else table
    )


def by_position(
    base_table: MonthTable | GenericMonthTable, staged_df: DataFrame
) -> tuple[MonthTable | GenericMonthTable, DataFrame]:
    """Map staged columns to an existing base table by position rather than by name.

    Returns the table, with its date column resolved by position, and the staged rows with the table's column names.
    """
    if not base_table.spark.catalog.tableExists(base_table.name):
        return base_table, staged_df
    target_columns = base_table.read().columns
    if len(target_columns) != len(staged_df.columns):
        raise ColumnCountError(
            f"{len(staged_df.columns)} columns cannot go into the {len(target_columns)} of {base_table.name}"
        )
    date_column = target_columns[staged_df.columns.index(base_table.date_column)]
    return type(base_table)(
        base_table.spark, base_table.name, date_column
    ), staged_df.toDF(*target_columns)
