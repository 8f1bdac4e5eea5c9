"""Write strategies and maintenance operations for base tables. Each touches only the affected months.

Functions that take a base table, staged rows and a load ID, and return a :class:`TableChange`, can be passed to
:func:`loadbay.jobs.monthly_extract.load_monthly_extract` as its final step.
"""

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import LoadError
from loadbay.functions.dates import month_key
from loadbay.functions.text import column, fingerprint
from loadbay.operators.months import count_rows_by_month, upsert_by_key
from loadbay.session import local_frame
from loadbay.sinks.month_table import (
    UNDATED_PREFIX,
    TableChange,
    MonthTable,
    UndatedPolicy,
    undated_partition_name,
)
from loadbay.sinks.sliced_table import (
    PARTITION_COLUMN,
    PartitionedTable,
    rebalance_for_write,
    with_partition_column,
)
from loadbay.sinks.warehouse import auxiliary_table_name


def replace_staged(
    base: MonthTable,
    staged: DataFrame,
    load_id: str,
    undated: UndatedPolicy = "append",
    count_deleted: bool = False,
) -> TableChange:
    """The plain month replace; see :meth:`MonthTable.replace_months`."""
    return base.replace_months(staged, load_id, undated, count_deleted)


def replace_guarded(
    base: MonthTable, staged: DataFrame, load_id: str, min_share: float = 0.5
) -> TableChange:
    """Replace the staged months, except those that would drop below ``min_share`` of their current row count.

    This stops a few late-arriving rows from overwriting a closed month. Staged rows for the skipped months are written
    to the table from :func:`get_held_rows_table` for manual review.
    """
    _ensure_partitioned_table(base, staged)
    staged_counts = count_rows_by_month(staged, base.date_column)
    existing_counts = count_rows_by_month(
        base.read(filter(None, staged_counts)), base.date_column
    )
    held_months = sorted(
        month
        for month, row_count in existing_counts.items()
        if staged_counts[month] < min_share * row_count
    )
    is_held = month_key(column(base.date_column)).isin(held_months).eqNullSafe(True)
    get_held_rows_table(base).overwrite(
        rebalance_for_write(
            with_partition_column(staged.where(is_held), F.lit(load_id))
        )
    )
    return replace(
        base.replace_months(staged.where(~is_held), load_id), held_months=held_months
    )


def get_held_rows_table(base: MonthTable) -> PartitionedTable:
    """Return the table of rows that :func:`replace_guarded` held for review, partitioned by load ID."""
    return PartitionedTable(base.spark, auxiliary_table_name(base.name, "holding"))


def replace_with_undo(base: MonthTable, staged: DataFrame, load_id: str) -> TableChange:
    """Back up and then replace the staged months, so that :func:`undo` can roll back the load.

    The existing rows for these months are copied first. The partitions the load will write are then recorded in a
    journal with their row counts. The journal entry marks the backup as complete, so a retry does not overwrite it
    with partially replaced months.
    """
    _ensure_partitioned_table(base, staged)
    if not _read_journal_row_counts(base, load_id):
        month_counts = count_rows_by_month(staged, base.date_column)
        undated_counts = {undated_partition_name(load_id): month_counts.pop(None, 0)}
        _get_undo_table(base, load_id).overwrite(base.storage.scan(month_counts))
        journal_df = local_frame(
            base.spark,
            (month_counts | undated_counts).items(),
            "slice_name string, size bigint",
        )
        _journal(base).overwrite(
            with_partition_column(journal_df.coalesce(1), F.lit(load_id))
        )
    return base.replace_months(staged, load_id)


def undo(base: MonthTable, load_id: str, force: bool = False) -> None:
    """Roll back a :func:`replace_with_undo` load. Loads that share a month must be undone in reverse order.

    A month whose row count matches neither its pre-load nor its post-load count has been modified since the load.
    Rolling back would discard that change, so it requires ``force``. Changes that preserve the count are not detected.
    ``force`` is also required once compaction has merged the load's undated rows with the others.
    """
    written_counts = _read_journal_row_counts(base, load_id)
    if not written_counts:
        raise LoadError(f"nothing was saved to undo load {load_id!r} of {base.name}")
    base.settle()
    backup_table = _get_undo_table(base, load_id)
    backup_counts = backup_table.sizes()
    current_counts = base.storage.sizes(written_counts)
    conflicts = sorted(
        name
        for name, row_count in current_counts.items()
        if row_count not in (backup_counts.get(name), written_counts[name])
    )
    undated_partition = undated_partition_name(load_id)
    if (
        written_counts[undated_partition]
        and undated_partition not in current_counts
        and UNDATED_PREFIX in base.storage.slices()
    ):
        conflicts.append("the undated rows")
    if conflicts and not force:
        raise LoadError(
            f"{', '.join(conflicts)} of {base.name} changed after load {load_id!r}"
        )
    base.storage.overwrite(backup_table.scan())
    base.storage.drop(written_counts.keys() - backup_counts.keys())


def merge_by_key(
    base: MonthTable, staged: DataFrame, load_id: str, key: Sequence[str]
) -> TableChange:
    """Upsert by key: delete the base rows whose key appears in ``staged``, and insert all staged rows.

    The key includes the date, so only the staged months can contain matches and need rewriting. Keys containing a
    null never match, so each new load of the same data inserts those rows again. Retrying a load does not.
    """
    if base.date_column not in key:
        raise ValueError(f"the key must include {base.date_column}")
    _ensure_partitioned_table(base, staged)
    month_counts = count_rows_by_month(staged, base.date_column)
    months = sorted(filter(None, month_counts))
    base.rewrite_months(upsert_by_key(base.read(months), staged, key), load_id)
    return TableChange(months, sum(month_counts.values()))


def delete_staged_months(base: MonthTable, staged: DataFrame) -> None:
    """Delete the months present in ``staged`` from the base table without inserting any rows."""
    base.delete_months(filter(None, count_rows_by_month(staged, base.date_column)))


def deduplicate_undated_rows(base: MonthTable) -> None:
    """Remove duplicate undated rows. The distinct rows are written before the originals are deleted."""
    base.settle()
    load_id = uuid.uuid4().hex
    base.storage.overwrite(
        with_partition_column(
            base.read_undated().distinct(), F.lit(undated_partition_name(load_id))
        )
    )
    base.delete_undated(except_load=load_id)


def _ensure_partitioned_table(base: MonthTable, staged: DataFrame) -> None:
    """Ensure a partitioned base table is available to read, creating it on the first load."""
    if not isinstance(base, MonthTable):
        raise LoadError(
            f"{base.name} is not partitioned by {PARTITION_COLUMN}, so it allows only the plain month replace"
        )
    base.storage.ensure(staged.schema)
    base.settle()


def _get_undo_table(base: MonthTable, load_id: str) -> PartitionedTable:
    return PartitionedTable(
        base.spark, auxiliary_table_name(base.name, f"undo_{fingerprint(load_id)}")
    )


def _journal(base: MonthTable) -> PartitionedTable:
    return PartitionedTable(base.spark, auxiliary_table_name(base.name, "undo"))


def _read_journal_row_counts(base: MonthTable, load_id: str) -> dict[str, int]:
    journal = _journal(base)
    return dict(journal.read([load_id]).collect()) if journal.exists() else {}
