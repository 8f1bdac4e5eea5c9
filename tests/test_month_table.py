"""Tests for write and maintenance operations on a month-partitioned base table."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from loadbay import MonthTable
from loadbay.errors import BadValuesError, ColumnCountError, LoadError
from loadbay.jobs import maintenance
from loadbay.operators.months import (
    summarize_months,
    replace_months,
    get_affected_month_rows,
)
from loadbay.session import local_frame
from loadbay.sinks.month_table import TableChange
from loadbay.sinks.summary_table import SummaryTable
from tests.helpers import collect_rows, collect_values


def make_dated_df(spark, months_by_id: dict[int, int | None]):
    return local_frame(
        spark,
        [
            (row_id, month and date(2024, month, 5))
            for row_id, month in months_by_id.items()
        ],
        "id int, day date",
    )


def list_partition_files(root_dir: Path, month: str) -> set[Path]:
    return set(root_dir.glob(f"tables/*/base/load_slice={month}/*.parquet"))


@pytest.fixture
def history(spark):
    return make_dated_df(spark, {1: 1, 2: 2, 3: 3, 4: None})


@pytest.fixture
def staged(spark):
    return make_dated_df(spark, {20: 2, 40: None, 50: 5})


@pytest.fixture
def base(spark, warehouse, history) -> MonthTable:
    return MonthTable(spark, warehouse.name("base"), "day").create(history)


def test_replace_months_matches_dataframe_operator_and_preserves_other_partitions(
    base, history, staged, tmp_path
):
    january_files = list_partition_files(tmp_path, "202401")
    base.replace_months(staged)
    assert collect_values(base.read()) == [1, 3, 4, 20, 40, 50]
    assert collect_rows(base.read()) == collect_rows(
        replace_months(history, staged, "day")
    )
    assert january_files and list_partition_files(tmp_path, "202401") == january_files
    assert collect_values(base.read(["202402"])) == [20]


def test_load_is_idempotent_and_new_load_id_adds_only_undated_rows(base, staged):
    for load_id, undated_ids in [
        ("first", [4, 40]),
        ("first", [4, 40]),
        ("second", [4, 40, 40]),
    ]:
        base.replace_months(staged, load_id)
        assert collect_values(base.read()) == sorted([1, 3, 20, 50, *undated_ids])


def test_empty_failed_and_rejected_loads_leave_table_unchanged(base, history, staged):
    base.replace_months(staged.limit(0), undated="replace")
    with pytest.raises(Exception, match="disk full"):
        base.replace_months(
            staged.repartition(2).selectExpr(
                "if(id = 50, raise_error('disk full'), id) AS id", "day"
            )
        )
    with pytest.raises(BadValuesError):
        base.replace_months(staged, undated="reject")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        base.create(staged)
    assert collect_rows(base.read()) == collect_rows(history)


def test_failed_create_can_be_retried(spark, warehouse, history):
    table = MonthTable(spark, warehouse.name("base"), "day")
    with pytest.raises(Exception, match="disk full"):
        table.create(
            history.repartition(2).selectExpr(
                "if(id = 3, raise_error('disk full'), id) AS id", "day"
            )
        )
    assert collect_rows(table.create(history).read()) == collect_rows(history)


def test_undated_replace_mode_overwrites_existing_undated_rows(base, staged):
    base.replace_months(staged, undated="replace")
    assert collect_values(base.read_undated()) == [40]


def test_manually_created_table_keeps_other_partitions_in_static_overwrite_mode(
    spark, warehouse, staged, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "static")
    table_name = warehouse.name("by_hand")
    spark.sql(
        f"CREATE TABLE {table_name} (day date, id int, load_slice string) USING parquet PARTITIONED BY (load_slice)"
    )
    spark.sql(f"INSERT INTO {table_name} VALUES (DATE '2024-01-05', 1, '202401')")
    MonthTable(spark, table_name, "day").replace_months(staged)
    assert collect_values(spark.table(table_name)) == [1, 20, 40, 50]


def test_unpartitioned_table_is_not_overwritten(spark, warehouse, history, staged):
    table_name = warehouse.name("flat")
    history.write.saveAsTable(table_name)
    with pytest.raises(LoadError, match="not partitioned"):
        MonthTable(spark, table_name, "day").replace_months(staged)
    assert collect_rows(spark.table(table_name)) == collect_rows(history)


def test_append_by_name_or_by_position(base, staged):
    base.append(staged.select("day", "id"))
    base.append(staged.toDF("number", "when"), by="position")
    with pytest.raises(ColumnCountError):
        base.append(staged.select("id"), by="position")
    assert collect_values(base.read()) == [1, 2, 3, 4, 20, 20, 40, 40, 50, 50]


def test_delete_staged_months_is_idempotent(base, staged, tmp_path):
    for _ in range(2):
        maintenance.delete_staged_months(base, staged)
        assert collect_values(base.read()) == [1, 3, 4]
    assert not list_partition_files(tmp_path, "202402")


def test_undo_restores_table_even_after_retries(base, history, staged):
    with pytest.raises(LoadError):
        maintenance.undo(base, "load")
    for _ in range(2):
        maintenance.replace_with_undo(base, staged, "load")
    assert collect_values(base.read()) == [1, 3, 4, 20, 40, 50]
    for _ in range(2):
        maintenance.undo(base, "load")
        assert collect_rows(base.read()) == collect_rows(history)


def test_undo_does_not_overwrite_later_load_unless_forced(spark, base, history, staged):
    maintenance.replace_with_undo(base, staged, "load")
    base.replace_months(make_dated_df(spark, {21: 2, 22: 2}))
    with pytest.raises(LoadError, match="202402 .* changed after"):
        maintenance.undo(base, "load")
    assert collect_values(base.read()) == [1, 3, 4, 21, 22, 40, 50]
    maintenance.undo(base, "load", force=True)
    assert collect_rows(base.read()) == collect_rows(history)


def test_replace_guarded_requires_at_least_half_of_existing_row_count_per_month(
    spark, base
):
    base.append(make_dated_df(spark, {5: 1, 6: 2, 7: 2}))
    change = maintenance.replace_guarded(
        base, make_dated_df(spark, {10: 1, 20: 2, 40: None, 50: 5}), "load"
    )
    assert change == TableChange(
        ["202401", "202405"], staged_rows=3, held_months=["202402"]
    )
    assert collect_values(base.read()) == [2, 3, 4, 6, 7, 10, 40, 50]
    assert collect_values(maintenance.get_held_rows_table(base).read()) == [20]


def test_merge_and_deduplication_do_not_rewrite_other_partitions(spark, base, tmp_path):
    january_files = list_partition_files(tmp_path, "202401")
    maintenance.merge_by_key(
        base, make_dated_df(spark, {2: 2, 30: 3, 4: None}), "load", ["id", "day"]
    )
    assert collect_values(base.read()) == [1, 2, 3, 4, 4, 30]
    maintenance.deduplicate_undated_rows(base)
    assert collect_values(base.read()) == [1, 2, 3, 4, 30]
    assert list_partition_files(tmp_path, "202401") == january_files


def test_merge_interrupted_during_overwrite_recovers_without_data_loss_or_duplicates(
    spark, base, monkeypatch
):
    def drop_february_and_fail(_):
        base.delete_months(["202402"])
        raise OSError("power cut")

    staged_df = make_dated_df(spark, {20: 2, None: 2})
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(base.storage, "overwrite", drop_february_and_fail)
        maintenance.merge_by_key(base, staged_df, "first", ["id", "day"])
    for load_id, null_key_count in [("first", 1), ("first", 1), ("second", 2)]:
        maintenance.merge_by_key(base, staged_df, load_id, ["id", "day"])
        assert collect_rows(base.read(["202402"]).select("id")) == {
            (2,): 1,
            (20,): 1,
            (None,): null_key_count,
        }


def test_summary_refreshes_only_affected_months(
    spark, warehouse, history, staged, tmp_path
):
    summary = SummaryTable(
        spark, warehouse.name("base"), lambda df: summarize_months(df, "day")
    )
    summary.renew(history)
    january_files = list_partition_files(tmp_path, "202401")
    summary.renew(get_affected_month_rows(history, staged, "day"))
    assert collect_rows(summary.read()) == collect_rows(
        summarize_months(replace_months(history, staged, "day"), "day")
    )
    assert january_files and list_partition_files(tmp_path, "202401") == january_files


def test_compaction_rewrites_only_months_with_too_many_files(base, staged, tmp_path):
    for _ in range(2):
        base.append(staged)
    rows_before = collect_rows(base.read())
    january_files = list_partition_files(tmp_path, "202401")
    fragmented_months = {
        row.month: row.files for row in base.files().collect() if row.files > 1
    }
    assert fragmented_months == {"202402": 3, "202405": 2, None: 3}
    base.compact()
    assert (
        collect_rows(base.read()) == rows_before
        and list_partition_files(tmp_path, "202401") == january_files
    )
    assert collect_values(base.files(), "files") == [1] * 5


def test_compaction_writes_files_near_target_size(spark, base):
    large_df = spark.range(0, 200_000, 1, 40).selectExpr(
        "hash(id) AS id", "date'2024-06-01' AS day"
    )
    base.append(large_df)
    base.compact(target_bytes=200_000)
    file_sizes = [
        size
        for size, in base.storage.scan(["202406"])
        .select("_metadata.file_size")
        .distinct()
        .collect()
    ]
    assert len(file_sizes) <= 5 and all(100_000 < size < 250_000 for size in file_sizes)
    assert (
        base.read(["202406"]).count() == 200_000
        and base.read(["202406"]).exceptAll(large_df).isEmpty()
    )


def test_interrupted_compaction_is_completed_before_next_write(
    spark, base, staged, monkeypatch
):
    base.append(staged)

    def drop_february_and_fail(df):
        base.storage.drop(["202402"])
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(base.storage, "overwrite", drop_february_and_fail)
        base.compact()
    base.append(make_dated_df(spark, {21: 2, 41: None}))
    base.compact()
    assert collect_values(base.read()) == [1, 2, 3, 4, 20, 21, 40, 41, 50]


def test_undo_rejects_partial_rollback_after_undated_rows_are_compacted(base, staged):
    maintenance.replace_with_undo(base, staged, "load")
    base.compact()
    with pytest.raises(LoadError, match="undated rows"):
        maintenance.undo(base, "load")
