"""Test scalability: avoid unnecessary shuffles and scans, and spread skewed keys across tasks."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadbay import FIXED_WIDTH, Dataset, session
from loadbay.jobs.backlog import load_strictly
from loadbay.operators import sales_reports
from loadbay.operators.fixed_width import parse_fixed_width
from loadbay.operators.joins import BROADCAST_BYTES_KEY, join_lookup
from loadbay.operators.profiling import find_duplicates
from loadbay.operators.ranking import add_group_row_numbers
from loadbay.plans import extracts, fixed_width, months, sales, streams
from loadbay.plans.feeds import BACKLOG, BILLING
from loadbay.plans.sandbox import Sandbox
from loadbay.sinks.sliced_table import PARTITION_COLUMN, PartitionedTable, plan_write
from tests.helpers import get_physical_plan, collect_rows

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share one key and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 11 > 0 THEN id % 500 END AS key"
    return spark.range(0, ROW_COUNT, 1, 32).selectExpr("id", key_expr)


def max_partition_rows(df) -> int:
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, no_broadcasts, how):
    lookup_df = spark.range(0, 500, 3).selectExpr("id AS key", "id * 2 AS twice")
    assert collect_rows(join_lookup(skewed, lookup_df, ["key"], how)) == collect_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_skewed_key_is_spread_across_tasks(spark, skewed, no_broadcasts, configure):
    configure("spark.sql.adaptive.enabled", "false")
    lookup_df = spark.range(500).toDF("key")
    assert max_partition_rows(skewed.join(lookup_df, "key", "left")) >= ROW_COUNT / 2
    assert (
        max_partition_rows(join_lookup(skewed, lookup_df, ["key"], "left"))
        < ROW_COUNT / 4
    )
    assert (
        max_partition_rows(
            add_group_row_numbers(skewed.dropna(), ["key"], ["id"], "place")
        )
        < ROW_COUNT / 3
    )


def test_lookup_is_broadcast_only_below_threshold(spark, skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES_KEY, 10_000)
    for width, expect_broadcast in [(10, True), (10_000, False)]:
        lookup_df = spark.range(5).selectExpr(
            "id AS key", f"repeat('x', {width}) AS text"
        )
        assert (
            "BroadcastHashJoin"
            in get_physical_plan(join_lookup(skewed, lookup_df, ["key"]))
        ) == expect_broadcast


def test_range_partitioned_row_numbers_match_window_function(skewed):
    df = skewed.dropna()
    expected_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_rows(
        add_group_row_numbers(df, ["key"], ["id"], "place")
    ) == collect_rows(expected_df)


def test_salting_and_row_numbers_are_stable_after_shuffle_output_loss(
    spark, skewed, no_broadcasts
):
    numbered_df = add_group_row_numbers(skewed.dropna(), ["key"], ["id"], "place")
    joined_df = join_lookup(numbered_df, spark.range(0, 500, 2).toDF("key"), ["key"])
    rows_before = collect_rows(joined_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert rows_before and collect_rows(joined_df) == rows_before


def test_collect_or_checkpoint_keeps_large_tables_distributed_and_complete(spark):
    assert session.collect_or_checkpoint(spark.range(5)).isLocal()
    large_df = session.collect_or_checkpoint(spark.range(session.MAX_LOCAL_ROWS + 5))
    assert not large_df.isLocal() and large_df.count() == session.MAX_LOCAL_ROWS + 5


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda name, default: default),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_CONF):
        session.get_shared_folder(cluster_session)


def test_fixed_width_parsing_uses_one_codegen_stage_and_pruned_scan(spark, datasets):
    dataset = Dataset(spark, datasets["generated"])
    files, layout = BILLING.files_and_layout(dataset)
    plan = get_physical_plan(
        parse_fixed_width(dataset.landing(FIXED_WIDTH).read_text(files[0]), layout)
    )
    assert plan.startswith("*(1) Project") and "Exchange" not in plan
    assert "EqualTo(file_id" in plan and "line_no" not in plan


@pytest.mark.parametrize(
    "plan",
    [
        extracts.extract_scan,
        extracts.extract_cast_rejects,
        extracts.extract_value_repair,
        fixed_width.fixed_width_parse_all_files,
    ],
)
def test_lines_are_scanned_once_parsed_once_and_never_shuffled(
    spark, datasets, configure, plan
):
    configure("spark.sql.debug.maxToStringFields", 1000)
    physical_plan = get_physical_plan(plan(spark, datasets["generated"]))
    assert physical_plan.count("FileScan") == 1 and physical_plan.count("from_csv") <= 1
    assert not re.search(r"\bExchange|Python", physical_plan)


@pytest.mark.parametrize(
    ("tasks", "slice_name", "shuffled"),
    [(256, "id DIV 100", False), (256, "id % 60", True), (1, "id DIV 100", True)],
)
def test_write_shuffles_only_for_interleaved_partitions_or_low_parallelism(
    spark, tasks, slice_name, shuffled
):
    write_plan = plan_write(
        spark.range(0, ROW_COUNT, 1, tasks).selectExpr(
            "id", f"string({slice_name}) AS {PARTITION_COLUMN}"
        )
    )
    assert write_plan.sizes == {str(i): 100 for i in range(60)}
    assert ("Exchange" in get_physical_plan(write_plan.rows)) == shuffled


def test_write_consolidates_only_small_fragmented_partitions(spark, warehouse):
    num_tasks = spark.sparkContext.defaultParallelism
    partition_expr = "if(id % 1000 < 40, 'stray' || id % 1000, 'main')"
    df = spark.range(0, 1000 * num_tasks, 1, num_tasks).selectExpr(
        "id", f"{partition_expr} AS {PARTITION_COLUMN}"
    )
    table = PartitionedTable(spark, warehouse.name("mixed"))
    table.overwrite(plan_write(df).rows)
    assert collect_rows(table.scan()) == collect_rows(df)
    file_counts = Counter(
        re.search(rf"{PARTITION_COLUMN}=(\w+)", path)[1]
        for path in table.scan().inputFiles()
    )
    assert file_counts == {"main": num_tasks, **{f"stray{i}": 1 for i in range(40)}}


def test_write_skips_shuffle_for_large_files_regardless_of_partitions_per_task(spark):
    num_tasks = spark.sparkContext.defaultParallelism
    write_plan = plan_write(
        spark.range(0, 36 * 20_000 * num_tasks, 1, num_tasks).selectExpr(
            "id", f"string(id % 36) AS {PARTITION_COLUMN}"
        )
    )
    assert write_plan.sizes == {str(i): 20_000 * num_tasks for i in range(36)}
    assert "Exchange" not in get_physical_plan(write_plan.rows)


@pytest.mark.parametrize("slices", [5, 70])
def test_interleaved_partitions_are_written_without_sorting(
    spark, warehouse, monkeypatch, slices
):
    plans, original_sql = [], spark.sql

    def run_and_capture_plan(statement, **kwargs):
        result_df = original_sql(statement, **kwargs)
        plans.append(get_physical_plan(result_df))
        return result_df

    monkeypatch.setattr(spark, "sql", run_and_capture_plan)
    df = spark.range(0, ROW_COUNT, 1, 2).selectExpr(
        "id", f"string(id % {slices}) AS {PARTITION_COLUMN}"
    )
    table = PartitionedTable(spark, warehouse.name("mixed"))
    table.overwrite(df)
    (write_plan,) = [plan for plan in plans if "WriteFiles" in plan]
    assert "Sort " not in write_plan
    assert (
        collect_rows(table.scan()) == collect_rows(df)
        and len(table.scan().inputFiles()) == 2 * slices
    )
    assert spark.conf.get(session.MAX_FILE_WRITERS_CONF, None) is None


def test_conf_override_is_shared_across_threads_and_restored_on_failure(
    spark, configure
):
    def read_with_override(value: int) -> str:
        with session.held_setting(spark, session.MAX_FILE_WRITERS_CONF, value):
            return spark.conf.get(session.MAX_FILE_WRITERS_CONF)

    configure(session.MAX_FILE_WRITERS_CONF, 3)
    with ThreadPoolExecutor() as pool, pytest.raises(InterruptedError):
        with session.held_setting(spark, session.MAX_FILE_WRITERS_CONF, 8):
            blocked_future = pool.submit(read_with_override, 0)
            assert pool.submit(read_with_override, 8).result(timeout=60) == "8"
            assert (
                wait([blocked_future], timeout=0.2).not_done
                and spark.conf.get(session.MAX_FILE_WRITERS_CONF) == "8"
            )
            raise InterruptedError
    assert (
        blocked_future.result() == "0"
        and spark.conf.get(session.MAX_FILE_WRITERS_CONF) == "3"
    )


def test_strict_load_parses_only_current_file(spark, datasets, monkeypatch):
    write_plans = []
    monkeypatch.setattr(
        PartitionedTable,
        "overwrite",
        lambda _, df: write_plans.append(get_physical_plan(df)),
    )
    sandbox = Sandbox(spark, datasets["edge"])
    runs = load_strictly(sandbox.runnable_job(BACKLOG), sandbox.site)
    loaded_file_ids = [run.file.file_id for run in runs if not run.error]
    assert loaded_file_ids
    for file_id, plan in zip(loaded_file_ids, write_plans, strict=True):
        assert f"= {file_id})" in plan.rpartition("from_csv")[2]


def test_stateful_stream_writes_one_file_per_small_partition(spark, datasets):
    totals_df = streams.stream_daily_totals(spark, datasets["generated"])
    assert (
        len(totals_df.inputFiles())
        == totals_df.select(F.year("transactiondate")).distinct().count()
    )


def test_replaced_months_are_pushed_down_as_date_range_filters(spark, datasets):
    plan = get_physical_plan(
        months.month_replace_row_diff(spark, datasets["generated"])
    )
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(transactiondate", plan)


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by the Exchange nodes of an executed plan."""
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_find_duplicates_groups_only_candidate_rows_by_all_columns(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(0, ROW_COUNT, 1, 4).selectExpr(
        "string(if(id % 2 = 0, 0, id)) AS member", "1.50 AS fee"
    )
    duplicates_df = find_duplicates(df, df.columns, "fee")
    assert collect_rows(duplicates_df) == {
        ("0", 1.5, ROW_COUNT // 2, 1.5 * (ROW_COUNT // 2 - 1)): 1
    }
    assert count_shuffled_rows(duplicates_df._jdf.queryExecution().executedPlan()) == 4


@pytest.mark.parametrize("broadcast_bytes", [10_000, -1])
def test_hash_collisions_are_not_reported_as_duplicates(
    spark, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    rows = [
        ("a", None, 2),
        (None, "a", 2),
        (None, "b", 2),
        *[("b", None, 2)] * 3,
        *[(None, None, None)] * 2,
    ]
    df = session.local_frame(spark, rows, "club string, agent string, fee int")
    assert df.select(F.xxhash64(*df.columns)).distinct().count() == 3
    assert collect_rows(find_duplicates(df, df.columns, "fee")) == {
        ("b", None, 2, 3, 4): 1,
        (None, None, None, 2, None): 1,
    }


def test_find_duplicates_matches_equal_values_with_different_binary_representations(
    spark,
):
    df = spark.range(2).selectExpr(
        "if(id = 0, 'a', 'A') COLLATE UTF8_LCASE AS club",
        "if(id = 0, map(1, 1, 2, 2), map(2, 2, 1, 1)) AS options",
        "double(if(id = 0, '0.0', '-0.0')) AS share",
        "2 AS fee",
    )
    assert collect_rows(
        find_duplicates(df, df.columns, "fee").select("copies", "excess_fee")
    ) == {(2, 2): 1}


def test_top_agents_applies_window_group_limit_before_shuffle(spark, datasets):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(sales.top_agents(spark, datasets["generated"])),
    )


def make_office_sales(spark, member_expr: str, num_rows: int = ROW_COUNT):
    """Generate sales across a few months and offices. ``member_expr`` sets ``memberno``; all other columns include nulls."""
    return spark.range(0, num_rows, 1, 4).selectExpr(
        f"string({member_expr}) AS memberno",
        "make_date(2025, nullif(id % 3, 0), 1 + id % 28) AS transactiondate",
        "if(id % 5 = 0, NULL, '004') AS clubno",
        "if(id % 7 = 0, NULL, '') AS salesregion",
        "if(id % 11 = 0, NULL, '01') AS officeno",
        "get(array('NEW', 'new', 'RENEW'), int(id % 4)) AS transtype",
        "CAST(nullif(id % 13, 0) / 4 AS decimal(18,2)) AS adminfee",
    )


@pytest.mark.parametrize(
    ("member", "share"), [("id", 1), ("if(id % 2 = 0, 0, id)", 0.5), ("NULL", 0)]
)
def test_office_rollup_shuffles_each_row_once_unless_member_key_is_skewed_or_null(
    spark, configure, member, share
):
    configure("spark.sql.adaptive.enabled", "false")
    num_rows = 10 * ROW_COUNT
    report_df = sales_reports.compute_office_rollup(
        make_office_sales(spark, member, num_rows)
    )
    assert [row.row_count for row in report_df.collect() if row.depth == 0] == [
        num_rows
    ]
    assert (
        count_shuffled_rows(report_df._jdf.queryExecution().executedPlan())
        < (share + 0.05) * num_rows
    )


def test_office_rollup_scales_shuffle_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(sales_reports, "SORTED_ROWS_PER_TASK", ROW_COUNT // 20)
    plan = get_physical_plan(
        sales_reports.compute_office_rollup(make_office_sales(spark, "id"))
    )
    assert re.findall(r"hashpartitioning\(memberno#\d+, (\d+)\)", plan) == ["21"]


@pytest.mark.parametrize(
    "member",
    ["CASE id % 8 WHEN 0 THEN '' WHEN 1 THEN NULL ELSE string(id % 1900) END", "NULL"],
)
def test_office_rollup_matches_builtin_rollup_with_nulls_duplicates_and_skew(
    spark, member
):
    df = make_office_sales(spark, member).union(
        make_office_sales(spark, member, ROW_COUNT // 2)
    )
    levels = sales_reports.OFFICE_LEVELS
    measures = [
        "count(*)",
        "count_if(upper(transtype) = 'NEW')",
        "count(DISTINCT memberno)",
        "nvl(sum(adminfee), 0)",
    ]
    builtin_rollup = df.withColumn(
        "month", F.date_format("transactiondate", "yyyyMM")
    ).rollup(*levels)
    expected_df = builtin_rollup.agg(
        len(levels) - F.bit_count(F.grouping_id()), *map(F.expr, measures)
    )
    report_df = sales_reports.compute_office_rollup(df).select(
        *levels, "depth", "row_count", "new_rows", "members", "fee_total"
    )
    assert collect_rows(report_df) == collect_rows(expected_df)


def test_office_rollup_returns_zero_grand_total_for_empty_input(spark):
    report_df = sales_reports.compute_office_rollup(make_office_sales(spark, "id", 0))
    assert collect_rows(report_df) == {(0, None, None, None, None, 0, 0, 0, 0): 1}
