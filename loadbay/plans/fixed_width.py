"""Plans for loading and validating fixed-width files."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.jobs.fixed_width import (
    load_fixed_width,
    load_fixed_width_months,
    load_fixed_width_typed,
)
from loadbay.operators.fixed_width import audit_lines, parse_all_files, profile_fields
from loadbay.operators.landing import candidates
from loadbay.operators.layout_inference import compare_with_layouts, infer_fields
from loadbay.operators.layouts import (
    validate_layout_fields,
    build_layout_report,
    usable_layouts,
)
from loadbay.plans.feeds import AFFILIATES, CLUB_SALES, ROSTER, ROSTER_TYPES
from loadbay.plans.sandbox import BATCH_TIME, Sandbox
from loadbay.session import local_frame
from loadbay.sources.dataset import Dataset
from loadbay.specs.job import FIXED_WIDTH

TARGET_STATS_SCHEMA = (
    "table_name string, row_count bigint, column_count int, filled_values bigint"
)


def fixed_width_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the roster job and return its table, with one string column per layout field. Empty if the run fails."""
    sandbox = Sandbox(spark, data_dir, FIXED_WIDTH)
    run = sandbox.run(load_fixed_width, ROSTER.job(sandbox.data))
    return (
        ROSTER.no_rows(sandbox.data)
        if run.error
        else spark.table(sandbox.site.table_name(run.job))
    )


def fixed_width_byte_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the affiliates file using the sender's UTF-8 byte offsets, so that accented names do not shift later fields."""
    sandbox = Sandbox(spark, data_dir, FIXED_WIDTH)
    run = sandbox.run(
        load_fixed_width, sandbox.runnable_job(AFFILIATES), byte_encoding="utf-8"
    )
    return (
        AFFILIATES.no_rows(sandbox.data)
        if run.error
        else spark.table(sandbox.site.table_name(run.job))
    )


def fixed_width_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster with typed dates and amounts; return loaded and quarantined rows, tagged by ``destination``."""
    sandbox = Sandbox(spark, data_dir, FIXED_WIDTH)
    run = sandbox.run(
        load_fixed_width_typed, sandbox.runnable_job(ROSTER), types=ROSTER_TYPES
    )
    if run.error:
        types = {**ROSTER_TYPES, "bad_fields": "string"}
        null_cols = {
            name: F.lit(None).cast(data_type) for name, data_type in types.items()
        }
        df = ROSTER.no_rows(sandbox.data, "line_no bigint").withColumns(null_cols)
    else:
        quarantined = spark.table(sandbox.site.table_name(run.job, "quarantine")).drop(
            "file_id", "line_text"
        )
        df = spark.table(sandbox.site.table_name(run.job)).unionByName(
            quarantined, allowMissingColumns=True
        )
    return df.withColumn(
        "destination",
        F.when(F.col("bad_fields").isNull(), "table").otherwise("quarantine"),
    )


def fixed_width_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a club's fixed-width sales file into the sales history, and return the base table."""
    sandbox = Sandbox(spark, data_dir, FIXED_WIDTH)
    job = sandbox.runnable_job(CLUB_SALES)
    base = sandbox.base_table(job)
    sandbox.run(load_fixed_width_months, job)
    return base.read()


def fixed_width_load_all_jobs(
    spark: SparkSession, data_dir: str, at: datetime = BATCH_TIME
) -> DataFrame:
    """Run every fixed-width job and report its status and target table statistics."""
    sandbox = Sandbox(spark, data_dir, FIXED_WIDTH)
    runs = sandbox.run_all(load_fixed_width, sandbox.data.jobs(FIXED_WIDTH), at=at)
    outcomes = local_frame(
        spark,
        [
            (
                run.job.table_name,
                run.status,
                None if run.error else run.file.file_id,
                run.archive_key,
                run.log_key,
            )
            for run in runs
        ],
        "table_name string, status string, file_id bigint, archive_key string, log_key string",
    )
    stats = [
        _compute_table_stats(
            run.job.table_name, spark.table(sandbox.site.table_name(run.job))
        )
        for run in runs
        if not run.error
    ]
    report = outcomes.join(
        reduce(DataFrame.union, stats, local_frame(spark, [], TARGET_STATS_SCHEMA)),
        "table_name",
        "left",
    )
    return report.select(
        "table_name",
        "status",
        "file_id",
        "row_count",
        "column_count",
        "filled_values",
        "archive_key",
        "log_key",
    )


def layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every layout field in column order with any gap, overlap or validation error, plus any empty layouts."""
    dataset = Dataset(spark, data_dir)
    return build_layout_report(
        dataset.table("layout_fields"), dataset.table("load_jobs")
    )


def fixed_width_parse_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of every pending fixed-width file using its job's layout."""
    dataset = Dataset(spark, data_dir)
    return parse_all_files(
        dataset.table("fixed_lines"), _get_files_with_layouts(dataset)
    )


def fixed_width_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each pending file for lines that are blank, truncated or too long, or have text outside the layout's fields."""
    dataset = Dataset(spark, data_dir)
    return audit_lines(dataset.table("fixed_lines"), _get_files_with_layouts(dataset))


def fixed_width_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of every feed, to help detect empty, constant or misaligned fields and choose data types."""
    dataset = Dataset(spark, data_dir)
    return profile_fields(
        dataset.table("fixed_lines"), _get_files_with_layouts(dataset)
    )


def layout_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer fields from the lines of each pending file and compare them with its job's declared layout, if any."""
    dataset = Dataset(spark, data_dir)
    inferred_fields = infer_fields(dataset.table("fixed_lines"))
    return compare_with_layouts(
        inferred_fields,
        _get_pending_files(dataset),
        validate_layout_fields(dataset.table("layout_fields")),
    )


def _get_pending_files(dataset: Dataset) -> DataFrame:
    return candidates(
        dataset.table("load_jobs"), dataset.table("landing_files"), FIXED_WIDTH
    )


def _get_files_with_layouts(dataset: Dataset) -> DataFrame:
    return _get_pending_files(dataset).join(
        usable_layouts(dataset.table("layout_fields")), "layout_path"
    )


def _compute_table_stats(table_name: str, target: DataFrame) -> DataFrame:
    non_empty_count = F.size(F.array_remove(F.array("*"), ""))
    return target.agg(
        F.lit(table_name),
        F.count("*"),
        F.lit(len(target.columns)),
        F.coalesce(F.sum(non_empty_count), F.lit(0)),
    )
