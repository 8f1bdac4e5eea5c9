"""Plans for inspecting pending files in the landing area."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.operators.archive import parse_entries
from loadbay.operators.landing import (
    candidates,
    build_manifest,
    run_preflight_checks,
    find_unprocessed_files,
)
from loadbay.sources.dataset import Dataset
from loadbay.specs.job import FIXED_WIDTH, MONTHLY_EXTRACT


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each job's pending files, numbered in arrival order, with their line counts and sizes."""
    dataset = Dataset(spark, data_dir)
    lines_by_kind = {
        FIXED_WIDTH: dataset.table("fixed_lines"),
        MONTHLY_EXTRACT: dataset.table("extract_lines"),
    }
    return build_manifest(
        candidates(dataset.table("load_jobs"), dataset.table("landing_files")),
        lines_by_kind,
    )


def load_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each job would load, skip, fail or be rejected, and why, without reading file contents."""
    dataset = Dataset(spark, data_dir)
    return run_preflight_checks(
        dataset.table("load_jobs"), dataset.table("landing_files")
    )


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pending files that have not been archived, and whether their name or content matches an archived file."""
    dataset = Dataset(spark, data_dir)
    pending_files = candidates(
        dataset.table("load_jobs"), dataset.table("landing_files")
    )
    return find_unprocessed_files(
        pending_files, parse_entries(dataset.table("archive_files"))
    )
