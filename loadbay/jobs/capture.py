"""Snapshot a file-based site as tables so that checks and audits can run against it."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loadbay.errors import LayoutError
from loadbay.jobs.site import Site
from loadbay.session import local_frame
from loadbay.sources.dataset import SCHEMAS, Dataset
from loadbay.specs.job import FIXED_WIDTH, MONTHLY_EXTRACT, Job

logger = logging.getLogger(__name__)


def snapshot_site(jobs: Sequence[Job], site: Site, output_dir: str) -> Dataset:
    """Write the jobs, their pending files and layouts, the run log and the archive entries to a new folder.

    Loaded files are treated as archived rather than pending. The site is not modified. Base and staging tables are
    not copied; the operators accept those as DataFrames.
    """
    job_files = ((job, file) for job in jobs for file in site.landing.list_files(job))
    processed_ids = {job: site.ledger.settled(job.table_name) for job in jobs}
    pending_files = sorted(
        {file for job, file in job_files if file.delivery_id not in processed_ids[job]}
    )

    def read_pending_lines(job_kind: str) -> DataFrame:
        matching_jobs = [job for job in jobs if job.job_kind == job_kind]
        files = [
            file
            for file in pending_files
            if any(job.takes(file.object_key) for job in matching_jobs)
        ]
        return site.landing.read_lines(
            [file for file in files if site.landing.is_readable(file)]
        )

    tables = {
        "load_jobs": _objects_to_df(site, jobs, "load_jobs"),
        "landing_files": _objects_to_df(site, pending_files, "landing_files"),
        "layout_fields": _read_layout_fields(
            site, sorted({job.layout_path for job in jobs if job.layout_path})
        ),
        "fixed_lines": read_pending_lines(FIXED_WIDTH),
        "extract_lines": read_pending_lines(MONTHLY_EXTRACT),
        "run_logs": site.log.read(),
        "archive_files": _list_archived_files(site, jobs),
    }
    dataset = Dataset(site.spark, output_dir)
    for name, df in tables.items():
        df.write.parquet(dataset.path(name))
    return dataset


def _list_archived_files(site: Site, jobs: Sequence[Job]) -> DataFrame:
    """List the files in the archive folders, plus loaded files recorded as archived only in the ledger."""
    ledger_df = site.ledger.read().where("archive_key IS NOT NULL").alias("receipt")
    return (
        site.landing.archive_entries(jobs)
        .alias("entry")
        .join(ledger_df, "archive_key", "full")
        .selectExpr(
            "archive_key",
            "coalesce(entry.size_bytes, receipt.size_bytes) AS size_bytes",
            "coalesce(entry.modified_at, archived_at) AS modified_at",
            "coalesce(content_tag, archive_key) AS content_tag",
        )
    )


def _objects_to_df(site: Site, objects: Sequence, table_name: str) -> DataFrame:
    """Build a DataFrame with the given table's schema, reading each column from the matching object attribute."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return local_frame(
        site.spark,
        [[getattr(obj, name) for name in schema.names] for obj in objects],
        schema,
    )


def _read_layout_fields(site: Site, paths: Sequence[str]) -> DataFrame:
    rows = []
    for path in paths:
        try:
            rows += [
                (path, line_no, *row)
                for line_no, row in enumerate(
                    site.landing.read_layout_rows(path), start=1
                )
            ]
        except LayoutError as error:
            logger.warning("%s is captured without rows: %s", path, error)
    return local_frame(site.spark, rows, SCHEMAS["layout_fields"])
