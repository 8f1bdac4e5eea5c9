"""Streaming loads driven by file arrivals, regardless of arrival order or micro-batch boundaries.

The source is a stream of the ``landing_files`` table, or :meth:`loadbay.sources.folder_landing.FolderLanding.arrivals`.
See :func:`loadbay.streaming.runner.start_stream` for ``checkpoint`` and ``interval``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loadbay.jobs.backlog import backfill
from loadbay.jobs.runs import JobFailed, run_file
from loadbay.jobs.site import Site
from loadbay.operators.conform import conform
from loadbay.operators.extracts import (
    ACCEPTED,
    validate_headers,
    text_records,
    with_header_verdicts,
)
from loadbay.operators.fixed_width import parse_fixed_width
from loadbay.sinks.sliced_table import (
    PartitionedTable,
    rebalance_for_write,
    with_partition_column,
)
from loadbay.sinks.warehouse import auxiliary_table_name
from loadbay.sinks.whole_table import full_refresh
from loadbay.sources.landing import LandingZone, LandingFile, build_arrivals_df
from loadbay.specs.job import Job
from loadbay.specs.mapping import Mapping
from loadbay.specs.sales import SALES
from loadbay.streaming.runner import start_stream


def ingest_extracts(
    arrivals_df: DataFrame,
    jobs: Sequence[Job],
    landing: LandingZone,
    history: PartitionedTable,
    checkpoint: str,
    interval: str | None = None,
    mapping: Mapping = SALES,
) -> StreamingQuery:
    """Ingest the typed records of each incoming extract into ``history``, with their file ID and line number.

    Each file has its own partition, so reprocessing it cannot create duplicates and records are written without a
    shuffle. Files with an invalid header are recorded in :func:`get_rejected_files_table` and do not stop the stream.
    """
    history.ensure(StructType.fromDDL(f"file_id bigint, line_no bigint, {mapping.ddl}"))
    rejected_table = get_rejected_files_table(history)

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        processed_ids = {
            *history.slices(),
            *(rejected_table.slices() if rejected_table.exists() else ()),
        }
        candidates = (
            file
            for file in landing.arrived(batch_df, jobs)
            if any(job.takes(file.object_key) for job in jobs)
        )
        new_files = [
            file for file in candidates if str(file.file_id) not in processed_ids
        ]
        if not new_files:
            return
        lines_df = landing.read_lines(new_files)
        headers = validate_headers(lines_df, mapping)
        records_df = conform(
            text_records(lines_df, mapping, headers),
            mapping,
            keep=["file_id", "line_no"],
        )
        history.overwrite(with_partition_column(records_df, F.col("file_id")))
        files_df = build_arrivals_df(history.spark, new_files).select(
            "file_id", "object_key", "modified_at"
        )
        rejected_df = (
            with_header_verdicts(files_df, headers, mapping)
            .where(F.col("verdict") != ACCEPTED)
            .drop("reordered")
        )
        rejected_table.overwrite(
            rebalance_for_write(with_partition_column(rejected_df, F.col("file_id")))
        )

    return start_stream(arrivals_df, ingest_batch, checkpoint, interval)


def get_rejected_files_table(history: PartitionedTable) -> PartitionedTable:
    """Return the table of files rejected by :func:`ingest_extracts`, with their header validation results."""
    return PartitionedTable(
        history.spark, auxiliary_table_name(history.name, "refused")
    )


def start_month_replace_stream(
    arrivals_df: DataFrame,
    job: Job,
    site: Site,
    checkpoint: str,
    interval: str | None = None,
    mapping: Mapping = SALES,
) -> StreamingQuery:
    """Keep a job's base table up to date by running :func:`loadbay.jobs.backlog.backfill` on each micro-batch.

    A rejected file remains pending and is logged once per stream start.
    """
    job.require_complete()
    rejected_files: set[LandingFile] = set()

    def backfill_batch(batch_df: DataFrame, _: int) -> None:
        files = [
            file
            for file in site.landing.arrived(batch_df, [job])
            if file not in rejected_files
        ]
        rejected_files.update(
            run.file
            for run in backfill(job, site, mapping=mapping, files=files)
            if run.error
        )

    return start_stream(arrivals_df, backfill_batch, checkpoint, interval)


def follow_snapshots(
    arrivals_df: DataFrame,
    job: Job,
    site: Site,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Fully refresh a job's table from the latest fixed-width snapshot, adding its ``file_id`` to every row.

    A snapshot older than the loaded one, or than another in its micro-batch, is logged as skipped and not read.
    The ledger marks it as superseded so that no later run, streaming or batch, falls back to it.
    The layout is validated before the stream starts and reloaded for each snapshot, since it may have changed.
    """
    job.require_complete()
    site.landing.read_layout(job.layout_path)

    def load_snapshot(file: LandingFile) -> None:
        layout = site.landing.read_layout(job.layout_path)
        lines_df = site.landing.read_text(file).withColumn(
            "file_id", F.lit(file.file_id).cast("bigint")
        )
        full_refresh(
            parse_fixed_width(lines_df, layout, keep=["file_id"]), site.table_name(job)
        )

    def refresh_table(batch_df: DataFrame, _: int) -> None:
        pending_files = site.waiting(job, site.landing.arrived(batch_df, [job]))
        last_arrival = (
            site.ledger.last_arrival(job.table_name) if pending_files else None
        )
        for file in pending_files:
            if file is not pending_files[-1] or (
                last_arrival and file.arrival < last_arrival
            ):
                site.log.skipped(
                    job.table_name, f"a newer snapshot supersedes {file.object_key}"
                )
                site.ledger.supersede(job.table_name, file)
            elif (run := run_file(job, site, file, load_snapshot)).error:
                raise JobFailed(run) from run.error

    return start_stream(arrivals_df, refresh_table, checkpoint, interval)
