"""Commands that operate on a file-based landing zone."""

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from dataclasses import fields
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from loadbay.cli.commands import add_command
from loadbay.jobs import backlog, maintenance
from loadbay.jobs.capture import snapshot_site
from loadbay.jobs.fixed_width import (
    load_fixed_width,
    load_fixed_width_months,
    load_fixed_width_typed,
)
from loadbay.jobs.monthly_extract import load_monthly_extract, load_with_quarantine
from loadbay.jobs.runs import Run, attempt_all
from loadbay.jobs.site import Site
from loadbay.operators.fixed_width import BYTE_DECODERS
from loadbay.sinks.catalogs import SESSION_CATALOG, is_persistent_catalog
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.folder_landing import FolderLanding
from loadbay.specs.job import FAIL, FIXED_WIDTH, MONTHLY_EXTRACT, SKIP, Job
from loadbay.specs.mapping import Mapping
from loadbay.specs.sales import SALES
from loadbay.streaming import arrivals

EXTRACT_MODES = {
    "replace": load_monthly_extract,
    "strict": partial(load_monthly_extract, strict=True),
    "quarantine": load_with_quarantine,
    "guarded": partial(load_monthly_extract, apply=maintenance.replace_guarded),
    "undoable": partial(load_monthly_extract, apply=maintenance.replace_with_undo),
    "replace-undated": partial(
        load_monthly_extract,
        apply=partial(maintenance.replace_staged, undated="replace"),
    ),
    "reject-undated": partial(
        load_monthly_extract,
        apply=partial(maintenance.replace_staged, undated="reject"),
    ),
}

logger = logging.getLogger(__name__)


def fixed_width(spark: SparkSession, options: Namespace) -> list[Run]:
    """Overwrite a table with the single pending fixed-width file."""
    if options.types:
        loader = partial(
            load_fixed_width_typed,
            types=dict(spec.rsplit("=", 1) for spec in options.types),
        )
    else:
        loader = partial(load_fixed_width, byte_encoding=options.byte_encoding)
    job = _build_job(spark, options, FIXED_WIDTH)
    return [
        loader(
            job,
            _build_site(spark, options),
            on_missing=options.on_missing,
            at=options.at,
        )
    ]


def fixed_width_months(spark: SparkSession, options: Namespace) -> list[Run]:
    """Overwrite the base table months present in the single pending fixed-width file."""
    job = _build_job(spark, options, FIXED_WIDTH)
    site = _build_site(spark, options)
    return [
        load_fixed_width_months(
            job,
            site,
            mapping=options.mapping,
            on_missing=options.on_missing,
            at=options.at,
        )
    ]


def monthly_extract(spark: SparkSession, options: Namespace) -> list[Run]:
    """Overwrite the base table months present in the single pending extract."""
    loader = EXTRACT_MODES[options.mode]
    job = _build_job(spark, options, MONTHLY_EXTRACT)
    if options.merge_by:
        loader = partial(
            loader, apply=partial(maintenance.merge_by_key, key=options.merge_by)
        )
    if options.by_position:
        loader = partial(loader, insert_by="position")
    return [
        loader(
            job,
            _build_site(spark, options),
            mapping=options.mapping,
            on_missing=options.on_missing,
            at=options.at,
        )
    ]


def backfill(spark: SparkSession, options: Namespace) -> list[Run]:
    """Load all pending extracts in arrival order."""
    loader = backlog.load_strictly if options.strict else backlog.backfill
    return loader(
        _build_job(spark, options, MONTHLY_EXTRACT),
        _build_site(spark, options),
        mapping=options.mapping,
    )


def follow_extracts(spark: SparkSession, options: Namespace) -> None:
    """Overwrite base table months as extracts arrive, handling out-of-order arrivals."""
    job = _build_job(spark, options, MONTHLY_EXTRACT)
    site = _build_site(spark, options)
    arrivals_df = site.landing.arrivals(job)
    arrivals.start_month_replace_stream(
        arrivals_df, job, site, options.checkpoint, options.interval, options.mapping
    ).awaitTermination()


def follow_snapshots(spark: SparkSession, options: Namespace) -> None:
    """Overwrite a table whenever a newer fixed-width file arrives."""
    job = _build_job(spark, options, FIXED_WIDTH)
    site = _build_site(spark, options)
    arrivals_df = site.landing.arrivals(job)
    arrivals.follow_snapshots(
        arrivals_df, job, site, options.checkpoint, options.interval
    ).awaitTermination()


def run_all(spark: SparkSession, options: Namespace) -> list[Run]:
    """Run every job in a job list, continuing past skipped or failed jobs."""

    def run_job(job: Job, site: Site) -> Run:
        _warn_if_no_metastore(spark, job)
        return (
            load_fixed_width if job.job_kind == FIXED_WIDTH else load_monthly_extract
        )(job, site, at=options.at)

    return attempt_all(
        run_job, _read_jobs(spark, options.jobs), _build_site(spark, options)
    )


def capture(spark: SparkSession, options: Namespace) -> None:
    """Snapshot a site's pending files, layouts, logs and archive entries as an input dataset for plans."""
    snapshot_site(
        _read_jobs(spark, options.jobs), _build_site(spark, options), options.output
    )


def add_commands(subparsers) -> None:
    site_args = ArgumentParser(add_help=False)
    site_args.add_argument(
        "--data-root",
        required=True,
        help="folder that holds the landing area, layouts and archive",
    )
    site_args.add_argument(
        "--log-root", required=True, help="folder for the run log and the ledger"
    )
    site_args.add_argument(
        "--warehouse", help="folder for new databases (default: as the catalog decides)"
    )
    site_args.add_argument(
        "--archive-copy",
        action=BooleanOptionalAction,
        default=True,
        help="copy loaded files",
    )

    job_args = ArgumentParser(add_help=False, parents=[site_args])
    job_args.add_argument(
        "--table-name",
        required=True,
        help="names the job, its folder and its target table",
    )
    job_args.add_argument("--database-name", required=True)
    job_args.add_argument("--catalog-name", default=SESSION_CATALOG)
    job_args.add_argument(
        "--raw-file-folder", default="raw", help="the landing area, below the data root"
    )
    job_args.add_argument(
        "--suffix-pattern",
        help="regular expression for the end of the feed's file names",
    )

    job_list_args = ArgumentParser(add_help=False, parents=[site_args])
    job_list_args.add_argument(
        "jobs", help="CSV file with a header and one row of parameters per job"
    )

    time_args = ArgumentParser(add_help=False)
    time_args.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="UTC time for log and archive keys (default: now)",
    )

    single_file_args = ArgumentParser(add_help=False, parents=[job_args, time_args])
    single_file_args.add_argument(
        "--on-missing",
        choices=(SKIP, FAIL),
        help="what to do unless exactly one file waits",
    )

    layout_args = ArgumentParser(add_help=False)
    layout_args.add_argument("--input-path", required=True, help="name of the feed")
    layout_args.add_argument(
        "--layout-path",
        required=True,
        help="CSV file with the columns Start, End and Field_Name",
    )

    mapping_args = ArgumentParser(add_help=False)
    mapping_args.add_argument(
        "--mapping",
        type=_read_mapping,
        default=SALES,
        help="JSON file (default: membership sales)",
    )

    stream_args = ArgumentParser(add_help=False, parents=[job_args])
    stream_args.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder in which the stream keeps its progress",
    )
    stream_args.add_argument(
        "--interval",
        help="keep running, and look this often, such as '1 minute' (default: once)",
    )

    parsing_group = add_command(
        subparsers, fixed_width, single_file_args, layout_args
    ).add_mutually_exclusive_group()
    parsing_group.add_argument(
        "--byte-encoding",
        choices=BYTE_DECODERS,
        help="count positions in bytes of this encoding",
    )
    parsing_group.add_argument(
        "--type",
        dest="types",
        action="append",
        metavar="FIELD=TYPE",
        help="give a field a type",
    )
    add_command(
        subparsers, fixed_width_months, single_file_args, layout_args, mapping_args
    )
    mode_group = add_command(
        subparsers, monthly_extract, single_file_args, mapping_args
    ).add_mutually_exclusive_group()
    mode_group.add_argument("--mode", choices=EXTRACT_MODES, default="replace")
    mode_group.add_argument(
        "--merge-by",
        nargs="+",
        metavar="COLUMN",
        help="replace the rows with these keys, not months",
    )
    mode_group.add_argument(
        "--by-position",
        action="store_true",
        help="ignore the names of the base table's columns",
    )
    backfill_parser = add_command(subparsers, backfill, job_args, mapping_args)
    backfill_parser.add_argument(
        "--strict", action="store_true", help="refuse files that have unreadable values"
    )
    add_command(subparsers, follow_extracts, stream_args, mapping_args)
    add_command(subparsers, follow_snapshots, stream_args, layout_args)
    add_command(subparsers, run_all, job_list_args, time_args)
    add_command(subparsers, capture, job_list_args).add_argument(
        "output", help="new folder for the dataset"
    )


def _build_job(spark: SparkSession, options: Namespace, job_kind: str) -> Job:
    job_params = {
        field.name: getattr(options, field.name)
        for field in fields(Job)
        if field.name in options
    }
    job = Job(job_kind=job_kind, **job_params)
    _warn_if_no_metastore(spark, job)
    return job


def _warn_if_no_metastore(spark: SparkSession, job: Job) -> None:
    if job.catalog_name and not is_persistent_catalog(spark, job.catalog_name):
        logger.warning(
            "no metastore is configured, so later commands will not find the table %s",
            job.table_name,
        )


def _build_site(spark: SparkSession, options: Namespace) -> Site:
    landing = FolderLanding(spark, options.data_root, options.archive_copy)
    return Site(landing, Warehouse(spark, options.warehouse), options.log_root)


def _read_jobs(spark: SparkSession, path: str) -> list[Job]:
    rows = spark.read.csv(path, header=True).collect()
    return [
        Job(**{name: value or "" for name, value in row.asDict().items()})
        for row in rows
    ]


def _read_mapping(path: str) -> Mapping:
    return Mapping.from_json(Path(path).read_text(encoding="utf-8"))
