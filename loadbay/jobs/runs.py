"""The run lifecycle shared by all jobs: write the data, archive the file, then log the outcome.

A run interrupted at any point can be restarted. Its file stays pending until it is archived, and all earlier writes
are idempotent. Success is logged last, so an incomplete run is never recorded as successful.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from loadbay.errors import FileCountError, ParameterError
from loadbay.jobs.site import Site
from loadbay.operators.run_logs import FAILED, SKIPPED, SUCCESS
from loadbay.session import run_in_parallel
from loadbay.sinks.month_table import TableChange
from loadbay.sources.landing import LandingFile
from loadbay.specs.job import FAIL, SKIP, Job

REFUSED = "REFUSED"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """The outcome of a job run. A ``REFUSED`` job never started and has no log entry."""

    job: Job
    status: str
    file: LandingFile | None = None
    log_key: str | None = None
    archive_key: str | None = None
    change: TableChange | None = None
    error: Exception | None = None


class JobFailed(Exception):
    """Raised after a failed run has been logged. The original error is chained as the cause."""

    def __init__(self, run: Run):
        super().__init__(f"job {run.job.table_name!r} failed: {run.error}")
        self.run = run


FileLoader = Callable[[LandingFile], TableChange | None]


def run_single_file(
    job: Job,
    site: Site,
    load_file: FileLoader,
    on_missing: str | None = None,
    at: datetime | None = None,
) -> Run:
    """Load the job's single pending file, raising :class:`JobFailed` on failure.

    Unless exactly one file is pending, the run is skipped or fails according to ``on_missing``, which defaults to the
    policy for the job's kind. ``at`` is the UTC timestamp used in the log and archive keys; it defaults to now.
    """
    job.require_complete()
    on_missing = on_missing or job.kind.on_missing
    if on_missing not in (SKIP, FAIL):
        raise ParameterError(f"on_missing must be {SKIP!r} or {FAIL!r}")
    try:
        file = site.sole_file(job)
    except Exception as error:
        if isinstance(error, FileCountError) and on_missing == SKIP:
            logger.warning("%s is skipped: %s", job.table_name, error)
            return Run(
                job,
                SKIPPED,
                log_key=site.log.skipped(job.table_name, str(error), at),
                error=error,
            )
        run = log_failure(job, site, None, error, at)
    else:
        run = run_file(job, site, file, load_file, at)
    if run.error:
        raise JobFailed(run) from run.error
    return run


def run_file(
    job: Job,
    site: Site,
    file: LandingFile,
    load_file: FileLoader,
    at: datetime | None = None,
) -> Run:
    """Load, archive and log one file. Errors are logged and returned as a failed :class:`Run`."""
    logger.info("%s loads %s", job.table_name, file.object_key)
    try:
        return finalize_run(job, site, file, load_file(file), at)
    except Exception as error:
        return log_failure(job, site, file, error, at)


def finalize_run(
    job: Job,
    site: Site,
    file: LandingFile,
    change: TableChange | None = None,
    at: datetime | None = None,
) -> Run:
    """Archive a loaded file and log the run as successful."""
    at = site.log.run_time(job.table_name, at)
    archive_key = site.archive(job, file, at, change.months if change else ())
    logger.info("%s archived %s as %s", job.table_name, file.object_key, archive_key)
    return Run(
        job, SUCCESS, file, site.log.succeeded(job.table_name, at), archive_key, change
    )


def log_failure(
    job: Job,
    site: Site,
    file: LandingFile | None,
    error: Exception,
    at: datetime | None = None,
) -> Run:
    """Log why a run failed or a file was rejected. The file remains pending."""
    if file:
        error.add_note(f"while loading {file.object_key}")
    logger.error("%s failed: %s", job.table_name, error)
    return Run(
        job, FAILED, file, site.log.failed(job.table_name, error, at), error=error
    )


@contextmanager
def failure_logged(job: Job, site: Site) -> Iterator[None]:
    """Log an error that is not tied to a specific file, and re-raise it as :class:`JobFailed`."""
    try:
        yield
    except Exception as error:
        raise JobFailed(log_failure(job, site, None, error)) from error


def attempt(run_job: Callable[..., Run], job: Job, site: Site, **options) -> Run:
    """Run a job and return its outcome, even if its parameters are invalid or the run fails."""
    try:
        return run_job(job, site, **options)
    except ParameterError as error:
        return Run(job, REFUSED, error=error)
    except JobFailed as failure:
        return failure.run


def attempt_all(
    run_job: Callable[..., Run],
    jobs: Iterable[Job],
    site: Site,
    max_workers: int = 8,
    **options,
) -> list[Run]:
    """Run jobs concurrently with :func:`attempt`, so small jobs can use the cores that large ones leave idle."""
    return run_in_parallel(
        site.spark,
        lambda job: attempt(run_job, job, site, **options),
        jobs,
        max_workers,
    )
