"""An isolated environment in which a plan runs production jobs against a dataset."""

import itertools
import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from loadbay.errors import LoadError
from loadbay.jobs.runs import Run, attempt
from loadbay.jobs.site import Site
from loadbay.plans.feeds import Feed
from loadbay.session import run_in_parallel, new_scratch_folder
from loadbay.sinks.catalogs import SESSION_CATALOG
from loadbay.sinks.month_table import MonthTable
from loadbay.sinks.warehouse import Warehouse, identifier
from loadbay.sources.dataset import Dataset
from loadbay.specs.job import MONTHLY_EXTRACT, Job
from loadbay.specs.sales import SALES

# UTC timestamp of the morning batch simulated by the plans that cover all jobs.
BATCH_TIME = datetime(2026, 3, 2, 6, 0, 0)

# Name prefix of all sandbox databases created by this process.
SANDBOX_DATABASE_PREFIX = f"sandbox_{uuid.uuid4().hex[:12]}_"

_sandbox_counter = itertools.count(1)


class Sandbox:
    """A site that reads the dataset's landing zone, with its own warehouse, log and ledger in the shared directory.

    It runs the production jobs; only their :class:`loadbay.sources.landing.LandingZone` differs. Plan results are read
    from the sandbox's tables, so these are retained until :func:`drop_sandboxes` is called.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, job_kind: str = MONTHLY_EXTRACT
    ):
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self.job_kind = job_kind
        self.folder = new_scratch_folder(spark)
        self.checkpoint = f"{self.folder}/checkpoint"
        self.warehouse = Warehouse(
            spark,
            f"{self.folder}/tables",
            prefix=f"{SANDBOX_DATABASE_PREFIX}{next(_sandbox_counter)}_",
        )
        self.site = Site(
            self.data.landing(job_kind), self.warehouse, f"{self.folder}/logs"
        )

    def runnable_job(self, feed: Feed) -> Job:
        """Return a feed's job, with defaults for missing parameters that do not affect the loaded data."""
        job = feed.job(self.data)
        return replace(
            job,
            catalog_name=job.catalog_name or SESSION_CATALOG,
            database_name=job.database_name or "default",
            input_path=job.input_path or job.folder,
        )

    def base_table(self, job: Job | None = None) -> MonthTable:
        """Create a base table from the sales history, using the job's target table if one is specified."""
        has_target = job is not None and job.catalog_name and job.database_name
        table_name = (
            self.site.table_name(job)
            if has_target
            else self.warehouse.name("member_trans")
        )
        return MonthTable(self.spark, table_name, SALES.date_column).create(
            self.data.table("member_trans")
        )

    def run(self, run_job: Callable[..., Run], job: Job, **options) -> Run:
        """Run a job. Invalid parameters and input are reported in the result; any other error is raised."""
        return _require_known_outcome(attempt(run_job, job, self.site, **options))

    def run_all(
        self, run_job: Callable[..., Run], jobs: list[Job], **options
    ) -> list[Run]:
        """Run jobs in parallel, as in :meth:`run`. Each has its own log directory, as sanitized names can collide."""

        def run_single_job(job: Job) -> Run:
            site = Site(
                self.site.landing,
                self.warehouse,
                f"{self.folder}/job_logs/{identifier(job.table_name)}",
            )
            return _require_known_outcome(attempt(run_job, job, site, **options))

        return run_in_parallel(self.spark, run_single_job, jobs)


def drop_sandboxes(spark: SparkSession) -> None:
    """Drop all sandbox databases created by this process. Results of earlier plans can no longer be read."""
    for (database,) in spark.sql(
        f"SHOW DATABASES IN {SESSION_CATALOG} LIKE '{SANDBOX_DATABASE_PREFIX}*'"
    ).collect():
        spark.sql(f"DROP DATABASE {SESSION_CATALOG}.{database} CASCADE")


def _require_known_outcome(run: Run) -> Run:
    if run.error is not None and not isinstance(run.error, LoadError):
        raise run.error
    return run
