"""Storage locations that load jobs read from and write to."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from loadbay.errors import FileCountError
from loadbay.functions.object_keys import archive_key
from loadbay.sinks.ledger import Ledger
from loadbay.sinks.month_table import MonthTable
from loadbay.sinks.run_log import RunLog
from loadbay.sinks.unsliced_table import GenericMonthTable, open_base_table
from loadbay.sinks.warehouse import Warehouse, auxiliary_table_name
from loadbay.sources.landing import LandingZone, LandingFile
from loadbay.sources.storage import Bucket
from loadbay.specs.job import Job
from loadbay.specs.mapping import Mapping
from loadbay.specs.sales import SALES


class Site:
    """A job environment: a landing zone, a warehouse, and a folder for the run log and the ledger.

    Different jobs may use a site concurrently, but runs of the same job must not overlap.
    """

    def __init__(self, landing: LandingZone, warehouse: Warehouse, log_folder: str):
        self.spark = warehouse.spark
        self.landing = landing
        self.warehouse = warehouse
        bucket = Bucket(self.spark, log_folder)
        self.ledger = Ledger(bucket)
        self.log = RunLog(bucket)

    def table_name(self, job: Job, role: str | None = None) -> str:
        """Return the name of the job's target table, or of its auxiliary table for a role such as ``staging``."""
        target = self.warehouse.target(job)
        return auxiliary_table_name(target, role) if role else target

    def base_table(
        self, job: Job, mapping: Mapping = SALES
    ) -> MonthTable | GenericMonthTable:
        """Open the target table of a job that replaces months."""
        return open_base_table(self.spark, self.table_name(job), mapping.date_column)

    def waiting(
        self, job: Job, files: Iterable[LandingFile] | None = None
    ) -> list[LandingFile]:
        """Return the job's pending files in arrival order, from ``files`` if given or else from its landing folder."""
        files = self.landing.list_files(job) if files is None else files
        processed_ids = self.ledger.settled(job.table_name)
        return sorted(
            file
            for file in files
            if job.takes(file.object_key) and file.delivery_id not in processed_ids
        )

    def sole_file(self, job: Job) -> LandingFile:
        """Return the job's single pending file. Raises :class:`FileCountError` unless there is exactly one."""
        all_files = self.landing.list_files(job)
        if not all_files:
            raise FileCountError(f"the folder {job.folder} is empty")
        pending_files = self.waiting(job, all_files)
        if len(pending_files) != 1:
            raise FileCountError(
                f"{len(pending_files) or 'no'} files wait in {job.folder}"
            )
        return pending_files[0]

    def archive(
        self, job: Job, file: LandingFile, at: datetime, months: Sequence[str] = ()
    ) -> str:
        """Archive a loaded file under the table name and UTC timestamp, and mark it as processed.

        The key is reserved before copying, so a restart completes the same copy instead of creating a duplicate.
        """
        proposed_key = archive_key(job.root, job.table_name, at, file.name)
        reserved_key = self.ledger.reserve_archive_key(
            job.table_name, file, proposed_key
        )
        self.landing.archive(file, reserved_key)
        self.ledger.record(job.table_name, file, reserved_key, at, months)
        return reserved_key
