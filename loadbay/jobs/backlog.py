"""Jobs that process a backlog of pending extracts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loadbay.errors import LoadError, UnreadableRecordsError
from loadbay.functions.dates import month_key
from loadbay.functions.text import column
from loadbay.jobs.runs import (
    JobFailed,
    Run,
    failure_logged,
    finalize_run,
    log_failure,
    run_file,
)
from loadbay.jobs.site import Site
from loadbay.operators.conform import conform, unparseable_column_names
from loadbay.operators.extracts import validate_headers, header_error, text_records
from loadbay.operators.joins import join_lookup
from loadbay.session import local_frame
from loadbay.sinks.month_table import (
    LOAD_ID_COLUMN,
    TableChange,
    undated_partition_name,
)
from loadbay.sinks.sliced_table import collect_task_distribution
from loadbay.sinks.whole_table import rebuild_working_table
from loadbay.sources.landing import LandingZone, LandingFile
from loadbay.specs.job import Job
from loadbay.specs.mapping import Mapping
from loadbay.specs.sales import SALES

NO_MONTH = ""


def backfill(
    job: Job,
    site: Site,
    *,
    mapping: Mapping = SALES,
    files: Sequence[LandingFile] | None = None,
) -> list[Run]:
    """Load all pending extracts, or only those in ``files``, as if they were loaded sequentially in arrival order.

    Files are parsed in one pass and each month is written once, from the latest file that has rows for it. A file
    never overwrites a month that the ledger attributes to a later file, so discovery order does not matter. Files
    with an invalid header are logged and remain pending. Archived files are skipped on restart.
    """
    job.require_complete()
    files = site.waiting(job, files)
    if not files:
        return []
    with failure_logged(job, site):
        extracts = _ValidatedExtracts(site.landing, files, mapping)
        errors = extracts.errors
        conformed_df = conform(extracts.records(), mapping, keep=["file_id"])
        changes = _write_latest_months(
            job,
            site,
            mapping,
            files,
            rebuild_working_table(conformed_df, site.table_name(job, "staging")),
        )
        return [
            (
                log_failure(job, site, file, errors[file])
                if file in errors
                else finalize_run(job, site, file, changes[file])
            )
            for file in files
        ]


def load_strictly(
    job: Job,
    site: Site,
    *,
    mapping: Mapping = SALES,
    after_each: Callable[[Run], None] | None = None,
) -> list[Run]:
    """Load pending extracts into the base table in arrival order, rejecting any file with an unparseable value.

    All files are validated in one pass before the first write. A rejected file is logged, remains pending and does not
    block later files. ``after_each`` is called with each file's run before the next file is processed.
    """
    job.require_complete()
    files = site.waiting(job)
    if not files:
        return []
    with failure_logged(job, site):
        extracts = _ValidatedExtracts(site.landing, files, mapping)
        bad_line = F.when(
            unparseable_column_names(mapping.types).isNotNull(), F.col("line_no")
        )
        conformed_df = conform(
            extracts.records().withColumn("bad_line", bad_line),
            mapping,
            keep=["file_id", "bad_line"],
        )
        stats_by_file = _collect_file_stats(
            conformed_df,
            mapping,
            F.count("bad_line").alias("bad"),
            F.min("bad_line").alias("first_bad"),
        )
    errors = dict(extracts.errors)
    for file in files:
        if (stats := stats_by_file.get(file.file_id)) and stats.bad:
            errors[file] = UnreadableRecordsError(stats.bad, stats.first_bad)

    def load_file(file: LandingFile) -> TableChange:
        file_df = conform(extracts.records(file), mapping)
        site.base_table(job, mapping).replace_from_loads(
            file_df.withColumn(LOAD_ID_COLUMN, F.lit(file.delivery_id))
        )
        return _change_from_stats(stats_by_file.get(file.file_id))

    runs = []
    for file in files:
        run = (
            log_failure(job, site, file, errors[file])
            if file in errors
            else run_file(job, site, file, load_file)
        )
        if run.error and file not in errors:
            raise JobFailed(run) from run.error
        runs.append(run)
        if after_each:
            after_each(run)
    return runs


class _ValidatedExtracts:
    """A batch of extracts after header validation. ``errors`` maps each file that cannot be loaded to its error."""

    def __init__(
        self, landing: LandingZone, files: Sequence[LandingFile], mapping: Mapping
    ):
        readable = [file for file in files if landing.is_readable(file)]
        self.landing = landing
        self.mapping = mapping
        self.lines = landing.read_lines(readable)
        self.headers = validate_headers(self.lines, mapping)
        headers_by_file = {header.file_id: header for header in self.headers.collect()}
        self.errors = {
            file: LoadError("Spark cannot read a hidden file")
            for file in set(files) - set(readable)
        }
        self.errors |= {
            file: error
            for file in readable
            if (error := header_error(headers_by_file.get(file.file_id)))
        }

    def records(self, file: LandingFile | None = None) -> DataFrame:
        """Return the untyped records of all accepted files, or of a single file without scanning the others."""
        lines_df = self.lines if file is None else self.landing.read_lines([file])
        return text_records(lines_df, self.mapping, self.headers)


def _write_latest_months(
    job: Job,
    site: Site,
    mapping: Mapping,
    files: Sequence[LandingFile],
    staged_df: DataFrame,
) -> dict[LandingFile, TableChange]:
    """Write each month from the latest file that contains it, plus the undated rows from every file.

    A single scan of the staged dates finds both the months in each file and their distribution across tasks.
    """
    with_month_df = staged_df.withColumn(
        "_month", F.coalesce(month_key(column(mapping.date_column)), F.lit(NO_MONTH))
    )
    stats_by_file = {file.file_id: {} for file in files}
    for stats in collect_task_distribution(with_month_df, "file_id", "_month"):
        stats_by_file[stats.file_id][stats["_month"]] = stats
    changes = {
        file: TableChange(
            sorted(filter(None, stats_by_month)),
            sum(stats.rows for stats in stats_by_month.values()),
        )
        for file, stats_by_month in zip(files, stats_by_file.values(), strict=True)
    }
    loaded_arrivals = site.ledger.month_suppliers(job.table_name)
    latest_file_by_month = {
        month: file
        for file in files
        for month in changes[file].months
        if month not in loaded_arrivals or loaded_arrivals[month] <= file.arrival
    }
    partitions = [
        (file.file_id, month, file.delivery_id)
        for month, file in latest_file_by_month.items()
    ]
    partitions += [(file.file_id, NO_MONTH, file.delivery_id) for file in files]
    partitions_df = local_frame(
        site.spark,
        partitions,
        f"file_id bigint, _month string, {LOAD_ID_COLUMN} string",
    )
    task_distributions = {
        month or undated_partition_name(load_id): stats_by_file[file_id][month]
        for file_id, month, load_id in partitions
        if month in stats_by_file[file_id]
    }
    latest_df = join_lookup(with_month_df, partitions_df, ["file_id", "_month"]).drop(
        "file_id", "_month"
    )
    site.base_table(job, mapping).replace_from_loads(latest_df, task_distributions)
    return changes


def _collect_file_stats(
    df: DataFrame, mapping: Mapping, *extra_aggs: Column
) -> dict[int, Row]:
    """Collect the row count, months and any extra aggregates for each file that has records."""
    months = F.sort_array(F.collect_set(month_key(column(mapping.date_column)))).alias(
        "months"
    )
    stats_df = df.groupBy("file_id").agg(
        F.count("*").alias("rows"), months, *extra_aggs
    )
    return {row.file_id: row for row in stats_df.collect()}


def _change_from_stats(stats: Row | None) -> TableChange:
    return TableChange(stats.months, stats.rows) if stats else TableChange([], 0)
