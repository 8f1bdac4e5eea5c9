"""Jobs that load a single CSV extract and replace the months it contains."""

from collections.abc import Callable
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import column
from loadbay.jobs.maintenance import replace_staged
from loadbay.jobs.runs import Run, run_single_file
from loadbay.jobs.site import Site
from loadbay.operators.conform import conform, match_header, unparseable_column_names
from loadbay.operators.extracts import validate_headers, header_error, text_records
from loadbay.sinks.month_table import TableChange, MonthTable
from loadbay.sinks.sliced_table import (
    PartitionedTable,
    rebalance_for_write,
    with_partition_column,
)
from loadbay.sinks.unsliced_table import by_position
from loadbay.sinks.whole_table import rebuild_working_table
from loadbay.sources.landing import LandingFile
from loadbay.specs.job import Job
from loadbay.specs.mapping import Mapping
from loadbay.specs.sales import SALES

QUARANTINE_COLUMNS = ("file_id", "line_no", "line_text", "reason")


def load_monthly_extract(
    job: Job,
    site: Site,
    *,
    mapping: Mapping = SALES,
    strict: bool = False,
    insert_by: Literal["name", "position"] = "name",
    apply: Callable[[MonthTable, DataFrame, str], TableChange] = replace_staged,
    on_missing: str | None = None,
    at: datetime | None = None,
) -> Run:
    """Stage the single pending extract, then replace the corresponding months in the job's base table.

    The first load creates the base table. Unparseable dates and fees become null, or fail the run in ``strict`` mode.
    With ``insert_by="position"`` the base table's column names are ignored, but its column count must match the
    mapping's. ``apply`` accepts another write strategy from :mod:`loadbay.jobs.maintenance` and receives the file's
    ``delivery_id`` as its load ID. See :func:`loadbay.jobs.runs.run_single_file` for the other options.
    """

    def load_file(file: LandingFile) -> TableChange:
        staged_df = stage_extract(job, site, file, mapping, strict)
        base = site.base_table(job, mapping)
        if insert_by == "position":
            base, staged_df = by_position(base, staged_df)
        return apply(base, staged_df, file.delivery_id)

    return run_single_file(job, site, load_file, on_missing, at)


def load_with_quarantine(
    job: Job,
    site: Site,
    *,
    mapping: Mapping = SALES,
    on_missing: str | None = None,
    at: datetime | None = None,
) -> Run:
    """Load like :func:`load_monthly_extract`, but quarantine malformed, undated and unparseable records.

    They are added to the job's ``quarantine`` table with their file, line number, raw text and reason, and never cause
    a month to be replaced. No undated rows reach the base table, so reloading the same file leaves it unchanged.
    """

    def load_file(file: LandingFile) -> TableChange:
        lines_df = site.landing.read_lines([file])
        headers_df = validate_headers(lines_df, mapping)
        if error := header_error(headers_df.first()):
            raise error
        is_quarantined = F.col("reason").isNotNull()
        records_df = (
            text_records(lines_df, mapping, headers_df)
            .withColumn("reason", quarantine_reason(mapping))
            .withColumn("line_text", F.when(is_quarantined, F.col("line_text")))
        )
        staged_df = rebuild_working_table(
            conform(records_df, mapping, QUARANTINE_COLUMNS),
            site.table_name(job, "staging"),
        )
        quarantined_df = staged_df.where(is_quarantined).select(
            F.lit(file.object_key).alias("object_key"), *QUARANTINE_COLUMNS
        )
        quarantine_table = PartitionedTable(
            site.spark, site.table_name(job, "quarantine")
        )
        quarantine_table.overwrite(
            rebalance_for_write(
                with_partition_column(quarantined_df, F.lit(file.delivery_id))
            )
        )
        valid_df = staged_df.where(~is_quarantined).drop(*QUARANTINE_COLUMNS)
        return site.base_table(job, mapping).replace_months(valid_df, file.delivery_id)

    return run_single_file(job, site, load_file, on_missing, at)


def stage_extract(
    job: Job,
    site: Site,
    file: LandingFile,
    mapping: Mapping = SALES,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the job's staging table from a file and return it. An invalid header leaves the table unchanged."""
    raw_df = match_header(site.landing.read_delimited(file), mapping)
    return rebuild_working_table(
        conform(raw_df, mapping, strict=strict), site.table_name(job, "staging")
    )


def quarantine_reason(mapping: Mapping) -> Column:
    """Return a column with the reason a raw record is quarantined, or null if it is valid."""
    return (
        F.when(F.col("surplus_fields") < 0, "too few fields")
        .when(F.col("surplus_fields") > 0, "too many fields")
        .when(column(mapping.date_column).isNull(), f"missing {mapping.date_column}")
        .otherwise(
            F.concat(F.lit("unreadable "), unparseable_column_names(mapping.types))
        )
    )
