"""Jobs that parse a fixed-width file using its layout and load it into a table."""

from datetime import datetime

from pyspark.sql import functions as F

from loadbay.jobs.runs import Run, run_single_file
from loadbay.jobs.site import Site
from loadbay.operators.conform import conform
from loadbay.operators.fixed_width import (
    parse_fixed_width,
    parse_non_empty_records,
    typed_records,
    find_unparseable_lines,
)
from loadbay.sinks.month_table import TableChange
from loadbay.sinks.whole_table import full_refresh, rebuild_working_table
from loadbay.sources.landing import LandingFile
from loadbay.specs.job import Job
from loadbay.specs.mapping import Mapping
from loadbay.specs.sales import SALES


def load_fixed_width(
    job: Job,
    site: Site,
    *,
    byte_encoding: str | None = None,
    on_missing: str | None = None,
    at: datetime | None = None
) -> Run:
    """Overwrite the target's data and schema from the single pending file: one row per line, all columns as strings.

    The file is read once and written once, without a shuffle. Set ``byte_encoding`` if the layout's positions are byte
    offsets. See :func:`loadbay.jobs.runs.run_single_file` for the other options.
    """

    def load_file(file: LandingFile) -> None:
        layout = site.landing.read_layout(job.layout_path)
        full_refresh(
            parse_fixed_width(
                site.landing.read_text(file), layout, byte_encoding=byte_encoding
            ),
            site.table_name(job),
        )

    return run_single_file(job, site, load_file, on_missing, at)


def load_fixed_width_typed(
    job: Job,
    site: Site,
    *,
    types: dict[str, str],
    on_missing: str | None = None,
    at: datetime | None = None
) -> Run:
    """Run a full refresh that converts empty values to null, casts the fields in ``types`` and keeps ``line_no``.

    Lines with an unparseable value go to the job's ``quarantine`` table instead, with their raw text and the names of
    the invalid fields. Lines with no values are dropped.
    """

    def load_file(file: LandingFile) -> None:
        layout = site.landing.read_layout(job.layout_path)
        lines_df = site.landing.read_lines([file])
        quarantined_df = typed_records(
            find_unparseable_lines(lines_df, layout, types).hint("rebalance"),
            layout,
            types,
            lines_df.columns,
        )
        valid_df = typed_records(lines_df, layout, types, ["line_no"]).where(
            F.col("bad_fields").isNull()
        )
        full_refresh(quarantined_df, site.table_name(job, "quarantine"))
        full_refresh(valid_df.drop("bad_fields"), site.table_name(job))

    return run_single_file(job, site, load_file, on_missing, at)


def load_fixed_width_months(
    job: Job,
    site: Site,
    *,
    mapping: Mapping = SALES,
    on_missing: str | None = None,
    at: datetime | None = None
) -> Run:
    """Replace months of the job's base table from a fixed-width file whose fields match the mapping's columns."""

    def load_file(file: LandingFile) -> TableChange:
        layout = site.landing.read_layout(job.layout_path).only(*mapping.sourced_names)
        conformed_df = conform(
            parse_non_empty_records(site.landing.read_text(file), layout), mapping
        )
        staged_df = rebuild_working_table(conformed_df, site.table_name(job, "staging"))
        return site.base_table(job, mapping).replace_months(staged_df, file.delivery_id)

    return run_single_file(job, site, load_file, on_missing, at)
