"""Load fixed-width files and CSV extracts into tables with Spark, and maintain those tables."""

import logging

from loadbay.jobs.backlog import backfill, load_strictly
from loadbay.jobs.fixed_width import (
    load_fixed_width,
    load_fixed_width_months,
    load_fixed_width_typed,
)
from loadbay.jobs.monthly_extract import load_monthly_extract, load_with_quarantine
from loadbay.jobs.runs import JobFailed, Run, attempt, attempt_all
from loadbay.jobs.site import Site
from loadbay.session import build_session
from loadbay.sinks.month_table import MonthTable
from loadbay.sinks.warehouse import Warehouse
from loadbay.sources.dataset import Dataset
from loadbay.sources.folder_landing import FolderLanding
from loadbay.sources.table_landing import TableLanding
from loadbay.specs.job import FIXED_WIDTH, MONTHLY_EXTRACT, Job
from loadbay.specs.layout import Field, Layout
from loadbay.specs.mapping import MappedColumn, Mapping
from loadbay.specs.sales import SALES

logging.getLogger(__name__).addHandler(logging.NullHandler())

__all__ = [
    "FIXED_WIDTH",
    "MONTHLY_EXTRACT",
    "SALES",
    "Dataset",
    "Field",
    "FolderLanding",
    "Job",
    "JobFailed",
    "Layout",
    "MappedColumn",
    "Mapping",
    "MonthTable",
    "Run",
    "Site",
    "TableLanding",
    "Warehouse",
    "attempt",
    "attempt_all",
    "backfill",
    "build_session",
    "load_fixed_width",
    "load_fixed_width_months",
    "load_fixed_width_typed",
    "load_monthly_extract",
    "load_strictly",
    "load_with_quarantine",
]
