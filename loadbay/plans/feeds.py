"""Definitions of the club federation feeds used by the plans."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from loadbay.errors import LayoutError
from loadbay.functions.values import AMOUNT_TYPE
from loadbay.session import local_frame
from loadbay.sources.dataset import Dataset
from loadbay.sources.landing import LandingFile
from loadbay.specs.job import FIXED_WIDTH, MONTHLY_EXTRACT, Job
from loadbay.specs.layout import Field, Layout


@dataclass(frozen=True)
class Feed:
    """A reference to a job in the dataset. ``fields`` are the fallback columns for a fixed-width feed with no valid layout."""

    table_name: str
    job_kind: str
    fields: tuple[str, ...] = ()

    def job(self, dataset: Dataset) -> Job:
        """Return the configured job, or a placeholder with no parameters and a landing folder that matches no files."""
        matching_jobs = (
            job
            for job in dataset.jobs(self.job_kind)
            if job.table_name == self.table_name
        )
        return next(
            matching_jobs,
            Job(self.table_name, self.job_kind, raw_file_folder="<not configured>"),
        )

    def files_and_layout(self, dataset: Dataset) -> tuple[list[LandingFile], Layout]:
        """Return a fixed-width feed's candidate files and layout, or no files and a fallback if the layout is invalid."""
        job = self.job(dataset)
        landing = dataset.landing(self.job_kind)
        try:
            return landing.candidates(job), landing.read_layout(job.layout_path)
        except LayoutError:
            return [], Layout(Field(name, 1, 1) for name in self.fields)

    def no_rows(self, dataset: Dataset, *leading_cols: str) -> DataFrame:
        """Return an empty DataFrame with any ``leading_cols`` (DDL definitions) followed by the feed's fallback columns."""
        return local_frame(
            dataset.spark,
            [],
            ", ".join([*leading_cols, *(f"{name} string" for name in self.fields)]),
        )


ROSTER = Feed(
    "member_roster",
    FIXED_WIDTH,
    (
        *(
            "member_no",
            "club_no",
            "last_name",
            "first_name",
            "street",
            "town",
            "postal_code",
            "join_date",
        ),
        *(
            "expiry_date",
            "expiry_month",
            "status_code",
            "plan_code",
            "annual_dues",
            "prior_member_no",
            "remark",
        ),
    ),
)
BILLING = Feed(
    "member_billing",
    FIXED_WIDTH,
    (
        "account_no",
        "plan_code",
        "pay_method",
        "bill_cycle",
        "balance",
        "next_due",
        "status_code",
    ),
)
AFFILIATES = Feed(
    "affiliate_members",
    FIXED_WIDTH,
    ("member_no", "full_name", "town", "affiliate_code", "valid_to"),
)
CLUB_SALES = Feed("club_sales", FIXED_WIDTH)
MEMBER_TRANS = Feed("member_trans", MONTHLY_EXTRACT)
BACKLOG = Feed("trans_backlog", MONTHLY_EXTRACT)

ROSTER_TYPES = {"join_date": "date", "expiry_date": "date", "annual_dues": AMOUNT_TYPE}
