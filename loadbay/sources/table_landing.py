"""A landing zone backed by tables: a file inventory, numbered file lines, and layout definitions."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loadbay.functions.csv_fields import parse_all_fields
from loadbay.functions.text import is_blank
from loadbay.operators.extracts import HEADER_SCAN_LINES, split_by_header
from loadbay.sources.landing import LandingZone, LandingFile
from loadbay.specs.job import Job
from loadbay.specs.layout import LayoutRow


class TableLanding(LandingZone):
    """Reads ``landing_files``, one of the line tables and ``layout_fields``; see :mod:`loadbay.sources.dataset`."""

    def __init__(
        self,
        inventory: DataFrame,
        lines: DataFrame,
        layout_fields: DataFrame | None = None,
    ):
        self.inventory = inventory
        self.lines = lines
        self.layout_fields = layout_fields

    def list_files(self, job: Job) -> list[LandingFile]:
        return self.arrived(self.inventory, [job])

    def arrived(self, arrivals_df: DataFrame, jobs: Sequence[Job]) -> list[LandingFile]:
        """Return the files under the jobs' folders from the given inventory rows. Only file metadata is collected."""
        in_job_folder = reduce(
            or_,
            [F.col("object_key").startswith(job.folder) for job in jobs],
            F.lit(False),
        )
        files_df = arrivals_df.where(in_job_folder).select(
            "modified_at", "object_key", "content_tag", "file_id"
        )
        return [LandingFile(*row) for row in files_df.collect()]

    def read_layout_rows(self, layout_path: str | None) -> list[LayoutRow]:
        rows = self.layout_fields.where(F.col("layout_path") == layout_path).collect()
        return [
            (row.start_pos, row.end_pos, row.field_name)
            for row in sorted(rows, key=lambda row: row.line_no)
        ]

    def read_text(self, file: LandingFile) -> DataFrame:
        return self.read_lines([file]).select("line_text")

    def read_delimited(self, file: LandingFile) -> DataFrame:
        lines_df = self.read_lines([file]).where(~is_blank(F.col("line_text")))
        header = _get_first_line(
            lines_df.where(F.col("line_no") <= HEADER_SCAN_LINES)
        ) or _get_first_line(lines_df)
        if header is None:
            return lines_df.select()
        return split_by_header(
            lines_df.where(F.col("line_no") > header.line_no), header.fields
        )

    def read_lines(self, files: Sequence[LandingFile]) -> DataFrame:
        return self.lines.where(F.col("file_id").isin([file.file_id for file in files]))

    def archive(self, file: LandingFile, archive_key: str) -> None:
        """No-op: lines are keyed by ``file_id``, so the ledger entry alone maps them to the archive key."""


def _get_first_line(df: DataFrame) -> Row | None:
    return (
        df.orderBy("line_no")
        .limit(1)
        .select("line_no", parse_all_fields(F.col("line_text")).alias("fields"))
        .first()
    )
