"""The storage-independent landing zone interface used by jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from loadbay.functions.text import fingerprint
from loadbay.session import local_frame
from loadbay.specs.job import Job
from loadbay.specs.layout import Layout, LayoutRow

ARRIVAL_SCHEMA = (
    "file_id bigint, object_key string, modified_at timestamp_ntz, arrival_no int, "
    "next_file_id bigint, next_modified_at timestamp_ntz"
)


@dataclass(frozen=True, order=True)
class LandingFile:
    """A delivered file. Files sort in arrival order: by UTC time, then by key."""

    modified_at: datetime
    object_key: str
    content_tag: str
    file_id: int
    size_bytes: int | None = None

    @property
    def arrival(self) -> tuple[datetime, str]:
        return self.modified_at, self.object_key

    @property
    def name(self) -> str:
        return self.object_key.rpartition("/")[2]

    @property
    def delivery_id(self) -> str:
        """An ID that is stable across load retries and changes when the file is redelivered."""
        return fingerprint(
            self.object_key,
            self.modified_at.isoformat(),
            self.content_tag,
            str(self.file_id),
        )


def build_arrivals_df(spark: SparkSession, files: Sequence[LandingFile]) -> DataFrame:
    """Build a DataFrame of files, each with its ``arrival_no`` and the next file's ID and modification time."""
    rows = [
        (
            file.file_id,
            file.object_key,
            file.modified_at,
            arrival_no,
            next_file and next_file.file_id,
            next_file and next_file.modified_at,
        )
        for arrival_no, (file, next_file) in enumerate(
            pairwise([*sorted(files), None]), start=1
        )
    ]
    return local_frame(spark, rows, ARRIVAL_SCHEMA)


class LandingZone(ABC):
    """A location where upstream systems deliver files."""

    @abstractmethod
    def list_files(self, job: Job) -> list[LandingFile]:
        """Recursively list all files in the job's folder without reading their contents."""

    @abstractmethod
    def arrived(self, arrivals_df: DataFrame, jobs: Sequence[Job]) -> list[LandingFile]:
        """Return the files in the jobs' folders reported by an arrivals micro-batch. Files may repeat across batches."""

    @abstractmethod
    def read_layout_rows(self, layout_path: str | None) -> list[LayoutRow]:
        """Read the raw start, end and name values from each row of a layout file."""

    @abstractmethod
    def read_text(self, file: LandingFile) -> DataFrame:
        """Read a file's lines into a ``line_text`` column."""

    @abstractmethod
    def read_delimited(self, file: LandingFile) -> DataFrame:
        """Read a CSV file, with one string column per header field."""

    @abstractmethod
    def read_lines(self, files: Sequence[LandingFile]) -> DataFrame:
        """Read the lines of the given files as ``file_id``, ``line_no`` and ``line_text``."""

    @abstractmethod
    def archive(self, file: LandingFile, archive_key: str) -> None:
        """Ensure that a loaded file's content can be retrieved by its archive key."""

    def is_readable(self, file: LandingFile) -> bool:
        """Return whether a listed file can be read. Reading an unreadable file raises an error."""
        return True

    def read_layout(self, layout_path: str | None) -> Layout:
        """Read and validate a layout file."""
        return Layout.from_text(self.read_layout_rows(layout_path))

    def candidates(self, job: Job) -> list[LandingFile]:
        """Return the files that match a job, in arrival order."""
        return sorted(
            file for file in self.list_files(job) if job.takes(file.object_key)
        )
