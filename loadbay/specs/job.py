"""Load job configuration."""

import re
from dataclasses import dataclass

from loadbay.errors import ParameterError
from loadbay.functions.text import WHITESPACE

FIXED_WIDTH = "fixed_width"
MONTHLY_EXTRACT = "monthly_extract"

SKIP = "skip"
FAIL = "fail"


@dataclass(frozen=True)
class JobKind:
    """Settings shared by all jobs of one kind: file suffix, required parameters and missing-file policy."""

    suffix_pattern: str
    required: tuple[str, ...]
    on_missing: str


TARGET_PARAMETERS = ("catalog_name", "database_name", "table_name")

JOB_KINDS = {
    FIXED_WIDTH: JobKind(
        r"\.[tT][xX][tT]", (*TARGET_PARAMETERS, "input_path", "layout_path"), SKIP
    ),
    MONTHLY_EXTRACT: JobKind(r"\.G0875V00", TARGET_PARAMETERS, FAIL),
}


@dataclass(frozen=True)
class Job:
    """A source feed and its target table. Its files land in ``<raw_file_folder>/<table_name>/``.

    ``input_path`` is informational and is not used for file discovery. ``suffix_pattern`` is a regular expression
    that overrides the default file name suffix, for source systems that use a different one.
    """

    table_name: str
    job_kind: str
    catalog_name: str | None = None
    database_name: str | None = None
    raw_file_folder: str = "raw"
    input_path: str | None = None
    layout_path: str | None = None
    suffix_pattern: str | None = None

    @property
    def kind(self) -> JobKind:
        if self.job_kind not in JOB_KINDS:
            raise ParameterError(
                f"job {self.table_name!r} is of the unknown kind {self.job_kind!r}"
            )
        return JOB_KINDS[self.job_kind]

    @property
    def root(self) -> str:
        return self.raw_file_folder.strip(WHITESPACE).rstrip("/")

    @property
    def folder(self) -> str:
        return f"{self.root}/{self.table_name}/"

    def takes(self, object_key: str) -> bool:
        """Return whether an object is under the job's folder, at any depth, and matches the suffix pattern."""
        suffix = self.suffix_pattern or self.kind.suffix_pattern
        return (
            object_key.startswith(self.folder)
            and re.search(rf"(?:{suffix})\Z", object_key) is not None
        )

    def require_complete(self) -> None:
        """Raise :class:`ParameterError` if a required parameter is missing or empty."""
        missing = [name for name in self.kind.required if not getattr(self, name)]
        if missing:
            raise ParameterError(f"job {self.table_name!r} lacks {', '.join(missing)}")
