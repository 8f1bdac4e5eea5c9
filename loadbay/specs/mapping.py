"""Source-to-target column mappings for delimited extracts."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from loadbay.errors import ColumnCountError, ColumnNameError
from loadbay.functions.text import quoted


@dataclass(frozen=True)
class MappedColumn:
    """A target column and its source header. A column without a header is always null."""

    header: str | None
    name: str
    data_type: str = "string"


@dataclass(frozen=True)
class Mapping:
    """The ordered columns of a target table, and the date column that determines each row's month.

    The mapped headers must come first in a file, in any order and case. Up to ``spare_columns`` extra columns may
    follow (a trailing comma adds one, for example); they are dropped.
    """

    columns: tuple[MappedColumn, ...]
    date_column: str
    spare_columns: int = 1

    @classmethod
    def from_json(cls, text: str) -> "Mapping":
        """Parse a mapping from JSON whose keys are the attributes of this class and of :class:`MappedColumn`."""
        config = json.loads(text)
        return cls(
            **{
                **config,
                "columns": tuple(
                    MappedColumn(**column) for column in config["columns"]
                ),
            }
        )

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quoted(column.name)} {column.data_type}" for column in self.columns
        )

    @property
    def sourced(self) -> list[MappedColumn]:
        return [column for column in self.columns if column.header is not None]

    @property
    def sourced_names(self) -> list[str]:
        return [column.name for column in self.sourced]

    @property
    def headers(self) -> list[str]:
        return [column.header for column in self.sourced]

    @property
    def types(self) -> dict[str, str]:
        """The data types of the non-string columns read from the source, keyed by column name."""
        return {
            column.name: column.data_type
            for column in self.sourced
            if column.data_type != "string"
        }

    @property
    def widths(self) -> range:
        """The range of valid column counts for a file."""
        return range(len(self.sourced), len(self.sourced) + self.spare_columns + 1)

    def locate(self, header: Sequence[str]) -> list[int]:
        """Return the index of each source column in a file's header, or raise if the header is invalid."""
        if len(header) not in self.widths:
            expected = " or ".join(map(str, self.widths))
            raise ColumnCountError(
                f"the header has {len(header)} columns instead of {expected}"
            )
        names = [name.lower() for name in header]
        leading = names[: len(self.sourced)]
        extra = names[len(self.sourced) :]
        invalid_headers = [
            name
            for name in self.headers
            if name.lower() not in leading or name.lower() in extra
        ]
        if invalid_headers:
            raise ColumnNameError(
                f"the header lacks or repeats {', '.join(invalid_headers)}"
            )
        return [leading.index(name.lower()) for name in self.headers]
