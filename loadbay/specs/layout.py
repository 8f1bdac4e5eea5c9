"""The layout of a fixed-width record."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

from loadbay.errors import LayoutError

# Column headers of a layout file, and the format of its position values.
LAYOUT_HEADERS = ("Start", "End", "Field_Name")
POSITION_PATTERN = r" *[0-9]{1,9} *"

LayoutRow = tuple[str | None, str | None, str | None]


@dataclass(frozen=True)
class Field:
    """A named character range in a fixed-width line. Positions are 1-based and inclusive."""

    name: str
    start: int
    end: int

    def __post_init__(self) -> None:
        if not 1 <= self.start <= self.end:
            raise LayoutError(
                f"field {self.name!r} cannot run from {self.start} to {self.end}"
            )
        if not self.name:
            raise LayoutError(f"the field from {self.start} to {self.end} has no name")

    @property
    def width(self) -> int:
        return self.end - self.start + 1


class Layout:
    """The fields of a record, ordered by start position. Overlaps and gaps are allowed; duplicate names are not."""

    def __init__(self, fields: Iterable[Field]):
        self.fields = tuple(sorted(fields, key=lambda field: field.start))
        if not self.fields:
            raise LayoutError("the layout has no fields")
        duplicates = [
            name
            for name, count in Counter(name.lower() for name in self.names).items()
            if count > 1
        ]
        if duplicates:
            raise LayoutError(f"the layout repeats the names {duplicates}")

    @classmethod
    def from_text(cls, rows: Iterable[LayoutRow]) -> "Layout":
        """Build a layout from the raw (start, end, name) rows of a layout file, given in file order."""
        return cls(
            Field(name, _parse_position(start, name), _parse_position(end, name))
            for start, end, name in rows
        )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def only(self, *names: str) -> "Layout":
        """Return a layout containing only the named fields."""
        missing = [name for name in names if name not in self.names]
        if missing:
            raise LayoutError(f"the layout lacks the fields {missing}")
        return Layout(field for field in self.fields if field.name in names)


def _parse_position(text: str | None, field_name: str | None) -> int:
    if text is None or not re.fullmatch(POSITION_PATTERN, text):
        raise LayoutError(
            f"field {field_name!r} has the position {text!r}, which is no number"
        )
    return int(text)
