"""Exceptions raised for invalid load parameters or input data."""


class LoadError(Exception):
    """Base class for errors caused by a load's parameters or input."""


class ParameterError(LoadError):
    """A required job parameter is missing."""


class FileCountError(LoadError):
    """A job expected exactly one pending file but found none or several."""


class LayoutError(LoadError):
    """A fixed-width layout cannot be used to parse lines."""


class HeaderError(LoadError):
    """An extract's header does not match the mapping."""


class ColumnCountError(HeaderError):
    """A file or table has the wrong number of columns."""


class ColumnNameError(HeaderError):
    """A column required by the mapping is missing or duplicated."""


class BadValuesError(LoadError):
    """Rows contain values that the configured policy rejects."""


class UnreadableRecordsError(BadValuesError):
    """A strict load found records with unparseable values."""

    def __init__(self, bad_records: int, first_bad_line: int):
        super().__init__(
            f"{bad_records} records have unreadable values, the first in line {first_bad_line}"
        )
        self.bad_records = bad_records
        self.first_bad_line = first_bad_line
