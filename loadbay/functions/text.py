"""String helpers for whitespace, regex matching and identifiers.

*Whitespace* means any character up to U+0020, as in Spark's CSV reader. A *space* means U+0020 only, as in ``trim``.
"""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = "".join(map(chr, range(0x21)))
PADDING_PATTERN = r"[\x00-\x20]*+"
UNSAFE_CHARS_PATTERN = r"[^A-Za-z0-9_]+"


def quoted(name: str) -> str:
    """Quote a column name so that spaces, dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or all whitespace. The comparison short-circuits the regex for most lines."""
    return (text < "!") & matches(text, PADDING_PATTERN)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def sanitize_name(table_name: str) -> str:
    """Sanitize a table name for log keys, replacing each sequence of unsafe characters with one underscore."""
    return re.sub(UNSAFE_CHARS_PATTERN, "_", table_name)


def sanitize_name_column(table_name: Column) -> Column:
    """Sanitize a column of table names using the same rules as :func:`sanitize_name`."""
    return F.regexp_replace(table_name, UNSAFE_CHARS_PATTERN, "_")


def fingerprint(*parts: str) -> str:
    """Return a short hash of the given strings that is safe to use in names."""
    return hashlib.sha256("\0".join(parts).encode()).hexdigest()[:24]
