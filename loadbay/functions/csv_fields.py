"""Column expressions for parsing a single CSV line.

Leading and trailing whitespace is trimmed from each field. A field that then starts with a double quote extends to the
closing quote or the end of the line, and a backslash escapes a quote inside it. Empty and missing fields are null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.text import PADDING_PATTERN, matches

CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}

# Spark's CSV parser fails the whole query on a line with more fields than this.
MAX_FIELDS = 20_480

UNCLOSED_QUOTE_PATTERN = rf'{PADDING_PATTERN}"(?:[^"\\]++|\\.?)*+'
QUOTED_TEXT_PATTERN = f'{UNCLOSED_QUOTE_PATTERN}"?+'
FIELD_PATTERN = rf"(?:{QUOTED_TEXT_PATTERN})?+[^,]*+"
TRAILING_QUOTE_PATTERN = rf'(?s)\A((?:.*,)?+{PADDING_PATTERN})"\z'


def field_names(num_fields: int) -> list[str]:
    """Return positional field names matching the defaults of Spark's CSV reader."""
    return [f"_c{position}" for position in range(num_fields)]


def parse_fields(line: Column, num_fields: int) -> Column:
    """Parse the first ``num_fields`` fields of a line into a struct of strings.

    If a line is long enough to exceed ``MAX_FIELDS``, its extra fields are dropped before parsing.
    """
    truncated_line = F.regexp_replace(
        line, rf"(?s)\A((?:{FIELD_PATTERN},){{{num_fields}}}+).*", "$1"
    )
    line = (
        F.when(
            F.octet_length(line) >= MAX_FIELDS, _strip_trailing_quote(truncated_line)
        )
        .when(line.endswith('"'), _strip_trailing_quote(line))
        .otherwise(line)
    )
    return F.from_csv(
        line,
        ", ".join(f"{name} string" for name in field_names(num_fields)),
        CSV_OPTIONS,
    )


def parse_all_fields(line: Column) -> Column:
    """Parse a line with an unknown field count, such as a header, into an array. Slower than :func:`parse_fields`."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f"(?s),({FIELD_PATTERN})")
    )
    return F.transform(raw_fields, lambda field: parse_fields(field, 1)["_c0"])


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    prefixed = F.concat(F.lit(","), line)
    unquoted = F.when(
        line.contains('"'),
        F.regexp_replace(prefixed, f"(?s),{QUOTED_TEXT_PATTERN}", ","),
    ).otherwise(prefixed)
    return F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(",")))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the last field of a line has an unclosed quote."""
    return line.contains('"') & matches(
        line, f"(?:{FIELD_PATTERN},)*+{UNCLOSED_QUOTE_PATTERN}"
    )


def _strip_trailing_quote(line: Column) -> Column:
    """Strip an opening quote at the very end of a line, which Spark would parse as a literal value.

    If it is actually a closing quote, stripping it is safe because the end of the line also terminates the field.
    """
    return F.regexp_replace(line, TRAILING_QUOTE_PATTERN, "$1")
