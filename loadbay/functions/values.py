"""Parse typed values from strings. Unparseable input returns null regardless of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.text import PADDING_PATTERN, matches, strip_whitespace

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

DATE_PATTERN = r"(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T].*)?)?)?"
SCIENTIFIC_NOTATION_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)[eE][+-]?\d++"
GROUPED_NUMBER_PATTERN = r"(?:\d{1,3}(?:,\d{3})++|\d++)(?:\.\d++)?"

# Maps each alternate date pattern to its year-month-day regex replacement.
ALTERNATE_DATE_FORMATS = {
    r"(\d\d?)/(\d\d?)/(\d{4})": "$3-$1-$2",
    r"(\d\d?)\.(\d\d?)\.(\d{4})": "$3-$2-$1",
    r"(\d{4})(\d\d)(\d\d)": "$1-$2-$3",
}

# Magnitudes below this round to zero in every decimal type.
ZERO_THRESHOLD = 1e-40


def read_date(text: Column) -> Column:
    """Parse ``yyyy``, ``yyyy-m`` or ``yyyy-m-d``. A full date may be followed by a space or ``T`` and a time.

    Spark's cast also accepts signed, overlong and zero years, and ignores DEL characters. The regex that rejects these
    is more expensive than the cast, so a fast path skips it for strings that clearly contain none of them.
    """
    is_fast_path = (
        text.between("1", "3") & (F.instr(text, "-") == 5) & ~text.contains("\x7f")
    )
    return F.when(
        is_fast_path | matches(text, PADDING_PATTERN + DATE_PATTERN + PADDING_PATTERN),
        text.try_cast("date"),
    )


def read_amount(text: Column, data_type: str = AMOUNT_TYPE) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent, rounding half away from zero.

    Near-zero values such as ``1e-999999999`` return 0 without the decimal cast, which would expand the exponent.
    """
    decimal_value = text.try_cast(data_type)
    scientific_value = F.when(
        F.abs(text.try_cast("double")) < ZERO_THRESHOLD, F.lit(0).cast(data_type)
    ).otherwise(decimal_value)
    is_plain = (F.length(text) == F.octet_length(text)) & ~(
        text.contains("e") | text.contains("E")
    )
    return F.when(is_plain, decimal_value).when(
        matches(text, PADDING_PATTERN + SCIENTIFIC_NOTATION_PATTERN + PADDING_PATTERN),
        scientific_value,
    )


def try_cast_value(text: Column, data_type: str) -> Column:
    """Cast a string to any Spark SQL type, returning null on failure."""
    data_type = data_type.lower()
    if data_type == "date":
        return read_date(text)
    if data_type.startswith("decimal"):
        return read_amount(text, data_type)
    return text.try_cast(data_type)


def is_unparseable(text: Column, data_type: str) -> Column:
    """Check whether a string is non-null but cannot be parsed as ``data_type``."""
    return text.isNotNull() & try_cast_value(text, data_type).isNull()


def repair_date(text: Column) -> Column:
    """Parse a date like :func:`read_date`, also accepting ``m/d/yyyy``, ``d.m.yyyy`` and ``yyyyMMdd``."""
    text = strip_whitespace(text)
    for pattern, replacement in ALTERNATE_DATE_FORMATS.items():
        text = F.regexp_replace(text, rf"\A{pattern}\z", replacement)
    return read_date(text)


def repair_amount(text: Column, data_type: str = AMOUNT_TYPE) -> Column:
    """Parse amounts in accounting format: ``1,234.50``, ``$5.00``, and the negatives ``(5.00)`` and ``5.00-``."""
    text = strip_whitespace(text)
    magnitude = F.translate(text, "$,()-", "").try_cast(data_type)
    is_positive = matches(text, rf"\$?{GROUPED_NUMBER_PATTERN}")
    is_negative = matches(
        text, rf"\({GROUPED_NUMBER_PATTERN}\)|{GROUPED_NUMBER_PATTERN}-"
    )
    return F.when(is_positive, magnitude).when(is_negative, -magnitude)


def total(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into an exact sum, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
