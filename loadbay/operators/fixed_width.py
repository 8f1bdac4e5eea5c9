"""Parse fixed-width lines into fields.

A field is the substring between its start and end positions, truncated at the end of the line and trimmed of spaces.
Indexing by character rescans the line from the start for every field. Lines with only single-byte characters (the
common case) are therefore sliced by byte offset, which gives the same values several times faster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.errors import LayoutError
from loadbay.functions.csv_fields import field_names
from loadbay.functions.text import column, quoted
from loadbay.functions.values import try_cast_value
from loadbay.operators.conform import unparseable_column_names
from loadbay.operators.evaluation import with_projection_barrier
from loadbay.operators.joins import join_lookup
from loadbay.session import collect_or_checkpoint
from loadbay.specs.layout import Layout

# SQL templates for decoding a field's bytes. In UTF-8, a field whose boundary splits a multi-byte character is null.
BYTE_DECODERS = {
    "utf-8": "try_validate_utf8(cast({} AS string))",
    "iso-8859-1": "decode({}, 'ISO-8859-1')",
}


def parse_fixed_width(
    lines: DataFrame,
    layout: Layout,
    keep: Sequence[str] = (),
    byte_encoding: str | None = None,
) -> DataFrame:
    """Return one row per line, with the ``keep`` columns followed by one string column per field.

    If ``byte_encoding`` is set, positions are measured in bytes of that encoding instead of characters.
    """
    conflicting_names = [name for name in layout.names if name.lower() in keep]
    if conflicting_names:
        raise LayoutError(f"this load adds its own columns named {conflicting_names}")
    if byte_encoding is None:
        field_exprs = [
            _substring_sql(field.start, field.width) for field in layout.fields
        ]
    elif decoder := BYTE_DECODERS.get(byte_encoding.lower()):
        field_exprs = [
            decoder.format(f"substring(line_bytes, {field.start}, {field.width})")
            for field in layout.fields
        ]
    else:
        raise ValueError(f"byte_encoding must be one of {list(BYTE_DECODERS)}")
    parsed = _with_line_lengths(lines).selectExpr(
        *map(quoted, keep), *[f"trim({expr})" for expr in field_exprs]
    )
    return parsed.toDF(*keep, *layout.names)


def parse_non_empty_records(
    lines: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`parse_fixed_width`, but convert empty strings to null and drop rows whose fields are all null."""
    fields = field_names(len(layout.fields))
    return (
        with_projection_barrier(
            parse_fixed_width(lines, layout, keep).toDF(*keep, *fields)
        )
        .selectExpr(
            *map(quoted, keep),
            *[f"if({field} = '', NULL, {field}) AS {field}" for field in fields],
        )
        .where(f"coalesce({', '.join(fields)}) IS NOT NULL")
        .toDF(*keep, *layout.names)
    )


def typed_records(
    lines: DataFrame, layout: Layout, types: dict[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`parse_non_empty_records` and cast the fields in ``types``, listing failures in ``bad_fields``."""
    cast_cols = {
        name: try_cast_value(column(name), data_type)
        for name, data_type in types.items()
    }
    return (
        parse_non_empty_records(lines, layout, keep)
        .withColumn("bad_fields", unparseable_column_names(types))
        .withColumns(cast_cols)
    )


def find_unparseable_lines(
    lines: DataFrame, layout: Layout, types: dict[str, str]
) -> DataFrame:
    """Return the lines in which a field fails to cast. Only the fields in ``types`` are parsed."""
    if not types:
        return lines.limit(0)
    parsed = parse_non_empty_records(lines, layout.only(*types), lines.columns)
    return parsed.where(unparseable_column_names(types).isNotNull()).select(
        lines.columns
    )


def parse_all_files(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Parse lines from multiple files into a ``field_values`` array, using each file's own layout.

    ``feeds`` has one row per ``table_name`` and ``file_id`` with the columns of a valid layout. Layouts are joined as
    data, so a single scan and query plan handle any number of feeds.
    """
    values_expr = (
        f"transform(starts, (start, i) -> trim({_substring_sql('start', 'widths[i]')}))"
    )
    positions = feeds.select("table_name", "file_id", "starts", "widths")
    lines_with_layout = with_projection_barrier(
        _with_line_lengths(
            join_lookup(lines, collect_or_checkpoint(positions), ["file_id"])
        ),
        "line_bytes",
        "single_bytes",
    )
    return lines_with_layout.selectExpr(
        "table_name", "file_id", "line_no", f"{values_expr} AS field_values"
    )


def audit_lines(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count, per feed and file, the lines that do not match the layout or contain text outside its fields."""
    feeds = collect_or_checkpoint(
        feeds.select("table_name", "file_id", "record_width", "gaps")
    )
    has_gap_text = (
        f"exists(gaps, gap -> trim({_substring_sql('gap.start', 'gap.width')}) != '')"
    )
    has_trailing_text = "line_length > record_width AND trim(substring(line_text, record_width + 1)) != ''"
    count_conditions = {
        "line_count": "true",
        "blank_lines": "blank",
        "short_lines": "NOT blank AND line_length < record_width",
        "exact_lines": "NOT blank AND line_length = record_width",
        "long_lines": "NOT blank AND line_length > record_width",
        "non_ascii_lines": "NOT single_bytes",
        "unread_lines": "unread",
    }
    counts = (
        _with_line_lengths(join_lookup(lines, feeds, ["file_id"]))
        .selectExpr(
            "*",
            "ltrim(line_text) = '' AS blank",
            f"{has_trailing_text} OR {has_gap_text} AS unread",
        )
        .groupBy("table_name", "file_id")
        .agg(
            *[
                F.expr(f"count_if({condition})").alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    return (
        feeds.drop("gaps")
        .join(counts, ["table_name", "file_id"], "left")
        .fillna(0, list(count_conditions))
    )


def profile_fields(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compute summary statistics for each field of each feed. Equal values are pre-aggregated before the shuffle."""
    feeds = collect_or_checkpoint(
        feeds.select("table_name", "file_id", "names", "starts", "widths")
    )
    value, frequency = F.col("value"), F.col("count")
    non_empty_value = F.when(value != "", value)
    metrics = {
        "value_count": F.sum(frequency),
        "empty_count": F.sum(F.when(value == "", frequency).otherwise(0)),
        "distinct_count": F.count(non_empty_value),
        "digit_count": F.sum(
            F.when(value.rlike(r"\A[0-9]++\z"), frequency).otherwise(0)
        ),
        "max_length": F.max(F.length(value)),
        "min_value": F.min(non_empty_value),
        "max_value": F.max(non_empty_value),
    }
    return (
        _with_line_lengths(join_lookup(lines, feeds, ["file_id"]))
        .select("*", F.posexplode("names").alias("i", "field_name"))
        .groupBy(
            "table_name",
            "field_name",
            F.expr(f"trim({_substring_sql('starts[i]', 'widths[i]')})").alias("value"),
        )
        .count()
        .groupBy("table_name", "field_name")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )


def _with_line_lengths(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*",
        "cast(line_text AS binary) AS line_bytes",
        "length(line_text) AS line_length",
        "length(line_text) = octet_length(line_text) AS single_bytes",
    )


def _substring_sql(start: int | str, width: int | str) -> str:
    """Build the SQL for a substring of a line. Requires the columns added by :func:`_with_line_lengths`."""
    byte_substring = f"cast(substring(line_bytes, {start}, {width}) AS string)"
    return f"if(single_bytes, {byte_substring}, substring(line_text, {start}, {width}))"
