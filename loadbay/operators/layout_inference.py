"""Infer the fields of fixed-width files from their contents.

One pass counts adjacent character pairs per file and position. The counts reveal field boundaries: the end of padding,
dates, Y/N flags, digit-to-letter transitions, and drops in mutual information between adjacent characters. Adjacent
fields that are both completely filled with random digits cannot be distinguished and are inferred as a single field.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadbay.operators.joins import join_lookup
from loadbay.session import collect_or_checkpoint

# Patterns found in a smaller fraction of lines are treated as noise, such as control lines and misaligned records.
NOISE_THRESHOLD = 0.02

# Each metric is the fraction of lines in which the previous and current characters at a position meet the condition.
CHAR_PAIR_METRICS = {
    "reached": "true",
    "filled": "this != ' '",
    "numeric": "contains('0123456789+-.,', this)",
    "flags": "this IN ('Y', 'N')",
    "after_space": "prior = ' ' AND this != ' '",
    "dashes": "prior BETWEEN '0' AND '9' AND this = '-'",
    "points": "this = '.'",
    "in_word": "prior >= 'A' AND this BETWEEN 'a' AND 'z'",
}

# Normalized mutual information of adjacent characters is at least TIED within a low-cardinality code and at most UNTIED
# across a field boundary. Positions with entropy below MIN_ENTROPY (in nats) are near-constant and carry no signal.
TIED, UNTIED, MIN_ENTROPY = 0.5, 0.2, 0.3

# An integer that always has more digits than this is treated as an identifier that fills its field, not a quantity.
MAX_QUANTITY_DIGITS = 2

DATE_WIDTH = len("yyyy-MM-dd")


def infer_fields(lines: DataFrame) -> DataFrame:
    """Return one row per ``file_id`` and inferred field, with its positions, likely ``kind`` and start ``evidence``.

    ``counts_bytes`` marks files padded by UTF-8 byte length; their positions are in bytes. Unused positions are treated
    as padding of the next field if it is right-aligned, or else of the previous field if it is left-aligned. Text
    outside all fields that is too rare to distinguish from noise is returned as a ``sparse`` segment. Window partitions
    hold at most one row per position of a file's longest line.
    """
    lines = lines.where(F.ltrim("line_text") != "")
    length_units = collect_or_checkpoint(_detect_length_units(lines))
    segments = _group_into_segments(
        _position_statistics(
            _count_char_pairs(join_lookup(lines, length_units, ["file_id"]))
        )
    )

    digit_count = F.col("last_position") - F.col("position") + 1
    is_quantity = (F.col("kind") == "number") & (
        F.col("has_point") | (digit_count <= MAX_QUANTITY_DIGITS)
    )
    is_field = ~F.col("sparse")

    def is_padding(offset: int) -> Column:
        return _value_at_offset("sparse", offset) & _value_at_offset(
            "in_record", offset
        )

    has_left_padding = is_field & F.col("right_aligned") & is_padding(-1)
    has_right_padding = (
        is_field
        & F.col("ragged_right")
        & is_padding(1)
        & ~_value_at_offset("right_aligned", 2).eqNullSafe(True)
    )
    is_merged_padding = (
        _value_at_offset("takes_after", -1) | _value_at_offset("takes_before", 1)
    ).eqNullSafe(True)
    start = F.when(F.col("takes_before"), _value_at_offset("position", -1)).when(
        is_field, F.col("position")
    )
    end = F.when(F.col("takes_after"), _value_at_offset("last_position", 1)).when(
        is_field, F.col("last_position")
    )
    fields = (
        segments.withColumn("sparse", F.col("filled_share") <= NOISE_THRESHOLD)
        .withColumn(
            "right_aligned",
            is_field & (F.col("ragged_left") | (is_quantity & ~F.col("ragged_right"))),
        )
        .withColumns(
            {"takes_before": has_left_padding, "takes_after": has_right_padding}
        )
        .withColumn("field_start", start.otherwise(F.col("first_filled")))
        .withColumn("field_end", end.otherwise(F.col("last_filled")))
        .withColumn("is_taken", is_merged_padding)
        .where((F.col("filled_share") > 0) & ~F.col("is_taken"))
        .withColumn("field_no", F.row_number().over(_position_window()))
        .select(
            "file_id",
            "field_no",
            "field_start",
            "field_end",
            "kind",
            "filled_share",
            "sparse",
            "evidence",
        )
    )
    return join_lookup(fields, length_units, ["file_id"])


def compare_with_layouts(
    inferred_fields: DataFrame, feeds: DataFrame, declared_fields: DataFrame
) -> DataFrame:
    """Add to each feed's inferred fields the name and end of the declared field with the same start, if any.

    ``declared_fields`` comes from :func:`loadbay.operators.layouts.validate_layout_fields`, so fields from invalid
    layouts are also matched where possible.
    """
    declared_by_start = declared_fields.groupBy("layout_path", "field_start").agg(
        F.min_by("field_name", "line_no").alias("declared_name"),
        F.min_by("field_end", "line_no").alias("declared_end"),
    )
    return (
        feeds.select("table_name", "file_id", "layout_path")
        .join(inferred_fields, "file_id")
        .join(declared_by_start, ["layout_path", "field_start"], "left")
        .select("table_name", *inferred_fields.columns, "declared_name", "declared_end")
    )


def _detect_length_units(lines: DataFrame) -> DataFrame:
    """Detect whether each file's line lengths are more consistent in bytes than in characters."""
    lengths = F.stack(
        F.lit(2),
        F.lit(False),
        F.length("line_text"),
        F.lit(True),
        F.octet_length("line_text"),
    )
    sort_key = F.struct("agreeing", ~F.col("counts_bytes"))
    return (
        lines.select("file_id", lengths.alias("counts_bytes", "length"))
        .groupBy("file_id", "counts_bytes", "length")
        .count()
        .groupBy("file_id", "counts_bytes")
        .agg(F.max("count").alias("agreeing"))
        .groupBy("file_id")
        .agg(F.max_by("counts_bytes", sort_key).alias("counts_bytes"))
    )


def _group_into_segments(position_stats: DataFrame) -> DataFrame:
    """Group each file's positions into segments: fields, runs of unused positions, and positions past the record end."""
    used_position = F.when(
        (F.col("reached") >= 0.5) | (F.col("filled") > NOISE_THRESHOLD),
        F.col("position"),
    )
    kind = (
        F.when(F.max("evidence") == "date_start", "date")
        .when(F.sum("flags") >= 0.95 * F.sum("filled"), "flag")
        .when(F.sum("numeric") >= 0.95 * F.sum("filled"), "number")
        .otherwise("text")
    )
    return (
        position_stats.withColumn(
            "record_width", F.max(used_position).over(Window.partitionBy("file_id"))
        )
        .withColumn("in_record", F.col("position") <= F.col("record_width"))
        .withColumn(
            "date_starts",
            (_share_of_filled_lines("dashes", 4) > 0.5)
            & (_share_of_filled_lines("dashes", 7) > 0.5),
        )
        .withColumn("evidence", _start_evidence())
        .withColumn("stretch", F.count("evidence").over(_position_window()))
        .groupBy("file_id", "stretch")
        .agg(
            F.min("position").alias("position"),
            F.max("position").alias("last_position"),
            F.min(F.when(F.col("filled") > 0, F.col("position"))).alias("first_filled"),
            F.max(F.when(F.col("filled") > 0, F.col("position"))).alias("last_filled"),
            F.bool_or("in_record").alias("in_record"),
            F.max("evidence").alias("evidence"),
            F.max("filled").alias("filled_share"),
            (F.min_by("filled", "position") < 0.9 * F.max("filled")).alias(
                "ragged_left"
            ),
            (F.max_by("filled", "position") < 0.9 * F.max("filled")).alias(
                "ragged_right"
            ),
            (F.sum("points") > 0.5 * F.max("filled")).alias("has_point"),
            kind.alias("kind"),
        )
    )


def _start_evidence() -> Column:
    """Return the reason a field or unused segment starts at a position, or null if none starts there.

    The first matching rule applies. Some rules suppress a boundary inside a date or a word. A code followed by
    uncorrelated digits is treated as the prefix of a number, not as a separate field.
    """
    filled = _value_at_offset("filled")
    prev_filled = _value_at_offset("filled", -1)
    padding_ends = (filled > prev_filled + NOISE_THRESHOLD) & (
        prev_filled
        <= F.coalesce(_value_at_offset("filled", -2), prev_filled) + NOISE_THRESHOLD
    )
    code_begins = _value_at_offset("tie", 1) > TIED
    code_ends = (_value_at_offset("tie", -1) > TIED) & (
        _share_of_filled_lines("numeric") < 0.5
    )
    return (
        F.when(_value_at_offset("date_starts"), "date_start")
        .when(prev_filled.isNull(), "line_start")
        .when(_value_at_offset("date_starts", -DATE_WIDTH), "date_end")
        .when(
            F.bool_or("date_starts").over(
                _position_window().rowsBetween(1 - DATE_WIDTH, -1)
            ),
            None,
        )
        .when(
            (filled > NOISE_THRESHOLD) != (prev_filled > NOISE_THRESHOLD), "blank_edge"
        )
        .when(
            _value_at_offset("in_record") != _value_at_offset("in_record", -1),
            "record_end",
        )
        .when(_share_of_filled_lines("in_word") > 2 * NOISE_THRESHOLD, None)
        .when(
            F.greatest(
                _share_of_filled_lines("flags"), _share_of_filled_lines("flags", -1)
            )
            >= 0.95,
            "flag",
        )
        .when(
            padding_ends & (_value_at_offset("after_space") > NOISE_THRESHOLD),
            "padding_end",
        )
        .when(
            _share_of_filled_lines("numeric", -1) - _share_of_filled_lines("numeric")
            >= 0.8,
            "digits_end",
        )
        .when(
            (_value_at_offset("tie") < UNTIED) & (code_begins | code_ends), "code_edge"
        )
    )


def _share_of_filled_lines(metric: str, offset: int = 0) -> Column:
    """Return a metric ``offset`` positions ahead, as a fraction of the lines that are non-blank at that position."""
    return F.when(
        _value_at_offset("filled", offset) > NOISE_THRESHOLD,
        _value_at_offset(metric, offset) / _value_at_offset("filled", offset),
    )


def _value_at_offset(column_name: str, offset: int = 0) -> Column:
    """Return a column's value ``offset`` rows (positions or segments) ahead in the same file."""
    return (
        F.lead(column_name, offset).over(_position_window())
        if offset
        else F.col(column_name)
    )


def _position_window() -> WindowSpec:
    return Window.partitionBy("file_id").orderBy("position")


def _position_statistics(pair_counts: DataFrame) -> DataFrame:
    """Compute the ``CHAR_PAIR_METRICS`` and ``tie`` for each file and position.

    ``tie`` is the mutual information of the current and previous characters, normalized by the smaller of their
    entropies, over the lines in which neither is a space.
    """
    position_keys = ["file_id", "position"]
    nonblank_count = F.when(
        (F.col("prior") != " ") & (F.col("this") != " "), F.col("lines")
    )
    marginal_counts = {
        f"{char_column}_lines": F.sum(nonblank_count).over(
            Window.partitionBy(*position_keys, char_column)
        )
        for char_column in ("prior", "this")
    }

    def entropy(frequency: Column | str) -> Column:
        return F.log(F.sum(nonblank_count)) - F.sum(
            nonblank_count * F.log(frequency)
        ) / F.sum(nonblank_count)

    smaller_entropy = F.least(entropy("prior_lines"), entropy("this_lines"))
    mutual_info = (
        entropy("prior_lines") + entropy("this_lines") - entropy(nonblank_count)
    )
    normalized_mutual_info = F.when(
        (smaller_entropy > MIN_ENTROPY)
        & (F.sum(nonblank_count) > NOISE_THRESHOLD * F.sum("lines")),
        mutual_info / smaller_entropy,
    )
    metric_counts = [
        F.expr(f"sum(if({condition}, lines, 0)) AS {name}")
        for name, condition in CHAR_PAIR_METRICS.items()
    ]
    line_count = F.max("reached").over(Window.partitionBy("file_id"))
    return (
        pair_counts.repartition(*position_keys)
        .withColumns(marginal_counts)
        .groupBy(*position_keys)
        .agg(normalized_mutual_info.alias("tie"), *metric_counts)
        .withColumns({name: F.col(name) / line_count for name in CHAR_PAIR_METRICS})
    )


def _count_char_pairs(lines: DataFrame) -> DataFrame:
    """Count lines by file, position and character pair (``prior``, ``this``). Lines must not be empty.

    Counting is vectorized over Arrow batches, because one row per character would be a hundred times the input. All
    non-ASCII characters map to one placeholder letter, as does a single space between two words, which is not padding.
    The counting function is self-contained, so this package does not need to be installed on executors.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id in pc.unique(batch["file_id"]):
                file_batch = batch.filter(pc.equal(batch["file_id"], file_id))
                texts = file_batch["line_text"]
                counts_bytes = file_batch["counts_bytes"][0].as_py()
                lengths = (
                    (pc.binary_length if counts_bytes else pc.utf8_length)(texts)
                    .to_numpy()
                    .astype(np.int64)
                )
                line_starts = np.cumsum(lengths) - lengths
                utf8_bytes = np.frombuffer(
                    texts.buffers()[2],
                    np.uint8,
                    pc.sum(pc.binary_length(texts)).as_py(),
                )
                chars = np.minimum(
                    (
                        utf8_bytes
                        if counts_bytes
                        else utf8_bytes[utf8_bytes & 0xC0 != 0x80]
                    ),
                    127,
                )
                is_word_separator = (
                    (chars == ord(" "))
                    & (np.roll(chars, 1) >= ord("a"))
                    & (np.roll(chars, -1) >= ord("A"))
                )
                is_word_separator[line_starts] = is_word_separator[line_starts - 1] = (
                    False
                )
                chars[is_word_separator] = 127
                prev_chars = np.roll(chars, 1).astype(np.uint16)
                prev_chars[line_starts] = ord(" ")
                positions = np.arange(1, len(chars) + 1) - np.repeat(
                    line_starts, lengths
                )
                pairs, counts = pc.value_counts(
                    positions << 16 | (prev_chars << 8 | chars)
                ).flatten()
                yield pa.record_batch(
                    [pa.repeat(file_id, len(pairs)), pairs, counts],
                    ["file_id", "pair", "lines"],
                )

    return (
        lines.select(
            "file_id", "counts_bytes", F.make_valid_utf8("line_text").alias("line_text")
        )
        .mapInArrow(count_pairs, "file_id bigint, pair bigint, lines bigint")
        .groupBy("file_id", "pair")
        .agg(F.sum("lines").alias("lines"))
        .selectExpr(
            "file_id",
            "int(pair >> 16) AS position",
            "chr(pair >> 8) AS prior",
            "chr(pair) AS this",
            "lines",
        )
    )
