"""Detect credentials in text and distinguish live secrets from examples by ownership, using only Spark SQL.

Regex patterns find candidates, then the distinct repositories and owners of each hash are counted across the corpus.
A value with many owners was likely copied from documentation; a random-looking value with few is probably live.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.text import column
from loadbay.llm.runtime import estimate_task_count, text_or_empty
from loadbay.operators.joins import join_lookup
from loadbay.session import materialize

EXAMPLE, LIVE, WEAK = "example", "live", "weak"
FINDING_COLUMNS = "doc_id text_hash kind start value_start end secret_hash owners repositories verdict".split()
REDACTED = "[REDACTED]"
MIN_RANDOM_CHARACTERS = 8


@dataclass(frozen=True)
class SecretKind:
    """A detection rule for one kind of secret.

    Capture group ``value_group`` holds the secret. It must end the match and have at least ``min_length`` characters.
    Matches of base kinds are always reported; other matches are reported only when classified as live.
    """

    name: str
    pattern: str
    min_length: int
    value_group: int = 0
    base: bool = True


# Password and key assignments, cloud access key ids, long hexadecimal strings, and bare tokens that mix uppercase
# letters, lowercase letters and digits.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_KINDS = (
    SecretKind("assign", ASSIGNMENT_PATTERN, 8, value_group=2),
    SecretKind("access", r"AKIA[A-Z0-9]{12,}", 16),
    SecretKind("hex", r"[0-9a-f]{32,}", 32),
    SecretKind(
        "owned",
        r"(?<![\w-])(?=[\w-]{20})(?=[\w-]*\d)(?=[\w-]+[A-Z])(?=[\w-]*[a-z])[\w-]+",
        20,
        base=False,
    ),
)
BASE_KINDS = [kind.name for kind in SECRET_KINDS if kind.base]

# Substrings that identify a value as a placeholder.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxx"


def find_secrets(
    docs: DataFrame,
    owner_column: str = "source",
    repository_column: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per detected secret, containing its hash but not its value.

    ``kind``, ``start`` and ``end`` describe the match, and the value begins at ``value_start``. Offsets are zero-based
    code points, and ``end`` is exclusive. ``owners`` and ``repositories`` are distinct counts per ``secret_hash``.
    ``verdict`` is ``example`` if both reach their thresholds, else ``live`` if the value looks random, else ``weak``.

    Documents are keyed by ``doc_id`` and ``text_hash``, so duplicate rows are reported once and null ids are valid.
    Null text is treated as empty. Null owners count as one owner, and an owner's null repositories as one repository.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        *_document_key_columns(id_column, text_column),
        column(owner_column).alias("owner"),
        column(repository_column).alias("repository"),
        text_or_empty(text_column).alias("text"),
    )
    matches = materialize(_extract_matches(texts))
    num_partitions = estimate_task_count(docs.sparkSession, matches.count())
    ownership_counts = (
        matches.where(F.col("secret_hash").isNotNull())
        .select("secret_hash", "owner", "repository")
        .distinct()
        .groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    # Most values occur in a single repository and can be left out of the lookup table.
    shared_secrets = ownership_counts.where(F.col("repositories") > 1).coalesce(
        num_partitions
    )
    candidates = join_lookup(
        _locate_candidates(matches), shared_secrets, ["secret_hash"], "left"
    )
    is_example = (F.col("owners") >= example_owners) & (
        F.col("repositories") >= example_repositories
    )
    return materialize(
        candidates.fillna(1, ["owners", "repositories"])
        .withColumn(
            "verdict",
            F.when(is_example, EXAMPLE)
            .when(F.col("looks_random"), LIVE)
            .otherwise(WEAK),
        )
        .where(F.col("kind").isin(BASE_KINDS) | (F.col("verdict") == LIVE))
        .select(FINDING_COLUMNS)
        .coalesce(num_partitions)
    )


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct with a ``findings`` array sorted by start, then kind."""
    kind_index = F.array_position(
        F.lit([kind.name for kind in SECRET_KINDS]), F.col("kind")
    ).alias("kind_no")
    finding = F.struct("start", kind_index, "kind", "value_start", "end", "verdict")
    findings_by_doc = findings.groupBy(
        F.struct("doc_id", "text_hash").alias("document")
    ).agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    keyed_docs = docs.select(
        F.struct(*_document_key_columns(id_column, text_column)).alias("document"),
        F.struct("*").alias("row"),
    )
    num_partitions = estimate_task_count(docs.sparkSession, findings.count())
    joined = join_lookup(
        keyed_docs, findings_by_doc.coalesce(num_partitions), ["document"], "left"
    )
    return joined.select("row", F.coalesce("findings", F.array()).alias("findings"))


def redact(
    docs: DataFrame,
    findings: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each finding's value in ``docs`` with ``[REDACTED]``, merging overlapping values into one marker.

    All rows and columns are preserved, and ``length_column`` is updated for redacted texts. Rows without findings,
    including those with null text, are unchanged.
    """
    text = F.col("row")[text_column]
    utf8_text = F.make_valid_utf8(text)
    spans = F.sort_array(
        F.transform(
            "findings", lambda finding: F.struct(finding.value_start, finding.end)
        )
    )

    def make_state(prefix: Column, end: Column) -> Column:
        return F.struct(prefix.alias("done"), end.alias("end"))

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substring(utf8_text, acc.end + 1, span.value_start - acc.end)
        extended_prefix = F.concat(acc.done, gap, F.lit(REDACTED))
        prefix = F.when(span.value_start < acc.end, acc.done).otherwise(extended_prefix)
        return make_state(prefix, F.greatest(acc.end, span.end))

    redacted_text = F.aggregate(
        spans,
        make_state(F.lit(""), F.lit(0)),
        redact_span,
        lambda acc: F.concat(acc.done, F.substr(utf8_text, acc.end + 1)),
    )
    updates = {text_column: redacted_text, length_column: F.length(redacted_text)}

    def update_column(name: str) -> Column:
        original = F.col("row")[name]
        return (
            F.when(F.size("findings") > 0, updates[name]).otherwise(original)
            if name in updates
            else original
        )

    return (
        with_findings(docs, findings, id_column, text_column)
        .select(*map(update_column, docs.columns))
        .toDF(*docs.columns)
    )


def _document_key_columns(id_column: str, text_column: str) -> list[Column]:
    return [
        column(id_column).alias("doc_id"),
        F.xxhash64(column(text_column)).alias("text_hash"),
    ]


def _extract_matches(texts: DataFrame) -> DataFrame:
    """Return one row per match, in order, with a null ``secret_hash`` if the value is too short.

    ``advance`` is the distance from the end of the previous match of the same kind to the end of this one.
    """
    value = F.col("value")
    looks_random = (
        value.rlike("[0-9]|[a-z][A-Z]|^AKIA")
        & (F.size(F.array_distinct(F.split(value, ""))) >= MIN_RANDOM_CHARACTERS)
        & ~value.rlike(PLACEHOLDER_PATTERN)
    )
    doc_columns = ["doc_id", "text_hash", "owner", "repository"]
    return texts.select(
        *doc_columns, F.inline(F.concat(*map(_extract_kind_matches, SECRET_KINDS)))
    ).select(
        *doc_columns,
        "kind",
        "match_no",
        "advance",
        "length",
        F.length(value).alias("value_length"),
        F.unhex(F.sha2(value, 256)).alias("secret_hash"),
        looks_random.alias("looks_random"),
    )


def _extract_kind_matches(kind: SecretKind) -> Column:
    """Return an array of match structs for one kind of secret.

    Offsets are derived from the gaps between matches. Only the few texts that match are rescanned for those gaps.
    """
    text, pattern = F.col("text"), F.lit(kind.pattern)
    parts = F.arrays_zip(
        F.split(text, kind.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, kind.value_group).alias("value"),
    )

    def build_match(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(kind.name).alias("kind"),
            index.alias("match_no"),
            (F.length(part.gap) + F.length(part.match)).alias("advance"),
            F.length(part.match).alias("length"),
            F.when(F.length(part.value) >= kind.min_length, part.value).alias("value"),
        )

    matches = F.transform(
        F.filter(parts, lambda part: part.match.isNotNull()), build_match
    )
    return F.when(text.rlike(kind.pattern), matches).otherwise(F.array())


def _locate_candidates(matches: DataFrame) -> DataFrame:
    """Compute candidate offsets and drop non-base matches that are contained in a base match."""
    doc_window = Window.partitionBy("doc_id", "text_hash")
    running_window = Window.partitionBy("doc_id", "text_hash", "kind").orderBy(
        "match_no"
    )
    end = F.col("end")
    is_base = F.col("kind").isin(BASE_KINDS)
    return (
        matches.drop("owner", "repository")
        .distinct()
        .repartition("doc_id", "text_hash")
        .withColumn("end", F.sum("advance").over(running_window).cast("int"))
        .where(F.col("secret_hash").isNotNull())
        .withColumns(
            {"start": end - F.col("length"), "value_start": end - F.col("value_length")}
        )
        .withColumn(
            "base_end",
            F.max(F.when(is_base, end).otherwise(0)).over(doc_window.orderBy("start")),
        )
        .where(is_base | (end > F.col("base_end")))
    )
