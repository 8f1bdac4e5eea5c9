"""Near-duplicate detection: transitively group documents by the Hamming distance of their SimHash fingerprints."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loadbay.functions.text import column
from loadbay.llm.components import connected_components
from loadbay.llm.pigeonhole import BITS, find_hamming_neighbours
from loadbay.llm.runtime import ship_package, estimate_task_count
from loadbay.operators.joins import salted_join
from loadbay.session import materialize

HASH_SEED = 42
DOCUMENTS_PER_TASK = 4000
SHINGLES_PER_STEP = (1 << 16) - 1


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash fingerprint of a UTF-8 text as a signed integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates. Words are split
    on ASCII whitespace and ASCII-lowercased. A text with fewer than ``shingle_words`` words forms one shingle, and a
    text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are connected components of fingerprints within Hamming distance ``max_distance``; the search is exact.
    Texts are read once and never shuffled, and fingerprints are deduplicated before the search. Null and blank texts
    have fingerprint zero and are matched normally. Duplicate rows are preserved. Rows with null ids are also matched,
    and a group containing only null ids has a null ``component_id``.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    ship_package(docs.sparkSession)

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
        )

    text = column(text_column).cast("string").cast("binary")
    hashed_docs = materialize(
        docs.select(
            column(id_column).alias("doc_id"), simhash_udf(text).alias("fingerprint")
        )
    )
    num_partitions = estimate_task_count(docs.sparkSession, hashed_docs.count())
    hashed_docs = hashed_docs.coalesce(num_partitions)
    nodes = materialize(
        hashed_docs.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"))
        .coalesce(num_partitions)
    )
    roots = connected_components(
        find_hamming_neighbours(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    nodes_with_roots = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    nodes_with_roots = materialize(nodes_with_roots.coalesce(num_partitions))
    min_ids = (
        nodes_with_roots.groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
        .coalesce(num_partitions)
    )
    components = (
        salted_join(nodes_with_roots, min_ids, ["root"])
        .select("fingerprint", "component_id")
        .coalesce(num_partitions)
    )
    groups = salted_join(hashed_docs, components, ["fingerprint"]).coalesce(
        num_partitions
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each :func:`find_near_duplicate_groups` group.

    Null ids sort last, and ties are broken by row hash. Exact duplicate rows are deduplicated too.
    Null and blank texts form one group. All columns are preserved regardless of name, and empty input returns no rows.
    """
    doc_key = F.struct(
        column(id_column).isNull().alias("unnamed"),
        column(id_column).alias("id"),
        F.xxhash64(column(text_column)).alias("text_hash"),
    )
    keyed_docs = docs.select(
        doc_key.alias("doc_id"),
        column(text_column).alias("text"),
        F.struct("*").alias("row"),
    )
    groups = find_near_duplicate_groups(keyed_docs, shingle_words, max_distance)
    canonical_ids = groups.select(F.col("component_id").alias("doc_id")).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    unique_docs = keyed_docs.select("doc_id", "row", row_number.alias("copy_no")).where(
        F.col("copy_no") == 1
    )
    canonical_docs = unique_docs.join(canonical_ids, "doc_id", "left_semi").select(
        "row.*"
    )
    return canonical_docs.coalesce(
        estimate_task_count(docs.sparkSession, docs.count(), DOCUMENTS_PER_TASK)
    )
