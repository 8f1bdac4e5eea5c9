"""Sharded inverted index. Each shard is built by the task that reads its documents and stored as a single row."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.arrays import sizes_to_offsets, run_start_mask, iter_text_slices
from loadbay.llm.runtime import select_id_and_text, ship_package
from loadbay.session import materialize

SHARD_SCHEMA = (
    "doc_count bigint, term_total bigint, doc_ids binary, doc_lengths binary, "
    "terms array<string>, list_sizes binary, postings binary, frequencies binary"
)
SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
SHARD_BYTES = 32 << 20
SLICE_BYTES = 1 << 20
DOC_BITS = 16


def build_index(
    docs: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build and checkpoint the index without a shuffle, with about ``shard_bytes`` of text per shard.

    For each of a shard's ``terms``, ``list_sizes`` gives its number of entries in ``postings`` (ascending shard-local
    document indices) and ``frequencies``. Null text is treated as an empty document, duplicate rows are indexed
    separately, and rows with a null ID are dropped.
    """
    ship_package(docs.sparkSession)

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_shard_index, _batch_into_shards(batches, shard_bytes))

    texts_df = select_id_and_text(docs, id_column, text_column).where(
        F.col("doc_id").isNotNull()
    )
    return materialize(texts_df.mapInArrow(index_partition, SHARD_SCHEMA))


def tokenize_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, the term ID of every token in order, and the token count of each text.

    A term is a lowercased run of letters, marks and digits. Words are deduplicated before being split into terms.
    """
    words = pc.ascii_split_whitespace(texts)
    encoded_words = words.values.dictionary_encode()
    normalized = pc.utf8_lower(encoded_words.dictionary)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
    normalized = pc.replace_with_mask(
        normalized,
        has_non_alpha,
        pc.replace_substring_regex(
            normalized.filter(has_non_alpha), SEPARATOR_PATTERN, " "
        ),
    )
    word_parts = pc.split_pattern(normalized, " ")
    is_non_empty = pc.binary_length(word_parts.values).to_numpy() > 0
    terms = word_parts.values.filter(is_non_empty).dictionary_encode()
    term_ids_by_word = pa.ListArray.from_arrays(
        sizes_to_offsets(is_non_empty)[word_parts.offsets.to_numpy()].astype(np.int32),
        terms.indices,
    )
    term_ids = term_ids_by_word.take(encoded_words.indices)
    return (
        terms.dictionary,
        term_ids.values.to_numpy(),
        np.diff(term_ids.offsets.to_numpy()[words.offsets.to_numpy()]),
    )


def stored(shard: pa.RecordBatch, column_name: str, dtype: str) -> np.ndarray:
    """Return a zero-copy NumPy view of a shard's binary column."""
    return np.frombuffer(shard[column_name][0].as_buffer(), dtype)


def _batch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes, buffered_rows = [], 0, 0
    for batch in batches:
        for offset in range(0, len(batch), 1 << DOC_BITS):
            for texts in iter_text_slices(
                batch["text"][offset : offset + (1 << DOC_BITS)],
                min(SLICE_BYTES, shard_bytes),
            ):
                if (
                    buffered_bytes >= shard_bytes
                    or buffered_rows + len(texts) > 1 << DOC_BITS
                ):
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes, buffered_rows = [], 0, 0
                buffer.append(batch.slice(offset, len(texts)))
                offset = offset + len(texts)
                buffered_bytes = buffered_bytes + texts.nbytes
                buffered_rows = buffered_rows + len(texts)
    if buffer:
        yield pa.concat_batches(buffer)


def _build_shard_index(docs: pa.RecordBatch) -> pa.RecordBatch:
    terms, term_ids, doc_lengths = tokenize_texts(docs["text"])
    term_doc_keys = term_ids.astype(np.int64)
    term_doc_keys <<= DOC_BITS
    term_doc_keys |= np.repeat(np.arange(len(docs), dtype=np.int32), doc_lengths)
    term_doc_keys.sort()
    run_starts = np.flatnonzero(run_start_mask(term_doc_keys))
    frequencies = np.diff(run_starts, append=len(term_doc_keys)).astype("<u4")
    term_doc_keys = term_doc_keys[run_starts]
    return pa.record_batch(
        {
            "doc_count": [len(docs)],
            "term_total": [len(term_ids)],
            "doc_ids": [docs["doc_id"].to_numpy().astype("<i8").tobytes()],
            "doc_lengths": [doc_lengths.astype("<u4").tobytes()],
            "terms": pa.ListArray.from_arrays([0, len(terms)], terms),
            "list_sizes": [
                np.bincount(term_doc_keys >> DOC_BITS, minlength=len(terms))
                .astype("<u4")
                .tobytes()
            ],
            "postings": [term_doc_keys.astype("<u2").tobytes()],
            "frequencies": [frequencies.tobytes()],
        }
    )
