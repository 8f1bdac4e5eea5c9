"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway differencing."""

import math
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.arrays import iter_text_slices
from loadbay.llm.differencing import balance, partition_into_windows
from loadbay.llm.runtime import count_blocks, select_id_and_text, ship_package
from loadbay.llm.word_tokenizer import ID_BYTES, WordTokenizer, shared_tokenizer

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
SEQUENCES_PER_PARTITION = 1 << 32
SLICE_BYTES = 5 << 20
POOL_WINDOWS = 512
MAX_TRIMS = 4
MIN_DOCS_PER_PARTITION = 100
SIZE_PROBE_ROWS = 100_000


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    partition: int
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return self._replace(
            start=self.start + start, ids=self.ids[start * ID_BYTES : end * ID_BYTES]
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack each document's token ids, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``length`` tokens from position ``start`` of ``doc_id`` (``doc_tokens`` long in total),
    placed at ``offset`` in ``sequence_id``. ``ids`` stores them as little-endian uint32 values. Every token belongs to
    exactly one piece. A document is split only if it exceeds ``capacity`` or to reduce padding to ``max_padding``;
    with ``max_padding=1``, documents that fit in a sequence are never split.

    No shuffle is needed: small partitions are coalesced, then each task packs its own documents one bounded pool at a
    time. Documents are processed in a deterministic order, so a retried task builds the same sequences.

    Null or empty text produces only ``end_id``. Duplicate rows are each packed, and null ids are passed through.
    Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    ship_package(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _iter_pieces(
            batches, shared_tokenizer(tokenizer_broadcast.value), end_id, capacity
        )
        num_sequences = 0
        for pool in _iter_pools(pieces, POOL_WINDOWS * capacity):
            sequences = pack_pool(pool, capacity, max_padding)
            yield _sequences_to_batch(
                sequences, pool[0].partition * SEQUENCES_PER_PARTITION + num_sequences
            )
            num_sequences += len(sequences)

    texts = select_id_and_text(docs, id_column, text_column)
    coalesced = texts.coalesce(_estimate_max_partitions(texts))
    sorted_texts = coalesced.sortWithinPartitions("doc_id", "text").withColumn(
        "partition", F.spark_partition_id()
    )
    return sorted_texts.mapInArrow(pack_partition, PIECE_SCHEMA)


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Group :func:`pack_documents` output by sequence, with ``ids`` padded to ``capacity`` and piece ``lengths``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(concatenated_ids, capacity * ID_BYTES, padding)
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def pack_pool(
    pool: list[Piece], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Bin-pack pieces into sequences, splitting pieces and retrying while padding exceeds ``max_padding``.

    Each retry balances the pieces over the minimum number of sequences and splits off the overflow. This creates the
    small items that differencing needs to balance the sums.
    """
    full_sequences = [[piece] for piece in pool if piece.length == capacity]
    pieces = [piece for piece in pool if piece.length < capacity]
    min_windows = math.ceil(sum(piece.length for piece in pieces) / capacity)
    max_windows = (
        (len(full_sequences) + min_windows) / (1 - max_padding) - len(full_sequences)
        if max_padding < 1
        else math.inf
    )
    for attempt in range(MAX_TRIMS + 1):
        sizes = [piece.length for piece in pieces]
        if (
            windows := partition_into_windows(
                sizes, capacity, max_windows if attempt < MAX_TRIMS else math.inf
            )
        ) is not None:
            break
        for total, indices in balance(sizes, min_windows):
            overflow = total - capacity
            if splittable := [i for i in indices if sizes[i] > overflow > 0]:
                i = min(splittable, key=sizes.__getitem__)
                pieces.append(pieces[i].part(sizes[i] - overflow, sizes[i]))
                pieces[i] = pieces[i].part(0, sizes[i] - overflow)
    return full_sequences + [
        [pieces[i] for i in sorted(indices)] for indices in windows
    ]


def _estimate_max_partitions(texts: DataFrame) -> int:
    """Estimate a partition limit, since each partition may waste a sequence. Only small tables are scanned for size."""
    row_count = texts.count()
    return (
        row_count // MIN_DOCS_PER_PARTITION
        if row_count > SIZE_PROBE_ROWS
        else count_blocks(texts, F.octet_length("text"), SLICE_BYTES)
    )


def _iter_pieces(
    batches: Iterable[pa.RecordBatch],
    tokenizer: WordTokenizer,
    end_id: int,
    capacity: int,
) -> Iterator[Piece]:
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in batches:
        encoded = (
            ids + eos_bytes
            for texts in iter_text_slices(batch["text"], SLICE_BYTES)
            for ids in tokenizer.encode(texts)
        )
        for partition, doc_id, ids in zip(
            batch["partition"].to_pylist(), batch["doc_id"].to_pylist(), encoded
        ):
            document = Piece(partition, doc_id, len(ids) // ID_BYTES, 0, ids)
            for start in range(0, document.length, capacity):
                yield document.part(start, start + capacity)


def _iter_pools(pieces: Iterable[Piece], max_tokens: int) -> Iterator[list[Piece]]:
    pool, token_count = [], 0
    for piece in pieces:
        if token_count + piece.length > max_tokens:
            yield pool
            pool, token_count = [], 0
        pool.append(piece)
        token_count += piece.length
    if pool:
        yield pool


def _sequences_to_batch(
    sequences: list[list[Piece]], first_sequence_id: int
) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in enumerate(sequences, first_sequence_id):
        offset = 0
        for piece in pieces:
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                    piece.ids,
                )
            )
            offset += piece.length
    *int_columns, ids = zip(*rows)
    columns = [
        *(pa.array(values, pa.int64()) for values in int_columns),
        pa.array(ids, pa.binary()),
    ]
    return pa.record_batch(
        columns,
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
    )
