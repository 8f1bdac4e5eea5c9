"""Encode documents to SentencePiece token ids using a relational lattice, and decode ids back to text.

Exploding a corpus to one row per word would shuffle several times its size, so documents are hash-partitioned into
blocks instead. Each block requests its distinct words, the lattice segments each word once for all requesting blocks,
and the responses are cogrouped back to the blocks. A frequent word costs one request per block, which avoids hot keys.
"""

import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.arrays import sizes_to_offsets, iter_row_ranges, run_start_mask
from loadbay.llm.lattice import code_points_to_ids, segment_words
from loadbay.llm.piece_vocabulary import PieceVocabulary, shared_vocabulary
from loadbay.llm.runtime import count_blocks, select_id_and_text, ship_package

BLOCK_BYTES = 8 << 20
ROW_OVERHEAD_BYTES = 64
LONGEST_WORD = 256
IDS_PER_STEP = 1 << 19
PACKED_BYTES_PER_STEP = 2 << 20

# Number of blocks that share a set of word buckets. This caps the requests for any one word in a bucket.
BLOCKS_PER_REGION = 1024
BUCKETS_PER_TASK = 4


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, the token ``ids`` of its best segmentation, and a ``round_trip`` flag.

    ``round_trip`` is true if the ids decode to the input, and false for text that the model normalises or has no
    pieces for. The ids match the model's own encoder, unigram or BPE, under the rules documented in ``count_tokens``.
    Very long words are split into lattices of bounded size, at positions that do not affect the segmentation.

    Null or empty text yields no ids. Duplicate rows and rows with null ids are encoded like any other.
    Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model_bytes = Path(model_path).read_bytes()
    broadcast_model = spark.sparkContext.broadcast(model_bytes)
    texts = select_id_and_text(docs, id_column, text_column)
    num_blocks = count_blocks(
        texts, F.octet_length("text") + ROW_OVERHEAD_BYTES, block_bytes
    )
    num_tasks = max(num_blocks, spark.sparkContext.defaultParallelism)
    num_buckets = BUCKETS_PER_TASK * min(num_tasks, BLOCKS_PER_REGION)

    def build_requests(rows: pa.Table) -> pa.Table:
        return _WordBlock(
            rows, shared_vocabulary(broadcast_model.value), num_buckets
        ).requests()

    def assemble_encodings(rows: pa.Table, responses: pa.Table) -> pa.Table:
        vocabulary = shared_vocabulary(broadcast_model.value)
        block = _WordBlock(rows, vocabulary, num_buckets)
        ids = block.ids(responses)
        decoded = pa.chunked_array(map(vocabulary.decode, ids.chunks))
        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "ids": ids,
                "round_trip": pc.equal(decoded, block.texts),
            }
        )

    with_block = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
    )
    compressed = with_block.mapInArrow(
        _compress, "doc_id bigint, block bigint, packed binary"
    )
    requests = compressed.groupBy("block").applyInArrow(
        build_requests, "block bigint, bucket bigint, words string"
    )
    requests = requests.repartition(num_tasks, "bucket")
    segmented = _segment_buckets(requests, shared_vocabulary(model_bytes))
    responses = requests.groupBy("bucket").cogroup(segmented.groupBy("solved_bucket"))
    responses = responses.applyInArrow(
        _resolve_requests, "block bigint, bucket bigint, ids string"
    )
    cogrouped = compressed.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        assemble_encodings, "doc_id bigint, ids array<int>, round_trip boolean"
    ).coalesce(num_tasks)


def decode_pieces(spark: SparkSession, ids: Column, model_path: str) -> Column:
    """Decode an array of token ids to text, as normalised by the model. U+2581 becomes a space.

    Control ids are dropped. Unknown, null and out-of-range ids decode to `` ⁇ ``, and invalid UTF-8 bytes to
    U+FFFD. A null array returns null.
    """
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        row_ranges = iter_row_ranges(id_lists.offsets.to_numpy(), IDS_PER_STEP)
        return pa.concat_arrays(
            [
                shared_vocabulary(broadcast_model.value).decode(id_lists[start:end])
                for start, end in row_ranges
            ]
        )

    return decode(ids)


def _segment_buckets(requests: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Return the ids of each bucket's distinct words, sorted by word. Words and id lists are space-delimited.

    Full request rows are collected so that one shuffle can be reused both here and for the responses.
    """
    grouped = requests.groupBy("bucket").agg(
        F.collect_list(F.struct("block", "words")).alias("requests")
    )
    distinct_words = F.sort_array(
        F.array_distinct(F.split(F.array_join("requests.words", " "), " "))
    )
    words = grouped.select(
        "bucket", F.posexplode(distinct_words).alias("word_no", "word")
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("word_no", "ids")))["ids"]
    segmented = (
        segment_words(words, vocabulary)
        .groupBy("bucket")
        .agg(F.array_join(ordered_ids, " "))
    )
    return segmented.toDF("solved_bucket", "ids")


def _resolve_requests(requests: pa.Table, solved: pa.Table) -> pa.Table:
    """Look up the token ids for each request in a bucket, preserving the request's word order."""
    requested_words = pc.split_pattern(requests["words"].combine_chunks(), " ")
    encoded = requested_words.values.dictionary_encode()
    ids_by_sorted_word = pc.split_pattern(solved["ids"].combine_chunks(), " ").values
    ids = ids_by_sorted_word.take(np.argsort(pc.sort_indices(encoded.dictionary))).take(
        encoded.indices
    )
    joined = pc.binary_join(pa.ListArray.from_arrays(requested_words.offsets, ids), " ")
    return requests.select(["block", "bucket"]).append_column("ids", joined)


class _WordBlock:
    """The words of one block. Requests are sorted by bucket and word, so they do not depend on input row order."""

    def __init__(self, rows: pa.Table, vocabulary: PieceVocabulary, num_buckets: int):
        self._number = rows["block"][0].as_py()
        decompress = zstandard.ZstdDecompressor().decompress
        self.texts = pa.array(
            map(decompress, rows["packed"].to_pylist()), pa.binary()
        ).view(pa.string())
        self._words = vocabulary.words(self.texts, LONGEST_WORD)
        word_bytes = self._words.distinct.view(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(zlib.crc32, word_bytes), np.int64)
        bucket_ids = (
            self._number // BLOCKS_PER_REGION * num_buckets + hashes % num_buckets
        )
        sort_keys = pa.table({"bucket": bucket_ids, "word": self._words.distinct})
        self._order = pc.sort_indices(
            sort_keys, [("bucket", "ascending"), ("word", "ascending")]
        ).to_numpy()
        self._buckets = bucket_ids[self._order]

    def requests(self) -> pa.Table:
        starts = np.flatnonzero(run_start_mask(self._buckets))
        offsets = np.append(starts, len(self._buckets)).astype(np.int32)
        words = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._words.distinct.take(self._order)),
            " ",
        )
        return pa.table(
            {
                "block": np.full(len(starts), self._number),
                "bucket": self._buckets[starts],
                "words": words,
            }
        )

    def ids(self, responses: pa.Table) -> pa.ChunkedArray:
        joined = "".join(
            f"{ids} " for ids in responses.sort_by("bucket")["ids"].to_pylist()
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<i4")
        ends = np.flatnonzero(code_points == ord(" "))
        offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
        ids_by_word = pa.ListArray.from_arrays(
            offsets, code_points_to_ids(code_points[code_points != ord(" ")])
        ).take(np.argsort(self._order))
        chunks = []
        for start, end in iter_row_ranges(self._words.offsets, IDS_PER_STEP):
            word_offsets = self._words.offsets[start : end + 1]
            ordered_ids = ids_by_word.take(
                self._words.numbers[word_offsets[0] : word_offsets[-1]]
            )
            text_offsets = ordered_ids.offsets.take(word_offsets - word_offsets[0])
            chunks.append(pa.ListArray.from_arrays(text_offsets, ordered_ids.values))
        return pa.chunked_array(chunks)


def _compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the text column with zstd. Spark's shuffle codec favours speed and leaves prose about 50% larger."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        for start, end in iter_row_ranges(
            sizes_to_offsets(pc.binary_length(batch["text"])), PACKED_BYTES_PER_STEP
        ):
            compressed = pa.array(
                map(compress, batch["text"][start:end].cast(pa.binary()).to_pylist()),
                pa.binary(),
            )
            yield batch[start:end].drop_columns("text").append_column(
                "packed", compressed
            )
