"""Tests for sequence packing: differencing against a reference implementation, and lossless token ID round trips."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadbay.llm import queries
from loadbay.llm.differencing import balance, partition_into_windows
from loadbay.llm.packing import Piece, pack_documents, pack_pool, build_padded_sequences
from loadbay.llm.runtime import resolve_tokenizer_path
from loadbay.llm.word_memo import WordCache
from loadbay.llm.word_tokenizer import WordTokenizer
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, prose


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return resolve_tokenizer_path(queries.PACKING_VOCABULARY)


def reference_differencing(sizes: list[int], num_bins: int) -> list[int]:
    partitions = [[size] + [0] * (num_bins - 1) for size in sizes]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda sums: max(sums) - min(sums)
        )
        partitions.append(
            [a + b for a, b in zip(sorted(first), sorted(second, reverse=True))]
        )
    return sorted(filter(None, partitions[0]))


def test_differencing_matches_textbook_example():
    assert sorted(total for total, _ in balance([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(total for total, _ in balance([8, 7, 6, 5, 4], 3)) == [8, 11, 11]


@pytest.mark.parametrize("count", [1, 2, 5, 17, 80])
def test_sparse_differencing_matches_dense_reference(count):
    sizes = random.Random(count).sample(range(1, 10**9), 60)
    assert sorted(
        total for total, _ in balance(sizes, count)
    ) == reference_differencing(sizes, count)


@given(st.lists(st.integers(1, 50), max_size=60))
def test_windows_contain_each_item_once_within_capacity(sizes):
    windows = partition_into_windows(sizes, 50)
    assert sorted(item for items in windows for item in items) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in items) <= 50 for items in windows)


def test_lower_max_padding_reduces_window_count():
    pool = [Piece(0, i, 1100, 0, bytes(4400)) for i in range(300)]
    assert len(pack_pool(pool, 2048, max_padding=1)) == 300
    assert len(pack_pool(pool, 2048, max_padding=0.01)) <= 164


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    word_tokenizer = WordTokenizer(Path(resolve_tokenizer_path(name)).read_text())
    fragments = st.sampled_from(
        [
            *"aZéÉßİΣ7 \t\n\x1c\x85\xa0'.,<|>_\u0301\u0338森",
            "'s",
            "'LL",
            "<|endoftext|>",
            "Word",
        ]
    )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(fragments).map("".join)
            | st.text()
            | st.sampled_from(EDGE_CASE_TEXTS[1:-1]),
            min_size=1,
        )
    )
    @example([f"a{chr(code_point)}." for code_point in range(0x250)])
    def assert_encodings_match(texts):
        encoded = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in word_tokenizer.encode(pa.array(texts))
        ]
        assert encoded == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_encodings_match()


def test_full_cache_retains_oldest_and_in_use_words():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or list(map(len, words)),
        pa.int32(),
        capacity=2,
    )
    batches = (["a", "bb", "a"], ["ccc"], ["a", "bb", "ccc"])
    assert [cache.of(pa.array(words)).to_pylist() for words in batches] == [
        [1, 2, 1],
        [3],
        [1, 2, 3],
    ]
    assert cache_misses == ["a", "bb", "ccc", "bb"]


def test_edge_case_rows_round_trip_through_contiguous_sequences(spark, vocabulary):
    rows = [*EDGE_CASE_ROWS, *((i, prose(i, i)) for i in range(60))]
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )
    pieces_df = pack_documents(
        documents(spark, rows), vocabulary, end_id=1, capacity=64
    )
    actual, sequences = Counter(), defaultdict(bytes)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.offset):
        assert (
            4 * piece.offset == len(sequences[piece.sequence_id])
            and 4 * piece.length == len(piece.ids) > 0
        )
        sequences[piece.sequence_id] += piece.ids
        ids = enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
        actual.update(
            (piece.doc_id, piece.doc_tokens, position, token) for position, token in ids
        )
    assert actual == expected
    padded = {
        row.sequence_id: row.ids
        for row in build_padded_sequences(pieces_df, pad_id=0, capacity=64).collect()
    }
    assert padded == {
        sequence_id: ids.ljust(256, b"\0") for sequence_id, ids in sequences.items()
    }


def test_packing_is_independent_of_row_order(spark, vocabulary):
    rows = [(i, prose(i, i)) for i in range(50)]
    forward_df, reversed_df = (
        pack_documents(documents(spark, data), vocabulary, 1, 64)
        for data in (rows, rows[::-1])
    )
    assert collect_rows(forward_df) == collect_rows(reversed_df)


def test_sequence_ids_are_unique_across_tasks(spark, vocabulary, monkeypatch):
    monkeypatch.setattr("loadbay.llm.packing.SLICE_BYTES", 100)
    docs_df = documents(spark, [(i, prose(i, 20)) for i in range(40)], partitions=4)
    pieces = pack_documents(docs_df, vocabulary, 1, 64).coalesce(1).collect()
    assert len({piece.sequence_id >> 32 for piece in pieces}) == 4
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, 1).collect() == []


def test_packs_corpus_with_low_padding_and_no_shuffle(spark, data_root, vocabulary):
    manifest_df = queries.packed_pieces(spark, str(data_root / "sf0.01"))
    assert "Exchange" not in get_physical_plan(manifest_df)
    pieces = manifest_df.collect()
    corpus = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    encodings = Tokenizer.from_file(vocabulary).encode_batch(
        corpus["text"], add_special_tokens=False
    )
    ids = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(corpus["doc_id"], encodings)
    }
    assert all(
        zlib.crc32(ids[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32
        for p in pieces
    )
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens > 0.985 * 2048 * len({piece.sequence_id for piece in pieces})
