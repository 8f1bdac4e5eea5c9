"""Tests for piece encoding and token counts, using round trips and SentencePiece's BPE and unigram encoders."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from loadbay.llm import queries
from loadbay.llm.lattice import id_character, code_points_to_ids
from loadbay.llm.piece_codec import decode_pieces, encode_pieces
from loadbay.llm.piece_vocabulary import PieceVocabulary
from loadbay.llm.runtime import resolve_tokenizer_path
from loadbay.llm.token_counts import TokenCounter, count_tokens
from loadbay.session import local_frame
from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, simulate_shuffle_loss, prose


@pytest.fixture(scope="module")
def model() -> str:
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def unigram_model(model, tmp_path_factory) -> str:
    """Build a unigram model from the same pieces. Scores of -1e9 are clamped to avoid float32 precision loss."""
    model_proto = ModelProto.FromString(Path(model).read_bytes())
    model_proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model_proto.pieces:
        piece.score = max(piece.score, -500_000)
    return stored(model_proto, tmp_path_factory.mktemp("unigram"))


def stored(model_proto: ModelProto, output_dir: Path) -> str:
    (output_dir / "pieces.model").write_bytes(model_proto.SerializeToString())
    return str(output_dir / "pieces.model")


def make_synthetic_model(model_type: int, scores: dict[str, float]) -> ModelProto:
    """Build a model from the given piece scores, without byte-fallback pieces."""
    model_proto = ModelProto(trainer_spec=TrainerSpec(model_type=model_type))
    model_proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        model_proto.pieces.add(piece=piece, score=score)
    return model_proto


def make_random_bpe_model(rng: random.Random) -> ModelProto:
    """Build a BPE model with tied scores, pieces scored above their parts, and pieces unreachable by merges."""
    pieces = ["▁", "a", "b"]
    for _ in range(rng.randint(3, 80)):
        pieces.append((rng.choice(pieces) + rng.choice(pieces))[: rng.randint(2, 7)])
    score_levels = rng.choice([1, 3, 1000])
    return make_synthetic_model(
        TrainerSpec.BPE, {piece: -rng.randrange(score_levels) for piece in pieces}
    )


def assert_matches_encoder(spark, rows, model, **options):
    encoder = SentencePieceProcessor(model_file=model)
    expected = [(doc_id, tuple(encoder.encode(text or ""))) for doc_id, text in rows]
    encoded_df = encode_pieces(documents(spark, rows), model, **options)
    actual = encoded_df.select(
        "doc_id", "ids", decode_pieces(spark, F.col("ids"), model)
    ).collect()
    assert Counter((doc_id, tuple(ids)) for doc_id, ids, _ in actual) == Counter(
        expected
    )
    assert all(text == encoder.decode(ids) for _, ids, text in actual if ids)
    assert collect_rows(count_tokens(documents(spark, rows), model)) == Counter(
        (doc_id, len(ids)) for doc_id, ids in expected
    )
    return actual


@pytest.mark.parametrize("name", ["model", "unigram_model"])
def test_encodes_counts_and_decodes_edge_case_rows(spark, request, name):
    rows = [
        *EDGE_CASE_ROWS,
        *((i, prose(i, 20, "cc")) for i in range(20)),
        (50, " " * 40 + "𝔘\x7f\x80"),
    ]
    rows.append((51, "ab" * 40_000))
    actual = assert_matches_encoder(
        spark, rows, request.getfixturevalue(name), block_bytes=50_000
    )
    assert Counter((doc_id, text) for doc_id, _, text in actual) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_tie_breaking_and_unknown_character_runs_match_sentencepiece(
    spark, tmp_path, kind
):
    pieces = ["▁", "a", "b", "aa", "ab", "ba", "aab", "bab", "abba", "▁a", "▁bb", "a▁b"]
    tied_model = stored(
        make_synthetic_model(kind, {piece: -len(piece) for piece in pieces}), tmp_path
    )
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices("aaaabbb x森", k=i % 40))) for i in range(400)]
    rows += [(400, "".join(rng.choices("ab", k=20_000))), (401, "a" * 1001)]
    assert_matches_encoder(spark, rows, tied_model)


def test_random_bpe_merge_orders_match_sentencepiece():
    rng = random.Random(2)
    for _ in range(30):
        model_bytes = make_random_bpe_model(rng).SerializeToString()
        vocabulary = PieceVocabulary(model_bytes)
        encoder = SentencePieceProcessor(model_proto=model_bytes)
        texts = [
            "".join(rng.choices("aaabb ", k=rng.randint(1, 40))) for _ in range(300)
        ]
        expected = encoder.encode(texts, out_type=str)
        assert TokenCounter(vocabulary).count(pa.array(texts)).tolist() == list(
            map(len, expected)
        )
        pieces = vocabulary.words(pa.array(texts), longest=1)
        assert pieces.distinct.take(pieces.numbers).to_pylist() == [
            piece for tokens in expected for piece in tokens
        ]


def test_decodes_null_special_and_invalid_ids(spark, model):
    cases = [
        (None, None),
        ([], ""),
        ([1, 2], ""),
        ([0, None, -5, 10**6], " ⁇ " * 4),
        ([3 + 0xC3], "\ufffd"),
    ]
    cases_df = local_frame(spark, cases, "ids array<int>, text string")
    decoded = cases_df.select(
        "text", decode_pieces(spark, F.col("ids"), model)
    ).collect()
    assert [actual for _, actual in decoded] == [expected for expected, _ in decoded]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_missing_text(spark, model, rows):
    assert_matches_encoder(spark, rows, model)


def test_large_vocabulary_ids_round_trip_as_valid_unicode():
    text = "".join(map(id_character, range(300_000)))
    assert " " not in text
    assert code_points_to_ids(
        np.frombuffer(text.encode("utf-32-le"), "<i4")
    ).tolist() == list(range(300_000))


def test_corpus_round_trips_and_token_counting_avoids_shuffle(spark, data_root, model):
    corpus = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    expected = dict(
        zip(
            corpus["doc_id"],
            SentencePieceProcessor(model_file=model).encode(corpus["text"]),
        )
    )
    encodings_df = queries.piece_encodings(spark, str(data_root / "sf0.001"))
    for _ in range(2):
        encoded = encodings_df.collect()
        assert {row.doc_id: row.ids for row in encoded} == expected and all(
            row.round_trip for row in encoded
        )
        simulate_shuffle_loss(spark)
    counts_df = queries.document_token_counts(spark, str(data_root / "sf0.001"))
    assert dict(counts_df.collect()) == {
        doc_id: len(ids) for doc_id, ids in expected.items()
    }
    assert "Exchange" not in get_physical_plan(counts_df)
