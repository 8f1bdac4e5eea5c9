"""Count SentencePiece tokens without building the token sequences."""

from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import column
from loadbay.llm.arrays import row_sums, iter_text_slices
from loadbay.llm.merge_order import NO_RANK
from loadbay.llm.piece_vocabulary import PieceVocabulary, shared_vocabulary
from loadbay.llm.runtime import ship_package, text_or_empty
from loadbay.llm.word_memo import WordCache

SLICE_BYTES = 8 << 20


class TokenCounter:
    """Counts tokens by running Viterbi over Aho-Corasick matches, tracking scores and counts but no backpointers."""

    def __init__(self, vocabulary: PieceVocabulary):
        self._vocabulary = vocabulary
        if rules := vocabulary.merge_rules:
            count_word_tokens, scores = self._count_by_merges, {
                piece: tuple(rule) for piece, rule in rules.items()
            }
        else:
            count_word_tokens, scores = self._count_by_sums, dict.fromkeys(
                vocabulary.letters, vocabulary.unknown_score
            )
            scores |= {piece: score for piece, (_, score) in vocabulary.pieces.items()}
        self._words = WordCache(
            lambda words: list(map(count_word_tokens, words)), pa.int32()
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(
                piece, (len(piece), score, len(vocabulary.ids_of_piece(piece)))
            )
        self._automaton.make_automaton()

    def count(self, texts: pa.Array) -> np.ndarray:
        words = self._vocabulary.words(texts)
        return row_sums(
            self._words.of(words.distinct).to_numpy()[words.numbers], words.offsets
        )

    def _count_by_sums(self, word: str) -> int:
        """Count a word's tokens under a unigram model.

        Matches are ordered by end position, then longest first, and only a strictly higher score replaces an earlier
        one. The lists are indexed by a prefix's last character, with an extra slot at -1 for the empty prefix. A word
        with no matches is a single unknown character.
        """
        scores = [0.0] * (len(word) + 1)
        counts = [0] * (len(word) + 1)
        for end, (length, score, num_tokens) in self._automaton.iter(word):
            score += scores[end - length]
            if score > scores[end] or not counts[end]:
                scores[end], counts[end] = score, counts[end - length] + num_tokens
        return counts[-2] or len(self._vocabulary.ids_of_piece(word))

    def _count_by_merges(self, word: str) -> int:
        """Count a word's tokens under a BPE model, taking the longest match whose merge applies at each position."""
        ranks = [NO_RANK] * (len(word) + 1)
        counts = [0] * (len(word) + 1)
        for end, (
            length,
            (rank, right_length, min_rank, max_rank),
            num_tokens,
        ) in self._automaton.iter(word):
            if not counts[end] and (
                not right_length or min_rank <= ranks[end - right_length] <= max_rank
            ):
                ranks[end], counts[end] = rank, counts[end - length] + num_tokens
        return counts[-2] or len(self._vocabulary.ids_of_piece(word))


def count_tokens(
    docs: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``, the token count the model's own encoder gives for the full text.

    For unigram models, scores are summed in double precision, ties go to the longer final piece, and an unknown
    character scores 10 below the lowest-scoring piece. For BPE models, the highest-scoring merge applies first and
    ties go to the leftmost. Unknown characters count as one token per byte, or one per run if the model has no byte
    fallback. No shuffle is required.

    Null and empty texts have zero tokens. Duplicate rows and rows with null ids are counted normally.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    @F.arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                list(
                    map(
                        _get_cached_counter(model.value).count,
                        iter_text_slices(texts, SLICE_BYTES),
                    )
                )
            )
        )

    return docs.select(
        column(id_column).alias("doc_id"),
        count_tokens_udf(text_or_empty(text_column)).alias("n_tokens"),
    )


@lru_cache(maxsize=1)
def _get_cached_counter(model: bytes) -> TokenCounter:
    return TokenCounter(shared_vocabulary(model))
