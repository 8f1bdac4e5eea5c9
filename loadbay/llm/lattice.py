"""Viterbi word segmentation using native Spark operations (explode, join, group and aggregate), with no Python UDFs.

Token ID lists are encoded as strings with one character per ID, which Spark can append to and shuffle compactly.
"""

import math
from collections import defaultdict
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.merge_order import NO_RANK
from loadbay.llm.piece_vocabulary import PieceVocabulary
from loadbay.session import local_frame

FIRST_ID_CODE = 0x21
SURROGATES = range(0xD800, 0xE000)
LATIN_1 = bytes(range(256)).decode("latin-1")


def id_character(number: int) -> str:
    code_point = number + FIRST_ID_CODE
    return chr(code_point + len(SURROGATES) * (code_point >= SURROGATES.start))


def code_points_to_ids(code_points: np.ndarray) -> np.ndarray:
    """Decode code points to token IDs. This is the inverse of :func:`id_character`."""
    return (
        code_points - FIRST_ID_CODE - len(SURROGATES) * (code_points >= SURROGATES.stop)
    ).astype(np.int32)


class _UnigramRanking:
    """Rank unigram paths by total score, breaking ties in favour of the longer final piece.

    Pieces that score lower than a two-way split of the same text are pruned, as they cannot be on a best path.
    """

    schema = "piece string, ids string, score double"
    empty_score = 0.0

    def __init__(self, vocabulary: PieceVocabulary):
        self.unknown_score = vocabulary.unknown_score
        self.rows = []
        best_scores: dict[str, float] = defaultdict(lambda: -math.inf)
        for piece in sorted(vocabulary.pieces, key=len):
            token_id, score = vocabulary.pieces[piece]
            best_scores[piece] = max(
                [
                    score,
                    *(
                        best_scores[piece[:split]] + best_scores[piece[split:]]
                        for split in range(1, len(piece))
                    ),
                ]
            )
            if best_scores[piece] == score:
                self.rows.append((piece, id_character(token_id), score))

    def score(self, scores: Column, edge: Column) -> Column:
        return scores[edge.end - edge.length] + edge.score

    def wins(self, scores: Column, edge: Column) -> Column:
        return self.score(scores, edge) >= scores[edge.end]


class _BpeRanking:
    """Rank BPE paths by their earliest merges. See :mod:`loadbay.llm.merge_order` for details."""

    schema = "piece string, ids string, score int, right int, low int, high int"
    empty_score = unknown_score = NO_RANK

    def __init__(self, vocabulary: PieceVocabulary):
        self.rows = [
            (piece, "".join(map(id_character, vocabulary.ids_of_piece(piece))), *rule)
            for piece, rule in vocabulary.merge_rules.items()
        ]

    def score(self, scores: Column, edge: Column) -> Column:
        return edge.score

    def wins(self, scores: Column, edge: Column) -> Column:
        return scores[edge.end - edge.right].between(edge.low, edge.high)


def segment_words(words_df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Return the ``ids`` of the best segmentation for each row of ``bucket``, ``word_no`` and ``word``.

    ``bucket`` and ``word_no`` form a unique key, so edges do not need to include the word text. The piece table is
    broadcast because the vocabulary has a fixed size. If the input is partitioned by bucket, the lattice is never
    shuffled.
    """
    ranking = _select_ranking(vocabulary)
    pieces_df = local_frame(words_df.sparkSession, ranking.rows, ranking.schema)
    end, length = F.col("end"), F.col("length")
    max_length = F.least(end, F.lit(vocabulary.longest_piece))
    substrings_df = (
        words_df.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn("longest", F.substring("word", end - max_length + 1, max_length))
        .withColumn(
            "length", F.explode_outer(F.sequence(F.lit(1), F.length("longest")))
        )
        .withColumn("piece", F.substring("longest", max_length - length + 1, length))
    )
    edges_df = substrings_df.join(F.broadcast(pieces_df), "piece", "left").where(
        F.col("ids").isNotNull() | (length == 1)
    )
    edge = F.struct(
        end,
        length,
        F.coalesce("score", F.lit(ranking.unknown_score)).alias("score"),
        F.coalesce("ids", _unknown_ids(F.col("piece"), vocabulary)).alias("ids"),
        *pieces_df.drop("piece", "ids", "score").columns,
    )
    lattices_df = (
        edges_df.select("word_no", "bucket", edge.alias("edge"))
        .groupBy("word_no", "bucket")
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )
    return lattices_df.select(
        "bucket", "word_no", _viterbi_ids("edges", ranking).alias("ids")
    )


@lru_cache(maxsize=2)
def _select_ranking(vocabulary: PieceVocabulary) -> _UnigramRanking | _BpeRanking:
    return (
        _BpeRanking(vocabulary)
        if vocabulary.merge_rules
        else _UnigramRanking(vocabulary)
    )


def _unknown_ids(character: Column, vocabulary: PieceVocabulary) -> Column:
    if not vocabulary.byte_ids:
        return F.lit(id_character(vocabulary.unknown_id))
    byte_chars = F.decode(character.cast("binary"), "ISO-8859-1")
    return F.translate(
        byte_chars, LATIN_1, "".join(map(id_character, vocabulary.byte_ids))
    )


def _viterbi_ids(edges_column: str, ranking: _UnigramRanking | _BpeRanking) -> Column:
    """Compute the best score for each prefix in a forward pass, then backtrack to get the best path's token IDs.

    Edges must be sorted by end position, then length. Each position is initialized by its length-one edge, and the
    longest edge that satisfies ``ranking.wins`` replaces it. Spark copies the accumulator at every step, so the
    forward pass stores only numeric scores.
    """

    def forward_step(scores: Column, edge: Column) -> Column:
        score = ranking.score(scores, edge)
        return (
            F.when(edge.length == 1, F.array_append(scores, score))
            .when(
                ranking.wins(scores, edge),
                F.array_append(F.slice(scores, 1, edge.end), score),
            )
            .otherwise(scores)
        )

    def make_path(start: Column, ids: Column) -> Column:
        return F.struct(start.alias("start"), ids.alias("ids"))

    def backtrack(scores: Column) -> Column:
        def backward_step(suffix: Column, edge: Column) -> Column:
            on_path = (edge.end == suffix.start) & (
                (edge.length == 1) | ranking.wins(scores, edge)
            )
            return F.when(
                on_path,
                make_path(edge.end - edge.length, F.concat(edge.ids, suffix.ids)),
            ).otherwise(suffix)

        return F.aggregate(
            F.reverse(edges_column),
            make_path(F.size(scores) - 1, F.lit("")),
            backward_step,
            lambda path: path.ids,
        )

    return F.aggregate(
        edges_column, F.array(F.lit(ranking.empty_score)), forward_step, backtrack
    )
