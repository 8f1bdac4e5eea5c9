"""Vocabulary and piece scores for unigram and BPE SentencePiece models."""

import math
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from loadbay.llm.arrays import sizes_to_offsets, run_start_mask, iter_text_slices
from loadbay.llm.merge_order import NO_RANK, MergeRule, merge_rules

SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0

CODE_POINTS = 0x110000
LETTER_BITS = 11
SLICE_BYTES = 1 << 19


class WordBatch(NamedTuple):
    """Dictionary-encoded words: ``distinct`` values, each word's index (``numbers``), and per-text ``offsets``."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


class PieceVocabulary:
    """A SentencePiece vocabulary. ``pieces`` maps each regular piece to its id and score.

    An out-of-vocabulary character scores ``unknown_score``. If the model has byte fallback, it is encoded as the
    ``byte_ids`` of its UTF-8 bytes. Otherwise, consecutive unknown characters collapse into one ``unknown_id``.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self.pieces: dict[str, tuple[int, float]] = {}
        self.unknown_id = processor.unk_id()
        surfaces = []
        id_by_byte = {}
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            surface = piece.encode()
            if processor.is_byte(piece_id):
                surface = bytes.fromhex(piece[3:5])
                id_by_byte[surface] = piece_id
            elif processor.is_unknown(piece_id):
                surface = UNKNOWN_TEXT.encode()
            elif processor.is_control(piece_id):
                surface = b""
            elif not processor.is_unused(piece_id):
                self.pieces[piece] = (piece_id, processor.get_score(piece_id))
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.binary())
        self.byte_ids = [piece_id for _, piece_id in sorted(id_by_byte.items())]
        self.unknown_score = (
            min(score for _, score in self.pieces.values()) - UNKNOWN_PENALTY
        )
        self.longest_piece = max(map(len, self.pieces))
        self._lead = (
            SPACE_MARK if processor.normalize("a").startswith(SPACE_MARK) else ""
        )
        all_chars = (
            "  "
            + np.arange(CODE_POINTS, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "ignore")
            + "  "
        )
        only_marks_spaces = processor.normalize(all_chars) == self._mark_spaces(
            all_chars
        )
        self._normalise = (
            self._mark_spaces if only_marks_spaces else processor.normalize
        )
        self.letters = sorted(set("".join(self.pieces)))

        # Character codes may collide. That only makes extra pairs look joinable, which affects speed but not results.
        self._letter_numbers = np.zeros(CODE_POINTS, np.uint16)
        self._letter_numbers[list(map(ord, self.letters))] = 1 + np.arange(
            len(self.letters)
        ) % ((1 << LETTER_BITS) - 1)
        self._joinable = np.zeros(1 << 2 * LETTER_BITS, bool)
        bigrams = "".join(
            {piece[i : i + 2] for piece in self.pieces for i in range(len(piece) - 1)}
        )
        self._joinable[_pair_codes(self._numbered(bigrams))[::2]] = True

    @cached_property
    def merge_rules(self) -> dict[str, MergeRule] | None:
        """The BPE merge rules that rank paths, or None for a unigram model (the only type with n-best encoding)."""
        try:
            is_unigram = bool(self._processor.nbest_encode_as_ids("a", 2))
        except RuntimeError:
            is_unigram = False
        return (
            None
            if is_unigram
            else merge_rules(
                {piece: score for piece, (_, score) in self.pieces.items()}
            )
        )

    def ids_of_piece(self, piece: str) -> list[int]:
        """Return the id of a piece, or the fallback ids for an out-of-vocabulary character."""
        if piece in self.pieces:
            return [self.pieces[piece][0]]
        return (
            [self.byte_ids[byte] for byte in piece.encode()]
            if self.byte_ids
            else [self.unknown_id]
        )

    def words(self, texts: pa.Array, longest: int | None = None) -> WordBatch:
        """Apply the model's normalisation, then split texts between characters that are not adjacent in any piece.

        Every segmentation has a boundary there, so the resulting words can be segmented independently in any script.
        Words of more than ``longest`` characters are split further, at boundaries of their best segmentation.
        """
        word_chunks, counts = zip(
            *(
                self._cut(chunk, longest)
                for chunk in iter_text_slices(texts, SLICE_BYTES)
            )
        )
        encoded = pa.concat_arrays(word_chunks).dictionary_encode()
        return WordBatch(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(np.concatenate(counts)),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self.unknown_id)
        )
        data = memoryview(surfaces.buffers()[2])
        offsets = np.frombuffer(surfaces.buffers()[1], np.int32)[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0))
        ].tolist()
        raw_texts = (
            str(data[start:end], "utf-8", "replace") for start, end in pairwise(offsets)
        )
        texts = [
            text.removeprefix(self._lead).replace(SPACE_MARK, " ") for text in raw_texts
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())

    def _mark_spaces(self, text: str) -> str:
        return text and (self._lead + text).replace(" ", SPACE_MARK)

    def _best_breaks(self, word: str) -> np.ndarray:
        """Return the start offset of each piece in a word's best segmentation. Runs in linear time."""
        starts = (
            self._starts_by_merges(word)
            if self.merge_rules
            else self._starts_by_sums(word)
        )
        boundaries = [starts[-1]]
        while boundaries[-1]:
            boundaries.append(starts[boundaries[-1]])
        return np.array(boundaries[::-1])

    def _starts_by_sums(self, word: str) -> list[int]:
        """Return Viterbi backpointers: for each prefix, the start of the last piece in its best segmentation."""
        scores = [0.0] + [-math.inf] * len(word)
        starts = [0] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest_piece), end):
                _, score = self.pieces.get(
                    word[start:end],
                    (0, self.unknown_score if end - start == 1 else -math.inf),
                )
                if scores[start] + score > scores[end]:
                    scores[end], starts[end] = scores[start] + score, start
        return starts

    def _starts_by_merges(self, word: str) -> list[int]:
        scores = [NO_RANK] * (len(word) + 1)
        starts = [0, *range(len(word))]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest_piece), end):
                rule = self.merge_rules.get(word[start:end])
                if rule and (
                    not rule.right or rule.low <= scores[end - rule.right] <= rule.high
                ):
                    scores[end], starts[end] = rule.standing, start
                    break
        return starts

    def _numbered(self, text: str) -> np.ndarray:
        return self._letter_numbers.take(np.frombuffer(text.encode("utf-32-le"), "<i4"))

    def _cut(self, texts: pa.Array, longest: int | None) -> tuple[pa.Array, np.ndarray]:
        normalised = list(map(self._normalise, texts.to_pylist()))
        text_offsets = sizes_to_offsets(list(map(len, normalised)))
        joined = "".join(normalised)
        char_codes = self._numbered(joined)
        is_boundary = np.ones(len(char_codes) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(_pair_codes(char_codes))
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary)
        if (
            longest
            and (long_word_indices := np.flatnonzero(np.diff(starts) > longest)).size
        ):
            for word_index in long_word_indices:
                boundaries = self._best_breaks(
                    joined[starts[word_index] : starts[word_index + 1]]
                )
                is_boundary[
                    starts[word_index]
                    + boundaries[run_start_mask(boundaries // longest)]
                ] = True
            starts = np.flatnonzero(is_boundary)

        data = np.frombuffer(joined.encode() + b"\0", np.uint8)
        byte_starts = np.flatnonzero(data & 0xC0 != 0x80)[starts].astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(byte_starts), pa.py_buffer(data)
        )
        starts = starts[:-1]
        if not self.byte_ids:
            keep_mask = (
                (char_codes[starts] > 0)
                | (char_codes[starts - 1] > 0)
                | np.isin(starts, text_offsets)
            )
            words = words.filter(keep_mask)
            starts = starts[keep_mask]
        return words, np.diff(starts.searchsorted(text_offsets))


@lru_cache(maxsize=2)
def shared_vocabulary(model: bytes) -> PieceVocabulary:
    """Return the vocabulary for a serialised model, cached per process."""
    return PieceVocabulary(model)


def _pair_codes(char_codes: np.ndarray) -> np.ndarray:
    return char_codes[:-1].astype(np.intp) << LETTER_BITS | char_codes[1:]
