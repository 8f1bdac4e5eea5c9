"""A ``tokenizers`` wrapper that encodes each distinct word once when doing so produces the same token ids."""

import os
from functools import lru_cache
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadbay.llm.arrays import sizes_to_offsets
from loadbay.llm.word_memo import WordCache

ID_BYTES = 4
TEXTS_PER_CALL = 4096

# Exclude the dotted capital I: its lowercase form ends in a combining mark that attaches to following punctuation.
LATIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x250)) if letter.lower().isalpha()
)
PROBE_TEXT = "  New YORK,\tit's\n\n12 34 . . Été!! a\x0bb\x0cc\r\nd  " + " ".join(
    f"Up{mark}" for mark in punctuation
)


class WordTokenizer:
    """Encodes texts as little-endian uint32 token ids, without adding special tokens.

    A tokenizer that drops whitespace, ignores case and splits on punctuation always encodes ``Word,`` as ``word``
    followed by ``,``, so the ids of each part can be cached. Tokenizers that fail a probe for this behaviour fall
    back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._parts = WordCache(self._encode, pa.binary())
        probes = [
            PROBE_TEXT,
            *(
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
        ]
        self._by_word = self._encode(probes) == self._encode_by_word(pa.array(probes))

    def encode(self, texts: pa.Array) -> list[bytes]:
        return (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode(texts.to_pylist())
        )

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_array = word_lists.values.dictionary_encode()
        words = dict_array.dictionary
        suffixes = pc.utf8_ltrim(words, LATIN_LETTERS)
        is_splittable = pc.equal(pc.ascii_ltrim(suffixes, punctuation), "")
        stems = pc.if_else(
            is_splittable, pc.ascii_lower(pc.ascii_rtrim(words, punctuation)), words
        )
        part_ids = self._parts.of(
            pa.concat_arrays([stems, pc.if_else(is_splittable, suffixes, "")])
        )
        ids = pc.binary_join_element_wise(
            part_ids[: len(words)], part_ids[len(words) :], b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids.take(dict_array.indices)),
            b"",
        ).to_pylist()

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = []
        for batch_start in range(0, len(texts), TEXTS_PER_CALL):
            batch = self._tokenizer.encode_batch_fast(
                texts[batch_start : batch_start + TEXTS_PER_CALL],
                add_special_tokens=False,
            )
            ids = [encoding.ids for encoding in batch]
            packed_ids = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            byte_offsets = (sizes_to_offsets(list(map(len, ids))) * ID_BYTES).tolist()
            encoded += [
                packed_ids[start:end]
                for start, end in zip(byte_offsets, byte_offsets[1:])
            ]
        return encoded


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """Return the process-wide tokenizer, whose word cache is reused across tasks.

    Tokenizer parallelism is disabled by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(definition)
