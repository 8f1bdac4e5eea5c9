"""Extract the main text of web pages by removing boilerplate that repeats across pages of the same host.

Each host's pages are concatenated into one token stream, and a suffix array finds every long token run shared by
distinct pages. Removing all repeats would also drop republished articles and quoted passages, so a repeat counts as
boilerplate only if it appears on most of the host's original pages (those with enough unique body text), or if it
fills a template slot that rarely holds unique content. Unique text is also dropped when the markup separates it from
the article, since repetition cannot detect reader comments or the menu of a single-page host.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loadbay.functions.text import column
from loadbay.llm import shard_counts as counts
from loadbay.llm.arrays import sizes_to_offsets, concat_ranges, row_sums
from loadbay.llm.html_blocks import ARTICLE, MAIN, Block, html_blocks
from loadbay.llm.runtime import ship_package, estimate_task_count, text_or_empty
from loadbay.llm.suffix_array import RepeatedSubstrings
from loadbay.llm.url_rules import url_host
from loadbay.operators.joins import join_lookup
from loadbay.session import materialize

MAIN_TEXT_SCHEMA = "page_id bigint, url string, text string, repeated_chars bigint"
SHARD_BYTES = 2 << 20
BYTES_PER_TASK = 16 << 20
PAGE_OVERHEAD_BYTES = 200
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sentinel key emitted for every page, in addition to its run and slot keys.
ALL_PAGES_KEY = np.zeros(1, np.uint64)

MOSTLY, NEARLY_ALL = 0.8, 0.95
# Minimum (count, fraction) of a host's original pages that must contain a run for it to be boilerplate in any slot.
# Text marked up as the page's article has stricter thresholds.
BOILERPLATE_THRESHOLDS = (3, 0.6)
BOILERPLATE_THRESHOLDS_IN_ARTICLE = (8, 0.8)
TEMPLATE_PAGES, TEMPLATE_PAGES_IN_ARTICLE = 2, 3


def extract_main_text(
    pages: DataFrame,
    min_run: int = 8,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and ``repeated_chars`` (characters removed as repeats).

    The text contains the retained blocks in page order, one per line. A repeat is at least ``min_run`` tokens long, or
    is an entire shorter block. Hosts larger than ``shard_bytes`` are split into shards of that size. Shard counts are
    merged before classification, so every page is compared with its whole host and ``shard_bytes`` does not affect
    the result.

    Null or empty HTML produces empty text. Pages without a host are never compared with each other. Duplicate pages
    count once and each keep their text; duplicate rows and null ids are passed through.
    Text is never truncated, other columns are ignored, and empty input returns no rows.
    """
    if min_run < 1:
        raise ValueError("a run needs at least one token")
    spark = pages.sparkSession
    ship_package(spark)
    normalized_pages = pages.select(
        column(id_column).cast("bigint").alias("page_id"),
        column(url_column).cast("string").alias("url"),
        text_or_empty(html_column).alias("html"),
        url_host(text_or_empty(url_column)).alias("host"),
    )
    host_sizes = normalized_pages.groupBy("host").agg(
        F.sum(F.octet_length("html") + PAGE_OVERHEAD_BYTES).alias("bytes")
    )
    host_sizes = materialize(host_sizes.coalesce(spark.sparkContext.defaultParallelism))
    large_hosts = host_sizes.select(
        "host", F.ceil(F.col("bytes") / shard_bytes).alias("shards")
    ).where("shards > 1")
    shard_id = F.pmod(
        F.xxhash64("page_id", "url", "html"), F.coalesce("shards", F.lit(1))
    )
    sharded_pages = join_lookup(
        normalized_pages, large_hosts, ["host"], "left"
    ).withColumn("shard", shard_id)
    is_split = F.col("shards").isNotNull() & (F.col("host") != "")
    num_tasks = estimate_task_count(
        spark, host_sizes.agg(F.sum("bytes")).first()[0] or 0, BYTES_PER_TASK
    )

    def extract_from_shard(group: pa.Table) -> pa.Table:
        parsed, ids, urls = zip(
            *chain.from_iterable(map(counts.unpack, group["content"]))
        )
        if group["host"][0].as_py():
            repeated = find_repeated_blocks(list(parsed), min_run)
        else:
            repeated = [[False] * len(blocks) for blocks in parsed]
        page_keys = pa.table(
            {
                "page_id": pa.array(ids, pa.int64()),
                "url": pa.array(urls, pa.binary()).view(pa.string()),
            }
        )
        return _build_main_text_table(page_keys, zip(parsed, repeated))

    def extract_from_flagged_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = (html_blocks(html.as_py()) for html in batch["html"])
            yield from _build_main_text_table(
                batch, zip(parsed, batch["repeated"].fill_null(b"").to_pylist())
            ).to_batches()

    # Cast URLs to binary so that they round-trip unchanged even if they are not valid UTF-8.
    unsplit_pages = _route_pages_to_shards(
        sharded_pages.where(~is_split),
        num_tasks,
        "page_id",
        F.col("url").cast("binary"),
    )
    texts = (
        unsplit_pages.groupBy("host", "shard")
        .applyInArrow(extract_from_shard, MAIN_TEXT_SCHEMA)
        .coalesce(num_tasks)
    )
    if large_hosts.where(is_split).isEmpty():
        return texts
    split_pages = sharded_pages.where(is_split).withColumn(
        "digest", F.unhex(F.md5("html"))
    )
    flagged = join_lookup(
        split_pages,
        _find_repeats_across_shards(split_pages, min_run, num_tasks),
        ["host", "digest"],
        "left",
    )
    flagged = flagged.select("page_id", "url", "html", "repeated").coalesce(num_tasks)
    return texts.union(flagged.mapInArrow(extract_from_flagged_pages, MAIN_TEXT_SCHEMA))


def _build_main_text_table(
    rows: pa.Table | pa.RecordBatch,
    pages: Iterator[tuple[list[Block], list[bool] | bytes]],
) -> pa.Table:
    texts, repeated_chars = [], []
    for blocks, repeated in pages:
        texts.append(
            "\n".join(block.text for block in article_blocks(blocks, repeated))
        )
        repeated_chars.append(
            sum(
                len(block.text)
                for block, is_repeated in zip(blocks, repeated, strict=True)
                if is_repeated
            )
        )
    text_columns = {
        "text": pa.array(texts, pa.string()),
        "repeated_chars": pa.array(repeated_chars, pa.int64()),
    }
    return pa.table({"page_id": rows["page_id"], "url": rows["url"], **text_columns})


def _route_pages_to_shards(
    pages: DataFrame, num_tasks: int, *columns: Column | str
) -> DataFrame:
    """Parse pages into per-shard messages that list each page's blocks and its values for ``columns``.

    Markup and scripts are dropped before the shuffle, and a batch's pages for the same shard are compressed together.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_shard = defaultdict(list)
            for html, host, shard, *values in zip(
                batch["html"], *batch.drop_columns("html").to_pydict().values()
            ):
                by_shard[host, shard].append((html, values))
            parsed = (
                [(html_blocks(html.as_py()), *values) for html, values in rows]
                for rows in by_shard.values()
            )
            if by_shard:
                hosts, shards = zip(*by_shard)
                yield pa.record_batch(
                    {
                        "host": hosts,
                        "shard": shards,
                        "content": list(map(counts.pack, parsed)),
                    }
                )

    return (
        pages.select("html", "host", "shard", *columns)
        .coalesce(num_tasks)
        .mapInArrow(parse_batches, counts.MESSAGE_SCHEMA)
    )


def _find_repeats_across_shards(
    pages: DataFrame, min_run: int, num_tasks: int
) -> DataFrame:
    """Compute :func:`find_repeated_blocks` across shards: one flag byte per block, by ``host`` and ``digest``."""

    def send_anchors(page_batches: list[list[tuple]]) -> counts.Messages:
        return _Shard(page_batches, min_run).send_anchors()

    def keep_candidates(
        page_batches: list[list[tuple]], shared_anchors: list[np.ndarray]
    ) -> counts.Messages:
        return _Shard(page_batches, min_run).keep_candidates(shared_anchors)

    def apply_to_shards(
        method: Callable, shards: DataFrame, *responses: DataFrame
    ) -> DataFrame:
        # Serialized shards are small but expensive to process, so AQE would coalesce too many into one task.
        partitioned = shards.repartition(num_tasks, "host", "shard")
        return counts.cogroup_messages(
            lambda states, *inboxes: method(states[0], *inboxes),
            num_tasks,
            partitioned,
            *responses
        )

    def reduce_messages(reducer: Callable, messages: DataFrame) -> DataFrame:
        return counts.cogroup_messages(reducer, num_tasks, messages)

    def explode_page_flags(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for host, (digests, flags) in zip(
                batch["host"], map(counts.unpack, batch["content"])
            ):
                yield pa.record_batch(
                    {
                        "host": pa.repeat(host, len(flags)),
                        "digest": digests,
                        "repeated": flags,
                    }
                )

    parsed = _route_pages_to_shards(
        pages, num_tasks, "digest", F.col("shard").alias("number"), "shards"
    )
    shared_anchors = reduce_messages(
        counts.answer_shared, reduce_messages(send_anchors, parsed)
    )
    shards = counts.settle(
        counts.cogroup_messages(keep_candidates, num_tasks, parsed, shared_anchors)
    )

    owners = reduce_messages(
        counts.answer_owners, counts.flat_map_messages(_Shard.send_runs, shards)
    )
    shards = counts.settle(
        apply_to_shards(
            _Shard.keep_shared,
            counts.flat_map_messages(_Shard.drop_hashes, shards),
            owners,
        )
    )

    body_slots = reduce_messages(
        counts.answer_largest,
        counts.flat_map_messages(_Shard.send_unique_words, shards),
    )
    page_totals = reduce_messages(
        counts.answer_sums, apply_to_shards(_Shard.send_stories, shards, body_slots)
    )
    shards = counts.settle(
        apply_to_shards(_Shard.find_own_pages, shards, body_slots, page_totals)
    )

    partial_counts = reduce_messages(
        counts.count_owners, counts.flat_map_messages(_Shard.send_sightings, shards)
    )
    doc_freqs = reduce_messages(
        counts.answer_sums,
        partial_counts.union(counts.flat_map_messages(_Shard.ask_for_spreads, shards)),
    )
    slots = reduce_messages(
        counts.answer_sums, apply_to_shards(_Shard.send_shared_words, shards, doc_freqs)
    )
    shard_flags = apply_to_shards(_Shard.judge, shards, doc_freqs, slots)
    return (
        shard_flags.mapInArrow(
            explode_page_flags, "host string, digest binary, repeated binary"
        )
        .distinct()
        .coalesce(num_tasks)
    )


def find_repeated_blocks(pages: list[list[Block]], min_run: int) -> list[list[bool]]:
    """Return a boilerplate flag for each block of each page from a single host."""
    blocks = [block for page in pages for block in page]
    if len(pages) < 2 or not blocks:
        return [[False] * len(page) for page in pages]
    texts, slots, zones, _, is_non_content, is_headline = zip(*blocks)
    slot_ids = np.unique(np.array(slots, np.uint64), return_inverse=True)[1]
    in_article = np.array(zones) == ARTICLE
    is_prose = ~np.array(is_non_content)
    page_sizes = [len(page) for page in pages]
    id_by_content = {}
    content_ids = [
        id_by_content.setdefault(
            tuple(b.text for b in page if not b.furniture), len(id_by_content)
        )
        for page in pages
    ]
    page_ids = np.repeat(content_ids, page_sizes)

    stream = _TokenStream(texts, slot_ids, page_sizes, min_run)
    word_counts = stream.word_counts
    unique_words = stream.count(stream.spread(page_ids) < 2)
    is_body = is_prose & (
        slot_ids == np.bincount(slot_ids, unique_words * is_prose).argmax()
    )
    is_body |= is_prose & (np.bincount(page_ids, is_body) == 0)[page_ids]
    is_original_page = np.bincount(page_ids, unique_words * is_body) > (
        1 - MOSTLY
    ) * np.bincount(page_ids, word_counts * is_body)
    in_original = is_original_page[page_ids]

    doc_freq = stream.spread(np.where(in_original, page_ids, -1))
    shared_words = np.where(
        in_original, stream.count(doc_freq >= 2), stream.count(doc_freq >= 1)
    )
    slot_pages = np.bincount(
        np.unique((slot_ids * len(pages) + page_ids)[in_original]) // len(pages),
        minlength=slot_ids.max() + 1,
    )
    slot_repeat_ratio = (
        np.bincount(slot_ids, shared_words * in_original)
        / np.maximum(np.bincount(slot_ids, word_counts * in_original), 1)
    )[slot_ids]

    def count_frequent_words(min_pages: float) -> np.ndarray:
        return stream.count(doc_freq >= min_pages)

    is_boilerplate = _matches_template(
        word_counts,
        shared_words,
        slot_repeat_ratio,
        slot_pages[slot_ids],
        is_body,
        in_article,
    )
    is_boilerplate |= _is_frequent_on_host(
        word_counts, count_frequent_words, is_original_page.sum(), in_article
    )
    is_boilerplate &= ~(in_article & np.array(is_headline))
    return [
        flags.tolist()
        for flags in np.split(is_boilerplate, sizes_to_offsets(page_sizes)[1:-1])
    ]


def _matches_template(
    word_counts: np.ndarray,
    shared_words: np.ndarray,
    slot_repeat_ratio: np.ndarray,
    slot_pages: np.ndarray,
    is_body: np.ndarray,
    in_article: np.ndarray,
) -> np.ndarray:
    is_repetitive = (slot_repeat_ratio >= MOSTLY) & (
        2 * shared_words >= word_counts
    ) | (slot_repeat_ratio >= NEARLY_ALL) & ~is_body
    return is_repetitive & (
        slot_pages >= np.where(in_article, TEMPLATE_PAGES_IN_ARTICLE, TEMPLATE_PAGES)
    )


def _is_frequent_on_host(
    word_counts: np.ndarray,
    count_frequent_words: Callable,
    num_original_pages: int,
    in_article: np.ndarray,
) -> np.ndarray:
    def meets_thresholds(min_pages: int, min_fraction: float) -> np.ndarray:
        return (
            count_frequent_words(max(min_pages, min_fraction * num_original_pages))
            >= MOSTLY * word_counts
        )

    return np.where(
        in_article,
        meets_thresholds(*BOILERPLATE_THRESHOLDS_IN_ARTICLE),
        meets_thresholds(*BOILERPLATE_THRESHOLDS),
    )


def article_blocks(blocks: list[Block], repeated: list[bool]) -> list[Block]:
    """Return the non-boilerplate blocks in the marked-up article, or else in the element enclosing headline and body."""
    candidates = [
        i for i, block in enumerate(blocks) if not (repeated[i] or block.furniture)
    ]

    def count_chars(indices: list[int]) -> int:
        return sum(len(blocks[i].text) for i in indices)

    for zone in (ARTICLE, MAIN):
        zone_indices = [i for i in candidates if blocks[i].zone >= zone]
        has_headline = any(blocks[i].headline for i in zone_indices)
        if has_headline or 3 * count_chars(zone_indices) > count_chars(candidates):
            preceding_headline = (
                []
                if has_headline
                else [
                    j for j in candidates if j < zone_indices[0] and blocks[j].headline
                ][-1:]
            )
            candidates = preceding_headline + zone_indices
            if zone == ARTICLE:
                return [blocks[i] for i in candidates]
    return [blocks[i] for i in _select_article_blocks(blocks, candidates)]


def _select_article_blocks(blocks: list[Block], candidates: list[int]) -> list[int]:
    """Narrow the candidate indices to the smallest element enclosing the body and its preceding headline, if any.

    The body is all blocks in the slot with the longest contiguous text after a headline. Reader comments may contain
    more text in total, but it is split into short segments.
    """
    headlines = [i for i in candidates if blocks[i].headline]
    after_headline = [
        i
        for i in candidates
        if headlines and i > headlines[0] and not blocks[i].headline
    ]
    if not after_headline:
        return candidates
    segments = groupby(
        enumerate(after_headline),
        lambda entry: (entry[1] - entry[0], blocks[entry[1]].slot),
    )
    _, body_slot = max(
        (sum(len(blocks[i].text) for _, i in segment), slot)
        for (_, slot), segment in segments
    )
    body_indices = [i for i in after_headline if blocks[i].slot == body_slot]
    first, last = max(i for i in headlines if i < body_indices[0]), body_indices[-1]
    depth = min(block.shared_depth for block in blocks[first + 1 : last + 1])
    while first > 0 and blocks[first].shared_depth >= depth:
        first -= 1
    while last + 1 < len(blocks) and blocks[last + 1].shared_depth >= depth:
        last += 1
    return [i for i in candidates if first <= i <= last or blocks[i].slot == body_slot]


class _TokenStream:
    """Concatenated tokens of all blocks. Slot markers delimit each block's words and pad it to a full run.

    Each page ends with a unique sentinel token so that repeats cannot cross page boundaries.
    """

    def __init__(
        self,
        texts: tuple[str, ...],
        slots: np.ndarray,
        page_sizes: list[int],
        min_run: int,
    ):
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        encoded = words.values.dictionary_encode()
        self._word_offsets = words.offsets.to_numpy()
        self.word_counts = np.diff(self._word_offsets)
        self._token_counts = np.maximum(self.word_counts + 2, min_run + 1)
        offsets = sizes_to_offsets(self._token_counts)
        self._word_places = concat_ranges(offsets[:-1] + 1, self.word_counts)
        tokens = np.repeat(len(encoded.dictionary) + slots, self._token_counts)
        tokens[self._word_places] = encoded.indices.to_numpy()
        tokens[offsets[sizes_to_offsets(page_sizes)[1:]] - 1] = (
            tokens.max() + 1 + np.arange(len(page_sizes))
        )
        self._repeats = RepeatedSubstrings(tokens, min_run)

    def spread(self, block_page_ids: np.ndarray) -> np.ndarray:
        """Return, for each word, the document frequency of a run covering it, ignoring pages with negative ids."""
        return self._repeats.spread(np.repeat(block_page_ids, self._token_counts))[
            self._word_places
        ]

    def count(self, word_mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``word_mask`` in each block."""
        return row_sums(word_mask, self._word_offsets)


class _Shard:
    """A subset of one host's pages, stored as block sizes, run positions and run hashes instead of text.

    The methods implement the steps of :func:`find_repeated_blocks` in order, split at each host-wide aggregation.
    Pages are keyed by a hash of their prose, so duplicates count once even when they are in different shards.
    """

    def __init__(self, page_batches: list[list[tuple]], min_run: int):
        pages, self.digests, (self.number, *_), (self.shards, *_) = zip(
            *chain.from_iterable(page_batches)
        )
        blocks = [block for page in pages for block in page]
        self.min_run = min_run
        self.sizes = [len(page) for page in pages]
        contents = (
            "\n".join(block.text for block in page if not block.furniture).encode()
            for page in pages
        )
        self.page = np.repeat(
            np.fromiter(map(xxh64_intdigest, contents), np.uint64), self.sizes
        )
        self.slot = np.array([block.slot for block in blocks], np.uint64)
        self.prose = np.array([not block.furniture for block in blocks], bool)
        self.in_article = np.array([block.zone == ARTICLE for block in blocks], bool)
        self.headline = np.array([block.headline for block in blocks], bool)
        self._hash_runs([block.text for block in blocks])

    def send_anchors(self) -> counts.Messages:
        return counts.scatter_key_sets(
            self.number, self.shards, pc.unique(pa.array(self.anchors)).to_numpy()
        )

    def keep_candidates(self, shared_anchors: list[np.ndarray]) -> counts.Messages:
        """Prune runs that must be unique in the host: they occur once here and no other shard has their anchor."""
        sorted_runs = np.sort(self.runs)
        is_local_duplicate = counts.is_in_any_set(
            self.runs, [sorted_runs[1:][sorted_runs[1:] == sorted_runs[:-1]]]
        )
        self._keep(
            is_local_duplicate
            | counts.is_in_any_set(
                counts.short_keys(self.anchors),
                list(map(counts.keys_of, shared_anchors)),
            )
        )
        del self.anchors
        if len(self.words):
            yield self.number, self

    def send_runs(self) -> counts.Messages:
        runs, run_ids = self._numbered_runs()
        run_ids, pages = counts.distinct_pairs(run_ids, self.page[self._run_blocks()])
        return self._deal(
            runs, runs, counts.fingerprints(run_ids, pages), np.bincount(run_ids) > 1
        )

    def drop_hashes(self) -> counts.Messages:
        """Replace run hashes with bucket assignments, which are enough to decode the responses to :meth:`send_runs`."""
        runs, run_ids = self._numbered_runs()
        self._buckets, self._number_gaps = counts.assign_buckets(
            runs, self.shards
        ), np.diff(run_ids, prepend=0)
        del self.runs
        yield self.number, self

    def keep_shared(self, owners: list[tuple]) -> counts.Messages:
        """Keep shared runs, re-keyed by the set of pages containing them so that a shared passage has a single key."""
        self.runs = counts.lookup_owners(self._buckets, owners)[
            self._number_gaps.cumsum()
        ]
        del self._buckets, self._number_gaps
        is_shared = self.runs != 0
        self.unique_words = self.words - self._count(is_shared)
        self._keep(is_shared)
        yield self.number, self

    def send_unique_words(self) -> counts.Messages:
        return self._deal_sums(self.slot, self.unique_words * self.prose)

    def send_stories(self, body_slots: list[tuple]) -> counts.Messages:
        masks = self._in_story_slot(body_slots), self.prose
        return self._deal_sums(
            self.page,
            *(n * mask for mask in masks for n in (self.words, self.unique_words))
        )

    def find_own_pages(
        self, body_slots: list[tuple], page_totals: list[tuple]
    ) -> counts.Messages:
        body_words, body_unique, prose_words, prose_unique = counts.lookup_sums(
            self.page, page_totals
        )
        self.story = np.where(
            body_words > 0, self._in_story_slot(body_slots), self.prose
        )
        self.own = np.where(body_words > 0, body_unique, prose_unique) > (
            1 - MOSTLY
        ) * np.where(body_words > 0, body_words, prose_words)
        yield self.number, self

    def send_sightings(self) -> counts.Messages:
        block_indices = np.arange(len(self.words))
        blocks = np.concatenate([self._run_blocks(), block_indices, block_indices])
        keys = np.concatenate(
            [self.runs, self._marks(), ALL_PAGES_KEY.repeat(len(self.words))]
        )
        keys, pages = counts.distinct_pairs(
            keys[self.own[blocks]], self.page[blocks][self.own[blocks]]
        )
        return self._deal(pages, keys, pages)

    def ask_for_spreads(self) -> counts.Messages:
        keys = np.concatenate([self.runs, self._marks(), ALL_PAGES_KEY])
        return self._deal_sums(keys, np.zeros(len(keys)))

    def send_shared_words(self, doc_freqs: list[tuple]) -> counts.Messages:
        [run_doc_freq] = counts.lookup_sums(self.runs, doc_freqs)
        return self._deal_sums(
            self.slot, self._count(run_doc_freq >= 2) * self.own, self.words * self.own
        )

    def judge(self, doc_freqs: list[tuple], slots: list[tuple]) -> counts.Messages:
        run_doc_freq, slot_pages, [num_original_pages] = (
            counts.lookup_sums(k, doc_freqs)[0]
            for k in (self.runs, self._marks(), ALL_PAGES_KEY)
        )
        slot_shared, slot_words = counts.lookup_sums(self.slot, slots)

        def count_frequent_words(min_pages: float) -> np.ndarray:
            return self._count(run_doc_freq >= min_pages)

        shared_words = np.where(
            self.own, count_frequent_words(2), count_frequent_words(1)
        )
        slot_repeat_ratio = slot_shared / np.maximum(slot_words, 1)
        is_boilerplate = _matches_template(
            self.words,
            shared_words,
            slot_repeat_ratio,
            slot_pages,
            self.story,
            self.in_article,
        )
        is_boilerplate |= _is_frequent_on_host(
            self.words, count_frequent_words, num_original_pages, self.in_article
        )
        is_boilerplate &= ~(self.in_article & self.headline)
        flags = [
            page_flags.tobytes()
            for page_flags in np.split(
                is_boilerplate, sizes_to_offsets(self.sizes)[1:-1]
            )
        ]
        yield self.number, (list(self.digests), flags)

    def _hash_runs(self, texts: list[str]) -> None:
        """Hash every run (token n-gram) in the :class:`_TokenStream` layout, except those that reach the end of a page.

        A run's anchor is its mod-minimizer: the hash of a subwindow just over half its length, selected by the position
        of the smallest token modulo the number of subwindows. Identical runs share an anchor, as do most adjacent
        runs, so there are far fewer anchors to shuffle than runs.
        """
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        encoded = words.values.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)
        self.words = np.diff(words.offsets.to_numpy())
        offsets = self._token_offsets()
        tokens = np.repeat(self._marks(), np.diff(offsets))
        tokens[concat_ranges(offsets[:-1] + 1, self.words)] = word_hashes[
            encoded.indices.to_numpy()
        ]
        page_offsets = offsets[sizes_to_offsets(self.sizes)]
        starts = concat_ranges(
            page_offsets[:-1], np.maximum(np.diff(page_offsets) - self.min_run, 0)
        )
        hashes = anchors = tokens
        for shift in range(1, self.min_run):
            hashes = hashes[:-1] * HASH_MULTIPLIER
            hashes ^= hashes >> 32
            hashes += tokens[shift:]
            anchors = hashes if 2 * shift <= self.min_run else anchors
        anchors = anchors[
            starts
            + self._least_places(tokens)[starts] % (self.min_run - self.min_run // 2)
        ]
        self.runs, self.anchors, self._gaps = (
            hashes[starts],
            anchors,
            np.diff(starts, prepend=0),
        )

    def _least_places(self, tokens: np.ndarray) -> np.ndarray:
        """Return the argmin within each sliding window of ``min_run`` tokens, taking the first on ties."""
        minima = tokens
        positions = np.zeros(len(tokens), np.min_scalar_type(self.min_run))
        for shift in range(1, self.min_run):
            positions = np.where(tokens[shift:] < minima[:-1], shift, positions[:-1])
            minima = np.minimum(minima[:-1], tokens[shift:])
        return positions

    def _marks(self) -> np.ndarray:
        """Return slot keys, bit-inverted so that slot 0 (text outside any element) differs from ``ALL_PAGES_KEY``."""
        return ~self.slot

    def _token_offsets(self) -> np.ndarray:
        return sizes_to_offsets(np.maximum(self.words + 2, self.min_run + 1))

    def _numbered_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the runs, returning the distinct hashes in first-seen order and each run's index."""
        encoded = pa.array(self.runs).dictionary_encode()
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()

    def _run_blocks(self) -> np.ndarray:
        return np.searchsorted(self._token_offsets(), self._gaps.cumsum(), "right") - 1

    def _in_story_slot(self, body_slots: list[tuple]) -> np.ndarray:
        return self.prose & (self.slot == np.uint64(min(body_slots)[1]))

    def _keep(self, run_mask: np.ndarray) -> None:
        self.runs, self._gaps = self.runs[run_mask], np.diff(
            self._gaps.cumsum()[run_mask], prepend=0
        )

    def _count(self, run_mask: np.ndarray) -> np.ndarray:
        """Count the words in each block that are covered by a run selected by ``run_mask``."""
        offsets = self._token_offsets()
        starts = self._gaps.cumsum()[run_mask]
        coverage_deltas = np.zeros(offsets[-1], np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + self.min_run] -= 1
        prefix_sums = sizes_to_offsets(coverage_deltas.cumsum() > 0)
        return (
            prefix_sums[offsets[:-1] + 1 + self.words] - prefix_sums[offsets[:-1] + 1]
        )

    def _deal(self, hashes: np.ndarray, *columns: np.ndarray) -> counts.Messages:
        return counts.scatter_by_hash(self.number, self.shards, hashes, *columns)

    def _deal_sums(self, keys: np.ndarray, *columns: np.ndarray) -> counts.Messages:
        keys, *sums = counts.sum_by_key(keys, *columns)
        return self._deal(keys, keys, *sums)
