"""Tests for SimHash grouping, Hamming search and connected components against brute-force references."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from loadbay.llm import queries
from loadbay.llm.components import connected_components
from loadbay.llm.pigeonhole import (
    ProbePlan,
    allocate_thresholds,
    choose_part_count,
    group_bits,
    find_hamming_neighbours,
)
from loadbay.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from loadbay.session import local_frame
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    simulate_shuffle_loss,
    prose,
)

BIT_BLOCKS = tuple(tuple(range(start, start + 16)) for start in range(0, 64, 16))


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_roots(edges) -> dict:
    components = {}
    for src, dst in edges:
        if components.setdefault(src, {src}) is not components.setdefault(dst, {dst}):
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in doc_fingerprints}
    roots = reference_component_roots(
        pair for pair in product(values, values) if (pair[0] ^ pair[1]).bit_count() <= 3
    )
    doc_roots = sorted(
        (
            (doc_id, roots[value])
            for doc_id, value in doc_fingerprints
            if doc_id is not None
        ),
        reverse=True,
    )
    component_ids = {root: doc_id for doc_id, root in doc_roots}
    return [
        (doc_id, value, component_ids.get(roots[value]))
        for doc_id, value in doc_fingerprints
    ]


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def replace_word(text: str, index: int) -> str:
    words = text.split()
    return " ".join([*words[:index], "edit", *words[index + 1 :]])


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "A b", "a b c d", "a " * 70_000], ids=len
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) == signed(reference_fingerprint(text))


@pytest.mark.parametrize(
    ("parts", "distance"), [(1, 2), (2, 3), (3, 3), (4, 3), (5, 2), (3, 0)]
)
def test_thresholds_minimize_cost_under_pigeonhole_constraint(parts, distance):
    costs = (
        np.random.default_rng(parts)
        .exponential(size=(parts, distance + 2, 20))
        .cumsum(axis=1)
    )
    valid = [
        alloc
        for alloc in product(range(-1, distance + 1), repeat=parts)
        if sum(alloc) == distance - parts + 1
    ]
    for i, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            valid, key=lambda alloc: costs[range(parts), np.add(alloc, 1), i].sum()
        )


def test_probe_plan_skips_hot_bucket():
    plan = ProbePlan(
        BIT_BLOCKS, 3, 10_000, np.array([0xBEEF], np.uint64), np.array([5000])
    )
    hot, regular = allocate_thresholds(
        plan.costs(np.array([0x123456789ABCBEEF, 0x1234], np.uint64))
    ).T
    assert hot[0] == -1 and sorted(hot) == [-1, 0, 0, 1]
    assert list(regular) == [0, 0, 0, 0]


def test_correlated_bits_are_grouped_together():
    correlation = 0.5 * (np.arange(64)[:, None] % 4 == np.arange(64) % 4)
    assert set(group_bits(correlation, 4)) == {
        tuple(range(start, 64, 4)) for start in range(4)
    }


def test_part_count_decreases_with_corpus_size():
    assert [
        choose_part_count(corpus_size, 3)
        for corpus_size in (0, 10**5, 3 * 10**7, 10**10)
    ] == [4, 4, 3, 2]


@pytest.mark.parametrize("parts", [None, 2, 3])
def test_finds_all_hamming_neighbours_with_skewed_buckets(spark, parts):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = {
        c ^ sum(1 << bit for bit in rng.sample(range(64), flips))
        for c in centres
        for flips in range(6)
    }
    values |= {centres[0] ^ rng.getrandbits(12) for _ in range(900)} | {
        0,
        2**64 - 1,
        2**63,
    }
    fingerprints_df = local_frame(
        spark, [(signed(value),) for value in values], "fingerprint bigint"
    ).repartition(3)
    actual = find_hamming_neighbours(
        fingerprints_df, 3, parts, slice_members=32
    ).collect()
    expected = (
        sorted(map(signed, pair))
        for pair in combinations(values, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 3
    )
    assert {
        (neighbour, row.node) for row in actual for neighbour in row.neighbours
    } == set(map(tuple, expected))


def test_components_merge_across_tasks_and_blocks(spark, configure, no_broadcasts):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 4)
    chain = random.Random(2).sample(range(-300, 300), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1100)),
        (7001, 7000),
        (7000, 7001),
    ]
    edges_df = local_frame(
        spark,
        [(src, [dst]) for src, dst in edges],
        "node bigint, neighbours array<bigint>",
    )
    assert dict(
        connected_components(edges_df.repartition(4), block_links=32).collect()
    ) == reference_component_roots(edges)


def test_edge_case_groups_match_reference_after_shuffle_loss(spark, no_broadcasts):
    rows = [
        *EDGE_CASE_ROWS,
        *((i, replace_word(prose(i % 3, 600), i)) for i in range(45)),
        (None, prose(0, 600)),
    ]
    groups_df = find_near_duplicate_groups(documents(spark, rows))
    for _ in range(2):
        actual = [
            (row.doc_id, row.fingerprint % 2**64, row.component_id)
            for row in groups_df.collect()
        ]
        assert Counter(actual) == Counter(reference_groups(rows))
        simulate_shuffle_loss(spark)


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = prose(1, 2000)
    short_text = prose(2, 50)
    null_id_text = prose(3, 50)
    expected = [
        (2, long_text),
        (3, short_text),
        (None, null_id_text),
        (4, None),
        (3, prose(4, 50)),
    ]
    duplicates = [
        (9, replace_word(long_text, 7)),
        (None, long_text.upper()),
        (3, short_text),
        (None, null_id_text),
        (5, ""),
    ]
    assert collect_rows(
        drop_near_duplicates(documents(spark, duplicates + expected))
    ) == collect_rows(documents(spark, expected))


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_corpus_components_match_reference(spark, data_root):
    corpus = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_groups(
            zip(corpus["doc_id"], corpus["text"])
        )
    ]
    assert collect_rows(
        queries.simhash_components(spark, str(data_root / "sf0.001"))
    ) == Counter(expected)
