"""Test SimHash grouping against per-bit majority voting and brute-force pairwise comparison."""

import itertools
import random
import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from closecall.llm import queries
from closecall.llm.components import connected_components
from closecall.llm.hamming_join import find_hamming_edges
from closecall.llm.hamming_trie import build_tries, iter_close_leaf_pairs
from closecall.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_unchanged,
    to_multiset,
    documents,
    id_order,
    generate_text,
    read_sample_rows,
)

UINT64_MASK = 2**64 - 1


def reference_simhash(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall("[^ \t-\r]+", lowered)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple]:
    pairs = itertools.combinations(sorted(set(fingerprints)), 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_simhash_dedup(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = [fp for _, fp in doc_fingerprints]
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    members = {
        root: [i for i, fp in doc_fingerprints if roots[fp] == root]
        for root in roots.values()
    }
    groups = {root: (min(ids, key=id_order), len(ids)) for root, ids in members.items()}
    return [(doc_id, fp, *groups[roots[fp]]) for doc_id, fp in doc_fingerprints]


def generate_similar_fingerprints(
    rng: random.Random, size: int, max_flips: int
) -> list[int]:
    centre = rng.getrandbits(64)
    flips = (rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(size))
    return [centre ^ sum(1 << bit for bit in bits) for bits in flips]


def corpus() -> list[tuple]:
    rng = random.Random(6)
    texts = [generate_text(rng, rng.randint(1, 50)) for _ in range(30)] + [
        "One hot text"
    ] * 40
    words = generate_text(rng, 600).split()
    for _ in range(40):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        texts.append(" ".join(words))
    return [*enumerate([*texts, "one HOT\ttext"]), *EDGE_CASE_ROWS]


@settings(deadline=None, max_examples=40)
@given(st.integers(), st.integers(0, 8))
def test_trie_traversal_finds_each_close_pair_once(seed, max_distance):
    rng = random.Random(seed)
    fingerprints = sorted(
        {
            *generate_similar_fingerprints(rng, 60, 4),
            *generate_similar_fingerprints(rng, 60, 30),
            0,
            UINT64_MASK,
        }
    )
    tries = build_tries(
        np.array(fingerprints, np.uint64), np.ones(len(fingerprints) - 1, bool)
    )
    pairs = [
        tuple(sorted((fingerprints[left], fingerprints[right])))
        for batch in iter_close_leaf_pairs(tries, max_distance)
        for left, right in zip(*batch, strict=True)
    ]
    assert sorted(pairs) == find_near_duplicate_pairs(fingerprints, max_distance)


@pytest.mark.parametrize("max_leaves", [8192, 120])
def test_splitting_oversized_subtrie_preserves_connected_components(spark, max_leaves):
    rng = random.Random(7)
    unsigned = [
        *generate_similar_fingerprints(rng, 600, 7),
        *generate_similar_fingerprints(rng, 100, 5),
        *generate_similar_fingerprints(rng, 200, 40),
    ]
    fingerprints = np.array(unsigned, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    edges = find_hamming_edges(df, 4, max_leaves).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(8).sample(range(-50, 50), 40)
    edges = [
        *itertools.pairwise(chain),
        *((900, n) for n in range(100, 200)),
        (7000, 7000),
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert to_multiset(result_df) == to_multiset(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_groups_match_reference_on_edge_case_corpus(spark):
    results = find_near_duplicates(documents(spark, corpus())).collect()
    unsigned_rows = [
        (doc_id, fp & UINT64_MASK, *group) for doc_id, fp, *group in results
    ]
    assert to_multiset(unsigned_rows) == to_multiset(reference_simhash_dedup(corpus()))


def test_dedup_keeps_one_unchanged_row_per_group(spark, no_broadcasts):
    docs = documents(spark, corpus())
    deduped_df = drop_near_duplicates(docs)
    assert_rows_unchanged(deduped_df, docs)
    expected = {
        (doc_id, fp)
        for doc_id, fp, canonical_id, _ in reference_simhash_dedup(corpus())
        if doc_id == canonical_id
    }
    assert to_multiset(
        (row.doc_id, reference_simhash(row.text)) for row in deduped_df.collect()
    ) == to_multiset(expected)


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference(spark, sample_tables):
    expected = reference_simhash_dedup(
        read_sample_rows(sample_tables, "documents", "doc_id", "text")
    )
    expected_hex = [(doc_id, f"{fp:016x}", *group) for doc_id, fp, *group in expected]
    assert to_multiset(queries.simhash_groups(spark, sample_tables)) == to_multiset(
        expected_hex
    )
