"""Tests for exact deduplication, checked against an in-memory grouping of normalised texts."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closecall.llm import queries, queries_sql
from closecall.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from closecall.llm.quotient_filter import CountingQuotientFilter
from tests.comparing import assert_tables_equal, run_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_unchanged,
    to_multiset,
    documents,
    id_order,
    generate_text,
)


def corpus() -> list[tuple]:
    rng = random.Random(1)
    texts = [generate_text(rng, 5) for _ in range(60)]
    duplicates = [
        t.replace(" ", rng.choice(["", "  ", "\n"])) for t in rng.choices(texts, k=30)
    ]
    return [
        *enumerate([*texts, *duplicates, *["one hot text"] * 60, "ONE hot text"]),
        *EDGE_CASE_ROWS,
    ]


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), id_order(row[0]))
    ):
        groups[re.sub("[ \t-\r]", "", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


@settings(deadline=None)
@given(st.data(), st.sampled_from([1, 4, 11, 48, 63]))
def test_merging_filters_preserves_counts(data, bits):
    fingerprints = st.lists(st.integers(0, 2**bits - 1), min_size=1)
    partitions = data.draw(st.lists(fingerprints, min_size=1, max_size=4))
    filters = [
        CountingQuotientFilter.from_sorted(
            *np.unique(partition, return_counts=True), bits
        )
        for partition in partitions
    ]
    values, counts = CountingQuotientFilter.merged(filters, bits).entries()
    assert list(zip(values, counts, strict=True)) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_reports_only_duplicate_fingerprints(spark):
    df = spark.range(0, 1500, 1, 5).selectExpr("id % 1000 * 7919 AS fingerprint")
    assert to_multiset(find_duplicate_fingerprints(df, 24)) == to_multiset(
        (n * 7919,) for n in range(500)
    )


@pytest.mark.parametrize("fingerprint_bits", [48, 3])
def test_groups_are_exact_even_when_fingerprints_collide(spark, fingerprint_bits):
    actual = find_exact_duplicates(documents(spark, corpus()), fingerprint_bits)
    assert to_multiset(actual) == to_multiset(reference_exact_dedup(corpus()))


def test_keeps_one_unchanged_row_per_group(spark, no_broadcasts):
    docs = documents(spark, corpus())
    deduped_df = drop_exact_duplicates(docs)
    assert_rows_unchanged(deduped_df, docs)
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        row[:1] for row in reference_exact_dedup(corpus()) if row[3]
    )


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_tables):
    expected = run_sql(sample_tables, queries_sql.EXACT_DEDUP)
    assert_tables_equal(queries.exact_dedup(spark, sample_tables), expected)
