"""Test source mixing against hand-computed targets and a sort-based reference schedule."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from closecall.llm import queries
from closecall.llm.mixing import (
    compute_capped_targets,
    apply_mix,
    plan_mix,
    count_sampled_words,
)
from closecall.llm.schedule import build_source_schedule
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_unchanged,
    to_multiset,
    documents,
    generate_text,
    read_sample_rows,
)

WEIGHTS = {"hot": 1, "rare": 5, "usual": 2, None: 0.1}


def corpus() -> list[tuple]:
    rng = random.Random(11)
    sources = ["hot"] * 150 + ["usual"] * 60 + ["rare"] * 5 + ["unwanted"] * 5
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (500, "", "wordless"), *EDGE_CASE_ROWS[:-1]]


def test_excess_is_redistributed_until_no_target_exceeds_cap():
    assert compute_capped_targets([10, 100, 290], [5, 2, 1], 1.5, 2) == [20, 200, 380]
    assert compute_capped_targets([400, 200, 200], [5, 2, 1], 1.5, 2) == [750, 300, 150]
    assert compute_capped_targets([0, 10, 10], [5, 0, 1], 1.5, 2) == [0, 0, 20]
    assert compute_capped_targets([], [], 1.5, 2) == []


@pytest.mark.parametrize("n_blocks", [[500, 0, 217, 1, 82], [64], [3, 1, 0]])
def test_schedule_matches_sorted_van_der_corput_sequence(spark, n_blocks):
    n_slots = sum(n_blocks)
    sorted_slots = sorted(range(n_slots), key=lambda slot: f"{slot:020b}"[::-1])
    sources = [source for source, count in enumerate(n_blocks) for _ in range(count)]
    source_by_slot = dict(zip(sorted_slots, sources, strict=True))

    schedule = sorted(build_source_schedule(spark, n_blocks, seed=0).collect())
    slot_counts = Counter()
    for slot, source, rank, _ in schedule:
        assert (source, rank) == (source_by_slot[slot], slot_counts[source])
        assert abs(rank - slot * n_blocks[source] / n_slots) <= math.log2(n_slots)
        slot_counts[source] += 1
    expected_blocks = [
        (source, b) for source, count in enumerate(n_blocks) for b in range(count)
    ]
    assert sorted((row.source_index, row.block) for row in schedule) == expected_blocks


def test_blocks_are_full_and_each_source_meets_target(spark, several_partitions):
    mix = plan_mix(documents(spark, corpus()), WEIGHTS, 1.5, 2, block_words=32)
    sampled_words, targets = Counter(), {}
    report = count_sampled_words(mix).collect()
    for row in report:
        epochs = row.target / (row.source_size or 1)
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
        sampled_words[row.source] += row.taken
        targets[row.source] = round(row.target)
    assert len(report) == len(corpus())
    assert sampled_words == Counter(targets)
    assert targets["unwanted"] == targets["wordless"] == 0

    words_by_slot, source_by_slot = Counter(), {}
    for span in sorted(mix.spans.collect(), key=lambda span: (span.slot, span.offset)):
        assert span.offset == words_by_slot[span.slot]
        assert source_by_slot.setdefault(span.slot, span.source) == span.source
        words_by_slot[span.slot] += span.n_words
    assert sorted(words_by_slot) == list(range(len(words_by_slot)))
    partial_block_sizes = [target % 32 for target in targets.values() if target % 32]
    assert sorted(n for n in words_by_slot.values() if n != 32) == sorted(
        partial_block_sizes
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    def collect_mixed_rows(n_partitions: int, seed: int) -> list[tuple]:
        docs = documents(spark, corpus(), n_partitions)
        mix = plan_mix(docs, WEIGHTS, 1.5, 2, block_words=32, seed=seed)
        return apply_mix(docs, mix).select("doc_id", "text").collect()

    assert (
        collect_mixed_rows(1, seed=0)
        == collect_mixed_rows(5, seed=0)
        != collect_mixed_rows(5, seed=1)
    )


def test_apply_mix_repeats_whole_documents_by_sample_count(spark):
    docs = documents(spark, [*corpus(), EDGE_CASE_ROWS[-1]])
    mix = plan_mix(docs, itertools.cycle([5, 2, 1]), 1.5, 2)
    expected_counts = Counter()
    for row in count_sampled_words(mix).collect():
        expected_counts[(row.doc_id,)] += math.floor(row.taken / (row.size or 1) + 0.5)
    mixed_df = apply_mix(docs, mix)
    assert_rows_unchanged(mixed_df, docs)
    assert to_multiset(mixed_df.select("doc_id")) == expected_counts


def test_empty_table(spark):
    docs = documents(spark, [])
    mix = plan_mix(docs, WEIGHTS)
    assert count_sampled_words(mix).count() == apply_mix(docs, mix).count() == 0


def test_missing_source_weight_raises(spark):
    with pytest.raises(ValueError, match="needs a weight"):
        plan_mix(documents(spark, corpus()), [1, 2])


def test_query_targets_match_iterative_redistribution(spark, sample_tables):
    sizes = defaultdict(int)
    for source, text in read_sample_rows(sample_tables, "documents", "source", "text"):
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped, targets = dict(zip(sorted_sources, itertools.cycle([5, 2, 1]))), {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped.values()
        )
        capped = {
            s: 2 * sizes[s]
            for s in uncapped
            if uncapped[s] * words_per_weight > 2 * sizes[s]
        }
        if not capped:
            break
        targets |= capped
        uncapped = {
            source: uncapped[source] for source in uncapped.keys() - capped.keys()
        }
    targets |= {
        source: weight * words_per_weight for source, weight in uncapped.items()
    }

    by_source = queries.source_mix(spark, sample_tables).groupBy(
        "source", "source_size", "target"
    )
    for source, source_size, target, size, sampled_words in by_source.sum(
        "size", "taken"
    ).collect():
        assert source_size == size == sizes[source]
        assert target == pytest.approx(targets.pop(source))
        assert abs(sampled_words - target) <= 0.5
    assert not targets
