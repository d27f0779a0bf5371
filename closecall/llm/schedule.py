"""A low-discrepancy schedule for interleaving blocks from multiple sources.

Slot t maps to the t-th van der Corput point: the bits of t, reversed after the binary point. The
unit interval is split by the sources' cumulative weights, and each slot is assigned to the source
whose subinterval contains its point. Each boundary is snapped to the point of that rank, so every
source gets exactly its number of slots. Any contiguous range of slots then contains each source in
proportion to its weight, with an error that is logarithmic in the length of the range.

Points can be counted from their bits alone, so computing a slot's rank within its source requires
no sort or shuffle, regardless of the source's size.
"""

import math
import random
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from closecall.llm.workers import prepare_workers

INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
SLOTS_PER_TASK = 1_000_000


def build_source_schedule(
    spark: SparkSession, n_blocks: Sequence[int], seed: int
) -> DataFrame:
    """Return one row per `slot` with its `source_index`, `rank` within that source, and `block`.

    Source `i` has `n_blocks[i]` blocks, which are assigned in shuffled order.
    """
    sizes = np.array(n_blocks, np.int64)
    n_slots = int(sizes.sum())
    n_bits = n_slots.bit_length()
    cumulative = np.append(0, np.cumsum(sizes))
    boundaries = _slot_of_rank(cumulative, n_slots, n_bits)
    strides, offsets = _draw_shuffle_params(n_blocks, seed)

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch["id"].to_numpy()
            point_ranks = _rank_of_slot(slots, n_slots, n_bits)
            sources = np.searchsorted(cumulative, point_ranks, side="right") - 1
            n_below_upper = _rank_of_slot(boundaries[sources + 1], slots, n_bits)
            ranks = n_below_upper - _rank_of_slot(boundaries[sources], slots, n_bits)
            blocks = (ranks * strides[sources] + offsets[sources]) % sizes[sources]
            columns = [slots, sources, ranks, blocks.astype(np.int64)]
            yield pa.record_batch(columns, ["slot", "source_index", "rank", "block"])

    slots_df = prepare_workers(spark).range(
        0, n_slots, 1, n_slots // SLOTS_PER_TASK + 1
    )
    return slots_df.mapInArrow(
        assign_slots, "slot long, source_index long, rank long, block long"
    )


def _count_congruent(
    residue: np.ndarray, bit: int, limit: int | np.ndarray
) -> np.ndarray:
    """Count the slots below `limit` that are congruent to `residue` modulo `2**(bit + 1)`."""
    return (limit - residue + (2 << bit) - 1) >> (bit + 1)


def _rank_of_slot(
    slots: np.ndarray, limit: int | np.ndarray, n_bits: int
) -> np.ndarray:
    """For each slot, count how many of the first `limit` points are less than its point."""
    count = np.zeros_like(slots)
    for bit in range(n_bits):
        count += (slots >> bit & 1) * _count_congruent(
            slots & ((1 << bit) - 1), bit, limit
        )
    return count


def _slot_of_rank(ranks: np.ndarray, limit: int, n_bits: int) -> np.ndarray:
    """Invert `_rank_of_slot`. Rank `limit` maps to a point greater than all others."""
    slots = np.zeros_like(ranks)
    for bit in range(n_bits):
        n_lower_half = _count_congruent(slots, bit, limit)
        is_upper = ranks >= n_lower_half
        ranks = ranks - is_upper * n_lower_half
        slots |= is_upper.astype(np.int64) << bit
    return slots


def _draw_shuffle_params(
    n_blocks: Sequence[int], seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a stride coprime to the block count and a random start offset for each source.

    Values are stored as Python integers because rank * stride can overflow 64 bits.
    """
    rng = random.Random(seed)
    strides = []
    for size in n_blocks:
        stride = int(size * INVERSE_GOLDEN_RATIO)
        while math.gcd(stride, size) != 1:
            stride += 1
        strides.append(stride)
    return np.array(strides, object), np.array(
        [rng.getrandbits(62) for _ in n_blocks], object
    )
