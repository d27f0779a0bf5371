"""Connect fingerprints within a Hamming distance using distributed trie self-joins.

By the pigeonhole principle, if the bits are partitioned into k + 1 blocks, two fingerprints that
differ in at most k bits match on at least one block. The top level of the trie is therefore a
shuffle, with one subtrie per block and block value, and `hamming_trie` self-joins each subtrie.
Oversized subtries, caused by a large corpus or by many similar documents, are split recursively on
the bits that still vary within them. This bounds the group size per task without losing any edges.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from closecall.llm.hamming_trie import build_tries, find_component_roots
from closecall.llm.workers import choose_group_count, prepare_workers
from closecall.session import cut_lineage

MAX_LEAVES = 8192
LEAVES_PER_GROUP = 100_000

# `settled` is a bitmask; a subtrie holds the fingerprints where `fingerprint & settled == path`.
SUBTRIE_KEY = ["settled", "path"]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Return edges (`one`, `other`) between values of the `fingerprint` column.

    The edges form the same connected components as all pairs within `max_distance`. Each subtrie
    emits a spanning forest instead of every pair, so there are only a few edges per distinct value.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, not {max_distance}")
    prepare_workers(fingerprints.sparkSession)
    pending = cut_lineage(fingerprints.select("fingerprint").distinct())
    pending = pending.withColumn(
        "splits", lit(np.array(_compute_block_masks(-1, max_distance + 1)))
    )
    edges = []
    while True:
        n_leaves = pending.count() * (max_distance + 1)
        leaves = pending.select(
            "fingerprint", explode("splits").alias("settled")
        ).withColumn("path", col("fingerprint").bitwiseAND(col("settled")))
        oversized = cut_lineage(
            _find_oversized_subtries(leaves, max_distance, max_leaves)
        )
        if oversized.count() == 0:
            edges.append(_join_subtries(leaves, n_leaves, max_distance))
            return reduce(DataFrame.union, edges)
        edges.append(
            _join_subtries(
                leaves.join(oversized, SUBTRIE_KEY, "left_anti"), n_leaves, max_distance
            )
        )
        splits = oversized.withColumn(
            "splits", _block_masks_column("open_bits", max_distance + 1)
        )
        pending = cut_lineage(
            leaves.join(splits, SUBTRIE_KEY).select("fingerprint", "splits")
        )


def _compute_block_masks(varying_mask: int, n_blocks: int) -> list[int]:
    """Assign the varying bits to blocks round-robin and return a signed mask for each block.

    Each mask covers the block's own bits plus all bits that are already fixed.
    """
    bits = [1 << position for position in range(63)] + [-1 << 63]
    varying_bits = [bit for bit in bits if varying_mask & bit]
    return [
        ~varying_mask | sum(varying_bits[block::n_blocks]) for block in range(n_blocks)
    ]


def _block_masks_column(varying_mask_col: str, n_blocks: int) -> Column:
    @arrow_udf("array<long>")
    def block_masks_udf(masks: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_block_masks(m, n_blocks) for m in masks.to_pylist()],
            pa.list_(pa.int64()),
        )

    return block_masks_udf(varying_mask_col)


def _find_oversized_subtries(
    leaves: DataFrame, max_distance: int, max_leaves: int
) -> DataFrame:
    varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    sizes = leaves.groupBy(*SUBTRIE_KEY).agg(
        count("*").alias("size"), varying_mask.alias("open_bits")
    )
    # A subtrie with fewer varying bits than blocks can't be split, and has at most 2**k distinct leaves.
    return sizes.filter(
        (col("size") > max_leaves) & (bit_count("open_bits") > max_distance)
    )


def _join_subtries(leaves: DataFrame, n_leaves: int, max_distance: int) -> DataFrame:
    """Hash-partition subtries into groups and self-join each group's subtries in one traversal."""
    n_groups = choose_group_count(leaves.sparkSession, n_leaves, LEAVES_PER_GROUP)

    def find_group_edges(group: pa.Table) -> pa.Table:
        columns = [*SUBTRIE_KEY, "fingerprint"]
        rows = group.group_by(columns, use_threads=False).aggregate([])
        rows = rows.sort_by([(name, "ascending") for name in columns])
        masks, paths, values = (rows[name].to_numpy() for name in columns)
        same_trie = (masks[1:] == masks[:-1]) & (paths[1:] == paths[:-1])
        tries = build_tries(values.view(np.uint64), same_trie)
        roots = values[find_component_roots(tries, max_distance)]
        return pa.table(
            {"one": values[roots != values], "other": roots[roots != values]}
        )

    return (
        leaves.withColumn("group", pmod(xxhash64(*SUBTRIE_KEY), lit(n_groups)))
        .groupBy("group")
        .applyInArrow(find_group_edges, "one long, other long")
    )
