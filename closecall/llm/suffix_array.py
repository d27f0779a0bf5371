"""Distributed suffix array construction and repeat detection over multiple sequences.

The input has one row per element: its `symbol`, its `position`, and the `end` and `length` of its
sequence. Positions are consecutive within a sequence, `end` is exclusive, and "earlier" means a
smaller position. Suffixes never cross sequence boundaries.

Identical suffixes are aggregated before each shuffle and share one suffix array entry. Windows are
partitioned by sequence or by array slice, so a very frequent symbol does not cause data skew.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    get,
    lead,
    lit,
    struct,
    zip_with,
)

from closecall.functions.times import floor_div
from closecall.llm.workers import choose_group_count, prepare_workers
from closecall.operators.ordered import with_global_rank, with_monotonic_id
from closecall.session import as_written_table, cut_lineage, get_shuffle_partitions

# Number of prefix-doubling levels covered by each step of the longest common prefix (LCP) search.
LEVELS_PER_STEP = 5
ENTRIES_PER_SLICE = 500_000
# Checkpoints are cheaper to plan than tables, so only write a table (which provides accurate size
# statistics) every few levels.
LEVELS_PER_TABLE = 8

ENTRY_SCHEMA = "rank long, symbol long, position long, lcp long, length long, source long, is_open boolean"


def find_maximal_repeats(sequences: DataFrame) -> DataFrame:
    """Find spans that also occur earlier and are not contained in a longer such span.

    Each row has a `position`, a `length`, and the position of an earlier occurrence as `source`.
    """
    prepare_workers(sequences.sparkSession)
    suffixes, max_length = rank_suffixes(sequences)
    first_occurrences = suffixes.groupBy("ranks").agg(
        F.min("position").alias("position")
    )
    entries = with_global_rank(first_occurrences, ["ranks"], "rank")

    duplicates = (
        suffixes.join(entries.select("ranks", col("position").alias("source")), "ranks")
        .filter(col("position") > col("source"))
        .select("position", (col("end") - col("position")).alias("length"), "source")
    )
    matches = duplicates.unionByName(
        _find_longest_previous_matches(with_lcp(entries, suffixes, max_length))
    )
    # Keep the longest match per end position, since it contains all the others.
    return (
        matches.filter(col("length") > 0)
        .groupBy(col("position") + col("length"))
        .agg(F.min(struct("position", "length", "source")).alias("longest"))
        .select("longest.*")
    )


def rank_suffixes(sequences: DataFrame) -> tuple[DataFrame, int]:
    """Rank suffixes by prefix doubling.

    Returns each suffix's `position`, `end` and `ranks`, along with the maximum sequence length.
    `ranks[j]` is the rank of the first `2**j` symbols, and the array stops growing once it covers
    the whole suffix. Comparing the arrays is therefore equivalent to comparing the suffixes.
    """

    def with_next_ranks(suffixes: DataFrame, span: int) -> DataFrame:
        next_ranks = lead("ranks", span).over(
            Window.partitionBy("end").orderBy("position")
        )
        materialize = (
            cut_lineage if span.bit_length() % LEVELS_PER_TABLE else as_written_table
        )
        return materialize(suffixes.withColumn("next_ranks", next_ranks))

    active = sequences.select(
        "position", "end", "length", array("symbol").alias("ranks")
    )
    active = with_next_ranks(active, 1)
    max_length = active.agg(F.max("length")).first()[0] or 0

    rank_cols, finished, span = ["ranks", "next_ranks"], [], 1
    while span < max_length:
        finished.append(active.filter(col("length") <= span))
        extendable = active.filter(col("next_ranks").isNotNull())
        # These suffixes are fully ranked, but longer ones still need them for `next_ranks`.
        tails = active.filter(col("next_ranks").isNull() & (col("length") > span))
        pair_ranks = with_monotonic_id(
            extendable.select(*rank_cols).distinct(), rank_cols
        )
        extended = extendable.join(pair_ranks, rank_cols).withColumn(
            "ranks", array_append("ranks", col("_serial"))
        )
        span *= 2
        active = with_next_ranks(extended.select(*tails.columns).union(tails), span)
    ranked = reduce(DataFrame.union, finished, active).select(
        "position", "end", "ranks"
    )
    return (
        cut_lineage(ranked.coalesce(get_shuffle_partitions(sequences.sparkSession))),
        max_length,
    )


def with_lcp(entries: DataFrame, suffixes: DataFrame, max_length: int) -> DataFrame:
    """Return each entry's `rank`, `position`, first `symbol`, and `lcp` with the previous entry.

    Prefix doubling has already ranked every block of `2**level` symbols. Suffixes are compared
    using large blocks first, then smaller blocks starting from the first mismatch.
    """
    predecessors = entries.select(
        (col("rank") + 1).alias("rank"), col("position").alias("previous")
    )
    pairs = entries.select(
        "rank",
        "position",
        col("ranks")[0].alias("symbol"),
        lit(0).cast("long").alias("lcp"),
    ).join(predecessors, "rank", "left")
    for level in reversed(range(0, max_length.bit_length(), LEVELS_PER_STEP)):
        blocks = _get_next_block_ranks(suffixes, level)
        for side in ("position", "previous"):
            pairs = pairs.withColumn("start", col(side) + col("lcp")).join(
                blocks.withColumnRenamed("blocks", f"{side}_blocks"), "start", "left"
            )
        n_equal = _common_prefix_length("position_blocks", "previous_blocks")
        pairs = pairs.withColumn("lcp", col("lcp") + n_equal * (1 << level))
        pairs = pairs.drop("start", "position_blocks", "previous_blocks")
    return pairs.drop("previous")


def _get_next_block_ranks(suffixes: DataFrame, level: int) -> DataFrame:
    """For each `start`, return the ranks of the next few complete blocks of `2**level` symbols."""
    strided_window = Window.partitionBy("end", col("position") % (1 << level)).orderBy(
        "position"
    )
    lookahead_window = strided_window.rowsBetween(0, (1 << LEVELS_PER_STEP) - 1)
    return suffixes.filter(col("end") - col("position") >= 1 << level).select(
        col("position").alias("start"),
        collect_list(get("ranks", level)).over(lookahead_window).alias("blocks"),
    )


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    is_equal = array_append(
        zip_with(left_col, right_col, lambda a, b: a.eqNullSafe(b)), False
    )
    return coalesce(array_position(is_equal, False) - 1, lit(0))


def _find_longest_previous_matches(entries: DataFrame) -> DataFrame:
    """For each entry, find the longest prefix shared with any entry at an earlier position.

    The first pass resolves LCP intervals within each slice of the array. Only the few entries that
    are earliest in an interval touching a slice boundary go through a second pass, which groups
    them across slices by first symbol.
    """
    entries = cut_lineage(entries)
    n_entries = entries.count()
    slice_size = (
        n_entries
        // choose_group_count(entries.sparkSession, n_entries, ENTRIES_PER_SLICE)
        + 1
    )
    unmatched = entries.withColumns(
        {
            "length": lit(0).cast("long"),
            "source": col("position"),
            "slice": floor_div(col("rank"), slice_size),
        }
    )
    per_slice = cut_lineage(
        unmatched.groupBy("slice").applyInArrow(_merge_lcp_intervals, ENTRY_SCHEMA)
    )
    cross_slice = (
        per_slice.filter("is_open")
        .groupBy("symbol")
        .applyInArrow(_merge_lcp_intervals, ENTRY_SCHEMA)
    )
    resolved = per_slice.filter(~col("is_open")).union(cut_lineage(cross_slice))
    return resolved.select("position", "length", "source")


def _merge_lcp_intervals(entries: pa.Table) -> pa.Table:
    """Merge adjacent entries into LCP intervals, deepest first.

    When two subintervals merge, their earliest entries are compared and the later one is matched
    to the earlier one. An entry stays open if its LCP with a slice boundary is longer than its
    match; its `lcp` is then relative to the previous open entry.
    """
    entries = entries.sort_by("rank")
    lcp = entries["lcp"].to_numpy()
    positions, lengths, sources = (
        entries[c].to_pylist() for c in ("position", "length", "source")
    )
    intervals = []
    for earliest, next_depth in enumerate([*lcp[1:].tolist(), 0]):
        while intervals and intervals[-1][0] >= next_depth:
            depth, candidate = intervals.pop()
            earliest, later = sorted((earliest, candidate), key=positions.__getitem__)
            if depth > lengths[later]:
                lengths[later], sources[later] = depth, positions[earliest]
        intervals.append((next_depth, earliest))

    left_boundary_lcp = np.minimum.accumulate(lcp)
    right_boundary_lcp = np.minimum.accumulate(
        np.append(lcp[1:], np.iinfo(np.int64).max)[::-1]
    )[::-1]
    is_open = np.maximum(left_boundary_lcp, right_boundary_lcp) > lengths
    open_lcp = np.zeros_like(lcp)
    open_lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    updated_cols = {
        "lcp": open_lcp,
        "length": lengths,
        "source": sources,
        "is_open": is_open,
    }
    return pa.table(
        {name: entries[name] for name in ("rank", "symbol", "position")} | updated_cols
    )
