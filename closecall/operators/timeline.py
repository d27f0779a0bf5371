"""Cumulative aggregates per ticker, evaluated at a fixed time offset from each row.

Rows are split into time slices that overlap by that offset, and a window runs over each slice. This
distributes a busy market over time, but does not help with a spike such as an election night.
Slices too large for one task therefore use a slower fallback that gives the same result and can
split them anywhere, even between rows in the same microsecond.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when

from closecall.functions.literals import explode_values
from closecall.functions.times import HOUR
from closecall.operators.joins import broadcast_if_small
from closecall.operators.merge import anti_join, merge_partial_aggregates, semi_join
from closecall.operators.ordered import (
    IS_OVERLAP_COLUMN,
    SLICE_COLUMN,
    RunningAggregate,
    with_even_slices,
    with_overlapping_slices,
    with_running_aggregates,
)
from closecall.session import cut_lineage

# Expected number of sampled rows for a slice at the `max_rows` limit.
_HITS_AT_LIMIT = 200


class SliceConfig(NamedTuple):
    """The time span of a slice and the approximate maximum number of its rows per task."""

    width: int = 12 * HOUR
    max_rows: int = 1_000_000


class CumulativeAggregate(NamedTuple):
    """A running aggregate evaluated up to and including `offset` after each row's timestamp."""

    offset: int
    running: RunningAggregate


def with_cumulative_aggregates(
    df: DataFrame,
    time_col: str,
    measures: Mapping[str, CumulativeAggregate],
    slice_config: SliceConfig,
) -> DataFrame:
    """Return the distinct rows of `df` with one additional column per measure.

    All aggregates for a row share a starting point, no later than the row's timestamp or its
    smallest offset. Use them to get the latest value at an offset, or subtract two sums to get the
    sum between their offsets.
    """
    offsets = [0, *[measure.offset for measure in measures.values()]]
    slice_key = ["ticker", SLICE_COLUMN]

    def assign_slices(input_df: DataFrame) -> DataFrame:
        sliced = with_overlapping_slices(
            input_df, time_col, slice_config.width, -min(offsets), max(offsets)
        )
        return sliced.withColumn("_at", unix_micros(time_col))

    # The sample only selects the strategy for each slice. Both strategies process all rows.
    fraction = min(1.0, _HITS_AT_LIMIT / slice_config.max_rows)
    slice_sizes = (
        assign_slices(df.select("ticker", time_col).sample(fraction, seed=0))
        .groupBy(slice_key)
        .count()
    )
    hot_slices = slice_sizes.filter(
        col("count") > fraction * slice_config.max_rows
    ).select(slice_key)

    if hot_slices.isEmpty():
        return _aggregate_with_range_frames(
            assign_slices(df.distinct()), df.columns, measures
        )
    hot_slices = cut_lineage(hot_slices)
    hot_slices = broadcast_if_small(hot_slices, hot_slices.count())
    sliced = assign_slices(df)
    regular_df = _aggregate_with_range_frames(
        anti_join(sliced, hot_slices, slice_key).distinct(), df.columns, measures
    )
    hot_df = _aggregate_with_probe_rows(
        semi_join(sliced, hot_slices, slice_key).distinct(), df.columns, measures
    )
    return regular_df.unionByName(hot_df)


def _aggregate_with_range_frames(
    sliced: DataFrame, columns: list[str], measures: Mapping[str, CumulativeAggregate]
) -> DataFrame:
    """Compute the measures using range frames with an unbounded start.

    Spark updates these frames incrementally, but would recompute a sliding frame for each row.
    """
    time_window = Window.partitionBy("ticker", SLICE_COLUMN).orderBy("_at")
    agg_exprs = {}
    for name, (offset, running) in measures.items():
        frame = time_window.rangeBetween(Window.unboundedPreceding, offset)
        # Merging with null makes an empty frame sum to 0, matching `_aggregate_with_probe_rows`.
        agg_exprs[name] = running.merge(
            running.aggregate(running.value).over(frame), lit(None)
        )
    return (
        sliced.withColumns(agg_exprs)
        .filter(~col(IS_OVERLAP_COLUMN))
        .select(*columns, *measures)
    )


def _aggregate_with_probe_rows(
    sliced: DataFrame, columns: list[str], measures: Mapping[str, CumulativeAggregate]
) -> DataFrame:
    """Interleave a probe row for each row and offset, and read the running aggregates there."""
    offset = col("_offset")
    offsets = sorted({measure.offset for measure in measures.values()})
    # Data rows get a null offset so that they sort before probes with the same timestamp.
    with_probes = (
        sliced.withColumnRenamed(SLICE_COLUMN, "_period")
        .withColumn("_offset", explode_values([None, *offsets], "bigint"))
        .filter(offset.isNull() | ~col(IS_OVERLAP_COLUMN))
        .withColumn("_at", col("_at") + coalesce(offset, lit(0)))
    )
    key = ["ticker", "_period"]
    order = ["_at", "_offset", *[name for name in columns if name != "ticker"]]
    data_row_aggs = {
        name: running._replace(value=when(offset.isNull(), running.value))
        for name, (_, running) in measures.items()
    }
    running_df = with_running_aggregates(
        with_even_slices(with_probes, [*key, *order]), key, order, **data_row_aggs
    )
    probe_values = {
        name: F.max(when(offset == measure.offset, col(name)))
        for name, measure in measures.items()
    }
    return merge_partial_aggregates(
        running_df.filter(offset.isNotNull()), columns, probe_values
    )
