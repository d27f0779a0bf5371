"""Skew-tolerant ranks, running aggregates and time windows that split each key across tasks.

A window partitioned by ticker sorts the busiest market on a single core. These operators first
split each key into ordered slices. Windows run within a slice, and data from other slices is
supplied either as a single aggregate row or as a short overlap.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    unix_micros,
)

from closecall.functions.times import floor_div
from closecall.session import cut_lineage

SLICE_COLUMN = "_slice"
IS_OVERLAP_COLUMN = "_is_overlap"


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Restrict `window` to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_monotonic_id(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort by `order`, adding `_partition` and an increasing `_serial` ID.

    Spark resamples the range boundaries each time it evaluates a plan, so the result is
    checkpointed to give every consumer the same IDs.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_cols = {
        "_partition": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return cut_lineage(sorted_df.withColumns(id_cols))


def with_even_slices(
    df: DataFrame, order: Sequence[str | Column], max_rows: int = 250_000
) -> DataFrame:
    """Add `SLICE_COLUMN`, numbering slices of at most `max_rows` rows in `order`, despite skew."""
    sliced = with_monotonic_id(df, order).withColumn(
        SLICE_COLUMN, floor_div(col("_serial"), max_rows)
    )
    return sliced.drop("_partition", "_serial")


def with_global_rank(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a 1-based rank by `order`, which must have no ties, and the total row count `n_ranked`.

    Each range partition numbers its own rows, offset by the sizes of the preceding partitions.
    """
    with_ids = with_monotonic_id(df, order)
    partition_sizes = with_ids.groupBy("_partition").agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    n_preceding = coalesce(
        F.sum("size").over(preceding_rows_frame(Window.orderBy("_partition"))), lit(0)
    )
    # One row per shuffle partition, regardless of data volume.
    offsets = partition_sizes.select(
        "_partition",
        (n_preceding - col("first") + 1).alias("_offset"),
        F.sum("size").over(Window.partitionBy()).alias("n_ranked"),
    )
    return with_ids.join(broadcast(offsets), "_partition").select(
        *df.columns, (col("_serial") + col("_offset")).alias(output_col), "n_ranked"
    )


class RunningAggregate(NamedTuple):
    """An aggregate over preceding or following rows, with a function to merge partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows; 0 for the first row."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column) -> RunningAggregate:
    """Sum `value` over the following rows; 0 for the last row."""
    return RunningAggregate(value, F.sum, _null_safe_add, looks_ahead=True)


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum over preceding rows. Acts as `lag` on a struct led by the sort key."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Take the minimum over following rows. Acts as `lead` on a struct led by the sort key."""
    return RunningAggregate(value, F.min, least, looks_ahead=True)


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key. The key must be non-null and the order must have no ties.

    `df` must have a `SLICE_COLUMN` that is non-decreasing in `order`. Each row's result merges a
    window over its own slice with a window over the totals of the key's other slices.
    """

    def build_window(
        partition_by: Sequence[str], order_by: Sequence[str], measure: RunningAggregate
    ) -> WindowSpec:
        direction = desc if measure.looks_ahead else asc
        return preceding_rows_frame(
            Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        )

    slice_key = [*key, SLICE_COLUMN]
    slice_totals = []
    carry_exprs = []
    local_exprs = {}
    merged_exprs = {}
    for name, measure in measures.items():
        slice_agg = measure.aggregate(measure.value)
        cross_slice_agg = measure.aggregate(col(name)).over(
            build_window(key, [SLICE_COLUMN], measure)
        )
        slice_totals.append(slice_agg.alias(name))
        carry_exprs.append(cross_slice_agg.alias(name))
        local_exprs[name] = slice_agg.over(build_window(slice_key, order, measure))
        merged_exprs[name] = measure.merge(col(name), col(f"_carried.{name}"))

    carry_df = (
        df.groupBy(*slice_key)
        .agg(*slice_totals)
        .select(*slice_key, struct(*carry_exprs).alias("_carried"))
    )
    return (
        df.withColumns(local_exprs)
        .join(carry_df, slice_key)
        .withColumns(merged_exprs)
        .drop("_carried")
    )


def with_overlapping_slices(
    df: DataFrame, time_col: str, width: int, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Add `SLICE_COLUMN`, a time slice of `width`, and replicate rows into overlapping slices.

    A window over a slice then covers everything from `look_back` before to `look_ahead` after each
    of the slice's own rows. Replicated rows have `IS_OVERLAP_COLUMN` set, and the caller should
    drop them afterwards.
    """
    micros = unix_micros(time_col)
    first_slice = floor_div(micros - look_ahead, width)
    last_slice = floor_div(micros + look_back, width)
    replicated = df.withColumn(SLICE_COLUMN, explode(sequence(first_slice, last_slice)))
    return replicated.withColumn(
        IS_OVERLAP_COLUMN, col(SLICE_COLUMN) != floor_div(micros, width)
    )
