"""Sets of 64-bit integers, stored as disjoint inclusive ranges from `first` to `last`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    try_add,
)

from closecall.operators.ordered import (
    with_even_slices,
    min_after,
    sum_before,
    with_running_aggregates,
)

INT64_MIN = -(2**63)
INT64_MAX = 2**63 - 1


def subtract_from_ranges(
    ranges: DataFrame, numbers: DataFrame, key: Sequence[str], number_col: str
) -> DataFrame:
    """Remove each key's `numbers`, which may contain duplicates, from its `ranges`.

    Uses a sweep line: a range contributes +1 at its start and -1 after its end, and a number does
    the opposite. The remaining ranges are where the running sum is 1. The deltas of consecutive
    numbers cancel out in an aggregation, so only the boundaries of runs are sorted.
    """

    def to_deltas(
        df: DataFrame, first_col: str, last_col: str, delta: int
    ) -> DataFrame:
        start_event = struct(col(first_col).alias("position"), lit(delta).alias("step"))
        end_event = struct(
            try_add(last_col, lit(1)).alias("position"), lit(-delta).alias("step")
        )
        return df.select(*key, inline(array(start_event, end_event))).filter(
            isnotnull("position")
        )

    boundaries = (
        to_deltas(ranges, "first", "last", 1)
        .unionByName(to_deltas(numbers, number_col, number_col, -1))
        .groupBy(*key, "position")
        .agg(F.sum("step").alias("step"))
        .filter(col("step") != 0)
    )
    running_sums = with_running_aggregates(
        with_even_slices(boundaries, [*key, "position"]),
        key,
        ["position"],
        level_before=sum_before(col("step")),
        next_edge=min_after(col("position")),
    )
    range_end = coalesce(col("next_edge") - 1, lit(INT64_MAX))
    remaining = running_sums.filter(col("level_before") + col("step") == 1)
    return remaining.select(
        *key, col("position").alias("first"), range_end.alias("last")
    )
