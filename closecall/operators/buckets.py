"""Exact and approximate quantiles of a numeric column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    map_from_arrays,
    percentile_approx,
    struct,
)

from closecall.functions.literals import typed_literal
from closecall.functions.times import floor_div
from closecall.operators.ordered import (
    with_even_slices,
    sum_after,
    sum_before,
    with_running_aggregates,
)


def with_quantile_bucket(
    df: DataFrame, column: str, n_buckets: int, output_col: str
) -> DataFrame:
    """Add `output_col` as 1 + floor(n_buckets * (rows with a smaller value) / (total rows)).

    Unlike `ntile`, this keeps equal values in the same bucket and avoids a single-partition window.
    Only distinct values are ranked, and each row is then compared with at most `n_buckets` lower
    bounds. Null values are not counted and get a null bucket.
    """
    size = col("size")
    value_counts = (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("size"))
    )
    cumulative_counts = with_running_aggregates(
        with_even_slices(value_counts, [column]),
        key=[],
        order=[column],
        smaller=sum_before(size),
        larger=sum_after(size),
    )
    total = col("smaller") + size + col("larger")
    bucket = (floor_div(col("smaller") * n_buckets, total) + 1).cast("int")
    edges = (
        cumulative_counts.groupBy(bucket.alias("bucket"))
        .agg(F.min(column).alias("lowest"))
        .agg(collect_list(struct("bucket", "lowest")))
    )
    lower_edges = F.filter("_edges", lambda edge: edge["lowest"] <= col(column))
    with_edges = df.withColumn("_edges", edges.scalar())
    return with_edges.withColumn(output_col, array_max(lower_edges["bucket"])).drop(
        "_edges"
    )


def approx_percentiles(
    df: DataFrame,
    group_col: str,
    value: str | Column,
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return `group_col`, `pct`, the exact `n_rows` and an `estimate` per group and percentile.

    The estimate is a value from the group with a rank error of at most about `n_rows / accuracy`.
    Tasks build mergeable sketches, so a skewed group does not become a bottleneck.
    """
    fractions = [percent / 100 for percent in percents]
    aggregated = df.groupBy(group_col).agg(
        count("*").alias("n_rows"),
        percentile_approx(value, fractions, accuracy).alias("found"),
    )
    percentile_map = map_from_arrays(
        typed_literal(list(percents), "array<int>"), "found"
    )
    exploded = aggregated.select(
        group_col, "n_rows", explode(percentile_map).alias("pct", "estimate")
    )
    return exploded.select(group_col, "pct", "n_rows", "estimate")
