"""K-means clustering of price paths.

MLlib's k-means is sensitive to partitioning and may leave clusters empty. Here each iteration is
one aggregation over integer cents, so the same paths always produce the same clusters.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    forall,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from closecall.analytics.forecasts import collect_hourly_prices
from closecall.functions.literals import typed_literal
from closecall.session import cut_lineage

PATH_HOURS = (96, 48, 24, 12, 4)

_MAX_PASSES = 300


def build_price_paths(
    markets: DataFrame, candles: DataFrame, hours_before: Sequence[int] = PATH_HOURS
) -> DataFrame:
    """Return `ticker` and `price_path` for markets with an hourly price at all `hours_before`."""
    paths = collect_hourly_prices(markets, candles, hours_before, "price_path")
    return paths.filter(forall("price_path", lambda price: price.isNotNull()))


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return an array of the row's squared distance to each centroid."""

    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = zip_with("price_path", centroid, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(
        typed_literal(centroids.tolist(), "array<array<double>>"), squared_distance_to
    )


def _nearest(centroids: np.ndarray) -> Column:
    indexed_distances = transform(
        _squared_distances(centroids),
        lambda d, i: struct(d.alias("distance"), i.alias("number")),
    )
    return array_min(indexed_distances)["number"]


def starting_centres(paths: DataFrame, k: int, seed: int) -> np.ndarray:
    """Sample up to k distinct initial centroids from all paths by k-means++, one aggregation each.

    Each draw is a weighted random sample. Every path gets an exponentially distributed sort key,
    derived from a hash for reproducibility, with a rate of its count times its squared distance to
    the nearest centroid so far. The path with the smallest key becomes the next centroid.
    """
    path_counts = cut_lineage(paths.groupBy("price_path").count())
    centroids, weight = [], col("count")
    for draw in range(k):
        random_bits = shiftrightunsigned(
            xxhash64(lit(seed), lit(draw), "price_path"), 12
        )
        sort_key = -log((random_bits + 1) / 2**52) / weight
        sampled_row = (
            path_counts.filter(weight > 0).orderBy(sort_key, "price_path").first()
        )
        if sampled_row is None:
            break
        centroids.append(sampled_row.price_path)
        weight = col("count") * array_min(
            _squared_distances(np.array(centroids, float))
        )
    return np.array(centroids, float)


def cluster_paths(
    paths: DataFrame, k: int = 6, max_reassigned_fraction: float = 0.005, seed: int = 0
) -> DataFrame:
    """Add `cluster_no` and the Euclidean `distance` to that cluster's centroid.

    Produces k non-empty clusters, or one per distinct path if there are fewer than k. Iteration
    stops when at most `max_reassigned_fraction` of the rows are closer to another centroid.
    """
    paths = cut_lineage(paths)
    centroids = starting_centres(paths, k, seed)
    if not len(centroids):
        return paths.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})
    mean_path = array(*[avg(col("price_path")[i]) for i in range(centroids.shape[1])])

    # `centroids` holds the means of the clusters assigned using `prev_centroids`.
    prev_centroids = None
    for _ in range(_MAX_PASSES):
        is_reassigned = (
            lit(True)
            if prev_centroids is None
            else _nearest(prev_centroids) != col("cluster_no")
        )
        cluster_stats = (
            paths.withColumn("cluster_no", _nearest(centroids))
            .groupBy("cluster_no")
            .agg(count("*"), count_if(is_reassigned), mean_path)
            .collect()
        )
        cluster_ids, sizes, reassigned_counts, means = zip(
            *sorted(cluster_stats), strict=True
        )
        if sum(reassigned_counts) <= max_reassigned_fraction * sum(sizes):
            distance = sqrt(_squared_distances(centroids)[col("cluster_no")])
            clustered_df = paths.withColumn("cluster_no", _nearest(prev_centroids))
            return clustered_df.withColumn("distance", distance)
        if len(cluster_ids) == len(centroids):
            prev_centroids, centroids = centroids, np.array(means)
        else:
            prev_centroids, centroids = None, _reseed_empty_cluster(
                paths, centroids, cluster_ids
            )
    raise ArithmeticError("the clusters did not settle")


def _reseed_empty_cluster(
    paths: DataFrame, centroids: np.ndarray, non_empty_ids: Sequence[int]
) -> np.ndarray:
    """Move one empty cluster's centroid to the path that is farthest from its nearest centroid."""
    min_squared_distance = array_min(_squared_distances(centroids))
    farthest_path = paths.agg(
        F.max(struct(min_squared_distance, "price_path"))["price_path"]
    ).first()[0]
    new_centroids = centroids.copy()
    new_centroids[min(set(range(len(centroids))) - set(non_empty_ids))] = farthest_path
    return new_centroids
