"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each edge is stored as (`node`, `root`), where `root` is the smaller endpoint. Each step is an
aggregation and a join whose skewed partitions AQE can split, so no task needs all neighbours of a
node, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from closecall.operators.joins import prepare_for_skewed_join
from closecall.session import as_written_table


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges (`one`, `other`), map each `node` to its component's smallest node as `root`.

    Root nodes have no row of their own in the result.
    """
    endpoints = greatest("one", "other").alias("node"), least("one", "other").alias(
        "root"
    )
    edges = as_written_table(
        pairs.filter(col("one") != col("other")).select(*endpoints).distinct()
    )
    while not _has_converged(edges):
        edges = as_written_table(_small_star(_large_star(edges)).distinct())
    return edges


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return prepare_for_skewed_join(min_neighbours.withColumnRenamed("node", join_key))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(_find_min_neighbours(edges, "root"), "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return edges.join(_find_min_neighbours(edges, "node"), "node").select(
        new_node.alias("node"), col("smallest").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.filter((col("has_root") == 1) & (col("n") > 1)).count() == 0
