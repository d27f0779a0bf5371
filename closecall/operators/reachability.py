"""Reachability in a directed graph that consists mostly of long chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from closecall.session import as_written_table


def find_reachable(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each (`source`, `target`) where target is reachable from one of source's `starts`.

    Both inputs have `source` and `target` columns of the same type; each row of `starts` assigns a
    start node to a source. The graph may contain branches, merges and cycles.

    Uses pointer jumping: each iteration follows the jumps from the nodes reached so far, then
    doubles the jump length. A chain of n nodes takes about log2(n) iterations and is distributed
    across all tasks. Jumps pass only through nodes with a single successor, which limits them to
    one per node and length. A branch node's edges are followed only for sources that reach it. The
    chains downstream then need the shorter jumps again, so those are retained if the graph has
    branches.
    """
    is_jump = col("is_jump")
    successors = edges.groupBy("source").agg(
        F.min("target").alias("target"),
        (F.min("target") == F.max("target")).alias("is_jump"),
    )
    n_nodes, n_branch_nodes = successors.agg(count("*"), count_if(~is_jump)).first()
    paths = starts.withColumn("is_jump", lit(False)).unionByName(
        successors.filter(is_jump)
    )
    steps = edges.select("source", "target")
    prev_n_reached, jump_length = None, 1
    while True:
        paths = as_written_table(paths.distinct())
        reached = paths.filter(~is_jump)
        jumps = paths.filter(is_jump)
        n_reached = reached.count()
        if n_reached == prev_n_reached:
            return reached.drop("is_jump")
        if 1 < jump_length <= n_nodes:
            longest_jumps = jumps.drop("is_jump")
            steps = (
                steps.unionByName(longest_jumps) if n_branch_nodes else longest_jumps
            )
        paths = reached.unionByName(_follow_edges(reached, steps)).unionByName(
            _follow_edges(jumps, jumps)
        )
        prev_n_reached = n_reached
        jump_length = 2 * jump_length


def _follow_edges(paths: DataFrame, steps: DataFrame) -> DataFrame:
    next_hops = steps.select(col("source").alias("via"), "target")
    return paths.withColumnRenamed("target", "via").join(next_hops, "via").drop("via")
