"""Run multiple aggregations on a single shuffle, with task sizes independent of data volume.

Spark runs a partial aggregation before each shuffle. When most keys are distinct, as when removing
rare duplicates, this only fills a hash table with the task's entire input, and each subsequent
aggregation shuffles the rows again. This module repartitions by key first and then aggregates
within each partition.
"""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64

ROWS_PER_TASK = 500_000

# Enough to estimate the size of a group that fills a task to within about 7%.
_SAMPLES_PER_TASK = 200

DataFrameTransform = Callable[[DataFrame], DataFrame]


class Grouping(NamedTuple):
    """The task count for grouping by `key`, and the hashes of hot keys too large for one task."""

    key: Sequence[str]
    n_tasks: int
    crowded: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "Grouping":
        """Estimate the task count and hot keys from a sample, in one pass.

        The estimates affect only partitioning, never the result.
        """
        fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK)
        samples_per_task = fraction * ROWS_PER_TASK
        group_sizes = (
            df.sample(fraction, seed=0).groupBy(xxhash64(*key).alias("group")).count()
        )
        hot_key_hash = when(col("count") > samples_per_task, col("group"))
        n_sampled, hot_key_hashes = group_sizes.agg(
            F.sum("count"), collect_list(hot_key_hash)
        ).first()
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        return cls(
            key, max(n_cores, ceil((n_sampled or 0) / samples_per_task)), hot_key_hashes
        )

    def aggregate(self, df: DataFrame, transform: DataFrameTransform) -> DataFrame:
        """Return `transform(df)`. Every aggregation in `transform` must group by at least `key`.

        Hot keys skip the repartition and use Spark's usual map-side partial aggregation.
        """
        if not self.crowded:
            return transform(df.repartition(self.n_tasks, *self.key))
        is_hot_key = xxhash64(*self.key).isin(*self.crowded)
        repartitioned = df.filter(~is_hot_key).repartition(self.n_tasks, *self.key)
        return transform(repartitioned).unionByName(transform(df.filter(is_hot_key)))
