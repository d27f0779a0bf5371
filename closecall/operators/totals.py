"""Compute the counters for a job report in a single Spark action."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def collect_totals(*inputs: DataFrame | tuple[DataFrame, str]) -> tuple[int, ...]:
    """Return the row count of each DataFrame, or the column sum of each (DataFrame, column)."""

    def select_amounts(
        index: int, df: DataFrame, column: str | None = None
    ) -> DataFrame:
        amount = col(column) if column else lit(1)
        return df.select(lit(index).alias("part"), amount.cast("long").alias("amount"))

    tagged_dfs = [
        (
            select_amounts(index, *item)
            if isinstance(item, tuple)
            else select_amounts(index, item)
        )
        for index, item in enumerate(inputs)
    ]
    sums = [F.sum(when(col("part") == i, col("amount"))) for i in range(len(inputs))]
    (totals,) = reduce(DataFrame.union, tagged_dfs).agg(*sums).collect()
    return tuple(total or 0 for total in totals)
