"""Key-based operations: deduplication, merging partial aggregates, anti/semi joins and upserts."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, struct


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Keep one row per key, using an aggregation so hot keys are reduced before the shuffle.

    A window would send every row of a hot key to a single task.
    """
    other_cols = [name for name in df.columns if name not in (*key, *order)]
    deduplicated = df.groupBy(*key).agg(
        agg_func(struct(*order, *other_cols)).alias("_winner")
    )
    return deduplicated.select(*key, "_winner.*").select(df.columns)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`. Nulls sort first; the other columns break ties."""
    return _deduplicate_by_key(df, key, order, F.max)


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`. Nulls sort first; the other columns break ties."""
    return _deduplicate_by_key(df, key, order, F.min)


def merge_partial_aggregates(
    partials: DataFrame, key: Sequence[str], agg_exprs: Mapping[str, Column]
) -> DataFrame:
    """Merge partial results into one row per key. `agg_exprs` maps each column to its aggregate."""
    return partials.groupBy(*key).agg(
        *[agg_expr.alias(name) for name, agg_expr in agg_exprs.items()]
    )


def anti_join(df: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `existing`, i.e. those an insert-if-absent would add."""
    return df.join(existing.select(*key), list(key), "left_anti").select(df.columns)


def semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `keys_df`, preserving duplicates in `df`."""
    return df.join(keys_df.select(*key), list(key), "left_semi").select(df.columns)


def build_upsert_rows(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows to write for an upsert, with `is_new` marking inserts.

    Every column in `incoming` overwrites the existing value, even with null. Other columns keep
    their existing value and are null for new keys. Both inputs must have one row per key.
    """
    preserved_cols = [name for name in existing.columns if name not in incoming.columns]
    existing_values = existing.select(*key, *preserved_cols, lit(True).alias("_known"))
    merged = incoming.join(existing_values, list(key), "left")
    return merged.select(*existing.columns, isnull("_known").alias("is_new"))
