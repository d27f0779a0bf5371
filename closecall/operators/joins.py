"""Broadcast and rebalance hints for the smaller side of a join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# About 50 MB of tickers.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(
    keys_df: DataFrame, n_rows: int, limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Broadcast `keys_df` if `n_rows` is at most `limit`; otherwise leave it to a shuffle join."""
    return broadcast(keys_df) if n_rows <= limit else keys_df


def prepare_for_skewed_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it back to rows with skewed keys.

    Adaptive query execution only splits a skewed partition if both sides of the join come directly
    from a shuffle. An aggregate is already partitioned by its key and would not be shuffled again,
    so this hint discards that partitioning.
    """
    return aggregated_df.hint("rebalance")
