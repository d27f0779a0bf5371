"""Validation and deduplication of the raw trade tape, which has duplicate and invalid trades."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from closecall.functions.conditions import first_matching_label
from closecall.functions.prices import MAX_PRICE, MIN_PRICE, is_tradable
from closecall.functions.times import MINUTE, elapsed_micros, time_id_sort_key
from closecall.operators.grouping import Grouping, DataFrameTransform

LATE_ARRIVAL_THRESHOLD = 10 * MINUTE


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return trades with a tradable price and a positive quantity, without deduplicating."""
    return trades.filter(is_tradable(col("price"), col("qty")))


def clean_trades(
    trades: DataFrame,
    *columns: str,
    by: Sequence[str] = ("trade_id",),
    then: DataFrameTransform = lambda df: df,
) -> DataFrame:
    """Return valid, deduplicated trades with `trade_id` and the given columns.

    Rows that share an id are exact duplicates, so `distinct` on these columns is sufficient. Unlike
    `dropDuplicates` on the id, it runs as a hash aggregation and shuffles no unused columns.
    `then` is applied to the result. It must process each `by` group independently, and reuses the
    deduplication shuffle. This call eagerly scans the tape once to size that shuffle's tasks.
    """
    valid_trades = filter_valid_trades(trades).select("trade_id", *columns)
    return Grouping.of(valid_trades, by).aggregate(
        valid_trades, lambda df: then(df.distinct())
    )


def trade_sort_key() -> Column:
    """Return a sort key that orders trades by timestamp, breaking ties by id."""
    return time_id_sort_key("ts", "trade_id")


def rejection_reason() -> Column:
    """Return the reason a trade fails validation, or null if it is valid."""
    price, qty = col("price"), col("qty")
    return first_matching_label(
        {
            "missing_price": price.isNull(),
            "price_out_of_range": ~price.between(MIN_PRICE, MAX_PRICE),
            "missing_qty": qty.isNull(),
            "qty_not_positive": qty <= 0,
        }
    )


def is_late(allowed_delay: int = LATE_ARRIVAL_THRESHOLD) -> Column:
    """Return whether the exchange published the trade more than `allowed_delay` after execution."""
    return elapsed_micros("ts", "published_at") > allowed_delay
