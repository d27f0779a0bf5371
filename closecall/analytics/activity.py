"""Approximate market activity metrics using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from closecall.functions.literals import explode_values
from closecall.functions.times import utc_date, utc_month
from closecall.sources.feed import deduplicate_updates
from closecall.sources.tape import clean_trades

# 2**15 registers give a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15

# A frequent-items sketch with n counters has a maximum error of about 3.5 / n of the total count.
_MAX_ITEMS_TRACKED = 10_000


def estimate_active_markets(
    trades: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return each trading day's exact `n_trades` and approximate distinct markets per window.

    One HyperLogLog sketch is built per day and merged into every trailing window covering that day.
    """
    daily = (
        clean_trades(trades, "ticker", "ts")
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            count("*").alias("n_trades"),
            hll_sketch_agg(xxhash64("ticker"), _HLL_LG_CONFIG_K).alias("tickers"),
        )
    )
    age = col("age")
    sketches = {
        days: hll_union_agg(when(age < days, col("tickers"))) for days in window_days
    }
    return (
        daily.withColumn("age", explode_values(range(max(window_days)), "int"))
        .groupBy(date_add("day", age).alias("trade_date"))
        .agg(
            F.max(when(age == 0, col("n_trades"))).alias("n_trades"),
            *[
                hll_sketch_estimate(sketches[days]).alias(f"markets_{days}d")
                for days in window_days
            ],
        )
        .filter(isnotnull("n_trades"))
    )


def find_heavy_hitters(frames: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the tickers that account for at least `min_share` of each month's feed updates.

    Counts are approximate, but tickers with half of `min_share` or less are never returned.
    """
    if min_share * _MAX_ITEMS_TRACKED < 20:
        raise ValueError(
            f"a share of {min_share} is too small for the sketch to resolve"
        )
    threshold = 0.75 * min_share
    top_tickers = call_function(
        "approx_top_k",
        col("ticker"),
        lit(int(2 / min_share) + 1),
        lit(_MAX_ITEMS_TRACKED),
    )
    return (
        deduplicate_updates(frames)
        .groupBy(utc_month("event_time").alias("feed_month"))
        .agg(count("*").alias("month_updates"), top_tickers.alias("top"))
        .select("*", inline("top").alias("ticker", "updates_estimate"))
        .filter(col("updates_estimate") >= threshold * col("month_updates"))
        .select("feed_month", "ticker", "month_updates", "updates_estimate")
    )
