"""Build OHLCV bars from trades, then resample, reconcile and summarize them."""

from collections.abc import Mapping, Sequence
from math import lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    sqrt,
    when,
)

from closecall.analytics.forecasts import priced_hours
from closecall.functions.literals import explode_values, map_lookup
from closecall.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    minutes,
    next_edge,
    period_end,
    period_index,
    period_start,
    add_micros,
)
from closecall.horizons import DAY_BARS, HOUR_BARS, MINUTE_BARS, PERIODS
from closecall.operators.asof import as_of_steps
from closecall.operators.ordered import SLICE_COLUMN, preceding_rows_frame
from closecall.schemas import CANDLESTICKS
from closecall.sources.tape import clean_trades, trade_sort_key

# Maps each stored bar period to the period it is resampled to.
COARSER_PERIOD = {MINUTE_BARS: HOUR_BARS, HOUR_BARS: DAY_BARS}


def _bars(trades: DataFrame, period: int) -> DataFrame:
    """Aggregate cleaned trades into bars of one period. No bar may span `SLICE_COLUMN` buckets."""
    bar_end = period_end("ts", period * MINUTE).alias("end_period_ts")
    return (
        trades.withColumn("place", trade_sort_key())
        .groupBy(SLICE_COLUMN, "ticker", lit(period).alias("period_interval"), bar_end)
        .agg(
            min_by("price", "place").alias("price_open"),
            F.max("price").alias("price_high"),
            F.min("price").alias("price_low"),
            max_by("price", "place").alias("price_close"),
            F.sum("qty").alias("volume"),
            count("*").alias("n_trades"),
        )
    )


def _resample_bars(
    bars: DataFrame,
    period: Column,
    *extra_aggregates: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Resample bars to a longer `period`, ignoring nulls in each price column independently."""

    def end_ts_if_not_null(price_col: str) -> Column:
        return when(isnotnull(price_col), col("source_end"))

    return (
        bars.withColumnRenamed("end_period_ts", "source_end")
        .withColumn("period_interval", period)
        .withColumn(
            "end_period_ts", next_edge("source_end", minutes("period_interval"))
        )
        .groupBy(*within, *CANDLESTICKS.key)
        .agg(
            min_by("price_open", end_ts_if_not_null("price_open")).alias("price_open"),
            F.max("price_high").alias("price_high"),
            F.min("price_low").alias("price_low"),
            max_by("price_close", end_ts_if_not_null("price_close")).alias(
                "price_close"
            ),
            F.sum("volume").alias("volume"),
            *extra_aggregates,
        )
    )


def build_bars_from_trades(
    trades: DataFrame, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Build bars for the shortest period from trades and resample them to the longer periods.

    Trades are shuffled once, by ticker and by time buckets aligned to every period's boundaries.
    """
    base_period, *longer_periods = sorted(set(periods))
    if any(period % base_period for period in longer_periods):
        raise ValueError(
            f"periods must be multiples of the shortest one, got {periods}"
        )

    def build_bars(cleaned_trades: DataFrame) -> DataFrame:
        bars = _bars(cleaned_trades, base_period)
        if not longer_periods:
            return bars
        # Resample the base bars to their own period too, since a union would compute them twice.
        target_period = explode_values([base_period, *longer_periods], "int")
        return _resample_bars(
            bars,
            target_period,
            F.sum("n_trades").alias("n_trades"),
            within=[SLICE_COLUMN],
        )

    partition_cols = ["ticker", SLICE_COLUMN]
    bucketed = trades.withColumn(
        SLICE_COLUMN, period_index("ts", lcm(*periods) * MINUTE)
    )
    return clean_trades(
        bucketed,
        *partition_cols,
        "ts",
        "price",
        "qty",
        by=partition_cols,
        then=build_bars,
    ).drop(SLICE_COLUMN)


def build_bars_for_period(trades: DataFrame, period: int) -> DataFrame:
    """Build bars for one period, labeled by exclusive end time, with `volume` and `n_trades`."""
    return build_bars_from_trades(trades, [period])


def resample(
    candles: DataFrame, target_periods: Mapping[int, int] = COARSER_PERIOD
) -> DataFrame:
    """Resample stored bars according to `target_periods`, dropping bars of unmapped periods."""
    return _resample_bars(
        candles.filter(col("period_interval").isin(list(target_periods))),
        map_lookup(target_periods, "period_interval", "int"),
        max_by("open_interest", "source_end").alias("open_interest"),
        count("*").alias("n_source_bars"),
    )


def reconcile_bars(
    candles: DataFrame, trades: DataFrame, period: int = HOUR_BARS
) -> DataFrame:
    """Return stored bars aligned to `period` whose volume or close does not match the trades."""
    join_keys = ["ticker", "end_period_ts"]

    def select_metrics(bars: DataFrame, prefix: str) -> DataFrame:
        volume = col("volume")
        close = col("price_close")
        return bars.select(
            *join_keys, volume.alias(f"{prefix}_volume"), close.alias(f"{prefix}_close")
        )

    is_aligned = col("end_period_ts") == period_start("end_period_ts", period * MINUTE)
    stored = candles.filter((col("period_interval") == period) & is_aligned)
    volume_matches = col("bar_volume") == col("trade_volume")
    close_matches = equal_null("bar_close", "trade_close")
    return (
        select_metrics(stored, "bar")
        .join(
            select_metrics(build_bars_for_period(trades, period), "trade"),
            join_keys,
            "left",
        )
        .fillna(0, ["trade_volume"])
        .filter(~(volume_matches & close_matches))
        .select(*join_keys, "bar_volume", "trade_volume", "bar_close", "trade_close")
    )


def build_price_grid(
    markets: DataFrame, candles: DataFrame, hours: int = 120
) -> DataFrame:
    """Forward-fill hourly prices to each whole UTC hour of each market's last `hours` hours."""
    anchors = markets.select(
        "ticker", "close_time", period_start("close_time", HOUR).alias("last_hour")
    )
    forward_filled = as_of_steps(
        anchors, priced_hours(candles), "end_period_ts", "last_hour", range(hours + 1)
    )
    grid_ts = add_micros("last_hour", col("steps_before") * -HOUR)
    return forward_filled.filter(
        grid_ts >= add_micros("close_time", -hours * HOUR)
    ).select(
        "ticker",
        grid_ts.alias("grid_ts"),
        col("price_close").alias("price"),
        col("end_period_ts").alias("price_ts"),
        (col("end_period_ts") < grid_ts).alias("is_carried"),
    )


def compute_price_movement(
    candles: DataFrame, bucket_width: int = 7 * DAY
) -> DataFrame:
    """Compute closing price volatility, largest jump and maximum drawdown per ticker and period.

    Each time bucket of a series is aggregated independently. The partial aggregates are then merged
    using the price change across each bucket boundary and the peak of all earlier buckets.
    """
    series_keys = ["ticker", "period_interval"]
    price = col("price_close").cast("long")
    bar_window = Window.partitionBy(*series_keys, SLICE_COLUMN).orderBy("end_period_ts")
    change = col("change")
    bucket_stats = (
        candles.filter(price.isNotNull())
        .withColumn(SLICE_COLUMN, period_index("end_period_ts", bucket_width))
        .withColumns(
            {
                "change": price - lag(price).over(bar_window),
                "fall": F.max(price).over(bar_window) - price,
            }
        )
        .groupBy(*series_keys, SLICE_COLUMN)
        .agg(
            count("*").alias("n_bars"),
            min_by(price, "end_period_ts").alias("first"),
            max_by(price, "end_period_ts").alias("last"),
            F.min(price).alias("lowest"),
            F.max(price).alias("highest"),
            F.sum(change**2).alias("squares"),
            F.max(F.abs(change)).alias("jump"),
            F.max("fall").alias("fall"),
        )
    )
    bucket_window = Window.partitionBy(*series_keys).orderBy(SLICE_COLUMN)
    cross_bucket_stats = bucket_stats.withColumns(
        {
            "change": col("first") - lag("last").over(bucket_window),
            "long_fall": F.max("highest").over(preceding_rows_frame(bucket_window))
            - col("lowest"),
        }
    ).fillna(0, ["change", "squares"])
    return (
        cross_bucket_stats.groupBy(*series_keys)
        .agg(
            (F.sum("n_bars") - 1).alias("n_changes"),
            sqrt(F.sum(col("squares") + change**2)).alias("volatility"),
            F.max(greatest("jump", F.abs(change))).alias("max_jump"),
            F.max(greatest("fall", "long_fall")).alias("max_drawdown"),
        )
        .filter(col("n_changes") > 0)
    )
