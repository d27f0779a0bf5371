"""Forecasts: each market's price at fixed horizons before its close, paired with its outcome."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, isnull

from closecall.functions.conditions import first_matching_label
from closecall.functions.literals import explode_records
from closecall.functions.prices import outcome
from closecall.functions.times import HOUR, SECOND, elapsed_micros, floor_div, minutes
from closecall.horizons import HORIZON_MINUTES, HORIZONS, HOUR_BARS, Horizon
from closecall.operators.asof import (
    AsOfLookup,
    as_of_close,
    as_of_steps,
    match_before_close,
    explode_matches,
)
from closecall.sources.tape import filter_valid_trades

_BAR_COLUMNS = ("ticker", "period_interval", "end_period_ts", "price_close")

# Status codes for a matched bar. Integers, unlike strings, let the match use a hash aggregation.
_OTHER_PERIOD, _NO_PRICE, _USABLE = range(3)


class MatchStrategy(StrEnum):
    """Strategy for selecting a market's bar at a horizon."""

    # Take the latest bar of any period; drop the market unless it has the right period and a price.
    MATCH_FIRST = "match_first"
    # Take the latest of the bars that have the right period and a price.
    FILTER_FIRST = "filter_first"


def get_scorable_markets(markets: DataFrame) -> DataFrame:
    """Return markets that have a result and synced bars, regardless of status."""
    return markets.filter(isnotnull("result") & isnotnull("candles_synced_at"))


def get_market_outcomes(markets: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `ticker`, `close_time`, `outcome` and `extra_columns` for markets with a result."""
    columns = dict.fromkeys(("ticker", "close_time", *extra_columns))
    return markets.filter(isnotnull("result")).select(
        *columns, outcome().alias("outcome")
    )


def priced_hours(candles: DataFrame) -> DataFrame:
    """Return `ticker`, `end_period_ts` and `price_close` for hourly bars with a non-null price."""
    is_priced_hour = (col("period_interval") == HOUR_BARS) & isnotnull("price_close")
    return candles.filter(is_priced_hour).select(
        "ticker", "end_period_ts", "price_close"
    )


def _any_period_sort_key(horizon: Horizon) -> str:
    """Return a SQL sort key that orders bars by end time, with the horizon's period last on ties."""
    return f"unix_micros(end_period_ts) * 2 + int(period_interval = {horizon.period})"


def _match_bars_to_horizons(
    markets: DataFrame,
    candles: DataFrame,
    column: str,
    horizons: Sequence[Horizon],
    matching: MatchStrategy = MatchStrategy.MATCH_FIRST,
) -> DataFrame:
    """Return the matched bar's `column` for each market and horizon that has a usable bar."""

    def build_lookup(horizon: Horizon) -> AsOfLookup:
        is_usable = f"period_interval = {horizon.period} AND price_close IS NOT NULL"
        if MatchStrategy(matching) is MatchStrategy.FILTER_FIRST:
            return AsOfLookup(
                horizon.minutes_before, column, f"if({is_usable}, end_period_ts, null)"
            )
        value = f"if({is_usable}, {column}, null)"
        return AsOfLookup(horizon.minutes_before, value, _any_period_sort_key(horizon))

    bars = candles.select(*_BAR_COLUMNS)
    if MatchStrategy(matching) is MatchStrategy.FILTER_FIRST:
        periods = sorted({horizon.period for horizon in horizons})
        bars = bars.filter(
            col("period_interval").isin(periods) & isnotnull("price_close")
        )
    matched = match_before_close(
        markets, bars, "end_period_ts", [build_lookup(h) for h in horizons]
    )
    return explode_matches(
        matched, [horizon.minutes_before for horizon in horizons], column
    )


def build_bar_forecasts(
    markets: DataFrame,
    candles: DataFrame,
    extra_columns: Sequence[str] = (),
    horizons: Sequence[Horizon] = HORIZONS,
    matching: MatchStrategy = MatchStrategy.MATCH_FIRST,
) -> DataFrame:
    """Return the closing price of each scorable market's bar at every horizon, in a single pass.

    Columns: `ticker`, `close_time`, the market's `extra_columns`, `outcome`, `minutes_before` and
    `price_close`. A matched bar may be of any age; bars after a horizon never affect it.
    """
    outcomes = get_market_outcomes(get_scorable_markets(markets), *extra_columns)
    return _match_bars_to_horizons(outcomes, candles, "price_close", horizons, matching)


def build_trade_forecasts(
    markets: DataFrame,
    trades: DataFrame,
    minutes_before: Sequence[int] = HORIZON_MINUTES,
) -> DataFrame:
    """Build forecasts like `build_bar_forecasts`, but from the last traded price.

    Markets need not have been backfilled. Duplicates cannot change which trade is last, so trades
    are not deduplicated.
    """
    valid_trades = filter_valid_trades(trades).select(
        "ticker", "ts", "trade_id", "price"
    )
    last_trades = as_of_close(
        get_market_outcomes(markets), valid_trades, "ts", "trade_id", minutes_before
    )
    return last_trades.withColumnRenamed("price", "price_close")


def build_hourly_forecasts(
    markets: DataFrame, candles: DataFrame, hours: int = 120
) -> DataFrame:
    """Return the latest hourly price at each `hours_before` the close, and its `age` at that time."""
    forward_filled = as_of_steps(
        get_market_outcomes(get_scorable_markets(markets)),
        priced_hours(candles),
        time="end_period_ts",
        anchor="close_time",
        steps=range(1, hours + 1),
    )
    age = elapsed_micros("end_period_ts", "close_time") - col("steps_before") * HOUR
    return forward_filled.withColumn("age", age).withColumnRenamed(
        "steps_before", "hours_before"
    )


def collect_hourly_prices(
    markets: DataFrame,
    candles: DataFrame,
    hours_before: Sequence[int],
    output_column: str,
) -> DataFrame:
    """Return `ticker` and an array of the latest hourly price (or null) at each of `hours_before`."""
    lookups = [
        AsOfLookup(hours * 60, "price_close", "end_period_ts") for hours in hours_before
    ]
    matched = match_before_close(
        markets.select("ticker", "close_time"),
        priced_hours(candles),
        "end_period_ts",
        lookups,
    )
    return matched.select("ticker", col("matches").alias(output_column))


def summarize_attrition(
    markets: DataFrame, candles: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Count all markets per horizon by the first reason that excludes them from the report."""

    def build_status_lookup(horizon: Horizon) -> AsOfLookup:
        bar_status = f"""
            CASE WHEN period_interval != {horizon.period} THEN {_OTHER_PERIOD}
                 WHEN price_close IS NULL THEN {_NO_PRICE}
                 ELSE {_USABLE} END
        """
        return AsOfLookup(
            horizon.minutes_before, bar_status, _any_period_sort_key(horizon)
        )

    bar_statuses = match_before_close(
        get_scorable_markets(markets).select("ticker", "close_time"),
        candles.select(*_BAR_COLUMNS),
        "end_period_ts",
        [build_status_lookup(horizon) for horizon in horizons],
    ).select("ticker", "matches")
    horizon_rows = [
        {"slot": i, "minutes_before": h.minutes_before} for i, h in enumerate(horizons)
    ]
    bar_status = col("matches")[col("slot")]
    reason = first_matching_label(
        {
            "no_result": isnull("result"),
            "not_synced": isnull("candles_synced_at"),
            "no_close_time": isnull("close_time"),
            "no_bar": bar_status.isNull(),
            "other_period": bar_status == _OTHER_PERIOD,
            "no_price": bar_status == _NO_PRICE,
            "scored": bar_status == _USABLE,
        }
    )
    return (
        markets.join(bar_statuses, "ticker", "left")
        .select("*", explode_records(horizon_rows, "slot int, minutes_before int"))
        .groupBy("minutes_before", reason.alias("reason"))
        .agg(count("*").alias("n_markets"))
    )


def summarize_staleness(
    markets: DataFrame, candles: DataFrame, horizons: Sequence[Horizon] = HORIZONS
) -> DataFrame:
    """Summarize the age of the scored bars at each horizon, since the as-of match has no age limit.

    `n_older_than_horizon` counts forecasts whose bar is more than twice as far from the close as
    the nominal horizon.
    """
    close_times = get_scorable_markets(markets).select("ticker", "close_time")
    matched = _match_bars_to_horizons(close_times, candles, "end_period_ts", horizons)
    age = elapsed_micros("end_period_ts", "close_time") - minutes("minutes_before")
    age_seconds = floor_div(age, SECOND)
    return matched.groupBy("minutes_before").agg(
        count("*").alias("n_markets"),
        avg(age_seconds).alias("mean_age_seconds"),
        F.max(age_seconds).alias("max_age_seconds"),
        count_if(age > minutes("minutes_before")).alias("n_older_than_horizon"),
    )
