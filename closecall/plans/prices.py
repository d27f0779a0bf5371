"""Plans for price history, trade and market activity analytics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from closecall.analytics import activity, bars, trading
from closecall.analytics.catalogue import categorise, with_category
from closecall.analytics.events import compute_comovement
from closecall.analytics.forecasts import get_scorable_markets
from closecall.jobs.research import write_market_state
from closecall.operators.buckets import approx_percentiles
from closecall.session import new_work_dir
from closecall.sources.inputs import InputTables
from closecall.sources.tape import clean_trades


def build_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into minute, hourly and daily OHLCV bars."""
    return bars.build_bars_from_trades(InputTables(spark, data_dir).trades)


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample stored minute bars to hourly bars, and hourly bars to daily bars."""
    return bars.resample(InputTables(spark, data_dir).candles)


def candle_trade_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours where trades and stored bars differ in volume or closing price."""
    inputs = InputTables(spark, data_dir)
    return bars.reconcile_bars(inputs.candles, inputs.trades)


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forward-filled hourly price series for each market's last five days."""
    inputs = InputTables(spark, data_dir)
    return bars.build_price_grid(inputs.markets, inputs.candles)


def realised_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, largest price jump and maximum drawdown per market and bar period."""
    return bars.compute_price_movement(InputTables(spark, data_dir).candles)


def sibling_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each market's price with the mean price of the other markets in its event."""
    inputs = InputTables(spark, data_dir)
    return compute_comovement(inputs.markets, inputs.candles)


def price_convergence_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long before close each market's price converged to its outcome."""
    inputs = InputTables(spark, data_dir)
    return trading.compute_price_convergence(inputs.markets, inputs.trades)


def taker_returns_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taker cost, payout and return per price band to measure long-shot bias."""
    inputs = InputTables(spark, data_dir)
    return trading.compute_taker_returns(inputs.trades, inputs.markets)


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taker markouts: the signed price change 1, 5 and 60 minutes after a trade."""
    return trading.markouts(InputTables(spark, data_dir).trades)


def trailing_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market's trailing one-hour volume-weighted average price at each trade."""
    return trading.trailing_average_price(InputTables(spark, data_dir).trades)


def point_in_time_market_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's trade, quote and order book state per horizon, without look-ahead."""
    inputs = InputTables(spark, data_dir)
    path = new_work_dir(spark, "state")
    return write_market_state(
        inputs.markets, inputs.trades, inputs.feed, inputs.books, path
    )


def approx_volume_cut_points(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = range(10, 100, 10)
) -> DataFrame:
    """Estimate volume and open interest percentiles (deciles by default) of scorable markets."""
    markets = get_scorable_markets(InputTables(spark, data_dir).markets)
    measures = markets.unpivot([], ["volume", "open_interest"], "measure_name", "size")
    estimates = approx_percentiles(measures, "measure_name", "size", percents)
    return estimates.withColumnsRenamed(
        {"n_rows": "n_markets", "estimate": "cut_value"}
    )


def approx_trade_size_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate trade size percentiles per category."""
    inputs = InputTables(spark, data_dir)
    markets = categorise(inputs.markets, inputs.events, inputs.series)
    trades = with_category(clean_trades(inputs.trades, "ticker", "qty"), markets)
    estimates = approx_percentiles(trades, "category", "qty", percents)
    return estimates.withColumnsRenamed(
        {"n_rows": "n_trades", "estimate": "qty_estimate"}
    )


def approx_active_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct markets traded per day and in the trailing 7 and 30 days."""
    return activity.estimate_active_markets(InputTables(spark, data_dir).trades)


def heavy_hitter_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markets with at least 1% of a month's feed updates, with estimated counts."""
    return activity.find_heavy_hitters(InputTables(spark, data_dir).feed)
