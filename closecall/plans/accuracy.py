"""Plans that evaluate the forecast accuracy of market prices."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from closecall.analytics import accuracy, calibration, events, forecasts
from closecall.analytics.catalogue import categorise
from closecall.analytics.forecasts import MatchStrategy, build_bar_forecasts
from closecall.analytics.liquidity import with_liquidity
from closecall.functions.conditions import matches_filter
from closecall.functions.prices import implied_probability
from closecall.functions.times import utc_month
from closecall.horizons import DAY_AHEAD
from closecall.operators.buckets import with_quantile_bucket
from closecall.sources.inputs import InputTables


def _load_forecasts(spark: SparkSession, data_dir: str, *carry: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return build_bar_forecasts(inputs.markets, inputs.candles, carry)


def _scores_by_bucket(inputs: InputTables, measure: str, n_buckets: int) -> DataFrame:
    bucket_col = f"{measure}_bucket"
    markets = with_quantile_bucket(
        forecasts.get_scorable_markets(inputs.markets), measure, n_buckets, bucket_col
    )
    return accuracy.score(
        build_bar_forecasts(markets, inputs.candles, [bucket_col]), bucket_col
    )


def brier_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the accuracy report: Brier scores at eleven horizons before market close."""
    inputs = InputTables(spark, data_dir)
    return accuracy.build_accuracy_report(inputs.markets, inputs.candles)


def forecasts_at_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's forecast per horizon, with its outcome, volume and open interest."""
    size_cols = ["volume", "open_interest"]
    return _load_forecasts(spark, data_dir, *size_cols).select(
        "ticker",
        "minutes_before",
        implied_probability().alias("forecast"),
        "outcome",
        *size_cols,
    )


def brier_within_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Brier scores, filtering bars by period and non-null price before the as-of join.

    Filtering first retains more markets than the accuracy report does.
    """
    inputs = InputTables(spark, data_dir)
    return accuracy.score(
        build_bar_forecasts(
            inputs.markets, inputs.candles, matching=MatchStrategy.FILTER_FIRST
        )
    )


def forecast_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored markets per horizon by reason for exclusion from the accuracy report."""
    inputs = InputTables(spark, data_dir)
    return forecasts.summarize_attrition(inputs.markets, inputs.candles)


def forecast_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age of the bars used in the accuracy report, per horizon."""
    inputs = InputTables(spark, data_dir)
    return forecasts.summarize_staleness(inputs.markets, inputs.candles)


def brier_by_category(
    spark: SparkSession, data_dir: str, categories: Collection[str] | None = None
) -> DataFrame:
    """Compute Brier scores per category and horizon, optionally filtered to `categories`."""
    inputs = InputTables(spark, data_dir)
    markets = categorise(inputs.markets, inputs.events, inputs.series)
    filtered_markets = markets.filter(matches_filter("category", categories))
    return accuracy.score(
        build_bar_forecasts(filtered_markets, inputs.candles, ["category"]), "category"
    )


def brier_by_min_volume(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (100, 1000, 10_000, 100_000),
) -> DataFrame:
    """Compute Brier scores for each minimum volume threshold."""
    return accuracy.score_by_threshold(
        _load_forecasts(spark, data_dir, "volume"), "volume", thresholds
    )


def brier_by_min_open_interest(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (100, 1000, 10_000)
) -> DataFrame:
    """Compute Brier scores for each minimum open interest threshold."""
    measure = "open_interest"
    return accuracy.score_by_threshold(
        _load_forecasts(spark, data_dir, measure), measure, thresholds
    )


def brier_by_min_liquidity(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (100, 300, 1000)
) -> DataFrame:
    """Compute Brier scores for each minimum order-book depth (in contracts) at forecast time."""
    inputs = InputTables(spark, data_dir)
    forecasts_df = with_liquidity(
        _load_forecasts(spark, data_dir), inputs.markets, inputs.books
    )
    return accuracy.score_by_threshold(forecasts_df, "liquidity", thresholds)


def brier_by_volume_bucket(
    spark: SparkSession, data_dir: str, n_buckets: int = 10
) -> DataFrame:
    """Compute Brier scores per volume quantile, keeping ties in the same bucket."""
    return _scores_by_bucket(InputTables(spark, data_dir), "volume", n_buckets)


def brier_by_open_interest_bucket(
    spark: SparkSession, data_dir: str, n_buckets: int = 10
) -> DataFrame:
    """Compute Brier scores per open interest quantile, keeping ties in the same bucket."""
    return _scores_by_bucket(InputTables(spark, data_dir), "open_interest", n_buckets)


def brier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up day-ahead Brier scores by category, series and close month, with a grand total."""
    inputs = InputTables(spark, data_dir)
    markets = categorise(inputs.markets, inputs.events, inputs.series)
    rollup_cols = ["category", "series_ticker"]
    day_ahead = build_bar_forecasts(markets, inputs.candles, rollup_cols, [DAY_AHEAD])
    with_close_month = day_ahead.withColumn("close_month", utc_month("close_time"))
    return accuracy.compute_score_rollup(
        with_close_month, [*rollup_cols, "close_month"]
    )


def brier_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Brier scores weighted by volume and with equal weight per event."""
    return accuracy.compute_weighted_scores(
        _load_forecasts(spark, data_dir, "event_ticker", "volume")
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed yes rate per ten-cent price bin and horizon."""
    return calibration.compute_calibration_bins(_load_forecasts(spark, data_dir))


def brier_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose Brier scores into reliability, resolution and uncertainty, with a skill score."""
    return calibration.decompose_brier_score(_load_forecasts(spark, data_dir))


def forecast_auc_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and log loss per horizon."""
    return calibration.compute_auc_and_log_loss(_load_forecasts(spark, data_dir))


def brier_paired_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Brier scores for each pair of horizons on the markets scored at both."""
    return accuracy.compute_paired_scores(_load_forecasts(spark, data_dir))


def brier_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing 28-day Brier scores by close date."""
    return accuracy.compute_rolling_scores(_load_forecasts(spark, data_dir))


def biggest_upsets(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the markets with the largest day-ahead forecast error in each category."""
    inputs = InputTables(spark, data_dir)
    markets = categorise(inputs.markets, inputs.events, inputs.series)
    day_ahead = build_bar_forecasts(
        markets, inputs.candles, ["category", "volume"], [DAY_AHEAD]
    )
    return accuracy.find_largest_errors(day_ahead, "category", top)


def brier_hourly_curve(
    spark: SparkSession, data_dir: str, hours: int = 120
) -> DataFrame:
    """Compute Brier scores for each hour before close, over five days by default."""
    inputs = InputTables(spark, data_dir)
    return accuracy.compute_hourly_scores(
        forecasts.build_hourly_forecasts(inputs.markets, inputs.candles, hours)
    )


def brier_from_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Brier scores from the trades table, using the last traded price at each horizon."""
    inputs = InputTables(spark, data_dir)
    return accuracy.score(
        forecasts.build_trade_forecasts(inputs.markets, inputs.trades)
    )


def exclusive_event_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-ahead multiclass Brier score and price sum per mutually exclusive event."""
    inputs = InputTables(spark, data_dir)
    prices = events.exclusive_prices(inputs.events, inputs.markets, inputs.candles)
    return events.compute_multiclass_brier_scores(prices)
