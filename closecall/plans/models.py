"""Plans that fit models. Those that return holdout predictions also log evaluation metrics."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from closecall.analytics.catalogue import categorise
from closecall.analytics.events import exclusive_prices, compute_fair_prices
from closecall.analytics.forecasts import build_bar_forecasts
from closecall.functions.times import utc
from closecall.models import book_outcomes, event_categories, recalibration, uncertainty
from closecall.models.path_clusters import cluster_paths, build_price_paths
from closecall.sources.inputs import InputTables

log = logging.getLogger(__name__)

TRAIN_BEFORE = utc("2025-05-01")
FOLD_STARTS = tuple(map(utc, ("2025-03-01", "2025-04-01", "2025-05-01", "2025-06-01")))


def brier_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each horizon's Brier score, resampling by event."""
    inputs = InputTables(spark, data_dir)
    forecasts = build_bar_forecasts(inputs.markets, inputs.candles, ["event_ticker"])
    return uncertainty.bootstrap_intervals(forecasts)


def brier_mix_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each horizon's Brier score, controlling for the difficulty of its markets."""
    inputs = InputTables(spark, data_dir)
    return uncertainty.mix_adjusted_scores(
        build_bar_forecasts(inputs.markets, inputs.candles)
    )


def logistic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic recalibration from price to probability, per horizon."""
    inputs = InputTables(spark, data_dir)
    return recalibration.fit_logistic(
        build_bar_forecasts(inputs.markets, inputs.candles)
    )


def recalibration_backtest(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Backtest logistic recalibration by training on earlier markets and scoring later ones."""
    inputs = InputTables(spark, data_dir)
    forecasts = build_bar_forecasts(inputs.markets, inputs.candles)
    return recalibration.backtest_logistic(forecasts, train_before)


def isotonic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression from price to observed probability, per horizon."""
    inputs = InputTables(spark, data_dir)
    return recalibration.fit_isotonic(
        build_bar_forecasts(inputs.markets, inputs.candles)
    )


def exclusive_event_fair_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-ahead probabilities for mutually exclusive events, removing the overround."""
    inputs = InputTables(spark, data_dir)
    return compute_fair_prices(
        exclusive_prices(inputs.events, inputs.markets, inputs.candles)
    )


def orderbook_outcome_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict holdout outcome probabilities with a price-only model and an order-book model."""
    inputs = InputTables(spark, data_dir)
    predictions = book_outcomes.predict_outcomes(
        inputs.markets, inputs.books, train_before
    )
    log.info(
        "held out: %s", book_outcomes.held_out_scores(predictions).first().asDict()
    )
    return predictions


def orderbook_feature_study(
    spark: SparkSession, data_dir: str, fold_starts: Sequence[datetime] = FOLD_STARTS
) -> DataFrame:
    """Rank order-book features by gain over a price-only baseline in walk-forward validation."""
    inputs = InputTables(spark, data_dir)
    markets = categorise(inputs.markets, inputs.events, inputs.series)
    return book_outcomes.rank_features(markets, inputs.books, fold_starts)


def price_path_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Cluster markets by the shape of their price path over the last four days."""
    inputs = InputTables(spark, data_dir)
    return cluster_paths(build_price_paths(inputs.markets, inputs.candles), k)


def event_category_classifier(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict categories from titles for holdout events and events without a known series."""
    inputs = InputTables(spark, data_dir)
    predictions = event_categories.predict_categories(
        inputs.events, inputs.series, train_before
    )
    log.info(
        "held out: %s", event_categories.held_out_accuracy(predictions).first().asDict()
    )
    return predictions
