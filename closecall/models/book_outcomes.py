"""Evaluate whether order book features predict outcomes better than price alone.

Every model is a logistic correction of the mid price and is evaluated only on markets that close
after those in its training set.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    grouping,
    lit,
    log10,
    row_number,
    size,
    sqrt,
    when,
)

from closecall.analytics.liquidity import get_books_before_close
from closecall.functions.literals import explode_records, explode_values, typed_literal
from closecall.functions.prices import clamp, log_odds, implied_probability
from closecall.functions.times import timestamp_literal, minutes, add_micros
from closecall.models import logistic
from closecall.session import cut_lineage

_BOOK_COLUMNS = (
    "spread",
    "yes_depth",
    "no_depth",
    "imbalance",
    "top_imbalance",
    "level_imbalance",
)
_PRICE_ONLY, _WITH_BOOK = 0, 1


def _candidate_features() -> dict[str, Column]:
    """Return the candidate features, normalized to roughly unit scale."""
    spread = clamp(col("spread") / 10, -2.0, 2.0)
    depth = log10((col("yes_depth") + col("no_depth")) / 100)
    return {
        "spread": spread,
        "depth": depth,
        "imbalance": col("imbalance"),
        "top_imbalance": col("top_imbalance"),
        "level_imbalance": col("level_imbalance"),
        "spread_times_price": spread * col("offset"),
        "depth_times_price": depth * col("offset"),
    }


def _design_vector(*features: Column) -> Column:
    return array(lit(1.0), col("offset"), *features)


def _build_examples(
    markets: DataFrame,
    books: DataFrame,
    minutes_before: Sequence[int],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    latest_books = get_books_before_close(
        markets, books, minutes_before, _BOOK_COLUMNS, passthrough_cols
    )
    forecast = implied_probability("mid")
    return cut_lineage(
        latest_books.withColumns({"forecast": forecast, "offset": log_odds(forecast)})
    )


def predict_outcomes(
    markets: DataFrame,
    books: DataFrame,
    train_before: datetime,
    minutes_before: int = 60,
) -> DataFrame:
    """Predict outcomes for markets that close at or after `train_before`.

    Returns the mid-price `forecast`, `p_price` and `p_book`. `p_price` uses only the forecast,
    while `p_book` adds spread, depth and imbalance. Both fall back to the forecast unless the
    training set contains both outcomes.
    """
    examples = _build_examples(markets, books, [minutes_before])
    is_training = col("close_time") < timestamp_literal(train_before)
    train_df = examples.filter(is_training)
    features = _candidate_features()

    def build_terms(model_id: Column) -> Column:
        book_features = [features[name] for name in ("spread", "depth", "imbalance")]
        return _design_vector(
            *[
                when(model_id == _WITH_BOOK, feature).otherwise(0.0)
                for feature in book_features
            ]
        )

    p_price = p_book = col("forecast")
    if train_df.select("outcome").distinct().count() == 2:
        per_model_df = train_df.withColumn(
            "model", explode_values([_PRICE_ONLY, _WITH_BOOK], "int")
        )
        coefficients = logistic.fit(
            per_model_df.withColumn("terms", build_terms(col("model"))), 2, n_terms=5
        )
        p_price, p_book = (
            logistic.predict_probability(coefficients, model_id, build_terms(model_id))
            for model_id in (lit(_PRICE_ONLY), lit(_WITH_BOOK))
        )
    return examples.filter(~is_training).select(
        "ticker",
        "outcome",
        "forecast",
        p_price.alias("p_price"),
        p_book.alias("p_book"),
    )


def held_out_scores(predictions: DataFrame) -> DataFrame:
    """Return one row with the Brier scores of the raw price and both `predict_outcomes` models."""
    return predictions.agg(
        count("*").alias("n_markets"),
        *[
            avg((col(name) - col("outcome")) ** 2).alias(f"{name}_score")
            for name in ("forecast", "p_price", "p_book")
        ],
    )


def rank_features(
    categorised_markets: DataFrame,
    books: DataFrame,
    fold_starts: Sequence[datetime],
    minutes_before: Sequence[int] = (60, 240, 1440),
) -> DataFrame:
    """Rank features by Brier score gain over a price-only baseline, using walk-forward validation.

    At each fold start, one model per horizon and feature is fitted on the markets that had closed
    and settled by then. It is evaluated on forecasts made before the next fold starts. Gains are
    reported across all markets (`scope` is `all`) and per category. `gain_error` is the standard
    error clustered by event; a gain below twice that value is not statistically significant.
    """
    features = _candidate_features()
    start_times = array(*[timestamp_literal(start) for start in sorted(fold_starts)])
    n_folds = len(fold_starts)
    n_variants = len(features) + 1
    horizon_position = array_position(
        typed_literal(list(minutes_before), "array<int>"), col("minutes_before")
    )

    def get_model_id(variant: Column) -> Column:
        return (
            ((horizon_position - 1) * n_folds + col("fold")) * n_variants + variant
        ).cast("int")

    def build_terms(variant: Column) -> Column:
        """Build the design vector. Variant 0 is price-only; the others add one feature each."""
        return _design_vector(col("candidates")[variant])

    examples = _build_examples(
        categorised_markets,
        books,
        minutes_before,
        ["event_ticker", "category", "settlement_ts"],
    ).withColumn("candidates", array(lit(0.0), *features.values()))
    variant = col("variant")
    grid = [
        {"fold": f, "variant": v} for f, v in product(range(n_folds), range(n_variants))
    ]
    train_df = (
        examples.select("*", explode_records(grid, "fold int, variant int"))
        .filter(greatest("close_time", "settlement_ts") < start_times[col("fold")])
        .withColumns({"model": get_model_id(variant), "terms": build_terms(variant)})
    )
    coefficients = logistic.fit(
        train_df, len(minutes_before) * n_folds * n_variants, n_terms=3
    )

    def squared_error(variant: Column) -> Column:
        return (
            logistic.predict_probability(
                coefficients, get_model_id(variant), build_terms(variant)
            )
            - col("outcome")
        ) ** 2

    forecast_time = add_micros("close_time", -minutes("minutes_before"))
    feature_variants = [
        {"variant": i, "feature": name} for i, name in enumerate(features, start=1)
    ]
    errors = (
        examples.withColumn(
            "fold",
            size(F.filter(start_times, lambda start: start <= forecast_time)) - 1,
        )
        .filter(col("fold") >= 0)
        .select("*", explode_records(feature_variants, "variant int, feature string"))
        .withColumns(
            {
                "price_error": squared_error(lit(0)),
                "feature_error": squared_error(variant),
            }
        )
    )
    return _rank_by_gain(errors)


def _rank_by_gain(errors: DataFrame) -> DataFrame:
    group_cols = ["minutes_before", "feature"]
    event_totals = errors.groupBy(*group_cols, "category", "event_ticker").agg(
        count("*").alias("n"),
        F.sum("price_error").alias("price_error"),
        F.sum(col("price_error") - col("feature_error")).alias("gained"),
    )
    n, event_gain = col("n"), col("gained")
    gain = F.sum(event_gain) / F.sum(n)
    residual_sum_squares = (
        F.sum(event_gain**2) - 2 * gain * F.sum(event_gain * n) + gain**2 * F.sum(n**2)
    )
    gain_error = when(
        count("*") > 1, sqrt(greatest(residual_sum_squares, lit(0.0))) / F.sum(n)
    )
    scores = event_totals.groupingSets(
        [group_cols, [*group_cols, "category"]], *group_cols, "category"
    ).agg(
        when(grouping("category") == 1, "all").otherwise("category").alias("scope"),
        F.sum(n).alias("n_markets"),
        (F.sum("price_error") / F.sum(n)).alias("price_score"),
        gain.alias("gain"),
        gain_error.alias("gain_error"),
    )
    partition_cols = ["minutes_before", "scope", "category"]
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.round("gain", 12).desc(), "feature"
    )
    return scores.select(
        *partition_cols,
        row_number().over(rank_window).alias("feature_rank"),
        "feature",
        "n_markets",
        "price_score",
        (col("price_score") - col("gain")).alias("feature_score"),
        "gain",
        "gain_error",
    )
