"""Calibrate prices to probabilities, with one model per horizon.

Spark aggregates outcome counts by price, so each horizon is fitted on only about a hundred rows.
"""

from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, exp, lit

from closecall.analytics.calibration import count_outcomes_by_price
from closecall.functions.prices import brier_score, log_odds, implied_probability
from closecall.functions.times import timestamp_literal
from closecall.models.solvers import fit_logistic_correction, pool_adjacent_violators


def fit_logistic(forecasts: DataFrame) -> DataFrame:
    """Fit corrected log-odds = `intercept` + `slope` * price log-odds for each horizon.

    A slope above 1 means that prices are underconfident.
    """

    def fit_horizon(counts_pdf: pd.DataFrame) -> pd.DataFrame:
        inputs_pdf = counts_pdf.sort_values("price_close")[
            ["log_odds", "n_markets", "n_yes"]
        ]
        intercept, slope = fit_logistic_correction(*inputs_pdf.to_numpy(float).T)
        summary_pdf = counts_pdf.groupby("minutes_before", as_index=False)[
            ["n_markets"]
        ].sum()
        return summary_pdf.assign(intercept=intercept, slope=slope)

    return (
        count_outcomes_by_price(forecasts)
        .withColumn("log_odds", log_odds(implied_probability()))
        .groupBy("minutes_before")
        .applyInPandas(
            fit_horizon,
            "minutes_before int, n_markets bigint, intercept double, slope double",
        )
    )


def backtest_logistic(forecasts: DataFrame, train_before: datetime) -> DataFrame:
    """Compare held-out Brier scores before and after logistic calibration for each horizon.

    The calibration is fitted on markets that close before `train_before` and evaluated on the rest.
    `corrected_score` is null for a horizon with no training markets.
    """
    is_training = col("close_time") < timestamp_literal(train_before)
    coefficients_df = fit_logistic(forecasts.where(is_training)).withColumnRenamed(
        "n_markets", "n_trained"
    )
    corrected_probability = 1 / (
        1 + exp(-col("intercept") - col("slope") * log_odds(implied_probability()))
    )
    # Safe to broadcast: there is one row per horizon, regardless of the number of markets.
    return (
        forecasts.where(~is_training)
        .join(broadcast(coefficients_df), "minutes_before", "left")
        .groupBy("minutes_before")
        .agg(
            coalesce(F.max("n_trained"), lit(0)).alias("n_trained"),
            count("*").alias("n_markets"),
            brier_score().alias("brier_score"),
            avg((corrected_probability - col("outcome")) ** 2).alias("corrected_score"),
        )
    )


def fit_isotonic(forecasts: DataFrame) -> DataFrame:
    """Fit a least-squares `probability` that is non-decreasing in price for each horizon."""

    def fit_horizon(counts_pdf: pd.DataFrame) -> pd.DataFrame:
        counts_pdf = counts_pdf.sort_values("price_close")
        probabilities = pool_adjacent_violators(
            counts_pdf["n_markets"].to_numpy(), counts_pdf["n_yes"].to_numpy()
        )
        return counts_pdf.drop(columns="n_yes").assign(probability=probabilities)

    schema = "minutes_before int, price_close int, n_markets bigint, probability double"
    return (
        count_outcomes_by_price(forecasts)
        .groupBy("minutes_before")
        .applyInPandas(fit_horizon, schema)
    )
