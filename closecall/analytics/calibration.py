"""Calibration and discrimination metrics for prices treated as probability forecasts.

Prices are whole cents, so the forecasts always aggregate to about a hundred rows per horizon.
All window functions in this module run over those aggregated rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, log, try_divide

from closecall.functions.prices import PAYOUT_CENTS, clamp, implied_probability
from closecall.functions.times import floor_div
from closecall.operators.ordered import preceding_rows_frame


def count_outcomes_by_price(forecasts: DataFrame) -> DataFrame:
    """Compute `n_markets` and `n_yes` per `minutes_before` and `price_close`."""
    return forecasts.groupBy("minutes_before", "price_close").agg(
        count("*").alias("n_markets"), F.sum("outcome").alias("n_yes")
    )


def compute_calibration_bins(forecasts: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the mean forecast and observed yes rate per equal-width price bin, indexed from 0."""
    unclamped_bin = floor_div(col("price_close").cast("long") * n_bins, PAYOUT_CENTS)
    price_bin = clamp(unclamped_bin, 0, n_bins - 1).cast("int")
    return forecasts.groupBy("minutes_before", price_bin.alias("price_bin")).agg(
        count("*").alias("n_markets"),
        (avg("price_close") / PAYOUT_CENTS).alias("mean_forecast"),
        avg("outcome").alias("yes_rate"),
    )


def decompose_brier_score(forecasts: DataFrame) -> DataFrame:
    """Compute the Murphy decomposition and the Brier skill score per horizon.

    Brier score = reliability - resolution + uncertainty.
    """
    n = col("n_markets")
    horizon_window = Window.partitionBy("minutes_before")
    rates = count_outcomes_by_price(forecasts).withColumns(
        {
            "yes_rate": col("n_yes") / n,
            "base_rate": F.sum("n_yes").over(horizon_window)
            / F.sum(n).over(horizon_window),
        }
    )
    yes_rate = col("yes_rate")
    base_rate = col("base_rate")
    components = rates.groupBy("minutes_before").agg(
        F.sum(n).alias("n_markets"),
        (F.sum(n * (implied_probability() - yes_rate) ** 2) / F.sum(n)).alias(
            "reliability"
        ),
        (F.sum(n * (yes_rate - base_rate) ** 2) / F.sum(n)).alias("resolution"),
        F.max(base_rate * (1 - base_rate)).alias("uncertainty"),
    )
    gain_over_baseline = col("resolution") - col("reliability")
    return components.withColumn("skill", try_divide(gain_over_baseline, "uncertainty"))


def compute_auc_and_log_loss(forecasts: DataFrame) -> DataFrame:
    """Compute ROC AUC and log loss, clamping probabilities to [0.01, 0.99] for the log loss.

    AUC uses cumulative counts instead of enumerating pairs: a yes market outranks all no markets
    at lower prices and ties with those at the same price.
    """
    n_yes = col("n_yes").cast("double")
    n_no = col("n_markets") - n_yes
    lower_price_window = preceding_rows_frame(
        Window.partitionBy("minutes_before").orderBy("price_close")
    )
    concordant_pairs = n_yes * (
        coalesce(F.sum(n_no).over(lower_price_window), lit(0)) + n_no / 2
    )
    probability = clamp(col("price_close")) / PAYOUT_CENTS
    loss = -(n_yes * log(probability) + n_no * log(1 - probability))
    return (
        count_outcomes_by_price(forecasts)
        .withColumn("wins", concordant_pairs)
        .groupBy("minutes_before")
        .agg(
            F.sum("n_markets").alias("n_markets"),
            try_divide(F.sum("wins"), F.sum(n_yes) * F.sum(n_no)).alias("auc"),
            (F.sum(loss) / F.sum("n_markets")).alias("log_loss"),
        )
    )
