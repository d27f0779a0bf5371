"""Confidence intervals and market-mix adjustment for comparing scores across horizons."""

import math
from collections.abc import Sequence
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    lit,
    percentile,
    shiftrightunsigned,
    sort_array,
    when,
    xxhash64,
)

from closecall.functions.literals import explode_values
from closecall.functions.prices import PAYOUT_CENTS, mean_squared_error, squared_miss
from closecall.horizons import HORIZON_MINUTES
from closecall.models.solvers import fit_horizon_effects
from closecall.operators.asof import explode_matches
from closecall.session import get_shuffle_partitions

# A Poisson(1) count exceeds this less than once in 2**32 draws.
_MAX_POISSON_COUNT = 12


def _poisson_count(uniform_col: str) -> Column:
    """Convert a column of uniform 32-bit integers to Poisson(1) counts using the inverse CDF."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(k) for k in range(_MAX_POISSON_COUNT)
    )
    cases = [
        f"WHEN {uniform_col} < {int(prob * 2**32)} THEN {k}"
        for k, prob in enumerate(cdf)
    ]
    return expr(f"CASE {' '.join(cases)} ELSE {_MAX_POISSON_COUNT} END")


def bootstrap_intervals(
    forecasts: DataFrame,
    minutes_before: Sequence[int] = HORIZON_MINUTES,
    n_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each horizon's Brier score with a percentile interval, clustered by `event_ticker`.

    Uses the Poisson bootstrap: each event's weight is drawn independently, so tasks need no shared
    list of events and shuffle only one partial sum per resample. Weights are derived from hashes,
    so task retries are deterministic. Resample 0 gives every event a weight of 1 and provides the
    point estimate.
    """
    horizon_aggs = [
        expr(f"{agg_func}(miss) FILTER (WHERE minutes_before = {m}) AS {prefix}_{m}")
        for m in minutes_before
        for agg_func, prefix in (("sum", "miss"), ("count", "n"))
    ]
    events = (
        forecasts.withColumn("miss", squared_miss())
        .groupBy("event_ticker")
        .agg(*horizon_aggs)
        .withColumn("identity", xxhash64("event_ticker", lit(seed)))
    )
    is_original = col("resample") == 0
    weighted_sums = [
        expr(f"struct(sum(drawn * miss_{m}) AS miss, sum(drawn * n_{m}) AS n)")
        for m in minutes_before
    ]
    # The events are small in bytes but compute-heavy, so repartition them before the explode.
    resamples = (
        events.repartition(get_shuffle_partitions(forecasts.sparkSession), "identity")
        .withColumn("resample", explode_values(range(n_resamples + 1), "int"))
        .withColumn("uniform", shiftrightunsigned(xxhash64("identity", "resample"), 32))
        .withColumn("drawn", when(is_original, 1).otherwise(_poisson_count("uniform")))
        .groupBy("resample")
        .agg(array(*weighted_sums).alias("matches"))
    )
    score = mean_squared_error(col("total.miss"), col("total.n"))
    n = col("total.n")
    tail_prob = (1 - confidence) / 2
    bounds = percentile(when(~is_original, score), [tail_prob, 1 - tail_prob])
    return (
        explode_matches(resamples, minutes_before, "total")
        .where(n > 0)
        .groupBy("minutes_before")
        .agg(
            F.max(when(is_original, n)).alias("n_markets"),
            F.max(when(is_original, score)).alias("brier_score"),
            bounds[0].alias("ci_low"),
            bounds[1].alias("ci_high"),
        )
    )


def mix_adjusted_scores(forecasts: DataFrame) -> DataFrame:
    """Return each horizon's Brier score and an `adjusted_score` controlling for market difficulty.

    Markets scored at the same set of horizons can be pre-aggregated, so the least-squares fit needs
    only one row per horizon set and horizon: at most 11 * 2**10, for any number of markets.
    """
    scale = PAYOUT_CENTS**2

    def fit_scores(totals_pdf: pd.DataFrame) -> pd.DataFrame:
        pivoted = totals_pdf.pivot(index="horizons", columns="minutes_before").fillna(0)
        n, errors = pivoted["n"], pivoted["miss"] / scale
        scores = {
            "n_markets": n.sum().astype("int64"),
            "brier_score": errors.sum() / n.sum(),
            "adjusted_score": fit_horizon_effects(
                n.to_numpy(float), errors.to_numpy(float)
            ),
        }
        return pd.DataFrame(scores).reset_index()

    horizon_set = sort_array(
        collect_list("minutes_before").over(Window.partitionBy("ticker"))
    )
    schema = "minutes_before int, n_markets bigint, brier_score double, adjusted_score double"
    return (
        forecasts.withColumn("horizons", horizon_set.cast("string"))
        .groupBy("horizons", "minutes_before")
        .agg(count("*").alias("n"), F.sum(squared_miss()).alias("miss"))
        .groupBy()
        .applyInPandas(fit_scores, schema)
    )
