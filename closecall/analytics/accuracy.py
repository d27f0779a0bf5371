"""Brier scores of forecasts under different groupings and weightings.

A `forecasts` argument has one row per market and horizon, with `minutes_before`, `price_close` and
`outcome`, as produced by `closecall.analytics.forecasts`.
"""

from collections.abc import Collection, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping,
    row_number,
    unix_date,
    when,
)

from closecall.analytics.forecasts import MatchStrategy, build_bar_forecasts
from closecall.functions.conditions import matches_filter
from closecall.functions.literals import explode_records, explode_values, map_lookup
from closecall.functions.prices import (
    brier_score,
    mean_squared_error,
    miss,
    squared_miss,
)
from closecall.functions.times import DAY, utc_date
from closecall.horizons import HORIZON_MINUTES, HORIZONS, Horizon


def _score_aggregates(price_col: str = "price_close") -> list[Column]:
    return [brier_score(price_col).alias("brier_score"), count("*").alias("n_markets")]


def score(forecasts: DataFrame, *by: str, price_col: str = "price_close") -> DataFrame:
    """Compute `brier_score` and `n_markets` per group and horizon. Empty groups are omitted."""
    return forecasts.groupBy(*by, "minutes_before").agg(*_score_aggregates(price_col))


def build_accuracy_report(
    markets: DataFrame,
    candles: DataFrame,
    *,
    by: Sequence[str] = (),
    categories: Collection[str] | None = None,
    min_volume: int | None = None,
    min_open_interest: int | None = None,
    horizons: Sequence[Horizon] = HORIZONS,
    matching: MatchStrategy = MatchStrategy.MATCH_FIRST,
) -> DataFrame:
    """Report the Brier score per horizon, shortest first, optionally grouped `by` market columns.

    Filters are applied to the market columns before bars are matched. Thresholds are
    inclusive.
    """
    markets = markets.filter(matches_filter("category", categories))
    if min_volume is not None:
        markets = markets.filter(col("volume") >= min_volume)
    if min_open_interest is not None:
        markets = markets.filter(col("open_interest") >= min_open_interest)
    horizon_names = {horizon.minutes_before: horizon.name for horizon in horizons}
    report = (
        score(build_bar_forecasts(markets, candles, by, horizons, matching), *by)
        .withColumn(
            "interval_name", map_lookup(horizon_names, "minutes_before", "string")
        )
        .select(*by, "interval_name", "minutes_before", "brier_score", "n_markets")
    )
    # An ungrouped report has one row per horizon, so coalesce it to sort without a range shuffle.
    return (report if by else report.coalesce(1)).orderBy(*by, "minutes_before")


def score_by_threshold(
    forecasts: DataFrame, metric: str, thresholds: Sequence[int]
) -> DataFrame:
    """Score the markets whose `metric` is at least each threshold, output as `min_<metric>`."""
    threshold_col = f"min_{metric}"
    exploded = forecasts.withColumn(threshold_col, explode_values(thresholds, "bigint"))
    return score(exploded.filter(col(metric) >= col(threshold_col)), threshold_col)


def compute_score_rollup(forecasts: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Roll up one horizon's scores over a hierarchy. `depth` 0 is the total across all markets."""
    depth = sum(1 - grouping(level) for level in levels).cast("int")
    scores = forecasts.rollup(*levels).agg(depth.alias("depth"), *_score_aggregates())
    return scores.select("depth", *levels, "brier_score", "n_markets")


def compute_weighted_scores(forecasts: DataFrame) -> DataFrame:
    """Compute scores weighted by positive `volume`, and weighted equally per `event_ticker`."""
    weight = when(col("volume") > 0, col("volume").cast("double"))
    event_scores = forecasts.groupBy("minutes_before", "event_ticker").agg(
        *_score_aggregates(),
        F.sum(weight * squared_miss()).alias("weighted_miss"),
        F.sum(weight).alias("weight"),
    )
    return event_scores.groupBy("minutes_before").agg(
        F.sum("n_markets").alias("n_markets"),
        count("*").alias("n_events"),
        mean_squared_error(F.sum("weighted_miss"), F.sum("weight")).alias(
            "volume_weighted"
        ),
        avg("brier_score").alias("event_weighted"),
    )


def compute_paired_scores(
    forecasts: DataFrame, minutes_before: Sequence[int] = HORIZON_MINUTES
) -> DataFrame:
    """Compare each pair of horizons on the markets that have a forecast at both.

    Each market's errors are pivoted into an array and looked up by a constant list of index
    pairs, which avoids a self-join.
    """
    horizons = sorted(minutes_before)
    errors = [expr(f"max(error) FILTER (WHERE minutes_before = {m})") for m in horizons]
    horizon_pairs = [
        {
            "near": near,
            "far": far,
            "near_minutes": horizons[near],
            "far_minutes": horizons[far],
        }
        for near, far in combinations(range(len(horizons)), 2)
    ]
    pair_schema = "near int, far int, near_minutes int, far_minutes int"
    near_error = col("errors")[col("near")]
    far_error = col("errors")[col("far")]
    return (
        forecasts.withColumn("error", squared_miss())
        .groupBy("ticker")
        .agg(array(*errors).alias("errors"))
        .select("errors", explode_records(horizon_pairs, pair_schema))
        .filter(near_error.isNotNull() & far_error.isNotNull())
        .groupBy("near_minutes", "far_minutes")
        .agg(
            count("*").alias("n_markets"),
            mean_squared_error(F.sum(near_error), count("*")).alias("near_score"),
            mean_squared_error(F.sum(far_error), count("*")).alias("far_score"),
            count_if(near_error < far_error).alias("n_improved"),
        )
    )


def compute_rolling_scores(forecasts: DataFrame, days: int = 28) -> DataFrame:
    """Score each horizon per UTC close date and over a rolling window of `days` calendar days."""
    daily = forecasts.groupBy(
        "minutes_before", utc_date("close_time").alias("close_date")
    ).agg(count("*").alias("n_markets"), F.sum(squared_miss()).alias("total_miss"))
    window = (
        Window.partitionBy("minutes_before")
        .orderBy(unix_date("close_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    rolling_count = F.sum("n_markets").over(window)
    return daily.select(
        "minutes_before",
        "close_date",
        "n_markets",
        mean_squared_error(col("total_miss"), col("n_markets")).alias("brier_score"),
        rolling_count.alias(f"n_markets_{days}d"),
        mean_squared_error(F.sum("total_miss").over(window), rolling_count).alias(
            f"brier_score_{days}d"
        ),
    )


def compute_hourly_scores(
    hourly_forecasts: DataFrame, stale_after: int = DAY
) -> DataFrame:
    """Compute scores per `hours_before` and count the forecasts older than `stale_after`."""
    return hourly_forecasts.groupBy("hours_before").agg(
        count("*").alias("n_markets"),
        brier_score().alias("brier_score"),
        count_if(col("age") > stale_after).alias("n_stale"),
    )


def find_largest_errors(forecasts: DataFrame, by: str, top_n: int = 10) -> DataFrame:
    """Return one horizon's `top_n` largest errors per group, breaking ties by higher `volume`.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    """
    rank_window = Window.partitionBy(by).orderBy(
        desc("miss_cents"), desc("volume"), "ticker"
    )
    return (
        forecasts.withColumn("miss_cents", miss())
        .withColumn("upset_rank", row_number().over(rank_window))
        .filter(col("upset_rank") <= top_n)
        .select(by, "upset_rank", "ticker", "price_close", "outcome", "miss_cents")
    )
