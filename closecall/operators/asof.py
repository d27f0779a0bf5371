"""Backward, inclusive as-of joins on `ticker`.

Most queries need a market's state at fixed times before its close. This requires no sort: an
equi-join gives each observation its lead time to the close, and an aggregation keeps the latest
observation per cutoff. Adaptive query execution (AQE) broadcasts the markets or splits a skewed
ticker, and partial aggregation reduces each task to a few rows per market before the next shuffle.

In all of these joins, `markets` must have one row per ticker, and the result keeps its columns.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    struct,
)

from closecall.functions.literals import typed_literal
from closecall.functions.times import (
    HOUR,
    MINUTE,
    elapsed_micros,
    floor_div,
    period_index,
    time_id_sort_key,
)
from closecall.operators.joins import prepare_for_skewed_join


class AsOfLookup(NamedTuple):
    """A lookup of `value` from the observation with the highest `recency` as of one cutoff.

    Both are SQL expressions. Observations with a null `recency` are ignored.
    """

    minutes_before: int
    value: str
    recency: str


def _join_with_lead_time(
    markets: DataFrame,
    observations: DataFrame,
    time: str,
    anchor: str,
    join_keys: Sequence[str],
) -> DataFrame:
    return observations.join(markets, list(join_keys)).withColumn(
        "_lead", elapsed_micros(time, anchor)
    )


def match_before_close(
    markets: DataFrame,
    observations: DataFrame,
    time: str,
    lookups: Sequence[AsOfLookup],
    salt: str | None = None,
) -> DataFrame:
    """Return one row per observed market with `matches`: one value per lookup, null if unmatched.

    Each lookup can define its own recency ordering. This is a single aggregation, so `observations`
    may be a streaming DataFrame. AQE does not handle skew in streams; for that case, `salt` names
    an extra join key that the caller has added to both sides.
    """
    min_minutes_before = min(lookup.minutes_before for lookup in lookups)
    match_exprs = ", ".join(
        f"max_by({value}, if(_lead >= {minutes_before * MINUTE}, {recency}, null))"
        for minutes_before, value, recency in lookups
    )
    join_keys = ["ticker", salt] if salt else ["ticker"]
    return (
        _join_with_lead_time(markets, observations, time, "close_time", join_keys)
        .filter(col("_lead") >= min_minutes_before * MINUTE)
        .groupBy(*[name for name in markets.columns if name != salt])
        .agg(expr(f"array({match_exprs}) AS matches"))
    )


def explode_matches(
    matched: DataFrame, minutes_before: Sequence[int], output_col: str
) -> DataFrame:
    """Explode `matches` into `minutes_before` and `output_col`, dropping null values."""
    other_cols = [column for column in matched.columns if column != "matches"]
    minutes = typed_literal(list(minutes_before), "array<int>")[col("_probe")]
    exploded = matched.select(
        *other_cols, posexplode("matches").alias("_probe", output_col)
    )
    return exploded.filter(isnotnull(output_col)).select(
        *other_cols, minutes.alias("minutes_before"), output_col
    )


def _latest_per_cutoff(
    bucketed: DataFrame,
    market_cols: Sequence[str],
    value_cols: Sequence[str],
    recency: Column,
    first_cutoff: int,
) -> DataFrame:
    """Return the latest observation's values per market and `_cutoff`, starting at `first_cutoff`.

    Cutoff indices increase with distance from the anchor. In `bucketed`, `_farthest` is the highest
    cutoff that an observation precedes. The latest observation is selected per bucket and then
    forward-filled into nearer cutoffs with empty buckets, so the window runs only over the
    aggregated rows.
    """
    latest_per_bucket = (
        bucketed.withColumn("_recency", recency)
        .groupBy(*market_cols, "_farthest")
        .agg(*[max_by(name, "_recency").alias(name) for name in value_cols])
    )
    cutoff_window = Window.partitionBy("ticker").orderBy("_farthest")
    return (
        latest_per_bucket.withColumn(
            "_nearest", lag("_farthest", 1, first_cutoff - 1).over(cutoff_window) + 1
        )
        .withColumn("_cutoff", explode(sequence("_nearest", "_farthest")))
        .drop("_nearest", "_farthest")
    )


def as_of_close(
    markets: DataFrame,
    observations: DataFrame,
    time: str,
    tiebreak_col: str,
    minutes_before: Sequence[int],
) -> DataFrame:
    """Return each market's latest observation, if any, as of each `minutes_before` its close.

    Timestamp ties are broken by the highest integer in `tiebreak_col`. The result includes the
    observation's remaining columns.
    """
    cutoffs = sorted(set(minutes_before))
    cases = [
        f"WHEN _lead >= {minutes * MINUTE} THEN {i}"
        for i, minutes in enumerate(cutoffs)
    ]
    bucketed = (
        _join_with_lead_time(markets, observations, time, "close_time", ["ticker"])
        .filter(col("_lead") >= cutoffs[0] * MINUTE)
        .withColumn("_farthest", expr(f"CASE {' '.join(reversed(cases))} END"))
    )
    value_cols = [
        name
        for name in observations.columns
        if name not in ("ticker", time, tiebreak_col)
    ]
    latest = _latest_per_cutoff(
        bucketed, markets.columns, value_cols, time_id_sort_key(time, tiebreak_col), 0
    )
    minutes = typed_literal(cutoffs, "array<int>")[col("_cutoff")]
    return latest.withColumn("minutes_before", minutes).drop("_cutoff")


def as_of_steps(
    markets: DataFrame,
    observations: DataFrame,
    time: str,
    anchor: str,
    steps: range,
    step_micros: int = HOUR,
) -> DataFrame:
    """Return each market's latest observation at each cutoff `anchor - steps_before * step_micros`.

    `observations` must have one row per ticker and time.
    """
    farthest_cutoff = least(floor_div(col("_lead"), step_micros), lit(steps[-1])).cast(
        "int"
    )
    bucketed = (
        _join_with_lead_time(markets, observations, time, anchor, ["ticker"])
        .filter(col("_lead") >= steps[0] * step_micros)
        .withColumn("_farthest", farthest_cutoff)
    )
    value_cols = [name for name in observations.columns if name != "ticker"]
    latest = _latest_per_cutoff(
        bucketed, markets.columns, value_cols, col(time), steps[0]
    )
    return latest.withColumnRenamed("_cutoff", "steps_before")


def as_of_join_within(
    df: DataFrame, time: str, observations: DataFrame, observed_at: str, tolerance: int
) -> DataFrame:
    """Left-join each row to its ticker's latest observation that is at most `tolerance` old.

    Observation timestamps must be whole seconds. Ties are broken by the remaining columns in order,
    highest first. Each time bucket of length `tolerance` therefore has an array of at most two
    candidates per second of `tolerance`. A row joins to a single array, so rows are neither sorted
    nor duplicated, and any number of them may share a ticker and timestamp.
    """
    value_cols = [
        observed_at,
        *[c for c in observations.columns if c not in ("ticker", observed_at)],
    ]
    period = period_index(observed_at, tolerance)
    candidates = (
        observations.groupBy("ticker", observed_at)
        .agg(F.max(struct(*value_cols)).alias("_best"))
        .withColumn("_period", explode(array(period, period + 1)))
        .groupBy("ticker", "_period")
        .agg(collect_list("_best").alias("_candidates"))
    )
    within_tolerance = F.filter(
        "_candidates",
        lambda c: elapsed_micros(c[observed_at], time).between(0, tolerance),
    )
    return (
        df.withColumn("_period", period_index(time, tolerance))
        .join(prepare_for_skewed_join(candidates), ["ticker", "_period"], "left")
        .withColumn("_match", array_max(within_tolerance))
        .select(*df.columns, "_match.*")
    )
