"""Trade analytics: trailing VWAP, markouts, taker returns and price convergence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from closecall.functions.literals import typed_literal
from closecall.functions.prices import PAYOUT_CENTS, SIDES
from closecall.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed_micros,
    floor_div,
    floor_to,
)
from closecall.operators.joins import prepare_for_skewed_join
from closecall.operators.ordered import max_before, sum_before
from closecall.operators.timeline import (
    SliceConfig,
    CumulativeAggregate,
    with_cumulative_aggregates,
)
from closecall.sources.tape import clean_trades, filter_valid_trades


def get_resolved_markets(markets: DataFrame) -> DataFrame:
    """Return markets whose result is exactly `yes` or `no`."""
    return markets.filter(col("result").isin(*SIDES))


def trailing_average_price(
    trades: DataFrame, span: int = HOUR, slicing: SliceConfig = SliceConfig()
) -> DataFrame:
    """For each trade, compute its market's trade count, volume and VWAP over the trailing `span`."""
    sum_inputs = {"n": lit(1), "qty": col("qty"), "cents": col("price") * col("qty")}
    aggs = {
        f"{name}_{suffix}": CumulativeAggregate(offset, sum_before(value))
        for name, value in sum_inputs.items()
        for suffix, offset in (("so_far", 0), ("expired", -span - 1))
    }
    valid_trades = filter_valid_trades(trades).select(
        "trade_id", "ticker", "ts", "price", "qty"
    )
    return with_cumulative_aggregates(valid_trades, "ts", aggs, slicing).selectExpr(
        "trade_id",
        "ticker",
        "ts",
        "n_so_far - n_expired AS n_trades",
        "qty_so_far - qty_expired AS contracts",
        "(cents_so_far - cents_expired) / (qty_so_far - qty_expired) AS vwap",
    )


def markouts(
    trades: DataFrame,
    lag_minutes: Sequence[int] = (1, 5, 60),
    slicing: SliceConfig = SliceConfig(),
) -> DataFrame:
    """Compute taker P&L in cents per ticker and lag, marked to the last price as of each lag."""
    valid_trades = filter_valid_trades(trades).select(
        "trade_id", "ticker", "ts", "price", "qty", "taker_side"
    )
    last_trade = max_before(struct("ts", "trade_id", "price"))
    lag_aggs = {
        f"later_{lag}": CumulativeAggregate(lag * MINUTE, last_trade)
        for lag in lag_minutes
    }
    position = when(col("taker_side") == "yes", col("qty")).otherwise(-col("qty"))
    gains = array(
        *[F.sum((col(name)["price"] - col("price")) * position) for name in lag_aggs]
    )
    gains_by_lag = map_from_arrays(
        typed_literal(list(lag_minutes), "array<int>"), "gains"
    )
    return (
        with_cumulative_aggregates(valid_trades, "ts", lag_aggs, slicing)
        .filter(col("taker_side").isin(*SIDES))
        .groupBy("ticker")
        .agg(
            count("*").alias("n_trades"),
            F.sum("qty").alias("contracts"),
            gains.alias("gains"),
        )
        .select("*", explode(gains_by_lag).alias("lag_minutes", "markout_cents"))
        .select("ticker", "lag_minutes", "n_trades", "contracts", "markout_cents")
    )


def _side_price(side_column: str) -> Column:
    """Return the trade price for the side (yes or no) given in `side_column`."""
    return when(col(side_column) == "yes", col("price")).otherwise(
        PAYOUT_CENTS - col("price")
    )


def compute_taker_returns(
    trades: DataFrame, markets: DataFrame, band_cents: int = 5
) -> DataFrame:
    """Compute taker cost, payout and return before fees, per side and contract cost band."""
    cleaned_trades = clean_trades(trades, "ticker", "price", "qty", "taker_side")
    cost = _side_price("taker_side")
    qty = col("qty")
    payout = when(col("taker_side") == col("result"), PAYOUT_CENTS).otherwise(0)
    gain = col("payout_cents") - col("cost_cents")
    return (
        cleaned_trades.filter(col("taker_side").isin(*SIDES))
        .join(get_resolved_markets(markets).select("ticker", "result"), "ticker")
        .groupBy("taker_side", floor_to(cost, band_cents).alias("cost_band"))
        .agg(
            count("*").alias("n_trades"),
            F.sum(qty).alias("contracts"),
            F.sum(cost * qty).alias("cost_cents"),
            F.sum(payout * qty).alias("payout_cents"),
        )
        .withColumn("mean_return", gain / col("cost_cents"))
    )


def compute_price_convergence(
    markets: DataFrame, trades: DataFrame, threshold_cents: int = 90
) -> DataFrame:
    """Find when the winning side reached `threshold_cents` and stayed at or above it until the close.

    One aggregation finds each market's last trade below the threshold and a second finds the first
    trade after it, which avoids a per-market sort. Both reuse the deduplication shuffle.
    """
    resolved_markets = get_resolved_markets(markets).select(
        "ticker", "close_time", "result"
    )
    is_below_threshold = (_side_price("result") < threshold_cents).alias("is_doubt")
    pre_close_trades = (
        filter_valid_trades(trades)
        .join(resolved_markets, "ticker")
        .filter(col("ts") <= col("close_time"))
        .select("trade_id", "ticker", "close_time", "ts", is_below_threshold)
        .distinct()
    )
    market_stats = pre_close_trades.groupBy("ticker").agg(
        count("*").alias("n_trades"),
        F.max(when(col("is_doubt"), col("ts"))).alias("last_doubt"),
    )
    is_converged = isnull("last_doubt") | (col("ts") > col("last_doubt"))
    lead_seconds = floor_div(elapsed_micros("converged_at", "close_time"), SECOND)
    return (
        pre_close_trades.join(prepare_for_skewed_join(market_stats), "ticker")
        .groupBy("ticker", "close_time", "n_trades")
        .agg(F.min(when(is_converged, col("ts"))).alias("converged_at"))
        .select(
            "ticker", "n_trades", "converged_at", lead_seconds.alias("lead_seconds")
        )
    )
