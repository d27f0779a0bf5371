"""Liquidity metrics from order-book snapshots and feed quotes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lead,
    least,
    lit,
    max_by,
    size,
    try_divide,
    unix_seconds,
)

from closecall.analytics.forecasts import get_market_outcomes
from closecall.analytics.trading import get_resolved_markets
from closecall.functions.books import (
    best_price,
    simulate_market_buy,
    depth,
    depth_at,
    has_tradable_level,
    tradable_levels,
)
from closecall.functions.literals import explode_values
from closecall.functions.prices import PAYOUT_CENTS
from closecall.functions.times import DAY, SECOND, floor_div
from closecall.horizons import HORIZON_MINUTES
from closecall.operators.asof import as_of_close
from closecall.operators.ordered import (
    IS_OVERLAP_COLUMN,
    SLICE_COLUMN,
    with_overlapping_slices,
)
from closecall.sources.feed import deduplicate_updates, is_valid_quote

BASIC_FEATURES = (
    "best_bid",
    "best_ask",
    "spread",
    "mid",
    "yes_depth",
    "no_depth",
    "imbalance",
)


def compute_book_features(
    books: DataFrame, features: Sequence[str] = BASIC_FEATURES
) -> DataFrame:
    """Return `snapshot_id`, `ticker`, `captured_at` and `features`, with prices in yes-side cents.

    Besides the basic features, `top_imbalance` is the imbalance at the top of the book and
    `level_imbalance` compares the number of levels. Imbalances range from -1 to 1 (all yes).
    """
    yes, no = col("yes"), col("no")
    bid, ask = col("best_bid"), col("best_ask")
    imbalance_inputs = {
        "imbalance": (col("yes_depth"), col("no_depth")),
        "top_imbalance": (depth_at(yes, bid), depth_at(no, PAYOUT_CENTS - ask)),
        "level_imbalance": (size(yes), size(no)),
    }
    return (
        books.withColumns(
            {"yes": tradable_levels("yes_bids"), "no": tradable_levels("no_bids")}
        )
        .withColumns(
            {
                "best_bid": best_price(yes),
                "best_ask": PAYOUT_CENTS - best_price(no),
                "yes_depth": depth(yes),
                "no_depth": depth(no),
            }
        )
        .withColumns({"spread": ask - bid, "mid": (bid + ask) / 2})
        .withColumns(
            {
                name: try_divide(a - b, a + b)
                for name, (a, b) in imbalance_inputs.items()
            }
        )
        .select("snapshot_id", "ticker", "captured_at", *features)
    )


def compute_fill_costs(
    books: DataFrame, order_sizes: Sequence[int] = (100, 1000)
) -> DataFrame:
    """Simulate a market buy of yes contracts for each order size against each snapshot."""
    orders = books.select(
        "snapshot_id", "ticker", tradable_levels("no_bids").alias("offers")
    ).withColumn("order_qty", explode_values(order_sizes, "int"))
    fill = simulate_market_buy(col("offers"), col("order_qty"))
    return orders.select("snapshot_id", "order_qty", "ticker", inline(array(fill)))


def get_books_before_close(
    markets: DataFrame,
    books: DataFrame,
    minutes_before: Sequence[int],
    features: Sequence[str] = (),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each resolved market's latest two-sided book per horizon, with `mid` and `outcome`."""
    two_sided = books.filter(
        has_tradable_level("yes_bids") & has_tradable_level("no_bids")
    )
    book_features = compute_book_features(two_sided, ["mid", *features])
    outcomes = get_market_outcomes(get_resolved_markets(markets), *extra_columns)
    return as_of_close(
        outcomes, book_features, "captured_at", "snapshot_id", minutes_before
    )


def compute_imbalance_signal(
    markets: DataFrame,
    books: DataFrame,
    minutes_before: Sequence[int] = (60, 1440),
    n_bands: int = 5,
) -> DataFrame:
    """Compare the mid price with the observed yes rate, binned by the yes side's share of depth."""
    latest = get_books_before_close(
        markets, books, minutes_before, ["yes_depth", "no_depth"]
    )
    band = floor_div(col("yes_depth") * n_bands, col("yes_depth") + col("no_depth"))
    return latest.groupBy("minutes_before", band.cast("int").alias("depth_band")).agg(
        count("*").alias("n_markets"),
        (avg("mid") / PAYOUT_CENTS).alias("mean_forecast"),
        avg("outcome").alias("yes_rate"),
    )


def with_liquidity(
    forecasts: DataFrame,
    markets: DataFrame,
    books: DataFrame,
    minutes_before: Sequence[int] = HORIZON_MINUTES,
) -> DataFrame:
    """Add `liquidity`: the total depth on both sides as of each forecast, or 0 without a book."""
    total_depth = depth(tradable_levels("yes_bids")) + depth(tradable_levels("no_bids"))
    depths = books.select(
        "snapshot_id", "ticker", "captured_at", total_depth.alias("liquidity")
    )
    close_times = markets.select("ticker", "close_time")
    matched = as_of_close(
        close_times, depths, "captured_at", "snapshot_id", minutes_before
    )
    enriched = forecasts.join(
        matched.drop("close_time"), ["ticker", "minutes_before"], "left"
    )
    return enriched.fillna(0, ["liquidity"])


def compute_time_weighted_spreads(
    frames: DataFrame, max_seconds: int = 3600
) -> DataFrame:
    """Compute each market's bid-ask spread weighted by quote duration, capped at `max_seconds`.

    Only the last quote in each second has a nonzero duration, so a ticker's day is pre-aggregated
    to at most 86,400 rows before the window. A quote with no successor in its window partition is
    weighted by `max_seconds`. That weight is then subtracted for the ticker's final quote, which
    has no duration.
    """
    spread = col("yes_ask").cast("long") - col("yes_bid")
    per_second = (
        deduplicate_updates(frames, "yes_bid", "yes_ask")
        .filter(is_valid_quote())
        .groupBy("ticker", "event_time")
        .agg(count("*").alias("n_quotes"), max_by(spread, "frame_id").alias("spread"))
    )
    next_time = lead("event_time").over(
        Window.partitionBy("ticker", SLICE_COLUMN).orderBy("event_time")
    )
    duration = least(
        unix_seconds(next_time) - unix_seconds("event_time"), lit(max_seconds)
    )
    quoted_seconds = F.sum("stood") - max_seconds
    weighted_sum = F.sum(col("stood") * col("spread")) - max_seconds * max_by(
        "spread", "event_time"
    )
    return (
        with_overlapping_slices(
            per_second, "event_time", DAY, look_ahead=max_seconds * SECOND
        )
        .withColumn("stood", duration)
        .filter(~col(IS_OVERLAP_COLUMN))
        .groupBy("ticker")
        .agg(
            F.sum("n_quotes").alias("n_quotes"),
            quoted_seconds.alias("quoted_seconds"),
            try_divide(weighted_sum, quoted_seconds).alias("mean_spread"),
        )
    )
