"""Point-in-time market state from trades, feed and order book, without look-ahead bias."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, coalesce, isnotnull, max_by, when

from closecall.analytics.forecasts import get_market_outcomes
from closecall.functions.books import depth, tradable_levels
from closecall.functions.literals import explode_values
from closecall.functions.times import MINUTE, elapsed_micros, time_id_sort_key
from closecall.horizons import HORIZON_MINUTES
from closecall.operators.merge import merge_partial_aggregates
from closecall.sources.feed import filter_ticker_updates
from closecall.sources.tape import clean_trades

_KEY_COLUMNS = ["ticker", "minutes_before"]
_QUOTE_COLUMNS = ["yes_bid", "yes_ask", "open_interest"]


def build_market_state(
    markets: DataFrame,
    trades: DataFrame,
    frames: DataFrame,
    books: DataFrame,
    minutes_before: Sequence[int] = HORIZON_MINUTES,
) -> DataFrame:
    """Return one row per horizon for each market with a result and a close time.

    A record is included only once both its event time and its arrival time have passed, so a
    late-published trade or late-arriving frame is excluded at the horizons in between.
    """
    outcomes = get_market_outcomes(markets).filter(isnotnull("close_time"))

    def aggregate_as_of(
        records: DataFrame,
        time_columns: Sequence[str],
        id_column: str,
        latest_columns: Sequence[str],
        sum_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return the latest values and the sums of the records visible per market and horizon."""
        lead_time = elapsed_micros(array_max(array(*time_columns)), "close_time")
        horizons_desc = sorted(minutes_before, reverse=True)
        max_horizon = coalesce(
            *[when(lead_time >= m * MINUTE, m) for m in horizons_desc]
        )
        bucketed = (
            records.dropna(subset=time_columns)
            .join(outcomes.select("ticker", "close_time"), "ticker")
            .withColumns(
                {
                    "farthest": max_horizon,
                    "recency": time_id_sort_key(time_columns[0], id_column),
                }
            )
        )
        aggs = {name: max_by(name, "recency") for name in latest_columns}
        aggs |= {name: F.sum(name) for name in sum_columns}
        # Pre-aggregate by each record's earliest visible horizon, so only the partials are exploded.
        partials = merge_partial_aggregates(
            bucketed, ["ticker", "farthest"], aggs | {"recency": F.max("recency")}
        )
        exploded = partials.withColumn(
            "minutes_before", explode_values(minutes_before, "int")
        )
        return merge_partial_aggregates(
            exploded.filter("minutes_before <= farthest"), _KEY_COLUMNS, aggs
        )

    cleaned_trades = clean_trades(
        trades, "ticker", "ts", "published_at", "price", "qty"
    )
    depths = {
        f"{side}_depth": depth(tradable_levels(f"{side}_bids"))
        for side in ("yes", "no")
    }
    state = outcomes.select(
        "ticker",
        explode_values(minutes_before, "int").alias("minutes_before"),
        "outcome",
    )
    for source_state in (
        aggregate_as_of(
            cleaned_trades, ["ts", "published_at"], "trade_id", ["price"], ["qty"]
        ),
        aggregate_as_of(
            filter_ticker_updates(frames),
            ["event_time", "received_at"],
            "frame_id",
            _QUOTE_COLUMNS,
        ),
        aggregate_as_of(
            books.withColumns(depths), ["captured_at"], "snapshot_id", list(depths)
        ),
    ):
        state = state.join(source_state, _KEY_COLUMNS, "left")
    renames = {"price": "last_price", "qty": "traded_volume"}
    return state.fillna(0, ["qty"]).withColumnsRenamed(renames)
