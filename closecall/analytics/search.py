"""Search queries over markets, events, series, trades and bars.

Every filter is optional, time bounds are inclusive and text matches exactly. `limit` and `cursor`
provide keyset pagination: the cursor is the key of the last row of the previous page.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    row_number,
    size,
    sort_array,
    struct,
)

from closecall.analytics.catalogue import map_events_to_series
from closecall.functions.conditions import (
    TimestampLike,
    all_of,
    in_time_range,
    matches_filter,
)
from closecall.functions.literals import typed_literal
from closecall.functions.times import timestamp_literal
from closecall.operators.merge import latest_per_key, semi_join
from closecall.operators.paging import get_page_after

# A market moves from `settled` to `finalized`, so a search for settled markets matches both.
SETTLED_STATUSES = ("settled", "finalized")


def has_status(status: str | None) -> Column:
    """Return the status predicate for a search; `settled` also matches `finalized`."""
    return matches_filter("status", SETTLED_STATUSES if status == "settled" else status)


def _paginate(
    df: DataFrame, key: str, cursor: str | None, limit: int | None
) -> DataFrame:
    return get_page_after(df, [key], None if cursor is None else [cursor], limit)


def search_markets(
    markets: DataFrame,
    events: DataFrame | None = None,
    *,
    tickers: str | Collection[str] | None = None,
    event_ticker: str | None = None,
    series_ticker: str | None = None,
    status: str | None = None,
    is_mve: bool | None = None,
    created_from: TimestampLike | None = None,
    created_to: TimestampLike | None = None,
    updated_from: TimestampLike | None = None,
    closed_from: TimestampLike | None = None,
    closed_to: TimestampLike | None = None,
    settled_from: TimestampLike | None = None,
    settled_to: TimestampLike | None = None,
    limit: int | None = None,
    cursor: str | None = None,
) -> DataFrame:
    """Return the stored or landed markets that match all given filters.

    `series_ticker` is looked up in `events`. Only landed listings have `is_mve`, which marks
    combination markets.
    """
    results = markets.filter(
        all_of(
            matches_filter("ticker", tickers),
            matches_filter("event_ticker", event_ticker),
            has_status(status),
            in_time_range("created_time", created_from, created_to),
            in_time_range("updated_time", updated_from),
            in_time_range("close_time", closed_from, closed_to),
            in_time_range("settlement_ts", settled_from, settled_to),
        )
    )
    if is_mve is not None:
        results = results.filter(col("is_mve") == is_mve)
    if series_ticker is not None:
        if events is None:
            raise ValueError("a search by series needs the events table")
        series_events = events.filter(col("series_ticker") == series_ticker)
        results = semi_join(results, series_events, ["event_ticker"])
    return _paginate(results, "ticker", cursor, limit)


def search_trades(
    trades: DataFrame,
    ticker: str | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    *,
    limit: int | None = None,
    cursor: tuple[datetime, int] | None = None,
) -> DataFrame:
    """Return distinct matching trades, including invalid ones, paginated by `ts` and `trade_id`."""
    results = trades.filter(
        matches_filter("ticker", ticker) & in_time_range("ts", start, end)
    )
    results = results.select(
        "trade_id", "ticker", "ts", "price", "qty", "taker_side"
    ).distinct()
    return get_page_after(results, ["ts", "trade_id"], cursor, limit)


def search_candles(
    candles: DataFrame,
    tickers: DataFrame | Collection[str] | None,
    period: int,
    start: TimestampLike,
    end: TimestampLike,
    carry_in: bool = False,
) -> DataFrame:
    """Return bars of one period ending between `start` and `end`, for a list or table of tickers.

    With `carry_in`, each ticker's last bar before `start` is added with `is_carry_in` set, so that
    the price at the start of the range is known.
    """
    bars = candles.filter(col("period_interval") == period)
    if isinstance(tickers, DataFrame):
        bars = semi_join(bars, tickers, ["ticker"])
    else:
        bars = bars.filter(matches_filter("ticker", tickers))
    results = bars.filter(in_time_range("end_period_ts", start, end))
    is_before_start = col("end_period_ts") < timestamp_literal(start)
    if carry_in:
        carry_in_bars = latest_per_key(
            bars.filter(is_before_start), ["ticker"], ["end_period_ts"]
        )
        results = results.unionByName(carry_in_bars)
    return results.withColumn("is_carry_in", is_before_start)


def search_events(
    events: DataFrame,
    markets: DataFrame,
    *,
    event_tickers: str | Collection[str] | None = None,
    series_ticker: str | None = None,
    status: str | None = None,
    closed_from: TimestampLike | None = None,
    with_milestones: bool = False,
    with_markets: bool = False,
    limit: int | None = None,
    cursor: str | None = None,
) -> DataFrame:
    """Return distinct matching events.

    If `status` or `closed_from` is given, at least one of an event's markets must satisfy both.
    `with_markets` nests all markets of the event; see `nest_markets`.
    """
    columns = [
        "event_ticker",
        "series_ticker",
        "title",
        *(["milestones"] * with_milestones),
    ]
    is_match = matches_filter("event_ticker", event_tickers) & matches_filter(
        "series_ticker", series_ticker
    )
    results = events.filter(is_match).select(columns).distinct()
    if status is not None or closed_from is not None:
        matching_markets = search_markets(
            markets, status=status, closed_from=closed_from
        )
        results = semi_join(
            results,
            matching_markets.select("event_ticker").distinct(),
            ["event_ticker"],
        )
    results = _paginate(results, "event_ticker", cursor, limit)
    if not with_markets:
        return results
    markets_by_event = nest_markets(semi_join(markets, results, ["event_ticker"]))
    nested = coalesce("nested_markets", array())
    return results.join(markets_by_event, "event_ticker", "left").select(
        *columns, size(nested).alias("n_markets"), nested.alias("nested_markets")
    )


def nest_markets(markets: DataFrame) -> DataFrame:
    """Collect each event's markets into a `nested_markets` array, sorted by ticker.

    To read an event too large for one row, paginate with `search_markets` instead.
    """
    market_struct = struct("ticker", "status", "result", "volume")
    sorted_markets = sort_array(collect_list(market_struct))
    return markets.groupBy("event_ticker").agg(sorted_markets.alias("nested_markets"))


def search_series(
    series: DataFrame,
    *,
    series_tickers: str | Collection[str] | None = None,
    category: str | None = None,
    tags: Collection[str] | None = None,
    with_metadata: bool = False,
) -> DataFrame:
    """Return the series that match the ticker and category filters and have any of `tags`."""
    results = series.filter(
        matches_filter("series_ticker", series_tickers)
        & matches_filter("category", category)
    )
    if tags is not None:
        results = results.filter(
            arrays_overlap("tags", typed_literal(list(tags), "array<string>"))
        )
    return results.select(
        "series_ticker", "title", "tags", *(["product_metadata"] * with_metadata)
    )


def with_series_volume(
    series: DataFrame, events: DataFrame, markets: DataFrame
) -> DataFrame:
    """Add `n_events`, `n_markets` and traded `volume` to each series, defaulting to 0."""
    per_event = markets.groupBy("event_ticker").agg(
        count("*").alias("n_markets"), F.sum("volume").alias("volume")
    )
    per_series = (
        map_events_to_series(semi_join(events, series, ["series_ticker"]))
        .join(per_event, "event_ticker", "left")
        .groupBy("series_ticker")
        .agg(
            count("*").alias("n_events"),
            F.sum("n_markets").alias("n_markets"),
            F.sum("volume").alias("volume"),
        )
    )
    total_columns = ["n_events", "n_markets", "volume"]
    return series.join(per_series, "series_ticker", "left").fillna(0, total_columns)


def count_by_status(markets: DataFrame) -> DataFrame:
    """Count markets per status as `cnt`, with `sort_order` ranking by descending count."""
    counts = markets.groupBy("status").agg(count("*").alias("cnt"))
    rank_window = Window.orderBy(desc("cnt"), "status")
    return counts.withColumn("sort_order", row_number().over(rank_window))
