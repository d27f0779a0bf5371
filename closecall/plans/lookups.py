"""Search and lookup plans. The default arguments are example searches."""

from collections.abc import Collection, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from closecall.analytics import search
from closecall.analytics.catalogue import get_catalogue_records, look_up
from closecall.analytics.listings import get_latest_listings
from closecall.functions.conditions import TimestampLike, in_time_range
from closecall.operators.paging import PAGE_SIZE, build_page_index, with_pagination
from closecall.session import cut_lineage
from closecall.sources.inputs import InputTables
from closecall.sources.pages import scan_market_pages

# Named sets of filters for `search_markets`.
MARKET_SEARCHES = {
    "event": {"event_ticker": "COUNCIL-25JUN14"},
    "tickers": {
        "tickers": ("COUNCIL-25JUN14-CHAIR", "ZELDRU-25MAR1700DW-W1", "UNLISTED")
    },
    "series": {"series_ticker": "ZELDRU", "status": "settled"},
    "changed": {
        "created_from": "2025-03-01",
        "created_to": "2025-05-01",
        "updated_from": "2025-04-15",
    },
    "closed": {
        "closed_from": "2025-05-01",
        "closed_to": "2025-06-15",
        "settled_from": "2025-05-01",
        "settled_to": "2025-06-15",
    },
}

LANDED_SEARCHES = {
    "only": {"is_mve": True, "limit": 100},
    "exclude": {"is_mve": False, "status": "settled", "limit": 1000},
    "resumed": {"cursor": "COUNCIL-25JUN14-CHAIR", "limit": 100},
}


def list_markets(
    spark: SparkSession,
    data_dir: str,
    searches: Mapping[str, Mapping[str, Any]] = MARKET_SEARCHES,
) -> DataFrame:
    """Run each named search on the stored markets and union the results."""
    inputs = InputTables(spark, data_dir)
    markets, events = inputs.markets, inputs.events
    output_cols = ["ticker", "event_ticker", "status", "close_time", "result", "volume"]
    results = [
        search.search_markets(markets, events, **filters).select(
            lit(name).alias("search_name"), *output_cols
        )
        for name, filters in searches.items()
    ]
    return reduce(DataFrame.unionByName, results)


def landed_market_search(
    spark: SparkSession,
    data_dir: str,
    searches: Mapping[str, Mapping[str, Any]] = LANDED_SEARCHES,
) -> DataFrame:
    """Run each named search on the latest landed listings and union all result pages."""
    listings = scan_market_pages(InputTables(spark, data_dir).market_pages).filter(
        isnotnull("ticker")
    )
    latest_listings = cut_lineage(get_latest_listings(listings))
    output_cols = ["ticker", "event_ticker", "status", "result", "volume", "is_mve"]

    def run_paginated_search(
        name: str, limit: int = PAGE_SIZE, **filters: Any
    ) -> DataFrame:
        matches = search.search_markets(latest_listings, **filters).select(output_cols)
        return with_pagination(matches, "ticker", limit).select(
            lit(name).alias("search_name"), "*"
        )

    results = [
        run_paginated_search(name, **params) for name, params in searches.items()
    ]
    return reduce(DataFrame.unionByName, results)


def list_trades(
    spark: SparkSession,
    data_dir: str,
    ticker: str | None = "COUNCIL-25JUN14-CHAIR",
    start: TimestampLike | None = "2025-05-01",
    end: TimestampLike | None = "2025-06-14T12:00",
) -> DataFrame:
    """Return a market's trades within a time range."""
    return search.search_trades(InputTables(spark, data_dir).trades, ticker, start, end)


def trade_keyset_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build a keyset pagination index of trades, with each page's first trade and next cursor."""
    sort_keys = ["ts", "trade_id"]
    trades = InputTables(spark, data_dir).trades.select(sort_keys).distinct()
    return build_page_index(trades, sort_keys, page_size).withColumnRenamed(
        "n_rows", "n_trades"
    )


def candle_range_with_carry_in(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2025-05-12",
    end: TimestampLike = "2025-05-28",
    period: int = 60,
) -> DataFrame:
    """Return bars in a time range for markets open during it, plus each one's last prior bar."""
    inputs = InputTables(spark, data_dir)
    open_markets = inputs.markets.filter(
        in_time_range("open_time", end=end) & in_time_range("close_time", start)
    )
    return search.search_candles(
        inputs.candles, open_markets, period, start, end, carry_in=True
    )


def list_events_nested(
    spark: SparkSession,
    data_dir: str,
    status: str | None = "settled",
    closed_from: TimestampLike | None = "2025-03-01",
) -> DataFrame:
    """Return events by status and minimum close time, with their milestones and nested markets."""
    inputs = InputTables(spark, data_dir)
    return search.search_events(
        inputs.events,
        inputs.markets,
        status=status,
        closed_from=closed_from,
        with_milestones=True,
        with_markets=True,
    )


def list_series_volume(
    spark: SparkSession,
    data_dir: str,
    category: str | None = "Sports",
    tags: Collection[str] | None = ("league", "playoffs"),
) -> DataFrame:
    """Return series in a category that match any of the tags, with metadata and traded volume."""
    inputs = InputTables(spark, data_dir)
    matches = search.search_series(
        inputs.series, category=category, tags=tags, with_metadata=True
    )
    return search.with_series_volume(matches, inputs.events, inputs.markets)


def ticker_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each traded ticker's market, event and series, flagging the first missing record."""
    inputs = InputTables(spark, data_dir)
    return look_up(inputs.trades, inputs.markets, inputs.events, inputs.series)


def catalogue_record_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full event and series records referenced by the stored markets."""
    inputs = InputTables(spark, data_dir)
    return get_catalogue_records(inputs.markets, inputs.events, inputs.series)
