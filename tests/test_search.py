"""Test search filters and options, and the planning of bar backfill requests."""

from datetime import timedelta
from itertools import groupby, product

import pytest

from closecall.analytics import search
from closecall.analytics.backfill import plan_bounded_requests, plan_requests
from closecall.analytics.catalogue import get_event_records, get_series_records
from closecall.horizons import LOOKBACK_MINUTES
from closecall.operators.paging import with_pagination
from closecall.plans import lookups
from closecall.schemas import (
    CANDLESTICKS,
    MARKET_EVENTS,
    MARKET_SERIES,
    MARKETS,
    TRADES,
)
from tests.building import (
    CLOSE,
    NOW,
    bar,
    before_close,
    market,
    create_df,
    trade,
    values,
)


@pytest.fixture(scope="module")
def markets(spark):
    rows = [
        market("A"),
        market("B", status="active", close_time=NOW),
        market("C", event_ticker="F", status="settled", close_time=None),
    ]
    return create_df(spark, MARKETS, rows)


@pytest.fixture(scope="module")
def events(spark):
    rows = [{"event_ticker": name, "series_ticker": f"S{name}"} for name in "EEFG"]
    return create_df(spark, MARKET_EVENTS, rows)


@pytest.mark.parametrize(
    ("filters", "found"),
    [
        ({}, "ABC"),
        ({"tickers": "B"}, "B"),
        ({"tickers": []}, ""),
        ({"status": "settled"}, "AC"),
        ({"status": "active"}, "B"),
        ({"series_ticker": "SE"}, "AB"),
        ({"closed_from": CLOSE, "closed_to": CLOSE}, "A"),
    ],
)
def test_market_filters(markets, events, filters, found):
    assert values(search.search_markets(markets, events, **filters), "ticker") == list(
        found
    )


@pytest.mark.parametrize(
    ("filters", "found"),
    [
        ({}, "EFG"),
        ({"event_tickers": "G"}, "G"),
        ({"series_ticker": "SF"}, "F"),
        ({"closed_from": NOW}, "E"),
        ({"status": "settled", "closed_from": NOW}, ""),
    ],
)
def test_event_filters(markets, events, filters, found):
    result = search.search_events(events, markets, **filters)
    assert result.columns == ["event_ticker", "series_ticker", "title"]
    assert values(result, "event_ticker") == list(found)


def test_event_without_markets_has_empty_nested_array(markets, events):
    nested_df = search.search_events(
        events, markets, event_tickers="G", with_markets=True
    )
    assert values(nested_df, "n_markets", "nested_markets") == [(0, [])]


def test_nest_markets_returns_one_sorted_array_for_large_event(spark):
    columns = [
        f"string(id) AS {name}" for name in ("ticker", "status", "result", "volume")
    ]
    markets = spark.range(600_000).selectExpr("'E' AS event_ticker", *columns)
    nested_df = search.nest_markets(markets).selectExpr(
        "size(nested_markets)",
        "nested_markets.ticker = sort_array(nested_markets.ticker)",
    )
    assert values(nested_df) == [(600_000, True)]


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_each_cursor_fetches_exactly_the_next_page_of_markets(markets, limit):
    paginated_rows = values(
        with_pagination(markets, "ticker", limit), "page_no", "next_cursor", "ticker"
    )
    cursor = None
    for (_, next_cursor), page in groupby(paginated_rows, key=lambda row: row[:2]):
        result = search.search_markets(markets, limit=limit, cursor=cursor)
        assert values(result, "ticker") == [ticker for *_, ticker in page]
        cursor = next_cursor
    assert ([ticker for *_, ticker in paginated_rows], cursor) == (list("ABC"), None)


def test_cursor_pagination_returns_every_event_and_trade_once(spark, markets, events):
    def get_event_page(cursor):
        result = search.search_events(
            events, markets, with_markets=True, limit=2, cursor=cursor
        )
        return values(result, "event_ticker", "n_markets")

    assert list(map(get_event_page, (None, "F", "G"))) == [
        [("E", 2), ("F", 1)],
        [("G", 0)],
        [],
    ]

    trades = create_df(
        spark, TRADES, [trade(1, NOW), *[trade(n, CLOSE) for n in (2, 2, 3, 4)]]
    )
    cursors = (None, (CLOSE, 3), (NOW, 1))
    pages = [search.search_trades(trades, limit=2, cursor=cursor) for cursor in cursors]
    assert [values(page, "trade_id") for page in pages] == [[2, 3], [1, 4], []]


def test_record_lookups_return_all_columns(spark, run_plan):
    event = ("E", "S", " Title ", True, CLOSE, ["b", None, "b"])
    series = ("S", "Topic", "Sports ", "daily", [], "{}")
    events = [event, event, ("F", "s", None, None, None, None)]
    assert values(get_event_records(create_df(spark, MARKET_EVENTS, events), "E")) == [
        event
    ]
    assert values(
        get_series_records(create_df(spark, MARKET_SERIES, [series]), ["S", "T"])
    ) == [series]

    markets = [market(str(n), event_ticker=name) for n, name in enumerate("EEFG")]
    catalogue = {"market_events": events, "market_series": [series]}
    result = run_plan(lookups.catalogue_record_lookup, markets=markets, **catalogue)
    assert values(result) == [
        ("E", True, *event[1:], True, *series[1:]),
        ("F", True, "s", *[None] * 4, False, *[None] * 5),
        ("G", False, *[None] * 5, False, *[None] * 5),
    ]


def test_series_filters_are_optional(spark):
    rows = [
        {"series_ticker": "S", "tags": ["a", None]},
        {"series_ticker": "T", "category": "X"},
    ]
    series = create_df(spark, MARKET_SERIES, rows)
    assert search.search_series(series).columns == ["series_ticker", "title", "tags"]
    assert values(search.search_series(series), "series_ticker") == ["S", "T"]
    assert values(search.search_series(series, tags=["a", "b"]), "series_ticker") == [
        "S"
    ]
    assert values(
        search.search_series(series, series_tickers="T"), "series_ticker"
    ) == ["T"]


def test_trade_filters_are_optional(spark):
    trades = create_df(
        spark, TRADES, [trade(1, CLOSE), trade(1, CLOSE), trade(2, NOW, ticker="B")]
    )
    assert values(search.search_trades(trades), "trade_id") == [1, 2]
    assert values(search.search_trades(trades, end=CLOSE), "trade_id") == [1]


@pytest.mark.parametrize(("carry_in", "prices"), [(False, [0, 1]), (True, [0, 1, 2])])
def test_bar_range_with_and_without_carry_in(spark, carry_in, prices):
    bars = [bar(t, 60, before_close(hours=n), n) for t in "AB" for n in range(-1, 4)]
    candles = create_df(spark, CANDLESTICKS, bars)
    result = search.search_candles(
        candles, ["A"], 60, before_close(hours=1), CLOSE, carry_in
    )
    assert values(result, "price_close") == prices


def test_requests_span_all_close_times_in_each_batch_of_26(spark):
    close_times = [before_close(minutes=10 * n) for n in range(53)]
    pending = [
        market(f"M{n}", close_time=c, candles_synced_at=None)
        for n, c in enumerate(close_times)
    ]
    requests = plan_requests(create_df(spark, MARKETS, pending)).filter(
        "period_interval = 1"
    )
    first, second, last = sorted(requests.collect())
    assert (first.n_markets, second.n_markets, last.market_tickers) == (26, 26, "M52")
    assert first.start_ts == (close_times[25] - timedelta(minutes=150)).timestamp()
    assert (first.end_ts, first.max_bars, first.over_limit) == (
        CLOSE.timestamp(),
        26 * 401,
        True,
    )
    assert (last.max_bars, last.over_limit) == (151, False)


def test_bounded_requests_cover_every_market_within_limits(spark):
    close_times = {
        f"M{n}": before_close(seconds=max(0, n - 200) ** 2 * 13) for n in range(600)
    }
    pending = [
        market(t, close_time=close, candles_synced_at=None)
        for t, close in close_times.items()
    ]
    requests = plan_bounded_requests(create_df(spark, MARKETS, pending)).collect()
    assert all(
        request.max_bars <= 10_000 and request.n_markets <= 100 for request in requests
    )
    covered = [
        (ticker, request.period_interval)
        for request in requests
        for ticker in request.market_tickers.split(",")
        if request.start_ts + 60 * LOOKBACK_MINUTES[request.period_interval]
        <= close_times[ticker].timestamp()
        <= request.end_ts
    ]
    assert sorted(covered) == sorted(product(close_times, LOOKBACK_MINUTES))
