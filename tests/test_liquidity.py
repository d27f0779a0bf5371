"""Tests for order books, quotes and market state, using hand-computed expected values."""

import pytest

from closecall.plans import accuracy, books, prices
from tests.building import (
    CLOSE,
    bar,
    before_close,
    make_feed_frame,
    market,
    make_orderbook_snapshot,
    trade,
    values,
)


def test_orderbook_features_for_crossed_and_empty_books(run_plan):
    yes_bids = [(40, 10), (61, 5), (40, 15), (100, 9)]
    crossed = make_orderbook_snapshot(1, CLOSE, yes_bids, no=[(42, 10), (90, 0)])
    empty = make_orderbook_snapshot(2, CLOSE, yes=None, no=[(None, 5)])
    actual = run_plan(books.orderbook_features, orderbook_snapshots=[crossed, empty])
    assert values(actual.drop("ticker", "captured_at")) == [
        (1, 61, 58, -3, 59.5, 30, 10, 0.5),
        (2, None, None, None, None, 0, 0, None),
    ]


def test_order_fills_at_best_prices_until_depth_is_exhausted(run_plan):
    no_bids = [(30, 200), (60, 70), (0, 999)]
    snapshots = [
        make_orderbook_snapshot(1, CLOSE, no=no_bids),
        make_orderbook_snapshot(2, CLOSE, no=None),
    ]
    actual = run_plan(books.orderbook_fill_cost, orderbook_snapshots=snapshots)
    assert values(actual.drop("ticker")) == [
        (1, 100, 100, 70 * 40 + 30 * 70, 70),
        (1, 1000, 270, 70 * 40 + 200 * 70, 70),
        (2, 100, 0, 0, None),
        (2, 1000, 0, 0, None),
    ]


def test_imbalance_signal_uses_latest_two_sided_book(run_plan):
    snapshots = [
        make_orderbook_snapshot(1, before_close(hours=2), yes=[(10, 1)], no=[(10, 99)]),
        make_orderbook_snapshot(
            2, before_close(hours=2), yes=[(40, 80)], no=[(50, 20)]
        ),
        make_orderbook_snapshot(3, before_close(hours=1), yes=[(70, 5)]),
        make_orderbook_snapshot(4, before_close(minutes=59), yes=[(1, 1)], no=[(1, 1)]),
    ]
    actual = run_plan(
        books.orderbook_imbalance_signal,
        markets=[market("A")],
        orderbook_snapshots=snapshots,
    )
    assert values(actual) == [pytest.approx((60, 4, 1, 0.45, 1))]


def test_liquidity_is_measured_as_of_forecast_time(run_plan):
    forecast_ts = before_close(minutes=15)
    snapshots = [
        make_orderbook_snapshot(
            1, forecast_ts, yes=[(50, 200)], no=[(40, 100), (100, 5000)]
        ),
        make_orderbook_snapshot(2, CLOSE, yes=[(50, 5000)]),
    ]
    actual = run_plan(
        accuracy.brier_by_min_liquidity,
        markets=[market("A"), market("NO_BOOK")],
        candlesticks=[bar("A", 1, forecast_ts, 50), bar("NO_BOOK", 1, forecast_ts, 1)],
        orderbook_snapshots=snapshots,
    )
    assert values(actual) == [(100, 15, 0.25, 1), (300, 15, 0.25, 1)]


def test_quote_is_weighted_by_time_to_next_quote_capped_at_one_hour(run_plan):
    start = before_close(days=3, seconds=400)
    frames = [
        make_feed_frame(1, start, yes_bid=1, yes_ask=99),
        *[make_feed_frame(2, start, yes_bid=40, yes_ask=52)] * 2,
        make_feed_frame(3, before_close(days=3, seconds=100), yes_bid=50, yes_ask=50),
        make_feed_frame(4, before_close(days=3), yes_bid=40, yes_ask=42),
        make_feed_frame(5, CLOSE, yes_bid=10, yes_ask=90),
    ]
    actual = run_plan(books.time_weighted_spread, ticker_feed=frames)
    assert values(actual) == [("A", 4, 4000, (400 * 12 + 3600 * 2) / 4000)]


def test_point_in_time_state_excludes_data_not_yet_available(run_plan):
    trades = [
        *[trade(1, before_close(minutes=60), 10, qty=1)] * 2,
        trade(
            2,
            before_close(minutes=50),
            20,
            qty=2,
            published_at=before_close(minutes=20),
        ),
        trade(
            3,
            before_close(minutes=55),
            30,
            qty=4,
            published_at=before_close(minutes=15),
        ),
        trade(4, before_close(minutes=40), 100),
    ]
    late_arrival = {"received_at": before_close(minutes=29)}
    frames = [
        make_feed_frame(
            1, before_close(minutes=70), yes_bid=5, yes_ask=7, open_interest=9
        ),
        make_feed_frame(2, before_close(minutes=65), yes_ask=8) | late_arrival,
    ]
    captured_at = before_close(minutes=30)
    actual = run_plan(
        prices.point_in_time_market_state,
        markets=[
            market("A"),
            market("OPEN", result=None),
            market("NO_CLOSE", close_time=None),
        ],
        trades=trades,
        ticker_feed=frames,
        orderbook_snapshots=[
            make_orderbook_snapshot(1, captured_at, no=[(5, 5)]),
            make_orderbook_snapshot(2, captured_at, yes=[(5, 6)], no=None),
        ],
    )
    rows = values(actual.drop("ticker", "outcome"))
    assert len(rows) == 11
    assert rows[:4] == [
        (15, 20, 7, None, 8, None, 6, 0),
        (30, 10, 1, 5, 7, 9, 6, 0),
        (60, 10, 1, 5, 7, 9, None, None),
        (120, None, 0, None, None, None, None, None),
    ]
