"""Tests for OHLC bars and lookback windows, using hand-computed expected values."""

from datetime import timedelta

from closecall.analytics.backfill import trim_to_lookback
from closecall.analytics.bars import build_bars_from_trades
from closecall.jobs.research import repair_gaps
from closecall.operators.merge import anti_join
from closecall.plans import prices, sync
from closecall.schemas import CANDLESTICKS, MARKETS, TRADES
from tests.building import (
    CLOSE,
    NOW,
    bar,
    before_close,
    make_candle_page,
    make_raw_bar,
    market,
    create_df,
    trade,
    values,
)


def test_boundary_trade_opens_next_bar_and_trade_id_breaks_ties(run_plan):
    trades = [
        trade(2, before_close(minutes=1), 30, qty=2),
        trade(1, before_close(minutes=1), 40, qty=1),
        trade(0, before_close(microseconds=1), 35, qty=4),
        *[trade(3, CLOSE, 60, qty=8)] * 2,
        trade(4, CLOSE, 100),
        trade(5, CLOSE, 1, qty=0),
    ]
    assert values(run_plan(prices.build_candles, trades=trades).drop("ticker")) == [
        (1, CLOSE, 40, 40, 30, 35, 7, 3),
        (1, CLOSE + timedelta(minutes=1), 60, 60, 60, 60, 8, 1),
        (60, CLOSE, 40, 40, 30, 35, 7, 3),
        (60, CLOSE + timedelta(hours=1), 60, 60, 60, 60, 8, 1),
        (1440, NOW, 40, 60, 30, 60, 15, 4),
    ]


def test_resampling_ignores_null_prices_per_column(run_plan):
    bars = [
        bar("A", 1, before_close(minutes=59), 10, price_open=None, volume=2),
        bar("A", 1, before_close(minutes=5), 20, price_high=None, volume=3),
        bar("A", 1, CLOSE, None, volume=0, open_interest=7),
        bar("A", 5, CLOSE, 99),
    ]
    actual = run_plan(prices.resample_candles, candlesticks=bars)
    assert values(actual) == [("A", 60, CLOSE, 20, 10, 10, 20, 5, 7, 3)]


def test_reconciliation_reports_only_mismatched_stored_hourly_bars(run_plan):
    bars = [
        bar("A", 60, before_close(hours=2), None, volume=0),
        bar("A", 60, before_close(hours=1), 50, volume=1),
        bar("A", 60, CLOSE, 50, volume=1),
        bar("A", 60, before_close(minutes=7), 1),
    ]
    trades = [trade(1, before_close(hours=1), 50), trade(2, CLOSE, 70)]
    actual = run_plan(
        prices.candle_trade_reconciliation, candlesticks=bars, trades=trades
    )
    assert values(actual) == [("A", before_close(hours=1), 1, 0, 50, None)]


def test_hourly_grid_only_forward_fills_prices(run_plan):
    first_ts = before_close(hours=3)
    second_ts = before_close(minutes=70)
    unpriced = bar("A", 60, before_close(hours=2), None)
    bars = [bar("A", 60, first_ts, 10), unpriced, bar("A", 60, second_ts, 20)]
    markets = [market("A", close_time=before_close(seconds=1))]
    assert values(
        run_plan(prices.hourly_price_grid, markets=markets, candlesticks=bars)
    ) == [
        ("A", first_ts, 10, first_ts, False),
        ("A", before_close(hours=2), 10, first_ts, True),
        ("A", before_close(hours=1), 20, second_ts, True),
    ]


def test_volatility_spans_gaps_and_max_drawdown_spans_multiple_bars(run_plan):
    closes = [50, 52, None, 48, 49, 47]
    bars = [
        bar("A", 60, before_close(days=100 - 20 * n), close)
        for n, close in enumerate(closes)
    ]
    actual = run_plan(
        prices.realised_volatility, candlesticks=[*bars, bar("ONCE", 60, CLOSE, 5)]
    )
    assert values(actual) == [("A", 60, 4, 5.0, 4, 5)]


def test_lookback_bounds_are_inclusive(run_plan):
    bars = [
        bar("A", 1, before_close(minutes=150, microseconds=1), 0),
        bar("A", 1, before_close(minutes=150), 1),
        bar("A", 60, CLOSE, None),
        bar("A", 60, before_close(microseconds=-1), 0),
        bar("A", 1440, before_close(days=30), 2),
        bar("A", 5, CLOSE, 0),
        bar("NO_CLOSE", 1, CLOSE, 0),
    ]
    markets = [market("A"), market("NO_CLOSE", close_time=None)]
    actual = run_plan(sync.lookback_candles, markets=markets, candlesticks=bars)
    assert values(actual, "price_close") == [None, 1, 2]


def test_backfill_progress_counts_duplicate_and_unrequested_bars_for_ready_markets_only(
    run_plan,
):
    markets = [market(f"M{n:02d}", candles_synced_at=None) for n in range(28)]
    raw_bars = [make_raw_bar(CLOSE, 50)]
    pages = [
        make_candle_page(1, 1, {"M00": raw_bars * 2, "M01": raw_bars, "M27": None}),
        make_candle_page(2, 60, {"M00": [], "M01": raw_bars, "M27": []}),
        make_candle_page(3, 1440, {}, market_tickers="M00,M27", body="{}"),
        make_candle_page(4, 1440, {"M01": raw_bars}, http_status=500),
        make_candle_page(5, 5, {"M00": raw_bars}, market_tickers="OTHER"),
    ]
    assert values(
        run_plan(sync.backfill_progress, markets=markets, candle_pages=pages)
    ) == [
        (1, 26, 1, 3, 1, 3, 27),
        (2, 2, 1, 0, 2, 3, 26),
    ]


def test_gap_repair_is_idempotent_and_limited_to_synced_lookback(spark, tmp_path):
    markets = create_df(
        spark, MARKETS, [market("A"), market("B", candles_synced_at=None)]
    )
    stored = create_df(spark, CANDLESTICKS, [bar("A", 1, CLOSE, None)])
    trade_rows = [
        trade(1, before_close(seconds=1), 40),
        trade(2, before_close(minutes=152), 30),
        trade(3, before_close(seconds=1), 20, ticker="B"),
    ]
    trades = create_df(spark, TRADES, trade_rows)
    expected = [(1, None, 1, "stored"), (60, 30, None, "tape"), (60, 40, None, "tape")]
    for _ in range(2):
        history, *counts = repair_gaps(markets, stored, trades, tmp_path)
        actual = values(
            history, "period_interval", "price_close", "open_interest", "source"
        )
        assert (actual, counts) == (expected, [1, 2])
    assert repair_gaps(markets, history, trades, tmp_path).n_added == 0


def test_build_candles_uses_single_shuffle_for_all_periods(run_plan, capsys):
    run_plan(prices.build_candles, trades=[trade(1, CLOSE)]).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_skewed_day_split_across_tasks_produces_same_bars(spark, monkeypatch, capsys):
    skewed = [trade(n, before_close(seconds=20 * n), n) for n in range(1, 20)]
    trades = create_df(
        spark, TRADES, [*skewed, *skewed[:3], *[trade(30, CLOSE, ticker="B")] * 2]
    )
    expected = values(build_bars_from_trades(trades))
    assert ("A", 1440, NOW, 19, 19, 1, 1, 19, 19) in expected
    monkeypatch.setattr("closecall.operators.grouping.ROWS_PER_TASK", 5)
    bars = build_bars_from_trades(trades)
    bars.explain()
    assert "Union" in capsys.readouterr().out
    assert values(bars) == expected


def test_bars_are_trimmed_before_anti_join_with_stored_bars(spark, capsys):
    rebuilt, stored = (
        create_df(spark, CANDLESTICKS, [bar("A", 1, end, 5)]) for end in (CLOSE, NOW)
    )
    trimmed = trim_to_lookback(rebuilt, create_df(spark, MARKETS, [market("A")]))
    anti_join(trimmed, stored, CANDLESTICKS.key).explain()
    plan = capsys.readouterr().out
    assert plan.index("LeftAnti") < plan.index("Inner")
