"""Tests for the accuracy report, using hand-computed expected values."""

import pytest

from closecall.analytics.accuracy import build_accuracy_report
from closecall.analytics.forecasts import (
    MatchStrategy,
    summarize_attrition,
    build_bar_forecasts,
)
from closecall.horizons import Horizon
from closecall.plans.accuracy import brier_by_horizon
from closecall.schemas import CANDLESTICKS, MARKETS
from tests.building import bar, before_close, market, create_df, values

ONE_HOUR = [Horizon("1h", 60, 1)]


@pytest.fixture(scope="module")
def markets(spark):
    rows = [
        market("on_the_cutoff", volume=1000, category="Sports"),
        market("latest_unpriced", result="no"),
        market("latest_hourly"),
        market(
            "tied_periods",
            result="no",
            volume=999,
            open_interest=500,
            category="Weather",
        ),
        market("empty_result", result=""),
        market("no_result", result=None),
        market("not_synced", candles_synced_at=None),
        market("only_later_bars"),
        market("no_close", close_time=None),
    ]
    return create_df(spark, MARKETS, rows)


@pytest.fixture(scope="module")
def candles(spark):
    bars_by_ticker = {
        "on_the_cutoff": [(1, 61, 60), (1, 60, 80), (1, 59, 99)],
        "latest_unpriced": [(1, 70, 30), (1, 61, None)],
        "latest_hourly": [(1, 90, 50), (60, 60, 55)],
        "tied_periods": [(1, 60, 10), (60, 60, 20)],
        "empty_result": [(1, 120, 40)],
        "no_result": [(1, 60, 70)],
        "not_synced": [(1, 60, 70)],
        "only_later_bars": [(1, 30, 90)],
        "no_close": [(1, 60, 70)],
    }
    rows = [
        bar(ticker, period, before_close(minutes=lead_minutes), price)
        for ticker, bars in bars_by_ticker.items()
        for period, lead_minutes, price in bars
    ]
    return create_df(spark, CANDLESTICKS, rows)


@pytest.mark.parametrize(
    ("matching", "scores", "counts"),
    [
        (MatchStrategy.MATCH_FIRST, [0.045025, 0.045025, 0.07, 0.16], [4, 4, 3, 1]),
        (
            MatchStrategy.FILTER_FIRST,
            [0.5201 / 6, 0.5201 / 6, 0.11, 0.16],
            [6, 6, 5, 1],
        ),
    ],
)
@pytest.mark.usefixtures("several_partitions")
def test_report_lists_scored_horizons_in_ascending_order(
    markets, candles, matching, scores, counts
):
    report = build_accuracy_report(markets, candles, matching=matching).collect()
    assert [row.interval_name for row in report] == ["15m", "30m", "1h", "2h"]
    assert [row.brier_score for row in report] == pytest.approx(scores)
    assert [row.n_markets for row in report] == counts


def test_asof_match_is_inclusive_and_does_not_fall_back(markets, candles):
    forecasts = build_bar_forecasts(markets, candles, horizons=ONE_HOUR)
    assert values(forecasts, "ticker", "price_close", "outcome") == [
        ("empty_result", 40, 0),
        ("on_the_cutoff", 80, 1),
        ("tied_periods", 10, 0),
    ]


def test_attrition_assigns_one_reason_per_market(markets, candles):
    reason_counts = dict(
        values(summarize_attrition(markets, candles, ONE_HOUR), "reason", "n_markets")
    )
    drop_reasons = [
        "no_result",
        "not_synced",
        "no_close_time",
        "no_bar",
        "other_period",
        "no_price",
    ]
    assert reason_counts == dict.fromkeys(drop_reasons, 1) | {"scored": 3}


@pytest.mark.parametrize(
    ("options", "score"),
    [
        ({"min_volume": 1000}, 0.04),
        ({"min_open_interest": 500}, 0.01),
        ({"categories": ["Sports", "Weather"]}, 0.025),
    ],
)
def test_report_filters_markets(markets, candles, options, score):
    report = build_accuracy_report(markets, candles, horizons=ONE_HOUR, **options)
    assert values(report, "brier_score") == pytest.approx([score])


def test_report_groups_by_market_columns(markets, candles):
    report = build_accuracy_report(
        markets, candles, by=["category"], horizons=ONE_HOUR
    ).collect()
    assert [(row.category, row.brier_score) for row in report] == [
        (None, 0.16),
        ("Sports", 0.04),
        ("Weather", 0.01),
    ]


def test_missing_tables_are_treated_as_empty(spark, tmp_path):
    report = brier_by_horizon(spark, tmp_path)
    assert report.columns == [
        "interval_name",
        "minutes_before",
        "brier_score",
        "n_markets",
    ]
    assert report.collect() == []
