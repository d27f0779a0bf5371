"""Tests that sketch-based plans stay within their error bounds of the exact results."""

from collections import Counter
from datetime import timedelta

import pytest

from closecall.plans import prices
from closecall.plans.shared_sql import CATEGORIES, FRAMES, CLEAN_TRADES
from tests.building import values
from tests.comparing import run_sql, get_sample_dir


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_tables):
    return odd_tables if request.param == "odd" else get_sample_dir(request.param)


def assert_percentile_within_rank_error(
    data, percentile: int, n: int, estimate: int, rank_error: float = 0.001
):
    assert n == len(data) and (data == estimate).any()
    assert (data < estimate).sum() <= (percentile / 100 + rank_error) * n + 1
    assert (data <= estimate).sum() >= (percentile / 100 - rank_error) * n - 1


def test_approx_volume_cut_points(spark, folder):
    scorable_sql = (
        "FROM markets WHERE result IS NOT NULL AND candles_synced_at IS NOT NULL"
    )
    markets = run_sql(folder, scorable_sql)
    estimates = values(prices.approx_volume_cut_points(spark, folder))
    assert len(estimates) == 18
    for measure, *estimate in estimates:
        assert_percentile_within_rank_error(markets[measure].to_numpy(), *estimate)


def test_approx_trade_size_quantiles(spark, folder):
    sizes_sql = f"""
        WITH {CLEAN_TRADES}, {CATEGORIES}
        SELECT category, list(qty) FROM tape LEFT JOIN categories USING (ticker) GROUP BY category
    """
    sizes = dict(run_sql(folder, sizes_sql).to_pandas().itertuples(index=False))
    estimates = values(prices.approx_trade_size_quantiles(spark, folder))
    assert len(estimates) == 3 * len(sizes)
    for category, *estimate in estimates:
        assert_percentile_within_rank_error(sizes[category], *estimate)


def test_category_lookup_uses_shuffled_hash_join_without_sort(
    spark, odd_tables, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    prices.approx_trade_size_quantiles(spark, odd_tables).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin [ticker" in plan and "Sort [ticker" not in plan


def test_approx_active_markets(spark, folder):
    daily_trades = run_sql(
        folder,
        f"WITH {CLEAN_TRADES} SELECT ts::DATE, list(ticker) FROM tape GROUP BY ALL",
    )
    tickers_by_day = dict(daily_trades.to_pandas().itertuples(index=False))
    estimates = values(prices.approx_active_markets(spark, folder))
    assert [row[:2] for row in estimates] == sorted(
        (day, len(tickers_by_day[day])) for day in tickers_by_day
    )
    for day, _, *counts in estimates:
        for window_days, estimate in zip((1, 7, 30), counts, strict=True):
            daily_tickers = [
                tickers_by_day.get(day - timedelta(days=lag), ())
                for lag in range(window_days)
            ]
            assert estimate == pytest.approx(
                len(set().union(*daily_tickers)), rel=0.03, abs=1
            )


def test_heavy_hitters(spark, folder):
    monthly_tickers_sql = f"""
        WITH {FRAMES}
        SELECT date_trunc('month', event_time)::DATE, list(ticker) FROM updates GROUP BY ALL
    """
    estimates = values(prices.heavy_hitter_markets(spark, folder))
    for month, tickers in (
        run_sql(folder, monthly_tickers_sql).to_pandas().itertuples(index=False)
    ):
        counts, n = Counter(tickers), len(tickers)
        actual = {row[1]: row[2:] for row in estimates if row[0] == month}
        assert {ticker for ticker, count in counts.items() if count >= 0.01 * n} <= set(
            actual
        )
        for ticker, (total, estimate) in actual.items():
            assert total == n and counts[ticker] >= 0.005 * n
            assert abs(estimate - counts[ticker]) <= 0.001 * n
