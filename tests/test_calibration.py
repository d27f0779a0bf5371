"""Tests for calibration metrics, using hand-computed expected values."""

import math

import pytest

from closecall.plans import accuracy, models
from tests.building import bar, before_close, market, values


@pytest.fixture
def scored(run_plan):
    """Return a function that runs a plan on (price, result) markets priced at a single horizon."""

    def run(plan, *forecasts: tuple[int, str]) -> list[tuple]:
        markets = [
            market(str(n), result=result) for n, (_, result) in enumerate(forecasts)
        ]
        bars = [
            bar(str(n), 1, before_close(minutes=15), p)
            for n, (p, _) in enumerate(forecasts)
        ]
        return values(
            run_plan(plan, markets=markets, candlesticks=bars).drop("minutes_before")
        )

    return run


FOUR_MARKETS = [(20, "no"), (20, "yes"), (100, "yes"), (100, "yes")]


def test_price_of_100_falls_in_top_bin(scored):
    actual = scored(
        accuracy.calibration_curve, (9, "no"), (10, "YES"), (90, "no"), (100, "yes")
    )
    expected = [(0, 1, 0.09, 0), (1, 1, 0.1, 0), (9, 2, 0.95, 0.5)]
    assert actual == list(map(pytest.approx, expected))


def test_brier_decomposition(scored):
    reliability = 2 * 0.3**2 / 4
    resolution = 0.25**2
    uncertainty = 0.75 * 0.25
    skill = (resolution - reliability) / uncertainty
    expected = (4, reliability, resolution, uncertainty, skill)
    assert scored(accuracy.brier_decomposition, *FOUR_MARKETS) == [
        pytest.approx(expected)
    ]


def test_auc_counts_ties_as_half_and_log_loss_clips_probabilities(scored):
    log_loss = -math.log(0.8 * 0.2 * 0.99 * 0.99) / 4
    actual = scored(accuracy.forecast_auc_log_loss, *FOUR_MARKETS)
    assert actual == [pytest.approx((4, 2.5 / 3, log_loss))]


def test_skill_and_auc_are_null_for_single_outcome_class(scored):
    assert scored(accuracy.brier_decomposition, (50, "yes")) == [(1, 0.25, 0, 0, None)]
    expected_log_loss = pytest.approx(math.log(2))
    assert scored(accuracy.forecast_auc_log_loss, (50, "yes")) == [
        (1, None, expected_log_loss)
    ]


def test_isotonic_regression_merges_earlier_pools_weighted_by_market_count(scored):
    forecasts = [
        (5, "no"),
        (10, "yes"),
        (10, "no"),
        (20, "yes"),
        *[(30, "no")] * 2,
        (90, "yes"),
    ]
    assert scored(models.isotonic_recalibration, *forecasts) == [
        (5, 1, 0),
        (10, 2, 0.4),
        (20, 1, 0.4),
        (30, 2, 0.4),
        (90, 1, 1),
    ]
