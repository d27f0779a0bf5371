"""Test fitted models against brute-force solutions, optimality conditions and held-out accuracy."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from closecall.analytics.events import compute_fair_prices
from closecall.models import book_outcomes, logistic, path_clusters
from closecall.models.event_categories import held_out_accuracy, predict_categories
from closecall.models.recalibration import backtest_logistic, fit_logistic
from closecall.models.uncertainty import bootstrap_intervals
from closecall.plans import models
from closecall.plans.accuracy_sql import FORECASTS_AT_HORIZONS
from closecall.plans.shared_sql import EXCLUSIVE_PRICES
from closecall.schemas import MARKET_EVENTS, MARKET_SERIES, MARKETS, ORDERBOOK_SNAPSHOTS
from tests.building import CLOSE, NOW, before_close, market, create_df, values
from tests.comparing import assert_tables_equal, run_sql, get_sample_dir

FORECAST_SCHEMA = (
    "event_ticker string, minutes_before int, price_close int, outcome int"
)
PRICE_PATH_SCHEMA = "ticker string, price_path array<int>"


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def assert_penalised_optimum(fit, prices, outcomes) -> None:
    probabilities = np.clip(np.asarray(prices) / 100, 0.01, 0.99)
    x = np.log(probabilities / (1 - probabilities))
    residuals = sigmoid(fit.intercept + fit.slope * x) - outcomes
    gradient = [residuals.sum() + fit.intercept, residuals @ x + fit.slope - 1]
    assert gradient == pytest.approx([0, 0], abs=1e-8)
    assert fit.n_markets == len(x)


def test_logistic_recalibration_converges_to_optimum(spark, odd_tables):
    forecasts = run_sql(odd_tables, FORECASTS_AT_HORIZONS).to_pandas()
    fits = models.logistic_recalibration(spark, odd_tables).collect()
    assert len(fits) == 11
    for fit in fits:
        horizon_pdf = forecasts[forecasts.minutes_before == fit.minutes_before]
        assert_penalised_optimum(
            fit, horizon_pdf.forecast * 100, horizon_pdf.outcome.to_numpy()
        )


def test_logistic_recalibration_converges_when_prices_are_always_wrong(spark):
    prices, outcomes = [0, 130] * 2000, [1, 0] * 2000
    rows = [
        ("E", 15, price, outcome)
        for price, outcome in zip(prices, outcomes, strict=True)
    ]
    assert_penalised_optimum(
        fit_logistic(create_df(spark, FORECAST_SCHEMA, rows)).first(), prices, outcomes
    )


def test_backtest_recalibrates_test_markets_with_training_fit(spark):
    train_rows = [
        (CLOSE, 15, price, int(price > 50)) for price in (30, 40, 60, 70) * 10
    ]
    test_rows = [(NOW, 15, 80, 1), (NOW, 15, 0, 0), (NOW, 30, 50, 1)]
    schema = "close_time timestamp, minutes_before int, price_close int, outcome int"
    fit = fit_logistic(create_df(spark, schema, train_rows)).first()
    recalibrated = sigmoid(fit.intercept + fit.slope * np.log([80 / 20, 1 / 99]))
    assert values(
        backtest_logistic(create_df(spark, schema, train_rows + test_rows), NOW)
    ) == [
        (15, 40, 2, 0.02, pytest.approx(np.mean((recalibrated - [1, 0]) ** 2))),
        (30, 0, 1, 0.25, None),
    ]


def test_mix_adjustment_matches_dense_least_squares(spark, odd_tables):
    forecasts = run_sql(odd_tables, FORECASTS_AT_HORIZONS).to_pandas()
    errors = ((forecasts.forecast - forecasts.outcome) ** 2).to_numpy()
    horizon_onehot, ticker_onehot = (
        np.eye(forecasts[name].nunique())[forecasts[name].factorize(sort=True)[0]]
        for name in ("minutes_before", "ticker")
    )
    n_horizons = horizon_onehot.shape[1]
    n_tickers = ticker_onehot.shape[1]
    design = np.block(
        [
            [horizon_onehot, ticker_onehot],
            [np.zeros((n_tickers, n_horizons)), np.eye(n_tickers)],
        ]
    )
    effects = np.linalg.lstsq(design, np.append(errors, np.zeros(n_tickers)))[0][
        :n_horizons
    ]

    report = values(models.brier_mix_adjusted(spark, odd_tables))
    _, counts, scores, adjusted = zip(*report, strict=True)
    assert counts == tuple(horizon_onehot.sum(axis=0))
    assert scores == pytest.approx(errors @ horizon_onehot / counts)
    assert adjusted == pytest.approx(effects, abs=1e-10)


def test_bootstrap_matches_direct_event_resampling(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 12, 200)
    prices = rng.integers(1, 100, 200)
    rows = [
        (f"E{n}", 60, int(prices[n]), 0) for n in range(200) for _ in range(sizes[n])
    ]
    forecasts = create_df(spark, FORECAST_SCHEMA, [*rows, ("ALONE", 15, 30, 1)])
    errors = sizes * (prices / 100) ** 2
    draws = rng.integers(0, 200, (20_000, 200))
    resampled_scores = errors[draws].sum(axis=1) / sizes[draws].sum(axis=1)

    intervals = bootstrap_intervals(forecasts)
    single_event_row, (_, n_markets, score, *bounds) = values(intervals)
    assert single_event_row == pytest.approx((15, 1, 0.49, 0.49, 0.49))
    assert (n_markets, score) == pytest.approx(
        (sizes.sum(), errors.sum() / sizes.sum())
    )
    assert bounds == pytest.approx(
        np.quantile(resampled_scores, [0.025, 0.975]), abs=0.3 * resampled_scores.std()
    )
    assert values(bootstrap_intervals(forecasts.repartition(7))) == values(intervals)


def assert_probabilities_sum_to_one(rows) -> None:
    totals = defaultdict(float)
    for row in rows:
        assert row.fair_probability == pytest.approx((row.price / 100) ** row.exponent)
        totals[row.event_ticker, row.exponent] += row.fair_probability
    assert totals and list(totals.values()) == pytest.approx(
        [1] * len(totals), abs=1e-11
    )


def test_fair_prices_cover_fully_priced_events(spark, odd_tables):
    fair_prices = models.exclusive_event_fair_prices(spark, odd_tables)
    expected_sql = f"WITH {EXCLUSIVE_PRICES} SELECT ticker, event_ticker, price FROM exclusive_prices"
    assert_tables_equal(
        fair_prices.select("ticker", "event_ticker", "price"),
        run_sql(odd_tables, expected_sql),
    )
    assert_probabilities_sum_to_one(fair_prices.collect())


def test_fair_prices_converge_for_extreme_price_distributions(spark):
    events = [
        [1, 1],
        [99, 99],
        [1, 99],
        [99] + [1] * 3000,
        [99] * 3000,
        list(range(1, 100)),
    ]
    rows = [
        (f"{e}-{n}", str(e), p)
        for e, event_prices in enumerate(events)
        for n, p in enumerate(event_prices)
    ]
    prices = create_df(spark, "ticker string, event_ticker string, price int", rows)
    fair_prices = compute_fair_prices(prices).collect()
    assert len(fair_prices) == len(rows)
    assert_probabilities_sum_to_one(fair_prices)


def assert_clusters_converged(clusters, k: int) -> None:
    paths, labels, distances = map(
        np.array,
        zip(*values(clusters, "price_path", "cluster_no", "distance"), strict=True),
    )
    assert set(labels) == set(range(k))
    assert len(np.unique(np.column_stack([paths, labels]), axis=0)) == len(
        np.unique(paths, axis=0)
    )
    centroids = np.array([paths[labels == label].mean(axis=0) for label in range(k)])
    centroid_distances = np.linalg.norm(paths[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[np.arange(len(paths)), labels])
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.98


def test_path_clusters_converge(spark, odd_tables):
    assert_clusters_converged(models.price_path_clusters(spark, odd_tables), k=6)


def test_clusters_converge_from_poor_initial_centroids_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(
        path_clusters, "starting_centres", lambda *_: np.full((3, 2), 500.0)
    )
    rng = np.random.default_rng(0)
    points = rng.integers(0, 12, (150, 2)) + rng.choice([0, 40, 80], (150, 1))
    paths = create_df(
        spark,
        PRICE_PATH_SCHEMA,
        [(str(n), path) for n, path in enumerate(points.tolist())],
    )
    clusters = path_clusters.cluster_paths(paths, k=3)
    assert_clusters_converged(clusters, k=3)
    assert values(path_clusters.cluster_paths(paths.repartition(5), k=3)) == values(
        clusters
    )


def test_initial_centroids_include_outlier_regardless_of_partitioning(spark):
    inliers = spark.range(10_000).selectExpr(
        "array(int(id % 100), int(id / 100)) AS price_path"
    )
    paths = inliers.union(create_df(spark, "price_path array<int>", [([10**6, 0],)]))
    centroids = path_clusters.starting_centres(paths, k=3, seed=0).tolist()
    assert [10**6, 0] in centroids
    assert (
        path_clusters.starting_centres(paths.repartition(7), k=3, seed=0).tolist()
        == centroids
    )


def test_cluster_count_is_capped_at_distinct_path_count(spark):
    paths = create_df(
        spark, PRICE_PATH_SCHEMA, [("a", [1, 2]), ("b", [1, 2]), ("c", [9, 9])]
    )
    assert_clusters_converged(path_clusters.cluster_paths(paths), k=2)


def test_grouped_regressions_each_converge_to_optimum(spark):
    rng = np.random.default_rng(2)
    terms = rng.normal(size=(600, 3))
    offsets = rng.normal(size=600)
    model_ids = np.arange(600) % 2
    true_coefs = np.array([[2.0, 0, -1], [0, 1, 0]])
    outcomes = rng.random(600) < sigmoid(
        offsets + (terms * true_coefs[model_ids]).sum(axis=1)
    )
    columns = [model_ids, outcomes.astype(int), offsets, terms]
    schema = "model int, outcome int, offset double, terms array<double>"
    df = create_df(
        spark, schema, zip(*[column.tolist() for column in columns], strict=True)
    )

    coefs = logistic.fit(df, n_models=3, n_terms=3)
    residuals = sigmoid(offsets + (terms * coefs[model_ids]).sum(axis=1)) - outcomes
    for model_id in range(3):
        gradient = residuals[model_ids == model_id] @ terms[model_ids == model_id]
        assert gradient + logistic.L2_PENALTY * coefs[model_id] == pytest.approx(
            [0] * 3, abs=1e-3
        )


@pytest.fixture(scope="module")
def telling_books(spark):
    """Return even-odds markets closing over 120 days, and order books whose imbalance predicts the result."""
    rng = np.random.default_rng(3)
    markets, books = [], []
    for n in range(720):
        close_time, yes_size = before_close(hours=4 * n), int(rng.integers(1, 100))
        result = "yes" if rng.random() < yes_size / 100 else "no"
        category = ["Sports", None][n % 2]
        market_fields = {
            "event_ticker": f"E{n}",
            "close_time": close_time,
            "settlement_ts": close_time,
        }
        markets.append(
            market(f"M{n}", result=result, category=category, **market_fields)
        )
        best_bid = {"price": int(rng.integers(40, 50)), "qty": 1}
        sides = [
            [best_bid, {"price": 10, "qty": size}]
            for size in (yes_size, 100 - yes_size)
        ]
        books.append((n, f"M{n}", close_time - timedelta(days=2), *sides))
    return create_df(spark, MARKETS, markets), create_df(
        spark, ORDERBOOK_SNAPSHOTS, books
    )


def test_book_model_beats_price_baseline_without_label_leakage(telling_books):
    markets, books = telling_books
    split_time = before_close(days=40)
    predictions = book_outcomes.predict_outcomes(markets, books, split_time)
    scores = book_outcomes.held_out_scores(predictions).first()
    assert (scores.n_markets, scores.forecast_score) == (241, 0.25)
    assert scores.p_book_score < 0.2 and scores.p_price_score < 0.26

    is_held_out = col("close_time") >= lit(split_time)
    relabelled_markets = markets.withColumn(
        "result", when(is_held_out, "no").otherwise(col("result"))
    )
    rerun_predictions = book_outcomes.predict_outcomes(
        relabelled_markets, books.repartition(3), split_time
    )
    assert_tables_equal(rerun_predictions.drop("outcome"), predictions.drop("outcome"))


def test_book_model_falls_back_to_price_for_single_class_training_data(telling_books):
    markets, books = telling_books
    all_yes_markets = markets.withColumn("result", lit("yes"))
    predictions = book_outcomes.predict_outcomes(
        all_yes_markets, books, before_close(days=40)
    )
    assert set(values(predictions, "forecast", "p_price", "p_book")) == {
        (0.5, 0.5, 0.5)
    }


def test_book_model_beats_price_baseline_on_sample_tables(spark):
    predictions = models.orderbook_outcome_model(spark, get_sample_dir("sf0.1"))
    scores = book_outcomes.held_out_scores(predictions).first()
    assert scores.p_book_score < scores.p_price_score < scores.forecast_score


def test_feature_ranking_detects_only_the_informative_feature(telling_books):
    fold_starts = [before_close(days=60), before_close(days=30)]
    rankings = book_outcomes.rank_features(
        *telling_books, fold_starts, [60, 1440]
    ).collect()
    group_sizes = {
        (row.minutes_before, row.scope, row.category): row.n_markets for row in rankings
    }
    assert group_sizes == {
        (60, "all", None): 360,
        (60, "category", "Sports"): 180,
        (60, "category", None): 180,
        (1440, "all", None): 355,
        (1440, "category", "Sports"): 178,
        (1440, "category", None): 177,
    }
    for row in rankings:
        is_informative = row.feature == "imbalance"
        assert (row.feature_rank == 1) == is_informative
        assert (row.gain > 3 * row.gain_error + 1e-9) == is_informative


@pytest.fixture(scope="module")
def catalogue(spark):
    series = [("RAIN", " Weather"), ("CUP", "SPORTS "), ("BLANK", " ")]
    events = [
        ("rain", "RAIN", "Rain in Oslo", CLOSE),
        ("rain", "RAIN", "Rain in Oslo", CLOSE),
        ("cup", "CUP", "Cup winner", before_close(days=1)),
        ("later", "CUP", "  RAIN in Lima ", NOW),
        ("undated", "CUP", "cup final", None),
        ("unlabelled", "BLANK", "Winner of the cup", CLOSE),
        ("untitled", None, None, CLOSE),
    ]
    columns = ("event_ticker", "series_ticker", "title", "created_time")
    return (
        create_df(
            spark,
            MARKET_EVENTS,
            [dict(zip(columns, event, strict=True)) for event in events],
        ),
        create_df(
            spark,
            MARKET_SERIES,
            [{"series_ticker": s, "category": c} for s, c in series],
        ),
    )


def test_classifier_labels_every_event_outside_training_set(catalogue):
    *titled, untitled = values(predict_categories(*catalogue, train_before=NOW))
    assert titled == [
        ("later", "sports", "weather"),
        ("undated", "sports", "sports"),
        ("unlabelled", None, "sports"),
    ]
    assert untitled[2] in ("sports", "weather")


@pytest.mark.parametrize(
    ("train_before", "guesses"),
    [(CLOSE, ["sports"] * 5), (before_close(days=9), [None] * 6)],
)
def test_classifier_handles_single_class_or_empty_training_set(
    catalogue, train_before, guesses
):
    assert (
        values(predict_categories(*catalogue, train_before), "predicted_category")
        == guesses
    )


def test_classifier_beats_majority_class_baseline_on_sample_tables(spark):
    predictions = models.event_category_classifier(spark, get_sample_dir("sf0.01"))
    category_counts = Counter(filter(None, values(predictions, "known_category")))
    baseline_accuracy = max(category_counts.values()) / category_counts.total()
    assert held_out_accuracy(predictions).first().accuracy > baseline_accuracy + 0.2
