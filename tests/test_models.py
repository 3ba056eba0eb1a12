"""Tests for models and approximations, using brute-force references and accuracy on held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotemill import plans, schemas
from quotemill.models import call_reaction, sector_inference, volatility_forecast
from quotemill.models.factor import leading_factor
from quotemill.models.garch import garch_volatility
from quotemill.models.market_peers import market_peers
from quotemill.models.risk_clusters import cluster_risk_profiles
from quotemill.operators.coverage import approx_price_coverage
from quotemill.plans.inputs import Inputs
from quotemill.session import create_local_dataframe
from quotemill.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    column,
    data_dir,
    generate_factor_returns,
    make_df,
    make_returns_df,
    rows,
    to_centered_unit_vectors,
)


@pytest.fixture(scope="module")
def sample(spark):
    inputs = Inputs(spark, data_dir("sf0.01"))
    inputs.returns = materialize(inputs.returns, "returns")
    return inputs


def compute_reference_garch(returns: np.ndarray, alpha, beta) -> tuple:
    long_run_variance = variance = np.mean(returns**2)
    log_likelihood = 0
    for daily_return in returns:
        log_likelihood = (
            log_likelihood - (np.log(variance) + daily_return**2 / variance) / 2
        )
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * daily_return**2
            + beta * variance
        )
    return log_likelihood, np.sqrt(252 * variance)


def test_garch_maximizes_likelihood_over_parameter_grid(spark):
    shocks = np.random.default_rng(0).normal(0, 0.01, (3, 400))
    series = {
        "SPELLS": shocks[0] * np.repeat([1, 4, 1, 3], 100),
        "SPIKE": np.where(np.arange(300) == 90, 50, shocks[1, :300]),
        "STALLS": shocks[2, :250] * (np.arange(250) < 100),
    }
    returns = make_returns_df(
        spark, {**series, "FLAT": np.zeros(300), "BRIEF": shocks[0, :249]}
    )
    fits = rows(garch_volatility(returns.repartition(3, "date")))
    grid = (
        np.array(
            [(alpha, beta) for alpha in range(100) for beta in range(100 - alpha)]
        ).T
        / 100
    )
    assert [fit[:2] for fit in fits] == sorted(
        (ticker, len(values)) for ticker, values in series.items()
    )
    for ticker, _, alpha, beta, log_likelihood, next_vol in fits:
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.99
        assert (log_likelihood, next_vol) == pytest.approx(
            compute_reference_garch(series[ticker], alpha, beta), rel=1e-9
        )
        assert (
            log_likelihood
            >= compute_reference_garch(series[ticker], *grid)[0].max() - 0.01
        )


@pytest.mark.parametrize(
    ("vectors_per_pass", "noise"), [(3, 1), (64, 1), (100, 1), (16, 1000)]
)
def test_leading_factor_matches_full_eigendecomposition(spark, vectors_per_pass, noise):
    series = generate_factor_returns(tickers=70, days=80, groups=3, noise=noise)
    vectors = to_centered_unit_vectors(series)
    eigenvalues, eigenvectors = np.linalg.eigh(vectors @ vectors.T)
    ineligible_series = {"FLAT": np.full(80, 0.1), "BRIEF": np.arange(59.0)}
    actual = leading_factor(
        make_returns_df(spark, series | ineligible_series),
        vectors_per_pass=vectors_per_pass,
    ).orderBy("ticker")
    assert column(actual, "loading") == pytest.approx(
        eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()), abs=1e-8
    )
    assert column(actual, "explained_share") == pytest.approx(
        [eigenvalues[-1] / 70] * 70
    )


def make_alternating_series(mean: float, amplitude: float) -> np.ndarray:
    return mean + amplitude * np.tile([1, -1], 30)


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(0).lognormal(-4, 1, (300, 2)).tolist(),
        [(0.01, 0.02)] * 4,
        [(0, 0.25), (0, 0.5), (0, 0.5), (0, 0.125)],
        [(0.01, 0.02 + step * 1e-7) for step in range(8)] + [(50, 90)],
    ],
    ids=["many", "identical", "three distinct", "huddled beside an outlier"],
)
def test_risk_clusters_converge_and_are_ordered_by_volatility(spark, points):
    returns = make_returns_df(
        spark,
        {
            f"T{i:03d}": make_alternating_series(*point)
            for i, point in enumerate(points)
        },
    )
    clustered = cluster_risk_profiles(returns)
    features = clustered.toPandas().set_index("cluster_no")[
        ["annual_return", "annual_vol"]
    ]
    standardized = (
        ((features - features.mean()) / features.std())
        .replace([np.inf, -np.inf], np.nan)
        .fillna(0)
    )
    centroids = standardized.groupby("cluster_no").mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(features)), features.index - 1]
    assert list(centroids.index) == list(
        range(1, min(5, len(set(map(tuple, points)))) + 1)
    )
    assert centroids["annual_vol"].is_monotonic_increasing
    # A point equidistant from two centroids may be assigned to either.
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-15) >= 0.99
    assert_same_rows(cluster_risk_profiles(returns.repartition(3, "ticker")), clustered)


def test_sectors_are_inferred_for_held_out_tickers(sample):
    predictions = sector_inference.infer_sectors(sample.returns, sample.profiles)
    ((ticker_count, accuracy),) = rows(sector_inference.held_out_accuracy(predictions))
    assert ticker_count >= 25 and accuracy >= 0.8
    assert None not in column(predictions, "predicted_sector")
    assert_same_rows(
        sector_inference.infer_sectors(
            sample.returns, sample.profiles, max_parameters=2000
        ),
        predictions,
    )


def test_sector_inference_has_no_label_leakage(spark):
    returns = make_returns_df(
        spark, generate_factor_returns(tickers=6, days=80, groups=2, noise=0.5)
    )

    def predict_sector(**labels) -> str | None:
        profiles = create_local_dataframe(
            spark, list(labels.items()), "ticker string, sector string"
        )
        return dict(
            rows(
                sector_inference.infer_sectors(returns, profiles),
                "ticker",
                "predicted_sector",
            )
        )["T000"]

    other_labels = {"T001": "Odd", "T002": "Even", "T003": "Odd", "T004": "Even"}
    assert [
        predict_sector(T000=own_label, **other_labels)
        for own_label in (None, "Odd", "Alone")
    ] == ["Even"] * 3
    assert predict_sector(T000="Alone") is predict_sector() is None


def test_volatility_forecast_outperforms_trailing_baseline(sample):
    forecasts = volatility_forecast.forecast_volatility(sample.returns, "2024-01-01")
    ((_, model_error, trailing_error),) = rows(
        volatility_forecast.forecast_errors(forecasts)
    )
    assert model_error < 0.9 * trailing_error

    history = sample.returns.toPandas().sort_values(
        ["ticker", "date"], ignore_index=True
    )
    history["trailing_vol"] = history.groupby("ticker")["daily_return"].rolling(
        20
    ).std().to_numpy() * np.sqrt(252)
    history["realized_vol"] = history.groupby("ticker")["trailing_vol"].shift(-20)
    expected = history[
        (history.groupby("ticker").cumcount() >= 59)
        & (history["date"].astype(str) >= "2024")
    ].dropna()
    actual = forecasts.orderBy("ticker", "date").toPandas()
    for name in ("trailing_vol", "realized_vol"):
        assert actual[name].to_numpy() == pytest.approx(
            expected[name].to_numpy(), abs=1e-6
        )
    assert (
        np.isfinite(actual["forecast_vol"]).all()
        and (actual["forecast_vol"] >= 0).all()
    )


def test_volatility_forecast_has_no_lookahead_bias(sample):
    perturbed_returns = sample.returns.withColumn(
        "daily_return", F.expr("daily_return * IF(date > '2024-01-05', 3, 1)")
    )
    first_week_forecasts = (
        volatility_forecast.forecast_volatility(returns, "2024-01-01")
        .where("date <= '2024-01-05'")
        .drop("realized_vol")
        for returns in (sample.returns, perturbed_returns)
    )
    assert_same_rows(*first_week_forecasts)


def test_transcript_text_predicts_next_day_direction(sample):
    daily_prices = sample.gold["fact_daily_price"]
    predictions = call_reaction.predict_reactions(
        sample.takes, daily_prices, "2024-01-01"
    )
    actual = predictions.toPandas()
    positive_scores, negative_scores = (
        actual["up_probability"][actual["went_up"] == label].to_numpy()
        for label in (True, False)
    )
    ((call_count, _, auc),) = rows(call_reaction.evaluate_predictions(predictions))
    assert (call_count, auc) == (
        len(actual),
        pytest.approx(np.mean(positive_scores[:, None] > negative_scores), abs=1e-3),
    )
    assert auc > 0.7 and actual["up_probability"].between(0, 1).all()

    # Neither the other test-set calls nor any test label may leak into the model.
    flipped_labels_df = daily_prices.withColumn(
        "next_1d_return", F.expr("next_1d_return * IF(date >= '2024-01-01', -1, 1)")
    )
    early_calls_filter = "event_date < '2024-04-01'"
    rerun_predictions = call_reaction.predict_reactions(
        sample.takes.where(early_calls_filter).repartition(3),
        flipped_labels_df,
        "2024-01-01",
    )
    assert_same_rows(
        rerun_predictions.drop("went_up"),
        predictions.where(early_calls_filter).drop("went_up"),
    )


def test_general_english_sentiment_correlates_with_sample_lexicon(spark, sample):
    general_scores = plans.earnings.general_english_sentiment(
        spark, sample.data_dir
    ).toPandas()
    joined = general_scores.merge(
        sample.sentiment.toPandas(), "outer", ["ticker", "event_date"]
    )
    assert len(joined) == len(general_scores)
    assert (
        joined["sentiment_polarity_x"]
        .isna()
        .equals(joined["sentiment_polarity_y"].isna())
    )
    assert joined["sentiment_polarity_x"].corr(joined["sentiment_polarity_y"]) > 0.7


def test_approx_return_quantiles_are_within_rank_error(spark, sample):
    returns = (
        sample.returns.join(sample.gold["dim_ticker"], "ticker", "left")
        .toPandas()
        .fillna({"sector": ""})
    )
    groups = dict(
        list(
            returns.groupby(["sector", pd.to_datetime(returns["date"]).dt.year])[
                "daily_return"
            ]
        )
    )
    actual = rows(plans.companies.approx_return_quantiles(spark, sample.data_dir))
    assert len(actual) == len(groups)
    for sector, year, count, *estimates in actual:
        values = groups[sector or "", year]
        assert count == len(values)
        for probability, estimate in zip((0.01, 0.05, 0.5, 0.95), estimates):
            assert (
                values.quantile(probability - 0.001, "lower")
                <= estimate
                <= values.quantile(probability + 0.001, "higher")
            )


def test_approx_coverage_counts_distinct_tickers(spark):
    price_log = spark.range(200_000).selectExpr(
        "nullif(string(id % 50000), '0') AS ticker",
        "IF(id < 100000, DATE '2024-01-05', DATE '2024-02-05') AS date",
    )
    expected_monthly, expected_total = (
        pytest.approx([49_999, ticker_days], rel=0.03)
        for ticker_days in (49_999, 99_998)
    )
    actual = [
        (period, count, estimates)
        for period, count, *estimates in rows(approx_price_coverage(price_log))
    ]
    assert actual == [
        ("2024", 199_996, expected_total),
        ("2024-01", 99_998, expected_monthly),
        ("2024-02", 99_998, expected_monthly),
        ("all", 199_996, expected_total),
    ]
    assert rows(approx_price_coverage(price_log.limit(0))) == [("all", 0, 0, 0)]


def test_models_return_no_rows_for_empty_input(spark, sample):
    empty_df = make_returns_df(spark, {})
    results = [
        model(empty_df)
        for model in (
            garch_volatility,
            leading_factor,
            market_peers,
            cluster_risk_profiles,
        )
    ]
    results.append(sector_inference.infer_sectors(empty_df, sample.profiles))
    results.append(volatility_forecast.forecast_volatility(empty_df, "2024-01-01"))
    results.append(
        call_reaction.predict_reactions(
            sample.takes, make_df(spark, schemas.FACT_DAILY_PRICE, []), "2024-01-01"
        )
    )
    assert [rows(result) for result in results] == [[]] * 7
