"""Predict from an earnings call transcript whether the price rises the next day.

Each unigram and bigram is weighted by the log odds of a rise among the training calls that contain it, shrunk
to zero when the evidence is within sampling noise. A call's score is the length-normalized sum of its n-gram
weights. Training is two aggregation passes with no random initialization, so it is deterministic.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import DateLike, as_date
from quotemill.functions.numeric import round_half_even
from quotemill.functions.text import extract_words
from quotemill.operators.keys import first_per_key, join_on_call_day
from quotemill.schemas import CALL_KEY
from quotemill.storage.scratch import materialize

_PRIOR_PSEUDOCOUNT = 5.0
_NOISE_STDDEVS = 1.0


def predict_reactions(
    transcripts: DataFrame,
    daily: DataFrame,
    test_start: DateLike,
    n_features: int = 2**20,
) -> DataFrame:
    """Train on calls before ``test_start`` and return the label and ``up_probability`` for each remaining call.

    N-grams are hashed into ``n_features`` buckets, which bounds the size of the broadcast count table.
    """
    calls = materialize(_build_labelled_calls(transcripts, daily, n_features), "calls")
    is_training = F.col("event_date") < as_date(test_start)
    training = calls.filter(is_training)
    n_calls, n_positive = training.selectExpr("count(*)", "count_if(went_up)").first()
    base_rate = (n_positive + 1) / (n_calls + 2)
    feature_counts = (
        training.selectExpr("went_up", "explode(features) AS feature")
        .groupBy("feature")
        .agg(F.count("*").alias("uses"), F.count_if("went_up").alias("rises"))
    )
    # Leave-one-out scoring: exclude each training call's own contribution to the counts to avoid target leakage.
    loo_scores = _score_calls(
        training,
        feature_counts,
        _feature_weight(F.col("uses") - 1, F.expr("rises - int(went_up)"), base_rate),
    )
    slope, intercept = _fit_calibration(loo_scores, base_rate)
    test_scores = _score_calls(
        calls.filter(~is_training),
        feature_counts,
        _feature_weight(F.col("uses"), F.col("rises"), base_rate),
    )
    calibrated = test_scores.withColumn("log_odds", F.col("score") * slope + intercept)
    return calibrated.selectExpr(
        *CALL_KEY,
        "went_up",
        f"{round_half_even('1 / (1 + exp(-log_odds))', 9)} AS up_probability",
    )


def _build_labelled_calls(
    transcripts: DataFrame, daily: DataFrame, n_features: int
) -> DataFrame:
    """Return each call's first transcript with its label and distinct hashed n-grams.

    Calls are dropped if that transcript has no words or there is no next-day return.
    """
    ngrams_sql = "hashes || transform(hashes, (word, place) -> hash(word, get(hashes, place + 1)))"
    hashed = transcripts.selectExpr(
        "*", f"transform({extract_words('lower(text)')}, word -> hash(word)) AS hashes"
    ).selectExpr(
        *CALL_KEY,
        "call_id",
        f"array_distinct(transform({ngrams_sql}, phrase -> pmod(phrase, {n_features}))) AS features",
    )
    calls = first_per_key(hashed, CALL_KEY, [F.asc("call_id")])
    labels = daily.selectExpr("ticker", "date", "next_1d_return > 0 AS went_up").filter(
        "went_up IS NOT NULL"
    )
    return join_on_call_day(calls.filter("size(features) > 0"), labels).drop("date")


def _feature_weight(n_calls: Column, n_positive: Column, base_rate: float) -> Column:
    odds = (n_positive + _PRIOR_PSEUDOCOUNT * base_rate) / (
        n_calls - n_positive + _PRIOR_PSEUDOCOUNT * (1 - base_rate)
    )
    noise_threshold = _NOISE_STDDEVS * F.sqrt(n_calls * (base_rate * (1 - base_rate)))
    shrinkage = F.greatest(
        1 - F.try_divide(noise_threshold, F.abs(n_positive - n_calls * base_rate)),
        F.lit(0.0),
    )
    return (F.log(odds) - _log_odds(base_rate)) * shrinkage


def _score_calls(
    calls: DataFrame, feature_counts: DataFrame, weight: Column
) -> DataFrame:
    return (
        calls.withColumn("feature", F.explode("features"))
        .join(F.broadcast(feature_counts), "feature", "left")
        .groupBy(*CALL_KEY, "went_up")
        .agg(
            (F.coalesce(F.sum(weight), F.lit(0.0)) / F.sqrt(F.count("*"))).alias(
                "score"
            )
        )
    )


def _fit_calibration(scores: DataFrame, base_rate: float) -> tuple[float, float]:
    """Fit the slope and intercept from score to log odds, assuming both classes are normal with equal variance."""
    positive_mean, negative_mean, variance = scores.selectExpr(
        "avg(score) FILTER (WHERE went_up)",
        "avg(score) FILTER (WHERE NOT went_up)",
        "(var_pop(score) FILTER (WHERE went_up) + var_pop(score) FILTER (WHERE NOT went_up)) / 2",
    ).first()
    if variance is None or variance < 1e-12 or positive_mean <= negative_mean:
        return 1.0, _log_odds(base_rate)
    slope = (positive_mean - negative_mean) / variance
    return round(slope, 6), round(
        _log_odds(base_rate) - slope * (positive_mean + negative_mean) / 2, 6
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def evaluate_predictions(predictions: DataFrame, n_bins: int = 100_000) -> DataFrame:
    """Return a single row with the number of calls, the accuracy and the area under the ROC curve.

    The curve is computed over ``n_bins`` probability bins, which avoids a global sort of the calls.
    """
    bins = predictions.groupBy(
        F.floor(F.col("up_probability") * n_bins).alias("step")
    ).agg(
        F.expr("count_if(went_up) AS rises"),
        F.expr("count_if(NOT went_up) AS falls"),
        F.expr("count_if(went_up = (up_probability > 0.5)) AS hits"),
    )
    return bins.withColumn(
        "falls_so_far", F.sum("falls").over(Window.orderBy("step"))
    ).selectExpr(
        "coalesce(sum(rises + falls), 0) AS calls",
        "sum(hits) / sum(rises + falls) AS accuracy",
        "try_divide(sum(rises * (falls_so_far - falls / 2)), double(sum(rises)) * sum(falls)) AS area_under_roc",
    )
