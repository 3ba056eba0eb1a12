"""Plans for earnings call sentiment and price reactions."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.models import call_reaction
from quotemill.models.reporting import log_quality
from quotemill.operators import earnings, english
from quotemill.plans.inputs import DEFAULT_TEST_FROM, Inputs
from quotemill.storage.scratch import materialize


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each call's polarity and subjectivity using the lexicon in ``data_dir``."""
    return Inputs(spark, data_dir).sentiment


def general_english_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each call's polarity and subjectivity using the built-in general English lexicon."""
    return english.score_english(Inputs(spark, data_dir).takes).drop("call_id")


def earnings_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's sentiment with the same-day close and forward returns."""
    return Inputs(spark, data_dir).gold["fact_earnings_transcript"]


def sentiment_price_view(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    """Return call sentiment and price reactions, newest first, optionally filtered to one ticker."""
    return Inputs(spark, data_dir).queries.get_sentiment_view(ticker)


def sentiment_binned_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forward returns by sentiment bucket: positive, neutral and negative."""
    return Inputs(spark, data_dir).queries.get_binned_returns()


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between sentiment and forward returns per sector and year."""
    gold = Inputs(spark, data_dir).gold
    return earnings.sentiment_return_correlation(
        gold["fact_earnings_transcript"], gold["dim_ticker"]
    )


def earnings_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-adjusted returns for the five days before and after calls, grouped by sentiment."""
    inputs = Inputs(spark, data_dir)
    return earnings.event_study(inputs.sentiment, inputs.returns)


def _predict_reactions(inputs: Inputs, test_from: str) -> DataFrame:
    return call_reaction.predict_reactions(
        inputs.takes, inputs.gold["fact_daily_price"], test_from
    )


def predict_call_reaction(
    spark: SparkSession, data_dir: str, test_from: str = DEFAULT_TEST_FROM
) -> DataFrame:
    """Predict the probability of a price rise after each test call, training on earlier transcripts. Logs test metrics."""
    predictions = materialize(
        _predict_reactions(Inputs(spark, data_dir), test_from), "predictions"
    )
    log_quality("call reaction", call_reaction.evaluate_predictions(predictions))
    return predictions


def call_prediction_quality(
    spark: SparkSession, data_dir: str, test_from: str = DEFAULT_TEST_FROM
) -> DataFrame:
    """Compute the accuracy and ROC AUC of the call reaction predictions."""
    return call_reaction.evaluate_predictions(
        _predict_reactions(Inputs(spark, data_dir), test_from)
    )
