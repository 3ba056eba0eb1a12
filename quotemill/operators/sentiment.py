"""Document-level polarity and subjectivity scoring, using a lexicon with negators and intensifiers.

The method follows Taboada et al., "Lexicon-Based Methods for Sentiment Analysis" (2011). The lexicon
is a table, ``schemas.SENTIMENT_LEXICON``, and texts are scored by joining their tokens against it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numeric import clamp
from quotemill.functions.text import is_blank, extract_words
from quotemill.operators.keys import broadcast_if_small, first_per_key
from quotemill.schemas import CALL_KEY

NEGATION_FACTOR = -0.5
NEUTRAL_LIMIT = 0.2


def score_texts(
    texts: DataFrame, lexicon: DataFrame, keys: Sequence[str] = CALL_KEY
) -> DataFrame:
    """Score the ``text`` column of each row; ``keys`` must uniquely identify the rows.

    Scores are averaged over all matched terms. An intensifier directly before a term scales both scores. A
    negator before the term, or before its intensifier, flips and halves the polarity. Texts with no matches
    score 0 and blank texts score null. The lexicon is broadcast unless it is too large. When it is broadcast,
    only one partial aggregate per text is shuffled, not the texts or tokens.
    """
    lexicon = broadcast_if_small(lexicon)
    terms = lexicon.filter("kind = 'term'").select("word", "polarity", "subjectivity")
    modifiers = lexicon.filter("kind != 'term'").select("word", "kind", "intensity")
    # Keep the null padding rows so that texts with no matching terms still appear in the result.
    matches = (
        _trigrams(texts, keys)
        .join(terms, "word", "left")
        .filter("polarity IS NOT NULL OR word IS NULL")
    )
    with_modifiers = matches.join(
        modifiers.alias("near"), F.lower("one_back") == F.col("near.word"), "left"
    ).join(modifiers.alias("far"), F.lower("two_back") == F.col("far.word"), "left")
    intensity = "IF(near.kind = 'intensifier', near.intensity, 1)"
    is_negated = (
        "near.kind = 'negator' OR (near.kind = 'intensifier' AND far.kind = 'negator')"
    )

    def mean_score(score_expr: str, lower_bound: int) -> Column:
        return F.expr(
            f"IF(is_blank, NULL, {clamp(f'coalesce(avg({score_expr}), 0)', lower_bound, 1)})"
        )

    return (
        with_modifiers.groupBy(*keys, "is_blank")
        .agg(
            mean_score(
                f"polarity * {intensity} * IF({is_negated}, {NEGATION_FACTOR}D, 1)", -1
            ).alias("sentiment_polarity"),
            mean_score(f"subjectivity * {intensity}", 0).alias(
                "sentiment_subjectivity"
            ),
        )
        .drop("is_blank")
    )


def _trigrams(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each text into lowercased tokens with their two preceding tokens, plus two null-token padding rows."""
    trigrams_expr = "arrays_zip(words, array('') || words, array('', '') || words)"
    return (
        texts.selectExpr(
            *keys,
            f"{is_blank('text')} AS is_blank",
            f"{extract_words('text')} AS words",
        )
        .selectExpr(
            *keys, "is_blank", f"inline({trigrams_expr}) AS (word, one_back, two_back)"
        )
        .withColumn("word", F.lower("word"))
    )


def score_calls(transcripts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score each call's first transcript by ``call_id``. Deduplication runs after scoring to avoid shuffling text."""
    return first_per_key(
        score_texts(transcripts, lexicon, (*CALL_KEY, "call_id")),
        CALL_KEY,
        [F.asc("call_id")],
    )


def sentiment_bucket(threshold: float = NEUTRAL_LIMIT) -> Column:
    """Label polarity POSITIVE above ``threshold``, NEGATIVE below ``-threshold``, else NEUTRAL. Null stays null."""
    polarity = F.col("sentiment_polarity")
    label = F.when(polarity > threshold, "POSITIVE").when(
        polarity < -threshold, "NEGATIVE"
    )
    return label.when(polarity.isNotNull(), "NEUTRAL").alias("sentiment_bucket")
