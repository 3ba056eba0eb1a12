"""General-purpose English sentiment scoring, for users without a custom lexicon."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators import english_words
from quotemill.operators.sentiment import score_calls
from quotemill.schemas import SENTIMENT_LEXICON
from quotemill.session import create_local_dataframe

# Maps a text to its (polarity, subjectivity).
Analyzer = Callable[[str], tuple[float, float]]


def english_lexicon(spark: SparkSession) -> DataFrame:
    """Return the built-in lexicon in the schema expected by ``sentiment.score_texts``."""
    entries = {
        word: ("term", *scores, 1.0) for word, scores in english_words.iter_terms()
    }
    for intensity, words in english_words.INTENSIFIERS.items():
        entries |= dict.fromkeys(words.split(), ("intensifier", 0.0, 0.0, intensity))
    entries |= dict.fromkeys(english_words.NEGATORS.split(), ("negator", 0.0, 0.0, 1.0))
    return create_local_dataframe(
        spark,
        [(word, *entry) for word, entry in entries.items()],
        SENTIMENT_LEXICON.ddl,
    )


def score_english(transcripts: DataFrame) -> DataFrame:
    """Score the first transcript of each call with the built-in lexicon.

    Contractions such as "isn't" count as negations, and negation applies across an article: "not a good year".
    """
    negation_pattern = (
        r"(?i)(?:n['’]t|\bnot)\b(?:\s+(?:an?|the|at all|as|been|be)\b){0,2}"
    )
    normalized_df = transcripts.withColumn(
        "text", F.regexp_replace("text", negation_pattern, " not")
    )
    return score_calls(normalized_df, english_lexicon(transcripts.sparkSession))


def score_with_analyzer(texts: DataFrame, analyze: Analyzer) -> DataFrame:
    """Replace ``text`` with polarity and subjectivity scores from any Python analyzer available on the executors.

    Rows whose text is blank or makes the analyzer fail are kept with null scores.
    """
    scores_type = pa.struct(
        {"sentiment_polarity": pa.float64(), "sentiment_subjectivity": pa.float64()}
    )

    def score_text(text: str | None) -> tuple[float, float] | None:
        if not text or text.isspace():
            return None
        try:
            polarity, subjectivity = analyze(text)
            return float(polarity), float(subjectivity)
        except (ImportError, MemoryError):
            raise
        except Exception:
            return None

    @F.arrow_udf("sentiment_polarity double, sentiment_subjectivity double")
    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array([score_text(text.as_py()) for text in batch], scores_type)

    return (
        texts.withColumn("scores", score_batch("text"))
        .select("*", "scores.*")
        .drop("text", "scores")
    )
