"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.session import create_local_dataframe
from tests.support import data_dir

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row key id digest identity score predicted found matches size count start end block set label "
    "statistics sections counts times col term kind owner repository _slice _value"
).split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Ünï ÇODE 文字 😀\u00a0joined\u2003too \x00 nul",
    "ONE two\nThree, four!",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 3000) -> str:
    """Generate text with a heavily skewed word frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("aeiostnrlm"[int(digit)] for digit in str(word_id)) + "e"
        for word_id in word_ids
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, records, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source), with extra columns to test name collisions."""
    padded_records = [(*record, "web")[:3] for record in records]
    df = create_local_dataframe(
        spark, padded_records, "doc_id long, text string, source string"
    ).repartition(partitions)
    return df.withColumns({name: F.lit("clash") for name in CLASHING_COLUMNS})


def with_edge_case_rows(texts) -> list[tuple]:
    """Enumerate the texts and append the edge-case texts, a very long text, a duplicate row and a null-ID row."""
    records = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(-1, 60_000)]))
    return [*records, records[0], (None, generate_text(-2, 80))]


def load_sample_documents(
    scale: str = "sf0.001", table_name: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def listed(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples, for order-independent comparison."""
    return Counter(tuple(row.values()) for row in listed(df.select(*columns)))
