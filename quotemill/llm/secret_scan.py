"""Detect credentials and classify them as live or example values based on ownership.

A value shared by many owners is a copied example, however random it looks. A random-looking value with a single
owner is probably live. Only built-in SQL functions are used, and only hashes of the values are stored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.frames import content_hash, doc_id, saved, text_col

# Maps each kind to (regex, capture group of the value, minimum value length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Matches any long token. It is a candidate only if it looks random, and is reported only if classified as live.
_UNLABELLED_PATTERN_SPEC = (r"[A-Za-z0-9+_-]{20,}", 0, 20)
KINDS = (*PATTERNS, "live")

# Common placeholders used instead of a real secret.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456|(.)\1{5}"
_MIN_RANDOM_CHARACTERS = 8
_MIN_UNLABELLED_CLASS_CHANGES = 6


def find_secret_candidates(
    docs: DataFrame, repository: Column | str, owner: Column | str
) -> DataFrame:
    """Materialize one row per row of ``docs``, with the lengths and hashes of each pattern's leftmost matches."""
    keys = F.monotonically_increasing_id().alias("row"), doc_id()
    ownership_cols = [
        _to_column(repository).cast("string").alias("repository"),
        _to_column(owner).cast("string").alias("owner"),
    ]
    patterns = [*PATTERNS.values(), _UNLABELLED_PATTERN_SPEC]
    matches = F.array(
        *(F.regexp_extract_all("text", F.lit(pattern), 0) for pattern, _, _ in patterns)
    )
    # Use a generator (explode) so the optimizer does not inline the regex searches into every expression that uses them.
    with_matches = docs.select(*keys, *ownership_cols, text_col()).withColumn(
        "matches", F.explode(F.array(matches))
    )
    match_structs = [
        _build_match_structs(F.col("matches")[kind], kind, *spec)
        for kind, spec in enumerate(patterns)
    ]
    all_matches = F.concat(*match_structs).alias("found")
    return saved(
        with_matches.select("row", "doc_id", "repository", "owner", all_matches),
        "secrets",
    )


def classify_by_ownership(
    candidates: DataFrame,
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return ``n_repositories``, ``n_owners`` and ``verdict`` per ``value_hash`` from ``find_secret_candidates``.

    The verdict is ``example`` if both minimum counts are met, ``live`` for a random-looking value with one owner,
    and ``unclear`` otherwise. Repositories are scoped to their owner; nulls count as one owner, or one repository.
    """
    occurrences = candidates.selectExpr("owner", "repository", "inline(found)").filter(
        "value_hash IS NOT NULL"
    )
    counts_by_owner = (
        occurrences.select("value_hash", "looks_random", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "looks_random", "owner")
        .count()
    )
    counts_by_value = counts_by_owner.groupBy("value_hash", "looks_random").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    is_example = (F.col("n_owners") >= min_example_owners) & (
        F.col("n_repositories") >= min_example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.expr("n_owners = 1 AND looks_random"), "live")
        .otherwise("unclear")
    )
    return counts_by_value.select(
        "value_hash", "n_repositories", "n_owners", verdict.alias("verdict")
    )


def find_secrets(
    docs: DataFrame,
    repository: Column | str = "doc_id",
    owner: Column | str = "source",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, each with ``start``, ``kind``, ``end`` and the ``classify_by_ownership`` fields.

    Every match of ``PATTERNS`` with a long enough value yields a span, regardless of verdict. Each live value adds a
    span of kind ``live`` covering only the value, even if none of ``PATTERNS`` matches it. Offsets are zero-based code
    points with an exclusive end, and spans are sorted by start and then in ``KINDS`` order.

    Returns one row per input row, with no spans for a null or empty text. Duplicate rows do not inflate the counts.
    """
    candidates = find_secret_candidates(docs, repository, owner)
    match_window = Window.partitionBy("row", "kind").orderBy("number")
    classified = (
        candidates.selectExpr("row", "inline(found)")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(match_window))
        .join(
            classify_by_ownership(
                candidates, min_example_owners, min_example_repositories
            ),
            "value_hash",
        )
    )
    live_kind = KINDS.index("live")
    pattern_span = F.when(
        F.col("kind") < len(PATTERNS), _build_span(F.col("length"), F.col("kind"))
    )
    live_span = F.when(
        F.col("verdict") == "live", _build_span(F.col("value_length"), F.lit(live_kind))
    )
    spans = classified.select(
        "row", F.explode(F.array(pattern_span, live_span)).alias("span")
    )
    spans_by_row = spans.groupBy("row").agg(
        F.sort_array(F.collect_set("span")).alias("spans")
    )
    named_spans = F.transform(
        "spans",
        lambda span: span.withField("kind", F.get(F.lit(list(KINDS)), span["kind"])),
    )
    return candidates.join(spans_by_row, "row", "left").select(
        "doc_id", F.coalesce(named_spans, F.array()).alias("spans")
    )


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _build_span(length: Column, kind: Column) -> Column:
    start = (F.col("end") - length).alias("start")
    return F.struct(
        start,
        kind.alias("kind"),
        "end",
        "value_hash",
        "n_repositories",
        "n_owners",
        "verdict",
    )


def _build_match_structs(
    matches: Column, kind: int, pattern: str, value_group: int, min_length: int
) -> Column:
    """Build one struct per match. Spark does not return match offsets, so they are derived from the gaps between matches.

    Matches that are not candidates are kept, with a null hash, because those offsets depend on them.
    """

    def build_struct(entry: Column, index: Column) -> Column:
        value = F.regexp_extract(entry["match"], pattern, value_group)
        is_candidate = F.length(value) >= min_length
        if kind >= len(PATTERNS):
            class_changes = F.regexp_count(
                value, F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])")
            )
            is_candidate = _looks_random(value) & (
                class_changes >= _MIN_UNLABELLED_CLASS_CHANGES
            )
        return F.struct(
            F.lit(kind).alias("kind"),
            index.alias("number"),
            F.length(entry["gap"]).alias("gap"),
            F.length(entry["match"]).alias("length"),
            F.length(value).alias("value_length"),
            F.when(is_candidate, content_hash(value)).alias("value_hash"),
            _looks_random(value).alias("looks_random"),
        )

    matches_with_gaps = F.arrays_zip(
        matches.alias("match"),
        F.slice(F.split("text", pattern), 1, F.size(matches)).alias("gap"),
    )
    return F.when(
        F.size(matches) > 0, F.transform(matches_with_gaps, build_struct)
    ).otherwise(F.array())


def _looks_random(value: Column) -> Column:
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_RANDOM_CHARACTERS
    )
    has_key_format = value.rlike("[0-9]") & value.rlike("[A-Za-z]") | value.startswith(
        "AKIA"
    )
    return (
        has_key_format & ~value.rlike(_PLACEHOLDER_PATTERN) & has_enough_distinct_chars
    )
