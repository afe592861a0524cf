"""Detect and redact credentials. Uses only DataFrame functions and never shuffles text.

Regular expressions detect secrets in known formats. Other long tokens go through the tests in ``randomness``. A corpus
has enough long words that some pass by chance, so the false discovery rate (FDR) is controlled across the corpus,
stratified by encoding and length bucket. Random tokens have uniformly distributed p-values, so their number can be
estimated from the p-values above 0.5 (Storey, "A Direct Approach to False Discovery Rates", 2002). Any excess at lower
p-values is natural text, and the p-value threshold is raised to exclude it. The threshold is therefore high in strata
dominated by words and low in strata dominated by random tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode_outer,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    log10,
    log2,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from tillhouse.llm.documents import text_or_empty
from tillhouse.llm.expressions import let_bind, prefix_sums
from tillhouse.llm.randomness import (
    TOKEN_CHARACTERS,
    randomness_p_value,
    detect_encoding,
)


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is the secret, which must end the match and have at least ``shortest`` characters."""

    pattern: str
    group: int
    shortest: int


# Known secret formats. Their order breaks ties between spans with the same start offset.
SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": SecretPattern("[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
TOKEN_PATTERN = SecretPattern(
    f"(?<![{TOKEN_CHARACTERS}])[{TOKEN_CHARACTERS}]{{20,}}", 0, 20
)
# P-values are binned into log-scale levels, ten per decade. The first three levels lie above 0.5. A token with a
# p-value of about 0.01 or less is classified as non-random regardless of the corpus.
LEVELS_PER_DECADE = 10
UPPER_LEVELS = 3
FAILED_LEVEL = 20


def _extract_secrets(text: Column, rule: SecretPattern) -> Column:
    return regexp_extract_all(text, lit(rule.pattern), rule.group)


def _find_spans(
    text: Column,
    rule: SecretPattern,
    kind: str,
    rank: int,
    predicate: Callable[[Column], Column],
    secrets_only: bool,
) -> Column:
    """Return the spans of matches with an accepted secret. End offsets are prefix sums of the gap and match lengths."""

    def build_span(matched_text: Column, end: Column) -> Column:
        fields = {
            "start": end - length(matched_text),
            "rank": lit(rank),
            "end": end,
            "kind": lit(kind),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def locate_accepted(secrets: Column, accepted: Column) -> Column:
        matches = regexp_extract_all(text, lit(rule.pattern), 0)
        lengths = zip_with(
            split(text, rule.pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        ends = prefix_sums(F.slice(lengths, 1, size(secrets)))
        spans = zip_with(secrets if secrets_only else matches, ends, build_span)
        accepted_spans = F.filter(spans, lambda _, index: get(accepted, index))
        return when(array_contains(accepted, True), accepted_spans).otherwise(array())

    def validate_and_locate(secrets: Column) -> Column:
        mask = transform(
            secrets,
            lambda secret: (length(secret) >= rule.shortest) & predicate(secret),
        )
        return let_bind(mask, lambda accepted: locate_accepted(secrets, accepted))

    return let_bind(_extract_secrets(text, rule), validate_and_locate)


def _score_token(token: Column) -> Column:
    """Return the token's ``stratum`` and ``level`` (higher for smaller p-values), or null if no encoding matches."""

    def score_with_encoding(encoding: Column) -> Column:
        length_bucket = floor(2 * log2(length(token)))
        level = least(
            floor(-LEVELS_PER_DECADE * log10(randomness_p_value(token, encoding))),
            lit(FAILED_LEVEL),
        )
        return when(
            encoding.isNotNull(),
            struct(
                concat_ws(":", encoding, length_bucket).alias("stratum"),
                level.alias("level"),
            ),
        )

    return let_bind(detect_encoding(token), score_with_encoding)


def compute_fdr_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the highest level classified as a secret in each stratum that has one, using all tokens in the corpus.

    The histogram is bounded by eight encodings, about sixty length buckets and the level count, at any corpus size.
    """
    tokens = docs.select(
        explode_outer(_extract_secrets(text_or_empty(), TOKEN_PATTERN)).alias("token")
    ).dropna()
    counts = (
        tokens.select(inline_outer(array(_score_token(col("token")))))
        .groupBy("stratum", "level")
        .count()
    )
    stratum_window = Window.partitionBy("stratum")
    level = col("level")

    def cumulative_probability(num_levels: Column) -> Column:
        return 1 - F.pow(10, -num_levels / LEVELS_PER_DECADE)

    # Add one standard error to the count so that sampling noise does not hide secrets in strata that have few.
    upper_count = F.sum(when(level < UPPER_LEVELS, col("count")).otherwise(0)).over(
        stratum_window
    )
    estimated_random = (upper_count + sqrt(upper_count + 1)) / cumulative_probability(
        lit(UPPER_LEVELS)
    )
    fdr = 1 - estimated_random * cumulative_probability(level + 1) / F.sum(
        "count"
    ).over(stratum_window.orderBy(level))
    passing = counts.withColumn(
        "passes", (level < FAILED_LEVEL) & (fdr <= false_discovery_rate)
    ).where("passes")
    return dict(passing.groupBy("stratum").agg(F.max("level")).collect())


def secret_spans(
    text: Column, thresholds: Mapping[str, int], secrets_only: bool = False
) -> Column:
    """Return all secret spans in a non-null text, ordered by ``start`` and then by pattern order. Spans may overlap.

    A span covers the full match, so an assignment's span starts at its keyword. With ``secrets_only`` it covers only
    the value.
    """
    max_levels = create_map(*map(lit, chain.from_iterable(thresholds.items()))).cast(
        "map<string,bigint>"
    )

    def is_random(token: Column) -> Column:
        passes = let_bind(
            _score_token(token),
            lambda score: score["level"]
            <= try_element_at(max_levels, score["stratum"]),
        )
        return coalesce(passes, lit(False))

    pattern_spans = [
        _find_spans(text, rule, kind, rank, lambda _: lit(True), secrets_only)
        for rank, (kind, rule) in enumerate(SECRET_PATTERNS.items())
    ]
    spans = sort_array(
        concat(
            *pattern_spans,
            _find_spans(
                text,
                TOKEN_PATTERN,
                RANDOM_KIND,
                len(SECRET_PATTERNS),
                is_random,
                secrets_only,
            ),
        )
    )
    return transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``. A span has a ``kind``, ``start`` and exclusive ``end``, in code points.

    Every input row yields one output row, including duplicates and rows with a null id. Null or empty text has no
    spans. Texts and tokens are never truncated, and the cost is linear in their length.
    """
    return docs.select(
        "doc_id",
        secret_spans(
            text_or_empty(), compute_fdr_thresholds(docs, false_discovery_rate)
        ).alias("spans"),
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    def replace_spans(characters: Column) -> Column:
        def merge_span(acc: Column, span: Column) -> Column:
            gap = array_join(
                F.slice(characters, acc["end"] + 1, span["start"] - acc["end"]), ""
            )
            starts_new_run = (span["start"] > acc["end"]) | (acc["text"] == "")
            redacted = when(
                starts_new_run, concat(acc["text"], gap, lit(placeholder))
            ).otherwise(acc["text"])
            return struct(
                redacted.alias("text"), greatest(acc["end"], span["end"]).alias("end")
            )

        def append_remainder(acc: Column) -> Column:
            return concat(acc["text"], substr(text, acc["end"] + 1))

        return aggregate(
            spans,
            struct(lit("").alias("text"), lit(0).alias("end")),
            merge_span,
            append_remainder,
        )

    return when(size(spans) > 0, let_bind(split(text, ""), replace_spans)).otherwise(
        text
    )


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, placeholder: str = "<secret>"
) -> DataFrame:
    """Replace each contiguous run of secrets with ``placeholder``, keeping all rows and columns. Null text stays null."""
    if not placeholder:
        raise ValueError(
            "the placeholder must not be empty, or the text around a secret could form another"
        )
    spans = secret_spans(
        text_or_empty(),
        compute_fdr_thresholds(docs, false_discovery_rate),
        secrets_only=True,
    )
    return docs.withColumn(
        "text",
        let_bind(
            spans,
            lambda bound_spans: _redact_spans(col("text"), bound_spans, placeholder),
        ),
    )
