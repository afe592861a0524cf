"""Tests for secret scanning and redaction. All credentials here are synthetic."""

from __future__ import annotations

import base64
import math
import random
import re
import statistics
import string
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, inline, lit

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
)
from tillhouse.llm import randomness
from tillhouse.llm.secret_scan import (
    compute_fdr_thresholds,
    redact_secrets,
    scan_secrets,
)
from tillhouse.sources.scratch import create_small_dataframe

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
HEX = "0123456789abcdef01234567"
EDGE_CASE_TEXTS = [
    f"😀 é TOKEN = \"{HEX}\" and Api_Key':'abcdef",
    "password=short passwd:longer. secret=token=abcdefgh token=a:secret=abcdefgh",
    f"AKIA{'A' * 15} AKIA{'B' * 16} xAKIAAKIA{'7' * 12}{HEX[:-1]} {HEX[:-1]}",
    "ſecret=abcdefgh toKen=abcdefgh password\t=abcdefgh",
    f"{HEX} é" * 300,
]


def reference_secret_spans(text: str | None) -> list[tuple]:
    matches = (
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def test_pattern_spans_match_regex_reference(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *make_edge_case_rows()]
    results = scan_secrets(documents(spark, rows)).collect()
    pattern_spans = [
        (doc_id, [tuple(span) for span in spans if span.kind != "random"])
        for doc_id, spans in results
    ]
    assert_rows_equal(
        pattern_spans, [(doc_id, reference_secret_spans(text)) for doc_id, text in rows]
    )


def test_pattern_spans_match_regex_reference_on_fuzzed_and_long_texts(spark):
    parts = [
        "password",
        "PASSWD",
        "Token",
        "api_key",
        "apiKey",
        "=",
        ":",
        " ",
        "'",
        '"',
        "AKIA",
        "A" * 16,
        HEX[:12],
    ]
    parts += [
        "abcdef",
        "secret: ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "😀",
        "é",
        "İ",
        "\ufeff",
        "\U0010ffff",
        "-",
        "/",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(parts, k=size))
        for size in [3, 10, 40, 200] * 100 + [100_000]
    ]
    rows = list(
        enumerate(
            [
                *texts,
                f"😀 token={HEX * 2000}",
                f"secret{' ' * 50_000}={' ' * 50_000}AKIA{'7' * 20_000}",
            ]
        )
    )
    results = scan_secrets(documents(spark, rows)).collect()
    pattern_spans = [
        (doc_id, [tuple(span) for span in spans if span.kind != "random"])
        for doc_id, spans in results
    ]
    assert_rows_equal(
        pattern_spans, [(doc_id, reference_secret_spans(text)) for doc_id, text in rows]
    )


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark):
    docs_df = documents(spark, [(1, f"😀 Token = '{HEX}' passwd:short")])
    spans = [
        tuple(span)
        for span in scan_secrets(docs_df).first().spans
        if span.kind != "random"
    ]
    assert spans == [("assign", 2, 35), ("hex", 11, 35)]
    assert redact_secrets(docs_df).first().text == "😀 Token = '<secret>' passwd:short"


def test_detects_random_tokens_among_long_words_with_high_precision_and_recall(spark):
    rng = random.Random(1)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        rng.choice(encoders)(rng.randbytes(rng.choice([20, 30, 45])))
        .decode()
        .rstrip("=")
        for _ in range(200)
    ]
    names = "get User Account Manager Factory Request Handler Default Config value Index Buffer Http2 Utf8".split()
    words = [
        separator.join(rng.sample(names, 5))
        for separator in ("", "_", "/", "-")
        for _ in range(200)
    ]
    words += [
        case_fn(re.sub(r"\W", "", generate_text(n, 5)))
        for n in range(300)
        for case_fn in (str.lower, str.upper, str.title)
    ]
    words += [string.ascii_letters + string.digits, "Ab1" * 12, "1234567890" * 2]
    docs_df = documents(
        spark, ((n, f"é {token} und") for n, token in enumerate(keys + words))
    )
    detections = (
        scan_secrets(docs_df)
        .select("doc_id", inline("spans"))
        .where("kind = 'random'")
        .collect()
    )
    true_positives = [span for span in detections if span.doc_id < len(keys)]
    assert all(
        (span.start, span.end) == (2, 2 + len(keys[span.doc_id]))
        for span in true_positives
    )
    assert len(true_positives) >= 0.95 * len(keys) and len(
        true_positives
    ) >= 0.97 * len(detections)


def reference_p_value(token: str, encoding: str) -> float:
    """Compute the combined p-value of the randomness tests in pure Python, using the exact normal CDF."""
    classes = randomness.ENCODINGS[encoding]
    n = len(token)
    norm_sf = lambda score: statistics.NormalDist().cdf(-score)
    size = len(alphabet := "".join(classes))
    centred = [alphabet.index(character) - (size - 1) / 2 for character in token]

    def chi_squared_z(cells) -> float:
        counts = ((sum(map(token.count, cell)), n * len(cell) / size) for cell in cells)
        reduced_chi_squared = sum(
            (observed - expected) ** 2 / expected for observed, expected in counts
        ) / (len(cells) - 1)
        variance = 2 / 9 / (len(cells) - 1)
        return (reduced_chi_squared ** (1 / 3) - 1 + variance) / math.sqrt(variance)

    net_crossings = sum(
        1 if left * right < 0 else -1 for left, right in pairwise(centred)
    )
    lag_product_sum = (
        sum(left * right for left, right in pairwise(centred)) * 12 / (size**2 - 1)
    )
    scores = (
        chi_squared_z(alphabet),
        net_crossings / math.sqrt(n - 1),
        lag_product_sum / math.sqrt(n - 1),
    )
    return (
        1
        - (
            1
            - min(
                2 * norm_sf(max(map(abs, scores))),
                norm_sf(chi_squared_z(randomness.cells_of(classes))),
            )
        )
        ** 4
    )


def test_p_values_and_per_stratum_fdr_thresholds_match_reference(spark):
    rng = random.Random(3)
    alphabet = string.digits + string.ascii_letters
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for length in (21, 40, 200)
        for _ in range(200)
    ]
    biased_tokens = [
        "".join(rng.choices(alphabet + "etaoin" * 6, k=21)) for _ in range(1_500)
    ]
    docs_df = documents(spark, enumerate(keys + biased_tokens))
    p_values = dict(
        docs_df.select(
            "text", randomness.randomness_p_value(col("text"), lit("base62"))
        ).collect()
    )
    assert p_values == pytest.approx(
        {token: reference_p_value(token, "base62") for token in p_values}, rel=0.005
    )
    assert statistics.quantiles(map(p_values.get, keys)) == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.09
    )

    histograms, expected = defaultdict(Counter), {}
    for token, p_value in p_values.items():
        if token not in (token.lower(), token.upper()) or token.isalpha():
            histograms[f"base62:{int(2 * math.log2(len(token)))}"][
                int(-10 * math.log10(p_value))
            ] += 1
    for stratum, counts in histograms.items():
        high_p_count = counts[0] + counts[1] + counts[2]
        for level in sorted(counts.keys() & range(20)):
            est_true_positives = (
                (high_p_count + math.sqrt(high_p_count + 1))
                * (1 - 10 ** (-(level + 1) / 10))
                / (1 - 10**-0.3)
            )
            if est_true_positives >= 0.99 * sum(counts[i] for i in range(level + 1)):
                expected[stratum] = level
    actual = compute_fdr_thresholds(docs_df, 0.01)
    assert {stratum: actual[stratum] for stratum in expected} == expected and expected[
        "base62:8"
    ] < 10


def test_long_structured_text_is_not_redacted_among_many_random_keys(spark):
    rng = random.Random(4)
    path = "/".join(
        ["src/main/java/org/Example/AccountManagerFactory", "RequestHandler2"] * 2
    )
    structured_texts = [
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        "0123456789ABCDEF" * 8,
        path,
    ]
    keys = [
        "".join(rng.choices(text, k=len(text)))
        for text in structured_texts[:2]
        for _ in range(40)
    ]
    keys += [base64.b64encode(rng.randbytes(96)).decode() for _ in range(40)]
    actual = [
        row.text
        for row in redact_secrets(
            documents(spark, enumerate(structured_texts + keys))
        ).collect()
    ]
    assert set(structured_texts) <= set(actual) and actual.count(
        "<secret>"
    ) >= 0.95 * len(keys)


def test_randomness_scores_are_standardised_on_random_input_and_detect_patterns(spark):
    rng = random.Random(2)
    non_random = [[3] * 32 + [12] * 32, [0, 15, 1, 14] * 16]
    series_df = create_small_dataframe(
        spark,
        [
            (seq,)
            for seq in (
                *non_random,
                *(rng.choices(range(16), k=64) for _ in range(500)),
            )
        ],
        "s array<int>",
    )
    tests = (randomness.uniformity, randomness.runs, randomness.serial_correlation)
    clustered, alternating, *uniform = series_df.select(
        *(test(col("s"), lit(16.0)) for test in tests)
    ).collect()
    for scores in zip(*uniform):
        assert (statistics.mean(scores), statistics.stdev(scores)) == pytest.approx(
            (0, 1), abs=0.15
        )
    assert (
        clustered[0] > 5
        and clustered[1] < -5
        and clustered[2] > 5
        and alternating[1] > 5
        and alternating[2] < -5
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, EDGE_CASE_TEXTS[0]),
        (2, f"{HEX} 梦 AKIA{'7' * 30} end"),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [
        (1, "😀 é TOKEN = \"<secret>\" and Api_Key':'<secret>"),
        (2, "<secret> 梦 <secret> end"),
        *make_edge_case_rows(),
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text"), expected)
