from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    COMMON_WORDS,
    documents,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    split_on_whitespace,
)
from tillhouse.llm.divergence import (
    fit_language_profiles,
    jensen_shannon,
    score_documents,
)
from tillhouse.llm.jobs import document_quality_rules
from tillhouse.sources.exports import ExportCatalog


def reference_quality_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_counts_match_reference_and_determine_result_without_profiles(spark):
    phrase = " ".join(f"w{n}" for n in range(25))
    texts = [
        "a a a a",
        "a b c",
        "a b c",
        "x\n \nx\n \nx \nx\r\n#*$%&|<>é",
        f"{phrase} {phrase} {generate_text(1, 50)}",
        f"{phrase} {phrase} {generate_text(1, 49)}",
    ]
    rows = [
        *enumerate([*texts, generate_text(2, 49), generate_text(2, 50)]),
        *make_edge_case_rows(),
    ]
    actual = score_documents(documents(spark, rows), []).drop(
        "nearest_lang", "class_distance", "word_distance"
    )
    assert_rows_equal(
        actual,
        [
            (
                doc_id,
                *reference_quality_counts(text),
                not reference_quality_counts(text)[-1],
            )
            for doc_id, text in rows
        ],
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon(
        np.array([[2, 2, 0], [0, 0, 5], [7, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert list(distances) == pytest.approx([0, 1, 0.5579], abs=1e-4)


def test_scores_against_nearest_language_regardless_of_label(spark):
    label_by_lang = {"en": "en", "de": "de", "fr": None}
    corpus = [
        (n, generate_text(n, 200, lang), label)
        for lang, label in label_by_lang.items()
        for n in range(20)
    ]
    corpus += [
        (0, generate_text(0, 200).upper(), "rare"),
        *((*row, "en") for row in make_edge_case_rows()),
    ]
    profiles = fit_language_profiles(
        documents(spark, corpus, "doc_id bigint, text string, lang string")
    )
    assert {profile.lang for profile in profiles} == {"en", "de", None}

    clean = generate_text("new", 300)
    # Synthetic low-quality text: all caps, symbol-heavy, and a keyword list.
    low_quality = [
        clean.upper(),
        clean.replace(" ", "## "),
        " ".join(word for word in clean.split() if len(word) > 5),
    ]
    texts = [
        generate_text("new", 50, "de"),
        generate_text("new", 5_000, "fr"),
        clean,
        *low_quality,
        None,
    ]
    actual = (
        score_documents(documents(spark, enumerate(texts)), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in actual] == [True] * 3 + [False] * 4
    assert [row.nearest_lang for row in actual[:3]] == ["de", None, "en"] and actual[
        -1
    ].word_distance is None


@pytest.mark.parametrize("german", [1, 9, 10])
def test_rare_language_uses_own_profile_without_accepting_low_quality_text(
    spark, german
):
    # The keyword list is synthetic low-quality text.
    keywords = " ".join(
        word for word in generate_text("keywords", 400).split() if len(word) > 5
    )
    corpus = [
        (1, generate_text(n, 200, lang), lang)
        for lang, count in (("en", 60), ("de", german))
        for n in range(count)
    ]
    docs = documents(
        spark,
        [*corpus, (0, keywords, "own")],
        "doc_id bigint, text string, lang string",
    )
    kept_counts = (
        score_documents(docs, fit_language_profiles(docs))
        .where("kept")
        .groupBy("doc_id", "nearest_lang")
        .count()
    )
    assert_rows_equal(kept_counts, [(1, "en", 60), (1, "de", german)])


def test_distances_match_histogram_reference(spark):
    train_texts = [generate_text(n, 200) for n in range(5)]
    text = generate_text("new", 90)
    docs = documents(
        spark,
        [(1, train_text, "en") for train_text in train_texts],
        "doc_id bigint, text string, lang string",
    )
    actual = score_documents(
        documents(spark, [(1, text)]), fit_language_profiles(docs, common_words=6)
    ).first()

    def build_histograms(text: str) -> list[np.ndarray]:
        word_counts = Counter(word.strip(".,") for word in text.split())
        common_counts = [word_counts[word] for word in COMMON_WORDS["en"].split()]
        class_counts = [
            sum(map(predicate, text))
            for predicate in (str.islower, str.isspace, ".,".__contains__)
        ]
        return [
            np.array(counts) / sum(counts)
            for counts in (
                class_counts,
                [*common_counts, word_counts.total() - sum(common_counts)],
            )
        ]

    def js_distance(left: np.ndarray, right: np.ndarray) -> float:
        prob_pairs = (
            (p, q) for pair in zip(left, right) for p, q in (pair, pair[::-1]) if p
        )
        return np.sqrt(sum(p * np.log2(2 * p / (p + q)) for p, q in prob_pairs) / 2)

    expected = list(
        map(
            js_distance,
            build_histograms(text),
            build_histograms("".join(f"{train_text} " for train_text in train_texts)),
        )
    )
    assert [actual.class_distance, actual.word_distance] == pytest.approx(
        expected, abs=1e-3
    )


def test_predictions_agree_with_unseen_labels(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    predictions = (
        document_quality_rules(spark, sf_dir)
        .where("n_words >= 50")
        .join(ExportCatalog(spark, sf_dir).read("labels"), "doc_id")
    )
    keep_rates = dict(
        predictions.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.95 and keep_rates[0] <= 0.05
