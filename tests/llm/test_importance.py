from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, desc, lit

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    split_on_whitespace,
)
from tillhouse.llm import importance
from tillhouse.llm.importance import find_best_threshold, resample, filter_to_sample
from tillhouse.llm.words import Words
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.scratch import create_small_dataframe

HIGH_QUALITY_DOCS = [(n, generate_text(n, 60 + n)) for n in range(80)]
# Synthetic low-quality text: all caps, and repeated words.
LOW_QUALITY_DOCS = [
    (100 + n, "!! ".join(generate_text(n, 90).upper().split())) for n in range(10)
]
LOW_QUALITY_DOCS += [
    (110 + n, " ".join(f"{word} " * 9 for word in generate_text(n, 12).split()))
    for n in range(10)
]


def labels(spark, rows):
    return create_small_dataframe(
        spark, list(rows), "doc_id bigint, quality int"
    ).withColumn("text", lit("clash"))


def test_classifies_held_out_documents_correctly(spark, data_root):
    catalog = ExportCatalog(spark, str(data_root / "sf0.01"))
    train_labels, test_labels = (
        catalog.read("labels").where(f"doc_id % 2 = {parity}") for parity in (0, 1)
    )
    predictions = resample(catalog.read("documents"), train_labels).join(
        test_labels, "doc_id"
    )
    keep_rates = dict(
        predictions.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.1


def test_filter_preserves_high_quality_rows_and_columns_regardless_of_id(spark):
    edge_cases = [row for row in make_edge_case_rows() if row[0] not in (-4, -6, 2**62)]
    label_rows = [
        *((n, 1) for n, _ in HIGH_QUALITY_DOCS[::2]),
        *((n, 0) for n, _ in LOW_QUALITY_DOCS[::2]),
        (100, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    docs = documents(spark, [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS, *edge_cases])
    filtered_df = filter_to_sample(docs, labels(spark, label_rows))
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [*HIGH_QUALITY_DOCS, *(row for row in edge_cases if (row[1] or "").strip())],
    )


def test_sample_without_labels_is_top_k_of_gumbel_noise(spark):
    docs = documents(
        spark,
        [
            *((doc_id, "same text") for doc_id in range(2_000)),
            *make_edge_case_rows()[:3],
        ],
    )
    rows = (
        resample(docs, labels(spark, []), size=500)
        .where("key IS NOT NULL OR kept")
        .orderBy(desc("key"))
        .collect()
    )
    assert [row.kept for row in rows] == [True] * 500 + [False] * 1_500
    keys = np.array([row.key for row in rows])
    assert (keys.mean(), keys.std()) == pytest.approx(
        (np.euler_gamma, math.pi / math.sqrt(6)), abs=0.1
    )


@pytest.mark.parametrize(("labelled", "fewest_kept"), [(20, 285), (100, 285), (0, 300)])
def test_keeps_clean_corpus_with_only_positive_or_no_labels(
    spark, labelled, fewest_kept
):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 150)) for doc_id in range(300)]
    )
    assert (
        filter_to_sample(docs, labels(spark, ((n, 1) for n in range(labelled)))).count()
        >= fewest_kept
    )


def test_weights_and_top_k_match_reference_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(importance, "CALIBRATION_PARTS", 10**9)
    rows = [*HIGH_QUALITY_DOCS[:20], *LOW_QUALITY_DOCS, *make_edge_case_rows()]
    ngrams = {
        text: np.concatenate(
            [*importance._ngram_buckets(Words(pa.array([text or ""])))]
        )
        for _, text in rows
    }
    raw_counts, target_counts = (
        Counter(ngram for _, text in corpus for ngram in ngrams[text].tolist())
        for corpus in (rows, HIGH_QUALITY_DOCS[:10])
    )
    raw_total = raw_counts.total()
    target_total = target_counts.total()
    prior = importance.SMOOTHING * len(raw_counts)

    def reference_log_weight(text: str | None) -> float | None:
        ngram_stats = (
            (target_counts[ngram], raw_counts[ngram] / raw_total)
            for ngram in ngrams[text].tolist()
        )
        ratios = [
            (count + prior * raw_prob) / (target_total + prior) / raw_prob
            for count, raw_prob in ngram_stats
        ]
        return (
            round(
                sum(map(math.log, ratios)) / (1 + len(split_on_whitespace(text)) / 128),
                5,
            )
            if ratios
            else None
        )

    actual = resample(
        documents(spark, rows),
        labels(spark, ((n, 1) for n, _ in HIGH_QUALITY_DOCS[:10])),
        size=9,
    ).collect()
    weights = [
        (row.doc_id, row.log_weight and round(row.log_weight, 5)) for row in actual
    ]
    assert_rows_equal(
        weights, [(doc_id, reference_log_weight(text)) for doc_id, text in set(rows)]
    )
    top_k = sorted(
        (row for row in actual if row.key is not None), key=lambda row: -row.key
    )[:9]
    assert_rows_equal([row for row in actual if row.kept], top_k)


@pytest.mark.parametrize(
    ("weights", "good", "cut"),
    [
        ([-9, -5, 1, 3], [0, 0, 1, 1], -2),
        ([-9, -9, -9, 1, 3], [0, 0, 1, 1, 1], -4),
        ([1, 2, 3, 4, 5], [1] * 5, -4),
        ([1, 2], [0, 0], -math.inf),
        ([], [], -math.inf),
    ],
)
def test_threshold_minimizes_classification_errors(weights, good, cut):
    assert find_best_threshold(np.array(weights, float), np.array(good, bool)) == cut
