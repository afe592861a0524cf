from __future__ import annotations

import re

import pytest

from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
)
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    find_contamination,
    drop_contaminated_documents,
)

LONG_TEXT = "One two three four five six seven eight nine ten eleven twelve."
BENCHMARK_ITEMS = [
    (1, LONG_TEXT),
    (1, LONG_TEXT),
    (10, LONG_TEXT[4:]),
    (2, "Été 42"),
    (3, "solo"),
    (4, "la " * 12),
    (5, None),
    (6, "?!"),
    (None, "no id here"),
]
DOCUMENT_ROWS = [
    *enumerate(
        [
            LONG_TEXT.upper().replace(" ", "_\n"),
            f"{generate_text(1, 40)} {LONG_TEXT[:48]}, {generate_text(2, 9)} {LONG_TEXT[8:]}",
            LONG_TEXT[:44],
            LONG_TEXT.replace("six", "6"),
            " ".join(reversed(LONG_TEXT.split())),
            "été 42 and Été-42 solos SOLO",
            "la " * 15,
            "There is no ID here",
        ]
    ),
    (-8, LONG_TEXT),
    (None, "solo"),
    *make_edge_case_rows(),
]


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(text: str | None) -> tuple:
    words = reference_tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        ngram_size = min(len(item := reference_tokenize(item)), 10)
        ngrams = [
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
            if item
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(item_ids - {None})


def benchmark(spark, items):
    return documents(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_hits_match_sliding_window_reference(shuffling_spark, broadcast_bytes):
    docs = documents(shuffling_spark, DOCUMENT_ROWS)
    actual = find_contamination(
        docs,
        benchmark(shuffling_spark, BENCHMARK_ITEMS),
        broadcast_bytes=broadcast_bytes,
    )
    assert_rows_equal(
        actual,
        [(doc_id, *reference_contamination(text)) for doc_id, text in DOCUMENT_ROWS],
    )


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []])
def test_keeps_clean_rows_sharing_id_with_contaminated_row(spark, items):
    docs = documents(spark, DOCUMENT_ROWS)
    clean_df = drop_contaminated_documents(docs, benchmark(spark, items))
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [
            row
            for row in DOCUMENT_ROWS
            if not (items and reference_contamination(row[1])[1])
        ],
    )


def test_phrase_repeated_in_every_document_is_counted_without_materializing_occurrences(
    spark, monkeypatch
):
    def stored_spy(df):
        row_counts.append((df := original_stored(df)).count())
        return df

    original_stored = decontamination.stored
    row_counts = []
    monkeypatch.setattr(decontamination, "stored", stored_spy)
    docs = documents(
        spark,
        [(doc_id, f"{doc_id} one two three four. " * 300) for doc_id in range(100)],
    )
    assert (
        find_contamination(docs, benchmark(spark, BENCHMARK_ITEMS[:1]))
        .where("size(hit) = 0")
        .count()
        == 100
    )
    assert max(row_counts) == 102
