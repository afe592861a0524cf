"""Tests for spelling variant grouping. All words here are synthetic, and many are intentionally misspelt."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, format_string, lit, sequence

from tests.llm.corpus import documents, make_edge_case_rows, assert_rows_equal
from tests.llm.variants import (
    extract_letter_tokens,
    is_one_edit_apart,
    reference_variant_groups,
)
from tillhouse.llm import spelling
from tillhouse.llm.single_edits import CodePoints
from tillhouse.llm.spelling import group_variants, extract_long_words
from tillhouse.sources.scratch import create_small_dataframe


def make_word_occurrences(spark, counts: Counter):
    words_df = create_small_dataframe(spark, list(counts.items()), "word string, n int")
    conflicting_columns = dict.fromkeys(("form", "root", "block", "first"), lit("x"))
    return words_df.withColumn("n", explode(sequence(lit(1), "n"))).withColumns(
        conflicting_columns
    )


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.sets(st.text("ab\x00😀", min_size=3, max_size=4), min_size=1, max_size=150),
        min_size=1,
        max_size=4,
    )
)
def test_single_edits_finds_each_pair_exactly_once(blocks):
    words = [
        (block_id, word) for block_id, block in enumerate(blocks) for word in block
    ]
    block_sizes = np.array([len(block) for block in blocks])
    max_lengths = np.full(len(blocks), 4)
    edits = CodePoints([word for _, word in words]).single_edits(
        block_sizes, max_lengths
    )
    actual = [
        pair
        for left_indices, right_indices, _ in edits
        for pair in zip(left_indices.tolist(), right_indices.tolist())
    ]
    assert sorted(actual) == [
        (i, j)
        for (i, (block, word)), (j, (other_block, other)) in combinations(
            enumerate(words), 2
        )
        if block == other_block
        and 4 in (len(word), len(other))
        and is_one_edit_apart(word, other)
    ]


@pytest.mark.parametrize("block_words", [256, 3])
def test_variant_groups_match_reference_regardless_of_block_size(
    shuffling_spark, block_words
):
    rng = random.Random(0)
    words = {"".join(rng.choices("aab", k=rng.randint(6, 10))) for _ in range(900)}
    words |= {f"prefixed{''.join(rng.choices('xyzÿ', k=4))}" for _ in range(400)}
    words |= {f"oneplace{chr(0x4E00 + i)}" for i in range(70)}
    counts = Counter(
        {word: rng.choice([1, 2, 2, 3, 20, 20, 200]) for word in sorted(words)}
    )
    actual_df = group_variants(
        make_word_occurrences(shuffling_spark, counts + Counter({None: 3})),
        block_words=block_words,
    )
    assert_rows_equal(actual_df, reference_variant_groups(counts))


def test_grouping_requires_10x_count_breaks_ties_by_code_point_and_resolves_chains(
    spark,
):
    chain = {"a" * (7 + step): 2 * 10**step for step in range(5)}
    counts = Counter(
        {
            **chain,
            "spelled": 2,
            "spellÀd": 20,
            "spellzd": 20,
            "nearmiss": 2,
            "nearmist": 19,
        }
    )
    assert_rows_equal(
        group_variants(make_word_occurrences(spark, counts)).where("n = 2"),
        [
            ("a" * 7, "a" * 8, "a" * 11, 2, 1, 20),
            ("spelled", "spellzd", "spellzd", 2, 2, 20),
            ("nearmiss", None, "nearmiss", 2, 1, None),
        ],
    )


def test_block_size_is_bounded_when_words_share_prefix_and_suffix(spark):
    words_df = spark.range(3_000).select(
        format_string("international%04disation", "id").alias("word"), lit(2)
    )
    blocks_df = spelling._assign_blocks(words_df.toDF("word", "n"), 50)
    assert blocks_df.groupBy("block").count().agg(F.max("count")).first()[0] <= 50


def test_handles_edge_case_texts_and_very_long_words(spark):
    long_word = "ab" * 20_000
    rows = [
        *make_edge_case_rows(),
        (1, "ÉTRANGERS Étrangers×s ÉTRANGERS7étrangers_étrangers Short"),
        (2, f"{long_word} {long_word}b " * 2),
    ]
    rows += [(3, f"{long_word}c " * 20)]
    expected_words = [
        (doc_id, word)
        for doc_id, text in rows
        for word in extract_letter_tokens(text)
        if len(word) >= 7
    ]
    words_df = extract_long_words(documents(spark, rows).withColumn("run", lit("x")))
    assert_rows_equal(words_df, expected_words)
    assert_rows_equal(
        group_variants(words_df),
        reference_variant_groups(Counter(word for _, word in expected_words)),
    )
