from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    split_on_whitespace,
)
from tillhouse.llm.packing import first_fit_decreasing, pack, build_padded_sequences
from tillhouse.llm.vocabularies import vocabulary_path
from tillhouse.llm.words import WordCache, Words

CAPACITY = 256


@given(st.lists(st.integers(1, 20), max_size=60))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [], {}
    for chunk_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        bin_idx = next(
            (i for i, load in enumerate(bin_loads) if load + lengths[chunk_idx] <= 20),
            len(bin_loads),
        )
        bin_loads += [0] * (bin_idx == len(bin_loads))
        expected[chunk_idx] = (bin_idx, bin_loads[bin_idx])
        bin_loads[bin_idx] += lengths[chunk_idx]
    assert dict(enumerate(zip(*first_fit_decreasing(lengths, 20)))) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab \n\té😀\x00", max_size=50), min_size=1, max_size=5),
        max_size=4,
    )
)
def test_word_cache_returns_correct_values_when_capacity_is_exceeded(batches):
    cache = WordCache(lambda words: words, capacity=200)
    for texts in batches:
        words = Words(pa.array(texts))
        assert cache.look_up(words).to_pylist() == [
            word for text in texts for word in split_on_whitespace(text)
        ]
        assert list(words.counts) == [len(split_on_whitespace(text)) for text in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_contain_every_token_exactly_once(spark, name):
    rows = [*make_edge_case_rows(), *((i, generate_text(i, i)) for i in range(120))]
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected += [
            (doc_id, start, len(ids), ids[start : start + CAPACITY])
            for start in range(0, len(ids), CAPACITY)
        ]

    packed_df = pack(
        documents(spark, rows), vocabulary_path(name), CAPACITY, group_bytes=100_000
    )
    padded = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in build_padded_sequences(packed_df, CAPACITY).collect()
    }
    actual, seq_lengths = [], defaultdict(int)
    for chunk in packed_df.orderBy("offset").collect():
        assert chunk.offset == seq_lengths[chunk.sequence_id]
        seq_lengths[chunk.sequence_id] += chunk.length
        actual.append(
            (
                chunk.doc_id,
                chunk.start,
                chunk.doc_tokens,
                padded[chunk.sequence_id][chunk.offset :][: chunk.length],
            )
        )
    assert_rows_equal(actual, expected)
    assert all(
        len(ids) == CAPACITY and not any(ids[seq_lengths[seq_id] :])
        for seq_id, ids in padded.items()
    )
    assert len({seq_id >> 32 for seq_id in padded}) > 1
    assert sum(seq_lengths.values()) > 0.98 * CAPACITY * len(padded)


def test_packing_is_independent_of_input_partitioning(spark):
    docs_df = documents(spark, ((n, generate_text(n, 10 + n % 3)) for n in range(200)))
    path = vocabulary_path("word_bpe_49k.json")
    assert_rows_equal(
        pack(docs_df.repartition(5), path, CAPACITY),
        pack(docs_df.coalesce(1), path, CAPACITY).collect(),
    )
