from __future__ import annotations

import base64
import random
import time
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    assert_rows_equal,
    split_on_whitespace,
)
from tillhouse.llm import token_counts
from tillhouse.llm.token_counts import WORD_START, UnigramModel, count_tokens
from tillhouse.llm.vocabularies import vocabulary_path

MODEL_PATH = vocabulary_path("piece_bpe_32k.model")


def best_segmentation(model: UnigramModel, pre_token: str) -> tuple[int, float]:
    """Return the token count and score of the Viterbi segmentation of a single pre-token."""
    best = [(0, 0.0)]
    for end in range(1, len(pre_token) + 1):
        candidates = []
        for start in range(max(0, end - 16), end):
            piece, (count, score) = pre_token[start:end], best[start]
            if piece in model.scores:
                candidates.append((count + 1, score + model.scores[piece]))
            elif len(piece) == 1:
                candidates.append(
                    (
                        count + (len(piece.encode()) if model.byte_fallback else 1),
                        score + model.unknown_score,
                    )
                )
        best.append(max(candidates, key=lambda candidate: candidate[1]))
    return best[-1]


@pytest.fixture(scope="module")
def model():
    return UnigramModel.from_sentencepiece(Path(MODEL_PATH).read_bytes())


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-6, -1).map(float),
        min_size=1,
    ),
    st.lists(st.text("abé😀", max_size=9)),
    st.booleans(),
)
def test_shared_prefix_segmentation_matches_reference_including_ties(
    scores, pre_tokens, byte_fallback
):
    model = UnigramModel(scores, byte_fallback)
    for threshold in (0, 2, token_counts.THIN_LEVEL):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(token_counts, "THIN_LEVEL", threshold)
            assert list(zip(*model.segment(pre_tokens))) == [
                best_segmentation(model, token) for token in pre_tokens
            ]


def test_segments_million_character_word_within_time_limit(model):
    blob = base64.b64encode(random.Random(0).randbytes(750_000)).decode()
    start_time = time.process_time()
    counts, scores = model.segment([blob, blob[:20_000]])
    assert time.process_time() - start_time < 20 and (
        counts[1],
        scores[1],
    ) == best_segmentation(model, blob[:20_000])


def test_token_counts_match_huggingface_unigram(model):
    reference_model = Unigram([("<unk>", -50.0), *model.scores.items()], 0, False)
    pre_tokens = [
        WORD_START + word
        for lang in ("en", "de", "fr")
        for word in generate_text(1, 400, lang).split()
    ]
    assert list(model.segment(pre_tokens)[0]) == [
        len(reference_model.tokenize(token)) for token in pre_tokens
    ]


def test_count_tokens_sums_word_counts_and_scores_per_row(spark, model):
    expected = []
    for doc_id, text in make_edge_case_rows():
        results = [
            best_segmentation(model, WORD_START + word)
            for word in split_on_whitespace(text)
        ]
        expected.append(
            (
                doc_id,
                len(results),
                sum(count for count, _ in results),
                round(sum(s for _, s in results)),
            )
        )
    actual = count_tokens(documents(spark, make_edge_case_rows()), MODEL_PATH).collect()
    assert_rows_equal(
        [(*row[:3], round(row.log_probability)) for row in actual], expected
    )
