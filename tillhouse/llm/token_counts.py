"""Count tokens with a unigram language model (Kudo, "Subword Regularization", 2018).

Viterbi decoding derives the best segmentation of a pre-token from those of its prefixes. Distinct pre-tokens are
therefore inserted into a trie, so each forward score is computed once per shared prefix and a pre-token's terminal node
holds its token count. The trie is built breadth-first, vectorised over the nodes of each level. The last few branches,
which can be very long, are decoded one character at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tillhouse.llm.documents import select_texts
from tillhouse.llm.tasks import map_slices
from tillhouse.llm.vocabularies import broadcast_vocabulary
from tillhouse.llm.words import WordCache, Words, counts_to_offsets, segment_sums

WORD_START = "▁"
NUM_CODE_POINTS = 0x110000
# Subtracted from the lowest piece score to get the score of an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
DEAD, ROOT = 0, 1
# At or below this many remaining branches, a scalar loop is cheaper than a vectorised step.
THIN_LEVEL = 32


class UnigramModel:
    """A vocabulary of pieces and log probabilities. With ``byte_fallback``, unknown characters use a token per byte."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self.scores = scores
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        # Build an automaton with one state per piece prefix.
        states = {"": ROOT}
        for piece in scores:
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states) + ROOT)
        self._piece_scores = np.array(
            [-np.inf, *(scores.get(prefix, -np.inf) for prefix in states)]
        )
        transitions = sorted(
            (states[prefix[:-1]] * NUM_CODE_POINTS + ord(prefix[-1]), target)
            for prefix, target in states.items()
            if prefix
        )
        self._moves, self._targets = np.array(
            [*transitions, (np.iinfo(np.int64).max, DEAD)]
        ).T.copy()
        self._by_move = {
            key: (target, float(self._piece_scores[target]))
            for key, target in transitions
        }

    @classmethod
    def from_sentencepiece(cls, model_file: bytes) -> UnigramModel:
        """Load a SentencePiece model. Unigram scores are used as is; BPE ranks are converted using Zipf's law."""
        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = range(model.get_piece_size())
        scores = {
            model.id_to_piece(id_): model.get_score(id_)
            for id_ in ids
            if not any(check(id_) for check in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            ranked = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(ranked, 1)
            }
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))

    def _advance(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        nodes, columns = np.nonzero(states)
        keys = (
            states[nodes, columns].astype(np.int64) * NUM_CODE_POINTS
            + code_points[nodes]
        )
        indices = np.searchsorted(self._moves, keys)
        states[nodes, columns] = np.where(
            self._moves[indices] == keys, self._targets[indices], DEAD
        )
        return states

    def _finish(
        self, active_matches: Iterable[tuple[int, float, int]], suffix: str
    ) -> tuple[int, float]:
        """Decode a branch's ``suffix`` from its active partial matches and return the final token count and score."""
        for character in suffix:
            code_point = ord(character)
            next_matches = []
            score = -math.inf
            count = 0
            for state, prefix_score, prefix_count in active_matches:
                target, piece_score = self._by_move.get(
                    state * NUM_CODE_POINTS + code_point, (DEAD, -math.inf)
                )
                n_tokens = 1
                if target != DEAD:
                    next_matches.append((target, prefix_score, prefix_count))
                if state == ROOT and piece_score == -math.inf:
                    piece_score = self.unknown_score
                    n_tokens = len(character.encode()) if self.byte_fallback else 1
                if prefix_score + piece_score > score:
                    score = prefix_score + piece_score
                    count = prefix_count + n_tokens
            active_matches = [*next_matches, (ROOT, score, count)]
        return count, score

    def segment(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and log probability of each pre-token's best segmentation.

        Each trie node tracks its partial piece matches, longest first: the automaton state, plus the score and count
        of the ancestor where the match started. Ties are broken in favour of the longest final piece.
        """
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        offsets = counts_to_offsets(lengths)
        counts = np.zeros(len(lengths), np.int64)
        scores = np.zeros(len(lengths))
        pending = np.flatnonzero(lengths)
        node_ids = np.zeros(len(pending), np.int64)
        states, prefix_scores, prefix_counts = (
            np.array([[ROOT]], np.int32),
            np.zeros((1, 1)),
            np.zeros((1, 1), np.int32),
        )
        for depth in range(1, lengths.max(initial=0) + 1):
            if len(pending) <= THIN_LEVEL:
                for index, node in zip(pending, node_ids):
                    active_matches = zip(
                        *(
                            values[node].tolist()
                            for values in (states, prefix_scores, prefix_counts)
                        )
                    )
                    counts[index], scores[index] = self._finish(
                        active_matches, pre_tokens[index][depth - 1 :]
                    )
                break
            edges = (
                node_ids * NUM_CODE_POINTS + code_points[offsets[pending] + depth - 1]
            )
            edges, node_ids = np.unique(edges, return_inverse=True)
            parents, edge_code_points = np.divmod(edges, NUM_CODE_POINTS)
            states = self._advance(states[parents], edge_code_points)
            prefix_scores, prefix_counts = (
                prefix_scores[parents],
                prefix_counts[parents],
            )

            candidate_scores = prefix_scores + self._piece_scores[states]
            is_unknown = np.isinf(candidate_scores[:, -1])
            candidate_scores[is_unknown, -1] = (
                prefix_scores[is_unknown, -1] + self.unknown_score
            )
            best = np.arange(len(edges)), candidate_scores.argmax(axis=1)
            node_scores = candidate_scores[best]
            node_counts = prefix_counts[best] + 1
            if self.byte_fallback:
                uses_fallback = is_unknown & (best[1] == candidate_scores.shape[1] - 1)
                node_counts[uses_fallback] += np.searchsorted(
                    UTF8_LENGTH_THRESHOLDS,
                    edge_code_points[uses_fallback],
                    side="right",
                ).astype(np.int32)

            is_done = lengths[pending] == depth
            counts[pending[is_done]], scores[pending[is_done]] = (
                node_counts[node_ids[is_done]],
                node_scores[node_ids[is_done]],
            )
            pending = pending[~is_done]
            node_ids = node_ids[~is_done]
            is_active = states.any(axis=0)
            states = np.column_stack(
                [states[:, is_active], np.full(len(edges), ROOT, np.int32)]
            )
            prefix_scores = np.column_stack([prefix_scores[:, is_active], node_scores])
            prefix_counts = np.column_stack([prefix_counts[:, is_active], node_counts])
        return counts, scores


@lru_cache(maxsize=1)
def _get_pretoken_cache(model_file: bytes) -> WordCache:
    """Return this worker's cache of token counts and scores by pre-token."""
    model = UnigramModel.from_sentencepiece(model_file)

    def segment_words(words: pa.Array) -> pa.Array:
        results = model.segment([WORD_START + word for word in words.to_pylist()])
        return pa.StructArray.from_arrays(results, ["count", "score"])

    return WordCache(segment_words)


def _count_batch_tokens(batch: pa.RecordBatch, model_file: bytes) -> dict:
    words = Words(batch["text"])
    counts, scores = (
        values.to_numpy()
        for values in _get_pretoken_cache(model_file).look_up(words).flatten()
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_tokens": segment_sums(counts, words.bounds),
        "log_probability": segment_sums(scores, words.bounds),
    }


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each document's ``n_words``, and the ``n_tokens`` and ``log_probability`` of its best segmentation.

    ``model_path`` points to a SentencePiece model. A pre-token is an unnormalised word prefixed with the word-start
    marker. For a BPE model, counts come from unigram decoding over its vocabulary rather than from its merge rules.

    No shuffle is required. Each input row produces one output row, including duplicates and rows with a null id; null
    or empty text produces zeros. Text and word lengths are unbounded: a million-character word takes a few seconds.
    """
    model_broadcast = broadcast_vocabulary(docs.sparkSession, model_path)
    schema = "doc_id bigint, n_words bigint, n_tokens bigint, log_probability double"
    return map_slices(
        select_texts(docs),
        lambda batch: _count_batch_tokens(batch, model_broadcast.value),
        schema,
    )
