"""Quality filters based on document length, repetition and divergence from per-language reference profiles.

Each language profile holds a histogram of character classes and a histogram of the most common words. A document is
compared with the nearest profile by Jensen-Shannon distance. Short documents diverge from their own distribution
through sampling noise alone, so each threshold is widened by the divergence expected at that length. Documents below
a minimum length are always rejected.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    map_from_entries,
    row_number,
    struct,
)

from tillhouse.llm.documents import stored, select_texts
from tillhouse.llm.tasks import map_slices
from tillhouse.llm.words import WHITE_SPACE, Words, counts_to_offsets, segment_sums

SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?'\"()-‘’“”«»¿¡。、，"
CLASSES = LOWER, UPPER, DIGIT, SPACE, MARK, SYMBOL, OTHER = range(7)
# Word totals and character class counts share a key column with the words. The leading space prevents collisions.
TOTAL_WORDS_KEY = " words"
CLASS_KEYS = [f" class {class_id}" for class_id in CLASSES]
# Minimum count for a common word. If a language has too few common words, one placeholder covers the unfilled ranks.
FEWEST_OCCURRENCES, UNSEEN_WORDS = 3, " unseen"

QUALITY_METRICS_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, nearest_lang string, class_distance double, word_distance double, kept boolean"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. Distances range from 0 to 1."""

    fewest_words: int = 50
    repeated_percent: int = 50
    class_distance: float = 0.19
    word_distance: float = 0.30
    # Extra tolerance, as a multiple of the divergence expected from sampling noise.
    chance_allowance: float = 2.0


@dataclass(frozen=True)
class LanguageProfile:
    """A language's character class and word distributions. The last word share covers everything outside ``words``."""

    lang: str | None
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def jensen_shannon(counts: np.ndarray, ref_probs: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance of each row of ``counts`` from ``ref_probs``: 0 if equal, 1 if disjoint."""

    def entropy(distributions: np.ndarray) -> np.ndarray:
        return -(
            distributions * np.log2(np.where(distributions > 0, distributions, 1))
        ).sum(axis=-1)

    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(
        np.clip(
            entropy((probs + ref_probs) / 2)
            - (entropy(probs) + entropy(ref_probs)) / 2,
            0,
            1,
        )
    )


@cache
def _build_char_class_table() -> np.ndarray:
    class_by_category = {
        "Ll": LOWER,
        "Lo": LOWER,
        "Lm": LOWER,
        "Mn": LOWER,
        "Mc": LOWER,
        "Lu": UPPER,
        "Lt": UPPER,
        "Nd": DIGIT,
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        (class_by_category.get(category, OTHER) for category in categories), np.uint8
    )
    for characters, class_id in (
        (WHITE_SPACE, SPACE),
        (PUNCTUATION, MARK),
        (SYMBOLS, SYMBOL),
    ):
        table[list(map(ord, characters))] = class_id
    return table


def _count_char_classes(texts: list[str]) -> np.ndarray:
    class_ids = _build_char_class_table().take(
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    )
    offsets = counts_to_offsets([len(text) for text in texts]).tolist()
    return np.array(
        [
            np.bincount(class_ids[start:end], minlength=len(CLASSES))
            for start, end in pairwise(offsets)
        ]
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    ids = words.encoded.indices.to_numpy()
    vocab_size = len(words.encoded.dictionary)
    starts = np.flatnonzero(words.remaining >= 3)
    # Dictionary-encode the leading bigram so that trigram keys are collision-free and fit in 64 bits.
    bigram_ids = (
        pa.array(ids[starts].astype(np.int64) * vocab_size + ids[starts + 1])
        .dictionary_encode()
        .indices.to_numpy()
    )
    suffix_keys = words.text_numbers[starts] * vocab_size + ids[starts + 2]
    trigram_ids = (
        pa.array(suffix_keys * len(starts) + bigram_ids)
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(ids), bool)
    for offset in range(3):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.bounds)


def _fails_base_rules(
    words: Words, repeat_counts: np.ndarray, limits: QualityThresholds
) -> np.ndarray:
    return (words.counts < limits.fewest_words) | (
        100 * repeat_counts > limits.repeated_percent * words.counts
    )


def _normalize_words(words: Words) -> pa.Array:
    """Lowercase the distinct words and strip their leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words.encoded.dictionary), PUNCTUATION)


def _count_by_language(
    batch: pa.RecordBatch, references: list[LanguageProfile], limits: QualityThresholds
) -> dict:
    """Count words and character classes per language, over the texts that pass the rules given ``references``."""
    words = Words(batch["text"])
    class_counts = _count_char_classes(batch["text"].to_pylist())
    passed = (
        ~_fails_base_rules(words, _count_repeated_words(words), limits)
        & _compare(words, class_counts, references, limits)[1]
    )
    langs = batch["lang"].dictionary_encode(null_encoding="encode")
    normalized = _normalize_words(words).dictionary_encode()
    lang_ids = langs.indices.to_numpy()
    keys = pa.concat_arrays(
        [normalized.dictionary, pa.array([TOTAL_WORDS_KEY, *CLASS_KEYS])]
    )
    totals = np.column_stack([words.counts, class_counts])[passed]
    word_keys = lang_ids[words.text_numbers].astype(np.int64) * len(
        keys
    ) + normalized.indices.take(words.encoded.indices)
    word_keys, counts = np.unique(
        word_keys[passed[words.text_numbers]], return_counts=True
    )
    total_keys = lang_ids[passed, None].astype(np.int64) * len(keys) + np.arange(
        len(normalized.dictionary), len(keys)
    )
    lang_idx, key_idx = np.divmod(
        np.concatenate([word_keys, total_keys.ravel()]), len(keys)
    )
    return {
        "lang": langs.dictionary.take(lang_idx),
        "key": keys.take(key_idx),
        "count": np.concatenate([counts, totals.ravel()]),
    }


def fit_language_profiles(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    common_words: int = 32,
    smoothing_words: int = 2_000,
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang``, including null, from all documents that pass the quality rules.

    The first pass applies only the length and repetition rules, so it still includes low-quality text. The second
    pass uses the resulting profiles to filter that text out. Character class frequencies and word frequencies by rank
    are smoothed toward the corpus average with a prior worth ``smoothing_words`` words. A language with few documents
    therefore keeps its own vocabulary without overfitting to low-quality text. Each profile is one small row.
    """
    texts = select_texts(docs, col("lang").cast("string"))
    references = []
    for _ in range(2):
        count_batch = partial(_count_by_language, references=references, limits=limits)
        partial_counts = map_slices(
            texts, count_batch, "lang string, key string, count bigint"
        )
        references = (
            _build_profiles(partial_counts, common_words, smoothing_words) or references
        )
    return references


def _build_profiles(
    partial_counts: DataFrame, common_words: int, smoothing_words: int
) -> list[LanguageProfile]:
    counts = (
        partial_counts.groupBy("lang", "key")
        .agg(F.sum("count").alias("count"))
        .where(col("key") != "")
    )
    rank_window = Window.partitionBy("lang", "is_total").orderBy(desc("count"), "key")
    counts = counts.withColumn("is_total", col("key").startswith(" "))
    counts = counts.where(col("is_total") | (col("count") >= FEWEST_OCCURRENCES))
    counts = counts.withColumn("rank", row_number().over(rank_window))
    # A constant rank limit can be pushed down, so each task prunes its rows before the shuffle.
    counts = stored(counts.where(col("rank") <= max(common_words, len(CLASS_KEYS) + 1)))
    counts = counts.where(col("is_total") | (col("rank") <= common_words))
    languages = counts.groupBy("lang").agg(
        map_from_entries(collect_list(struct("key", "count")))
    )
    languages = sorted(
        languages.collect(), key=lambda row: (-row[1][TOTAL_WORDS_KEY], row[0] or "")
    )

    # One row per language: total word count, character class counts, then the top word counts in rank order.
    total_keys = [TOTAL_WORDS_KEY, *CLASS_KEYS]
    top_words = []
    count_matrix = np.zeros((len(languages), len(total_keys) + common_words))
    for row, (_, key_counts) in zip(count_matrix, languages):
        top_words.append(
            sorted(
                key_counts.keys() - set(total_keys),
                key=lambda word: (-key_counts[word], word),
            )
        )
        row[: len(key_counts)] = [
            key_counts[key] for key in (*total_keys, *top_words[-1])
        ]
    count_matrix += (
        smoothing_words * count_matrix.sum(axis=0) / max(count_matrix[:, 0].sum(), 1)
    )
    references = []
    for row, words, (lang, _) in zip(count_matrix, top_words, languages):
        class_counts = row[1 : len(total_keys)]
        probs = row[len(total_keys) :] / row[0]
        if probs[len(words) :].any():
            words, probs = [*words, UNSEEN_WORDS], np.append(
                probs[: len(words)], probs[len(words) :].sum()
            )
        references.append(
            LanguageProfile(
                lang,
                class_counts / class_counts.sum(),
                words,
                np.append(probs, max(0, 1 - probs.sum())),
            )
        )
    return references


def _is_within_threshold(
    distances: np.ndarray,
    threshold: float,
    noise_factor: float,
    n_bins: np.ndarray | int,
    sample_sizes: np.ndarray,
) -> np.ndarray:
    expected_divergence = (n_bins - 1) / (8 * math.log(2) * np.maximum(sample_sizes, 1))
    return distances**2 <= threshold**2 + noise_factor * expected_divergence


def _compare(
    words: Words,
    class_counts: np.ndarray,
    references: list[LanguageProfile],
    limits: QualityThresholds,
) -> tuple[dict, np.ndarray]:
    """Return each text's nearest language, its class and word distances, and whether both are within the thresholds."""
    if not references:
        null_distances = {
            name: pa.nulls(len(class_counts), pa.float64())
            for name in ("class_distance", "word_distance")
        }
        return {
            "nearest_lang": pa.nulls(len(class_counts), pa.string()),
            **null_distances,
        }, np.ones(len(class_counts), bool)
    vocab = {
        word: idx
        for idx, word in enumerate(
            {word: 0 for profile in references for word in profile.words}
        )
    }
    word_ids = (
        pc.index_in(_normalize_words(words), pa.array(vocab, pa.string()))
        .fill_null(len(vocab))
        .take(words.encoded.indices)
    )
    in_vocab = (word_ids := word_ids.to_numpy()) < len(vocab)
    text_ids = words.text_numbers[in_vocab]
    word_ids = word_ids[in_vocab]
    distances = []
    for reference in references:
        word_to_bin = np.full(len(vocab) + 1, len(reference.words))
        n_bins = len(reference.word_shares)
        word_to_bin[[vocab[word] for word in reference.words]] = np.arange(
            len(reference.words)
        )
        histograms = np.bincount(
            text_ids * n_bins + word_to_bin[word_ids],
            minlength=len(class_counts) * n_bins,
        ).reshape(-1, n_bins)
        histograms[:, -1] += words.counts - histograms.sum(axis=1)
        distances.append(
            [
                jensen_shannon(class_counts, reference.class_shares),
                jensen_shannon(histograms, reference.word_shares),
            ]
        )
    nearest_idx = np.square(distances).sum(axis=1).argmin(axis=0)
    class_dist, word_dist = np.array(distances)[
        nearest_idx, :, np.arange(len(class_counts))
    ].T
    n_word_bins = np.array([len(reference.word_shares) for reference in references])[
        nearest_idx
    ]
    within_limits = _is_within_threshold(
        class_dist,
        limits.class_distance,
        limits.chance_allowance,
        len(CLASSES),
        class_counts.sum(axis=1),
    )
    within_limits &= _is_within_threshold(
        word_dist,
        limits.word_distance,
        limits.chance_allowance,
        n_word_bins,
        words.counts,
    )
    is_blank = words.counts == 0
    langs = pa.array([reference.lang for reference in references], pa.string()).take(
        pa.array(nearest_idx, mask=is_blank)
    )
    distance_cols = {
        "class_distance": pa.array(class_dist, mask=is_blank),
        "word_distance": pa.array(word_dist, mask=is_blank),
    }
    return {"nearest_lang": langs, **distance_cols}, within_limits


def _score_batch(
    batch: pa.RecordBatch, references: list[LanguageProfile], limits: QualityThresholds
) -> dict:
    words = Words(batch["text"])
    texts = batch["text"].to_pylist()
    class_counts = _count_char_classes(texts)
    repeat_counts = _count_repeated_words(words)
    base_failed, (comparison_cols, within_limits) = _fails_base_rules(
        words, repeat_counts, limits
    ), _compare(words, class_counts, references, limits)
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "word_chars": class_counts.sum(axis=1) - class_counts[:, SPACE],
        "n_symbols": class_counts[:, SYMBOL],
        "n_dup_lines": np.fromiter(map(_count_duplicate_lines, texts), np.int64),
        "n_repeat_words": repeat_counts,
        "base_failed": base_failed,
        **comparison_cols,
        "kept": within_limits & ~base_failed,
    }


def score_documents(
    docs: DataFrame,
    references: list[LanguageProfile],
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute each row's counts, distances from the nearest profile and ``kept`` flag, without a shuffle.

    ``base_failed`` marks documents that are too short or have too many words in repeated trigrams.
    Each input row produces one output row, including duplicates and rows with a null id. Null or blank texts get zero
    counts and null distances, and are rejected. Cost is linear in text length. Ties go to the first profile. If
    ``references`` is empty, e.g. when every document in the corpus is ``base_failed``, only the base rules apply.
    """
    return map_slices(
        select_texts(docs),
        partial(_score_batch, references=references, limits=limits),
        QUALITY_METRICS_SCHEMA,
    )
