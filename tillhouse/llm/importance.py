"""Document selection by importance resampling (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023).

Two generative bag-of-hashed-n-grams models are fitted: a target model on documents labelled good, and a raw model on
the whole corpus. A document's weight is its likelihood ratio, tempered so that length alone does not drive selection:
for a document of n words, the log ratio is divided by ``1 + n / example_words``. Adding Gumbel noise to the log weights
and taking the top k samples k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc_nulls_last,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillhouse.llm.documents import fingerprint, stored, select_texts, text_or_empty
from tillhouse.llm.tasks import slice_batches, ship_library
from tillhouse.llm.words import STEP, Words, mix64, segment_sums
from tillhouse.operators.ordering import add_running_totals

BUCKET_BITS = 14
# Smooth the target model toward the raw model with a prior worth this many raw n-grams per bucket.
SMOOTHING = 5
EXAMPLE_WORDS = 128
# Hold out one in this many good documents from the target model, to measure how unseen good text scores.
CALIBRATION_PARTS = 4
# With no bad examples, the threshold is this many interquartile ranges below the first quartile of the good ones.
IQR_MULTIPLIER = 3

_MAX_SHAPE_LENGTH = 12
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
for _first, _last in (b"az", b"AZ", b"09", b"\x80\xff"):
    _BYTE_CLASS[_first : _last + 1] = _first


def _word_shapes(words: Words) -> np.ndarray:
    """Hash each word's length, its first, middle and last byte classes, and whether it repeats the previous word."""
    is_repeat = np.zeros(len(words.starts), np.uint64)
    is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.remaining[:-1] > 1)
    shapes = (
        np.minimum(words.lengths, _MAX_SHAPE_LENGTH).astype(np.uint64) << 1 | is_repeat
    )
    for offsets in (
        words.starts,
        words.starts + words.lengths // 2,
        words.starts + words.lengths - 1,
    ):
        shapes = shapes << 8 | _BYTE_CLASS[words.data[offsets]]
    return mix64(shapes)


def _ngram_buckets(words: Words) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the unigram and bigram starting at each word, for both words and word shapes."""
    for tokens in (words.hashes, _word_shapes(words)):
        next_tokens = np.where(words.remaining > 1, np.roll(tokens, -1), 0)
        for hashes in (tokens, mix64(tokens * STEP + next_tokens)):
            yield (hashes >> 64 - BUCKET_BITS).astype(np.intp)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in slice_batches(batches, "text"):
        words = Words(batch["text"])
        in_target = np.repeat(
            batch["in_target"].to_numpy(zero_copy_only=False), words.counts
        )
        for buckets in _ngram_buckets(words):
            raw_counts += np.bincount(buckets, minlength=len(raw_counts))
            target_counts += np.bincount(buckets[in_target], minlength=len(raw_counts))
    seen_buckets = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "raw": raw_counts[seen_buckets],
            "target": target_counts[seen_buckets],
        }
    )


def fit_log_ratios(texts: DataFrame) -> np.ndarray:
    """Estimate each bucket's log probability ratio between the ``in_target`` rows and all rows."""
    ship_library(texts.sparkSession)
    counts = texts.select("text", "in_target").mapInArrow(
        _count_ngrams, "bucket bigint, raw bigint, target bigint"
    )
    counts = (
        counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    buckets, raw, target = (column.to_numpy() for column in counts.columns)
    raw = raw / raw.sum()
    prior = SMOOTHING * len(buckets)
    log_ratios = np.zeros(1 << BUCKET_BITS)
    log_ratios[buckets] = np.log((target / raw + prior) / (target.sum() + prior))
    return log_ratios


def _log_weight(text: Column, log_ratios: np.ndarray, example_words: float) -> Column:
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        sums = segment_sums(
            sum(log_ratios[buckets] for buckets in _ngram_buckets(words)), words.bounds
        )
        return pa.array(
            sums / (1 + words.counts / example_words), mask=words.counts == 0
        )

    @arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [compute_log_weights(batch["text"]) for batch in batches]
        )

    return log_weight(text)


def _gumbel_noise(text_fingerprint: Column, seed: int) -> Column:
    """Return Gumbel noise that is deterministic per document, so task retries and later passes get the same value."""
    bits = shiftrightunsigned(
        xxhash64(lit(seed), col("doc_id").cast("bigint"), text_fingerprint), 12
    )
    return -log(-log((bits + 0.5) / 2**52))


def find_best_threshold(log_weights: np.ndarray, is_good: np.ndarray) -> float:
    """Return the midpoint between adjacent log weights that separates good from bad examples with the fewest errors.

    If all examples are good, return their lower IQR outlier fence. If there are no good examples or fewer than two
    distinct weights, return negative infinity so that everything passes.
    """
    unique_weights, inverse = np.unique(log_weights, return_inverse=True)
    if not is_good.any() or len(unique_weights) < 2:
        return -math.inf
    if is_good.all():
        q1, q3 = np.quantile(log_weights, [0.25, 0.75])
        return float(q1 - IQR_MULTIPLIER * (q3 - q1))
    errors = np.cumsum(np.bincount(inverse, np.where(is_good, 1, -1)))[:-1]
    return float(unique_weights[errors.argmin() :][:2].mean())


def _resample(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None,
    label_limit: int,
    example_words: float,
    seed: int,
) -> tuple[DataFrame, Column]:
    """Return the ranked documents and an expression that computes the sampling key for a row of ``docs``."""
    labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_good"))
    )
    is_calibration = ~col("is_good") | (
        pmod(xxhash64(lit("calibration"), "doc_id"), lit(CALIBRATION_PARTS)) == 0
    )
    labels = (
        labels.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(label_limit)
        .withColumn("in_target", ~is_calibration)
    )
    labels = broadcast(stored(labels))

    texts = select_texts(docs, fingerprint(col("text")).alias("fingerprint"))
    log_ratios = fit_log_ratios(
        texts.join(labels, "doc_id", "left").fillna(False, ["in_target"])
    )
    log_weight = _log_weight(text_or_empty(), log_ratios, example_words)
    weights = stored(
        texts.select("doc_id", "fingerprint", log_weight.alias("log_weight"))
    )
    if size is None:
        examples = (
            weights.join(labels, "doc_id")
            .where(~col("in_target"))
            .dropna()
            .groupBy("doc_id", "is_good")
        )
        examples = examples.agg(F.min("log_weight").alias("log_weight")).toArrow()
        threshold = find_best_threshold(
            examples["log_weight"].to_numpy(), examples["is_good"].to_numpy()
        )
        size = weights.where(col("log_weight") >= threshold).count()

    keyed_df = weights.withColumn(
        "key", col("log_weight") + _gumbel_noise(col("fingerprint"), seed)
    )
    # Duplicate rows share a key and are kept or dropped together, but each counts toward the sample size.
    keyed_df = keyed_df.groupBy("doc_id", "fingerprint", "log_weight", "key").agg(
        count("*").alias("rows")
    )
    ranked_df = add_running_totals(
        keyed_df,
        [desc_nulls_last("key"), "doc_id", "fingerprint"],
        {"so_far": col("rows")},
    )
    in_sample = (col("so_far") - col("rows") < size) & col("key").isNotNull()
    return ranked_df.withColumn("kept", in_sample), log_weight + _gumbel_noise(
        fingerprint(col("text")), seed
    )


def resample(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    label_limit: int = 100_000,
    example_words: float = EXAMPLE_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``doc_id``, ``log_weight``, Gumbel ``key`` and a ``kept`` flag for the top ``size`` rows.

    ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1. Up to ``label_limit`` labels, sampled by hash, are used.
    The raw model and the ranking cover all documents. ``size`` defaults to the number of rows that reach the threshold
    from ``find_best_threshold`` on labels held out from the target model, so the sample acts as a quality filter.

    Null labels are ignored, and conflicting labels resolve to the lowest quality. With no good labels, all weights are
    1 and every text containing words is kept by default. Texts with no words have a null weight and are never kept.
    Cost is linear in text length. Rows are deduplicated on id and text, and ties on ``key`` go to the smaller id.
    """
    ranked_df, _ = _resample(docs, labels, size, label_limit, example_words, seed)
    return ranked_df.select("doc_id", "log_weight", "key", "kept")


def filter_to_sample(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    label_limit: int = 100_000,
    example_words: float = EXAMPLE_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Filter ``docs`` to the rows selected by ``resample``, preserving all columns and duplicates.

    Each row's key is recomputed and compared with the sample cutoff, so text is never shuffled at any sample size.
    """
    ranked_df, key = _resample(docs, labels, size, label_limit, example_words, seed)
    sampled_key, rejected_key = (
        when(col("kept") == in_sample, col("key")) for in_sample in (True, False)
    )
    min_sampled, max_rejected = ranked_df.agg(
        F.min(sampled_key), F.max(rejected_key)
    ).first()
    if min_sampled is None:
        return docs.limit(0)
    # Put the cutoff midway between the sampled and rejected keys to guard against floating-point rounding.
    return docs.where(
        key
        >= (
            min_sampled - 1
            if max_rejected is None
            else (min_sampled + max_rejected) / 2
        )
    )
