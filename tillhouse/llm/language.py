"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample of labelled texts, using truncated backpropagation over randomly positioned
windows. At inference, it reads the full text in both directions, classifies every byte, and mean-pools the results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    xxhash64,
)

from tillhouse.llm.documents import stored, select_texts, text_or_empty
from tillhouse.llm.gru import PADDING, SEGMENT_BYTES, Adam, BidirectionalGRU
from tillhouse.llm.tasks import map_slices
from tillhouse.llm.words import counts_to_offsets, get_bytes_and_offsets
from tillhouse.sources.scratch import create_small_dataframe

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_BYTES, WINDOWS_PER_STEP = 64, 96
LEARNING_RATE = 0.03
OVERSAMPLING_MARGIN = 20
# Fraction of windows initialised with another text's hidden state, so the network learns to handle language switches.
STATE_CARRYOVER_RATE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its language labels and per-language sample counts. Empty if there was no training data."""

    languages: tuple[str, ...] = ()
    network: BidirectionalGRU | None = None
    sampled: tuple[int, ...] = ()


def _allocate_quotas(counts: list[int], size: int) -> list[int]:
    """Split ``size`` evenly across strata with ascending ``counts``, redistributing unused quota to larger strata."""
    quotas = []
    for index, count in enumerate(counts):
        quotas.append(min(count, size // (len(counts) - index)))
        size -= quotas[-1]
    return quotas


def _stratified_sample(texts: DataFrame, size: int) -> pa.Table:
    """Sample up to ``size`` distinct texts, stratified by language, as sorted (``lang``, ``draw``) keys."""
    distinct = stored(texts.select("lang", "draw").distinct())
    counts = (
        distinct.groupBy("lang").count().orderBy(desc("count"), "lang").take(size)[::-1]
    )
    quotas = dict(
        zip(
            (lang for lang, _ in counts),
            _allocate_quotas([count for _, count in counts], size),
        )
    )
    targets = [
        (lang, count, 2 * quotas[lang] + OVERSAMPLING_MARGIN) for lang, count in counts
    ]
    targets = create_small_dataframe(
        texts.sparkSession, targets, "lang string, count bigint, wanted bigint"
    )
    # Safe to collect: even the largest language is downsampled to a small multiple of its quota, and rows hold no text.
    rows = distinct.join(broadcast(targets), "lang").where(
        pmod("draw", "count") < col("wanted")
    )
    by_lang = groupby(
        sorted(rows.select("lang", "draw").collect()), lambda row: row.lang
    )
    return pa.Table.from_pylist(
        [row.asDict() for lang, group in by_lang for row in islice(group, quotas[lang])]
    )


def _sample_byte_windows(texts: DataFrame, keys: pa.Table) -> np.ndarray:
    """Return one random byte window per (``lang``, ``draw``) row of ``keys``. Full texts stay on the executors."""
    keys_df = texts.sparkSession.createDataFrame(
        keys.append_column("number", pa.array(np.arange(len(keys))))
    )
    sampled = texts.join(
        broadcast(keys_df.drop("number").distinct()), ["lang", "draw"], "left_semi"
    )
    data = col("text").cast("binary")
    start = pmod(
        xxhash64("draw", "number"), greatest(length(data) - WINDOW_BYTES // 2, lit(1))
    ).cast("int")
    rows = sampled.dropDuplicates(["lang", "draw"]).join(
        broadcast(keys_df), ["lang", "draw"]
    )
    rows = (
        rows.select("number", data.substr(start + 1, lit(WINDOW_BYTES)).alias("window"))
        .toArrow()
        .sort_by("number")
    )
    window_data, offsets = get_bytes_and_offsets(rows["window"].combine_chunks())
    windows = np.full((len(rows), WINDOW_BYTES), PADDING)
    windows[np.arange(WINDOW_BYTES) < np.diff(offsets)[:, None]] = window_data
    return windows


def train_language_model(
    labelled: DataFrame,
    sample_size: int = 20_000,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on at most ``sample_size`` distinct (``text``, ``lang``) rows. No other limit applies to the sample.

    Rows with a null language or no letters are ignored, and duplicates count once. The sample is split evenly across
    languages where the data allows, and batches sample languages uniformly to offset class imbalance. Training windows
    can come from any position in a text, whatever its length. Training is deterministic for the same input rows.
    """
    texts = labelled.select(
        col("lang").cast("string"), "text", xxhash64(lit(seed), "text").alias("draw")
    )
    texts = texts.where(col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN))
    if not len(sample := _stratified_sample(texts, sample_size)):
        return LanguageModel()
    languages, counts = np.unique(sample["lang"].to_numpy(), return_counts=True)
    rng = np.random.default_rng(seed)
    labels = rng.integers(len(languages), size=(steps, WINDOWS_PER_STEP))
    rows = counts_to_offsets(counts)[labels] + rng.integers(counts[labels])
    windows = _sample_byte_windows(texts, sample.take(rows.ravel())).reshape(
        steps, WINDOWS_PER_STEP, WINDOW_BYTES
    )

    network = BidirectionalGRU.random(hidden_size, len(languages), rng)
    states = 0.0
    optimizer = Adam(network)
    for step in range(steps):
        initial_states = states * (rng.random(WINDOWS_PER_STEP) < STATE_CARRYOVER_RATE)
        _, gradients, states = network.gradients(
            windows[step].T, labels[step], initial_states
        )
        optimizer.step(gradients, LEARNING_RATE * (1 - step / steps))
    return LanguageModel(tuple(languages), network, tuple(counts.tolist()))


def pooled_probabilities(network: BidirectionalGRU, texts: pa.Array) -> np.ndarray:
    """Mean-pool per-byte probabilities into a (texts, labels) matrix. Empty texts get all zeros."""
    (data, offsets), bytes_processed = get_bytes_and_offsets(texts), 0
    sums = np.zeros((len(texts), len(network.bias)))
    for chunk in network.label(data, offsets):
        chunk_offsets = np.clip(offsets - bytes_processed, 0, len(chunk))
        text_indices = np.flatnonzero(np.diff(chunk_offsets))
        sums[text_indices] += np.add.reduceat(
            chunk, chunk_offsets[text_indices], dtype=float
        )
        bytes_processed += len(chunk)
    return sums / np.maximum(np.diff(offsets), 1)[:, None]


def _predict(batch: pa.RecordBatch, model: LanguageModel) -> dict:
    labels = np.full(len(batch), len(model.languages))
    scores = np.zeros(len(batch))
    if model.network is not None:
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        pooled = pooled_probabilities(
            model.network, batch["text"].filter(batch["has_letter"])
        )
        labels[has_letter], scores[has_letter] = pooled.argmax(axis=1), np.minimum(
            pooled.max(axis=1), 1
        )
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(labels),
        "score": scores,
    }


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, most likely language (``lang_pred``) and its pooled probability (``score``).

    Predictions use only the text and need no shuffle. The result is 'und' with a score of 0 if the text is null or has
    no letters, or if the model is empty. Ties go to the language that sorts first. Every input row produces one output
    row, including duplicates and rows with a null id. Cost is linear in text length.
    """
    texts = select_texts(
        docs, text_or_empty().rlike(LETTER_PATTERN).alias("has_letter")
    )
    schema = "doc_id bigint, lang_pred string, score double"
    return map_slices(
        texts, partial(_predict, model=model), schema, limit=SEGMENT_BYTES * 3 // 4
    )
