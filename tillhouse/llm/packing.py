"""Pack tokenised documents into fixed-length training sequences.

Documents are split only if they exceed the sequence length. The chunks are hash-partitioned into groups, and each group
is packed independently with first-fit decreasing. A tournament tree over each sequence's remaining capacity finds the
first one that fits a chunk in logarithmic time (Johnson, "Fast algorithms for bin packing", 1974).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tillhouse.llm.documents import select_texts
from tillhouse.llm.tasks import map_slices
from tillhouse.llm.vocabularies import broadcast_vocabulary
from tillhouse.llm.words import (
    WHITE_SPACE,
    WordCache,
    Words,
    as_binary,
    counts_to_offsets,
)

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
ID_TYPE = np.dtype("<u4")
# Number of low bits in a sequence id that hold its index within the group. The high bits hold the group id.
SEQUENCE_BITS = 32
WORDS_PER_CALL = 2_000


def first_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset within that bin. Items of equal length are placed in input order."""
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    # Leaves are bins; each internal node stores the maximum remaining capacity in its subtree.
    remaining = [capacity] * (2 * num_leaves)
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length, node = lengths[index], 1
        while node < num_leaves:
            node = 2 * node + (remaining[2 * node] < length)
        bins[index], offsets[index] = node - num_leaves, capacity - remaining[node]
        remaining[node] -= length
        while (node := node // 2) and remaining[node] != (
            child_max := max(remaining[2 * node], remaining[2 * node + 1])
        ):
            remaining[node] = child_max
    return bins, offsets


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
    ]
    return pa.array(ids, pa.list_(pa.uint32()))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    batches = (
        words[start : start + WORDS_PER_CALL]
        for start in range(0, len(words), WORDS_PER_CALL)
    )
    return pa.concat_arrays([_encode_each(tokenizer, batch) for batch in batches])


@lru_cache(maxsize=1)
def _make_encoder(
    definition: bytes,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts as a flat array of token ids plus per-text offsets.

    If the tokenizer splits on whitespace and discards it, a word's ids do not depend on context, so each worker
    encodes a distinct word once and caches the result. Otherwise, texts are encoded whole.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_ids, *pair_ids = _encode_each(
        tokenizer, pa.array(["a", *(f"a{space}a" for space in WHITE_SPACE)])
    ).to_pylist()
    cache = (
        WordCache(partial(_encode_words, tokenizer))
        if all(ids == 2 * word_ids for ids in pair_ids)
        else None
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if cache is None:
            ids = _encode_each(tokenizer, texts)
            offsets = np.arange(len(texts) + 1)
        else:
            words = Words(texts)
            ids, offsets = cache.look_up(words), words.bounds
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[offsets].astype(
            np.int64
        )

    return encode


def _tokenize_and_chunk(
    batch: pa.RecordBatch, definition: bytes, capacity: int, eos_id: int
) -> dict:
    ids, offsets = _make_encoder(definition)(batch["text"])
    ids = np.insert(ids, offsets[1:], eos_id).astype(ID_TYPE)
    doc_tokens = np.diff(offsets) + 1
    chunk_counts = -(-doc_tokens // capacity)
    rows = np.repeat(np.arange(len(batch)), chunk_counts)
    starts = (np.arange(len(rows)) - counts_to_offsets(chunk_counts)[rows]) * capacity
    lengths = np.minimum(doc_tokens[rows] - starts, capacity)
    return {
        "doc_id": batch["doc_id"].take(rows),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[rows],
        "ids": as_binary(ids, counts_to_offsets(lengths)),
    }


def _pack_group(chunks: pa.Table, capacity: int) -> pa.Table:
    # Sort by content so the result is deterministic even if a shuffle retry changes the row order.
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    bins, offsets = first_fit_decreasing(chunks["length"].to_pylist(), capacity)
    sequence_ids = (chunks["group"][0].as_py() << SEQUENCE_BITS) + bins
    return (
        chunks.drop_columns("group")
        .append_column("sequence_id", [sequence_ids])
        .append_column("offset", [offsets])
    )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    eos_id: int = 2,
    group_bytes: int = 8 * 1024**2,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document chunk.

    Each document is encoded with the given ``tokenizers`` file and terminated with ``eos_id``. Special-token strings
    in the input are treated as ordinary text. A chunk holds ``length`` of its document's ``doc_tokens`` tokens from
    position ``start``, as little-endian 32-bit ``ids``, and is placed at ``offset`` in ``sequence_id``. Each group
    holds about ``group_bytes`` of text regardless of corpus size or sources; ``seed`` controls group assignment.

    Every row is packed, including duplicates and rows with a null id. Only rows with the same id and text are
    guaranteed to share a group. A null or empty text yields just the EOS token. A long text is split into as many
    chunks as needed, but all its tokens must fit in one task's memory.
    """
    texts = select_texts(docs)
    # Add a per-row overhead so that many tiny texts produce more groups rather than larger ones.
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("bigint") + 64)).first()[0] or 1
    )
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    chunks = map_slices(
        texts,
        lambda batch: _tokenize_and_chunk(batch, definition.value, capacity, eos_id),
        PIECES_SCHEMA,
    )
    group = pmod(
        xxhash64(lit(seed), "doc_id", "start", "ids"),
        lit(math.ceil(total_bytes / group_bytes)),
    )
    groups = chunks.withColumn("group", group).groupBy("group")
    return groups.applyInArrow(
        lambda rows: _pack_group(rows, capacity),
        f"{PIECES_SCHEMA}, sequence_id bigint, offset bigint",
    )


def build_padded_sequences(
    chunks: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Assemble training sequences, each with its ``ids`` padded to ``capacity`` and the ``lengths`` of its chunks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("ids"),
            col("pieces.length").alias("lengths"),
        )
    )
