"""Build word shingle sets from texts and count the shingles unique to each set.

A shingle is identified by a 64-bit hash of its words, and a set by a 128-bit digest of its shingles.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tillhouse.llm.tasks import map_slices
from tillhouse.llm.words import (
    STEP,
    Words,
    as_binary,
    counts_to_offsets,
    get_bytes_and_offsets,
    mix64,
    segment_sums,
)

DIGEST_COLUMNS = ("digest_high", "digest_low")
SHINGLES_PER_BUCKET = 2_000_000
PACKED_BUCKET_SCHEMA = "bucket bigint, values binary, holders binary"
# Sentinel owner for a shingle that appears in more than one distinct set.
MULTIPLE_OWNERS = 0


def build_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles in one flat array, along with the per-text offsets.

    ASCII letters are lowercased. A text with at least one but fewer than ``size`` words yields a single shingle.
    """
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes.copy()
    for shift in range(1, size):
        extended = hashes[:-shift] * STEP + words.hashes[shift:]
        np.copyto(hashes[:-shift], extended, where=words.remaining[:-shift] > shift)
    is_shingle_start = words.remaining >= size
    is_shingle_start[words.bounds[:-1][words.counts > 0]] = True
    shingles = mix64(hashes[is_shingle_start])
    offsets = counts_to_offsets(segment_sums(is_shingle_start, words.bounds))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][words.counts > 0]] = True
    return shingles[is_first], counts_to_offsets(segment_sums(is_first, offsets))


def _compute_digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    digests = b"".join(
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    )
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()


def _summarize_batch(batch: pa.RecordBatch, size: int) -> dict:
    shingles, offsets = build_shingle_sets(batch["text"], size)
    keys = {name: batch[name] for name in ("doc_id", "fingerprint")}
    return {
        **keys,
        "n_shingles": np.diff(offsets),
        **dict(zip(DIGEST_COLUMNS, _compute_digests(shingles, offsets))),
    }


def summarize_shingle_sets(texts: DataFrame, size: int) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint`` with the size and digest of its shingle set."""
    schema = "doc_id bigint, fingerprint bigint, n_shingles bigint, digest_high bigint, digest_low bigint"
    return map_slices(texts, partial(_summarize_batch, size=size), schema)


def _find_unique_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, and the key's unique owner or ``MULTIPLE_OWNERS``."""
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    owners = owners[sort_order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    key_owners = owners[is_first]
    has_other_owner = ~is_first[1:] & (owners[1:] != owners[:-1])
    key_owners[np.cumsum(is_first)[1:][has_other_owner] - 1] = MULTIPLE_OWNERS
    return sort_order[is_first], key_owners


def _pack_buckets(buckets: np.ndarray, values: np.ndarray, owners: np.ndarray) -> dict:
    """Pack 32-bit values (keys or counts) and their owners into binary arrays, one row per bucket."""
    sort_order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    return {
        "bucket": bucket_ids.astype(np.int64),
        "values": as_binary(
            values[sort_order].astype(np.uint32), counts_to_offsets(sizes)
        ),
        "holders": as_binary(owners[sort_order], counts_to_offsets(sizes)),
    }


def _unpack_buckets(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, owners = (
        get_bytes_and_offsets(parcels[name].combine_chunks())[0]
        for name in ("values", "holders")
    )
    return values.view(np.uint32), owners.view(np.int64)


def _bucket_shingles(batch: pa.RecordBatch, size: int, buckets: int) -> dict:
    shingles, offsets = build_shingle_sets(batch["text"], size)
    owners = np.repeat(_compute_digests(shingles, offsets)[0], np.diff(offsets))
    indices, key_owners = _find_unique_owners(shingles, owners)
    owners[indices] = key_owners
    # Restore text order so that equal owners are contiguous and compress well in the shuffle.
    indices.sort()
    return _pack_buckets(
        (shingles[indices] >> 32) % buckets, shingles[indices], owners[indices]
    )


def _bucket_unique_counts(parcels: pa.Table, buckets: int) -> pa.Table:
    _, key_owners = _find_unique_owners(*_unpack_buckets(parcels))
    owners, counts = np.unique(
        key_owners[key_owners != MULTIPLE_OWNERS], return_counts=True
    )
    return pa.table(_pack_buckets(owners % buckets, counts, owners))


def _sum_unique_counts(parcels: pa.Table) -> pa.Table:
    counts, owners = _unpack_buckets(parcels)
    owners, owner_indices = np.unique(owners, return_inverse=True)
    return pa.table(
        {
            DIGEST_COLUMNS[0]: owners,
            "unshared": np.bincount(owner_indices, counts).astype(np.int64),
        }
    )


def count_unshared_shingles(
    texts: DataFrame, size: int, total_shingles: int
) -> DataFrame:
    """Count the shingles unique to each set in the corpus, keyed by ``digest_high``. Sets with none are omitted.

    Each slice deduplicates its shingles and packs them into one row per bucket before the shuffle, so a passage shared
    by most documents does not cause skew. Within a bucket, a shingle is identified by another 32 bits of its hash.
    About one in 2,000 collides and is treated as shared, which can only lower the result. The partial counts are also
    packed for their shuffle, because each bucket produces a count for nearly every set.
    """
    buckets = max(1, math.ceil(total_shingles / SHINGLES_PER_BUCKET))
    shingles = map_slices(
        texts.select("text"),
        partial(_bucket_shingles, size=size, buckets=buckets),
        PACKED_BUCKET_SCHEMA,
    )
    counts = shingles.groupBy("bucket").applyInArrow(
        lambda parcels: _bucket_unique_counts(parcels, buckets), PACKED_BUCKET_SCHEMA
    )
    return counts.groupBy("bucket").applyInArrow(
        _sum_unique_counts, f"{DIGEST_COLUMNS[0]} bigint, unshared bigint"
    )
