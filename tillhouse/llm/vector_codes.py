"""Compress vectors to one byte per subvector with product quantisation (Jégou, Douze and Schmid, 2011).

Components are converted to integers, so results are exact and independent of partitioning. Each task indexes a block
of vectors with one ball tree per subspace. The trees are materialised once and are the only data each k-means iteration
reads; only a count and a sum per centroid and task are shuffled. The codebooks are trained on every row, and the same
trees are then reused to encode those rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, size
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tillhouse.llm.ball_tree import BallTree, squared_norms
from tillhouse.llm.documents import stored
from tillhouse.llm.tasks import ship_library
from tillhouse.llm.vectors import as_matrix, is_finite
from tillhouse.llm.words import as_binary
from tillhouse.sources.scratch import own_scratch

# Maximum number of vector components that a task holds in memory at once.
BLOCK_COMPONENTS = 2**21
MAX_CODEBOOK_ENTRIES = 256


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) by subspace, code and component. A value x is stored as ``floor(scale * x)``."""

    entries: np.ndarray
    scale: int

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Hash all components in order, to identify the codebooks that a table was encoded with."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def parts_of(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Split vectors into scaled integer subvectors, indexed by subspace, vector and component."""
        matrix = as_matrix(vectors, self.width)
        if np.abs(matrix).max(initial=0) >= math.sqrt(2**61 / self.width) / self.scale:
            raise ValueError(
                f"at a scale of {self.scale} the squared distances overflow 64 bits; choose a smaller one"
            )
        scaled = np.floor(matrix * self.scale).astype(np.int64)
        return scaled.reshape(
            len(matrix), len(self.entries), self.entries.shape[2]
        ).transpose(1, 0, 2)

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct an approximate vector from its code."""
        return (
            self.entries[np.arange(len(self.entries)), list(code)].ravel() / self.scale
        )


class Block(NamedTuple):
    """A batch of ``rows`` without embeddings, a ball tree per subspace, and the rows' tree positions (``places``)."""

    rows: pa.RecordBatch
    trees: tuple[BallTree, ...]
    places: np.ndarray

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> Block:
        rows = pa.RecordBatch.from_struct_array(row["rows"].values)
        trees = row["trees"].as_py()
        positions = np.frombuffer(
            row["places"].as_py(), np.min_scalar_type(len(rows))
        ).reshape(len(trees), -1)
        return cls(rows, tuple(map(BallTree.from_bytes, trees)), positions)

    def as_row(self) -> pa.RecordBatch:
        rows = pa.ListArray.from_arrays(
            [0, len(self.rows)], self.rows.to_struct_array()
        )
        positions = self.places.astype(np.min_scalar_type(len(self.rows))).tobytes()
        return pa.record_batch(
            {
                "rows": rows,
                "trees": [[tree.to_bytes() for tree in self.trees]],
                "places": [positions],
            }
        )

    def coded(self, codebooks: Codebooks) -> pa.RecordBatch:
        codes = np.empty(self.places.shape[::-1], np.uint8)
        errors = np.zeros(len(self.rows), np.int64)
        for subspace, (tree, positions, centroids) in enumerate(
            zip(self.trees, self.places, codebooks.entries)
        ):
            nearest = tree.nearest(centroids)
            codes[:, subspace] = nearest[positions]
            errors += squared_norms(tree.points - centroids[nearest])[positions]
        packed = as_binary(codes.ravel(), np.arange(len(codes) + 1) * len(self.trees))
        return self.rows.append_column("code", packed).append_column(
            "error", pa.array(errors)
        )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[Block]:
    rows_per_block = max(BLOCK_COMPONENTS // codebooks.width, 1)
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            rows = batch.slice(start, rows_per_block)
            trees, positions = zip(
                *map(BallTree.build, codebooks.parts_of(rows["embedding"]))
            )
            yield Block(rows.drop_columns(["embedding"]), trees, np.stack(positions))


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch], entries: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's count and sum of assigned subvectors per centroid component, keyed by flat index."""
    counts = np.zeros_like(entries)
    sums = np.zeros_like(entries)
    for trees in (trees for batch in batches for trees in batch["trees"]):
        for subspace, tree in enumerate(trees.as_py()):
            tree_counts, tree_sums = BallTree.from_bytes(tree).totals(entries[subspace])
            counts[subspace] += tree_counts[:, None]
            sums[subspace] += tree_sums
    used_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {
            "place": used_indices,
            "count": counts.ravel()[used_indices],
            "sum": sums.ravel()[used_indices],
        }
    )


def _update_centroids(trees: DataFrame, entries: np.ndarray) -> np.ndarray:
    totals = trees.mapInArrow(
        partial(_compute_partial_sums, entries=entries),
        "place bigint, count bigint, sum bigint",
    )
    totals = totals.groupBy("place").agg(
        F.sum("count"), F.sum(col("sum").cast("decimal(28,0)"))
    )
    new_centroids = entries.copy()
    for flat_index, count, total in totals.collect():
        new_centroids.flat[flat_index] = int(total) // count
    return new_centroids


def _encode_stored_blocks(
    batches: Iterator[pa.RecordBatch], codebooks: Codebooks
) -> Iterator[pa.RecordBatch]:
    return (
        Block.from_row(row).coded(codebooks)
        for batch in batches
        for row in batch.to_struct_array()
    )


def _filter_valid_embeddings(
    embeddings: DataFrame, *passthrough_cols: str
) -> DataFrame:
    ship_library(embeddings.sparkSession)
    return embeddings.select("vec_id", *passthrough_cols, "embedding").where(
        is_finite(col("embedding"))
    )


def _encoded_schema(vectors: DataFrame) -> StructType:
    code_fields = [StructField("code", BinaryType()), StructField("error", LongType())]
    return StructType([*vectors.drop("embedding").schema.toNullable(), *code_fields])


def compress(
    embeddings: DataFrame,
    *passthrough_cols: str,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> tuple[Codebooks, DataFrame]:
    """Train codebooks and return them with the encoded rows, in the same format as ``encode``.

    Each ``embedding`` is split into ``parts`` contiguous subvectors of equal length, with one codebook per subspace.
    Centroids are initialised from the first ``entries`` rows ordered by ``vec_id`` (nulls last), then by vector. Fewer
    rows give fewer centroids, and empty input gives none. Each of the ``rounds`` k-means iterations sets a centroid to
    the floored mean of its assigned subvectors; centroids of empty clusters are unchanged.

    Null vectors and vectors with a null or non-finite component are dropped; duplicate rows count every time. Vectors
    are zero-padded to the maximum length, rounded up to a multiple of ``parts``. Time and memory are linear in that
    length.
    """
    if not 0 < entries <= MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"a code has one byte per part, so a codebook has 1 to {MAX_CODEBOOK_ENTRIES} entries"
        )
    vectors = _filter_valid_embeddings(embeddings, *passthrough_cols)
    max_length = vectors.agg(F.max(size("embedding"))).first()[0] or 1
    empty_codebooks = Codebooks(
        np.zeros((parts, 0, math.ceil(max_length / parts)), np.int64), scale
    )
    seed_rows = (
        vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .select("embedding")
        .toArrow()
    )
    centroids = np.ascontiguousarray(empty_codebooks.parts_of(seed_rows["embedding"]))

    schema = StructType().add(
        "rows", ArrayType(vectors.drop("embedding").schema.toNullable())
    )
    schema = schema.add("trees", ArrayType(BinaryType())).add("places", BinaryType())
    blocks = stored(
        vectors.mapInArrow(
            lambda batches: map(Block.as_row, _build_blocks(batches, empty_codebooks)),
            schema,
        )
    )
    for _ in range(rounds):
        centroids = _update_centroids(blocks.select("trees"), centroids)
    codebooks = replace(empty_codebooks, entries=centroids)
    return codebooks, blocks.mapInArrow(
        partial(_encode_stored_blocks, codebooks=codebooks), _encoded_schema(vectors)
    )


def fit_codebooks(
    embeddings: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train codebooks as in ``compress``, for use with ``encode`` on other tables. The ball trees are discarded."""
    with own_scratch(embeddings.sparkSession):
        return compress(
            embeddings, parts=parts, entries=entries, rounds=rounds, scale=scale
        )[0]


def encode(
    embeddings: DataFrame, codebooks: Codebooks, *passthrough_cols: str
) -> DataFrame:
    """Encode embeddings without a shuffle, returning ``vec_id``, any ``passthrough_cols``, ``code`` and ``error``.

    The code has one byte per subvector: the index of the nearest centroid, or the lowest such index on a tie. The error
    is the squared distance to those centroids in scaled integer units. Null vectors and vectors with a null or
    non-finite component are dropped. Every other row produces one output row, including duplicates and rows with a null
    id. No other columns are read.
    """
    vectors = _filter_valid_embeddings(embeddings, *passthrough_cols)
    return vectors.mapInArrow(
        lambda batches: (
            block.coded(codebooks) for block in _build_blocks(batches, codebooks)
        ),
        _encoded_schema(vectors),
    )
