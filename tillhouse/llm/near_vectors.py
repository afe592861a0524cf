"""Near-duplicate embedding detection by collision counting on sorted projections, with exact verification.

Identical vectors are counted and deduplicated first. Distinct vectors are then assigned to LSH buckets by the signs of
separate random projections, with enough hash tables for a similar pair to share a bucket. The bucket count grows with
the input. Oversized buckets are split into blocks, and each task handles a tile (a pair of blocks): it sorts one
block's projections and searches a window around each vector of the other. A pair counts only in the first hash table
where it shares a bucket, so edge counts can be summed. Pairs are never shuffled: a task emits each vector's edge count
and a single edge to the smallest id in its connected component within the tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type

from tillhouse.llm.collisions import LshPartitioning, CollisionFilter
from tillhouse.llm.documents import stored
from tillhouse.llm.tasks import ship_library
from tillhouse.llm.vectors import as_matrix, is_finite
from tillhouse.llm.words import as_binary, counts_to_offsets, get_bytes_and_offsets
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import lookup

TILE_ROWS = 4096
QUERY_BATCH_SIZE = 256
# Number of hash tables shuffled at a time. Each batch's shuffle files are freed before the next batch starts.
HASH_TABLES_PER_BATCH = 3

BUCKETED_SCHEMA = (
    "fingerprint string, node bigint, copies bigint, vector binary, cells array<bigint>"
)
EDGE_COUNTS_SCHEMA = "fingerprint string, node bigint, links bigint, lowest bigint"


@dataclass(frozen=True)
class SearchConfig:
    """Search settings for a task. Projections are regenerated from the seed and consistent across vector dimensions."""

    cosine: float
    sieve: CollisionFilter
    cells: LshPartitioning
    seed: int
    component: np.dtype

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors @ np.random.default_rng([self.seed, 0]).standard_normal(
            (unit_vectors.shape[1], self.sieve.projections)
        )

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's LSH bucket in each hash table."""
        num_bits, num_tables = self.cells
        directions = np.random.default_rng([self.seed, 1]).standard_normal(
            (vectors.shape[1], num_tables * num_bits)
        )
        return (vectors @ directions > 0).reshape(
            len(vectors), num_tables, num_bits
        ) @ (1 << np.arange(num_bits))


def _serialize_vectors(vectors: pa.Array) -> pa.Array:
    """Serialise each vector to binary, which is much cheaper for Spark to transfer than an array."""
    return as_binary(
        vectors.flatten().to_numpy(),
        counts_to_offsets(vectors.value_lengths().to_numpy()),
    )


def _deserialize_vectors(serialized: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(serialized.combine_chunks())
    return as_matrix(
        pa.LargeListArray.from_arrays(offsets // dtype.itemsize, data.view(dtype))
    )


def _rescale_vectors(matrix: np.ndarray) -> np.ndarray:
    """Scale each vector to roughly unit length by a power of two. This is exact and prevents overflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], search: SearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        buckets = search.cells_of(_rescale_vectors(as_matrix(batch["embedding"])))
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * search.cells.deals
        serialized = batch.drop_columns(["embedding"]).append_column(
            "vector", _serialize_vectors(batch["embedding"])
        )
        yield serialized.append_column(
            "cells", pa.ListArray.from_arrays(offsets, buckets.ravel())
        )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into a union-find forest in place. ``roots`` maps each row to the smallest row in its component."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _drop_unpaired(
    pairs: np.ndarray, rows: np.ndarray, cols: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop rows and columns that have no pairs from the pair matrix and its index arrays."""
    row_mask = pairs.any(axis=1)
    col_mask = pairs.any(axis=0)
    return pairs[row_mask].compress(col_mask, axis=1), rows[row_mask], cols[col_mask]


def _count_tile_edges(table_id: int, tile: pa.Table, search: SearchConfig) -> pa.Table:
    """Count each vector's edges between the tile's two blocks, or within the block if there is only one."""
    tile = tile.sort_by([("node", "ascending"), ("fingerprint", "ascending")])
    vectors = _rescale_vectors(_deserialize_vectors(tile["vector"], search.component))
    buckets = as_matrix(tile["cells"])
    norms = np.linalg.norm(vectors, axis=1)
    copies = tile["copies"].to_numpy()
    blocks = tile["block"].to_numpy()
    queries, targets = (
        np.flatnonzero(blocks == block) for block in (blocks.min(), blocks.max())
    )
    projected = search.project(vectors / norms[:, None])
    candidate_bits = search.sieve.passing(projected[queries], projected[targets])

    edge_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        rows = queries[start : start + QUERY_BATCH_SIZE]
        pairs = np.unpackbits(
            candidate_bits[start : start + len(rows)], 1, len(targets), "little"
        ).view(bool)
        pairs, rows, cols = _drop_unpaired(
            np.triu(pairs, start + 1) if len(queries) == len(tile) else pairs,
            rows,
            targets,
        )
        for prior_id in range(table_id):
            pairs, rows, cols = _drop_unpaired(
                pairs & (buckets[rows, prior_id, None] != buckets[cols, prior_id]),
                rows,
                cols,
            )
        pairs &= (
            vectors[rows] @ vectors[cols].T / np.outer(norms[rows], norms[cols])
            >= search.cosine
        )
        edge_counts[rows] += pairs @ copies[cols]
        edge_counts[cols] += copies[rows] @ pairs
        left, right = np.nonzero(pairs & (roots[rows, None] != roots[cols]))
        _union_components(roots, rows[left], cols[right])
    result = tile.select(["fingerprint", "node"]).append_column(
        "links", pa.array(edge_counts)
    )
    return result.append_column("lowest", tile["node"].take(roots)).filter(
        edge_counts > 0
    )


def _count_hash_table_edges(
    bucketed: DataFrame, oversized: DataFrame, table_ids: range, search: SearchConfig
) -> DataFrame:
    tiled = bucketed.withColumn("deal", explode(lit(list(table_ids)))).withColumn(
        "cell", get("cells", "deal")
    )
    tiled = lookup(
        tiled, oversized, ["deal", "cell"], spread_by=["fingerprint"]
    ).fillna(1, ["blocks"])
    tiled = tiled.withColumn("block", pmod(xxhash64("fingerprint"), "blocks"))
    tiled = tiled.withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
    tiled = tiled.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    return tiled.groupBy("deal", "cell", "low", "high").applyInArrow(
        lambda key, tile: _count_tile_edges(key[0].as_py(), tile, search),
        EDGE_COUNTS_SCHEMA,
    )


def _count_edges(
    distinct: DataFrame, search: SearchConfig, tile_rows: int
) -> DataFrame:
    bucketed = stored(
        distinct.mapInArrow(partial(_assign_buckets, search=search), BUCKETED_SCHEMA)
    )
    by_bucket = bucketed.select(posexplode("cells").alias("deal", "cell")).groupBy(
        "deal", "cell"
    )
    oversized = stored(
        by_bucket.agg(ceil(count("*") / tile_rows).alias("blocks")).where(
            col("blocks") > 1
        )
    )
    table_ids = range(search.cells.deals)
    batches = (
        table_ids[start : start + HASH_TABLES_PER_BATCH]
        for start in table_ids[::HASH_TABLES_PER_BATCH]
    )
    return reduce(
        DataFrame.union,
        (
            stored(_count_hash_table_edges(bucketed, oversized, batch, search))
            for batch in batches
        ),
    )


def group_near_vectors(
    embeddings: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.999,
    projections: int = 32,
    tile_rows: int = TILE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if their ``embedding`` values have a cosine similarity of at least ``cosine``, computed in
    double precision, so there are no false positives. A pair at the threshold is found with probability ``recall``
    regardless of table size, closer pairs with much higher probability, and identical vectors always. ``component_id``
    is the smallest id in the row's connected component, and ``kept`` marks the component's representative.

    Vectors that are null, empty or zero, or contain null or non-finite elements, have no links. A row with a null id
    has no links or component, and is kept. Duplicate rows link to each other, and rows with the same id share a
    component. Shorter vectors are treated as zero-padded. No other columns are read, and empty input gives an empty
    result. Each task holds about twice ``tile_rows`` vectors. Exact link counts take time quadratic in the size of a
    cluster of non-identical near duplicates, distributed across many tasks.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError("the cosine must lie in (0, 1] and the recall in (0, 1)")
    ship_library(embeddings.sparkSession)
    vector = col("embedding")
    vec_id = col("vec_id")
    is_valid = (
        vec_id.isNotNull()
        & is_finite(vector)
        & ((array_min(vector) != 0) | (array_max(vector) != 0))
    )
    fingerprint = when(
        is_valid,
        concat_ws(":", *(F.hex(xxhash64(lit(salt), vector)) for salt in range(2))),
    )
    rows = embeddings.select(
        vec_id.cast("bigint"), vector, fingerprint.alias("fingerprint")
    )
    distinct = (
        rows.dropna()
        .groupBy("fingerprint")
        .agg(F.min(vec_id), count("*"), first(vector))
    )
    distinct = stored(distinct.toDF("fingerprint", "node", "copies", "embedding"))

    miss_rate = (1 - recall) / 2
    collision_filter = CollisionFilter.calibrated(cosine, projections, miss_rate)
    partitioning = LshPartitioning.calibrated(
        cosine, distinct.count(), tile_rows, miss_rate
    )
    dtype = np.dtype(
        to_arrow_type(
            distinct.schema["embedding"].dataType.elementType
        ).to_pandas_dtype()
    )
    edge_counts = _count_edges(
        distinct,
        SearchConfig(cosine, collision_filter, partitioning, seed, dtype),
        tile_rows,
    )
    degrees = edge_counts.select("fingerprint", "links").union(
        distinct.select("fingerprint", col("copies") - 1)
    )
    degrees = (
        degrees.where(col("links") > 0)
        .groupBy("fingerprint")
        .agg(F.sum("links").alias("n_links"))
    )
    linked_nodes = stored(
        degrees.join(distinct.select("fingerprint", "node"), "fingerprint")
    )

    rows = stored(rows.select(vec_id, "fingerprint"))
    rows = stored(
        lookup(rows, linked_nodes, "fingerprint", spread_by=["vec_id"]).drop(
            "fingerprint"
        )
    )
    components = find_connected_components(
        edge_counts.select("node", "lowest").union(rows.select(vec_id, "node"))
    )
    rows = rows.join(components.toDF("vec_id", "smallest"), "vec_id", "left")
    return rows.select(
        vec_id,
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("smallest", vec_id).alias("component_id"),
        col("smallest").isNull().alias("kept"),
    )
