"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Documents with identical sets collapse into one node. Sets with too many unshared shingles to match are pruned.
2. Each remaining node keeps the rarest PartEnum signatures that still guarantee a shared one. A signature assigns the
   node to the neighbourhood of the most typical node with that signature, so any two similar nodes share a
   neighbourhood.
3. Neighbourhoods are verified exactly, in blocks of bounded size. Oversized neighbourhoods are first split on the
   features that distinguish their members; see ``verification``.

Candidate pairs are never materialized, and no task processes more than two blocks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    min_by,
    struct,
    to_json,
)

from tillhouse.llm.documents import fingerprint, join_documents, stored, select_texts
from tillhouse.llm.partenum import PartEnum
from tillhouse.llm.shingles import (
    DIGEST_COLUMNS,
    summarize_shingle_sets,
    build_shingle_sets,
    count_unshared_shingles,
)
from tillhouse.llm.tasks import map_slices
from tillhouse.llm.verification import Verifier
from tillhouse.llm.words import as_binary, get_bytes_and_offsets
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import add_row_numbers

DOCUMENT_COLUMNS = ("doc_id", "fingerprint")


def _shingle_batch(batch: pa.RecordBatch, size: int) -> dict:
    return {
        "node": batch["node"],
        "shingles": as_binary(*build_shingle_sets(batch["text"], size)),
    }


def _compute_signatures(batch: pa.RecordBatch, scheme: PartEnum) -> dict:
    data, offsets = get_bytes_and_offsets(batch["shingles"])
    columns = scheme.signatures(data.view(np.uint64), offsets // 8)
    return {"node": batch["node"].take(columns.pop("set")), **columns}


def _document_sort_key() -> Column:
    """Return a sort key that orders documents by ascending id, nulls last."""
    return struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_COLUMNS)


class JaccardJoin:
    """Match documents whose sets of ``shingle_words``-word shingles meet the scheme's similarity threshold.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than ``shingle_words`` yields one
    shingle. Null or blank text has an empty set and matches nothing. Results are exact except for hash collisions.

    A document is identified by its id and text: rows that match on both are one document, while rows that share only
    the id, or have no id, are separate documents. The constructor scans the texts three times and materializes its
    results. The cost per text is linear in its length, and its shingles must fit in a task's memory.
    """

    def __init__(
        self, docs: DataFrame, shingle_words: int = 5, scheme: PartEnum = PartEnum()
    ):
        self._docs, self._scheme = docs, scheme
        texts = select_texts(docs)
        self._rows = stored(
            summarize_shingle_sets(
                texts.withColumn("fingerprint", fingerprint(col("text"))), shingle_words
            )
        )
        distinct_sets = self._rows.where(col("n_shingles") > 0).groupBy(
            *DIGEST_COLUMNS, "n_shingles"
        )
        distinct_sets = distinct_sets.agg(
            F.min(_document_sort_key()).alias("first"), count("*").alias("rows")
        )
        unshared_counts = count_unshared_shingles(
            texts, shingle_words, self._rows.agg(F.sum("n_shingles")).first()[0] or 0
        )
        shared_count = col("n_shingles") - coalesce("unshared", lit(0))
        is_candidate = 100 * col("shared") >= scheme.percent * col("n_shingles")
        self._sets = (
            distinct_sets.join(unshared_counts, DIGEST_COLUMNS[0], "left")
            .withColumn("shared", shared_count)
            .drop("unshared")
        )
        self._sets = stored(self._sets.where(is_candidate | (col("rows") > 1)))

        # Sets with the highest fraction of shared shingles make good centres, so they get the lowest node ids.
        shared_ratio_order = [desc(col("shared") / col("n_shingles")), *DIGEST_COLUMNS]
        self._nodes = add_row_numbers(
            self._sets.where(is_candidate), shared_ratio_order, "node"
        )
        node_texts = join_documents(
            texts,
            self._nodes.select("node", "first.doc_id", "first.fingerprint"),
            "inner",
        )
        node_texts = node_texts.select("node", "text").dropDuplicates(["node"])
        self._shingles = stored(
            map_slices(
                node_texts,
                partial(_shingle_batch, size=shingle_words),
                "node bigint, shingles binary",
            )
        )
        self._members = stored(self._neighbourhoods())

    def _neighbourhoods(self) -> DataFrame:
        """Map each ``node`` to the ``centre`` of every neighbourhood selected by its rarest signatures."""
        schema = "node bigint, band tinyint, spare int, signature bigint"
        signatures = map_slices(
            self._shingles,
            partial(_compute_signatures, scheme=self._scheme),
            schema,
            "shingles",
        )
        shared = signatures.groupBy("signature").agg(
            count("*").alias("holders"), F.min("node").alias("centre")
        )
        shared = stored(shared.where(col("holders") > 1))
        matches = lookup(
            signatures, shared, "signature", spread_by=["node"], how="inner"
        )
        matches = matches.groupBy(
            "node",
            "band",
            "spare",
            (col("signature") < 0).alias("empty"),
            "holders",
            "centre",
        )
        matches = matches.agg(count_if(col("signature") >= 0).alias("signatures"))
        # All nodes rank signatures in the same order, so two similar nodes both retain their rarest shared signature.
        frequency_window = Window.partitionBy("node", "band").orderBy(
            *map(desc, ("empty", "holders", "centre"))
        )
        rarest_matches = matches.withColumn(
            "so_far", F.sum("signatures").over(frequency_window)
        ).where("so_far >= spare")
        return (
            rarest_matches.where(col("node") != col("centre"))
            .select("centre", "node")
            .distinct()
        )

    def _links(self, every_link: bool) -> DataFrame:
        sizes = self._nodes.select("node", "n_shingles", "shared")
        return Verifier(self._shingles, sizes, self._scheme.percent, every_link).links(
            self._members
        )

    def _with_first(self, representatives: DataFrame) -> DataFrame:
        """Add the representative document of each row's set as ``first``, defaulting to the row's own document."""
        rows = lookup(
            self._rows,
            representatives.select(*DIGEST_COLUMNS, "first"),
            DIGEST_COLUMNS,
            spread_by=["doc_id"],
        )
        return rows.withColumn("first", coalesce("first", _document_sort_key()))

    def _classified(self) -> DataFrame:
        components = find_connected_components(self._links(every_link=False))
        nodes = self._nodes.join(components, "node", "left").withColumn(
            "smallest", coalesce("smallest", "node")
        )
        nodes = stored(nodes.select(*DIGEST_COLUMNS, "node", "smallest", "first"))
        representatives = nodes.groupBy("smallest").agg(F.min("first").alias("first"))
        clustered = lookup(
            nodes.drop("first"), representatives, "smallest", spread_by=["node"]
        ).select(*DIGEST_COLUMNS, "first")
        exact_duplicates = self._sets.join(
            nodes, list(DIGEST_COLUMNS), "left_anti"
        ).select(*DIGEST_COLUMNS, "first")
        return self._with_first(stored(clustered.union(exact_duplicates)))

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
        return self._classified().select(
            "doc_id", "n_shingles", col("first.doc_id").alias("component_id")
        )

    def copies(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``representative_id``, the smallest id with an identical shingle set."""
        return self._with_first(self._sets).select(
            "doc_id", col("first.doc_id").alias("representative_id")
        )

    def pairs(self) -> DataFrame:
        """Return every similar pair of distinct sets, as the ``left_id`` and ``right_id`` of their representatives.

        Together with ``copies`` this is the full join result. Unlike ``classes``, the output is quadratic in the size
        of a near-duplicate cluster.
        """
        edges = self._links(every_link=True).distinct()
        for endpoint, other_endpoint in (("node", "to"), ("to", "node")):
            ids = self._nodes.select(
                col("node").alias(endpoint), col("first.doc_id").alias(f"{endpoint}_id")
            )
            edges = lookup(edges, ids, endpoint, spread_by=[other_endpoint])
        return edges.select(
            least("node_id", "to_id").alias("left_id"),
            greatest("node_id", "to_id").alias("right_id"),
        )

    def one_of_each_class(self) -> DataFrame:
        """Deduplicate ``docs``, keeping the representative row of each connected component with all its columns.

        Among rows with the same id and text, the one whose JSON serialization sorts first is kept.
        """
        doc_status = self._classified().groupBy(*DOCUMENT_COLUMNS)
        doc_status = doc_status.agg(
            bool_and(col("first") == _document_sort_key()).alias("stays"),
            count("*").alias("rows"),
        )
        doc_status = stored(doc_status.where(~col("stays") | (col("rows") > 1)))
        unique_docs = join_documents(
            self._docs, doc_status.select(*DOCUMENT_COLUMNS), "left_anti"
        )
        duplicate_keys = doc_status.where("stays").select(*DOCUMENT_COLUMNS)
        if duplicate_keys.isEmpty():
            return unique_docs
        row = struct("*")
        duplicate_groups = join_documents(
            self._docs, duplicate_keys, "left_semi"
        ).groupBy("doc_id", "text")
        return unique_docs.union(
            duplicate_groups.agg(min_by(row, to_json(row)).alias("row")).select("row.*")
        )
