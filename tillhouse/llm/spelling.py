"""Group rare spelling variants under a frequent word at edit distance 1.

Two such words are identical before and after the edit. Words are therefore blocked on the characters outside a span of
positions, and each block handles the pairs whose first difference lies inside its span. The initial spans are the two
halves of a word. Spans of oversized blocks are bisected repeatedly, down to a single position, where a block has at
most one word per letter. Every pair is thus counted in exactly one block, block sizes are bounded, and the cost is
linear in the vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    right,
    struct,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm.documents import stored
from tillhouse.llm.single_edits import CodePoints
from tillhouse.llm.tasks import ship_library
from tillhouse.operators.joins import lookup

LETTERS = "A-Za-zÀ-ÿ"
MIN_WORD_LENGTH = 7
BLOCK_WORDS = 256
# Approximate size in bytes of the blocks that a task compares in one batch.
MAX_BATCH_BYTES = 8 * 1024**2

SPAN_COLUMNS = ("longer", "first", "end")
NEIGHBOURS_SCHEMA = "word string, n bigint, n_near bigint, form string, form_n bigint"


def extract_long_words(
    docs: DataFrame, min_length: int = MIN_WORD_LENGTH, letters: str = LETTERS
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, with A-Z lowercased.

    Null or empty text yields no rows, and duplicate rows each yield their own. The cost is linear in the text length.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}"), 0)
    token = col("run")
    is_ascii = octet_length(token) == length(token)
    word = when(is_ascii, lower(token)).otherwise(
        translate(token, ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def _bisect_spans(df: DataFrame) -> DataFrame:
    """Emit a row for each half of a span, with a ``block`` key shared by words that are identical outside that half."""
    start = col("first")
    middle = expr("CAST((first + end) DIV 2 AS INT)")
    end = col("end")
    halves = (
        struct(low.alias("first"), high.alias("end"))
        for low, high in ((start, middle), (middle, end))
    )
    df = df.select("word", "n", "longer", inline(array(*halves))).where(start < end)
    return df.withColumn(
        "block",
        xxhash64(
            *SPAN_COLUMNS, left("word", start), right("word", col("longer") - end)
        ),
    )


def _assign_blocks(words: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to blocks for its own length and its length plus one, splitting oversized blocks."""
    df = words.withColumn("longer", explode(array(length("word"), length("word") + 1)))
    df = _bisect_spans(df.withColumns({"first": lit(0), "end": col("longer")}))
    finalized = []
    while True:
        block_sizes = (
            df.where(col("end") - col("first") > 1)
            .groupBy("block")
            .agg(count("*").alias("crowd"))
        )
        if (
            oversized := stored(block_sizes.where(col("crowd") > block_words))
        ).isEmpty():
            return reduce(DataFrame.unionByName, [*finalized, df])
        df = stored(lookup(df, oversized, "block", spread_by=["word"]))
        finalized.append(df.where(col("crowd").isNull()).drop("crowd"))
        df = _bisect_spans(df.dropna(subset="crowd"))


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup rows into tables of bounded size without splitting a block. The input must be sorted by block."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= MAX_BATCH_BYTES:
            table = pa.Table.from_batches(buffer)
            blocks = table["block"].to_numpy()
            last_block_start = np.searchsorted(blocks, blocks[-1])
            yield table.slice(0, last_block_start)
            buffer = table.slice(last_block_start).to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_neighbours(
    batches: Iterator[pa.RecordBatch], dominance: int
) -> Iterator[pa.RecordBatch]:
    """For each row with neighbours in its block, yield their count and the most frequent one if it meets ``dominance``.

    Each block must be sorted by descending frequency. Hashes are only used for blocking; full words are compared.
    """
    for table in filter(len, _rebatch_by_block(batches)):
        block, max_lengths, span_start, span_end, n = (
            table[name].to_numpy().astype(np.int64)
            for name in ("block", *SPAN_COLUMNS, "n")
        )
        boundaries = (
            np.flatnonzero(
                np.diff(np.stack([block, max_lengths, span_start, span_end])).any(
                    axis=0
                )
            )
            + 1
        )
        starts = np.append(0, boundaries)
        words = table["word"].combine_chunks()
        neighbour_counts = np.zeros(len(table), np.int64)
        best_neighbour = np.full(len(table), len(table))
        edits = CodePoints(words.to_pylist()).single_edits(
            np.diff(starts, append=len(table)), max_lengths[starts]
        )
        for left_ids, right_ids, prefix in edits:
            in_span = (span_start[left_ids] <= prefix) & (prefix < span_end[left_ids])
            pairs = np.stack([left_ids[in_span], right_ids[in_span]])
            np.add.at(neighbour_counts, pairs.ravel(), 1)
            np.minimum.at(best_neighbour, pairs.ravel(), pairs[::-1].ravel())
        rows = np.flatnonzero(neighbour_counts)
        form_indices = pa.array(
            best_neighbour[rows], mask=n[best_neighbour[rows]] < dominance * n[rows]
        )
        word_columns = {
            "word": words.take(rows),
            "n": n[rows],
            "n_near": neighbour_counts[rows],
        }
        yield pa.record_batch(
            {
                **word_columns,
                "form": words.take(form_indices),
                "form_n": pa.array(n).take(form_indices),
            }
        )


def _resolve_canonical_forms(words: DataFrame, dominance: int) -> DataFrame:
    """Map each variant to the root of its ``form`` chain. Counts grow geometrically along a chain, bounding its length."""
    variants = words.dropna(subset="form")
    max_count_ratio = variants.agg(F.max("form_n") / F.min("n")).first()[0] or 1
    roots = variants.select("word", col("form").alias("root"))
    hops = 1
    while dominance ** (hops + 1) <= math.ceil(max_count_ratio):
        ancestors = lookup(
            roots, roots.toDF("root", "further"), "root", spread_by=["word"]
        )
        roots = stored(
            ancestors.select("word", coalesce("further", "root").alias("root"))
        )
        hops = 2 * hops
    return roots


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = 2,
    dominance: int = 10,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences (``n``).

    Two such words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` is the
    neighbour count. A word's ``form`` is its most frequent neighbour, with ties broken by code point order, provided
    that ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the last word in the
    ``form`` chain, or the word itself if it has no ``form``.

    Each input row is one occurrence. Null words are ignored, no other column is read, and empty input gives an empty
    result. Words may have any length, and the cost per word is linear in its length.
    """
    if dominance < 2 or min_length < 1:
        raise ValueError(
            "a form must be at least twice as common as its variant, and a word cannot be empty"
        )
    ship_library(occurrences.sparkSession)
    grouped = (
        occurrences.select("word").where(length("word") >= min_length).groupBy("word")
    )
    words = stored(grouped.agg(count("*").alias("n")).where(col("n") >= min_count))
    blocks = _assign_blocks(words, block_words).repartition("block")
    blocks = blocks.sortWithinPartitions("block", *SPAN_COLUMNS, desc("n"), "word")
    neighbours = blocks.mapInArrow(
        partial(_find_neighbours, dominance=dominance), NEIGHBOURS_SCHEMA
    )

    best_form = F.min(
        when(col("form").isNotNull(), struct(-col("form_n"), "form", "form_n"))
    )
    words = (
        neighbours.unionByName(words, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(
            coalesce(F.sum("n_near"), lit(0)).alias("n_near"),
            *(best_form[name].alias(name) for name in ("form", "form_n")),
        )
    )
    words = stored(words)
    words_with_roots = words.join(
        _resolve_canonical_forms(words, dominance), "word", "left"
    )
    return words_with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
