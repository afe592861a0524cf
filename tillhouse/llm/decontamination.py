"""Detect benchmark contamination in documents with a prefix-filtered set join, using only DataFrame functions.

Each window of a benchmark item is a set of word shingles. A document that contains the window contains all of them,
so with shingles ordered by ascending corpus frequency, the prefix filter needs only the rarest one (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008). For each occurrence of that shingle, its offset in
the window gives a candidate start position. Candidates that fit within the document are verified by exact match.

Document text is scanned twice and never shuffled. The first pass only counts, so a phrase shared by most documents
costs one row per task. The second joins on the prefixes alone and verifies candidates in the same pass.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm.documents import fingerprint, join_documents, stored, select_texts
from tillhouse.operators.bloom import apply_bloom_filter
from tillhouse.operators.joins import join_null_safe, lookup

# Matches a word after ASCII lowercasing: digits, a-z and any non-ASCII character.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 3
DOCUMENT_KEYS = ["doc_id", "fingerprint"]
PARTITION_KEYS = [*DOCUMENT_KEYS, "position"]


def tokenize_words(text: Column) -> Column:
    lowered = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _shingles(rows: DataFrame, size: int, *kept: str) -> DataFrame:
    """Explode ``words`` into the ``position`` and ``shingle`` hash of each n-gram of length ``size``.

    Rows with too few words produce a single row with a null position.
    """
    num_shingles = greatest(F.size("words") - size + 1, lit(0))
    ngrams = arrays_zip(
        *(
            F.slice("words", offset + 1, num_shingles).alias(str(offset))
            for offset in range(size)
        )
    )
    # Use posexplode_outer so Spark does not infer a filter that would tokenize each text a second time.
    rows = rows.select(*kept, posexplode_outer(ngrams).alias("position", "run"))
    ngram_words = [col("run")[str(offset)] for offset in range(size)]
    return rows.select(*kept, "position", xxhash64(*ngram_words).alias("shingle"))


def _extract_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct sliding windows as space-joined strings, with their ``length`` in words."""
    items = benchmark.select(
        "item_id", tokenize_words(col("text")).alias("words")
    ).where(F.size("words") > 0)
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    length = least(F.size("words"), lit(window_words))
    return items.select(
        "item_id", length.alias("length"), explode(windows).alias("window")
    ).distinct()


class _BenchmarkIndex:
    """An index of a benchmark's windows and shingles. Derived tables are broadcast only if the index is small."""

    def __init__(self, benchmark: DataFrame, window_words: int, broadcast_bytes: int):
        self.window_words = window_words
        self.windows = stored(_extract_windows(benchmark, window_words))
        shingle_size = least("length", lit(SHINGLE_WORDS))
        row_bytes = octet_length(concat_ws("", "window", "item_id")).cast(
            "bigint"
        ) + 16 * col("length")
        sizes, total_bytes = self.windows.agg(
            collect_set(shingle_size), F.sum(row_bytes)
        ).first()
        self.shingle_sizes = sorted(sizes) or [SHINGLE_WORDS]
        self._is_small = (total_bytes or 0) <= broadcast_bytes
        distinct_windows = (
            self.windows.select("window", "length")
            .distinct()
            .withColumn("words", split("window", " "))
        )
        shingles = (
            _shingles(
                distinct_windows.where(shingle_size == size), size, "window", "length"
            )
            for size in self.shingle_sizes
        )
        self.shingles = stored(
            reduce(DataFrame.union, shingles).withColumnRenamed("position", "offset")
        )

    def join(
        self, rows: DataFrame, table: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        if self._is_small:
            return rows.join(broadcast(table), on, how)
        return lookup(rows, table, on, spread_by=PARTITION_KEYS, how=how)

    def thinned(self, shingles: DataFrame, table: DataFrame) -> DataFrame:
        """Filter to rows whose shingle is in ``table``, without a shuffle.

        Large benchmarks use a Bloom filter, so the result may include a few false positives.
        """
        if self._is_small:
            return self.join(shingles, table, "shingle", "left_semi")
        return apply_bloom_filter(shingles, "shingle", table)


def _document_shingles(docs: DataFrame, size: int) -> DataFrame:
    text = col("text")
    tokenized = select_texts(docs).select(
        "doc_id",
        fingerprint(text).alias("fingerprint"),
        tokenize_words(text).alias("words"),
    )
    return _shingles(
        tokenized.withColumn("n_words", F.size("words").cast("bigint")),
        size,
        *DOCUMENT_KEYS,
        "n_words",
        "words",
    )


def _count_shingles(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Count occurrences of each benchmark ``shingle`` and each ``document``, which is attached to its first shingle."""
    document = when(
        coalesce("position", lit(0)) == 0, struct(*DOCUMENT_KEYS, "n_words")
    )
    shingles = (
        _document_shingles(docs, size).withColumn(
            "document", when(lit(i == 0), document)
        )
        for i, size in enumerate(index.shingle_sizes)
    )
    benchmark_shingles = index.shingles.select(
        "shingle", col("shingle").alias("known")
    ).distinct()
    rows = index.join(
        reduce(DataFrame.union, shingles), benchmark_shingles, "shingle", "left"
    )
    rows = rows.where(col("known").isNotNull() | col("document").isNotNull())
    return stored(rows.groupBy(col("known").alias("shingle"), "document").count())


def _select_prefix_shingles(counts: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    """Return each window's rarest ``shingle`` with its ``offset`` and the window's ``length``.

    Windows with a shingle that never occurs in the corpus cannot match and are dropped.
    """
    frequencies = (
        counts.dropna(subset="shingle")
        .groupBy("shingle")
        .agg(F.sum("count").alias("frequency"))
    )
    with_frequencies = lookup(
        index.shingles, frequencies, "shingle", spread_by=["window"]
    ).fillna(0, ["frequency"])
    rarest = with_frequencies.groupBy("window", "length").agg(
        F.min(struct("frequency", "shingle", "offset")).alias("rarest")
    )
    # Deduplicate prefixes shared by several windows, keeping one row per offset and length.
    return stored(
        rarest.where("rarest.frequency > 0")
        .select("rarest.shingle", "rarest.offset", "length")
        .distinct()
    )


def _find_candidates(
    docs: DataFrame, prefixes: DataFrame, index: _BenchmarkIndex, size: int
) -> DataFrame:
    """Return the ``position`` and ``window`` of each in-bounds span with a prefix shingle at the expected offset."""
    num_preceding = least("position", lit(index.window_words))
    context_words = F.slice(
        "words", col("position") - num_preceding + 1, 2 * index.window_words
    )
    spans = index.thinned(_document_shingles(docs, size), prefixes)
    spans = spans.withColumns({"before": num_preceding, "around": context_words}).drop(
        "words"
    )
    spans = index.join(spans, prefixes, "shingle").withColumn(
        "position", col("position") - col("offset")
    )
    spans = spans.where(
        (col("position") >= 0) & (col("position") + col("length") <= col("n_words"))
    )
    window = array_join(
        F.slice(
            "around", greatest(col("before") - col("offset"), lit(0)) + 1, "length"
        ),
        " ",
    )
    return spans.select(*PARTITION_KEYS, "length", window.alias("window"))


def _find_matches(
    docs: DataFrame, counts: DataFrame, index: _BenchmarkIndex
) -> DataFrame:
    """Return the matched word positions (``hit``) and matching ``item_ids`` for each contaminated document."""

    def union_arrays(array_col: Column | str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(array_col))))

    prefixes = _select_prefix_shingles(counts, index)
    spans = reduce(
        DataFrame.union,
        (_find_candidates(docs, prefixes, index, size) for size in index.shingle_sizes),
    )
    items_by_window = index.windows.groupBy("window").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    matched_positions = sequence("position", col("position") + col("length") - 1)
    matches = index.join(spans, items_by_window, "window").groupBy(*DOCUMENT_KEYS)
    return matches.agg(
        union_arrays(matched_positions).alias("hit"),
        union_arrays("item_ids").alias("item_ids"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 64 * 1024**2,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, matched word positions (``hit``) and matching benchmark ``item_ids``.

    Documents are matched against windows of ``window_words`` consecutive words from an item's ``text``, or the whole
    item if it is shorter. Matching ignores ASCII case and punctuation. The benchmark is broadcast if its windows and
    shingles fit in ``broadcast_bytes``; otherwise shuffle joins are used, with frequent shingles salted.

    Each input row produces one output row, including duplicates and rows with a null id. Null or blank text has no
    words, so such documents are clean and such items have no windows. Items with a null id still match but are omitted
    from ``item_ids``. Cost is linear in the length of a text, and its words must fit in a task's memory.
    """
    index = _BenchmarkIndex(benchmark, window_words, broadcast_bytes)
    counts = _count_shingles(docs, index)
    matches = stored(_find_matches(docs, counts, index))
    rows = counts.dropna(subset="document").select(
        "document.*", explode(sequence(lit(1), "count"))
    )
    rows = join_null_safe(rows, matches, DOCUMENT_KEYS)
    array_cols = (
        coalesce(name, array().cast(matches.schema[name].dataType)).alias(name)
        for name in ("hit", "item_ids")
    )
    return rows.select("doc_id", "n_words", *array_cols)


def drop_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    broadcast_bytes: int = 64 * 1024**2,
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_contamination`` finds no match, preserving all columns."""
    index = _BenchmarkIndex(benchmark, window_words, broadcast_bytes)
    return join_documents(
        docs,
        stored(
            _find_matches(docs, _count_shingles(docs, index), index).select(
                *DOCUMENT_KEYS
            )
        ),
        "left_anti",
    )
