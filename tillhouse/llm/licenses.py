"""Licence detection by hashing canonical text, using only built-in DataFrame functions.

As in the SPDX matching guidelines, case, punctuation, list markers, copyright statements and equivalent spellings are
insignificant and are normalised away. The result is hashed and joined to the digests of known licence texts.
A candidate (a whole document, a span of paragraphs or a line) must match in full, since changing one word makes it a
different licence. A span is hashed only if it starts with a known text's prefix, and only up to that text's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    bool_and,
    bool_or,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    left,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    sha2,
    sort_array,
    split,
    substr,
    transform,
    trim,
    when,
)

from tillhouse.llm.documents import fingerprint, stored, select_texts
from tillhouse.llm.license_texts import LONG_LICENSES, get_license_texts
from tillhouse.operators.bloom import apply_bloom_filter
from tillhouse.operators.joins import lookup

# Applied in order to the lower-cased text. Rules that need line breaks and punctuation run before word-level rules.
NORMALIZATION_RULES = (
    (
        r"(?m)^[^\p{L}\p{N}©(\n]*(?:©|\(c\)\h*\d{4}|copyright\h*(?:©|\(c\)|\d{4})).*?(?=all rights reserved|$)",
        "",
    ),
    (r"all rights reserved(?=[^\p{L}\p{N}]*[\p{L}\p{N}])", ""),
    (r"(?m)^[^\p{L}\p{N}\n]*(?:\d{1,2}|[a-z])[.)]\h", ""),
    (r"(?<=\d)\.0\b", ""),
    ("&", " and "),
    (r"[^\p{L}\p{N}]+", " "),
    ("licenc", "licens"),
    (r"\bhttps\b", "http"),
    (r"\b(sub|non) (?=licens|commercial|infring)", "$1"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\b(?:the|an?) ", ""),
    (r"\b(?:version |v ?)(?=\d)", ""),
    (r"(?<=gpl)v?(?=\d)", " "),
    (
        r"^ ?(?:this (?:\w+ ){1,2}is )?(?:licensed|released|distributed|published|available) under (?:terms of )?",
        "licensed under ",
    ),
)
# Pre-filter: every known licence text contains one of these keywords, so other texts can skip normalisation.
LICENSE_KEYWORD_PATTERN = "(?i)licen|under|permi|rights"
BROADCAST_DIGESTS = 500_000
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*\n"
PREFIX_LENGTH = 32
DOCUMENT_KEYS = ["doc_id", "fingerprint"]


def canonical(text: Column) -> Column:
    text = lower(text)
    for pattern, replacement in NORMALIZATION_RULES:
        text = regexp_replace(text, pattern, replacement)
    return trim(text)


def default_catalogue(spark: SparkSession) -> DataFrame:
    identifiers, texts = (lit(list(values)) for values in zip(*get_license_texts()))
    return (
        spark.range(1, numPartitions=1)
        .select(inline(arrays_zip(identifiers, texts)))
        .toDF("license", "text")
    )


def _normalize_paragraphs(text: Column) -> Column:
    """Split the text into paragraphs, normalise each, and drop the empty ones."""
    paragraphs = transform(
        split(text, PARAGRAPH_BREAK), lambda paragraph: concat(paragraph, lit("\n"))
    )
    return array_remove(transform(paragraphs, canonical), "")


def _fingerprint_catalogue(catalogue: DataFrame) -> DataFrame:
    """Compute each text's prefix (``opening``), ``length`` and ``digest``, normalised both whole and by paragraph."""
    text = col("text")
    variants = explode(
        array(canonical(text), array_join(_normalize_paragraphs(text), " "))
    )
    normalized = (
        catalogue.select("license", variants.alias("text")).dropna().where(text != "")
    )
    columns = (
        left(text, lit(PREFIX_LENGTH)),
        F.length(text),
        sha2(text, 256),
        text.rlike(LICENSE_KEYWORD_PATTERN),
    )
    return normalized.select("license", *columns).toDF(
        "license", "opening", "length", "digest", "tells"
    )


def _load_long_licenses(spark: SparkSession) -> DataFrame:
    lines = spark.range(1, numPartitions=1).select(
        explode(lit(LONG_LICENSES.splitlines())).alias("line")
    )
    fields = split("line", ",")
    return lines.select(
        fields[0], fields[1], fields[2].cast("int"), fields[3], lit(True)
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each document's ``doc_id``, sorted ``licenses``, and whether its whole text matches (``is_license_text``).

    ``catalogue`` has one (``license``, ``text``) row per known wording, for example the full SPDX list. The default
    covers common licences, standard headers and one-line notices. Up to ``BROADCAST_DIGESTS`` digests are broadcast;
    larger catalogues use a salted join. If any entry lacks a licence keyword, the keyword pre-filter is disabled.

    Null or empty texts have no licences, and cost is linear in text length. Rows are deduplicated by id and text, with
    a null id treated like any other. A text listed under several licences matches all of them. Null or blank catalogue
    entries are ignored.
    """
    spark, text = docs.sparkSession, col("text")
    reference = _fingerprint_catalogue(
        default_catalogue(spark) if catalogue is None else catalogue
    )
    reference = stored(
        (
            reference.union(_load_long_licenses(spark))
            if catalogue is None
            else reference
        ).distinct()
    )
    digest_count, all_have_keyword = reference.agg(
        count("*"), bool_and("tells")
    ).first()

    def may_match(text: Column) -> Column:
        return text.rlike(LICENSE_KEYWORD_PATTERN) if all_have_keyword else lit(True)

    def join_catalogue(
        df: DataFrame, lookup_df: DataFrame, on: str, how: str
    ) -> DataFrame:
        if digest_count <= BROADCAST_DIGESTS:
            return df.join(broadcast(lookup_df), on, how)
        df = stored(apply_bloom_filter(df, on, lookup_df) if how == "inner" else df)
        return lookup(df, lookup_df, on, spread_by=DOCUMENT_KEYS, how=how)

    texts = select_texts(docs).withColumn("fingerprint", fingerprint(text))
    parts = F.filter(concat(split(text, PARAGRAPH_BREAK), split(text, "\n")), may_match)
    units = when(may_match(text), array_distinct(concat(array(text), parts)))
    units = texts.select(*DOCUMENT_KEYS, posexplode_outer(units).alias("place", "unit"))
    units = units.select(
        *DOCUMENT_KEYS,
        (col("place") == 0).alias("whole"),
        canonical(col("unit")).alias("unit"),
    )

    def extract_span(length: Column, separator: str = " ") -> Column:
        return left(
            array_join(F.slice("paragraphs", col("place") + 1, length), separator),
            length,
        )

    spans = texts.where(text.rlike(PARAGRAPH_BREAK) & may_match(text)).withColumn(
        "paragraphs", _normalize_paragraphs(text)
    )
    spans = spans.select(
        *DOCUMENT_KEYS,
        "paragraphs",
        posexplode_outer("paragraphs").alias("place", "paragraph"),
    )
    prefix = left("paragraph", lit(PREFIX_LENGTH))
    prefix = when(F.length(prefix) == PREFIX_LENGTH, prefix).otherwise(
        extract_span(lit(PREFIX_LENGTH))
    )
    spans = join_catalogue(
        spans.withColumn("opening", prefix),
        reference.select("opening", "length").distinct(),
        "opening",
        "inner",
    )
    at_paragraph_end = substr(
        extract_span(col("length") + 1, "\n"), col("length") + 1
    ).isin("", "\n")
    spans = spans.where(at_paragraph_end).select(
        *DOCUMENT_KEYS, lit(False), extract_span(col("length"))
    )

    digests = units.union(spans).withColumn("digest", sha2("unit", 256)).drop("unit")
    per_document = (
        join_catalogue(digests, reference.select("digest", "license"), "digest", "left")
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            sort_array(collect_set("license")).alias("licenses"),
            bool_or(col("license").isNotNull() & col("whole")).alias("is_license_text"),
        )
    )
    return per_document.drop("fingerprint")
