"""Jobs that run each operator with production settings on a full table from a directory of Parquet tables.

Outputs contain ids, counts and digests, so two runs can be compared without transferring any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    transform,
)

from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.divergence import fit_language_profiles, score_documents
from tillhouse.llm.documents import stored
from tillhouse.llm.importance import resample
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.near_vectors import group_near_vectors
from tillhouse.llm.packing import pack
from tillhouse.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tillhouse.llm.similarity import JaccardJoin
from tillhouse.llm.spelling import group_variants, extract_long_words
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.vector_codes import compress
from tillhouse.llm.vocabularies import vocabulary_path
from tillhouse.llm.warc import (
    assemble_captures,
    get_header_field,
    read_records,
    write_archives,
)
from tillhouse.operators.joins import lookup
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.scratch import new_scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_MODEL = "piece_bpe_32k.model"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ExportCatalog(spark, data_dir).read("documents")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack(
        _read_documents(spark, data_dir),
        vocabulary_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and tokens in each document using unigram decoding."""
    return count_tokens(
        _read_documents(spark, data_dir), vocabulary_path(COUNTING_MODEL, tokenizer_dir)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs at a Jaccard threshold of 0.75 on five-word shingles."""
    return JaccardJoin(_read_documents(spark, data_dir)).classes()


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets and return counts per known pattern, a digest of their spans, and all spans."""
    spans = col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(_format_spans(filter_spans(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files (to scratch storage by default), then read back each capture's metadata."""
    archive_dir = archive_dir or new_scratch_folder(spark, "archives")
    write_archives(ExportCatalog(spark, data_dir).read("pages"), archive_dir)
    return assemble_captures(
        read_records(spark, archive_dir, with_payload=False)
    ).select(
        get_header_field(col("metadata.head"), "page-id")
        .cast("bigint")
        .alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        get_header_field(col("original.head"), "page-id")
        .cast("bigint")
        .alias("refers_to"),
        get_header_field(col("request.head"), "Host").alias("host"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the documents labelled good, and whether it is sampled."""
    return resample(
        _read_documents(spark, data_dir), ExportCatalog(spark, data_dir).read("labels")
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from the corpus's nearest language profile, and ``kept`` flag."""
    docs = _read_documents(spark, data_dir)
    return score_documents(docs, fit_language_profiles(docs))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document as a comma-separated string."""
    licenses_df = scan_licenses(_read_documents(spark, data_dir))
    license_count = size("licenses").cast("bigint").alias("n_licenses")
    return licenses_df.select(
        "doc_id",
        license_count,
        array_join("licenses", ",").alias("licenses"),
        "is_license_text",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and return a digest of the matched item ids."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir),
        ExportCatalog(spark, data_dir).read("benchmark"),
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_df.select(
        "doc_id",
        "n_words",
        size("hit").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite embedding's 16-byte code in hex, its error, its label's total error and the codebook digest."""
    codebooks, codes = compress(
        ExportCatalog(spark, data_dir).read("embeddings"), "label"
    )
    codes = stored(codes)
    label_errors = stored(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return lookup(
        codes, label_errors, "label", spread_by=["vec_id"], null_safe=True
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.9, its connected component, and whether to keep it."""
    return group_near_vectors(ExportCatalog(spark, data_dir).read("embeddings"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recurring word of at least seven letters to a much more frequent word at edit distance 1."""
    return group_variants(extract_long_words(_read_documents(spark, data_dir)))
