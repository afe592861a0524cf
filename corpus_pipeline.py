"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py <directory with documents, labels and benchmark> <new output directory>

Each stage takes the session, the previous stage's output, and the input directory. Every stage except the last
preserves its input columns, regardless of their names. All stages handle nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.decontamination import drop_contaminated_documents
from tillhouse.llm.documents import stored
from tillhouse.llm.importance import filter_to_sample
from tillhouse.llm.jobs import PACKING_TOKENIZER
from tillhouse.llm.packing import pack
from tillhouse.llm.secret_scan import redact_secrets
from tillhouse.llm.similarity import JaccardJoin
from tillhouse.llm.vocabularies import vocabulary_path
from tillhouse.session import build_session
from tillhouse.sources.exports import ExportCatalog
from tillhouse.sources.scratch import own_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling towards documents labelled high quality, and drop texts with no words."""
    return filter_to_sample(docs, ExportCatalog(spark, sf_dir).read("labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id from each cluster of exact duplicates, near duplicates and repeated rows."""
    return JaccardJoin(docs).one_of_each_class()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated_documents(
        docs, ExportCatalog(spark, sf_dir).read("benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. All rows are kept, and null text stays null."""
    redacted = redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each chunk with its token ids and position."""
    return pack(docs, vocabulary_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing the output of each, and return the packed chunks."""
    docs = ExportCatalog(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    with own_scratch(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
