"""End-to-end tests for the LLM jobs and the five-stage corpus pipeline."""

from __future__ import annotations

import hashlib
import inspect
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_tables_equal, get_physical_plan
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    run_corpus_sql,
    assert_rows_equal,
)
from tillhouse.llm import jobs
from tillhouse.llm.vocabularies import vocabulary_path
from tillhouse.sources.scratch import materialize, create_small_dataframe
from tillhouse.statements import get_sql_statement

JOBS = [
    job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and name[0] != "_"
]
JVM_ONLY_JOBS = (
    jobs.document_secrets,
    jobs.document_licenses,
    jobs.benchmark_contamination,
)


@pytest.mark.parametrize("job", [job for job in JOBS if get_sql_statement(job)])
def test_job_matches_reference_sql(spark, data_root, job):
    sf_dir = str(data_root / "sf0.01")
    assert_tables_equal(
        job(spark, sf_dir), run_corpus_sql(get_sql_statement(job), sf_dir)
    )


def test_empty_tables_give_empty_results(spark, data_root, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")

    def run_job(job) -> tuple[int, bool]:
        result = job(spark, str(tmp_path))
        return result.count(), job in JVM_ONLY_JOBS and any(
            keyword in get_physical_plan(result) for keyword in ("Python", "Arrow")
        )

    with ThreadPoolExecutor(6) as pool:
        assert (
            list(pool.map(run_job, [corpus_pipeline.run, *JOBS])) == [(0, False)] * 14
        )


def test_chunk_checksum_matches_token_ids(spark, tmp_path):
    documents(spark, [(1, text := generate_text(1, 4_000))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.PACKING_TOKENIZER))
    token_ids = np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
    )
    chunks = jobs.packed_pieces(spark, str(tmp_path)).collect()
    assert len(chunks) > 1 and all(
        chunk.ids_crc32 == zlib.crc32(token_ids[chunk.start :][: chunk.length])
        for chunk in chunks
    )


def test_secrets_are_sorted_by_start_then_kind(spark, tmp_path):
    # The token is a dummy value.
    documents(spark, [(1, f"é token={'0' * 24}")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "assign:2:32,hex:8:32"
    assert_rows_equal(
        jobs.document_secrets(spark, str(tmp_path)),
        [(1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)],
    )


def test_each_stage_changes_only_targeted_rows(spark, tmp_path):
    clean = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(60)]
    benchmark_item = generate_text("item", 14)
    # The low-quality text and the password are synthetic.
    low_quality = [
        (100 + n, generate_text(n, 90).upper().replace(" ", "!! ")) for n in range(10)
    ]
    duplicates = [
        (200, clean[0][1]),
        (201, replace_random_words(clean[1][1], 2, 0)),
        clean[2],
    ]
    contaminated = (300, f"{generate_text(300, 90)} {benchmark_item}")
    secret = (400, f"{generate_text(400, 150)} password=hunter22")
    edge_cases = [
        row for row in make_edge_case_rows() if row[0] not in (-4, -6, -7, 2**62)
    ]
    blank = [row for row in edge_cases if not (row[1] or "").strip()]
    labels = [
        *((doc_id, 1) for doc_id, _ in clean[::2]),
        *((doc_id, 0) for doc_id, _ in low_quality[::2]),
    ]
    create_small_dataframe(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    create_small_dataframe(
        spark, [(1, benchmark_item)], "item_id bigint, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    rows = [*clean, *low_quality, *duplicates, contaminated, secret, *edge_cases]
    docs = documents(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": lit(0).cast("bigint")}
    )
    expected_changes = [
        ([*low_quality, *blank], []),
        (duplicates, []),
        ([contaminated], []),
        ([secret], [(400, secret[1].replace("hunter22", "<secret>"))]),
    ]
    for (_, stage), (removed, added) in zip(corpus_pipeline.STAGES, expected_changes):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        for row in removed:
            rows.remove(row)
        rows += added
        assert docs.dtypes == input_dtypes
        assert_rows_equal(docs.select("doc_id", "text"), rows)
    assert docs.where("n_chars <> length(text)").isEmpty()
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert_rows_equal(
        chunks.where("start = 0").select("doc_id"), [row[:1] for row in rows]
    )
