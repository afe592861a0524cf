"""Write pages to WARC archives and read archives back as one nested row per capture.

A crawler stores each capture as a response (or a revisit of an earlier response) plus the related request and metadata
records. These records can appear in any order and across files, and are linked only by their WARC-Concurrent-To fields.
"""

from __future__ import annotations

import logging
import zlib
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.documents import stored
from tillhouse.llm.tasks import SLICE_BYTES, map_slices, ship_library
from tillhouse.llm.warc_records import (
    DAMAGED,
    RECORD_SCHEMA,
    open_archive,
    record_batches,
)
from tillhouse.operators.changes import get_latest_per_key
from tillhouse.operators.joins import lookup
from tillhouse.sources.files import Location

log = logging.getLogger(__name__)

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES = 128 * 1024**2
GZIP_WBITS = 16 + zlib.MAX_WBITS
PAYLOAD_COLUMNS = ("payload", "payload_bytes", "payload_digest")


def _record_id(role: str, page_id_col: str) -> Column:
    """Build a deterministic UUID from the role, page ID and payload digest, so task retries write the same IDs."""
    id_hash = md5(concat_ws(":", lit(role), col(page_id_col).cast("string"), "digest"))
    return regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_fields(fields: dict[str, Column | str]) -> Column:
    """Format each non-null field as a header line."""
    return concat_ws(
        "",
        *(
            concat(lit(f"{name}: "), lit(value), lit(CRLF))
            for name, value in fields.items()
        ),
    )


def _format_record(fields: dict[str, Column | str], block: Column) -> Column:
    header = _format_fields(
        {**fields, "Content-Length": octet_length(block).cast("string")}
    )
    return concat(lit(f"WARC/1.1{CRLF}"), header, lit(CRLF), block, lit(2 * CRLF))


def _gzip_members(batch: pa.RecordBatch) -> dict:
    """Compress each record as a gzip member and concatenate the members, omitting the trailing zero byte.

    A member ends with its uncompressed length in little-endian order. If the last byte is nonzero, an empty member is
    appended so that the omitted byte is always zero.
    """
    compress = partial(zlib.compress, level=zlib.Z_BEST_SPEED, wbits=GZIP_WBITS)
    members = b"".join(map(compress, batch["record"].to_pylist()))
    return {"members": [(members + compress(b"") if members[-1] else members)[:-1]]}


def _write_records(records_df: DataFrame, folder: str, file_bytes: int) -> None:
    """Write records with Spark's text writer, which supports any filesystem and discards output from failed attempts.

    The writer passes bytes through unchanged but requires a separator after each value, so the separator is used to
    restore the trailing zero byte that ``_gzip_members`` omits.
    """
    slice_bytes = min(SLICE_BYTES, file_bytes)
    compressed_df = map_slices(
        records_df, _gzip_members, "members binary", "record", slice_bytes
    )
    writer = compressed_df.select(col("members").cast("string")).write.option(
        "maxRecordsPerFile", file_bytes // slice_bytes
    )
    writer.text(folder, compression="none", lineSep="\0")
    output_dir = Location(records_df.sparkSession, folder)
    for name in output_dir.names():
        if name.endswith(".txt"):
            (output_dir / name).rename_to(
                output_dir / f"{name.removesuffix('.txt')}.warc.gz"
            )


def write_archives(
    pages_df: DataFrame,
    folder: str,
    at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write a request, a response or revisit, and a metadata record per page to .warc.gz files in a new ``folder``.

    Each record is a separate gzip member, so files can be indexed or split at any record boundary. A file holds up to
    roughly ``file_bytes`` of uncompressed records. Multi-megabyte records can push a file past that size; they are
    never split and must fit in task memory.

    ``pages_df`` must have ``page_id``, ``url`` and ``html`` columns. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest ID becomes the response and the others become revisits of it. ``at`` is the
    capture time in UTC and defaults to now.

    Null HTML becomes an empty payload, a null URL becomes 'about:blank', and whitespace in URLs is percent-encoded.
    A page with a null ID is always a response. Rows with the same ID and HTML are read back as a single capture.
    """
    html = coalesce(col("html"), lit(""))
    url = coalesce(col("url"), lit("about:blank"))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    pages_df = pages_df.select(
        "page_id", url.alias("url"), html.alias("html"), sha2(html, 256).alias("digest")
    )
    digests_df = stored(
        pages_df.where(octet_length("html") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.min("page_id").alias("original_id"), count("*").alias("copies")
    )
    originals_df = stored(originals_df.where(col("copies") > 1).drop("copies"))
    pages_df = lookup(
        pages_df, originals_df, "digest", spread_by=["page_id"], keys_from=digests_df
    )
    pages_df = pages_df.withColumn("capture_id", _record_id("capture", "page_id"))

    warc_date = (at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    common_fields = {"WARC-Date": warc_date, "WARC-Target-URI": col("url")}
    is_revisit = coalesce(col("page_id") > col("original_id"), lit(False))
    http_headers = _format_fields(
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": octet_length("html").cast("string"),
        }
    )
    capture = _format_record(
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("capture_id"),
            **common_fields,
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Refers-To": when(is_revisit, _record_id("capture", "original_id")),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "Content-Type": "application/http; msgtype=response",
        },
        concat(
            lit(f"HTTP/1.1 200 OK{CRLF}"),
            http_headers,
            lit(CRLF),
            when(is_revisit, "").otherwise(col("html")),
        ),
    )

    def format_related_record(role: str, content_type: str, block: Column) -> Column:
        id_fields = {
            "WARC-Record-ID": _record_id(role, "page_id"),
            "WARC-Concurrent-To": col("capture_id"),
        }
        return _format_record(
            {
                "WARC-Type": role,
                **id_fields,
                **common_fields,
                "Content-Type": content_type,
            },
            block,
        )

    host_header = _format_fields({"Host": regexp_extract("url", "//([^/?#]*)", 1)})
    http_request = concat(
        lit("GET "), "url", lit(f" HTTP/1.1{CRLF}"), host_header, lit(CRLF)
    )
    request = format_related_record(
        "request", "application/http; msgtype=request", http_request
    )
    metadata = format_related_record(
        "metadata",
        "application/warc-fields",
        _format_fields({"page-id": col("page_id").cast("string")}),
    )
    records = array(request, capture, metadata).cast("array<binary>")
    _write_records(
        pages_df.select(explode(records).alias("record")), folder, file_bytes
    )


def _can_stream(files_df: DataFrame) -> bool:
    try:
        for (path,) in files_df.select("path").take(1):
            open_archive(path).close()
    except (OSError, pa.ArrowException) as exc:
        log.warning(
            "archives are read through Spark, each as a whole, since Arrow cannot open them: %s",
            exc,
        )
        return False
    return True


def read_records(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read the archives in ``folder`` as one row per record. Tasks stream the files, buffering a few megabytes.

    ``head`` holds the record's HTTP headers or field list. ``payload_bytes`` and ``payload_digest`` (SHA-256) are
    computed from the bytes read, even when ``with_payload`` is false. Corrupt data yields a row of type 'damaged'.
    Each record must fit in task memory, as must each whole file if only Spark can access the filesystem.
    """
    ship_library(spark)
    files_df = (
        spark.read.format("binaryFile")
        .load(folder)
        .select(col("_metadata.file_path").alias("path"), "content")
    )
    files_df = files_df.drop("content") if _can_stream(files_df) else files_df
    return files_df.mapInArrow(
        partial(record_batches, with_payload=with_payload),
        from_arrow_schema(RECORD_SCHEMA),
    )


def get_header_field(head: Column, name: str) -> Column:
    """Return the value of the first field called ``name`` in a record's ``head``, or null if missing or empty."""
    return nullif(
        regexp_extract(head, rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def assemble_captures(records_df: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with its ``request`` and ``metadata`` records as nested columns.

    The WARC-Concurrent-To reference may be on either record of a pair. If a capture has several related records of one
    type, the lowest ID is used; if it has none, the column is null. A revisit takes its payload from the response it
    refers to and holds that response's metadata in ``original``; if the response is missing, the payload is null.
    Records without a capture are dropped. Duplicate IDs resolve to the latest record, with ties broken by the highest
    values in the remaining columns. A corrupt file yields its intact captures plus a row of type 'damaged' with the
    file path and the error.
    """
    records_df = stored(records_df)
    is_capture = col("record_type").isin("response", "revisit")
    captures_df = records_df.where(is_capture)
    related_df = records_df.where(col("record_type").isin("request", "metadata"))
    related_df = related_df.select(
        "record_type",
        "concurrent_to",
        struct("record_id", "date", "head").alias("record"),
    )

    inbound_refs_df = related_df.select(
        explode("concurrent_to").alias("record_id"), "record_type", "record"
    )
    related_by_id_df = related_df.select(
        col("record.record_id").alias("named_id"), "record_type", "record"
    )
    outbound_refs_df = captures_df.select(
        "record_id", explode("concurrent_to").alias("named_id")
    )
    outbound_refs_df = lookup(
        outbound_refs_df,
        related_by_id_df,
        "named_id",
        spread_by=["record_id"],
        how="inner",
    ).drop("named_id")
    nested = (
        F.min(when(col("record_type") == role, col("record"))).alias(role)
        for role in ("request", "metadata")
    )
    nested = (
        inbound_refs_df.unionByName(outbound_refs_df).groupBy("record_id").agg(*nested)
    )
    captures_df = get_latest_per_key(
        captures_df.drop("concurrent_to"), ["record_id"], ["date"]
    ).join(nested, "record_id", "left")

    responses_df = captures_df.where(col("record_type") == "response")
    originals_df = responses_df.select(
        col("record_id").alias("refers_to"),
        *PAYLOAD_COLUMNS,
        col("metadata").alias("original"),
    )
    is_revisit = col("record_type") == "revisit"
    revisits_df = captures_df.where(is_revisit).drop(*PAYLOAD_COLUMNS)
    revisits_df = lookup(
        revisits_df,
        originals_df,
        "refers_to",
        spread_by=["record_id"],
        keys_from=records_df.where(is_revisit),
    )
    damaged_df = records_df.where(col("record_type") == DAMAGED).drop("concurrent_to")
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).unionByName(
        damaged_df, allowMissingColumns=True
    )
