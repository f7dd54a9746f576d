"""Write and read deduplicated WARC 1.1 archives, and resolve their revisit records.

Only headers are shuffled by payload digest. Even a payload shared by a third of the crawl is pre-aggregated to
one row per task before that shuffle, and is stored once.
"""

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apexwatch.llm.frames import null_safe_key
from apexwatch.operators.joins import broadcast_if_small, lookup_join
from apexwatch.scratch import materialize
from apexwatch.storage.folder import Folder

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 20_000

RECORD_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, record_id STRING, "
    "payload_digest STRING, payload_bytes BIGINT, payload BINARY"
)

# Values defined by the WARC standard, and the target URI used for pages without a URL.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_FALLBACK_URL = "about:blank"


def pages_to_captures(pages: DataFrame) -> DataFrame:
    """Select ``page_id``, ``url`` and the UTF-8 encoded ``html`` as ``payload``."""
    return pages.select("page_id", "url", F.col("html").cast("binary").alias("payload"))


def write_archives(
    captures: DataFrame,
    path: str,
    written_at: datetime,
    min_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row of ``captures`` (``page_id``, ``url``, ``payload``) to the new folder ``path``.

    Identical payloads of at least ``min_bytes`` are deduplicated: the lowest ``page_id`` becomes a response and
    the others become revisits. Each record is a separate gzip member with newly generated, deterministic headers.

    Null payloads are written as empty, and long payloads are not truncated. Null ids sort last. Rows tied for the
    lowest id all become responses, so duplicate rows are preserved. Line breaks in URLs are percent-encoded.
    Empty input produces an archive with no records. Other columns are ignored.
    """
    df = captures.select(
        "page_id",
        _target_uri().alias("url"),
        F.coalesce("payload", F.lit(b"")).alias("payload"),
    )
    df = df.withColumns(
        {"digest": F.sha2("payload", 256), "page": null_safe_key("page_id")}
    )
    headers = materialize(df.where(F.length("payload") >= min_bytes).drop("payload"))
    originals = materialize(
        headers.groupBy("digest")
        .agg(
            F.expr("min(struct(isnull(page_id), page_id, page, url)) AS first"),
            F.expr("count(*) AS captures"),
        )
        .where("captures > 1")
        .selectExpr(
            "digest", "first.page AS original_page", "first.url AS original_url"
        )
    )
    revisits = (
        lookup_join(headers, originals, ["digest"])
        .where("page != original_page")
        .drop("page_id", "url")
    )
    records = df.join(
        broadcast_if_small(revisits.distinct()), ["page", "digest"], "left"
    )

    # Spark's built-in writer supports every file system and commits a task's files exactly once, even with retries.
    warc_date = f"{written_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    members = records.select(
        F.arrow_udf(_gzip_members, "binary")(_record(warc_date)).cast("string")
    )
    members.write.options(
        lineSep="\0", compression="none", maxRecordsPerFile=RECORDS_PER_FILE
    ).text(path)
    folder = Folder(captures.sparkSession, path)
    for name in folder.glob("part-*.txt"):
        folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(
    spark: SparkSession, path: str | list[str], payloads: bool = True
) -> DataFrame:
    """Read response and revisit records from plain or gzipped archives (up to 2 GB each) as ``RECORD_SCHEMA``.

    For responses, the payload size is computed and the SHA-256 verified; a corrupt or truncated archive raises an
    error. Revisits carry only the digest from their header. If ``payloads`` is false, ``payload`` is omitted.
    """
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(RECORD_SCHEMA)
            if payloads or field.name != "payload"
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for records in batched(_parse_archive(content.as_py()), 256):
                    yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files.select("content").mapInArrow(parse_batches, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's size and payload from its response, adding the response's ``page_id`` as ``refers_to``.

    If several responses share a digest, the one with the lowest id is used. Unmatched revisits keep their nulls.
    """
    records = materialize(records)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").drop(*payload_cols)
    originals = materialize(
        responses.join(
            broadcast_if_small(revisits.select("payload_digest").distinct()),
            "payload_digest",
            "left_semi",
        )
        .groupBy("payload_digest")
        .agg(
            F.min(
                F.struct(
                    F.isnull("page_id"),
                    F.col("page_id").alias("refers_to"),
                    *payload_cols,
                )
            ).alias("first")
        )
        .select(
            "payload_digest",
            *(f"first.{name}" for name in ("refers_to", *payload_cols)),
        )
    )
    resolved = lookup_join(revisits, originals, ["payload_digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def merge_archives(
    spark: SparkSession, sources: list[str], path: str, written_at: datetime
) -> None:
    """Merge the archives of several crawls into one set, deduplicating payloads across crawls."""
    records = resolve_revisits(read_archives(spark, sources))
    if orphan := records.where("payload_bytes IS NULL").select("record_id").first():
        raise ValueError(f"no archive holds the response of revisit {orphan.record_id}")
    write_archives(records, path, written_at)


def _target_uri() -> Column:
    return F.coalesce(
        F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A"),
        F.lit(_FALLBACK_URL),
    )


def _record_id(page_col: str, url_col: str, warc_date: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's record id without a lookup."""
    name_hash = F.md5(F.concat_ws("\n", page_col, url_col, "digest", F.lit(warc_date)))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _record(warc_date: str) -> Column:
    is_revisit = F.col("original_page").isNotNull()
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload"))
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page", "url", warc_date),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("original_page", "original_url", warc_date)
        ),
        "WARC-Refers-To-Target-URI": F.col("original_url"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    return F.concat(header.cast("binary"), body, F.lit(b"\r\n\r\n"))


def _gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record, omitting the trailing zero byte that the writer adds back as its line separator.

    That byte is the most significant byte of the gzip size field. For records of 16 MiB or more it is nonzero, so
    an empty member is appended to supply it.
    """
    members = (
        gzip.compress(record.as_py(), compresslevel=3, mtime=0) for record in records
    )
    empty_member = gzip.compress(b"", mtime=0)
    return pa.array(
        [(member + empty_member if member[-1] else member)[:-1] for member in members],
        pa.binary(),
    )


def _parse_archive(content: bytes) -> Iterator[dict]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        fields = _parse_fields(stream)
        block = stream.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        if fields.get("warc-type") in ("response", "revisit"):
            yield _parse_record(fields, block)


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.removeprefix(" ")
    return fields


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    algorithm, _, digest = fields.get("warc-payload-digest", "").rpartition(":")
    url = fields.get("warc-target-uri")
    record = {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": None if url == _FALLBACK_URL else url,
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "payload_digest": digest or None,
    }
    if record["record_type"] == "revisit":
        return record
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(b"\r\n\r\n")[2] if is_http else block
    actual_digest = hashlib.sha256(payload).hexdigest()
    if (
        algorithm == "sha256"
        and len(digest) == len(actual_digest)
        and digest.lower() != actual_digest
    ):
        raise ValueError(
            f"the payload of record {record['record_id']} does not match its digest"
        )
    return {
        **record,
        "payload_digest": digest or actual_digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }
