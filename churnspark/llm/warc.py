"""Write pages to Zstandard-compressed WARC archives and read archives into a DataFrame."""

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from churnspark.llm import warc_format
from churnspark.llm.batches import rows_to_batches, rebatch_by_size
from churnspark.llm.columns import encode_utf8
from churnspark.llm.warc_format import ArchiveError, parse_int64
from churnspark.operators.lookups import join_lookup
from churnspark.workspace import materialize

MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 10_000
# Larger archives are streamed instead of loaded by Spark, and must be on a file system that PyArrow supports.
MAX_LOADED_BYTES = 64 << 20

_DICTIONARY_SAMPLE_RECORDS = 200
_BUFFER_BYTES = 4 << 20
_PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FRAMES_SCHEMA = pa.schema({"frame": pa.binary()})
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
    level: int = 3,
) -> None:
    """Write one WARC record per row to the new directory ``path``, dated ``fetched_at`` (default: now).

    The payload is the UTF-8 encoded ``html``, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the largest ``page_id`` become response records, and the rest
    become revisit records that refer to that page. If none has an ID, all are responses.

    Spaces and control characters in URLs are percent-encoded, and a null URL is written as ``about:blank``. IDs are
    stored in the extension fields ``Page-ID`` and ``Refers-To-Page-ID``, which are omitted if null. Duplicate rows
    each get a record, pages are never truncated, extra columns are ignored, and empty input writes no records.

    Output goes through Spark's text writer, so task retries leave no partial or duplicate archives. The writer
    names files ``part-*.txt`` and appends a line separator to each row, which is set to an empty skippable frame.
    """
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", encode_utf8("html").alias("payload")
    )
    payloads = payloads.withColumn("digest", F.unhex(F.sha1("payload")))
    originals = materialize(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n_copies"))
        .where("n_copies > 1")
        .drop("n_copies")
    )
    refers_to = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    deduplicated = join_lookup(
        payloads, originals, ["digest"], spread_by="page_id"
    ).select(
        "page_id",
        "url",
        "digest",
        refers_to.alias("refers_to"),
        F.length("payload").alias("length"),
        F.when(refers_to.isNull(), F.col("payload"))
        .otherwise(F.lit(b""))
        .alias("payload"),
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def iter_frames(records: Iterator[bytes]) -> Iterator[dict]:
        while samples := list(
            islice(records, min(_DICTIONARY_SAMPLE_RECORDS, records_per_archive))
        ):
            dictionary_frame, compressor = warc_format.build_dictionary_compressor(
                samples, level
            )
            yield {"frame": dictionary_frame}
            for record in chain(
                samples, islice(records, records_per_archive - len(samples))
            ):
                yield {"frame": compressor.compress(record)}

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(date, **page)
            for batch in rebatch_by_size(batches, "payload")
            for page in batch.to_pylist()
        )
        return rows_to_batches(iter_frames(records), _FRAMES_SCHEMA, "frame")

    (
        deduplicated.mapInArrow(compress_batches, from_arrow_schema(_FRAMES_SCHEMA))
        .select(F.col("frame").cast("string"))
        .write.option("maxRecordsPerFile", records_per_archive + 1)
        .text(
            path, compression="none", lineSep=warc_format.EMPTY_SKIPPABLE_FRAME.decode()
        )
    )


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_loaded_bytes: int = MAX_LOADED_BYTES,
) -> DataFrame:
    """Read the archives at ``path`` into one row per record, without a shuffle.

    Each row has the ``archive`` path, the frame ``offset``, the main WARC fields, the ``payload`` without HTTP
    headers, ``payload_bytes`` and ``payload_digest`` (hex; SHA-1 unless the record declares another algorithm).
    Revisit records have a null payload and report the size and digest of the referenced payload.

    A corrupt frame, a malformed header, or a length or digest mismatch fails the job. With ``strict=False`` it
    produces a row with only ``archive``, ``offset`` and ``error`` set, and reading continues. Empty files and
    directories produce no rows.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                with _open_archive(archive, content.as_buffer()) as stream:
                    yield from rows_to_batches(
                        _iter_archive_rows(archive, stream, strict),
                        _RECORDS_SCHEMA,
                        "payload",
                    )

    archives = spark.read.format("binaryFile").load(path)
    loaded = archives.where(F.col("length") <= max_loaded_bytes).select(
        "path", "content"
    )
    streamed = archives.where(F.col("length") > max_loaded_bytes).select(
        "path", F.lit(None).cast("binary")
    )
    return loaded.union(streamed).mapInArrow(
        parse_batches, from_arrow_schema(_RECORDS_SCHEMA)
    )


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    digest: bytes,
    refers_to: int | None,
    length: int,
    payload: bytes,
) -> bytes:
    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_page_id}/{digest.hex()}').urn}>"

    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": warc_format.format_digest(digest),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(refers_to),
            "Refers-To-Page-ID": refers_to,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n"
    return warc_format.format_record(fields, http_header.encode() + payload)


def _open_archive(archive: str, content: pa.Buffer | None) -> BinaryIO:
    if content is not None:
        return io.BufferedReader(pa.BufferReader(content), _BUFFER_BYTES)
    filesystem, path = pyarrow.fs.FileSystem.from_uri(quote(archive, safe=":/@"))
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def _iter_archive_rows(archive: str, stream: BinaryIO, strict: bool) -> Iterator[dict]:
    for offset, content in warc_format.read_frames(stream):
        try:
            if isinstance(content, ArchiveError):
                raise content
            row = _record_to_row(warc_format.parse_record(content))
        except ArchiveError as error:
            if strict:
                raise ArchiveError(f"{archive} at byte {offset}: {error}") from error
            row = {"error": str(error)}
        yield {"archive": archive, "offset": offset, **row}


def _record_to_row(record: warc_format.WarcRecord) -> dict:
    fields = record.fields
    is_revisit = record.fields["warc-type"] == "revisit"
    if labelled_digest := fields.get("warc-payload-digest"):
        digest = warc_format.parse_digest(labelled_digest)[1].hex()
    else:
        digest = None if is_revisit else hashlib.sha1(record.payload).hexdigest()
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "fetched_at": record.date,
        "page_id": parse_int64(fields.get("page-id")),
        "refers_to": parse_int64(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": (
            parse_int64(record.http.get("content-length"))
            if is_revisit
            else len(record.payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else record.payload,
    }
