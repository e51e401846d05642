"""Test WARC archive round trips, format compliance and corruption reporting."""

import hashlib
import io
import struct
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from churnspark.llm import jobs
from churnspark.llm.warc import read_archives, write_archives
from churnspark.llm.warc_format import (
    ArchiveError,
    format_record,
    parse_record,
    read_frames,
    build_dictionary_compressor,
)
from churnspark.operators.lookups import BROADCAST_ROWS_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-01-01T00:00:00Z",
}


def expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    for page_id, payload in payloads:
        canonical_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        metadata = page_id, len(payload), hashlib.sha1(payload).hexdigest()
        yield (
            (*metadata, "revisit", canonical_id, None)
            if is_revisit
            else (*metadata, "response", None, payload)
        )


def compress_records(records):
    dictionary, compressor = build_dictionary_compressor(records, level=3)
    return dictionary, [compressor.compress(record) for record in records]


@pytest.mark.parametrize(
    "at_scale", [False, True], ids=["broadcast and loaded", "shuffled and streamed"]
)
def test_edge_case_pages_round_trip(spark, tmp_path, set_conf, at_scale):
    html_bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(300_000, 0),
        *["x" * 999, "é" * 500, generate_text(400, 1)] * 30,
    ]
    pages = [
        (page_id - 5, f"https://example.com/{page_id}", html)
        for page_id, html in enumerate(html_bodies)
    ]
    pages += [pages[-1], (None, None, html_bodies[-1]), *[(None, "", "y" * 2000)] * 2]
    pages.append((2**63 - 1, "http://example.com/a b\r\nX: y", ""))
    if at_scale:
        set_conf(BROADCAST_ROWS_SETTING, "0")
    path = f"{tmp_path}/my archives"
    fetched_at = datetime(2025, 3, 1, 12, tzinfo=UTC)
    pages_df = with_conflicting_columns(documents(spark, pages, PAGE_SCHEMA))
    write_archives(
        pages_df.coalesce(2), path, fetched_at=fetched_at, records_per_archive=20
    )

    records = (
        read_archives(spark, path, max_loaded_bytes=0 if at_scale else 2**30)
        .toArrow()
        .to_pylist()
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert Counter(
        tuple(record[column] for column in columns) for record in records
    ) == Counter(expected_records(pages))
    assert {record["fetched_at"] for record in records} == {fetched_at}
    urls = {record["url"] for record in records}
    assert {
        "about:blank",
        "http://example.com/a%20b%0D%0AX:%20y",
        "https://example.com/7",
    } <= urls
    response_page_ids = {
        record["record_id"]: record["page_id"]
        for record in records
        if record["record_type"] == "response"
    }
    assert all(
        response_page_ids.get(record["refers_to_record"]) == record["refers_to"]
        for record in records
    )

    # Given the dictionary, any Zstandard decoder can decompress an entire archive to plain WARC.
    record_counts = []
    for archive in (tmp_path / "my archives").glob("part-*"):
        content = archive.read_bytes()
        magic, dictionary_size = struct.unpack_from("<II", content)
        decoder = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content[8 : 8 + dictionary_size])
        )
        decompressed = decoder.stream_reader(content, read_across_frames=True).readall()
        record_counts.append(decompressed.count(b"\r\nWARC-Record-ID: "))
        assert magic == 0x184D2A5D
    assert sum(record_counts) == len(pages) and max(record_counts) == 20


def test_archived_pages_job_matches_reference(spark, medium_dir):
    pages = [tuple(row.values()) for row in read_rows(medium_dir, "pages")]
    results = jobs.archived_pages(spark, medium_dir).collect()
    assert sorted(row[:5] for row in results) == sorted(
        record[:5] for record in expected_records(pages)
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_archives(documents(spark, [], PAGE_SCHEMA), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").isEmpty()


def test_corrupt_frames_raise_in_strict_mode_and_are_isolated_otherwise(
    spark, tmp_path
):
    # Deliberately corrupt the second frame and truncate the last.
    dictionary, frames = compress_records(
        [format_record(WARC_HEADERS, generate_text(300, i).encode()) for i in range(5)]
    )
    frames[1] = frames[1][:-6] + bytes(6)
    (tmp_path / "damaged.warc.zst").write_bytes(dictionary + b"".join(frames)[:-9])

    rows = read_archives(spark, str(tmp_path), strict=False).orderBy("offset").collect()
    expected_payloads = [
        None if i in (1, 4) else generate_text(300, i).encode() for i in range(5)
    ]
    assert [row.payload for row in rows] == expected_payloads
    assert [row.offset for row in rows if row.error] == [
        len(dictionary + b"".join(frames[:n])) for n in (1, 4)
    ]
    with pytest.raises(PythonException, match="damaged frame"):
        read_archives(spark, str(tmp_path)).collect()


def test_reads_archives_with_uncompressed_compressed_or_no_dictionary():
    records = [
        format_record(WARC_HEADERS, generate_text(300, seed).encode())
        for seed in range(50)
    ]
    dictionary, frames = compress_records(records)
    compressed_dictionary = zstandard.compress(dictionary[8:])
    for content in (
        dictionary + b"".join(frames),
        struct.pack("<II", 0x184D2A5D, len(compressed_dictionary))
        + compressed_dictionary
        + b"".join(frames),
        b"".join(map(zstandard.compress, records)),
    ):
        assert [record for _, record in read_frames(io.BytesIO(content))] == records
    for invalid_content in (b"".join(frames), dictionary[:-5], b"not an archive"):
        assert [
            type(error) for _, error in read_frames(io.BytesIO(invalid_content))
        ] == [ArchiveError]


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        (
            format_record(WARC_HEADERS, b"abc").replace(b"WARC/1.1", b"WARC/9"),
            "version",
        ),
        (
            format_record(WARC_HEADERS | {"WARC-Record-ID": None}, b"abc"),
            "missing field",
        ),
        (format_record(WARC_HEADERS | {"WARC-Date": "yesterday"}, b"abc"), "date"),
        (format_record(WARC_HEADERS | {"No colon\r\nX": 1}, b"abc"), "malformed field"),
        (
            format_record(WARC_HEADERS, b"abc").replace(b"Length: 3", b"Length: 4"),
            "length",
        ),
        (format_record(WARC_HEADERS, b"abc")[:-1], "length"),
        (format_record(WARC_HEADERS, b"abc") * 2, "length"),
        (
            format_record(
                WARC_HEADERS | {"WARC-Block-Digest": f"sha256:{'0' * 64}"}, b"abc"
            ),
            "does not have the digest",
        ),
        (
            format_record(WARC_HEADERS | {"WARC-Payload-Digest": "sha1:!"}, b"abc"),
            "malformed digest",
        ),
    ],
)
def test_rejects_malformed_records(record, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        parse_record(record)
