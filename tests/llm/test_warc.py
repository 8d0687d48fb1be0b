"""Tests for WARC archives: file format, lossless round trips via the index and coalesced reads."""

import base64
import gzip
import hashlib
import re
from collections import Counter
from datetime import datetime, timezone

import pytest

from tapledger.llm.warc import ReadPlan, coalesce_reads, read_records, write_warc
from tapledger.llm.warc_format import (
    CorruptRecordError,
    WarcRecord,
    build_http_header,
    serialize_record,
)
from tests.llm.corpus import LONG_TEXT, generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic page whose URL and body attempt WARC header injection.
HEADER_INJECTION_PAGE = (
    5,
    "http://example.com/a b\r\nWARC-Type: revisit",
    "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
)
RESPONSES = [
    (1, None, None),
    (3, "http://example.com/3", "copy"),
    (4, "", LONG_TEXT),
    HEADER_INJECTION_PAGE,
    (None, None, "alone"),
]
RESPONSES += [
    (page_id, f"http://example.com/{page_id}", generate_text(page_id, page_id))
    for page_id in range(100, 160)
]
REVISITS = [
    (2, "http://example.com/2", ""),
    (None, "http://example.com/", "copy"),
    RESPONSES[1],
]
REVISITS += [
    (page_id, f"http://example.com/{page_id}", "copy") for page_id in range(10, 40)
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("warc") / "a folder"
    pages_df = create_df(spark, PAGES_SCHEMA, REVISITS + RESPONSES)
    captured_at = datetime(2024, 5, 6, tzinfo=timezone.utc)
    return warc_dir, write_warc(
        with_conflicting_columns(pages_df),
        str(warc_dir),
        captured_at,
        archive_bytes=9000,
    )


def build_expected_record(page, record_type, refers_to=None):
    payload = (page[2] or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page[0],
        record_type,
        len(payload),
        digest,
        refers_to,
        payload if record_type == "response" else None,
    )


def test_pages_round_trip_as_response_or_revisit_records(stored):
    warc_dir, index_df = stored
    actual = (
        read_records(
            index_df, str(warc_dir), ReadPlan(max_request=3000, split_bytes=5000)
        )
        .drop("url")
        .collect()
    )
    expected = [build_expected_record(page, "response") for page in RESPONSES]
    expected += [
        build_expected_record(page, "revisit", 3 if page[2] else 1) for page in REVISITS
    ]
    assert Counter(
        (*row[:-1], row.payload and bytes(row.payload)) for row in actual
    ) == Counter(expected)
    assert Counter(collect_sorted_tuples(index_df, "page_id", "url")) == Counter(
        page[:2] for page in RESPONSES + REVISITS
    )


def test_archives_can_be_read_sequentially_without_index(stored):
    records = []
    archives = list(stored[0].glob("*.warc.gz"))
    for path in archives:
        remaining = gzip.decompress(path.read_bytes())
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            records.append(
                dict(
                    line.split(": ", 1)
                    for line in header.decode("ascii").split("\r\n")[1:]
                )
            )
            length = int(records[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    assert len(archives) > 4 and len(records_by_id) == len(archives) + len(
        RESPONSES
    ) + len(REVISITS)
    assert all(
        re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", record_id)
        for record_id in records_by_id
    )
    assert {record["WARC-Date"] for record in records} == {"2024-05-06T00:00:00Z"}
    for revisit in (record for record in records if record["WARC-Type"] == "revisit"):
        assert (
            records_by_id[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == revisit["WARC-Payload-Digest"]
        )


def test_filtered_index_reads_only_selected_byte_ranges(stored, tmp_path):
    warc_dir, index_df = stored
    selected_df = index_df.filter("page_id IN (5, 120, 121)")
    for location in selected_df.collect():
        # Copy only the selected records, leaving all other bytes zeroed.
        sparse_copy = tmp_path / location.file
        sparse_copy.touch()
        with sparse_copy.open("r+b") as file:
            file.seek(location.offset)
            file.write(
                (warc_dir / location.file).read_bytes()[
                    location.offset : location.offset + location.length
                ]
            )
    assert collect_sorted_tuples(
        read_records(selected_df, str(tmp_path)), "page_id", "url"
    ) == [
        (5, "http://example.com/a%20b%0D%0AWARC-Type:%20revisit"),
        (120, "http://example.com/120"),
        (121, "http://example.com/121"),
    ]


def test_coalesce_reads_respects_max_gap_and_request_size():
    byte_ranges = [(0, 10), (0, 10), (15, 10), (31, 10), (41, 500), (541, 1)]
    groups = coalesce_reads(
        ({"offset": offset, "length": length} for offset, length in byte_ranges),
        ReadPlan(max_gap=5, max_request=100),
    )
    assert [[location["offset"] for location in group] for group in groups] == [
        [0, 0, 15],
        [31],
        [41],
        [541],
    ]


def test_unpack_rejects_corrupt_records():
    # Deliberately corrupt inputs: a digest mismatch, a truncated gzip member and a non-WARC gzip member.
    member = serialize_record(
        {"WARC-Type": "response", "WARC-Payload-Digest": "sha1:WRONG"},
        build_http_header(1) + b"x",
    )
    for corrupt_member in (member, member[:-5], gzip.compress(b"text")):
        with pytest.raises(CorruptRecordError):
            WarcRecord.unpack(corrupt_member)


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        read_records(
            write_warc(create_df(spark, PAGES_SCHEMA, []), str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )
