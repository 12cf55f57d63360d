"""Tests for reading and writing WARC archives. All pages are synthetic."""

import gzip
import re
from collections import Counter
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from phenoloom.llm.warc import (
    coalesce_ranges,
    read_index,
    read_pages,
    read_records,
    write_archives,
)
from tests.llm.support import count_row_occurrences, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
AT_LIMIT, BELOW_LIMIT = "é" * 500, "x" * 999
FORGED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"

# Pairs of (page row, ID of the original page for a revisit record or None for a response record).
CASES = [
    *(((page_id, "http://a.org/", AT_LIMIT), 3) for page_id in (1, 2, 2, None)),
    *[((3, None, AT_LIMIT), None)] * 2,
    *(((page_id, "http://b.org/", BELOW_LIMIT), None) for page_id in (4, 5)),
    *(
        ((page_id, "", html), None)
        for page_id, html in (
            (6, None),
            (7, ""),
            (8, FORGED_WARC_HEADER),
            (9, "long page " * 900_000),
        )
    ),
    ((10, "http://c.org/é\r\nWARC-Type: revisit", "\x00"), None),
]


@pytest.fixture
def folder(table, tmp_path):
    path = tmp_path / "two words"
    write_archives(
        with_clashing_columns(
            table(PAGES_SCHEMA, [page for page, _ in CASES]).repartition(2)
        ),
        str(path),
    )
    return path


def test_pages_round_trip(spark, nothing_is_small, folder):
    expected = Counter()
    for (page_id, _, html), original_id in CASES:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("revisit", None) if original_id else ("response", payload)
        )
        expected[
            page_id,
            record_type,
            original_id,
            len(payload),
            sha1(payload).hexdigest(),
            stored_payload,
        ] += 1
    records_df = read_records(read_index(spark, str(folder)), str(folder))
    assert (
        count_row_occurrences(
            records_df, *(name for name in records_df.columns if name != "url")
        )
        == expected
    )
    assert (
        records_df.filter("page_id = 10").first().url
        == "http://c.org/%C3%A9%0D%0AWARC-Type:%20revisit"
    )


def test_revisits_resolve_payload_from_filtered_out_response(spark, folder):
    filtered_index_df = read_index(spark, str(folder)).filter("NOT page_id <=> 3")
    expected = Counter(
        (page_id, url, html or "") for (page_id, url, html), _ in CASES if page_id != 3
    )
    assert (
        count_row_occurrences(
            read_pages(filtered_index_df, str(folder)), "page_id", "url", "html"
        )
        == expected
    )


def test_archives_can_be_scanned_without_index(folder):
    headers = []
    for archive in folder.glob("*.warc.gz"):
        remaining = gzip.decompress(archive.read_bytes())
        while remaining:
            raw_header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert raw_header.startswith(b"WARC/1.1\r\n")
            headers.append(
                dict(re.findall(r"\n([\w-]+): ([^\r]*)", raw_header.decode()))
            )
            length = int(headers[-1]["Content-Length"])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            remaining = remaining[length + 4 :]
    assert len(headers) == len(CASES)
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } < response_ids


def test_parses_only_selected_records_and_detects_corruption(spark, folder):
    index_df = read_index(spark, str(folder))
    entry = index_df.filter("page_id = 9").first()
    # Deliberately corrupt one record.
    with open(folder / entry.archive, "r+b") as archive:
        archive.seek(entry.offset + entry.length - 8)
        archive.write(b"\0\0\0\0")
    assert (
        len(read_records(index_df.filter("page_id != 9"), str(folder)).collect())
        == len(CASES) - 2
    )
    with pytest.raises(PythonException, match="CRC"):
        read_records(index_df, str(folder)).collect()


def test_coalesces_nearby_byte_ranges():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 80), (80, 200), (200, 201)]
    expected_groups = [ranges[:3], ranges[3:5], [(80, 200)], [(200, 201)]]
    assert list(coalesce_ranges(ranges, max_gap=5, max_read=50)) == expected_groups


def test_empty_table(table, tmp_path):
    index_df = write_archives(table(PAGES_SCHEMA, []), str(tmp_path))
    assert (
        read_records(index_df, str(tmp_path)).count()
        == read_pages(index_df, str(tmp_path)).count()
        == 0
    )
