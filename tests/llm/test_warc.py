"""Tests for reading and writing WARC files. Pages are synthetic, and some archives are deliberately corrupted."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import warc
from tallyhouse.llm.warc_format import encode_gzip_member, read_records
from tests.llm.corpus import collect_by_id, frame, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, tzinfo=UTC)
VALID_MEMBER = encode_gzip_member({"WARC-Type": "resource"}, b"sound")


def make_raw_member(headers: str, body: bytes) -> bytes:
    return gzip.compress(f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + body)


@given(
    st.lists(
        st.binary()
        | st.sampled_from([b"\r\n\r\nWARC/1.1\r\n", VALID_MEMBER, b"x" * 2_000_000]),
        max_size=5,
    )
)
@settings(deadline=None, max_examples=40)
def test_arbitrary_blocks_round_trip_with_correct_offsets(blocks):
    members = [encode_gzip_member({"WARC-Type": "resource"}, block) for block in blocks]
    content = b"".join(members)
    records = list(read_records(io.BytesIO(content)))
    assert [(record.payload, record.error) for record in records] == [
        (block, None) for block in blocks
    ]
    assert [
        content[record.offset : record.offset + record.length] for record in records
    ] == members


def test_gzip_member_can_end_at_any_chunk_offset():
    random_bytes = random.Random(1).randbytes(17_000)
    for size in range(16_150, 16_300):
        for block in (random_bytes[:size], random_bytes[:size] + bytes(300_000)):
            records = read_records(
                io.BytesIO(encode_gzip_member({}, block) + VALID_MEMBER)
            )
            assert [record.payload for record in records] == [block, b"sound"]


@pytest.mark.parametrize(
    "damaged, error",
    [
        (make_raw_member("Content-Length: 9", b"abc\r\n\r\n"), "shorter"),
        (make_raw_member("Content-Length: 2", b"abc\r\n\r\n"), "does not end"),
        (make_raw_member("Content-Length: 3", b"abc\r\n\r\nWARC/1.0"), "does not end"),
        (make_raw_member("Content-Length: -3", b"abc\r\n\r\n"), "no number"),
        (
            make_raw_member(
                "Content-Length: 3\r\nWARC-Block-Digest: sha1:AAAA", b"abc\r\n\r\n"
            ),
            "block-digest does not match",
        ),
        (
            make_raw_member(
                "Content-Length: 3\r\nWARC-Payload-Digest: sha1:AAAA", b"abc\r\n\r\n"
            ),
            "payload-digest does not",
        ),
        (gzip.compress(b"other\r\n\r\n"), "no WARC record"),
        (VALID_MEMBER[:-8] + bytes(8), "corrupt"),
        (b"\x1f\x8b\x08 noise" * 9000, "corrupt"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_record_and_continues(damaged, error):
    first, corrupt, last = read_records(
        io.BytesIO(VALID_MEMBER + damaged + VALID_MEMBER)
    )
    assert error in corrupt.error and corrupt.length == len(damaged)
    assert (first.error, last.error, last.payload) == (None, None, b"sound")


def test_truncated_file_preserves_complete_records():
    for size in range(1, len(VALID_MEMBER)):
        assert [
            bool(record.error)
            for record in read_records(io.BytesIO(VALID_MEMBER + VALID_MEMBER[:size]))
        ] == [False, True]


def test_pages_round_trip_with_revisits_referring_to_max_page_id(big_spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>" * 2_000_000
    html_by_id = {
        1: large_html,
        9: large_html,
        5: large_html,
        2: small_html,
        3: small_html,
        4: None,
        6: "",
        7: huge_html,
    }
    rows = [
        (page_id, f"https://a.example/{page_id}", html)
        for page_id, html in html_by_id.items()
    ]
    rows += [
        rows[0],
        (None, "https://a.example", large_html),
        (10, None, "y"),
        (11, "https://a.example/\r\nX: 1", "y"),
    ]
    pages_df = with_conflicting_columns(frame(big_spark, PAGES_SCHEMA, rows))
    archives_df = warc.write_archives(
        pages_df, str(tmp_path / "a crawl"), CAPTURED_AT, max_file_bytes=600
    )

    index = collect_by_id(
        warc.build_capture_index(warc.read_archives(archives_df)), "page_id"
    )
    assert sorted(index) == sorted([*html_by_id, 10, 11]) and not any(
        row.error for row in index.values()
    )
    for page_id, html in html_by_id.items():
        payload, row = (html or "").encode(), index[page_id]
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        assert (row.record_type, row.refers_to) == (
            ("revisit", 9) if page_id in (1, 5) else ("response", None)
        )
    assert (index[10].url, index[11].url) == (
        "urn:page:10",
        "https://a.example/%0D%0AX:%201",
    )
    contents = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "a crawl").glob("*.warc.gz")
    ]
    assert len(contents) > 1 and b"".join(contents).count(large_html.encode()) == 1


def test_discovers_third_party_archives_and_reports_dangling_revisit(spark, tmp_path):
    digest_header = f"WARC-Payload-Digest: SHA-256:{hashlib.sha256(b'hi').hexdigest()}"
    response_headers = f"warc-type: response\r\nContent-Type:\r\n application/http\r\n{digest_header}\r\nContent-Length: 21"
    revisit_headers = f"WARC-Type: revisit\r\nWARC-Refers-To: <urn:gone>\r\n{digest_header}\r\nContent-Length: 0"
    (tmp_path / "day 1").mkdir()
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "day 1" / "x.warc.gz").write_bytes(
        VALID_MEMBER
        + make_raw_member(response_headers, b"HTTP/1.1 200 OK\r\n\r\nhi\r\n\r\n")
        + make_raw_member(revisit_headers, b"\r\n\r\n")
    )
    index_df = warc.build_capture_index(
        warc.read_archives(warc.list_archives(spark, str(tmp_path)))
    )
    assert sorted(
        index_df.select("record_type", "payload_bytes", "error").collect()
    ) == [
        ("response", 2, None),
        ("revisit", None, "the revisited response was not found"),
    ]
