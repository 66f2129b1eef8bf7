"""Tests for WARC I/O and recovery, using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, table
from tests.support import assert_same_rows
from tillroll.llm import warc
from tillroll.llm.warc_format import Gap, Record, encode_record, recover_records

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id: int, compress: bool) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024-03-01",
    }
    return encode_record(headers, generate_text(record_id, 30).encode(), compress)


def recover_from_bytes(
    data: bytes, max_record_bytes: int = 2**20
) -> list[Record | Gap]:
    entries = list(recover_records(io.BytesIO(data), len(data), max_record_bytes))
    assert [entry.start for entry in entries] + [len(data)] == [0] + [
        entry.stop for entry in entries
    ]
    return entries


def read_archived_pages(spark, archive_dir):
    return warc.resolve_revisits(
        warc.captured_pages(warc.scan_archives(spark, str(archive_dir)))
    )


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_with_revisits(spark, tmp_path, compress, scalable_steps_only):
    dedupable_html = "é" * 50
    short_html = "é" * 49 + "x"
    url = "http://a.test/" + "long" * 9000
    nested_warc_html = make_warc_record(1, compress=False).decode() + generate_text(
        1, 300_000
    )
    rows = [
        (5, url, dedupable_html),
        (2, url, dedupable_html),
        (2, url, dedupable_html),
        (None, url, dedupable_html),
        (6, url, short_html),
        (7, url, short_html),
        (8, None, None),
        (9, "http://a.test/x y\r\nWARC-Type: forged", nested_warc_html),
    ]
    archive_dir = tmp_path / "my archives 100%"
    manifest_df = warc.write_archives(
        table(spark, rows, PAGES_SCHEMA), str(archive_dir), compress=compress
    )
    assert sum(row.n_records for row in manifest_df.collect()) == len(rows)
    assert_same_rows(
        read_archived_pages(spark, archive_dir).select(
            "page_id", "url", "payload", "record_type", "refers_to"
        ),
        [
            (5, url, dedupable_html.encode(), "revisit", 2),
            (2, url, dedupable_html.encode(), "response", None),
            (2, url, dedupable_html.encode(), "response", None),
            (None, url, dedupable_html.encode(), "revisit", 2),
            (6, url, short_html.encode(), "response", None),
            (7, url, short_html.encode(), "response", None),
            (8, "about:blank", b"", "response", None),
            (
                9,
                "http://a.test/x%20y%0D%0AWARC-Type:%20forged",
                nested_warc_html.encode(),
                "response",
                None,
            ),
        ],
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(table(spark, rows, PAGES_SCHEMA), str(archive_dir))


def test_recovers_records_after_corruption_and_logs_gap(spark, tmp_path):
    rows = [(n, "http://a.test/", generate_text(n % 4, 50)) for n in range(6)]
    warc.write_archives(table(spark, rows, PAGES_SCHEMA).coalesce(1), str(tmp_path))
    [archive] = Path(tmp_path).glob("*.warc.gz")
    data = bytearray(archive.read_bytes())
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 6
    target_record = next(
        record for record in recover_from_bytes(data) if record.fields["page-id"] == "1"
    )
    data[target_record.start + 60] ^= 0xFF
    archive.write_bytes(data)
    quarantine_df = warc.quarantine_log(warc.scan_archives(spark, str(tmp_path)))
    assert_same_rows(
        quarantine_df.drop("archive"),
        [(target_record.start, target_record.stop, "corrupt gzip member")],
    )
    assert_same_rows(
        read_archived_pages(spark, tmp_path).select("page_id", "payload"),
        [*((n, rows[n][2].encode()) for n in (0, 2, 3, 4)), (5, None)],
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(st.booleans(), min_size=5, max_size=5),
    st.integers(0, 1600),
    st.integers(0, 500),
    st.sampled_from([b"", b"\0" * 40_000, b"\x1f\x8b\x08", b"WARC/1.1\r\n"])
    | st.binary(),
)
def test_recovers_all_intact_records_after_arbitrary_corruption(
    compress_flags, start, length, replacement
):
    records = [
        make_warc_record(record_id, compress)
        for record_id, compress in enumerate(compress_flags)
    ]
    data = b"".join(records)
    corrupted = data[:start] + replacement + data[start + length :]
    blocks = [
        entry.block
        for entry in recover_from_bytes(corrupted)
        if isinstance(entry, Record)
    ]
    original_blocks = [generate_text(record_id, 30).encode() for record_id in range(5)]
    assert set(blocks) <= set(original_blocks)
    assert all(
        block in blocks
        for block, raw in zip(original_blocks, records)
        if raw in corrupted
    )


@pytest.mark.parametrize(
    ("old", "new", "reason"),
    [
        (b"WARC/1.1", b"WARC/9.9", "no version line"),
        (b"WARC-Date:", b"WARC-Date ", "malformed header"),
        (b"Content-Length: 1", b"Content-Length: -", "malformed header"),
        (b"Content-Length: 1", b"Content-Length: 2", "wrong content length"),
        (b"Content-Length: 1", b"Content-Length: 99999", "record cut off"),
        (b".\r\n\r\n", b"!\r\n\r\n", "wrong block digest"),
    ],
)
def test_gap_reports_validation_failure_reason(old, new, reason):
    gap, valid_record = recover_from_bytes(
        make_warc_record(0, False).replace(old, new) + make_warc_record(1, False)
    )
    assert (gap.reason, valid_record.fields["warc-record-id"]) == (reason, "1")


def test_parses_format_variants_and_reports_oversized_records():
    digest = base64.b32encode(hashlib.sha1(b"hi").digest())
    data = (
        b"WARC/1.0\r\nwarc-type:resource\r\nWARC-Record-ID: <a>\r\nWARC-Date: 2024\r\nNote: two\r\n"
        b"\tlines\r\nWARC-Block-Digest: sha1:%b\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        % digest
    )
    [record] = recover_from_bytes(data)
    assert (record.fields["note"], record.payload()) == ("two lines", b"hi")
    for archive_bytes in (data, gzip.compress(data)):
        assert recover_from_bytes(archive_bytes, max_record_bytes=50) == [
            Gap(0, len(archive_bytes), "record too large")
        ]


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        warc.write_archives(
            table(spark, [], PAGES_SCHEMA), str(tmp_path / "new")
        ).collect()
        == []
    )
    assert read_archived_pages(spark, tmp_path / "new").collect() == []
