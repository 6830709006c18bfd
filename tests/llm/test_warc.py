"""WARC read, write and recovery tests. All pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linestate.llm.warc import quarantine_gaps, scan_archives, write_archives
from linestate.llm.warc_records import Gap, Record, SalvageReader, format_record
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, generate_prose
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def record(number, compress=False, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{number}>",
        "WARC-Date": "2024",
    }
    return format_record(fields, block or generate_prose(number, 40).encode(), compress)


def salvage_records(content, max_record_bytes=1 << 20):
    return list(SalvageReader(pa.BufferReader(content), max_record_bytes))


@settings(deadline=None, max_examples=400)
@given(st.booleans(), st.integers(0, 2500), st.integers(0, 700), st.binary(max_size=30))
def test_recovers_intact_records_and_reports_remaining_bytes_as_gaps(
    compress, offset, num_deleted, inserted
):
    records = [record(number, compress) for number in range(6)]
    archive = b"".join(records)
    damaged = archive[:offset] + inserted + archive[offset + num_deleted :]
    items = salvage_records(damaged)
    assert [0, *(item.end for item in items)] == [
        *(item.start for item in items),
        len(damaged),
    ]
    recovered = [item for item in items if isinstance(item, Record)]
    assert {raw for raw in records if raw in damaged} <= {
        damaged[r.start : r.end] for r in recovered
    }
    assert {item.payload for item in recovered} <= {
        generate_prose(number, 40).encode() for number in range(6)
    }


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"noise WARC/1.1\r\n \x1f\x8b\x08" * 3000, "no version line"),
        (
            record(0, block=b"abc").replace(b"abc", b"abd"),
            "warc-block-digest does not match",
        ),
        (
            record(0).replace(b"Length: ", b"Length: 9"),
            "does not end at its content-length",
        ),
        (record(0).replace(b"Length: ", b"Length: -"), "not a number"),
        (record(0).replace(b"WARC-Date", b"WARC-Fate"), "warc-date is missing"),
        (record(0).replace(b"WARC-Date: ", b""), "malformed header line"),
        (record(0, block=b"x" * (2 << 20)), "too large"),
        (record(0, True, b"x" * (9 << 20)), "too large"),
        (record(0, True)[:-8] + bytes(8), "corrupt"),
        (gzip.compress(b"not a record"), "no version line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_byte_range_and_failure_reason(damaged, reason):
    before, gap, after = salvage_records(record(1, True) + damaged + record(2))
    assert (type(before), type(gap), type(after)) == (Record, Gap, Record)
    assert (gap.start, gap.end - gap.start) == (len(record(1, True)), len(damaged))
    assert reason in gap.reason


def test_reads_third_party_warc_variants():
    digest = hashlib.sha256(record(0)).hexdigest()
    third_party_header = (
        b"WARC/1.0\r\nwarc-type:resource\r\nWARC-Record-ID: <urn:a>\r\nWARC-Date: 2024\r\n"
        b"Note: folded\r\n\tline\r\nWARC-Block-Digest: sha256:%s\r\nContent-Length: %d\r\n\r\n"
    ) % (digest.encode(), len(record(0)))
    outer, last = salvage_records(
        gzip.compress(third_party_header + record(0) + b"\r\n\r\n" + record(1))
    )
    assert (outer.fields["note"], outer.payload) == ("folded line", record(0))
    assert last.fields["warc-record-id"] == "<urn:x:1>"


@pytest.mark.parametrize(("compress", "min_bytes"), [(True, 0), (False, 2)])
def test_dirty_pages_round_trip_with_revisit_records(
    spark, tmp_path, compress, min_bytes
):
    bodies = [
        *EDGE_CASE_TEXTS,
        "a",
        generate_prose(0, 99_000),
        record(0).decode(),
        "\r\n\r\n",
    ]
    bodies += [generate_prose(1, 20)] * 99
    urls = [None, "", "http://example.com/ü b\r\nWARC-Type: x"]
    rows = [(n, urls[n % 3], body) for n, body in enumerate(bodies)]
    pages_df = spark.createDataFrame(
        [*rows, rows[3], (4, "u", None), (None, "u", "no id")], PAGES_SCHEMA
    )
    path = str(tmp_path / "the archives")
    conflicting_cols_df = pages_df.selectExpr(
        "*", "1 AS payload", "1 AS refers_to", "1 AS digest"
    )
    write_archives(
        conflicting_cols_df, path, min_bytes, compress=compress, archive_bytes=20_000
    )

    rows_by_id = collect_by_id(scan_archives(spark, path), "page_id")
    payloads = [(body or "").encode() for body in bodies]
    last_id_by_payload = {
        payload: n for n, payload in enumerate(payloads) if len(payload) >= min_bytes
    }
    assert sorted(rows_by_id) == list(range(len(bodies)))
    for n, payload in enumerate(payloads):
        row, original_id = rows_by_id[n], last_id_by_payload.get(payload, n)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), digest)
        if original_id == n:
            assert (row.record_type, row.refers_to, row.payload) == (
                "response",
                None,
                payload,
            )
        else:
            assert (row.record_type, row.refers_to, row.payload) == (
                "revisit",
                original_id,
                None,
            )
            assert row.refers_to_record_id == rows_by_id[original_id].record_id
    assert rows_by_id[0].url == "urn:page:0"
    assert rows_by_id[2].url == "http://example.com/%C3%BC%20b%0D%0AWARC-Type:%20x"
    assert len({row.archive for row in rows_by_id.values()}) > 1


def test_corrupt_record_is_skipped_and_its_byte_range_quarantined(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, None, generate_prose(n, 50)) for n in range(5)], PAGES_SCHEMA
    )
    write_archives(pages_df, str(tmp_path / "archives"))
    target_record = (
        scan_archives(spark, str(tmp_path / "archives")).filter("page_id = 2").first()
    )
    archive = tmp_path / "archives" / target_record.archive.rpartition("/")[2]
    content = bytearray(archive.read_bytes())
    assert gzip.decompress(content).startswith(b"WARC/1.1\r\n")
    content[target_record.start + 99] ^= 0xFF
    archive.write_bytes(content)

    quarantine_path = str(tmp_path / "gaps")
    records_df = quarantine_gaps(
        scan_archives(spark, str(tmp_path / "archives")), quarantine_path
    )
    assert collect_sorted_rows(records_df, "page_id") == [(0,), (1,), (3,), (4,)]
    assert collect_sorted_rows(spark.read.parquet(quarantine_path)) == [
        (*target_record[:3], "the gzip member is corrupt")
    ]


def test_empty_input_produces_no_files_or_rows(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert (
        scan_archives(spark, str(tmp_path)).collect() == list(tmp_path.iterdir()) == []
    )
