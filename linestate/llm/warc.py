"""Write WARC archives with payload deduplication and scan them with corruption recovery."""

import re
import uuid
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linestate.llm.files import repartition_files, create_output_dir, open_file, publish
from linestate.llm.runtime import Batches, map_partitions, store
from linestate.llm.texts import deduplicate_by_id, sanitize_text
from linestate.llm.warc_records import (
    Gap,
    Record,
    SalvageReader,
    format_record,
    sha1_base32,
)
from linestate.operators.grouping import with_group_totals

# WARC 1.1 profile for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length: *([0-9]{1,18})\r?$", re.IGNORECASE | re.MULTILINE
)

_BATCH_BYTES = 1 << 22
_ROW_OVERHEAD = 1024
_SCAN_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "gap_reason": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to_record_id": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def _make_record_id(page_id: int, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {date}').urn}>"


def _format_page_record(page: dict, date: str, compress: bool) -> bytes:
    page_id = page["page_id"]
    payload = page["payload"]
    canonical_id = page["refers_to"]
    digest = sha1_base32(payload)
    fields = {
        "WARC-Type": "response" if canonical_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or f"urn:page:{page_id}", _URI_PUNCTUATION
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if canonical_id is None:
        return format_record(
            fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload, compress
        )
    fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Refers-To"] = _make_record_id(canonical_id, digest, date)
    fields["Refers-To-Page-ID"] = canonical_id
    return format_record(fields, _HTTP_HEADER_TEMPLATE % len(payload), compress)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to the highest page ID with the same payload.

    Payloads are compared by SHA-256 because SHA-1 has known collisions.
    """
    digests = pages.where(F.octet_length("payload") >= min_bytes).select(
        "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
    )
    aggs = {"refers_to": F.max("page_id"), "copies": F.count("*")}
    duplicates = with_group_totals(
        store(digests, "digests"), "digest", aggs, "page_id", "copies > 1"
    )
    return store(
        duplicates.where("page_id != refers_to").select("page_id", "refers_to"),
        "revisits",
    )


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compress: bool = True,
    archive_bytes: int = 1 << 28,
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new or empty directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    ID is written as a response record and the rest as revisit records that refer to it. IDs are
    stored in the extension fields ``Page-ID`` and ``Refers-To-Page-ID``. Files roll over once they
    reach ``archive_bytes``. File names and contents are deterministic per partition, so task
    retries are idempotent.

    Null HTML is written as an empty payload. A null or empty URL becomes ``urn:page:<id>``, and
    characters that are invalid in a URI are percent-encoded. Rows with a null ID are dropped; for
    duplicate IDs, the row with the greatest ``html`` value is kept. Other columns are ignored.
    Empty input produces no files.
    """
    output_dir = create_output_dir(pages.sparkSession, path)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    suffix = "warc.gz" if compress else "warc"

    def write_files(batches: Batches) -> Batches:
        rows = (page for batch in batches for page in batch.to_pylist())
        records = (_format_page_record(page, date, compress) for page in rows)
        for file_index, first_record in enumerate(records):
            name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.{suffix}"
            )
            with publish(f"{output_dir}/{name}") as sink:
                for record in chain([first_record], records):
                    sink.write(record)
                    if sink.tell() >= archive_bytes:
                        break
            yield pa.record_batch({"archive": [name]})

    payload = sanitize_text("html").cast("binary").alias("payload")
    pages = pages.select(
        F.col("page_id").cast("long"), payload, F.col("url").cast("string")
    )
    pages = deduplicate_by_id(pages, "page_id")
    pages_with_refs = (
        pages.repartition("page_id")
        .join(_find_revisits(pages, min_revisit_bytes), "page_id", "left")
        .sortWithinPartitions("page_id")
    )
    store(map_partitions(pages_with_refs, write_files, "archive string"), "archives")


def _parse_page_id(text: str | None) -> int | None:
    is_integer = text and re.fullmatch("-?[0-9]{1,19}", text)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def _to_scan_row(item: Record | Gap) -> dict:
    if isinstance(item, Gap):
        return {"gap_reason": item.reason}
    fields = item.fields
    row = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_page_id(fields.get("page-id")),
        "refers_to_record_id": fields.get("warc-refers-to"),
        "refers_to": _parse_page_id(fields.get("refers-to-page-id")),
    }
    if row["record_type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(item.http_head)
        row["payload_bytes"] = int(length_match[1]) if length_match else None
        row["payload_digest"] = (
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
    else:
        row["payload"], row["payload_bytes"] = item.payload, len(item.payload)
        row["payload_digest"] = sha1_base32(item.payload)
    return row


def scan_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 28
) -> DataFrame:
    """Scan the ``.warc`` and ``.warc.gz`` files at ``path`` into one row per valid record or gap.

    Each row has its source ``archive`` and byte range, from ``start`` to ``end`` (exclusive). Gap
    rows otherwise populate only ``gap_reason``. Record rows have ``record_type``, ``record_id``,
    ``date``, ``url``, ``page_id``, ``payload``, ``payload_bytes`` and the Base32 SHA-1
    ``payload_digest``. Revisit rows have a null payload: they carry the size and digest of the
    original payload, and reference its record in ``refers_to_record_id`` and its page in
    ``refers_to``.

    Each file is streamed by a single task. Corrupt data never fails the scan.
    """

    def scan_files(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for archive in (
            name for batch in batches for name in batch["file_path"].to_pylist()
        ):
            with open_file(archive) as source:
                for item in SalvageReader(source, max_record_bytes):
                    row = _to_scan_row(item)
                    rows.append(
                        {
                            "archive": archive,
                            "start": item.start,
                            "end": item.end,
                            **row,
                        }
                    )
                    buffered_bytes += _ROW_OVERHEAD + len(row.get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = repartition_files(reader.load(path).select("_metadata.file_path"))
    return map_partitions(files, scan_files, from_arrow_schema(_SCAN_SCHEMA).toDDL())


def quarantine_gaps(scan_df: DataFrame, log_path: str) -> DataFrame:
    """Append gap rows to the Parquet table at ``log_path`` and return the valid records.

    The scan is materialized so the archives are read only once. Drop unneeded columns first.
    """
    scan_df = store(scan_df, "archive-scan")
    gaps = scan_df.where("gap_reason IS NOT NULL").select(
        "archive", "start", "end", "gap_reason"
    )
    gaps.write.parquet(log_path, mode="append")
    return scan_df.where("gap_reason IS NULL").drop("gap_reason")
