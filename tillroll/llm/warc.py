"""Write WARC archives with payload deduplication, and read them with recovery from corruption."""

import io
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.warc_format import Gap, Record, encode_record, recover_records
from tillroll.operators.joins import join_lookup
from tillroll.scratch import Workspace, materialize
from tillroll.sources.filesystem import Folder

GAP = "gap"
PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**23

_SCAN_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compress: bool = True,
) -> DataFrame:
    """Write a record per row (``page_id``, ``url``, ``html``); return ``archive`` and ``n_records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    id is written as a response and the others as revisits of it. Each partition is streamed to one
    file in ``output_dir``, which must be empty or not yet exist. Files are renamed to their final
    names only when complete, so task retries are safe.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and whitespace and control
    characters in URLs are percent-encoded. A null id is omitted from the header and sorts last.
    Duplicate rows produce duplicate records. Other columns are ignored, and empty input leaves
    the directory empty. ``captured_at`` defaults to the current time.
    """
    output_folder = Folder(pages.sparkSession, output_dir)
    if output_folder.find("*"):
        raise FileExistsError(f"{output_dir} is not empty")
    output_folder.create()
    output_uri = output_folder.address()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return _write_archive(
            output_uri,
            (_encode_page(row, warc_date, compress) for row in rows),
            compress,
        )

    with Workspace() as workspace:
        duplicate_digests = (
            pages.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n_pages"))
            .where(F.col("n_pages") > 1)
        )
        joined_pages = join_lookup(
            pages, workspace.materialize(duplicate_digests, "shared-payloads"), "digest"
        )
        return materialize(
            joined_pages.mapInArrow(write_partition, "archive string, n_records long"),
            "archives",
        )


def scan_archives(
    spark: SparkSession,
    path: str,
    pattern: str = "*.warc*",
    max_record_bytes: int = 2**28,
) -> DataFrame:
    """Read all valid records and quarantined gaps from the WARC files at ``path``.

    Each row spans the byte range [``start``, ``stop``) of an ``archive``, and every byte belongs to
    exactly one row. Records have a ``record_type``, header ``fields`` with lowercase names, and a
    ``payload``. Gaps have the type ``GAP``, and ``damage`` names the failed check: gzip checksum,
    version line, header, content length or block digest. Reading resumes at the next valid record.

    Records may be uncompressed or individual gzip members. Each file is streamed by one task, one
    record at a time; records larger than ``max_record_bytes`` are reported as gaps. An empty file or
    directory produces no rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_uri in batch["path"].to_pylist():
                yield from _to_record_batches(
                    _scan_archive(unquote(archive_uri), max_record_bytes)
                )

    return files.select("path").mapInArrow(
        scan_partition, from_arrow_schema(_SCAN_SCHEMA)
    )


def quarantine_log(scan_results: DataFrame) -> DataFrame:
    """Return the gaps found by ``scan_archives``: ``archive``, ``start``, ``stop``, ``damage``."""
    return scan_results.where(F.col("record_type") == GAP).select(
        "archive", "start", "stop", "damage"
    )


def captured_pages(scan_results: DataFrame) -> DataFrame:
    """Return the responses and revisits from ``scan_archives``, with header fields as columns."""
    fields = F.col("fields")
    return scan_results.where(F.col("record_type").isin("response", "revisit")).select(
        fields[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        "record_type",
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("response_id"),
        "payload",
    )


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """Add the referenced response's ``payload`` and page id (``refers_to``) to each revisit.

    ``pages`` is the output of ``captured_pages`` and is scanned more than once. To reduce shuffle
    size, first replace ``payload`` with only the data needed from it. Both columns are null if the
    response was lost to corruption.
    """
    is_revisit = F.col("record_type") == "revisit"
    revisits = pages.where(is_revisit).drop("payload")
    responses = pages.where(~is_revisit)
    referenced_ids = revisits.select(F.col("response_id").alias("record_id")).distinct()
    referenced_responses = (
        join_lookup(responses, referenced_ids, "record_id", how="left_semi")
        .groupBy(F.col("record_id").alias("response_id"))
        .agg(
            F.min("page_id").alias("refers_to"), F.any_value("payload").alias("payload")
        )
    )
    resolved_revisits = join_lookup(revisits, referenced_responses, "response_id")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True)


def _encode_page(page: dict, warc_date: str, compress: bool) -> bytes:
    url = re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = page["page_id"]
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if page["first_id"] in (None, page["page_id"]):
        return encode_record(fields, http_header + page["payload"], compress)
    fields["WARC-Type"] = "revisit"
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = _record_id(page["first_id"], page["digest"])
    return encode_record(fields, http_header, compress)


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic id so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _write_archive(
    output_uri: str, records: Iterator[bytes], compress: bool
) -> Iterator[pa.RecordBatch]:
    if (first_record := next(records, None)) is None:
        return
    filename = (
        f"part-{TaskContext.get().partitionId():05}.warc{'.gz' if compress else ''}"
    )
    filesystem, path = _resolve_filesystem(output_uri)
    # Readers skip dot-prefixed files, so partial output from a failed task is ignored.
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as archive:
        for n_records, record in enumerate(itertools.chain([first_record], records), 1):
            archive.write(record)
    filesystem.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {"archive": [f"{output_uri}/{filename}"], "n_records": [n_records]}
    )


def _scan_archive(archive_uri: str, max_record_bytes: int) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(archive_uri)
    with filesystem.open_input_file(path) as file:
        for entry in recover_records(
            io.BufferedReader(file, _BUFFER_BYTES), file.size(), max_record_bytes
        ):
            yield {
                "archive": archive_uri,
                "start": entry.start,
                "stop": entry.stop,
            } | _to_row_fields(entry)


def _to_row_fields(entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        return {"record_type": GAP, "damage": entry.reason}
    record_type = entry.fields["warc-type"].lower()
    return {
        "record_type": record_type,
        "fields": entry.fields,
        "payload": entry.payload(),
    }


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += max(len(row.get("payload", b"")), row["stop"] - row["start"])
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _SCAN_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _SCAN_SCHEMA)


def _resolve_filesystem(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop URI (not percent-encoded)."""
    parts = urlsplit(quote(uri, safe="/:@"))
    scheme = "s3" if parts.scheme in ("s3a", "s3n") else parts.scheme
    return pa.fs.FileSystem.from_uri(f"{scheme}://{parts.netloc}{parts.path}")
