"""Read and write web pages as WARC archives with deduplicated payloads.

Archives follow WARC 1.1, with one gzip member per record, so a record can be fetched by its offset. Each task writes
uniquely named files and lists them in a manifest that Spark commits. Orphaned files from failed tasks do not appear
in the manifest, so they are never read.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    md5,
    nullif,
    sha1,
    struct,
    to_json,
    unhex,
    unix_seconds,
)

from quadrangle.llm.corpus import null_to_empty, stage, to_utf8_bytes
from quadrangle.llm.storage import resolve_filesystem, create_task_folder
from quadrangle.operators.joins import lookup
from quadrangle.operators.rows import evaluate_once
from quadrangle.sources.tables import Table

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID_FIELD = "Page-ID"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 1 << 14
_ROWS_PER_BATCH = 256
_BLANK_LINE = b"\r\n\r\n"
# The standard WARC profile URI for revisit records with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="


class Record(NamedTuple):
    """A WARC record's header fields, HTTP body, and compressed offset and length within the archive."""

    fields: dict[str, str]
    payload: bytes
    offset: int
    length: int


def _format_warc_date(epoch_seconds: int) -> str:
    return datetime.fromtimestamp(epoch_seconds, UTC).isoformat().replace("+00:00", "Z")


def _record_id(capture: dict) -> str:
    return f"<{uuid.UUID(capture['fingerprint'], version=3).urn}>"


def _serialise_record(
    capture: dict, digest: bytes, payload: bytes, original: dict | None
) -> bytes:
    """Serialise a response record or, if ``original`` is set, a revisit record with HTTP headers but no body."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": _format_warc_date(capture["time"]),
        "WARC-Target-URI": quote(capture["url"], _URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        PAGE_ID_FIELD: capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_CHARACTERS),
            "WARC-Refers-To-Date": _format_warc_date(original["time"]),
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(data: bytes, offset: int, length: int) -> Record:
    header, _, rest = data.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or fields.get("Content-Length") != str(
        len(rest) - len(_BLANK_LINE)
    ):
        raise ValueError(f"the member at offset {offset} is not one whole WARC record")
    return Record(
        fields, rest.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)[2], offset, length
    )


def _iter_records(stream: BinaryIO, offset: int) -> Iterator[Record]:
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(
                    f"the archive ends inside the record at offset {offset}"
                )
            chunks.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield _parse_record(b"".join(chunks), offset, length)
        offset += length


def read_archive(uri: str, offset: int = 0) -> Iterator[Record]:
    """Stream an archive's records starting at ``offset``. Raises an error if the archive is corrupt or truncated."""
    file_system, path = resolve_filesystem(uri)
    with file_system.open_input_file(path) as archive:
        archive.seek(offset)
        yield from _iter_records(pa.BufferedInputStream(archive, 1 << 22), offset)


def _with_original_captures(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Return each page's ``capture``, ``digest`` and ``payload``, plus the ``original`` capture if it is a revisit."""
    capture_time = lit(int(captured_at.timestamp())).cast("long")
    if dict(pages.dtypes).get("fetched_at") == "timestamp":
        capture_time = coalesce(unix_seconds("fetched_at"), capture_time)
    capture_columns = [
        col("page_id").cast("long"),
        capture_time.alias("time"),
        null_to_empty("url").alias("url"),
    ]
    hashed_pages = pages.select(
        *capture_columns,
        "html",
        evaluate_once(unhex(sha1(to_utf8_bytes("html")))).alias("digest"),
    )
    fingerprint = md5(to_json(struct("page_id", "time", "url", "digest"))).alias(
        "fingerprint"
    )
    capture = struct("page_id", "time", "url", fingerprint).alias("capture")
    captures = hashed_pages.select(
        capture, "digest", to_utf8_bytes("html").alias("payload")
    )

    originals = captures.groupBy("digest").agg(
        F.max("capture").alias("original"), F.count("*").alias("count")
    )
    joined = lookup(
        captures, stage(originals.filter("count > 1").drop("count")), ["digest"]
    )
    return joined.withColumn("original", nullif("original", "capture"))


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime,
    archive_bytes: int = 1 << 28,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return a manifest with one row per ``archive``.

    Among pages with identical payloads, the one with the largest ``page_id`` is written as the response and the rest
    as revisits. Null ids rank lowest, and ties are broken by latest time, then greatest URL. Exact duplicate rows are
    written as identical records. A null ``html`` or ``url`` is treated as empty, and characters that are invalid in a
    URI are percent-encoded. The capture time comes from the timestamp column ``fetched_at``, falling back to
    ``captured_at``; other columns are ignored. Files roll over once they reach ``archive_bytes``. Empty input produces
    no archives.

    The manifest is saved as the table ``manifest`` in ``folder``, overwriting that of any previous run.
    """
    output_uri = create_task_folder(pages.sparkSession, f"{folder}/archives")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, _ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        records = (
            _serialise_record(**row) for chunk in chunks for row in chunk.to_pylist()
        )
        for first_record in records:
            file_system, path = resolve_filesystem(
                uri := f"{output_uri}/{uuid.uuid4().hex}.warc.gz"
            )
            with file_system.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            ) as archive:
                size = 0
                for count, record in enumerate(chain([first_record], records), 1):
                    if (
                        size := size
                        + archive.write(
                            zlib.compress(record, compression_level, _GZIP_WBITS)
                        )
                    ) >= archive_bytes:
                        break
            yield pa.record_batch(
                {"archive": [uri], "n_records": [count], "n_bytes": [size]}
            )

    manifest = _with_original_captures(pages, captured_at).mapInArrow(
        write_partition, "archive string, n_records long, n_bytes long"
    )
    return Table(pages.sparkSession, f"{folder}/manifest").replace(stage(manifest))
