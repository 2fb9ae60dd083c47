"""Index all captures in a set of WARC archives by URL key and timestamp, using an external merge sort.

The captures in each archive are sorted into runs, which are then range-partitioned by sort key without re-sorting.
Each task spills its portion of every run and performs a k-way merge with a loser tree, keeping one block per run in
memory. Partitioning uses the full sort key, so even the captures of a single URL can span several tasks.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from quadrangle.llm.corpus import stage
from quadrangle.llm.storage import resolve_filesystem, create_task_folder
from quadrangle.llm.warc import PAGE_ID_FIELD, RESPONSE, REVISIT, Record, read_archive
from quadrangle.operators.joins import lookup
from quadrangle.session import new_temp_path

_CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_SORT_COLUMNS = _CAPTURE_SCHEMA.names[:3]
_sort_key = itemgetter(0, 1, 2)
_BLOCK_ROWS = 512
_URL_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)


def url_key(url: str) -> str:
    """Canonicalize a URL to a SURT-style key, reversing the host so that a domain's pages sort together."""
    host, port, path, query = _URL_PATTERN.match(url.lower()).groups()
    authority = ",".join(reversed(host.rstrip(".").split("."))) + (
        "" if port in (":80", ":443") else port
    )
    return f"{authority}){path or '/'}" + (
        "?" + "&".join(sorted(query.split("&"))) if query else ""
    )


def loser_tree_merge(
    runs: Sequence[Iterator[tuple]], key: Callable[[tuple], tuple]
) -> Iterator[tuple]:
    """Merge one or more sorted runs. The merge is stable: ties are emitted in run order.

    Each internal node stores the loser of its comparison, so a new row is only compared along its leaf-to-root path.
    """

    def read_next_entry(run_index: int) -> tuple:
        row = next(runs[run_index], None)
        return (
            (True, None, run_index, None)
            if row is None
            else (False, key(row), run_index, row)
        )

    n_runs = len(runs)
    winners = [None] * n_runs + [
        read_next_entry(run_index) for run_index in range(n_runs)
    ]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    while True:
        is_exhausted, _, run_index, row = winner
        if is_exhausted:
            return
        yield row
        winner = read_next_entry(run_index)
        node = n_runs + run_index
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner


def _rows_to_batch(rows: Sequence[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=_CAPTURE_SCHEMA)


def _rows_to_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 8 * _BLOCK_ROWS)):
        yield _rows_to_batch(chunk)


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _build_index_row(archive: str, record: Record) -> tuple:
    """Build the index row for a WARC record. For responses, verify the payload against its digest."""
    fields, payload_bytes = record.fields, None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == RESPONSE:
        payload_bytes = len(record.payload)
        if digest != base64.b32encode(hashlib.sha1(record.payload).digest()).decode():
            raise ValueError(
                f"the payload at offset {record.offset} of {archive} does not match its digest"
            )
    url = fields["WARC-Target-URI"]
    page_id = int(fields[PAGE_ID_FIELD]) if PAGE_ID_FIELD in fields else None
    sort_values = (
        url_key(url),
        re.sub(r"\D", "", fields["WARC-Date"]),
        fields["WARC-Record-ID"],
    )
    metadata = fields["WARC-Type"], fields.get("WARC-Refers-To"), digest, payload_bytes
    return *sort_values, page_id, url, *metadata, archive, record.offset, record.length


def _generate_sorted_runs(
    run_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (archive,) in _batches_to_rows(batches):
        records = (
            record
            for record in read_archive(archive)
            if record.fields["WARC-Type"] in (RESPONSE, REVISIT)
        )
        while run := sorted(
            (_build_index_row(archive, record) for record in islice(records, run_rows)),
            key=_sort_key,
        ):
            yield from _rows_to_batches(iter(run))


@contextmanager
def _spill_runs(rows: Iterable[tuple], folder: str) -> Iterator[list[Iterator[tuple]]]:
    """Spill rows to a temporary file private to this task and yield a list of iterators, one per sorted run."""
    filesystem, path = resolve_filesystem(f"{folder}/{uuid.uuid4().hex}.runs")
    run_starts, n_blocks, block = [0], 0, []
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, _CAPTURE_SCHEMA
    ) as writer:
        for row in rows:
            if block and (
                (is_new_run := _sort_key(row) < _sort_key(block[-1]))
                or len(block) == _BLOCK_ROWS
            ):
                writer.write_batch(_rows_to_batch(block))
                n_blocks, block = n_blocks + 1, []
                if is_new_run:
                    run_starts.append(n_blocks)
            block.append(row)
        if block:
            writer.write_batch(_rows_to_batch(block))
    try:
        with filesystem.open_input_file(path) as source:
            reader = pa.ipc.open_file(source)
            block_ranges = map(
                range, run_starts, [*run_starts[1:], reader.num_record_batches]
            )
            yield [
                _batches_to_rows(map(reader.get_batch, block_range))
                for block_range in block_ranges
            ]
    finally:
        filesystem.delete_file(path)


def _external_merge_sort(
    rows: Iterable[tuple], folder: str, fan_in: int
) -> Iterator[tuple]:
    """Merge a stream of concatenated sorted runs, using multiple passes if there are more than ``fan_in`` runs."""
    with _spill_runs(rows, folder) as runs:
        groups = (runs[start : start + fan_in] for start in range(0, len(runs), fan_in))
        merged = (row for group in groups for row in loser_tree_merge(group, _sort_key))
        yield from (
            merged
            if len(runs) <= fan_in
            else _external_merge_sort(merged, folder, fan_in)
        )


def index_captures(
    manifest: DataFrame, *, run_rows: int = 100_000, fan_in: int = 128
) -> DataFrame:
    """Read each ``archive`` in the manifest and return one row per response or revisit, ordered by ``position``.

    Rows are sorted by ``url_key``, ``timestamp`` and ``record_id``, so each URL's captures are contiguous. Positions
    are increasing but not consecutive. ``archive``, ``offset`` and ``length`` locate the record. ``payload_bytes`` is
    null for revisits. Archive paths are deduplicated, and null paths are skipped.
    """
    if run_rows < 1 or fan_in < 2:
        raise ValueError("a run needs at least one row, and a merge at least two runs")
    spark = manifest.sparkSession
    schema = from_arrow_schema(_CAPTURE_SCHEMA)
    folder = create_task_folder(spark, new_temp_path(spark, "capture-runs"))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rows_to_batches(
            _external_merge_sort(_batches_to_rows(batches), folder, fan_in)
        )

    archives = manifest.select("archive").dropna()
    archives = archives.repartitionByRange(
        max(archives.count(), 1), "archive"
    ).distinct()
    runs = stage(archives.mapInArrow(partial(_generate_sorted_runs, run_rows), schema))
    merged = runs.repartitionByRange(*_SORT_COLUMNS).mapInArrow(merge_partition, schema)
    # Range partition boundaries are sampled, so materialize the result to keep positions stable.
    return stage(merged.withColumn("position", monotonically_increasing_id()))


def resolve_revisits(index: DataFrame) -> DataFrame:
    """Enrich revisits in the index with the referenced response's ``payload_bytes`` and page id (``refers_to``)."""
    is_revisit = col("record_type") == REVISIT
    responses = index.where(~is_revisit)
    revisits = index.where(is_revisit).drop("payload_bytes")
    targets = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload_bytes"
    ).distinct()
    return responses.unionByName(
        lookup(revisits, targets, ["refers_to_record"]), allowMissingColumns=True
    )
