"""Exact substring deduplication: use suffix sorting to remove every long substring that is repeated in a corpus.

The corpus is sharded so that equal substrings are always co-located. The *anchor* of a ``min_length``-byte window is
its minimiser: the minimum hash of its shorter substrings, which depends only on the window's content. Consecutive
windows with the same anchor form a *segment*, and segments are partitioned by anchor. Each shard's suffixes are ordered
by external induced sorting, and adjacent suffixes with a common prefix of ``min_length`` bytes identify the repeats.

Segments are counted by hash before any text is shuffled, so a shard holds one copy of each distinct segment (a
*variant*) and omits segments with no candidate match. A skewed anchor that would take up much of a shard is split by
re-segmenting with longer anchors. As a result, a task's workload does not depend on how often a passage is repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    length,
    struct,
    when,
)

from quadrangle.llm.corpus import document_key, stage, unwrap_row, to_utf8_bytes
from quadrangle.llm.external_queue import Workspace
from quadrangle.llm.induced_sort import MAX_LCP, descending_suffixes
from quadrangle.llm.shingles import lengths_to_bounds
from quadrangle.llm.storage import mounted_path, create_task_folder
from quadrangle.operators.joins import lookup
from quadrangle.operators.rows import union_all
from quadrangle.session import new_temp_path

_WINDOWS_PER_BATCH = 1 << 15
_SKEW_SHARE_THRESHOLD = 1 / 16
_SEGMENT_SCHEMA = "document struct<high long, low long>, start int, end int, anchor long, digest long, periodic boolean"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_VARIANT_KEYS = ["anchor", "digest"]


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while step := min(covered, width - covered):
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * 0x9E3779B97F4A7C15
    mixed ^= mixed >> 29
    return mixed + second


def _segment_bounds(
    text: bytes, min_length: int, anchor_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each segment's start, end and anchor. Every window is in exactly one segment, and segment length is capped."""
    hashes_per_window = min_length - anchor_length + 1
    max_windows = 8 * (min_length - anchor_length) + 1
    for offset in range(0, len(text) - min_length + 1, _WINDOWS_PER_BATCH):
        block = np.frombuffer(
            text[offset : offset + _WINDOWS_PER_BATCH + min_length - 1], np.uint8
        ).astype(np.uint64)
        anchors = _sliding_reduce(
            _sliding_reduce(block, anchor_length, _combine_hashes).view(np.int64),
            hashes_per_window,
            np.minimum,
        )
        bounds = [
            0,
            *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
            len(anchors),
        ]
        for run_start, run_end, anchor in zip(
            bounds, bounds[1:], anchors[bounds[:-1]].tolist()
        ):
            for start in range(run_start, run_end, max_windows):
                yield offset + start, offset + min(
                    start + max_windows, run_end
                ) + min_length - 1, anchor


def _fingerprint_segment(segment: bytes, min_length: int) -> tuple[int, bool]:
    """Return a segment's digest and whether it may contain duplicate windows.

    Two windows can only be equal if the bytes where all windows overlap also occur earlier in the segment.
    """
    last_window = len(segment) - min_length
    return (
        xxhash.xxh3_64_intdigest(segment) - (1 << 63),
        segment.find(segment[last_window:min_length]) < last_window,
    )


def _split_into_segments(
    min_length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    dtype = np.dtype(
        {
            "names": ["row", "start", "end", "anchor", "digest", "periodic"],
            "formats": list("iiiqq?"),
        }
    )
    for batch in batches:
        rows = (
            (
                row_index,
                start,
                end,
                anchor,
                *_fingerprint_segment(text[start:end], min_length),
            )
            for row_index, text in enumerate(value.as_py() for value in batch["text"])
            for start, end, anchor in _segment_bounds(text, min_length, anchor_length)
        )
        segments = np.fromiter(rows, dtype)
        columns = {name: np.ascontiguousarray(segments[name]) for name in dtype.names}
        yield pa.record_batch(
            {"document": batch["document"].take(columns.pop("row")), **columns}
        )


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments = batch["wanted"].flatten()
        row_indices = batch["wanted"].value_parent_indices().to_pylist()
        texts = [text.as_buffer() for text in batch["text"]]
        locations = zip(
            row_indices,
            segments.field("start").to_pylist(),
            segments.field("end").to_pylist(),
        )
        segment_texts = pa.array(
            [
                texts[row_index][start:end].to_pybytes()
                for row_index, start, end in locations
            ],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "anchor": segments.field("anchor"),
                "digest": segments.field("digest"),
                "text": segment_texts,
            }
        )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. Requires at least one span."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)], ends[np.append(gaps, True)]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    bounds = lengths_to_bounds(spans.value_lengths().fill_null(0))
    flat_spans = spans.flatten()
    all_starts = flat_spans.field("start").to_numpy()
    all_ends = flat_spans.field("end").to_numpy()

    def remove_from_text(
        text: bytes, span_slice: slice
    ) -> tuple[bytes, list[tuple[int, int]]]:
        starts, ends = (
            offsets.tolist()
            for offsets in _merge_spans(all_starts[span_slice], all_ends[span_slice])
        )
        remaining_text = b"".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        return remaining_text, list(zip(starts, ends))

    rows = zip(texts, map(slice, bounds, bounds[1:]))
    results = [
        remove_from_text(text.as_py(), span_slice) if text.is_valid else None
        for text, span_slice in rows
    ]
    return pa.array(results, pa.struct({"kept": pa.binary(), "removed": _SPANS_TYPE}))


@dataclass(frozen=True)
class _ShardSorter:
    """Finds the spans covered by repeated windows. Input segments must be sorted by anchor."""

    min_length: int
    shard_bytes: int
    space: Workspace

    def repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each segment's repeated spans, splitting the input into shards only at anchor boundaries."""
        shard, size = [], 0
        for segment in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            if size >= self.shard_bytes and segment[0] != shard[-1][0]:
                yield from self._repeats_within(*zip(*shard))
                shard, size = [], 0
            shard.append(segment)
            size += len(segment[-1])
        if shard:
            yield from self._repeats_within(*zip(*shard))

    def _repeats_within(
        self, anchors: Sequence[int], digests: Sequence[int], segments: Sequence[bytes]
    ) -> Iterator[pa.RecordBatch]:
        bounds = lengths_to_bounds([len(segment) for segment in segments])
        text = self.space.zeros(bounds[-1], np.uint8)
        is_window_start = self.space.zeros(len(text), np.bool)
        is_repeat = self.space.zeros(len(text), np.bool)
        for segment, start, end in zip(segments, bounds, bounds[1:]):
            text[start:end], is_window_start[start : end - self.min_length + 1] = (
                np.frombuffer(segment, np.uint8),
                True,
            )

        # Skip suffixes whose window crosses a segment boundary, even when they sort between two equal windows.
        group_id = 0
        last_group_id = np.array([-1])
        last_window = np.array([0])
        for positions, lcp in descending_suffixes(text, self.min_length, self.space):
            group_ids = group_id + np.cumsum(lcp < self.min_length)
            is_valid = is_window_start[positions]
            group_id = group_ids[-1]
            group_ids = np.append(last_group_id, group_ids[is_valid])
            windows = np.append(last_window, positions[is_valid])
            matches = np.flatnonzero(group_ids[1:] == group_ids[:-1])
            is_repeat[windows[matches]] = is_repeat[windows[matches + 1]] = True
            last_group_id = group_ids[-1:]
            last_window = windows[-1:]

        spans = [
            (anchor, digest, run_start, run_end + self.min_length - 1)
            for anchor, digest, start, end in zip(anchors, digests, bounds, bounds[1:])
            if is_repeat[start:end].any()
            for run_start, run_end in np.flatnonzero(
                np.diff(is_repeat[start:end], prepend=False, append=False)
            ).reshape(-1, 2)
        ]
        if spans:
            yield pa.record_batch(
                list(np.array(spans, np.int64).T.copy()),
                [*_VARIANT_KEYS, "first", "stop"],
            )


def _merge_variant_spans(spans: DataFrame, min_length: int) -> DataFrame:
    """Merge each variant's spans (up to one per window) to limit fan-out when joining them to all its occurrences.

    Every span is at least ``min_length`` long, so spans that start in the same bucket of that size always overlap.
    """
    buckets = spans.groupBy(
        *_VARIANT_KEYS, expr(f"first DIV {min_length}").alias("stretch")
    )
    return buckets.agg(F.min("first").alias("first"), F.max("stop").alias("stop")).drop(
        "stretch"
    )


def _find_repeated_spans(
    texts: DataFrame, anchor_lengths: Sequence[int], sorter: _ShardSorter
) -> DataFrame:
    """Return spans (``document``, ``start``, ``end``) that together cover exactly the repeated windows of the texts."""
    segments = stage(
        texts.mapInArrow(
            partial(_split_into_segments, sorter.min_length, anchor_lengths[0]),
            _SEGMENT_SCHEMA,
        )
    )
    # Once the anchor length equals the window length, each segment is one window and only exact duplicates remain.
    keys = ["anchor"] if len(anchor_lengths) > 1 else _VARIANT_KEYS
    needs_sort = ((F.min("digest") != F.max("digest")) | bool_or("periodic")).alias(
        "varied"
    )
    candidates = (
        segments.groupBy(*keys)
        .agg(needs_sort, count("*").alias("count"))
        .filter("varied OR count > 1")
    )
    segments = stage(
        lookup(segments.drop("periodic"), candidates.drop("count"), keys, "inner")
    )
    exact_duplicates = segments.filter("NOT varied").select("document", "start", "end")
    if (segments := segments.filter("varied")).isEmpty():
        return exact_duplicates

    representative = F.min(struct("document", "start", "end")).alias("example")
    variants = segments.groupBy(*_VARIANT_KEYS).agg(
        representative, count("*").alias("count")
    )
    variants = stage(variants.select(*_VARIANT_KEYS, "count", "example.*"))
    locations = variants.groupBy("document").agg(
        collect_list(struct(*_VARIANT_KEYS, "start", "end")).alias("wanted")
    )
    variant_texts = lookup(texts, locations, ["document"], "inner").drop("document")
    variant_texts = stage(
        variant_texts.mapInArrow(
            _extract_segments, "anchor long, digest long, text binary"
        )
    )

    anchor_sizes = variant_texts.groupBy("anchor").agg(
        F.sum(length("text")).alias("size")
    )
    skewed_anchors = stage(
        anchor_sizes.filter(
            col("size") > sorter.shard_bytes * _SKEW_SHARE_THRESHOLD
        ).select("anchor")
    )
    span_dfs = [
        variants.filter("count > 1").selectExpr(
            *_VARIANT_KEYS, "0 AS first", "end - start AS stop"
        )
    ]
    if not skewed_anchors.isEmpty():
        skewed_texts = lookup(variant_texts, skewed_anchors, ["anchor"], "left_semi")
        skewed_texts = stage(
            skewed_texts.selectExpr(
                "struct(anchor AS high, digest AS low) AS document", "text"
            )
        )
        spans = _find_repeated_spans(skewed_texts, anchor_lengths[1:], sorter)
        span_dfs.append(
            spans.select("document.*", "start", "end").toDF(
                *_VARIANT_KEYS, "first", "stop"
            )
        )
        variant_texts = lookup(variant_texts, skewed_anchors, ["anchor"], "left_anti")
    shards = variant_texts.repartition("anchor").sortWithinPartitions(*_VARIANT_KEYS)
    span_dfs.append(
        stage(
            shards.mapInArrow(
                sorter.repeats, "anchor long, digest long, first long, stop long"
            )
        )
    )

    joined = lookup(
        segments,
        _merge_variant_spans(union_all(span_dfs), sorter.min_length),
        _VARIANT_KEYS,
        "inner",
    )
    return union_all(
        [
            exact_duplicates,
            joined.selectExpr(
                "document", "int(start + first) AS start", "int(start + stop) AS end"
            ),
        ]
    )


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    min_length: int = 400,
    shard_bytes: int = 1 << 21,
    spill_dir: str | None = None,
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_length`` bytes that occurs more than once in the corpus.

    Texts are compared in full, as UTF-8. Occurrences may be in the same text and may overlap, but never cross a
    document boundary. Repeats are detected on the original input, and all occurrences are removed. ``removed`` lists
    the merged spans as zero-based, end-exclusive byte offsets. ``kept`` holds the remaining bytes; it is binary because
    a span can end inside a multi-byte character.

    A null text is treated as empty. A duplicate row counts as another occurrence, and ``doc_id`` may be null or
    non-unique. Other columns pass through unless their names collide with an output column.

    The sort spills its queues and large arrays to ``spill_dir``, which must be accessible to tasks and defaults to a
    path in the shared folder. If that folder is not mounted they stay in memory, using about 50 times ``shard_bytes``.
    """
    if not 0 < min_length <= MAX_LCP:
        raise ValueError(f"min_length must be from 1 to {MAX_LCP}")
    spill_dir = spill_dir or mounted_path(
        create_task_folder(
            docs.sparkSession, new_temp_path(docs.sparkSession, "queues")
        )
    )
    sorter = _ShardSorter(min_length, shard_bytes, Workspace(spill_dir))
    anchor_lengths = sorted(
        {max(min_length * percent // 100, 1) for percent in (32, 96, 100)}
    )

    texts = docs.select(
        document_key().alias("document"), to_utf8_bytes("text").alias("text")
    )
    spans = _find_repeated_spans(texts, anchor_lengths, sorter).groupBy("document")
    spans = spans.agg(collect_set(struct("start", "end")).alias("spans"))
    wrapped = lookup(
        docs.select(struct("*").alias("row"), document_key().alias("document")),
        spans,
        ["document"],
    )

    remove_udf = arrow_udf(
        _remove_spans, "kept binary, removed array<struct<start int, end int>>"
    )
    edited = wrapped.withColumn(
        "edit",
        remove_udf(when(col("spans").isNotNull(), to_utf8_bytes("row.text")), "spans"),
    )
    return unwrap_row(
        edited,
        kept=coalesce("edit.kept", to_utf8_bytes("row.text")),
        removed=coalesce("edit.removed", array()),
    )
