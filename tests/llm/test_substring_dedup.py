"""Tests for the external priority queue, induced suffix sorting and substring deduplication against brute force."""

import hashlib
import heapq
import random
import re
import tracemalloc
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from quadrangle.llm import substring_dedup
from quadrangle.llm.external_queue import ExternalQueue, Workspace
from quadrangle.llm.induced_sort import descending_suffixes
from quadrangle.llm.queries import repeated_substrings
from quadrangle.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import (
    assert_passed_through,
    documents,
    random_text,
    replace_words,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df


def expected_substring_dedup(rows, min_length):
    """Yield the document ID, retained bytes and removed spans for each row."""
    texts = [(text or "").encode() for _, text in rows]
    hashes_per_doc = [
        [
            hash(text[pos : pos + min_length])
            for pos in range(len(text) - min_length + 1)
        ]
        for text in texts
    ]
    hash_counts = Counter(
        window_hash for hashes in hashes_per_doc for window_hash in hashes
    )
    for (doc_id, _), text, hashes in zip(rows, texts, hashes_per_doc):
        mask = bytearray(b"." * len(text))
        for pos in (
            pos
            for pos, window_hash in enumerate(hashes)
            if hash_counts[window_hash] > 1
        ):
            mask[pos : pos + min_length] = b"x" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield doc_id, b"".join(
            text[match.start() : match.end()] for match in re.finditer(rb"\.+", mask)
        ), spans


def assert_removes_repeats(spark, rows, min_length, **options):
    result_df = remove_repeated_substrings(
        documents(spark, rows), min_length=min_length, **options
    )
    assert_rows(
        result_df.select("doc_id", "kept", "removed"),
        list(expected_substring_dedup(rows, min_length)),
    )


def test_external_queue_pop_order_matches_stable_heap(tmp_path):
    rng, heap, n_pushed, min_key = random.Random(0), [], 0, 0
    queue = ExternalQueue(
        np.array([0, 5, 6, 40, 41, 200]),
        5000,
        16,
        Workspace(str(tmp_path), resident_bytes=0),
    )
    while n_pushed < 4000 or heap:
        keys = sorted(
            min(min_key + int(rng.expovariate(0.1)), 199)
            for _ in range(30 if n_pushed < 4000 else 0)
        )
        queue.push(np.array(keys, np.int64), np.arange(n_pushed, n_pushed + len(keys)))
        for key in keys:
            heapq.heappush(heap, (key, n_pushed))
            n_pushed += 1
        popped = list(zip(*queue.peek(rng.randint(1, 20))))
        assert popped and popped == [heapq.heappop(heap) for _ in popped]
        queue.pop(len(popped))
        min_key = popped[-1][0]
    assert len(queue.peek(1)[0]) == 0


@pytest.mark.parametrize("alphabet", [1, 2, 4, 256])
@pytest.mark.parametrize("limit", [1, 7, 400])
@pytest.mark.parametrize(
    "space", [Workspace(), Workspace(resident_bytes=0)], ids=["roomy", "tight"]
)
def test_suffix_order_and_lcp_lengths_match_naive_sort(alphabet, limit, space):
    rng = random.Random(alphabet * limit)
    for size, n_copies in [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 50),
        (40, 1),
        (300, 3),
        (1500, 1),
    ]:
        text = bytes(rng.choices(range(alphabet), k=size)) * n_copies
        suffix_order = sorted(
            range(len(text)), key=lambda pos: text[pos:], reverse=True
        )
        prefixes = [text[pos : pos + limit] for pos in suffix_order]
        lcp_lengths = [
            len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
        ]
        batches = descending_suffixes(np.frombuffer(text, np.uint8), limit, space)
        assert [pair for batch in batches for pair in zip(*batch)] == list(
            zip(suffix_order, lcp_lengths)
        )


def test_external_sort_bounds_peak_memory_and_removes_temp_files(tmp_path):
    text = np.frombuffer(random_text(0, 60_000).encode() * 2, np.uint8)

    def hash_sorted_batches(workspace):
        batches = descending_suffixes(text, 400, workspace)
        return [
            hash(positions.tobytes() + lcp_lengths.tobytes())
            for positions, lcp_lengths in batches
        ]

    in_memory_hashes = hash_sorted_batches(Workspace())
    tracemalloc.start()
    on_disk_hashes, (_, peak_bytes) = (
        hash_sorted_batches(Workspace(str(tmp_path), resident_bytes=4096)),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert (
        on_disk_hashes == in_memory_hashes
        and peak_bytes < 10 * len(text)
        and not list(tmp_path.iterdir())
    )


def test_repeats_must_reach_min_length_and_not_cross_document_boundaries(spark):
    passage = random_text("a", 90)[:400]
    short_passage = random_text("b", 90)[:399]
    split_passage = random_text("c", 90)[:500]
    texts = [
        f"<{passage}>",
        f"({passage})",
        f"<{short_passage}>",
        f"({short_passage})",
        split_passage,
        split_passage[:250],
        split_passage[250:],
    ]
    result_df = remove_repeated_substrings(documents(spark, enumerate(texts)))
    assert_rows(
        result_df.select("doc_id", "kept"),
        list(enumerate(text.encode() for text in ["<>", "()", *texts[2:]])),
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 30_000)
    accented_text = random_text("accents", 200, "éèêñü")
    texts = [
        None,
        "",
        "a" * 400,
        "b" * 401,
        "xy" * 100_000,
        long_text,
        long_text[40_000:41_000],
    ]
    texts += [f"é{accented_text}é", f"©{accented_text}ê"]
    duplicate_text = random_text("twice", 100)
    unique_text = random_text("other", 100)
    duplicate_id_rows = [
        (20, duplicate_text),
        (20, duplicate_text),
        (20, unique_text),
        (None, replace_words(duplicate_text, 80)),
        (None, "short"),
        (None, "short"),
    ]
    assert_removes_repeats(spark, [*enumerate(texts), *duplicate_id_rows], 400)
    assert_removes_repeats(spark, [], 400)
    assert_passed_through(
        remove_repeated_substrings(
            with_clashing_columns(documents(spark, duplicate_id_rows))
        ),
        "kept",
    )


@pytest.mark.parametrize(
    "length, shard_bytes", [(400, 1 << 22), (400, 5000), (12, 300), (1, 300)]
)
def test_shared_passage_removal_is_independent_of_shard_size(
    spark, spread_out, length, shard_bytes
):
    passage = random_text("shared", 70)
    texts = [
        f"{random_text(i, 40, 'ab')}{passage[: 380 + i]}{random_text(-i, 40, 'ab')}"
        for i in range(1, 60)
    ]
    assert_removes_repeats(
        spark, list(enumerate(texts)), length, shard_bytes=shard_bytes
    )


def test_frequent_segment_joins_one_span_per_copy_not_per_window(spark, monkeypatch):
    row_counts = []
    original_lookup = substring_dedup.lookup

    def spy_lookup(left_df, right_df, *join_keys):
        joined_df = original_lookup(left_df, right_df, *join_keys)
        if "stop" in right_df.columns:
            row_counts.append((left_df.count(), joined_df.count()))
        return joined_df

    monkeypatch.setattr(substring_dedup, "lookup", spy_lookup)
    passage = random_text("common", 150)
    texts = [replace_words(passage, pos) for pos in range(0, 150, 3)] + [passage] * 100
    assert_removes_repeats(spark, list(enumerate(texts)), 400, shard_bytes=5000)
    assert row_counts and all(
        n_spans <= n_segments for n_segments, n_spans in row_counts
    ), row_counts


def test_disjoint_spans_of_same_segment_are_not_merged(spark):
    spans = [
        (1, 2, first, stop)
        for first, stop in [(0, 10), (3, 14), (9, 19), (20, 30), (25, 41)]
    ]
    merged_df = substring_dedup._merge_variant_spans(
        make_df(spark, "anchor long, digest long, first long, stop long", spans), 10
    )
    assert_rows(merged_df, [(1, 2, 0, 19), (1, 2, 20, 41)])


def test_query_matches_reference_on_sample(spark, test_data):
    rows = read_sample_rows(test_data / "sf0.001", "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for (_, text), (doc_id, retained, spans) in zip(
            rows, expected_substring_dedup(rows, 400)
        )
    ]
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)
    assert_rows(repeated_substrings(spark, str(test_data / "sf0.001")), expected)
