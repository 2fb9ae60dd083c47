"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that fully contains it, so plain MinHash would miss
it. Containment only maps to a useful similarity when set sizes are bounded (Zhu et al., "LSH Ensemble", 2016).
Items are therefore partitioned by size, in powers of two, and for each partition a document is split into passages a
few times longer than that partition's items. Each partition uses enough permutations for its minimum similarity. An
item that shares a MinHash value with any passage is a candidate, and its exact containment is then computed against
the whole document.

Documents are scanned without a shuffle. The item index is broadcast in size-bounded blocks, with one pass per block.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from quadrangle.llm.corpus import stage, unwrap_row, to_utf8_bytes
from quadrangle.llm.shingles import (
    SPLIT_AT_PUNCTUATION,
    sorted_unique,
    lengths_to_bounds,
    min_hashes,
    ragged_range,
    shingle_hashes,
    batch_texts,
    word_hashes,
)
from quadrangle.session import limit_arrow_batch_size

_PASSAGE_TO_ITEM_RATIO = 8
_FILTER_MASK = (1 << 22) - 1
_MATCHES_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
)


@dataclass(frozen=True)
class _SearchConfig:
    """Containment search parameters. Partitions are keyed by shingle width and minimum item size."""

    shingle_words: int
    threshold: float
    miss_rate: float

    def permutations(self, min_size: int) -> int:
        """Return the permutation count that meets ``miss_rate``, however an item's shingles span the passages."""
        max_size = 2 * min_size - 1
        similarity = math.ceil(self.threshold * min_size) / (
            _PASSAGE_TO_ITEM_RATIO * min_size + max_size
        )
        return math.ceil(math.log(self.miss_rate) / math.log1p(-similarity))

    def sketch_items(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute each item's partition key, shingle set and MinHash signature, skipping items with no words."""
        for batch in batches:
            words, word_bounds = word_hashes(
                batch["text"].to_pylist(), SPLIT_AT_PUNCTUATION
            )
            shingles, bounds = shingle_hashes(words, word_bounds, self.shingle_words)
            non_empty = np.flatnonzero(np.diff(bounds))
            if not len(non_empty):
                continue
            shingle_sets = [
                sorted_unique(shingles[bounds[item] : bounds[item + 1]])
                for item in non_empty
            ]
            min_sizes = [
                1 << (len(shingle_set).bit_length() - 1) for shingle_set in shingle_sets
            ]
            permutation_counts = [self.permutations(size) for size in min_sizes]
            signatures = min_hashes(
                shingles, bounds[non_empty], max(permutation_counts)
            ).T
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(non_empty),
                    "width": np.minimum(
                        np.diff(word_bounds)[non_empty], self.shingle_words
                    ),
                    "least_size": min_sizes,
                    "shingles": [shingle_set.tobytes() for shingle_set in shingle_sets],
                    "values": [
                        signature[:count].tobytes()
                        for signature, count in zip(signatures, permutation_counts)
                    ],
                }
            )


class _MinHashPartition:
    """An inverted index from MinHash values to items of similar size."""

    def __init__(self, items: list[dict]) -> None:
        signatures = np.stack(
            [np.frombuffer(item["values"], np.int64) for item in items]
        )
        order = np.argsort(signatures, axis=None)
        self.items = items
        self.permutations = signatures.shape[1]
        self.passage_length = _PASSAGE_TO_ITEM_RATIO * items[0]["least_size"]
        self._values, self._owners = (
            signatures.ravel()[order],
            order // self.permutations,
        )
        self._maybe_present = np.zeros(_FILTER_MASK + 1, bool)
        self._maybe_present[self._values & _FILTER_MASK] = True

    def candidates(
        self, signatures: np.ndarray, passage_text_ids: np.ndarray
    ) -> Iterator[tuple[int, dict]]:
        """Yield the (text index, item) pairs that share a MinHash value. ``signatures`` has one column per passage."""
        values = signatures[: self.permutations].view(np.int64).ravel()
        indices = np.flatnonzero(self._maybe_present[values & _FILTER_MASK])
        values = values[indices]
        text_ids = passage_text_ids[indices % len(passage_text_ids)]
        starts = self._values.searchsorted(values)
        # Deduplicate hits so that a phrase repeated within a text is expanded to its matching items only once.
        hits = sorted_unique(
            (text_ids * len(self._values) + starts)[
                self._values.take(starts, mode="clip") == values
            ]
        )
        text_ids, starts = np.divmod(hits, len(self._values))
        item_counts = self._values.searchsorted(self._values[starts], "right") - starts
        for pair in sorted_unique(
            np.repeat(text_ids, item_counts) * len(self.items)
            + self._owners[ragged_range(starts, item_counts)]
        ):
            yield pair // len(self.items), self.items[pair % len(self.items)]


def _split_into_chunks(
    bounds: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into chunks of at most ``chunk_size`` entries. Return start offsets and chunk counts per text."""
    counts = -(-np.diff(bounds) // chunk_size)
    return np.repeat(bounds[:-1], counts) + chunk_size * ragged_range(0, counts), counts


def _find_candidates(
    shingles: np.ndarray, bounds: np.ndarray, partitions: Sequence[_MinHashPartition]
) -> dict[int, list[dict]]:
    """Return the candidate items for each text.

    ``partitions`` must be in ascending size order, so that passage signatures can be merged instead of recomputed.
    """
    passage_length = partitions[0].passage_length
    starts, counts = _split_into_chunks(bounds, passage_length)
    signatures = min_hashes(
        shingles, starts, max(partition.permutations for partition in partitions)
    )
    candidates = defaultdict(list)
    for partition in partitions:
        if partition.passage_length > passage_length:
            starts, counts = _split_into_chunks(
                lengths_to_bounds(counts), partition.passage_length // passage_length
            )
            signatures = np.minimum.reduceat(signatures, starts, axis=1)
            passage_length = partition.passage_length
        for text_id, item in partition.candidates(
            signatures, np.repeat(np.arange(len(counts)), counts)
        ):
            candidates[text_id].append(item)
    return candidates


def _find_contained_items(
    texts: list[bytes], index: dict[int, list[_MinHashPartition]], threshold: float
) -> list[list[tuple]]:
    words = word_hashes(texts, SPLIT_AT_PUNCTUATION)
    matches = [[] for _ in texts]
    for width, partitions in index.items():
        shingles, bounds = shingle_hashes(*words, width)
        for text_id, items in _find_candidates(shingles, bounds, partitions).items():
            text_shingles = np.sort(shingles[bounds[text_id] : bounds[text_id + 1]])
            for item in items:
                item_shingles = np.frombuffer(item["shingles"], np.uint64)
                containment = np.count_nonzero(
                    text_shingles.take(
                        text_shingles.searchsorted(item_shingles), mode="clip"
                    )
                    == item_shingles
                ) / len(item_shingles)
                if containment >= threshold:
                    matches[text_id].append((item["item_id"], containment))
    return matches


def _match_index_block(text: Column, block: Broadcast, threshold: float) -> Column:
    @arrow_udf("array<struct<item_id long, containment double>>")
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = defaultdict(list)
        for (width, _), items in groupby(
            block.value.to_pylist(), lambda item: (item["width"], item["least_size"])
        ):
            index[width].append(_MinHashPartition(list(items)))
        for texts in batches:
            results = (
                _find_contained_items(text_batch, index, threshold)
                for text_batch in batch_texts(texts)
            )
            yield pa.array(
                [matches for result in results for matches in result], _MATCHES_TYPE
            )

    # Mark the UDF nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    return find_matches.asNondeterministic()(text)


def _iter_index_blocks(
    items: DataFrame, config: _SearchConfig, block_bytes: int
) -> Iterator[pa.Table]:
    """Estimate the index size, then collect the distinct items' sketches in blocks of about ``block_bytes``."""
    distinct_df = items.select(
        col("item_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).distinct()
    # Each shingle hash takes eight bytes, and each word plus its separator takes at least two bytes of text.
    sketch_bytes = 4 * (length("text").cast("long") + 1) + 8 * config.permutations(
        1 << 30
    )
    num_blocks = math.ceil(
        (distinct_df.agg(F.sum(sketch_bytes)).first()[0] or 0) / block_bytes
    )
    for block_id in range(num_blocks):
        block_df = distinct_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        schema = (
            "item_id long, width long, least_size long, shingles binary, values binary"
        )
        sketches = block_df.mapInArrow(config.sketch_items, schema).toArrow()
        yield sketches.sort_by([("width", "ascending"), ("least_size", "ascending")])


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    block_bytes: int = 1 << 26,
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns reporting the benchmark items found in each document's ``text``.

    An item (``item_id``, ``text``) matches if at least a ``threshold`` fraction of its distinct shingles occur anywhere
    in the document. ``matches`` lists the exact ``containment`` of each match, sorted by ``item_id``. The probability
    of missing a matching item is below ``miss_rate``. ASCII case and punctuation are ignored. An item with fewer than
    ``shingle_words`` words must occur in full.

    Null and empty texts never match, on either side. Duplicate documents get the same result, duplicate items count
    once, and a null ``item_id`` is reported as null. Other columns pass through unless they share a name with one of
    the added columns.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "shingle_words must be positive, threshold in (0, 1] and miss_rate in (0, 1)"
        )
    limit_arrow_batch_size(docs.sparkSession)
    empty_matches = array().cast("array<struct<item_id long, containment double>>")
    result_df = docs.select(struct("*").alias("row"), empty_matches.alias("matches"))
    broadcast_block = None
    for block in _iter_index_blocks(
        items, _SearchConfig(shingle_words, threshold, miss_rate), block_bytes
    ):
        if broadcast_block:
            result_df = stage(result_df)
            broadcast_block.destroy()
        broadcast_block = docs.sparkSession.sparkContext.broadcast(block)
        result_df = result_df.withColumn(
            "matches",
            concat(
                "matches",
                _match_index_block(
                    to_utf8_bytes("row.text"), broadcast_block, threshold
                ),
            ),
        )
    return unwrap_row(
        result_df, contaminated=F.size("matches") > 0, matches=sort_array("matches")
    )
