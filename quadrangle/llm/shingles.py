"""Vectorised word shingling and MinHash computation for batches of texts within a task.

Ragged results are returned as a flat array and ``bounds``: the entries of text ``i`` are the slice
``bounds[i]:bounds[i + 1]``. Words and shingles are represented by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Byte translation tables that lowercase ASCII letters and map word delimiters to spaces.
SPLIT_AT_SPACE = bytes(
    32 if bytes([byte]).isspace() else byte for byte in range(256)
).lower()
SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()


def batch_texts(texts: pa.Array, batch_bytes: int = 1 << 18) -> Iterator[list[bytes]]:
    """Split a binary column into batches of whole texts, sized so that their arrays fit in the CPU cache."""
    batch, size = [], 0
    for text in texts:
        batch.append(text.as_py())
        size += len(batch[-1]) + 1
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def lengths_to_bounds(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive slices to their start offsets, followed by the final end offset."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def ragged_range(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def word_hashes(
    texts: Sequence[bytes], translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text bounds. Words of any length are hashed in full, in eight-byte blocks."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b" " * 8]).translate(translation_table), np.uint8
    )
    word_boundaries = np.flatnonzero(np.diff(data != 32)) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]

    block_counts = (ends - starts + 7) >> 3
    block_offsets = np.repeat(starts, block_counts) + 8 * ragged_range(0, block_counts)
    remaining_bytes = (np.repeat(ends, block_counts) - block_offsets).view(np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    blocks = uint64_view[block_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = np.cumulative_sum(
        mix64(mix64(blocks) + remaining_bytes), include_initial=True
    )
    text_starts = lengths_to_bounds([len(text) + 1 for text in texts])
    return np.diff(prefix_sums[lengths_to_bounds(block_counts)]), np.searchsorted(
        starts, text_starts
    )


def shingle_hashes(
    words: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles, in order, and the per-text bounds.

    A text with fewer than ``width`` words produces one shingle, unless it has no words at all.
    """
    word_counts = np.diff(bounds)
    starts = bounds[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(len(words) + width * (len(word_counts) + 1), np.uint64)
    padded[ragged_range(starts, word_counts)] = words

    # Hash in reverse word order so that zero padding has no effect and a short text's hash is independent of width.
    shingles = padded[width - 1 : -1]
    for offset in reversed(range(width - 1)):
        shingles = shingles * 0x9E3779B97F4A7C15 + padded[offset : offset - width]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return mix64(shingles[ragged_range(starts, shingle_counts)]), lengths_to_bounds(
        shingle_counts
    )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` for short arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def shingle_sets(
    texts: Sequence[bytes], width: int, translation_table: bytes
) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    shingles, bounds = shingle_hashes(*word_hashes(texts, translation_table), width)
    return [
        sorted_unique(text_shingles)
        for text_shingles in np.split(shingles, bounds[1:-1])
    ]


def min_hashes(
    shingles: np.ndarray, starts: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Compute MinHash signatures, with one row per permutation and one column per slice of ``shingles``.

    Slices begin at the offsets in ``starts`` and must be non-empty.
    """
    multipliers = mix64(np.arange(1, n_permutations + 1, dtype=np.uint64)) | 1
    signatures = np.empty((n_permutations, len(starts)), np.uint64)
    permuted = np.empty_like(shingles)
    for row, multiplier in zip(signatures, multipliers):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts, out=row
        )
    return signatures
