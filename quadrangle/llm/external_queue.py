"""Disk-backed arrays and a disk-backed priority queue for use within a single task."""

from __future__ import annotations

import tempfile
from collections import deque
from dataclasses import dataclass

import numpy as np

_EMPTY_ARRAY = np.empty(0, np.int64)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of small non-negative keys, packing each key with its index for a faster sort."""
    index_bits = len(keys).bit_length()
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


@dataclass(frozen=True)
class Workspace:
    """An array allocator for a task. Arrays larger than ``resident_bytes`` are memory-mapped from anonymous temporary
    files in ``folder``, deleted when the array is freed or the process exits. Without a folder, all stay in memory.
    """

    folder: str | None = None
    resident_bytes: int = 1 << 23

    def zeros(self, length: int, dtype: type = np.int64) -> np.ndarray:
        """Allocate a zero-filled array."""
        if (
            self.folder is None
            or length * np.dtype(dtype).itemsize <= self.resident_bytes
        ):
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as backing_file:
            return np.memmap(backing_file, dtype, "w+", shape=length).view(np.ndarray)


class ExternalQueue:
    """A monotone priority queue with batch operations. Items with equal keys are popped in insertion order.

    ``bucket_edges`` partition the keys into buckets, each holding a single key or about ``batch_size`` items. Only the
    front of the lowest bucket and one batch of new items are held in memory. The rest are spilled to sorted runs in
    the workspace, and each bucket tracks its slices of those runs. At most ``capacity`` items may be pushed in total,
    and no pushed key may be smaller than the last key popped.
    """

    def __init__(
        self,
        bucket_edges: np.ndarray,
        capacity: int,
        batch_size: int,
        workspace: Workspace,
    ) -> None:
        self._edges = bucket_edges
        self._batch = batch_size
        self._stored_keys = workspace.zeros(capacity)
        self._stored_values = workspace.zeros(capacity)
        self._stored = 0
        self._parts: list[deque[slice]] = [deque() for _ in bucket_edges[1:]]
        self._bucket = 0
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self._new_count = 0
        self._keys = _EMPTY_ARRAY
        self._values = _EMPTY_ARRAY
        self._front_below = 0

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add a batch of items, which must be sorted by ascending key."""
        front_count = keys.searchsorted(self._front_below)
        if front_count:
            self._merge_into_front(keys[:front_count], values[:front_count])
        if front_count < len(keys):
            self._new.append((keys[front_count:], values[front_count:]))
            self._new_count += len(keys) - front_count
            if self._new_count >= self._batch:
                self._spill()

    def peek(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and values of up to ``count`` smallest items, in order. Empty only if the queue is empty."""
        if not len(self._keys):
            self._refill()
        return self._keys[:count], self._values[:count]

    def pop(self, count: int) -> None:
        """Remove the first ``count`` items returned by :meth:`peek`."""
        self._keys, self._values = self._keys[count:], self._values[count:]

    def _merge_into_front(self, keys: np.ndarray, values: np.ndarray) -> None:
        insert_indices = self._keys.searchsorted(keys, "right") + np.arange(len(keys))
        is_existing = np.ones(len(self._keys) + len(keys), bool)
        is_existing[insert_indices] = False
        merged = np.empty((2, len(is_existing)), np.int64)
        for row, existing, new in zip(
            merged, (self._keys, self._values), (keys, values)
        ):
            row[is_existing], row[insert_indices] = existing, new
        self._keys, self._values = merged

    def _spill(self) -> None:
        keys, values = map(np.concatenate, zip(*self._new))
        order = stable_argsort(keys)
        run = slice(self._stored, self._stored + len(keys))
        self._stored_keys[run], self._stored_values[run] = keys[order], values[order]
        offsets = run.start + self._stored_keys[run].searchsorted(self._edges)
        non_empty = np.flatnonzero(np.diff(offsets))
        for bucket, start, end in zip(
            non_empty.tolist(),
            offsets[non_empty].tolist(),
            offsets[non_empty + 1].tolist(),
        ):
            self._parts[bucket].append(slice(start, end))
        self._stored, self._new, self._new_count = run.stop, [], 0

    def _refill(self) -> None:
        if self._new:
            self._spill()
        while not self._parts[self._bucket]:
            if self._bucket + 1 == len(self._parts):
                return
            self._bucket += 1
        low, high = self._edges[self._bucket : self._bucket + 2]
        # A single-key bucket is already sorted, so it can be read one batch at a time regardless of its size.
        is_single_key = high - low == 1
        pending = self._parts[self._bucket]
        parts = []
        count = 0
        while pending and not (is_single_key and count >= self._batch):
            parts.append(pending.popleft())
            count += parts[-1].stop - parts[-1].start
        keys = np.concatenate([self._stored_keys[part] for part in parts])
        values = np.concatenate([self._stored_values[part] for part in parts])
        order = slice(None) if is_single_key else stable_argsort(keys)
        self._keys, self._values, self._front_below = (
            keys[order],
            values[order],
            low if is_single_key else high,
        )
