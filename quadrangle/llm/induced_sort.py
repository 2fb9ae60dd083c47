"""Induced suffix sorting of one shard, with longest common prefix (LCP) lengths, in bounded memory.

A suffix is *L-type* if it sorts after the next suffix and *S-type* if it sorts before it. An S-type suffix preceded by
an L-type suffix is *LMS* (leftmost S-type). Once the LMS suffixes are sorted, an ascending sweep induces the order of
each L-type suffix from the suffix after it, and a descending sweep does the same for the S-type suffixes. The LMS
suffixes are sorted by naming each LMS substring with its rank and recursing on the resulting reduced text (SA-IS; Nong,
Zhang and Chan, 2009). As in Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013),
each sweep uses an external priority queue whose tuples hold a suffix's first symbol, its position and its LCP with its
neighbour, and the recursion switches to an in-memory sort once the reduced text fits. Unlike in that paper, a suffix's
preceding symbol is read from the memory-mapped text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from quadrangle.llm.external_queue import ExternalQueue, Workspace, stable_argsort

_LCP_BITS = 14
MAX_LCP = (1 << _LCP_BITS) - 1
# Maximum size in bytes of a reduced text for which two ranks and a position fit into one 64-bit sort key.
_MAX_IN_MEMORY = 1 << 23

# Suffix positions, and each suffix's LCP with the previous suffix in the same order.
Suffixes = tuple[np.ndarray, np.ndarray]


def _after(fill_value: int, values: np.ndarray) -> np.ndarray:
    """Shift ``values`` right by one, inserting ``fill_value`` at the start."""
    return np.concatenate(([fill_value], values[:-1]))


def _sort_in_memory(text: np.ndarray, lcp_limit: int) -> Suffixes:
    """Sort the suffixes of a short reduced text in descending order using prefix doubling."""
    # Rank 0 is the end-of-text sentinel.
    ranks = [np.append(text + 1, 0).astype(np.int32)]
    order = stable_argsort(text)
    while ranks[-1][order[-1]] < len(text):
        keys = ranks[-1][:-1] * np.int64(len(text) + 1)
        prefix_length = 1 << (len(ranks) - 1)
        keys[:-prefix_length] += ranks[-1][prefix_length:-1]
        order = stable_argsort(keys)
        ranks.append(np.zeros_like(ranks[-1]))
        ranks[-1][order] = np.cumsum(np.diff(keys[order], prepend=0) > 0)

    lcp = np.zeros(len(text), np.int64)
    previous = _after(len(text), order)
    for power in reversed(range(len(ranks) - 1)):
        lcp += (ranks[power][order + lcp] == ranks[power][previous + lcp]) << power
    return order[::-1], np.minimum(_after(0, lcp[::-1]), lcp_limit)


class _PrefixMinima:
    """Track the range minima needed to induce LCP values. The LCP of two suffixes induced consecutively with the same
    first symbol is one plus the minimum LCP seen by the sweep between the suffixes that induced them.
    """

    def __init__(
        self, alphabet_size: int, lcp_limit: int, workspace: Workspace
    ) -> None:
        self._limit, self._swept = lcp_limit, 0
        self._last_inducer = workspace.zeros(alphabet_size)
        self._last_at_most = np.zeros(lcp_limit + 1, np.int64)

    def carry(
        self, lcp: np.ndarray, inducers: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Consume a batch of ``lcp`` values and return the LCPs induced from ``inducers``, indices sorted by symbol."""
        min_lcp = np.zeros(len(inducers), np.int16)
        if len(inducers):
            min_lcp[1:] = np.minimum.reduceat(
                np.concatenate((lcp, lcp[:1])), inducers + 1
            )[:-1]
            group_starts = np.flatnonzero(symbols != _after(-1, symbols))
            prev_minima = self._last_at_most.searchsorted(
                self._last_inducer[symbols[group_starts]], "right"
            )
            min_lcp[group_starts] = np.minimum(
                np.minimum.accumulate(lcp)[inducers[group_starts]], prev_minima
            )
            np.maximum.at(self._last_inducer, symbols, self._swept + inducers)
        np.maximum.at(
            self._last_at_most, lcp, np.arange(self._swept, self._swept + len(lcp))
        )
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        self._swept += len(lcp)
        return np.minimum(min_lcp + 1, self._limit)


@dataclass(frozen=True)
class _Level:
    """One recursion level: the shard itself or the parent level's reduced text, with symbols below ``alphabet``."""

    text: np.ndarray
    alphabet: int
    space: Workspace
    depth: int = 0

    @property
    def batch(self) -> int:
        """The batch size. Square-root scaling balances the memory used by a batch against the list of spilled runs."""
        return 16 * math.isqrt(len(self.text))

    def suffixes(self, lcp_limit: int) -> Iterator[Suffixes]:
        """Yield batches of all suffixes in descending order."""
        # After two reductions nearly all symbols are rare, so a queue could only pop a few items at a time.
        if self.depth > 1 and self.text.nbytes <= min(
            self.space.resident_bytes, _MAX_IN_MEMORY
        ):
            return iter([_sort_in_memory(self.text, lcp_limit)])
        return (
            (positions, lcp)
            for positions, lcp, _ in self._induce(
                self._sorted_valleys(lcp_limit), lcp_limit
            )
        )

    def _batches(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self.batch, length))
            for start in range(0, length, self.batch)
        ]

    def _compare(
        self, left: np.ndarray, right: np.ndarray, lcp_limits: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by comparing symbols directly, up to ``lcp_limits``."""
        lcp = np.minimum(lcp_limits, len(self.text) - np.maximum(left, right))
        active, offset = np.flatnonzero(lcp > 0), 0
        while len(active):
            is_mismatch = (
                self.text[left[active] + offset] != self.text[right[active] + offset]
            )
            lcp[active[is_mismatch]] = offset
            offset += 1
            active = active[lcp[active] > offset]
        return lcp

    def _valleys(self) -> np.ndarray:
        """Return the LMS positions in text order, followed by the text length as a sentinel."""
        lms_positions = self.space.zeros(len(self.text) // 2 + 1)
        count = 0
        prev_change = 0
        prev_is_decrease = False
        for batch in self._batches(len(self.text) - 1):
            symbols = self.text[batch]
            next_symbols = self.text[batch.start + 1 : batch.stop + 1]
            if len(changes := np.flatnonzero(symbols != next_symbols)):
                is_decrease = symbols[changes] > next_symbols[changes]
                changes = changes + batch.start + 1
                batch_lms = _after(prev_change, changes)[
                    _after(prev_is_decrease, is_decrease) & ~is_decrease
                ]
                lms_positions[count : count + len(batch_lms)] = batch_lms
                count = count + len(batch_lms)
                prev_change = changes[-1]
                prev_is_decrease = is_decrease[-1]
        lms_positions[count] = len(self.text)
        return lms_positions[: count + 1]

    def _names(self, lms_positions: np.ndarray) -> _Level:
        """Build the next level from the rank of each LMS substring (one LMS position to the next, inclusive)."""
        count = len(lms_positions) - 1
        lms_lookup = self.space.zeros(len(self.text) // 2 + 1)
        names = self.space.zeros(count)
        for batch in self._batches(count):
            lms_lookup[lms_positions[batch] >> 1] = np.arange(batch.start, batch.stop)

        unsorted_lms = (
            (lms_positions[batch], np.zeros(batch.stop - batch.start, np.int16))
            for batch in self._batches(count)
        )
        num_names, prev_start, prev_length = 0, 0, 0
        for positions, _, is_s_type in self._induce(unsorted_lms, 0):
            positions = positions[is_s_type & (positions > 0)]
            if len(
                starts := positions[self.text[positions - 1] > self.text[positions]]
            ):
                lms_indices = lms_lookup[starts >> 1]
                lengths = lms_positions[lms_indices + 1] - starts + 1
                lcp_limits = lengths * (lengths == _after(prev_length, lengths))
                ranks = num_names + np.cumsum(
                    self._compare(starts, _after(prev_start, starts), lcp_limits)
                    < lengths
                )
                names[lms_indices], num_names, prev_start, prev_length = (
                    ranks,
                    ranks[-1],
                    starts[-1],
                    lengths[-1],
                )
        return _Level(
            np.subtract(num_names, names, out=names),
            int(num_names),
            self.space,
            self.depth + 1,
        )

    def _sorted_valleys(self, lcp_limit: int) -> Iterator[Suffixes]:
        """Yield batches of LMS suffixes in ascending order.

        Equal names represent equal substrings, so only the symbols past the reduced text's LCP need to be compared.
        """
        lms_positions = self._valleys()
        if len(lms_positions) == 1:
            return iter(())

        def iter_descending_lms() -> Iterator[Suffixes]:
            prev_index = len(lms_positions) - 1
            for lms_indices, reduced_lcp in self._names(lms_positions).suffixes(
                (lcp_limit + 1) // 2
            ):
                left = lms_positions[lms_indices + reduced_lcp]
                right = lms_positions[_after(prev_index, lms_indices) + reduced_lcp]
                known_lcp = np.minimum(left - lms_positions[lms_indices], lcp_limit)
                yield lms_positions[lms_indices], known_lcp + self._compare(
                    left, right, lcp_limit - known_lcp
                )
                prev_index = lms_indices[-1]

        return self._reverse(iter_descending_lms(), len(lms_positions) - 1)

    def _reverse(
        self, suffixes: Iterable[Suffixes], capacity: int
    ) -> Iterator[Suffixes]:
        """Materialise sorted suffixes and return them in reverse, realigning each LCP to the new predecessor."""
        positions, lcp, count = (
            self.space.zeros(capacity),
            self.space.zeros(capacity + 1, np.int16),
            0,
        )
        for batch_positions, batch_lcp in suffixes:
            batch = slice(count, count + len(batch_positions))
            positions[batch], lcp[batch], count = batch_positions, batch_lcp, batch.stop
        return (
            (positions[batch][::-1], lcp[1:][batch][::-1])
            for batch in reversed(self._batches(count))
        )

    def _induce(
        self, lms_suffixes: Iterable[Suffixes], lcp_limit: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Induce all suffixes in descending order, with S-type flags. Fully sorted only if ``lms_suffixes`` are."""
        ascending_sweep = self._sweep(lms_suffixes, lcp_limit, descending=False)
        l_type_suffixes = (
            (positions[is_induced], lcp[is_induced])
            for positions, lcp, is_induced in ascending_sweep
        )
        return self._sweep(
            self._reverse(l_type_suffixes, len(self.text)), lcp_limit, descending=True
        )

    def _queue(self, descending: bool) -> ExternalQueue:
        """Create a queue with bucket edges sampled from the text. Each key of a frequent symbol gets its own bucket."""
        sample_positions = np.random.default_rng(0).integers(
            len(self.text), size=32 * (len(self.text) // self.batch)
        )
        keys, counts = np.unique_counts(
            np.sort(self._keys(sample_positions, descending))[::32]
        )
        bucket_edges = np.concatenate(
            ([0, 2 * self.alphabet], keys, keys[counts > 1] + 1, keys[counts > 1] + 2)
        )
        return ExternalQueue(
            np.unique(bucket_edges), len(self.text), self.batch, self.space
        )

    def _keys(self, positions: np.ndarray, descending: bool) -> np.ndarray:
        """Return the queue keys of induced suffixes. Seeds with the same symbol use key + 1 to sort after them."""
        symbols = self.text[positions].astype(np.int64, copy=False)
        return 2 * (self.alphabet - 1 - symbols if descending else symbols)

    def _sweep(
        self, seeds: Iterable[Suffixes], lcp_limit: int, descending: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the seeds and the suffixes they induce, in order, as batches of (positions, LCPs, induced flags)."""
        queue = self._queue(descending)
        minima = _PrefixMinima(self.alphabet, lcp_limit, self.space)
        if not descending:
            last_suffix = np.array([len(self.text) - 1])
            queue.push(self._keys(last_suffix, descending), last_suffix << _LCP_BITS)
        for positions, lcp in seeds:
            order = stable_argsort(keys := self._keys(positions, descending) + 1)
            queue.push(keys[order], (positions << _LCP_BITS | lcp)[order])

        buffer = []
        buffered_count = 0
        count = self.batch
        prev_key = -2
        prev_position = 0
        while len((front := queue.peek(2 * count + 256))[0]):
            keys, values = front
            positions = values >> _LCP_BITS
            preceding_keys = self._keys(positions - 1, descending)
            preceding_keys[(preceding_keys < keys) | (positions == 0)] = (
                2 * self.alphabet
            )
            # Pop items as one batch as long as none of the suffixes they induce would sort between them.
            count = np.count_nonzero(keys <= np.minimum.accumulate(preceding_keys))
            keys = keys[:count]
            positions = positions[:count]
            lcp = (values[:count] & MAX_LCP).astype(np.int16)
            inducers = np.flatnonzero(preceding_keys[:count] < 2 * self.alphabet)
            inducers = inducers[stable_argsort(preceding_keys[inducers])]
            new_keys = preceding_keys[inducers]
            new_values = (positions[inducers] - 1) << _LCP_BITS
            if lcp_limit:
                key_xor = keys ^ _after(prev_key, keys)
                lcp[key_xor > 1] = 0
                # No LCP is propagated between a symbol's induced suffixes and its seeds, so compute it directly.
                if len(boundaries := np.flatnonzero(key_xor == 1)):
                    lcp[boundaries] = self._compare(
                        positions[boundaries],
                        _after(prev_position, positions)[boundaries],
                        lcp_limit,
                    )
                new_values |= minima.carry(lcp, inducers, new_keys >> 1)
                prev_key, prev_position = keys[-1], positions[-1]
            queue.pop(count)
            queue.push(new_keys, new_values)

            buffer.append((positions, lcp, keys & 1 == 0))
            if (buffered_count := buffered_count + count) >= self.batch:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, buffered_count = [], 0
        if buffer:
            yield tuple(map(np.concatenate, zip(*buffer)))


def descending_suffixes(
    text: np.ndarray, lcp_limit: int, workspace: Workspace
) -> Iterator[Suffixes]:
    """Yield the suffixes of a byte array in descending lexicographic order, in batches.

    Each suffix position comes with its LCP with the previous suffix, capped at ``lcp_limit``.
    """
    if not 0 < lcp_limit <= MAX_LCP:
        raise ValueError(f"the limit must be from 1 to {MAX_LCP}")
    return _Level(text, 256, workspace).suffixes(lcp_limit) if len(text) else iter(())
