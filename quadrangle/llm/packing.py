"""Harmonic bin packing of tokenised documents into training sequences.

A piece longer than ``capacity / (j + 1)`` and at most ``capacity / j`` belongs to size class ``j``, whose sequences
hold exactly ``j`` pieces (Lee and Lee, "A simple on-line bin-packing algorithm", 1985). Pieces too short for the last
class are packed with next-fit. Pieces are classified independently, so each task packs its own partition in a single
streaming pass, with one open sequence per class and no shuffle.

Plain harmonic packing can leave half of a sequence empty. To limit padding, a piece that would underfill its slot is
split to fit a slot of the next class exactly, and the remainder is reclassified.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadrangle.llm.corpus import to_utf8_bytes
from quadrangle.llm.shingles import batch_texts
from quadrangle.llm.tokenizing import ID_TYPE, make_worker_encoder
from quadrangle.session import limit_arrow_batch_size

_SEQUENCE_SCHEMA = (
    "sequence_id long, token_ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)
_TEXT_BYTES_PER_BATCH = 1 << 22
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at position ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def harmonic_pack(
    documents: Iterable[Piece], capacity: int, max_padding: float
) -> Iterator[list[Piece]]:
    """Pack one partition's documents. The unused fraction of every sequence but the last is at most ``max_padding``."""
    padding_limit = math.floor(capacity * max_padding)
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    next_fit_bin, free_space = [], capacity

    def pack_next_fit(piece: Piece) -> Iterator[list[Piece]]:
        nonlocal next_fit_bin, free_space
        if len(piece.ids) > free_space:
            if free_space > padding_limit:
                head, piece = piece.split(free_space)
                next_fit_bin.append(head)
            yield next_fit_bin
            next_fit_bin, free_space = [], capacity
        next_fit_bin.append(piece)
        free_space -= len(piece.ids)

    for remainder in documents:
        while len(remainder.ids):
            length = min(len(remainder.ids), capacity)
            while capacity % length > padding_limit:
                length = capacity // (capacity // length + 1)
            piece, remainder = remainder.split(length)
            if length <= padding_limit:
                yield from pack_next_fit(piece)
                continue
            size_class = capacity // length
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield open_bins.pop(size_class)

    for piece in chain.from_iterable(open_bins.values()):
        yield from pack_next_fit(piece)
    if next_fit_bin:
        yield next_fit_bin


def _build_sequence_row(sequence_id: int, pieces: list[Piece]) -> dict[str, object]:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return {
        "sequence_id": sequence_id,
        "token_ids": b"".join(piece.ids for piece in pieces),
        "pieces": piece_metadata,
    }


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.04,
) -> DataFrame:
    """Tokenise each full ``text``, append ``end_id``, and return one row per sequence of at most ``capacity`` tokens.

    ``tokenizer`` is the content of a tokenizer file. ``token_ids`` holds little-endian unsigned 32-bit ids without
    padding, and ``pieces`` maps sequence offsets to document slices. Every token belongs to exactly one piece.
    A lower ``max_padding`` gives fuller sequences but more splits. Sequence ids are unique but not consecutive.

    A null or empty text produces only ``end_id``. Every row is packed, including duplicates and rows with a null
    ``doc_id``. Other columns are ignored, and empty input produces no sequences.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "capacity must be positive, and max_padding at least 0 and below 1"
        )
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    encode = make_worker_encoder(docs.sparkSession, tokenizer)
    end_token = np.array([end_id], ID_TYPE)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            encoded = chain.from_iterable(
                map(encode, batch_texts(batch["text"], _TEXT_BYTES_PER_BATCH))
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                yield Piece(doc_id, 0, len(ids) + 1, np.concatenate([ids, end_token]))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sequence_id = TaskContext.get().partitionId() << 32
        sequences = enumerate(
            harmonic_pack(tokenise(batches), capacity, max_padding), first_sequence_id
        )
        while rows := [
            _build_sequence_row(*sequence)
            for sequence in islice(sequences, _TOKENS_PER_BATCH // capacity + 1)
        ]:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return docs.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).mapInArrow(pack_partition, schema)
