"""Tests for harmonic bin packing: size classes and a lossless round trip of token IDs."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quadrangle.llm.packing import Piece, harmonic_pack, pack_documents
from quadrangle.llm.queries import TOKENIZER, packed_pieces
from quadrangle.llm.tokenizing import read_tokenizer, make_text_encoder
from tests.llm.support import (
    documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import final_plan, sorted_rows

EDGE_CASE_TEXTS = [
    "",
    " \n\t",
    "It's 1,234.5 — isn't\r\nit?!  'sure'",
    "a<|endoftext|>b <|startoftext|>",
    "e\u0301 \u0301x\u00a0y\u2003z\x1cw\x85v\x00",
    "ΟΔΟΣ İstanbul 漢字🙂",
    "x" * 5000,
]


def whole(lengths):
    return [
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer_json = read_tokenizer(name)
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("aT's.,! \n1é\u0301", k=60)) for _ in range(300)
    ]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    encode = make_text_encoder(tokenizer_json)
    for _ in range(2):
        assert [
            ids.tolist() for ids in encode([text.encode() for text in texts])
        ] == expected


def test_each_size_class_packs_fixed_piece_count_per_sequence():
    sequences = harmonic_pack(
        whole([50, 33, 25, 32, 49, 24, 25, 33, 24, 100]), 100, 0.04
    )
    assert [[piece.doc_id for piece in sequence] for sequence in sequences] == [
        [0, 4],
        [1, 3, 7],
        [2, 5, 6, 8],
        [9],
    ]


@pytest.mark.parametrize(
    "capacity, max_padding", [(4096, 0.04), (100, 0.0), (100, 0.5), (7, 0.2), (1, 0.0)]
)
def test_packs_every_token_once_with_bounded_padding(capacity, max_padding):
    rng = random.Random(capacity)
    lengths = [
        1,
        capacity,
        capacity + 1,
        *(1 + int(rng.expovariate(2 / capacity)) for _ in range(2000)),
    ]
    sequences = list(harmonic_pack(whole(lengths), capacity, max_padding))
    sequence_lengths = [
        sum(len(piece.ids) for piece in sequence) for sequence in sequences
    ]
    assert max(sequence_lengths) <= capacity and min(
        sequence_lengths[:-1]
    ) >= capacity * (1 - max_padding)
    tokens_by_doc = defaultdict(list)
    for piece in sorted(
        (piece for sequence in sequences for piece in sequence),
        key=lambda piece: piece[:2],
    ):
        assert len(piece.ids) and piece.start == piece.ids[0]
        tokens_by_doc[piece.doc_id] += piece.ids.tolist()
    assert tokens_by_doc == {
        doc_id: list(range(length)) for doc_id, length in enumerate(lengths)
    }


def test_packs_all_edge_case_rows_without_shuffle(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, None), (21, random_text(0, 20_000))]
    rows += [(22, "twice"), (22, "twice"), (None, "no id")]
    tokenizer_json = read_tokenizer(TOKENIZER)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    docs_df = with_clashing_columns(documents(spark, rows))
    tokenized_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    sequences = pack_documents(
        docs_df, tokenizer_json, end_id=2, capacity=256
    ).collect()
    packed_tokens = [
        (
            str(piece.doc_id),
            piece.start + pos,
            np.frombuffer(sequence.token_ids, "<u4")[piece.offset + pos],
        )
        for sequence in sequences
        for piece in sequence.pieces
        for pos in range(piece.length)
    ]
    assert sorted(packed_tokens) == sorted(
        (str(doc_id), pos, token)
        for doc_id, tokens in tokenized_docs
        for pos, token in enumerate(tokens)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert pack_documents(docs_df.limit(0), tokenizer_json, end_id=2).count() == 0
    generated_df = spark.range(9).selectExpr("id AS doc_id", "'words' AS text")
    assert "Exchange" not in final_plan(
        pack_documents(generated_df, tokenizer_json, end_id=2)
    )


def test_query_returns_contiguous_pieces_with_valid_checksums(spark, sample):
    doc_ids, texts = zip(*read_sample_rows(sample, "documents", "doc_id", "text"))
    encodings = Tokenizer.from_str(read_tokenizer(TOKENIZER)).encode_batch(
        texts, add_special_tokens=False
    )
    tokens_by_doc = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(doc_ids, encodings)
    }
    pieces = sorted_rows(packed_pieces(spark, str(sample)))
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (doc_lengths[doc_id], len(tokens_by_doc[doc_id]))
        assert checksum == zlib.crc32(tokens_by_doc[doc_id][start : start + length])
        doc_lengths[doc_id] += length
    for _, _, length, _, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[-2:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 4096 and sum(
        sequence_lengths.values()
    ) >= 0.98 * 4096 * len(sequence_lengths)
