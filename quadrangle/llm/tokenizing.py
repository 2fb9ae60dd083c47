"""Encode texts as token ids within Spark tasks, using the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from quadrangle.llm.shingles import lengths_to_bounds

Encoder = Callable[[list[bytes]], list[np.ndarray]]

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 500
_PROBE_TEXT = " It's  a\tTest,\n\n12 \r\x0b\x0cÉté. "


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer definition, by default from ``TOKENIZER_DIR``. The file is only needed on the driver."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer splits on whitespace and discards it, so that words can be encoded independently."""
    return _encode(tokenizer, _PROBE_TEXT) == [
        token for word in _PROBE_TEXT.split() for token in _encode(tokenizer, word)
    ]


class _CachedWordEncoder:
    """Encodes each distinct word once and uses Arrow kernels to assemble each text's token ids from the cache."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._words = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        encoded = self._encode_texts(texts)
        # Spark reuses Python workers, so later stages would otherwise inherit this stage's peak memory usage.
        pa.default_memory_pool().release_unused()
        return encoded

    def _encode_texts(self, texts: list[bytes]) -> list[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.large_binary()).view(pa.large_string())
        )
        # Dictionary indices follow first occurrence, so cached words keep their indices and frequent words come early.
        cached_words = self._words[:_WORD_CACHE_SIZE]
        dict_array = pa.concat_arrays(
            [cached_words, word_lists.flatten().view(pa.large_binary())]
        ).dictionary_encode()
        words = dict_array.dictionary
        starts = range(len(cached_words), len(dict_array.dictionary), _WORDS_PER_CALL)
        new_ids = (
            self._encode_words(words[start : start + _WORDS_PER_CALL])
            for start in starts
        )
        self._words, self._ids = words, pa.concat_arrays(
            [self._ids[: len(cached_words)], *new_ids]
        )

        word_indices = dict_array.indices[len(cached_words) :]
        bounds = word_lists.offsets.to_pylist()
        ids_per_text = (
            self._ids.take(word_indices[start:end]) for start, end in pairwise(bounds)
        )
        return [
            np.frombuffer(
                ids.buffers()[-1], ID_TYPE, ids.total_values_length // ID_TYPE.itemsize
            )
            for ids in ids_per_text
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word. A single tokenizer call is much cheaper than one call per word."""
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoded = self._tokenizer.encode(" ".join(texts), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
        bounds = (
            token_starts.searchsorted(
                lengths_to_bounds([len(text) + 1 for text in texts])
            )
            * ID_TYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(bounds),
            pa.py_buffer(np.array(encoded.ids, ID_TYPE)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


def make_text_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder that maps UTF-8 texts to token ids, without truncating or adding special tokens.

    If the tokenizer ignores whitespace, each distinct word is encoded only once, which produces the same ids
    several times faster.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _ignores_whitespace(tokenizer):
        return _CachedWordEncoder(tokenizer)
    return lambda texts: [
        np.array(_encode(tokenizer, text.decode(errors="replace")), ID_TYPE)
        for text in texts
    ]


def make_worker_encoder(spark: SparkSession, tokenizer_json: str) -> Encoder:
    """Wrap :func:`make_text_encoder` so that each worker builds one encoder and reuses its word cache across tasks."""
    broadcast_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def encode(texts: list[bytes]) -> list[np.ndarray]:
        if "encoder" not in (worker_state := broadcast_state.value):
            worker_state["encoder"] = make_text_encoder(worker_state["definition"])
        return worker_state["encoder"](texts)

    return encode
