"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams, and each document as a sequence of short,
single-language chunks. Expectation-maximisation (EM) estimates the maximum-likelihood language shares, and a language
is included only if its log-likelihood gain exceeds a penalty. This follows Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents" (2014), with EM in place of sampling.

Training shuffles only n-gram counts, and inference needs no shuffle. The model takes one megabyte per language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    struct,
    when,
)

from quadrangle.llm.corpus import stage, unwrap_row, to_utf8_bytes
from quadrangle.llm.shingles import lengths_to_bounds, batch_texts
from quadrangle.session import limit_arrow_batch_size

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 18
_CHUNK_BYTES = 32
_CHUNKS_PER_BATCH = 4096
_EM_STEPS = 12
# Floor on a chunk's likelihood relative to its best language, so an isolated foreign name cannot add a language.
_LIKELIHOOD_FLOOR = 1e-4
_LETTERS_ONLY = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 32 for byte in range(256)
).lower()
_MIXTURE_TYPE = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))


@dataclass(frozen=True)
class LanguageModel:
    """Alphabetically sorted language labels and their n-gram log-probabilities, one column per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def _split_into_chunks(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-byte windows ending at each position (one row per chunk) and the number of chunks per text."""
    chunk_counts = np.array([(len(text) + 2) // _CHUNK_BYTES + 1 for text in texts])
    padded = b"".join(
        [b"   ", *map(bytes.ljust, texts, chunk_counts * _CHUNK_BYTES)]
    ).translate(_LETTERS_ONLY)
    return (
        np.ndarray(
            (chunk_counts.sum(), _CHUNK_BYTES), "<u4", padded, strides=(_CHUNK_BYTES, 1)
        ),
        chunk_counts,
    )


def _hash_ngrams(chunks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield hash buckets for the n-grams of all orders in bounded-size blocks, one column per chunk."""
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        block = np.ascontiguousarray(chunks[start : start + _CHUNKS_PER_BATCH].T)
        yield np.concatenate(
            [
                (block >> (32 - 8 * order)) * 0x9E3779B1 >> (32 - _BUCKET_BITS)
                for order in _ORDERS
            ]
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in batch_texts(
                batch["text"].filter(pc.equal(batch["lang"], language)), 1 << 20
            ):
                for buckets in _hash_ngrams(_split_into_chunks(texts)[0]):
                    counts[language.as_py()] += np.bincount(
                        buckets.ravel(), minlength=1 << _BUCKET_BITS
                    )
    for language, histogram in counts.items():
        seen = np.flatnonzero(histogram)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen)),
                "bucket": seen,
                "count": histogram[seen],
            }
        )


def fit_language_model(
    labelled_docs: DataFrame, *, smoothing: float = 0.01
) -> LanguageModel:
    """Fit a model from the n-gram counts of each full ``text``, grouped by ``lang``.

    Rows with a null label or no letters are ignored; if none remain, the model is empty. Each distribution is
    interpolated with the mean distribution using weight ``smoothing``, so unseen n-grams favour no language.
    More than ``MAX_LANGUAGES`` labels raise ``ValueError``, which bounds the data collected and sent to tasks.
    """
    limit_arrow_batch_size(labelled_docs.sparkSession)
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    partial_counts = valid_docs.select(
        "lang", to_utf8_bytes("text").alias("text")
    ).mapInArrow(_count_ngrams, "lang string, bucket long, count long")
    if labelled_docs.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    totals = stage(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    ).toArrow()

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((1 << _BUCKET_BITS, len(languages)), np.float32)
    if not languages:
        return LanguageModel((), counts)
    language_indices = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
    counts[totals["bucket"].to_numpy(), language_indices] = totals["count"].to_numpy()
    probs = counts / counts.sum(axis=0, dtype=np.float64).astype(np.float32)
    log_probabilities = np.log(
        (1 - smoothing) * probs + smoothing * probs.mean(axis=1, keepdims=True) + 1e-9
    )
    # Padding, digits and punctuation are normalised to spaces, which carry no language signal.
    log_probabilities[next(_hash_ngrams(_split_into_chunks([b""])[0]))] = 0
    return LanguageModel(tuple(languages), log_probabilities)


def _run_em(
    likelihoods: np.ndarray, chunk_counts: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return the updated shares (one column per document) and log-likelihoods. Zero shares stay zero."""
    starts = lengths_to_bounds(chunk_counts)[:-1]
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(shares, chunk_counts, axis=1)
        shares = (
            np.add.reduceat(joint / joint.sum(axis=0), starts, axis=1) / chunk_counts
        )
    marginal = (likelihoods * np.repeat(shares, chunk_counts, axis=1)).sum(axis=0)
    return shares, np.add.reduceat(np.log(marginal), starts)


def _infer_shares(
    model: LanguageModel, texts: Sequence[bytes], max_languages: int, penalty: float
) -> np.ndarray:
    """Return one row of language shares per text, with zeros for languages outside its best-scoring set."""
    chunks, chunk_counts = _split_into_chunks(texts)
    log_prob_sums = [
        model.log_probabilities.take(buckets, axis=0).sum(axis=0)
        for buckets in _hash_ngrams(chunks)
    ]
    # Average over the n-gram orders, since they all cover the same bytes.
    log_likelihoods = np.ascontiguousarray(
        np.concatenate(log_prob_sums).T, np.float64
    ) / len(_ORDERS)
    likelihoods = (
        np.exp(log_likelihoods - log_likelihoods.max(axis=0)) + _LIKELIHOOD_FLOOR
    )

    initial_shares, _ = _run_em(
        likelihoods, chunk_counts, np.ones((len(model.languages), len(texts)))
    )
    ranks = np.argsort(np.argsort(-initial_shares, axis=0, kind="stable"), axis=0)
    best_shares = initial_shares
    best_score = np.full(len(texts), -np.inf)
    for n_languages in range(1, min(max_languages, len(model.languages)) + 1):
        shares, score = _run_em(
            likelihoods, chunk_counts, initial_shares * (ranks < n_languages)
        )
        score -= n_languages * (penalty + np.log(chunk_counts) / 2)
        best_shares = np.where(score > best_score, shares, best_shares)
        best_score = np.maximum(score, best_score)
    return best_shares.T


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    max_languages: int = 4,
    penalty: float = 8.0,
) -> DataFrame:
    """Add ``languages``, ``lang_pred`` and ``score`` columns, predicted from each row's full ``text`` only.

    ``languages`` lists up to ``max_languages`` languages by descending share, with ties broken alphabetically.
    ``lang_pred`` and ``score`` come from the first entry. Each selected language costs ``penalty`` plus half the log
    of the text's chunk count. If the text is null or has no letters, or the model is empty, the results are an empty
    list, ``und`` and 0. Duplicate rows get the same prediction. Other columns pass through unless their names collide
    with an output column.
    """

    def rank_languages(shares: list[float]) -> list[tuple[str, float]]:
        return sorted(
            (pair for pair in zip(model.languages, shares) if pair[1] > 0),
            key=lambda pair: -pair[1],
        )

    @arrow_udf("array<struct<lang string, share double>>")
    def predict_mixtures(texts: pa.Array) -> pa.Array:
        share_batches = (
            _infer_shares(model, batch, max_languages, penalty).tolist()
            for batch in batch_texts(texts)
        )
        return pa.array(
            [rank_languages(shares) for batch in share_batches for shares in batch],
            _MIXTURE_TYPE,
        )

    limit_arrow_batch_size(docs.sparkSession)
    languages = array().cast(predict_mixtures.returnType)
    if model.languages:
        # Mark the UDF nondeterministic so a downstream filter does not make Spark run inference twice.
        predictions = predict_mixtures.asNondeterministic()(to_utf8_bytes("text"))
        languages = when(col("text").rlike(r"\p{L}"), predictions).otherwise(languages)
    top_language = get("languages", 0)
    return unwrap_row(
        docs.select(struct("*").alias("row"), languages.alias("languages")),
        lang_pred=coalesce(top_language["lang"], lit(UNDETERMINED)),
        score=coalesce(top_language["share"], lit(0.0)),
        languages=col("languages"),
    )
