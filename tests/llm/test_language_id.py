"""Tests for language identification on held-out documents and multilingual texts with known proportions."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quadrangle.llm.language_id import (
    MAX_LANGUAGES,
    fit_language_model,
    identify_languages,
)
from quadrangle.llm.queries import document_languages
from tests.llm.support import (
    assert_passed_through,
    documents,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, sorted_rows, make_df

ALPHABETS = {"aa": "abcdefghij", "bb": "ghijklmnop", "cc": "абвгдеж"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text((lang, i), 300, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for i in range(20)
    ]
    edge_case_rows = [
        (None, "dd"),
        ("", "dd"),
        ("12 34", "dd"),
        ("unlabelled words", None),
        (None, None),
        rows[0],
    ]
    return fit_language_model(
        with_clashing_columns(make_df(spark, LABELLED_SCHEMA, rows + edge_case_rows))
    )


def predict_language_mixtures(spark, model, texts, **options):
    rows = (
        identify_languages(documents(spark, enumerate(texts)), model, **options)
        .orderBy("doc_id")
        .collect()
    )
    return [dict(row.languages) for row in rows]


def test_language_shares_match_byte_proportions(spark, model):
    mixtures = [
        {"aa": 400},
        {"aa": 700, "bb": 300},
        {"bb": 900, "cc": 50},
        {"aa": 300, "bb": 500, "cc": 300},
    ]
    doc_parts = [
        {
            lang: random_text(n_words, n_words, ALPHABETS[lang])
            for lang, n_words in mixture.items()
        }
        for mixture in mixtures
    ]
    for predicted, texts in zip(
        predict_language_mixtures(
            spark, model, ["\n".join(texts.values()) for texts in doc_parts]
        ),
        doc_parts,
    ):
        byte_sizes = {lang: len(text.encode()) for lang, text in texts.items()}
        assert predicted == pytest.approx(
            {
                lang: size / sum(byte_sizes.values())
                for lang, size in byte_sizes.items()
            },
            abs=0.02,
        )
        assert list(predicted.values()) == sorted(predicted.values(), reverse=True)


def test_penalty_controls_detection_of_short_foreign_phrase(spark, model):
    text = f"{random_text(0, 300, ALPHABETS['aa'])[:960]} {random_text(1, 9, ALPHABETS['bb'])[:30]} {random_text(2, 99, ALPHABETS['aa'])}"
    assert predict_language_mixtures(spark, model, [text]) == [{"aa": 1.0}]
    assert list(predict_language_mixtures(spark, model, [text], penalty=0)[0]) == [
        "aa",
        "bb",
    ]


def test_long_text_is_scored_without_truncation(spark, model):
    text = (
        random_text(0, 1000, ALPHABETS["aa"]) * 50
        + random_text(1, 1000, ALPHABETS["bb"]) * 150
    )
    assert predict_language_mixtures(spark, model, [text]) == [
        pytest.approx({"bb": 0.75, "aa": 0.25}, abs=0.02)
    ]


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    docs_df = documents(
        spark,
        [(1, None), (2, ""), (3, "12 + 3 → 🙂"), (4, "ж"), (4, "ж"), (None, "ABC")],
    )
    result_df = identify_languages(with_clashing_columns(docs_df), model)
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (4, "cc", 1.0),
        (4, "cc", 1.0),
        (None, "aa", 1.0),
    ]
    assert_rows(result_df.select("doc_id", "lang_pred", "score"), expected)
    assert_passed_through(result_df, "score")
    assert identify_languages(docs_df.limit(0), model).count() == 0


def test_handles_ties_empty_model_and_too_many_labels(spark):
    tied_df = make_df(
        spark, LABELLED_SCHEMA, [("same words", "zz"), ("same words", "yy")]
    )
    assert predict_language_mixtures(
        spark, fit_language_model(tied_df), ["same words"]
    ) == [{"yy": 1.0}]
    assert predict_language_mixtures(
        spark, fit_language_model(tied_df.limit(0)), ["same words"]
    ) == [{}]
    with pytest.raises(ValueError, match="at most"):
        fit_language_model(
            make_df(
                spark,
                LABELLED_SCHEMA,
                [("word", str(i)) for i in range(MAX_LANGUAGES + 1)],
            )
        )


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    labels = dict(read_sample_rows(sample, "documents", "doc_id", "lang"))
    predicted = sorted_rows(
        document_languages(spark, str(sample)),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {
        doc_id for doc_id, is_held_out, *_ in predicted if is_held_out
    } == held_out_ids
    assert sum(
        labels[doc_id] == lang
        for doc_id, _, lang, _ in predicted
        if doc_id in held_out_ids
    ) >= 0.95 * len(held_out_ids)
    assert all(0 <= score <= 1 for *_, score in predicted)

    table = pq.read_table(sample / "documents.parquet").drop_columns("lang")
    corrupted_labels = pa.array(
        "xx" if doc_id in held_out_ids else lang for doc_id, lang in labels.items()
    )
    pq.write_table(
        table.append_column("lang", corrupted_labels), tmp_path / "documents.parquet"
    )
    assert (
        sorted_rows(
            document_languages(spark, str(tmp_path)),
            "doc_id",
            "held_out",
            "lang_pred",
            "score",
        )
        == predicted
    )
