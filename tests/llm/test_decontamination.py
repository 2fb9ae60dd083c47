"""Tests for benchmark decontamination against a brute-force n-gram containment reference."""

import re

import pytest

from quadrangle.llm.decontamination import flag_contamination
from quadrangle.llm.queries import contaminated_documents
from tests.llm.support import (
    assert_passed_through,
    documents,
    lower_ascii,
    random_text,
    replace_words,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, final_plan, make_df

ITEMS_SCHEMA = "item_id long, text string"


def expected_contamination(rows, items):
    """Yield each document ID with its matching benchmark items and their containment scores."""

    def tokenize(text):
        return re.findall(r"[a-z0-9\x80-\U0010ffff]+", lower_ascii(text or ""))

    def get_ngrams(tokens, n):
        return set(zip(*(tokens[offset:] for offset in range(n))))

    tokenized_items = [
        (item_id, tokens, min(len(tokens), 5))
        for item_id, text in dict.fromkeys(items)
        if (tokens := tokenize(text))
    ]
    item_ngrams = [
        (item_id, n, get_ngrams(tokens, n)) for item_id, tokens, n in tokenized_items
    ]
    for doc_id, text in rows:
        doc_ngrams = {
            n: get_ngrams(tokenize(text), n) for n in {n for _, n, _ in item_ngrams}
        }
        scores = [
            (item_id, len(ngrams & doc_ngrams[n]) / len(ngrams))
            for item_id, n, ngrams in item_ngrams
        ]
        yield doc_id, [
            {"item_id": item_id, "containment": score}
            for item_id, score in scores
            if score >= 0.8
        ]


@pytest.mark.parametrize("block_bytes", [10_000, 1 << 26])
def test_detects_exact_edited_and_partial_matches_across_item_sizes(spark, block_bytes):
    items = [
        (size, random_text(size, size))
        for size in (1, 3, 5, 6, 9, 14, 24, 44, 104, 600)
    ]
    texts = []
    for size, item in items:
        filler, words = random_text(-size, 700), item.split()
        min_match_words = 4 + -(-(size - 4) * 4 // 5)
        variants = [
            item,
            item.upper().replace(" ", ",\n"),
            replace_words(item, size // 2),
        ]
        variants += [
            " ".join(words[:min_match_words]),
            " ".join(words[: min_match_words - 1]),
        ]
        variants.append(" ".join([*words[size // 2 :], filler, *words[: size // 2]]))
        texts += [
            f"{filler} {variant} {random_text(i, 50 * i)}"
            for i, variant in enumerate(variants)
        ]
    rows = list(enumerate(texts))
    expected = list(expected_contamination(rows, items))
    assert 30 < sum(bool(matches) for _, matches in expected) < 50
    flagged_df = flag_contamination(
        documents(spark, rows),
        make_df(spark, ITEMS_SCHEMA, items),
        block_bytes=block_bytes,
    )
    assert_rows(flagged_df.select("doc_id", "matches"), expected)


def test_handles_edge_case_rows(spark):
    item = random_text("item", 12)
    items = [
        (None, item),
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, item),
        (4, item),
        (5, item),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, item),
        (4, item),
        (None, f"{random_text(0, 100_000)} {item}"),
        (5, "clean"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    benchmark_df = with_clashing_columns(make_df(spark, ITEMS_SCHEMA, items))
    flagged_df = flag_contamination(docs_df, benchmark_df)
    assert_rows(
        flagged_df.select("doc_id", "matches"),
        list(expected_contamination(rows, items)),
    )
    assert_passed_through(flagged_df, "matches")
    assert (
        flag_contamination(docs_df.filter("doc_id < 4"), benchmark_df)
        .filter("NOT contaminated")
        .count()
        == 3
    )
    for unmatchable_df in (benchmark_df.limit(0), benchmark_df.filter("item_id < 4")):
        assert flag_contamination(docs_df, unmatchable_df).filter(
            "NOT contaminated"
        ).count() == len(rows)
    assert flag_contamination(docs_df.limit(0), benchmark_df).count() == 0


def test_query_matches_reference_on_sample_without_shuffle(spark, sample):
    rows = read_sample_rows(sample, "documents", "doc_id", "text")
    items = read_sample_rows(sample, "benchmark", "item_id", "text")
    expected = [
        (doc_id, bool(matches), len(matches))
        for doc_id, matches in expected_contamination(rows, items)
    ]
    result_df = contaminated_documents(spark, str(sample))
    assert any(contaminated for _, contaminated, _ in expected)
    assert_rows(result_df.select("doc_id", "contaminated", "n_items"), expected)
    assert "Exchange" not in final_plan(result_df)
