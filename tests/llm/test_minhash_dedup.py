"""Tests for the Hamming index's recall guarantee, and for MinHash deduplication against brute force."""

import numpy as np
import pytest
from pyspark.sql.functions import arrays_overlap

from quadrangle.llm import minhash_dedup
from quadrangle.llm.minhash_dedup import (
    HammingIndex,
    drop_near_duplicates,
    near_duplicate_components,
)
from quadrangle.llm.queries import near_duplicates
from tests.llm.support import (
    assert_passed_through,
    documents,
    expected_near_duplicates,
    random_text,
    replace_words,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df


def assert_finds_all_groups(spark, texts, shingle_words=4, **options):
    rows = list(enumerate(texts))
    components_df = near_duplicate_components(
        documents(spark, rows), shingle_words=shingle_words, **options
    )
    assert_rows(components_df, expected_near_duplicates(rows, shingle_words))


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(4, 0), HammingIndex(3, 2)]
)
def test_signatures_within_guaranteed_distance_share_bucket(spark, index):
    rng, rows = np.random.default_rng(0), []
    for distance in list(range(index.guaranteed_distance + 2)) * 10:
        signature_a = rng.integers(256, size=(index.chunks, 8), dtype=np.uint8)
        # Spread the differences as evenly as possible across chunks, which is the worst case.
        diff_mask = rng.permuted(
            np.arange(index.length).reshape(8, -1).T < distance, axis=1
        )
        signature_b = signature_a ^ rng.permutation(diff_mask) * rng.integers(
            1, 256, size=signature_a.shape, dtype=np.uint8
        )
        rows.append(
            (
                distance,
                *(
                    np.frombuffer(signature.tobytes(), np.int64).tolist()
                    for signature in (signature_a, signature_b)
                ),
            )
        )
    pairs_df = make_df(spark, "distance int, a array<long>, b array<long>", rows)
    result_df = pairs_df.select(
        "distance", index.distance("a", "b"), arrays_overlap(*map(index.buckets, "ab"))
    )
    assert_rows(
        result_df,
        [
            (distance, distance, distance <= index.guaranteed_distance)
            for distance, *_ in rows
        ],
    )


def test_threshold_is_exact_and_links_are_transitive(spark):
    texts = []
    for seed in range(20):
        words = random_text(seed, 203).split()
        texts += [" ".join(words[:103]), " ".join(words[: 83 - seed % 2])]
    chain_words = random_text("chain", 500).split()
    assert_finds_all_groups(
        spark,
        texts
        + [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)],
    )


@pytest.mark.parametrize("thin_above", [0, 256])
def test_links_near_duplicates_that_do_not_match_bucket_representative(
    spark, spread_out, thin_above
):
    # Masking every position puts all documents in one bucket, whose representative (smallest member) matches no other.
    texts = [
        random_text("alone", 50),
        *(
            replace_words(random_text(seed, 90), pos)
            for seed in range(6)
            for pos in (10, 50)
        ),
    ]
    assert_finds_all_groups(
        spark, texts, index=HammingIndex(chunks=1, errors=8), thin_above=thin_above
    )


def test_shared_boilerplate_leaves_few_documents_for_pairwise_comparison(
    spark, monkeypatch
):
    unlinked_counts = []
    original_pairs_still_apart = minhash_dedup._pairs_still_apart

    def spy_pairs_still_apart(members_df, linker):
        unlinked_counts.append(
            members_df.filter("part != main").select("node").distinct().count()
        )
        return original_pairs_still_apart(members_df, linker)

    monkeypatch.setattr(minhash_dedup, "_pairs_still_apart", spy_pairs_still_apart)
    texts = [
        f"{random_text('passage', 103)} {random_text(seed, 40 - seed % 38)}"
        for seed in range(400)
    ]
    assert_finds_all_groups(
        spark, texts + [f"{text} more" for text in texts[:5]], thin_above=0
    )
    assert unlinked_counts[0] < 10


def test_large_component_avoids_quadratic_comparisons(spark, spread_out, monkeypatch):
    comparison_counts = []
    original_confirm = minhash_dedup._Linker.confirm

    def spy_confirm(linker, pairs_df):
        comparison_counts.append(pairs_df.select("node", "other").distinct().count())
        return original_confirm(linker, pairs_df)

    monkeypatch.setattr(minhash_dedup._Linker, "confirm", spy_confirm)
    base_text = random_text("base", 300)
    passage = random_text("passage", 60)
    texts = [replace_words(base_text, pos) for pos in range(300)] + [base_text] * 200
    assert_finds_all_groups(
        spark, texts + [f"{passage} {random_text(seed, 20)}" for seed in range(300)]
    )
    assert sum(comparison_counts) < 10 * 300


def test_near_misses_do_not_replicate_large_component_per_bucket(spark, monkeypatch):
    member_counts = []
    original_pairs_still_apart = minhash_dedup._pairs_still_apart

    def spy_pairs_still_apart(members_df, linker):
        member_counts.append(members_df.count())
        return original_pairs_still_apart(members_df, linker)

    monkeypatch.setattr(minhash_dedup, "_pairs_still_apart", spy_pairs_still_apart)
    base_text = random_text("base", 200)
    near_misses = [f"{base_text} {random_text(seed, 55)}" for seed in range(10)]
    single_match_text = f"{replace_words(base_text, 150)} {random_text('ending', 49)}"
    assert_finds_all_groups(
        spark,
        [
            *(replace_words(base_text, pos) for pos in range(200)),
            *near_misses,
            single_match_text,
        ],
    )
    assert 0 < member_counts[0] < 15 * 200


def test_handles_edge_case_texts(spark):
    long_text = random_text("long", 50_000)
    blank_texts = [None, None, "", "", " \t\n"]
    short_texts = [
        "One two",
        "one\x0bTWO\r\n",
        "two one",
        "one two one",
        "one\u00a0two",
        "É",
        "é",
        "a a a a a a",
        "a a a a",
    ]
    long_words = [
        "x" * 5000 + "a",
        "x" * 5000 + "b",
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "a",
        "a\x00",
    ]
    assert_finds_all_groups(
        spark,
        [
            *blank_texts,
            *short_texts,
            *long_words,
            long_text,
            replace_words(long_text, 7),
            long_text[: len(long_text) // 2],
        ],
    )
    assert_finds_all_groups(spark, [])


@pytest.mark.parametrize(
    "options", [{}, {"index": HammingIndex(chunks=1, errors=8), "thin_above": 0}]
)
def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark, options):
    text_a, text_b, text_c = (random_text(seed, 30) for seed in range(3))
    rows = [
        (None, text_a),
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (4, text_c),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    components_df = near_duplicate_components(docs_df, **options)
    component_by_id = {None: None, 1: 1, 2: 1, 3: 1, 4: 4}
    assert_rows(
        components_df,
        [
            (doc_id, 26, component_by_id[doc_id], component_by_id[doc_id] == doc_id)
            for doc_id, _ in rows
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df, components_df)
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(None, text_a), (None, text_a), (1, text_a), (4, text_c)],
    )
    assert_passed_through(deduplicated_df)


def test_query_matches_reference_on_sample(spark, sample):
    expected = expected_near_duplicates(
        read_sample_rows(sample, "documents", "doc_id", "text"), 4
    )
    assert not all(is_retained for *_, is_retained in expected)
    assert_rows(near_duplicates(spark, str(sample)), expected)
