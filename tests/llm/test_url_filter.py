"""Tests for URL rule matching, and for the Markov models against a reference implementation and on unseen URLs."""

import math
from collections import Counter, defaultdict

import pytest

from quadrangle.llm.queries import URL_RULES, url_verdicts
from quadrangle.llm.url_filter import Rule, classify_urls, score_urls
from tests.llm.support import assert_passed_through, random_text, with_clashing_columns
from tests.support import assert_rows, sorted_rows, make_df


def make_url_df(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def mean_log_likelihood(url, training_urls, order):
    def get_ngrams(text):
        padded = "\x02" * (order - 1) + text + "\x03"
        return [padded[pos : pos + order] for pos in range(len(text) + 1)]

    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for text in training_urls for ngram in get_ngrams(text)):
        for length in range(1, order + 1):
            counts_by_context[ngram[-length:-1]][ngram[-1]] += 1

    def estimate_probability(ngram):
        if not ngram:
            return 1 / 256
        counts = counts_by_context[ngram[:-1]]
        lower_order_prob = estimate_probability(ngram[1:])
        return (
            (counts[ngram[-1]] + len(counts) * lower_order_prob)
            / (counts.total() + len(counts))
            if counts
            else lower_order_prob
        )

    return sum(
        math.log(estimate_probability(ngram)) for ngram in get_ngrams(url)
    ) / len(get_ngrams(url))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://a.example.com/en/1?x=/#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "HTTP://WWW.Example.COM/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.www.example.com/en/x",
            "m.www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/\nx", "example.com", "/EN/\nx", "com/", "allow"),
        ("a?b://net/fr/://c", "net", "/fr/://c", "net/fr/", "block"),
        ("http://example.com?/en/", "example.com", "", None, None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
        ("http://É.example.net/es", "É.example.net", "/es", None, None),
        ("example.com/en/", "", "", None, None),
        (
            "http://example.org/" + "é" * 200_000,
            "example.org",
            "/" + "é" * 200_000,
            None,
            None,
        ),
        *[(url, "", "", None, None) for url in ("", "://", None, None)],
    ]
    classified_df = classify_urls(
        with_clashing_columns(make_url_df(spark, [url for url, *_ in cases])), URL_RULES
    )
    assert_rows(
        classified_df.selectExpr(
            "url", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
        ),
        cases,
    )
    assert {verdict for (verdict,) in sorted_rows(classified_df, "verdict")} == {
        "allow",
        "block",
    }
    assert_passed_through(classified_df, "score", "host")


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_reference_witten_bell_models(spark, spread_out, order):
    allowed_urls = [random_text(i, 3, "abc/") for i in range(20)]
    blocked_urls = [random_text(i, 3, "bcd🙂") for i in range(20, 35)]
    rows = [(url, "allow") for url in allowed_urls * 2] + [
        (url, "block") for url in blocked_urls
    ]
    rows += [("", None), ("z🙂\nb", None)]
    scored_df = score_urls(
        make_df(spark, "url string, label string", rows),
        order=order,
        calibration_share=0,
    )
    expected_scores = {
        url: mean_log_likelihood(url, blocked_urls, order)
        - mean_log_likelihood(url, allowed_urls, order)
        for url, _ in rows
    }
    assert dict(sorted_rows(scored_df, "url", "score")) == pytest.approx(
        expected_scores, abs=1e-5
    )


def test_unmatched_urls_get_verdict_of_similar_rule_matched_urls(spark):
    def generate_urls(host, topic, count):
        return [
            f"https://{random_text((host, i), 1)}.{host}/{topic}/{random_text(i, 1)}"
            for i in range(count)
        ]

    matched_urls = generate_urls(
        "good.example", "library/article", 300
    ) + generate_urls("bad.example", "casino-bonus", 100)
    unmatched_urls = generate_urls(
        "other.example", "library/article", 30
    ) + generate_urls("other.example", "casino-bonus", 30)
    rules = [Rule("allow", "good.example", "/"), Rule("block", "bad.example", "/")]
    unmatched_df = classify_urls(
        make_url_df(spark, matched_urls + unmatched_urls), rules
    ).filter("rule IS NULL")
    assert_rows(
        unmatched_df.select("url", "verdict"),
        [(url, "block" if "casino" in url else "allow") for url in unmatched_urls],
    )


def test_handles_conflicting_rules_and_missing_training_data(spark):
    urls_df = make_url_df(spark, ["http://a.example/", "http://b.example/"])
    rules = [Rule("block", "a.example", "/"), Rule("allow", "a.example", "/")]
    assert_rows(
        classify_urls(urls_df, rules).select("verdict", "block_probability"),
        [("block", 0.5), ("allow", 0.5)],
    )
    assert_rows(classify_urls(urls_df, []).select("verdict"), [("allow",)] * 2)
    assert classify_urls(urls_df.limit(0), rules).count() == 0


def test_query_is_native_and_model_predictions_agree_with_rules(
    spark, test_data, assert_native
):
    result_df = url_verdicts(spark, str(test_data / "sf0.1"))
    assert_native(result_df)
    matched_rows = sorted_rows(
        result_df.filter("rule IS NOT NULL"), "verdict", "block_probability"
    )
    assert sum(
        (verdict == "block") == (block_prob > 0.5)
        for verdict, block_prob in matched_rows
    ) >= 0.95 * len(matched_rows)
