"""Allow or block URLs by rule, falling back to the likelihood ratio of two character-level language models.

One Markov model is trained on the URLs that the rules allow and another on those they block. Both interpolate all
n-gram orders with Witten-Bell smoothing, which gives less weight to rarely seen contexts. A URL's score is its mean
log-likelihood ratio per character. A fraction of the labelled URLs is held out to calibrate scores into probabilities.

The models are count tables that are joined rather than collected, and everything uses built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    try_divide,
    unhex,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from quadrangle.llm.corpus import lower_ascii, null_to_empty, stage, unwrap_row
from quadrangle.operators.joins import lookup
from quadrangle.operators.rows import evaluate_once

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_MIN_VARIANCE = 1e-4


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str


def parse_host_and_path(url: Column) -> Column:
    """Parse the text after the first ``://`` into a struct of ``host`` (ASCII-lowercased) and ``path``.

    Both fields are empty if the URL has no ``://``.
    """
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return struct(lower_ascii(host).alias("host"), path.alias("path"))


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or null if none matches. Ties go to the first rule."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule string, verdict string>"))


def _char_ngrams(url: Column, order: int) -> Column:
    """Pad a URL with start and end markers and explode it into n-grams of ``order`` characters in a single pass."""
    padded = concat(lit(_START * (order - 1)), url, lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order}}})).")))


def ngram_log_ratios(urls: DataFrame, order: int) -> DataFrame:
    """Compute the block-to-allow ``log_ratio`` of the last character's probability for each ``gram`` in any ``url``.

    The ``teaches`` column names the model that a URL is used to train, or is null to exclude it from training.
    """
    count_exprs = [
        count_if(col("teaches") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    ngrams = stage(
        urls.select("teaches", _char_ngrams(col("url"), order).alias("gram"))
        .groupBy("gram")
        .agg(*count_exprs)
    )
    suffixes = ngrams.withColumn("length", explode(sequence(lit(1), lit(order))))
    suffixes = suffixes.withColumn("ending", right("gram", "length"))
    suffixes = suffixes.withColumn("context", left("ending", col("length") - 1))

    suffix_counts = stage(
        suffixes.groupBy("ending", "context").agg(
            *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
        )
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS),
        *(count_if(col(verdict) > 0).alias(f"{verdict}_kinds") for verdict in VERDICTS),
    )

    def smoothing_terms(verdict: str) -> Column:
        """Return the discounted probability at one n-gram order and the backoff weight for the next lower order."""
        total = col(f"{verdict}_total") + col(f"{verdict}_kinds")
        prob = zeroifnull(try_divide(verdict, total))
        backoff = coalesce(try_divide(f"{verdict}_kinds", total), lit(1.0))
        return struct(prob.alias("own"), backoff.alias("rest")).alias(verdict)

    def log_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, terms: Column) -> Column:
            return terms[verdict]["own"] + terms[verdict]["rest"] * lower_order_prob

        return log(aggregate("steps", lit(_UNSEEN_CHAR_PROBABILITY), interpolate))

    suffix_terms = lookup(suffix_counts, context_counts, ["context"], "inner").select(
        "ending", *map(smoothing_terms, VERDICTS)
    )
    by_ngram = lookup(
        suffixes.select("gram", "length", "ending"), suffix_terms, ["ending"], "inner"
    ).groupBy("gram")
    ngram_terms = by_ngram.agg(
        sort_array(collect_list(struct("length", *VERDICTS))).alias("steps")
    )
    return ngram_terms.select(
        "gram", (log_probability(BLOCK) - log_probability(ALLOW)).alias("log_ratio")
    )


def _calibrate_log_odds(score: Column, held_out: DataFrame) -> Column:
    """Convert scores to log-odds, assuming both classes are normally distributed with a shared variance.

    Scores are returned unchanged if either class is missing from ``held_out``.
    """
    class_stats = held_out.groupBy("label").agg(
        count("*"), avg("score"), var_pop("score")
    )
    moments = {label: stats for label, *stats in class_stats.collect()}
    if len(moments) < len(VERDICTS):
        return score
    (n_allowed, allowed_mean, allowed_variance), (
        n_blocked,
        blocked_mean,
        blocked_variance,
    ) = map(moments.get, VERDICTS)
    pooled_variance = max(
        (n_allowed * allowed_variance + n_blocked * blocked_variance)
        / (n_allowed + n_blocked),
        _MIN_VARIANCE,
    )
    slope = max(blocked_mean - allowed_mean, 0) / pooled_variance
    return slope * (score - (allowed_mean + blocked_mean) / 2) + math.log(
        n_blocked / n_allowed
    )


def score_urls(
    urls: DataFrame, *, order: int = 5, calibration_share: float = 0.2
) -> DataFrame:
    """Train on the rows with a ``label`` and return ``score`` and ``block_probability`` per distinct non-null ``url``.

    Labels are ``allow``, ``block`` or null. If either model has no training data, all scores are 0 and
    all probabilities are 0.5.
    """
    is_held_out = pmod(xxhash64("url"), lit(1000)) < 1000 * calibration_share
    # Key n-grams by the URL's digest to avoid copying a very long URL once per character.
    derived_columns = {
        "digest": unhex(md5("url")),
        "teaches": when(~is_held_out, col("label")),
    }
    urls = stage(
        urls.groupBy("url")
        .agg(F.max("label").alias("label"))
        .withColumns(derived_columns)
    )
    if urls.agg(count_distinct("teaches")).first()[0] < len(VERDICTS):
        return urls.select(
            "url", lit(0.0).alias("score"), lit(0.5).alias("block_probability")
        )

    ngrams = urls.select("digest", _char_ngrams(col("url"), order).alias("gram"))
    scored_ngrams = lookup(
        ngrams, stage(ngram_log_ratios(urls, order)), ["gram"], "inner"
    )
    # Integer sums are independent of summation order, so verdicts do not depend on partitioning.
    scores = scored_ngrams.groupBy("digest").agg(
        (avg((col("log_ratio") * 1e6).cast("long")) / 1e6).alias("score")
    )
    scored_urls = stage(urls.join(scores, "digest").select("url", "label", "score"))
    log_odds = _calibrate_log_odds(
        col("score"), scored_urls.filter(is_held_out & col("label").isNotNull())
    )
    return scored_urls.select(
        "url", "score", (1 / (1 + exp(-log_odds))).alias("block_probability")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    order: int = 5,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``block_probability`` based on each row's ``url``.

    The longest matching rule determines the verdict. If none matches, ``rule`` is null and the URL is blocked only if
    its block probability is strictly greater than ``block_threshold``. A null URL is treated as empty. Duplicate URLs
    count once in training and get the same verdict. Other columns pass through unless their names collide with an
    output column.
    """
    if order < 1 or any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(
            f"order must be positive, and a rule's verdict one of {VERDICTS}"
        )
    wrapped = pages.select(struct("*").alias("row"), null_to_empty("url").alias("url"))
    wrapped = wrapped.withColumn(
        "parts", evaluate_once(parse_host_and_path(col("url")))
    )
    host = col("parts.host")
    path = col("parts.path")
    wrapped = wrapped.withColumn("ruling", match_longest_rule(host, path, rules))

    scores = score_urls(
        wrapped.select("url", col("ruling.verdict").alias("label")), order=order
    )
    model_verdict = when(col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return unwrap_row(
        lookup(wrapped, scores, ["url"]),
        host=host,
        path=path,
        rule=col("ruling.rule"),
        verdict=coalesce("ruling.verdict", model_verdict),
        score=col("score"),
        block_probability=col("block_probability"),
    )
