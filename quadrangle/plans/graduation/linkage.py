"""Probabilistic record linkage between remote records and candidates whose identifiers may not match exactly.

A record and a candidate are compared on registration number, taxpayer id, and whether the record was created
shortly after the candidate was listed. Agreement weights are estimated from unlabelled data by
expectation-maximisation on the Fellegi-Sunter model.

The model is fitted to exact pair counts per agreement pattern. Candidates who share an identifier are aggregated
before the join, so an identifier shared by thousands produces only one row per record and listing date.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    explode,
    length,
    lit,
    map_from_arrays,
    overlay,
    regexp_replace,
    sequence,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from quadrangle.catalog import job
from quadrangle.functions.dates import parse_timestamp
from quadrangle.operators.joins import lookup, hint_shuffle_join
from quadrangle.operators.rows import union_all
from quadrangle.plans.graduation.candidates import read_candidate_rows
from quadrangle.plans.graduation.changes import orphan_records
from quadrangle.session import materialize, run_concurrently
from quadrangle.sources.extracts import read_extract

# A candidate's remote record is normally created within this many days of the listing date.
UPLOAD_DAYS = 7
LINK_THRESHOLD = 0.9
REVIEW_THRESHOLD = 0.1
LINKED = "linked"
REVIEW = "review"
UNLINKED = "unlinked"

AGREEMENT_LEVELS = ("same", "near", "different")
# Initial probability of each agreement level among matches (m) and non-matches (u). Also used as the prior.
INITIAL_M_U_PROBABILITIES = {
    "number_agreement": ((0.90, 0.08, 0.02), (0.001, 0.009, 0.99)),
    "cpf_agreement": ((0.90, 0.08, 0.02), (0.001, 0.009, 0.99)),
    "timing_agreement": ((0.95, 0.00, 0.05), (0.10, 0.00, 0.90)),
}
PRIOR_PAIRS = 20
EM_ITERATIONS = 200

AgreementPattern = tuple[str, str, str]


def _normalize_identifier(identifier: Column) -> Column:
    """Strip punctuation, spaces and leading zeros, then uppercase. Return null if there is no non-zero digit."""
    return when(
        identifier.rlike("[1-9]"), upper(regexp_replace(identifier, r"\A[\W0]+|\W", ""))
    )


def _with_deletion_variants(df: DataFrame, field: str) -> DataFrame:
    """Explode each value into hashes of itself and its one-character deletions. Values one edit apart share a hash."""
    positions = sequence(lit(1), length(field) + 1)
    variant_hashes = transform(
        positions, lambda pos: xxhash64(overlay(field, lit(""), pos, 1))
    )
    return (
        df.select(field)
        .dropna()
        .distinct()
        .withColumn("form", explode(array_distinct(variant_hashes)))
    )


def _find_similar_values(
    records: DataFrame, candidates: DataFrame, field: str
) -> DataFrame:
    """Pair each identifier value in the records with its exact and near matches among the candidates."""
    record_field = f"given_{field}"
    pairs = (
        _with_deletion_variants(records, record_field)
        .join(hint_shuffle_join(_with_deletion_variants(candidates, field)), "form")
        .drop("form")
        .distinct()
    )
    return pairs.withColumn(
        f"{field}_agreement",
        when(col(record_field) == col(field), "same").otherwise("near"),
    )


def count_agreement_patterns(candidates: DataFrame, records: DataFrame) -> DataFrame:
    """Count candidates with a similar identifier per record and pattern, keeping the ``first`` and ``last``.

    Candidates similar on one identifier are initially counted as differing on the other. Those similar on both
    are then subtracted from those counts. They may still appear as ``first`` or ``last`` for those patterns, but
    this never affects the result because their actual pattern ranks higher.
    """
    number, cpf = fields = ("number", "cpf")
    similar_values = {
        name: materialize(_find_similar_values(records, candidates, name))
        for name in fields
    }
    candidate_key = struct("ra", "mat_sn")

    def count_pairs(*blocking_keys: str) -> DataFrame:
        group_keys = [
            (
                name
                if name in blocking_keys
                else col(name).isNotNull().alias(f"has_{name}")
            )
            for name in fields
        ]
        groups = candidates.groupBy(*group_keys, "listed_on").agg(
            count("*"), F.min(candidate_key), F.max(candidate_key)
        )
        matched = records
        for name in blocking_keys:
            matched = lookup(
                matched,
                hint_shuffle_join(similar_values[name]),
                [f"given_{name}"],
                "inner",
            )
        pairs = lookup(
            matched,
            hint_shuffle_join(groups.toDF(*groups.columns[:3], "n", "first", "last")),
            blocking_keys,
            "inner",
        )
        for name in set(fields) - set(blocking_keys):
            both_present = col(f"has_{name}") & col(f"given_{name}").isNotNull()
            pairs = pairs.withColumn(
                f"{name}_agreement",
                when(both_present, "different").otherwise("missing"),
            )
        in_upload_window = datediff("created_on", "listed_on").between(0, UPLOAD_DAYS)
        timing = (
            when(in_upload_window, "same")
            .when(~in_upload_window, "different")
            .otherwise("missing")
        )
        return pairs.withColumn("timing_agreement", timing).select(
            "record", *INITIAL_M_U_PROBABILITIES, "n", "first", "last"
        )

    overlap = materialize(count_pairs(number, cpf))
    negated_overlap = overlap.drop("first", "last").withColumn("n", -col("n"))
    corrections = (
        negated_overlap.withColumn(f"{name}_agreement", lit("different"))
        for name in fields
    )
    grouped = union_all(
        [overlap, count_pairs(number), count_pairs(cpf), *corrections]
    ).groupBy("record", *INITIAL_M_U_PROBABILITIES)
    return grouped.agg(
        F.sum("n").alias("n"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ).filter("n > 0")


def estimate_link_probabilities(
    pair_counts: Mapping[AgreementPattern, int], n_records: int, n_candidates: int
) -> dict[AgreementPattern, float]:
    """Estimate each agreement pattern's match probability from the counts of pairs with a similar identifier."""
    patterns = list(
        product((*AGREEMENT_LEVELS, "missing"), repeat=len(INITIAL_M_U_PROBABILITIES))
    )
    counts = np.array(
        [pair_counts.get(pattern, 0) for pattern in patterns], dtype=float
    )
    level_mask = np.array(
        [
            [[observed == level for level in AGREEMENT_LEVELS] for observed in pattern]
            for pattern in patterns
        ]
    )
    # Pairs that agree on both identifiers are fixed as matches, and pairs similar on neither as non-matches.
    is_exact_match = np.array([pattern[:2] == ("same", "same") for pattern in patterns])
    non_match_index = patterns.index(("different", "different", "missing"))
    counts[non_match_index] = n_records * n_candidates - counts.sum()

    # Indexed by class (match, non-match), field and level.
    m_u_probs = prior = np.array(list(INITIAL_M_U_PROBABILITIES.values())).swapaxes(
        0, 1
    )
    prior_odds = 1 / max(n_candidates, 1)
    for _ in range(EM_ITERATIONS):
        likelihood_ratios = np.divide(
            m_u_probs[0],
            m_u_probs[1],
            out=np.zeros_like(m_u_probs[0]),
            where=m_u_probs[1] > 0,
        )
        # Enforce monotonicity: closer agreement never gets a lower weight.
        weights = np.maximum.accumulate(likelihood_ratios[:, ::-1], axis=1)[:, ::-1]
        odds = prior_odds * np.where(level_mask, weights, 1).prod(axis=(1, 2))
        match_probs = np.where(is_exact_match, 1, odds / (1 + odds))
        match_probs[non_match_index] = 0
        class_counts = counts * np.stack([match_probs, 1 - match_probs])
        level_counts = (
            np.einsum("cp,pfl->cfl", class_counts, level_mask) + PRIOR_PAIRS * prior
        )
        m_u_probs = level_counts / level_counts.sum(axis=2, keepdims=True)
        prior_odds = np.divide(*class_counts.sum(axis=1) + 1)
    return dict(zip(patterns, match_probs.tolist()))


def link_records(
    candidates: DataFrame, remote: DataFrame, key: str = "sys_id"
) -> DataFrame:
    """Match each remote record to its most likely candidate and label it ``linked``, ``review`` or ``unlinked``.

    A record is sent to review if its best match is uncertain or tied. A low-probability match is also reviewed if
    one identifier is similar and the other does not conflict. Without ``sys_created_on``, timing counts as missing.
    """
    created_at = (
        parse_timestamp(col("sys_created_on"))
        if "sys_created_on" in remote.columns
        else lit(None)
    )
    records = remote.select(
        key,
        _normalize_identifier(col("u_ra")),
        _normalize_identifier(col("u_cpf")),
        created_at.cast("date"),
    )
    records = records.toDF("record", "given_number", "given_cpf", "created_on")
    candidate_ids = candidates.select(
        "ra",
        "mat_sn",
        _normalize_identifier(col("mat_sn")),
        _normalize_identifier(col("cpf")),
        "dataimportacao",
    )
    candidate_ids = candidate_ids.toDF(
        "ra", "mat_sn", "number", "cpf", "listed_on"
    ).distinct()
    candidate_ids, records = run_concurrently(
        remote.sparkSession,
        [lambda: materialize(candidate_ids), lambda: materialize(records)],
    )

    record_patterns = materialize(count_agreement_patterns(candidate_ids, records))
    # Safe to collect: three fields with four levels give at most 64 patterns, regardless of the number of pairs.
    pair_counts = {
        tuple(pattern): n
        for *pattern, n in record_patterns.groupBy(*INITIAL_M_U_PROBABILITIES)
        .sum("n")
        .collect()
    }
    match_probs = estimate_link_probabilities(
        pair_counts, records.count(), candidate_ids.count()
    )
    prob_by_pattern = map_from_arrays(
        lit(["/".join(pattern) for pattern in match_probs]),
        lit(list(match_probs.values())),
    )
    match_prob = prob_by_pattern[concat_ws("/", *INITIAL_M_U_PROBABILITIES)]

    has_conflict = lit("different").isin(col("number_agreement"), col("cpf_agreement"))
    record_patterns = record_patterns.withColumns(
        {"chance": match_prob, "conflicts": has_conflict}
    )
    best_matches = record_patterns.groupBy(col("record").alias(key)).agg(
        F.min(
            struct(-col("chance"), "conflicts", "first", *INITIAL_M_U_PROBABILITIES)
        ).alias("low"),
        F.max(struct("chance", ~col("conflicts"), "last")).alias("high"),
        bool_and("conflicts").alias("contradicted"),
    )
    best_prob = col("high.chance")
    is_unique = col("low.first") == col("high.last")
    needs_review = (best_prob >= REVIEW_THRESHOLD) | ~col("contradicted")
    decision = (
        when((best_prob >= LINK_THRESHOLD) & is_unique, LINKED)
        .when(needs_review, REVIEW)
        .otherwise(UNLINKED)
    )
    return remote.join(hint_shuffle_join(best_matches), key, "left").select(
        key,
        "u_ra",
        "u_cpf",
        "low.first.*",
        *(f"low.{field}" for field in INITIAL_M_U_PROBABILITIES),
        coalesce(best_prob, lit(0.0)).alias("match_probability"),
        decision.alias("decision"),
    )


@job
def graduate_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each remote record to its most likely candidate, so that mistyped records are not deleted as orphans.

    ``spare_from_purge`` flags records that the purge would delete even though they may belong to a candidate.
    """
    candidates = read_candidate_rows(spark, data_dir)
    remote = read_extract(spark, data_dir, "colacao")
    orphans = orphan_records(candidates, remote).select(
        "sys_id", lit(True).alias("orphan")
    )
    exclude_from_purge = col("orphan").isNotNull() & (col("decision") != UNLINKED)
    links = link_records(candidates, remote).join(
        hint_shuffle_join(orphans), "sys_id", "left"
    )
    return links.withColumn("spare_from_purge", exclude_from_purge).drop("orphan")


@job
def typed_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each ceremony record entered manually by a campus office to its most likely candidate."""
    return link_records(
        read_candidate_rows(spark, data_dir),
        read_extract(spark, data_dir, "colacao_digitada"),
        "entry_id",
    )
