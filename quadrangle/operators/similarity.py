"""An exact edit-distance similarity join that avoids comparing all pairs of strings.

If a string is split into ``k + 1`` segments, ``k`` edits leave one intact and near its original position (Li, Deng,
Wang and Feng, "Pass-Join", 2011). Each string is therefore indexed by its segments, probes for the segments of strings
no longer than itself, and is compared only with those candidates. When many strings share a segment, such as a
common surname, that segment is removed and the same step is applied to the remainders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    overlay,
    struct,
    substring,
    when,
    xxhash64,
)

from quadrangle.operators.rows import union_all
from quadrangle.session import materialize


def _segment_placements(max_edits: int, is_indexed: bool) -> Column:
    """Return the segments to index or probe: length difference (``shorter``), ``segment`` number and ``shift``."""
    segments = range(max_edits + 1)
    if is_indexed:
        placements = [(0, segment, 0) for segment in segments]
    else:
        placements = [
            (length_diff, segment, shift)
            for length_diff in range(max_edits + 1)
            for segment in segments
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_edits - segment
        ]
    structs = (
        f"named_struct('shorter', {a}, 'segment', {b}, 'shift', {c})"
        for a, b, c in placements
    )
    return expr(f"array({', '.join(structs)})")


def _refine_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one sub-bucket per segment, and remove that segment from its ``rest`` column."""
    n_segments = max_edits + 1
    length = F.length("rest") - col("shorter")
    seg_start, seg_end = (
        floor(length * (col("segment") + offset) / n_segments).cast("int")
        for offset in (0, 1)
    )
    start = seg_start + col("shift")
    width = seg_end - seg_start
    placements = when(col("filed"), _segment_placements(max_edits, True)).otherwise(
        _segment_placements(max_edits, False)
    )
    return (
        entries.select("*", inline(placements))
        .filter((length >= 0) & (start >= 0) & (start + width <= F.length("rest")))
        .select(
            "block",
            "text",
            "filed",
            xxhash64(
                "bucket", length, "segment", substring("rest", start + 1, width)
            ).alias("bucket"),
            overlay("rest", lit(""), start + 1, width).alias("rest"),
            (length - width >= n_segments).alias("divisible"),
        )
    )


def _compare(entries: DataFrame, max_edits: int) -> DataFrame:
    indexed = entries.filter(col("filed")).select(
        "bucket", "block", col("text").alias("found")
    )
    return (
        indexed.join(entries.filter(~col("filed")), ["bucket", "block"])
        .filter(col("found") != col("text"))
        .select(
            "block",
            least("found", "text").alias("text_a"),
            greatest("found", "text").alias("text_b"),
            levenshtein("found", "text", max_edits).alias("n_edits"),
        )
        .filter(col("n_edits") >= 0)
    )


def find_similar_text_pairs(
    df: DataFrame,
    block_keys: Sequence[str],
    text_col: str,
    max_edits: int,
    *,
    crowd: int = 64,
) -> DataFrame:
    """Find all pairs of distinct strings that share a blocking key and are at most ``max_edits`` edits apart.

    Returns the blocking keys, ``text_a`` < ``text_b`` and their Levenshtein distance ``n_edits``. Buckets with more
    than ``crowd`` entries on both the index and probe sides are split further; this affects only performance.
    """
    entries = (
        df.select(struct(*block_keys).alias("block"), col(text_col).alias("text"))
        .distinct()
        .withColumns({"bucket": xxhash64("block"), "rest": col("text")})
        .withColumn("filed", explode(lit([True, False])))
    )
    n_indexed = count_if(col("filed"))
    n_probes = count_if(~col("filed"))
    candidates = []
    while True:
        entries = _refine_buckets(entries, max_edits)
        # Only hashes are shuffled here. Most buckets contain only a self-match and are dropped.
        candidate_buckets = materialize(
            entries.groupBy("bucket")
            .agg(
                n_indexed.alias("n_filed"),
                n_probes.alias("n_seeking"),
                F.max("divisible").alias("divisible"),
            )
            .filter((col("n_filed") > 0) & (col("n_seeking") > 1))
            .select(
                "bucket",
                (col("divisible") & (least("n_filed", "n_seeking") > crowd)).alias(
                    "crowded"
                ),
            )
        )
        oversized_buckets = candidate_buckets.filter(col("crowded"))
        candidates.append(
            entries.join(
                candidate_buckets.filter(~col("crowded")), "bucket", "left_semi"
            )
        )
        if oversized_buckets.isEmpty():
            return (
                _compare(union_all(candidates), max_edits)
                .distinct()
                .select("block.*", "text_a", "text_b", "n_edits")
            )
        entries = materialize(
            entries.join(oversized_buckets, "bucket", "left_semi").distinct()
        )
