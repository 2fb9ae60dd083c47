"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

A signature keeps eight bits of each MinHash value (Li and König, "b-Bit Minwise Hashing", 2010), and the distance
between two signatures is the number of values that differ. Signatures are split into chunks of eight values. If two
differ in fewer than ``chunks * (errors + 1)`` positions, then by the pigeonhole principle some chunk differs in at most
``errors`` (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each chunk is therefore
indexed once per combination of ``errors`` masked positions, which guarantees that such pairs share a bucket. More
distant pairs that collide are also candidates. Every edge is verified against the full shingle sets.

Buckets are never expanded into all pairs. Documents with identical sets are deduplicated first, then each bucket member
is compared with the bucket's smallest node. Only members still in different components are compared with each other.
For that step, buckets with the same smallest node are merged, since near-duplicates collide in many buckets.
Shared boilerplate can leave many unmatched members in a bucket. Such buckets are first pruned losslessly using each
member's count of unshared shingles, and the remaining members are compared with the one that has the fewest.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    bool_and,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    zip_with,
)

from quadrangle.llm.corpus import stage, to_utf8_bytes, filter_by_doc_ids
from quadrangle.llm.shingles import (
    SPLIT_AT_SPACE,
    lengths_to_bounds,
    min_hashes,
    mix64,
    shingle_sets,
    batch_texts,
)
from quadrangle.operators.components import connected_components
from quadrangle.operators.joins import (
    lookup,
    semi_join,
    many_to_many_join,
    hint_shuffle_join,
)
from quadrangle.operators.rows import union_all
from quadrangle.session import get_shuffle_partitions, limit_arrow_batch_size

_CHUNK_VALUES = 8
_PARITY_WORDS = 16
_SKETCH_SCHEMA = (
    "n_shingles long, set_digest binary, signature array<long>, parity array<long>"
)


@dataclass(frozen=True)
class HammingIndex:
    """Configuration of the MinHash signatures and their multi-index hash buckets.

    The defaults miss one pair in 70,000 at a similarity of exactly 0.8, one in 30 million at 0.85, and none whose
    signatures are within ``guaranteed_distance``. Lower thresholds require a higher ``errors`` value.
    """

    chunks: int = 16
    errors: int = 1

    @property
    def length(self) -> int:
        """The number of MinHash values in a signature."""
        return self.chunks * _CHUNK_VALUES

    @property
    def guaranteed_distance(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.errors + 1) - 1

    def buckets(self, signature: str) -> Column:
        """Return the bucket keys for a signature column, an array with one 64-bit word per chunk."""
        masked_positions = combinations(range(_CHUNK_VALUES), self.errors)
        masks = [
            int(np.uint64(sum(0xFF << 8 * i for i in positions)).view(np.int64))
            for positions in masked_positions
        ]
        keys = (
            f"xxhash64({chunk}, {mask_id}, {signature}[{chunk}] | {mask}L)"
            for chunk in range(self.chunks)
            for mask_id, mask in enumerate(masks)
        )
        return expr(f"array({', '.join(keys)})")

    def distance(self, first: str, second: str) -> Column:
        """Return the Hamming distance between two signatures: the number of non-zero bytes in their XOR."""

        def count_mismatches(left: Column, right: Column) -> Column:
            bits = left.bitwiseXOR(right)
            # OR each byte's high nibble into its low nibble, leaving room for a carry bit that flags non-zero bytes.
            nibbles = bits.bitwiseOR(shiftrightunsigned(bits, 4)).bitwiseAND(
                0x0F0F0F0F0F0F0F0F
            )
            return bit_count(
                (nibbles + 0x0F0F0F0F0F0F0F0F).bitwiseAND(0x1010101010101010)
            )

        # Unrolling this per chunk would make a join's generated code too large for the JVM to compile.
        return aggregate(
            zip_with(first, second, count_mismatches),
            lit(0),
            lambda total, count: total + count,
        )


def _sketch_texts(
    texts: list[bytes], shingle_words: int, index: HammingIndex
) -> pa.StructArray:
    sets = shingle_sets(texts, shingle_words, SPLIT_AT_SPACE)
    sizes = np.array([len(hashes) for hashes in sets])
    shingles = np.concatenate(sets)
    signatures = np.zeros((len(sets), index.length), np.uint8)
    signatures[sizes > 0] = mix64(
        min_hashes(shingles, lengths_to_bounds(sizes)[:-1][sizes > 0], index.length)
    ).T

    n_bits = 64 * _PARITY_WORDS
    slots = np.repeat(np.arange(len(sets)) * n_bits, sizes) + (
        shingles.view(np.int64) & (n_bits - 1)
    )
    parities = np.packbits(np.bincount(slots, minlength=len(sets) * n_bits) & 1)

    def to_int64_lists(data: np.ndarray, n_words: int) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * n_words, data.ravel().view(np.int64)
        )

    digests = [xxhash.xxh3_128_digest(hashes) for hashes in sets]
    columns = [
        sizes,
        digests,
        to_int64_lists(signatures, index.chunks),
        to_int64_lists(parities, _PARITY_WORDS),
    ]
    return pa.StructArray.from_arrays(
        columns, ["n_shingles", "set_digest", "signature", "parity"]
    )


@dataclass(frozen=True)
class _Linker:
    """Sketches documents and verifies pairs. A ``node`` is the smallest id among documents with equal shingle sets."""

    texts: DataFrame
    shingle_words: int
    threshold: Fraction
    index: HammingIndex

    def sketches(self) -> DataFrame:
        """Compute each document's shingle count, set digest, signature and per-slot shingle parity bitmap."""
        shingle_words = self.shingle_words
        index = self.index

        @arrow_udf(_SKETCH_SCHEMA)
        def compute_sketches(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _sketch_texts(batch, shingle_words, index)
                    for batch in batch_texts(texts)
                ]
            )

        return self.texts.select(
            "doc_id", compute_sketches("text").alias("sketch")
        ).select("doc_id", "sketch.*")

    def may_link(self, first: str, second: str) -> Column:
        """Cheaply prefilter a sketch pair. Parity and size differences are lower bounds on the symmetric difference."""
        parity_diffs = (
            f"bit_count({first}.parity[{word}] ^ {second}.parity[{word}])"
            for word in range(_PARITY_WORDS)
        )
        sizes = col(first)["n_shingles"], col(second)["n_shingles"]
        min_unshared = greatest(
            expr(" + ".join(parity_diffs)), F.abs(sizes[0] - sizes[1])
        )
        # Only about one similar pair in a hundred million exceeds its expected distance by six standard deviations.
        mean = self.index.length * (1 - self.threshold)
        max_distance = max(
            self.index.guaranteed_distance,
            math.ceil(mean + 6 * math.sqrt(mean * self.threshold)),
        )
        is_close = (
            self.index.distance(f"{first}.signature", f"{second}.signature")
            <= max_distance
        )
        return self._is_similar(sizes[0] + sizes[1], min_unshared) & is_close

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """Return the (``node``, ``other``) pairs whose exact Jaccard similarity meets the threshold."""
        pairs = stage(pairs)
        shingle_words = self.shingle_words
        if pairs.isEmpty():
            return pairs

        @arrow_udf("total long, unshared long")
        def compare_sets(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            sides = (
                (
                    ids
                    for batch in batch_texts(texts)
                    for ids in shingle_sets(batch, shingle_words, SPLIT_AT_SPACE)
                )
                for texts in (left_texts, right_texts)
            )
            sizes = [
                (len(a) + len(b), len(np.setxor1d(a, b, assume_unique=True)))
                for a, b in zip(*sides)
            ]
            return pa.array(
                sizes, pa.struct({"total": pa.int64(), "unshared": pa.int64()})
            )

        candidate_ids = pairs.select(explode(array("node", "other")).alias("doc_id"))
        texts = stage(filter_by_doc_ids(self.texts, candidate_ids).distinct())
        # The pairs are small but expensive to verify, so set the partition count explicitly rather than by data size.
        pairs = pairs.repartition(get_shuffle_partitions(pairs.sparkSession), "node")
        joined = pairs.join(texts.toDF("node", "text"), "node")
        joined = lookup(joined, texts.toDF("other", "other_text"), ["other"], "inner")
        scored = joined.select(
            "node",
            "other",
            compare_sets.asNondeterministic()("text", "other_text").alias("sizes"),
        )
        return scored.filter(
            self._is_similar(col("sizes.total"), col("sizes.unshared"))
        ).drop("sizes")

    def shared_shingles(self, members: DataFrame) -> DataFrame:
        """Count each ``node``'s shingles ``shared`` with another component (``part``), omitting nodes with none."""
        shingle_words = self.shingle_words

        @arrow_udf("array<long>")
        def hash_shingles(texts: pa.Array) -> pa.Array:
            sets = (
                ids
                for batch in batch_texts(texts)
                for ids in shingle_sets(batch, shingle_words, SPLIT_AT_SPACE)
            )
            return pa.array([ids.view(np.int64) for ids in sets], pa.list_(pa.int64()))

        texts = stage(
            filter_by_doc_ids(
                self.texts, members.selectExpr("node AS doc_id")
            ).distinct()
        ).toDF("node", "text")
        shingles = texts.join(members, "node").select(
            "node", "part", explode(hash_shingles("text")).alias("shingle")
        )
        shingle_flags = shingles.groupBy("shingle").agg(
            (F.min("part") != F.max("part")).alias("several")
        )
        shared = lookup(
            shingles, stage(shingle_flags.filter("several")), ["shingle"], "left_semi"
        )
        return shared.groupBy("node").agg(F.count("*").alias("shared"))

    def _is_similar(self, total: Column, unshared: Column) -> Column:
        """Test the Jaccard threshold, given the sum of both set sizes and the size of their symmetric difference."""
        is_match = (total - unshared) * self.threshold.denominator >= (
            total + unshared
        ) * self.threshold.numerator
        return (total > 0) & is_match


def _find_shared_buckets(nodes: DataFrame, index: HammingIndex) -> DataFrame:
    """Pair the smallest node of each ``bucket`` (``other``) with every remaining ``node`` and the bucket ``size``."""
    # Repartition first, since exploding signatures into bucket keys grows the data tenfold.
    signatures = nodes.select("node", "sketch.signature").repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    )
    entries = signatures.select(
        "node", explode(index.buckets("signature")).alias("bucket")
    )
    shared = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("other"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup(entries, hint_shuffle_join(shared), ["bucket"], "inner").filter(
        "node != other"
    )


def _build_candidate_pairs(
    members: DataFrame, nodes: DataFrame, linker: _Linker
) -> DataFrame:
    """Return the distinct pairs of ``node`` and bucket representative (``other``) that pass the sketch prefilter."""
    pairs = (
        members.select("node", "other")
        .repartition("node")
        .distinct()
        .join(nodes, "node")
    )
    pairs = lookup(pairs, nodes.toDF("other", "other_sketch"), ["other"], "inner")
    return pairs.filter(linker.may_link("sketch", "other_sketch")).select(
        "node", "other"
    )


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets with the same smallest node and deduplicate their members. Co-bucketed nodes stay together."""
    return members.select(col("other").alias("bucket"), "node").distinct()


def _find_multi_component_buckets(
    members: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components.

    ``part`` is the member's component, ``main`` is the bucket's largest, and ``outside`` counts members not in it.
    """
    members = members.join(components, "node", "left")
    members = stage(
        members.select("bucket", "node", coalesce("component", "node").alias("part"))
    )
    counts = members.groupBy("bucket", "part").count().groupBy("bucket")
    n_outside = (F.sum("count") - F.max("count")).alias("outside")
    mixed_buckets = counts.agg(
        F.max(struct("count", "part"))["part"].alias("main"), n_outside
    ).filter("outside > 0")
    return stage(
        lookup(members, mixed_buckets, ["bucket"], "inner").join(nodes, "node")
    )


def _prune_bucket_members(members: DataFrame, linker: _Linker) -> DataFrame:
    """Drop members that cannot match another component in their bucket, using an upper bound on Jaccard similarity.

    An intersection contains only shared shingles, while a union contains at least one full set plus the other's
    unshared shingles. ``other`` is set to the bucket member with the fewest unshared shingles.
    """
    size = col("sketch.n_shingles")
    threshold = linker.threshold
    member_stats = members.join(
        linker.shared_shingles(stage(members.select("node", "part").distinct())), "node"
    )
    n_unshared = greatest(size - col("shared"), lit(0)).alias("own")
    member_stats = stage(
        member_stats.select("bucket", "node", "shared", size.alias("size"), n_unshared)
    )
    representatives = member_stats.groupBy("bucket").agg(
        F.min(struct("own", "node")).alias("plainest")
    )
    min_union_size = col("size") + col("plainest.own")
    can_match = (
        col("shared") * threshold.denominator >= min_union_size * threshold.numerator
    )
    candidates = lookup(member_stats, representatives, ["bucket"], "inner").filter(
        can_match
    )
    return stage(
        candidates.select("bucket", "node", col("plainest.node").alias("other"))
    )


def _pairs_still_apart(members: DataFrame, linker: _Linker) -> DataFrame:
    """Return cross-component candidate pairs per bucket. ``node`` is always outside the bucket's largest component."""
    others = members.select("bucket", "node", "part", "sketch").toDF(
        "bucket", "other", "other_part", "other_sketch"
    )
    pairs = many_to_many_join(
        members.filter("part != main"), others, ["bucket"]
    ).filter("other_part = main OR other_part > part")
    return (
        pairs.filter(linker.may_link("sketch", "other_sketch"))
        .select("node", "other")
        .distinct()
    )


def near_duplicate_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: HammingIndex = HammingIndex(),
    thin_above: int = 256,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Each full ``text`` is split on ASCII whitespace, ASCII-lowercased and represented as the set of 64-bit hashes of
    its ``shingle_words``-word shingles; shorter texts form one shingle. Documents are connected if their Jaccard
    similarity is at least ``threshold``. ``component_id`` is the smallest id in the connected component, and ``kept``
    marks that id. Buckets with more than ``thin_above`` members outside their largest component are pruned, which
    affects only performance.

    Texts that are null or have no words match nothing. Rows with a null id also match nothing, and are kept with a
    null component. Rows with the same id share a component, which any of their texts may extend. Other columns are
    ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("shingle_words must be positive and threshold in (0, 1]")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    linker = _Linker(
        texts, shingle_words, Fraction(threshold).limit_denominator(10**6), index
    )

    sketches = stage(linker.sketches())
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    sketch = struct("n_shingles", "signature", "parity").alias("sketch")
    distinct_sets = stage(
        valid_sketches.groupBy("set_digest", sketch).agg(F.min("doc_id").alias("node"))
    )
    doc_nodes = lookup(
        sketches, distinct_sets.select("set_digest", "node"), ["set_digest"]
    )
    duplicates = doc_nodes.filter("doc_id != node").select("doc_id", "node")

    nodes = distinct_sets.select("node", "sketch")
    members = stage(_find_shared_buckets(nodes, index))
    components = connected_components(
        linker.confirm(_build_candidate_pairs(members, nodes, linker)).union(duplicates)
    )
    members = _find_multi_component_buckets(
        _merge_buckets(members.filter("size > 2")), nodes, components
    )
    is_oversized = col("outside") > thin_above
    if not members.filter(is_oversized).isEmpty():
        remaining = _prune_bucket_members(members.filter(is_oversized), linker)
        edges = linker.confirm(
            _build_candidate_pairs(remaining.filter("node != other"), nodes, linker)
        )
        components = connected_components(components.union(edges))
        members = _find_multi_component_buckets(
            union_all([members.filter(~is_oversized), remaining]), nodes, components
        )
    components = connected_components(
        components.union(linker.confirm(_pairs_still_apart(members, linker)))
    )

    labelled = lookup(
        sketches.select("doc_id", "n_shingles"),
        components.toDF("doc_id", "component_id"),
        ["doc_id"],
    )
    labelled = labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicate_components` marks as kept, with all their columns.

    Rows are deduplicated by id, except that all rows with a null id are retained.
    """
    id_stats = components.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    wrapped = docs.select("doc_id", struct("*").alias("row"))
    duplicate_ids = stage(
        id_stats.filter("doc_id IS NOT NULL AND (NOT kept OR rows > 1)")
    )
    retained_docs = lookup(wrapped, duplicate_ids, ["doc_id"], "left_anti")
    if not (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        retained_docs = retained_docs.union(
            semi_join(wrapped, repeated_ids, ["doc_id"]).dropDuplicates(["doc_id"])
        )
    return retained_docs.select("row.*")
