"""Find all near-duplicate embeddings at or above a cosine threshold by dual-tree traversal of a distributed cover tree.

The top level of the tree partitions the unit sphere into cells around sampled centres, with covering radii computed
over all vectors. Each cell is split into blocks, and one task per block builds a subtree and writes it to the shared
folder. Cell pairs that the radii rule out are pruned, and each remaining pair of subtrees is traversed by one task,
so only the subtree URIs are shuffled. That task returns link counts and a spanning forest rather than the pairs
themselves, so the cost of a large group of duplicates is linear in its size.

The result is exact for any input, but the cost depends on the data: a cover tree only prunes well when the vectors are
clustered or have low intrinsic dimensionality. Uniformly distributed high-dimensional vectors take quadratic time.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    flatten,
    greatest,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from quadrangle.llm.corpus import stage
from quadrangle.llm.cover_tree import (
    MARGIN,
    CoverTree,
    build_tree_layout,
    chord_distance,
    find_similar_ranges,
)
from quadrangle.llm.storage import resolve_filesystem, create_task_folder
from quadrangle.operators.components import connected_components, merge_roots
from quadrangle.operators.joins import lookup
from quadrangle.session import get_shuffle_partitions, new_temp_path

_MAX_CELLS = 1024
_SAMPLE_PER_CELL = 16
_SUBTREE_SCHEMA = "cell long, block long, subtree string"
_LINK_SCHEMA = "vec_id long, n_links long, root long"


def _normalise_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalise vectors of equal dimension. They are rescaled to near 1 first so that squaring cannot overflow."""
    vectors = np.asarray(embeddings.flatten(), np.float64).reshape(len(embeddings), -1)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _select_cell_centres(vectors_df: DataFrame, num_cells: int) -> np.ndarray:
    """Select centres from a bounded sample by farthest-first traversal, spacing them as on a cover tree level."""
    sample = (
        vectors_df.orderBy(xxhash64("vec_id"))
        .limit(_SAMPLE_PER_CELL * num_cells)
        .toArrow()
    )
    points = _normalise_vectors(sample["embedding"].combine_chunks())
    centre_indices = [0]
    max_similarity = points @ points[0]
    while len(centre_indices) < num_cells:
        centre_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, points @ points[centre_indices[-1]])
    return points[centre_indices]


def _build_subtree(threshold: float, folder: str, block: pa.Table) -> pa.Table:
    """Build and write a block's cover tree. File names are unique, so output from a failed task is never read."""
    block = block.sort_by("vec_id")
    embeddings = block["embedding"].combine_chunks()
    order, depths = build_tree_layout(_normalise_vectors(embeddings), threshold)
    if (
        (as_float32 := embeddings.cast(pa.list_(pa.float32())))
        .cast(embeddings.type)
        .equals(embeddings)
    ):
        embeddings = as_float32
    tree = pa.table(
        {
            "vec_id": block["vec_id"].take(order),
            "embedding": embeddings.take(order),
            "depth": depths,
        }
    )
    filesystem, path = resolve_filesystem(uri := f"{folder}/{uuid.uuid4().hex}.arrow")
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, tree.schema
    ) as writer:
        writer.write_table(tree)
    return block.select(["cell", "block"]).slice(0, 1).append_column("subtree", [[uri]])


def _read_subtree(uri: str) -> tuple[np.ndarray, CoverTree]:
    """Read a saved subtree and return its vector ids and cover tree."""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_stream(path) as source:
        ids, embeddings, depths = (
            column.combine_chunks()
            for column in pa.ipc.open_stream(source).read_all().columns
        )
    return ids.to_numpy(), CoverTree(_normalise_vectors(embeddings), depths.to_numpy())


def _traverse_subtrees(
    threshold: float, subtrees: list[tuple[np.ndarray, CoverTree]]
) -> pa.Table:
    """Compare two subtrees, or one with itself, and return each linked vector's link count and component root."""
    ids = np.concatenate([tree_ids for tree_ids, _ in subtrees])
    trees = [tree for _, tree in subtrees]

    # Both are difference arrays, so updating a whole range only touches its two endpoints.
    link_counts, connected_to_previous = np.zeros((2, len(ids) + 1), np.int64)
    roots = np.arange(len(ids))
    for left_ranges, right_ranges in find_similar_ranges(
        trees[0], trees[-1], threshold
    ):
        right_ranges = right_ranges + len(ids) - len(trees[-1].points)
        for (starts, ends), (other_starts, other_ends) in [
            (left_ranges, right_ranges),
            (right_ranges, left_ranges),
        ][: len(trees)]:
            np.add.at(link_counts, starts, other_ends - other_starts)
            np.add.at(link_counts, ends, other_starts - other_ends)
            np.add.at(connected_to_previous, starts + 1, 1)
            np.add.at(connected_to_previous, ends, -1)
        roots = merge_roots(roots, left_ranges[0], right_ranges[0])
    connected = np.flatnonzero(np.cumsum(connected_to_previous))
    roots = merge_roots(roots, connected - 1, connected)
    # Exclude self-matches when a subtree is compared with itself.
    link_counts = np.cumsum(link_counts[:-1]) - (len(trees) == 1)
    return pa.table({"vec_id": ids, "n_links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _traverse_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    read_cached = lru_cache(maxsize=2)(_read_subtree)
    for batch in batches:
        for pair in batch["subtrees"].to_pylist():
            yield from _traverse_subtrees(
                threshold, [read_cached(uri) for uri in pair]
            ).to_batches()


def _choose_block_rows(num_vectors: int, max_rows: float, num_partitions: int) -> int:
    """Choose the number of rows per block, between a quarter of ``max_rows`` and ``max_rows``.

    A subtree is read once per pair, so blocks are as large as possible while still giving each partition a pair.
    """
    return math.ceil(
        min(max(num_vectors / math.sqrt(2 * num_partitions), max_rows / 4), max_rows)
    )


def _find_links(
    vectors_df: DataFrame, num_vectors: int, threshold: float, block_rows: int
) -> DataFrame:
    """Return the link counts and roots from every candidate subtree pair, for vectors of equal dimension."""
    spark = vectors_df.sparkSession
    centres = _select_cell_centres(
        vectors_df, min(math.ceil(num_vectors / block_rows), _MAX_CELLS)
    )

    @arrow_udf("cell long, distance double")
    def find_nearest_centre(embeddings: pa.Array) -> pa.Array:
        cosines = _normalise_vectors(embeddings) @ centres.T
        return pa.StructArray.from_arrays(
            [cosines.argmax(axis=1), chord_distance(cosines.max(axis=1))],
            ["cell", "distance"],
        )

    assignments_df = stage(
        vectors_df.withColumn("home", find_nearest_centre("embedding")).select(
            "vec_id", "home.*"
        )
    )
    cell_stats = (
        assignments_df.groupBy("cell")
        .agg(ceil(count("*") / block_rows), F.max("distance"))
        .toArrow()
        .sort_by("cell")
    )
    cell_ids, block_counts, radii = (column.to_numpy() for column in cell_stats.columns)
    block_ends = np.cumsum(block_counts)
    min_distances = (
        chord_distance(centres[cell_ids] @ centres[cell_ids].T) - radii - radii[:, None]
    )
    is_candidate = (
        np.minimum(min_distances, min_distances.T) <= chord_distance(threshold) + MARGIN
    )
    partner_ranges = [
        np.column_stack((block_ends - block_counts, block_ends - 1))[mask].tolist()
        for mask in is_candidate
    ]
    cell_lookup = pa.table(
        {
            "cell": cell_ids,
            "first": block_ends - block_counts,
            "blocks": block_counts,
            "partners": partner_ranges,
        }
    )
    cell_lookup = broadcast(spark.createDataFrame(cell_lookup))

    block_id = (col("first") + pmod(xxhash64("vec_id"), "blocks")).alias("block")
    blocks_df = (
        vectors_df.join(assignments_df, "vec_id")
        .join(cell_lookup, "cell")
        .select("cell", block_id, "vec_id", "embedding")
    )
    folder = create_task_folder(spark, new_temp_path(spark, "subtrees"))
    by_block = blocks_df.repartition(get_shuffle_partitions(spark), "block").groupBy(
        "block"
    )
    subtrees_df = stage(
        by_block.applyInArrow(
            lambda block: _build_subtree(threshold, folder, block), _SUBTREE_SCHEMA
        )
    )

    partner_id = explode(
        flatten(transform("partners", lambda span: sequence(span[0], span[1])))
    ).alias("partner")
    candidates_df = (
        subtrees_df.join(cell_lookup, "cell")
        .select("block", "subtree", partner_id)
        .filter("block <= partner")
    )
    candidates_df = candidates_df.join(
        subtrees_df.select("block", "subtree").toDF("partner", "other"), "partner"
    )
    pairs_df = candidates_df.select(
        array_distinct(array("subtree", "other")).alias("subtrees")
    )
    # The pairs are small but expensive to process, so repartition to spread them evenly across tasks.
    pairs_df = pairs_df.repartition(get_shuffle_partitions(spark)).sortWithinPartitions(
        "subtrees"
    )
    return pairs_df.mapInArrow(partial(_traverse_pairs, threshold), _LINK_SCHEMA)


def embedding_components(
    embeddings: DataFrame, *, threshold: float = 0.9, block_bytes: int = 1 << 24
) -> DataFrame:
    """Group near-duplicate embeddings into connected components and return one row per ``vec_id``.

    Two vectors are linked if their cosine similarity, in double precision, is at least ``threshold``. ``n_links``
    counts a vector's direct neighbours, ``component_id`` is the smallest id in its component, and ``kept`` flags the
    vector with that id. ``block_bytes`` is the approximate maximum size of a subtree and only affects performance.

    An ``embedding`` that is null, empty, all zeros or has a null or non-finite element is invalid and never linked.
    Vectors of different dimensions are never linked to each other. Rows with the same id are deduplicated, keeping the
    greatest valid embedding. Rows with a null id collapse into one kept row with no links and a null ``component_id``.
    Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    embedding = col("embedding").cast("array<double>")
    max_abs = greatest(array_max(embedding), -array_min(embedding))
    # The NaN check also rejects null elements, for which array_contains returns null. NaN itself sorts above infinity.
    is_valid = (
        (max_abs > 0) & (max_abs < math.inf) & ~array_contains(embedding, math.nan)
    )
    by_id = embeddings.groupBy(col("vec_id").cast("long").alias("vec_id"))
    vectors_df = stage(by_id.agg(F.max(when(is_valid, embedding)).alias("embedding")))

    valid_df = vectors_df.dropna().withColumn("length", size("embedding"))
    links_df = embeddings.sparkSession.range(0).selectExpr(
        "id AS vec_id", "id AS n_links", "id AS root"
    )
    for dimension, num_vectors in valid_df.groupBy("length").count().collect():
        block_rows = _choose_block_rows(
            num_vectors,
            block_bytes / (8 * dimension),
            get_shuffle_partitions(embeddings.sparkSession),
        )
        links_df = links_df.union(
            _find_links(
                valid_df.filter(col("length") == dimension),
                num_vectors,
                threshold,
                block_rows,
            )
        )
    links_df = stage(links_df)

    link_counts_df = links_df.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components_df = connected_components(
        links_df.filter("vec_id != root").select("vec_id", "root")
    ).toDF("vec_id", "least")
    component_id = coalesce("least", "vec_id")
    return lookup(
        lookup(vectors_df.select("vec_id"), link_counts_df, ["vec_id"]),
        components_df,
        ["vec_id"],
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
