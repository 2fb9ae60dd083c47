"""Tests for cover trees and embedding deduplication against brute-force pairwise comparison."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quadrangle.catalog import plain_sql
from quadrangle.llm.cover_tree import (
    CoverTree,
    build_tree_layout,
    chord_distance,
    find_similar_ranges,
)
from quadrangle.llm.embedding_dedup import embedding_components
from quadrangle.llm.queries import embedding_duplicates
from tests.llm.support import reference_components, with_clashing_columns
from tests.support import assert_rows, assert_same_table, run_sql, make_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_points(seed, n_points, dimensions, spread):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(8, dimensions))[rng.integers(8, size=n_points)]
    points += spread * rng.random((n_points, 1)) * rng.normal(size=points.shape)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def build_cover_tree(points, threshold=0.9):
    order, depths = build_tree_layout(points, threshold)
    return CoverTree(points[order], depths)


def test_levels_are_nested_with_halving_radii_and_separated_siblings():
    tree = build_cover_tree(make_clustered_points(0, 600, 4, 1.0))
    for depth, (parent_level, level) in enumerate(
        zip(tree.levels, tree.levels[1:-1]), 1
    ):
        radius = chord_distance(0.9) * 2.0 ** (2 - depth)
        assert (
            set(parent_level.bounds) <= set(level.bounds)
            and level.radii.max() <= radius + 1e-9
        )
        for siblings in np.split(
            tree.points[level.bounds[:-1]], tree.children[depth - 1][1:-1]
        ):
            assert (
                chord_distance(siblings @ siblings.T)[np.triu_indices(len(siblings), 1)]
                > radius - 1e-9
            ).all()


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.9, 0.999])
def test_traversal_finds_each_similar_pair_exactly_once(dimensions, threshold):
    left, right = (
        build_cover_tree(subset, threshold)
        for subset in np.split(
            make_clustered_points(dimensions, 700, dimensions, 0.7), [300]
        )
    )
    pair_counts = np.zeros((300, 400), int)
    for left_ranges, right_ranges in find_similar_ranges(left, right, threshold):
        for row_range, column_range in zip(left_ranges.T, right_ranges.T):
            pair_counts[slice(*row_range), slice(*column_range)] += 1
    assert (pair_counts == (left.points @ right.points.T >= threshold)).all()


def test_each_tight_cluster_yields_single_range_pair():
    tree = build_cover_tree(make_clustered_points(1, 4000, 64, 0.02))
    assert (
        sum(
            left_ranges.shape[1]
            for left_ranges, _ in find_similar_ranges(tree, tree, 0.9)
        )
        == 8
    )


@pytest.mark.parametrize("block_bytes", [4000, 1 << 22])
def test_components_match_brute_force_for_any_block_size(
    spark, spread_out, block_bytes
):
    points = np.concatenate(
        [
            make_clustered_points(2, 400, 8, 0.8),
            np.repeat(make_clustered_points(3, 1, 8, 0), 200, axis=0),
        ]
    )
    ids = np.random.default_rng(0).permutation(len(points)).tolist()
    adjacency = (points @ points.T >= 0.9) & ~np.eye(len(points), dtype=bool)
    component_by_id = reference_components(
        ids, ((ids[a], ids[b]) for a, b in np.argwhere(adjacency))
    )
    vectors_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [
            (vec_id, (point * (vec_id + 1)).tolist())
            for vec_id, point in zip(ids, points)
        ],
    )
    expected = [
        (
            vec_id,
            int(degree),
            component_by_id[vec_id],
            component_by_id[vec_id] == vec_id,
        )
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]
    assert_rows(embedding_components(vectors_df, block_bytes=block_bytes), expected)


def test_invalid_vectors_are_singletons_and_null_or_duplicate_ids_appear_once(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    edge_case_rows = [
        (20, [1e-300, 0.0]),
        (21, [1e300, 0.0]),
        (21, [1e300, 0.0]),
        (21, None),
        (None, [1.0, 0.0]),
    ]
    threshold_rows = [
        (30, [3.0, 1.0, 0.0]),
        (31, [3.0, 0.0, 1.0]),
        (32, [3.0, -1.0, -1e-6]),
    ]
    vectors_df = with_clashing_columns(
        make_df(
            spark,
            EMBEDDINGS_SCHEMA,
            [*enumerate(invalid_vectors), *edge_case_rows, *threshold_rows],
        )
    )
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), None, 32]
    ]
    expected_linked = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert_rows(embedding_components(vectors_df), expected_singletons + expected_linked)
    assert_rows(embedding_components(vectors_df.limit(0)), [])


def test_query_matches_reference_sql(spark, sample, tmp_path):
    vectors = pq.read_table(sample / "embeddings.parquet")["embedding"].to_pylist()
    vectors += make_clustered_points(4, 200, 64, 0.6).tolist()
    table = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = run_sql(plain_sql("embedding_duplicates"), tmp_path)
    assert_same_table(embedding_duplicates(spark, str(tmp_path)), expected)
