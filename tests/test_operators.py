"""Test the ranking, quantile, graph, edit distance and clustering operators against brute-force implementations."""

import math
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from quadrangle.operators.clustering import k_means
from quadrangle.operators.components import connected_components
from quadrangle.operators.grouping import (
    Quantile,
    describe_numeric,
    distinct_count,
    grouped_measures,
)
from quadrangle.operators.ranking import (
    average_rank,
    first_per_key,
    keep_singleton_keys,
    keep_untied_top,
)
from quadrangle.operators.rows import head_rows, union_all
from quadrangle.operators.similarity import find_similar_text_pairs
from quadrangle.operators.sliced import (
    SLICE,
    SlicedWindow,
    max_before,
    min_after,
    sum_before,
    sum_overall,
)
from tests.support import (
    assert_good_clusters,
    assert_rows,
    assert_same_table,
    final_plan,
    sorted_rows,
    make_df,
)

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def readings():
    """Return (id, key, value) rows with a hot key, a null key, ties, nulls and NaN."""
    rng = random.Random(5)
    values = [None, math.nan, 7.0, 7.0, *(float(n) for n in range(-20, 20))]
    return [
        (
            n,
            rng.choice([None, "hot", "hot", "hot", "a", "b", f"own{n}"]),
            rng.choice(values),
        )
        for n in range(300)
    ]


@pytest.mark.parametrize("n_slices", ["1", "4", "40"])
def test_sliced_window_matches_native_window(spark, readings, configure, n_slices):
    configure({"spark.sql.shuffle.partitions": n_slices})
    df = make_df(spark, "id int, k string, v double", readings).withColumn(
        "v", col("v").try_cast("long")
    )
    value = col("v")
    window = Window.partitionBy("k").orderBy("id")
    expected_df = df.withColumns(
        {
            "before": coalesce(
                F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
                lit(0),
            ),
            "overall": F.sum(value).over(Window.partitionBy("k")),
            "highest": F.max(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "lowest": F.min(value).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    actual_df = SlicedWindow(["k"], ["id"]).apply(
        df,
        before=sum_before(value),
        overall=sum_overall(value),
        highest=max_before(value),
        lowest=min_after(value),
    )
    assert_same_table(actual_df, expected_df)


def test_sliced_window_splits_large_group_evenly(spark):
    slice_counts_df = (
        SlicedWindow(["k"], ["id"])
        .cut(spark.range(4000).withColumn("k", lit(1)))
        .groupBy(SLICE)
        .count()
    )
    assert max(row["count"] for row in slice_counts_df.collect()) < 4000 / 2


@pytest.mark.parametrize("small_groups", [False, True])
def test_average_rank_matches_pandas(spark, readings, small_groups):
    ranks = (
        pd.DataFrame(readings, columns=["id", "k", "v"])
        .groupby("k")["v"]
        .rank(ascending=False)
    )
    df = make_df(spark, "id int, k string, v double", readings)
    ranked_df = average_rank(df, ["k"], col("v"), "rank", small_groups=small_groups)
    assert_rows(
        ranked_df.select("id", "rank"),
        [(n, None if math.isnan(rank) else rank) for n, rank in ranks.items()],
    )


def test_per_key_filters_drop_keys_with_tied_maximum_or_duplicates(spark):
    df = make_df(
        spark,
        "k string, v int",
        [("tied", 3), ("tied", 3), ("tied", 1), ("led", 3), ("led", 2), ("led", 2)]
        + [("alone", 1), ("void", None), (None, 9)],
    )
    assert_rows(keep_untied_top(df, ["k"], col("v")), [("led", 3), ("alone", 1)])
    assert_rows(keep_singleton_keys(df, ["k"]), [("alone", 1), ("void", None)])
    deduplicated_df = first_per_key(df, ["k"], [desc("v")])
    assert_rows(
        deduplicated_df,
        [("tied", 3), ("led", 3), ("alone", 1), ("void", None), (None, 9)],
    )
    for result_df in (deduplicated_df, keep_untied_top(df, ["k"], col("v"))):
        assert "Partial" in final_plan(result_df)


def test_grouped_measures_computes_exact_quantiles_and_drops_null_keys(spark, readings):
    df = make_df(spark, "id int, k string, v double", readings)
    probs = (0, 0.25, 0.5, 0.9, 1)
    quantiles = {f"q{i}": Quantile("v", p) for i, p in enumerate(probs)}
    expected = []
    for key in {key for _, key, _ in readings} - {None}:
        values = [value for _, row_key, value in readings if row_key == key]
        valid_values = [
            value for value in values if value is not None and not math.isnan(value)
        ]
        expected.append(
            (
                key,
                len(values),
                *(
                    np.quantile(valid_values, probs).tolist()
                    if valid_values
                    else [None] * 5
                ),
            )
        )
    assert_rows(grouped_measures(df, ["k"], rows=count("*"), **quantiles), expected)


def test_describe_skips_missing_values_and_keeps_all_null_columns(spark):
    rows = [(1, 5.0, None, "x"), (2, math.nan, None, "y"), (6, None, None, "z")]
    df = make_df(spark, "a int, b double, c long, t string", rows)
    assert_rows(
        describe_numeric(df),
        [
            ("a", 3, 3.0, math.sqrt(7), 1.0, 1.5, 2.0, 4.0, 6.0),
            ("b", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
            ("c", 0, *[None] * 7),
        ],
    )


def test_union_all_head_rows_and_distinct_count(spark):
    wide_df = make_df(spark, "a int, b string", [(2, "x"), (None, "y")])
    narrow_df = make_df(spark, "a int", [(2,), (1,)])
    union_df = union_all([wide_df, narrow_df])
    assert_rows(
        head_rows(union_df, 3, ["a", "b"]), [(1, 1, None), (2, 2, "x"), (3, 2, None)]
    )
    assert_rows(distinct_count(union_df, "a", "n"), [(3,)])


@pytest.mark.parametrize("edges_per_task", [50, 100_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, spread_out, edges_per_task
):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(3000)] + [
        (10_000, n) for n in range(10_001, 12_000)
    ]
    edges += [
        (rng.randrange(-900, -1), rng.randrange(-900, -1)) for _ in range(500)
    ] + [(2**62, 2**62)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))

    labels_df = connected_components(
        make_df(spark, "a long, b long", [*edges, (None, 5)]), edges_per_task
    )
    min_nodes = {
        id(nodes): min(nodes)
        for nodes in {id(nodes): nodes for nodes in components.values()}.values()
    }
    assert_rows(
        labels_df, [(node, min_nodes[id(nodes)]) for node, nodes in components.items()]
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "crowd"), [(0, 64), (1, 3), (2, 1000), (2, 6), (3, 1000)]
)
def test_similarity_join_finds_all_pairs_regardless_of_bucket_splitting(
    spark, max_edits, crowd
):
    rng = random.Random(max_edits)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices("ABÇ😀", k=rng.randint(0, max_length)))

    texts = {(rng.randrange(2), random_text(7)) for _ in range(120)}
    texts |= {(0, f"{random_text(2)}SILVA{random_text(3)}") for _ in range(80)}
    expected = [
        (block_a, a, b, distance)
        for (block_a, a), (block_b, b) in combinations(sorted(texts), 2)
        if block_a == block_b and (distance := edit_distance(a, b)) <= max_edits
    ]
    df = make_df(spark, "campus int, name string", [*texts, *texts, (0, None)])
    assert_rows(
        find_similar_text_pairs(df, ["campus"], "name", max_edits, crowd=crowd),
        expected,
    )


@pytest.mark.parametrize(
    "points",
    [
        np.random.default_rng(1).random((30, 2)).tolist(),
        [[0.1, 0.3]] * 20 + [[0.2, 0.3], [0.9, 0.1], [1.0, 1.0], [1.0, 0.9]],
        [[0.1, 0.3]] * 5 + [[0.7, 0.3]],
    ],
    ids=["scattered", "mostly equal", "fewer points than clusters"],
)
def test_k_means_converges_and_beats_sorted_split_baselines(spark, points):
    points_by_name = {f"p{i:02}": point for i, point in enumerate(points)}
    df = make_df(
        spark,
        "name string, x double, y double",
        [(name, *point) for name, point in points_by_name.items()],
    )
    assert_good_clusters(
        points_by_name,
        sorted_rows(k_means(df, "name", ["x", "y"], 4), "name", "cluster", "distance"),
        4,
    )
