"""Tests for line index compaction, and for line deduplication against a pure-Python reference."""

import random
from collections import defaultdict

import pytest

from quadrangle.catalog import plain_sql
from quadrangle.llm.line_dedup import LineIndex, line_occurrences, remove_common_lines
from quadrangle.llm.queries import common_lines_removed
from tests.llm.support import (
    assert_passed_through,
    documents,
    lower_ascii,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_rows, assert_same_table, final_plan, run_sql

NOTICE = "All rights are reserved here."


def expected_line_dedup(rows):
    def normalize(line):
        return lower_ascii(line.strip(" \t\x0b\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    common_lines = {
        key: ids - {None}
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if normalize(line) not in common_lines
            or max(common_lines[normalize(line)]) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches, fanout", [(1, 2), (4, 4), (7, 2)])
def test_result_is_independent_of_batching(spark, spread_out, batches, fanout):
    rng = random.Random(0)
    texts = [
        "\n".join([NOTICE, *(random_text(rng.randrange(300), 5) for _ in range(6))])
        for _ in range(120)
    ]
    rows = list(enumerate(texts, -20))
    result_df = remove_common_lines(
        documents(spark, rows), batches=batches, fanout=fanout
    )
    assert_rows(result_df, list(expected_line_dedup(rows)))


def test_handles_edge_case_rows(spark):
    notice_variants = [
        f" {NOTICE}\r\nown",
        f"\n{NOTICE.upper()}\x0b\n",
        f"\u00a0{NOTICE}",
    ]
    notice_variants.append("\n".join([NOTICE, "own"] * 30_000))
    length_boundary_texts = ["é" * 19 + "\n" + "🙂" * 20] * 3 + [
        "É" * 20,
        "é" * 20,
        "é" * 20,
    ]
    rare_line = random_text(1, 9)
    common_line = random_text(2, 9)
    duplicate_id_rows = [
        (30, rare_line),
        (30, rare_line),
        (31, rare_line),
        (None, common_line),
        (None, NOTICE),
        (32, common_line),
        (33, common_line),
    ]
    rows = [
        *enumerate([None, "", NOTICE, *notice_variants, *length_boundary_texts]),
        *duplicate_id_rows,
        (32, "own"),
        (40, f"{NOTICE}\n{NOTICE}"),
    ]
    result_df = remove_common_lines(with_clashing_columns(documents(spark, rows)))
    assert_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped"),
        list(expected_line_dedup(rows)),
    )
    assert_passed_through(result_df)
    assert remove_common_lines(documents(spark, [])).count() == 0


def test_reopened_index_compacts_by_level_and_skips_known_common_lines(spark, tmp_path):
    def add_batch(batch_no):
        index = LineIndex(spark, str(tmp_path), fanout=2)
        index.add(
            line_occurrences(
                documents(spark, [(batch_no, f"{NOTICE}\n{random_text(batch_no, 9)}")])
            ),
            batch_no,
        )
        return index

    (tmp_path / "run-0-8-8-stopped").mkdir()
    run_sizes = [
        [run.end - run.first for run in add_batch(batch_no).runs()]
        for batch_no in (0, 1, 1, 2, 3, 0, 4)
    ]
    assert run_sizes == [[1], [2], [2], [2, 1], [4], [4], [4, 1]]
    index = add_batch(4)
    assert spark.read.parquet(index.runs()[-1].folder).count() == 1
    assert_rows(index.common_lines().select("keeper"), [(0,)])
    assert "Exchange" not in final_plan(index.common_lines())
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_query_is_native_and_matches_reference_sql(spark, sample, assert_native):
    result_df = common_lines_removed(spark, str(sample))
    assert_native(result_df)
    assert_same_table(result_df, run_sql(plain_sql("common_lines_removed"), sample))
