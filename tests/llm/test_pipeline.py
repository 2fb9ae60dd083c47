"""Tests for each corpus pipeline stage, using documents with known data quality issues."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quadrangle.cli import main
from quadrangle.llm.__main__ import JOBS
from quadrangle.llm.corpus import TABLES, read_table, stage
from tests.llm.support import (
    assert_passed_through,
    random_text,
    replace_words,
    with_clashing_columns,
)
from tests.support import sorted_rows, make_df

FOOTER = random_text("footer", 8)
ITEM = random_text("item", 20)
ORIGINAL = random_text("original", 200)
TEXTS = {
    1: None,
    2: "1234 5678",
    3: FOOTER,
    4: f"{random_text(4, 50)}\n{FOOTER}",
    5: f"{random_text(5, 50)}\n{FOOTER}",
    6: ORIGINAL,
    7: ORIGINAL,
    8: replace_words(ORIGINAL, 100),
    9: f"{random_text(9, 300)} {ITEM}",
    10: random_text(10, 20_000),
}


@pytest.fixture
def data_dir(spark, tmp_path):
    rows = [
        (doc_id, text, None if doc_id == 4 else "aa", None, text and len(text))
        for doc_id, text in TEXTS.items()
    ]
    pq.write_table(
        make_df(spark, TABLES["documents"], rows).toArrow(),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, data_dir):
    docs_df = with_clashing_columns(read_table(spark, data_dir, "documents"))
    input_dtypes, remaining_ids = docs_df.dtypes, set(TEXTS)
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, [{1, 2}, {3}, {7, 8}, {9}]
    ):
        docs_df, remaining_ids = (
            stage(transform(spark, docs_df, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert (
            sorted(doc_id for (doc_id,) in sorted_rows(docs_df, "doc_id"))
            == sorted(remaining_ids)
            and docs_df.dtypes == input_dtypes
        )
        assert_passed_through(docs_df)
    expected = {doc_id: TEXTS[doc_id] for doc_id in remaining_ids} | {
        4: random_text(4, 50)
    }
    assert set(sorted_rows(docs_df, "doc_id", "text", "n_chars")) == {
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    }


def test_pipeline_packs_only_clean_documents(spark, data_dir):
    pieces_df = corpus_pipeline.run(spark, data_dir).selectExpr("inline(pieces)")
    packed_totals = pieces_df.groupBy("doc_id", "doc_tokens").sum("length").collect()
    assert sorted(
        doc_id for doc_id, doc_tokens, total in packed_totals if doc_tokens == total
    ) == [4, 5, 6, 10]


@pytest.mark.parametrize("place, staying", [(0, 3), (1, 5), (2, 4), (3, 5)])
def test_stage_handles_nulls_duplicates_and_empty_input(
    spark, data_dir, place, staying
):
    duplicate_row = (2, "the same words", "aa", "web", 14)
    rows = [
        (None,) * 5,
        (1, "", None, None, None),
        duplicate_row,
        duplicate_row,
        (None, "no id", "aa", None, None),
    ]
    docs_df, (_, transform) = (
        make_df(spark, TABLES["documents"], rows),
        corpus_pipeline.STAGES[place],
    )
    assert len(transform(spark, docs_df, data_dir).collect()) == staying
    assert (
        corpus_pipeline.pack_sequences(
            spark, transform(spark, docs_df.limit(0), data_dir), data_dir
        ).collect()
        == []
    )


def test_cli_runs_job_and_saves_result(spark, data_dir):
    argv = ["contaminated_documents", data_dir, "--save-result", f"{data_dir}/result"]
    main(argv, {job.__name__: job for job in JOBS})
    assert sorted_rows(
        spark.read.parquet(f"{data_dir}/result").filter("contaminated"),
        "doc_id",
        "items",
    ) == [(9, "1")]


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"], {job.__name__: job for job in JOBS})
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)
