"""Tests for the command-line interface."""

import inspect
from pathlib import Path

import pytest

from quadrangle.catalog import all_jobs
from quadrangle.cli import main
from tests.support import assert_same_table, sorted_rows


def test_every_job_has_docstring_and_keyword_only_options():
    for job in all_jobs().values():
        assert inspect.getdoc(job)
        assert inspect.getfullargspec(job).args == ["spark", "data_dir"]


def test_every_job_is_listed_in_docs():
    jobs_doc = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_jobs() if f"| `{name}` |" not in jobs_doc] == []


@pytest.mark.parametrize(
    "command", [[], ["campus_study_run"], ["graduation_candidates"]]
)
def test_help_prints_usage(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: quadrangle" in capsys.readouterr().out


def test_runs_job_with_cli_flags(spark, messy_dir, tmp_path):
    flags = f"--pilot-campuses Norte --consultants 1 --output-dir {tmp_path}/out --save-result {tmp_path}/result"
    main(["consultant_portfolio_profile", messy_dir, *flags.split()])
    result = spark.read.parquet(f"{tmp_path}/result")
    assert sorted_rows(result, "unidade_mkt", "consultor") == [("Norte", 1)]
    assert_same_table(spark.read.parquet(f"{tmp_path}/out/carteira"), result)
