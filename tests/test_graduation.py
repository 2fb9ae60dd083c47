"""Tests for the graduation sync: a hand-computed case, persisted tables, idempotency and failure recovery."""

import pytest

from quadrangle.catalog import plain_sql
from quadrangle.plans.graduation.purge import remote_orphan_purge, remote_purge_restore
from quadrangle.plans.graduation.registry import (
    registry_load,
    registry_release,
    registry_upsert,
    get_or_create_registry,
)
from quadrangle.sources.reports import read_dated_snapshots
from tests.support import (
    assert_rows,
    assert_same_table,
    sorted_rows,
    run_sql,
    stopped_before_writing,
    write_extracts,
)

REMOTE_AFTER_PURGE = """-- uses: remote_orphan_purge
    SELECT * EXCLUDE (is_deleted) FROM remote_orphan_purge WHERE NOT is_deleted"""


@pytest.fixture
def small_office(tmp_path):
    """Write extracts where student 1 is registered, 2 and 3 are new, and 4 has no academic secretary.

    The remote service has records for students 1, 2 and 4, plus orphan records.
    """
    candidates = [
        {"ra": f"R{n}", "mat_sn": f"M{n}", "cpf": f"C{n}", "sistema": "EAD"}
        | {"secretarioacademico": "S" if n < 4 else None}
        for n in (1, 2, 3, 4)
    ]
    records = [
        ("M1", "C1", ""),
        ("M2", "C2", "2020-07-01"),
        ("M4", "C4", ""),
        ("M8", "C8", ""),
        ("M9", "C1", None),
    ]
    return write_extracts(
        tmp_path / "in",
        pres_201=candidates[:3],
        ead_201=candidates[2:],
        cadastradas=[{"ra": "R1", "cpf": "C1", "ativo": 0}],
        colacao=[
            {
                "sys_id": f"id{number}",
                "u_ra": number,
                "u_cpf": cpf,
                "u_data_colacao_digital": ceremony_date,
            }
            for number, cpf, ceremony_date in records
        ],
    )


def test_purge_writes_audit_snapshot_first_and_calls_remote_delete(
    spark, small_office, tmp_path
):
    output_dir = f"{tmp_path}/out"
    deleted_dir = tmp_path / "deleted"
    deleted_dir.mkdir()

    def run_purge():
        return remote_orphan_purge(
            spark,
            small_office,
            delete_record=lambda key: (deleted_dir / key).touch(),
            output_dir=output_dir,
        )

    with stopped_before_writing("colacao", "upsert"):
        run_purge()
    assert sorted_rows(
        read_dated_snapshots(spark, output_dir, "deletado_sn"), "sys_id"
    ) == [("idM8",)]
    assert sorted_rows(run_purge().filter("is_deleted"), "sys_id") == [("idM8",)]
    assert [path.name for path in deleted_dir.iterdir()] == ["idM8"]


def test_same_day_purge_rerun_deletes_nothing_and_preserves_audit_snapshot(
    spark, messy_dir, tmp_path
):
    expected = run_sql(plain_sql("remote_orphan_purge"), messy_dir)
    output_dir = f"{tmp_path}/out"
    remote_orphan_purge(spark, messy_dir, output_dir=output_dir)
    rerun_df = remote_orphan_purge(
        spark,
        messy_dir,
        delete_record=lambda key: (tmp_path / key).touch(),
        output_dir=output_dir,
    )
    assert_same_table(rerun_df, expected)
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    audited_ids = sorted_rows(
        read_dated_snapshots(spark, output_dir, "deletado_sn"), "sys_id"
    )
    assert audited_ids == sorted_rows(rerun_df.filter("is_deleted"), "sys_id") != []


def test_restore_requires_only_audit_snapshots_and_is_idempotent(spark, tmp_path):
    records = [
        {"sys_id": f"id{ra}", "u_ra": ra, "u_data_colacao_digital": ""}
        for ra in ("1", "2", None, "3")
    ]
    extracts = {
        "pres_201": [{"mat_sn": "1"}],
        "ead_201": [{"mat_sn": "2"}, {"mat_sn": "2"}, {"mat_sn": None}],
    }
    data_dir = write_extracts(tmp_path / "in", colacao=records, **extracts)
    output_dir = f"{tmp_path}/out"
    remote_orphan_purge(spark, data_dir, extracts=["pres_201"], output_dir=output_dir)
    write_extracts(tmp_path / "in", **extracts)
    with stopped_before_writing("colacao"):
        remote_purge_restore(spark, data_dir, output_dir=output_dir)
    for _ in range(2):
        states_df = remote_purge_restore(spark, data_dir, output_dir=output_dir).select(
            "u_ra", "record_state"
        )
        assert_rows(
            states_df,
            [("1", "kept"), ("2", "restored"), (None, "restored"), ("3", "deleted")],
        )
    assert_rows(
        read_dated_snapshots(spark, output_dir, "restaurado_sn").select("u_ra"),
        [("2",), (None,)],
    )
    assert read_dated_snapshots(spark, output_dir, "deletado_sn").count() == 3


@pytest.mark.parametrize(
    ("job", "changed"),
    [
        (registry_load, "is_new"),
        (registry_release, "NOT ativo <=> ativo_before"),
        (registry_upsert, "change_type <> 'unchanged'"),
    ],
)
def test_registry_jobs_are_idempotent(spark, messy_dir, tmp_path, job, changed):
    assert not job(spark, messy_dir, output_dir=str(tmp_path)).filter(changed).isEmpty()
    registry = get_or_create_registry(spark, messy_dir, str(tmp_path))
    first_run_df = registry.read()
    assert len(first_run_df.columns) == 19
    assert job(spark, messy_dir, output_dir=str(tmp_path)).filter(changed).isEmpty()
    assert_same_table(registry.read(), first_run_df)
