"""Compare each job's output with its reference SQL on sample, messy and empty extracts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quadrangle.catalog import all_jobs, plain_sql, sql_files
from tests.support import (
    MULTI_PARTITION_SETTINGS,
    assert_same_table,
    run_sql,
    write_extracts,
)

JOBS = {
    name: job
    for name, job in all_jobs().items()
    if "connections" not in job.__annotations__
}
JOBS_WITH_SQL = [name for name in JOBS if name in sql_files()]


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def runs(request, spark, test_data, messy_dir, tmp_path_factory):
    """Run the selected jobs in a thread pool and yield the data directory and futures keyed by job name."""
    session = spark.newSession()
    if request.param == "sample":
        data_dir = str(test_data / "sf0.001")
    elif request.param == "empty":
        data_dir = write_extracts(tmp_path_factory.mktemp("empty"))
    else:
        data_dir = messy_dir
        for setting, value in MULTI_PARTITION_SETTINGS.items():
            session.conf.set(setting, value)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    job_names = [case["name"] for case in cases if case["runs"] == request.param]
    with ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(lambda job: job(session, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }
        yield data_dir, futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(runs, name):
    data_dir, futures = runs
    assert_same_table(futures[name].result(), run_sql(plain_sql(name), data_dir))


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_returns_no_null_doubles(runs, name):
    result = runs[1][name].result()
    double_columns = [column for column in result.columns if column.type == "double"]
    assert all(column.null_count == 0 for column in double_columns)
