"""Test helpers for building small extracts and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quadrangle.sources import reports
from quadrangle.sources.folders import leave_marker
from quadrangle.sources.schemas import EXTRACT_SCHEMAS
from quadrangle.sources.tables import Table
from quadrangle.streaming import ledger

# Make small inputs behave like large ones by disabling partition coalescing and automatic broadcast joins.
MULTI_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Lower the AQE skew thresholds to a few kilobytes. Partition splitting is not forced, matching Spark's default.
SKEW_JOIN_SETTINGS = MULTI_PARTITION_SETTINGS | {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_before_writing(table_name: str, kind: str | None = None) -> Iterator[None]:
    """Inject a crash just before the job writes the named table or publishes that report, and assert that it occurs."""
    original_write = Table._write
    original_move = reports.move

    def write_or_crash(table, rows, write_kind, label):
        if table_name in table.path.split("/") and kind in (None, write_kind):
            raise SimulatedCrash("stopped on purpose")
        return original_write(table, rows, write_kind, label)

    def move_or_crash(spark, source, target):
        if target.endswith(f"/{table_name}"):
            raise SimulatedCrash("stopped on purpose")
        original_move(spark, source, target)

    def write_marker_or_crash(spark, path):
        if table_name in path.split("/"):
            raise SimulatedCrash("stopped on purpose")
        leave_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_or_crash)
        patch.setattr(reports, "move", move_or_crash)
        patch.setattr(ledger, "leave_marker", write_marker_or_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def to_arrow_table(extract_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the extract's schema. Missing columns are filled with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(EXTRACT_SCHEMAS[extract_name]))


def write_extracts(data_dir: Path, **tables: list[dict]) -> str:
    """Write every extract to a directory as Parquet. Extracts not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in EXTRACT_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_extract_file(data_dir: Path, extract_name: str, rows: list[dict]) -> None:
    """Atomically append a part file to an extract, so Spark never reads a partial file."""
    extract_dir = data_dir / f"{extract_name}.parquet"
    extract_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(extract_name, rows), extract_dir / ".arriving")
    (extract_dir / ".arriving").rename(
        extract_dir / f"part-{len(list(extract_dir.iterdir()))}.parquet"
    )


def drop_column(data_dir: str, extract_name: str, column: str) -> None:
    """Rewrite an extract without the given column."""
    path = f"{data_dir}/{extract_name}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB, with the directory's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first, so floating-point error cannot misalign the rows being compared."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return [
        exact_values,
        [f"{value + 0.0:.6f}" if isinstance(value, float) else "" for value in row],
    ]


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def _values_equal(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(first) and math.isnan(second)
        )
    return first == second


def assert_rows(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual = sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_same_table(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two tables have the same column names, types and rows."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (result, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(actual, sorted_rows(expected))


def assert_good_clusters(
    points: dict[str, list[float]], assignments: list[tuple], k: int
) -> None:
    """Assert that (name, cluster, distance) rows form a converged k-means clustering.

    Clusters must be numbered in name order. The within-cluster sum of squares must not exceed that of sorting the
    points by any one feature and splitting them into k equal-frequency bins.
    """
    names, clusters, distances = zip(*sorted(assignments))
    assert list(names) == sorted(points)
    matrix, k = np.array([points[name] for name in names]), min(
        k, len(set(map(tuple, points.values())))
    )
    assert list(dict.fromkeys(clusters)) == list(range(1, k + 1))

    labels = np.array(clusters) - 1
    centroid_dists = np.linalg.norm(
        matrix[:, None] - [matrix[labels == i].mean(axis=0) for i in range(k)], axis=2
    )
    assert np.allclose(
        distances, centroid_dists[np.arange(len(labels)), labels]
    ) and np.allclose(distances, centroid_dists.min(axis=1))
    for feature in matrix.T:
        bins = np.array_split(matrix[np.argsort(feature, kind="stable")], k)
        assert (
            np.square(distances).sum()
            <= sum(np.square(rows - rows.mean(axis=0)).sum() for rows in bins) + 1e-12
        )
