"""Batch and streaming readers for Parquet extracts on any file system accessible to Spark."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quadrangle.session import run_concurrently
from quadrangle.sources.folders import exists
from quadrangle.sources.schemas import EXTRACT_SCHEMAS
from quadrangle.sources.tables import WRITES_FOLDER, Table


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns from its declared schema."""


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select and cast the declared columns in schema order. Names match case-insensitively; extras are dropped."""
    actual_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in schema.names if name.lower() not in actual_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{source} lacks the column(s) {', '.join(missing_cols)}"
        )
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, Parquet folder or saved :class:`Table` and conform it to ``schema``.

    The file schema is validated first, because Spark would silently fill a missing column with nulls.
    """
    table = Table(spark, path)
    return conform_to_schema(
        table.read() if table.exists() else spark.read.parquet(path), schema, path
    )


def extract_path(data_dir: str, name: str) -> str:
    """Return the path of the named extract under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_extract(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the named extract using its declared schema, unless ``schema`` overrides it."""
    return read_parquet(
        spark, extract_path(data_dir, name), schema or EXTRACT_SCHEMAS[name]
    )


def read_extracts(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    schema: StructType | None = None,
) -> list[DataFrame]:
    """Read several extracts, listing their files and validating their schemas concurrently."""
    return run_concurrently(
        spark, [partial(read_extract, spark, data_dir, name, schema) for name in names]
    )


def stream_extract(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an append-only extract (Parquet files or a saved table) as a file stream.

    Raises before the stream starts if the existing files are missing a column or any table rows were overwritten.
    """
    path = extract_path(data_dir, name)
    table = Table(spark, path)
    reader = spark.read.schema(EXTRACT_SCHEMAS[name])
    if not table.has_only_grown():
        raise ValueError(
            f"a stream cannot follow {path}, because some of its rows have been replaced"
        )
    if table.exists() or (exists(spark, path) and reader.parquet(path).inputFiles()):
        read_extract(spark, data_dir, name)
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # With a glob pattern, the path can be a single file or a folder, and need not exist yet.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet,{name}.parquet/{WRITES_FOLDER}/*}}"
    )
