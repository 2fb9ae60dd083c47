"""Corpus table schemas and Spark helpers shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quadrangle.session import materialize
from quadrangle.sources.extracts import read_extract

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

_BITMAP_WORD_BITS = 20
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return read_extract(spark, data_dir, name, StructType.fromDDL(TABLES[name]))


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back, cleaning up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(col(column), lit(""))


def to_utf8_bytes(column: str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return null_to_empty(column).cast("binary")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII strings use ``lower``, which is much faster than ``translate``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER_CASE, _UPPER_CASE.lower())
    )


def document_key() -> Column:
    """Build a non-null key for joining results back to documents. It distinguishes different texts with the same id."""
    return struct(
        xxhash64("doc_id").alias("high"), xxhash64(null_to_empty("text")).alias("low")
    )


def unwrap_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, which protects the caller's columns from name collisions, and add ``new_columns``.

    A new column replaces any existing column with the same name.
    """
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns | {name: value.alias(name) for name, value in new_columns.items()}
        ).values()
    )


def filter_by_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` appears in ``ids``.

    A size-bounded broadcast bitmap of id hashes prefilters most non-matching documents during the scan.
    """
    word = expr(f"xxhash64(doc_id) >>> {64 - _BITMAP_WORD_BITS}")
    bit = expr("1L << int(xxhash64(doc_id) & 63)")
    bitmap = broadcast(ids.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits")))
    candidates = docs.join(
        bitmap, (word == bitmap.word) & (bitmap.bits.bitwiseAND(bit) != 0), "left_semi"
    )
    return candidates.join(ids.distinct(), "doc_id", "left_semi")
