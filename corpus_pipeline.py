"""Corpus pipeline: language filtering, line and near-duplicate deduplication, decontamination and sequence packing.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from quadrangle.llm.corpus import read_table, stage
from quadrangle.llm.decontamination import flag_contamination
from quadrangle.llm.language_id import fit_language_model, identify_languages
from quadrangle.llm.line_dedup import remove_common_lines
from quadrangle.llm.minhash_dedup import drop_near_duplicates, near_duplicate_components
from quadrangle.llm.queries import training_sequences

MAIN_LANGUAGE_SHARE = 0.5


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``doc_id`` and ``text`` in an ``others`` struct so operators cannot overwrite them."""
    extra_columns = (
        docs[f"`{name}`"] for name in docs.columns if name not in ("doc_id", "text")
    )
    return docs.select("doc_id", "text", struct(*extra_columns).alias("others"))


def _restore_columns(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select("doc_id", "text", "others.*").select(
        *(f"`{name}`" for name in columns)
    )


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least 50% in one language, using a model fitted on those with a ``lang`` label.

    Documents with null text or no letters are dropped. If no document is labelled, all are dropped. The filter ignores
    a document's own label, so unlabelled documents can pass.
    """
    identified = identify_languages(_nest_extra_columns(docs), fit_language_model(docs))
    return _restore_columns(
        identified.filter(col("score") >= MAIN_LANGUAGE_SHARE), docs.columns
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that occur in at least three documents, and update ``n_chars`` for modified texts.

    A document is dropped only if the removal leaves it blank. Null and empty texts pass through unchanged.
    """
    cleaned = remove_common_lines(_nest_extra_columns(docs))
    is_modified = col("n_dropped") > 0
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length("text")).otherwise(col("others.n_chars"))
        cleaned = cleaned.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _restore_columns(
        cleaned.filter(~is_modified | col("text").rlike(r"\S")), docs.columns
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, similarity of at least 0.8).

    Rows with no words or a null id are always kept. Rows that share a retained id are deduplicated to one.
    """
    return drop_near_duplicates(
        docs, near_duplicate_components(docs, shingle_words=5, threshold=0.8)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of an item in the ``benchmark`` table. Null and empty texts are kept."""
    flagged = flag_contamination(
        _nest_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged.filter(~col("contaminated")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences, each listing its pieces. Null text yields only the end token."""
    return training_sequences(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_common_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
