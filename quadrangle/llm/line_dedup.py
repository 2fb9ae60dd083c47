"""Cross-document line deduplication using an LSM-style index of sorted runs of line hashes.

Documents are indexed in batches. Each batch is sort-merge anti-joined against the existing runs to exclude lines
already known to be common, then written as a new run. When a level reaches ``fanout`` runs, they are compacted into
one run at the next level, so the number of joins per batch grows logarithmically. All runs share the same bucketing
and sort order, so neither joins nor compaction shuffle them. Only hashes are indexed; texts are shuffled once, when
lines are removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    max_by,
    md5,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from quadrangle.llm.corpus import (
    document_key,
    lower_ascii,
    null_to_empty,
    stage,
    unwrap_row,
)
from quadrangle.operators.joins import lookup
from quadrangle.operators.rows import evaluate_once
from quadrangle.session import get_shuffle_partitions, new_temp_path
from quadrangle.sources.folders import find_paths

_WHITESPACE = " \t\n\x0b\f\r"
_RUN_SCHEMA = "line_hash binary, documents long, keeper long"


class Run(NamedTuple):
    """A sorted run covering batches ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    buckets: int
    folder: str


def line_occurrences(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """Return the location and ``line_hash`` of each normalised line with at least ``min_length`` code points."""
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        "text",
        evaluate_once(document_key()).alias("document"),
    )
    lines = keyed_docs.select(
        "doc_id", "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    trimmed = btrim("line", lit(_WHITESPACE))
    line_hash = unhex(md5(lower_ascii(trimmed))).alias("line_hash")
    return lines.filter(length(trimmed) >= min_length).select(
        "doc_id", "document", "line_no", line_hash
    )


@dataclass(frozen=True)
class LineIndex:
    """Persistent index of each line hash's ``keeper`` and document count, tracked until the line is common.

    The keeper is the largest ``doc_id`` in the earliest batch containing the line. The index is stored under ``path``
    and can be reopened to add batches. A run becomes visible only once fully written and supersedes the runs it
    covers, so an interrupted job leaves the index consistent. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    min_documents: int = 3
    fanout: int = 4

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        folders = [
            marker.removesuffix("/_SUCCESS")
            for marker in find_paths(self.spark, f"{self.path}/run-*/_SUCCESS")
        ]
        committed_runs = [
            Run(*map(int, folder.rsplit("-", 4)[1:4]), folder) for folder in folders
        ]
        active_runs = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.end)):
            if not active_runs or run.first >= active_runs[-1].end:
                active_runs.append(run)
        return active_runs

    def add(self, occurrences: DataFrame, batch_id: int) -> None:
        """Index the lines of new documents. Batch ids start at 0, and already indexed batches are skipped."""
        runs = self.runs()
        if runs and batch_id < runs[-1].end:
            return
        n_buckets = runs[0].buckets if runs else get_shuffle_partitions(self.spark)
        docs_by_line = (
            occurrences.select("line_hash", "doc_id").distinct().groupBy("line_hash")
        )
        entries = docs_by_line.agg(
            count("*").alias("documents"), F.max("doc_id").alias("keeper")
        )
        entries = entries.repartition(n_buckets, "line_hash")
        for run in runs:
            entries = entries.join(
                self._common(self._read(run)).hint("merge"), "line_hash", "left_anti"
            )
        runs.append(self._write(entries, batch_id, batch_id + 1, n_buckets))

        while (
            len(runs) >= self.fanout
            and len({run.end - run.first for run in runs[-self.fanout :]}) == 1
        ):
            level = runs[-self.fanout :]
            runs[-self.fanout :] = [
                self._write(
                    self._merge(level), level[0].first, level[-1].end, n_buckets
                )
            ]

    def common_lines(self) -> DataFrame:
        """Return the ``line_hash`` and ``keeper`` of lines found in at least ``min_documents`` documents."""
        return self._common(self._merge(self.runs())).drop("documents")

    def _common(self, entries: DataFrame) -> DataFrame:
        return entries.filter(col("documents") >= self.min_documents)

    def _merge(self, runs: list[Run]) -> DataFrame:
        runs_with_age = (
            self._read(run).withColumn("age", lit(-run.first)) for run in runs
        )
        entries = reduce(DataFrame.union, runs_with_age).groupBy("line_hash")
        return entries.agg(
            F.sum("documents").alias("documents"),
            max_by("keeper", "age").alias("keeper"),
        )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit. Spark only supports bucketing via the catalog."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _read(self, run: Run) -> DataFrame:
        with self._table_name() as name:
            location = run.folder.replace("\\", "\\\\").replace("'", "\\'")
            bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS"
            self.spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            # Strip table qualifiers from the columns so Spark recognises that a union of runs is still bucketed.
            return self.spark.table(name).toDF("line_hash", "documents", "keeper")

    def _write(self, entries: DataFrame, first: int, end: int, n_buckets: int) -> Run:
        run = Run(
            first,
            end,
            n_buckets,
            f"{self.path}/run-{first}-{end}-{n_buckets}-{uuid.uuid4().hex}",
        )
        with self._table_name() as name:
            writer = entries.write.bucketBy(n_buckets, "line_hash").sortBy("line_hash")
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.saveAsTable(name, "parquet", path=run.folder)
        return run


def strip_lines(
    docs: DataFrame, occurrences: DataFrame, common_lines: DataFrame
) -> DataFrame:
    """Remove each common line from all documents except its keeper, and add ``n_lines`` and ``n_dropped``."""
    duplicates = lookup(occurrences, common_lines, ["line_hash"], "inner").filter(
        "NOT doc_id <=> keeper"
    )
    removals = duplicates.groupBy("document").agg(
        collect_set("line_no").alias("dropped")
    )
    wrapped = lookup(
        docs.select(struct("*").alias("row"), document_key().alias("document")),
        removals,
        ["document"],
    )
    wrapped = wrapped.withColumn(
        "lines", evaluate_once(split(null_to_empty("row.text"), "\n"))
    )

    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduplicated_text = array_join(
        transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    return unwrap_row(
        wrapped,
        text=when(col("dropped").isNull(), col("row.text")).otherwise(
            deduplicated_text
        ),
        n_lines=size("lines").cast("long"),
        n_dropped=zeroifnull(array_size("dropped")).cast("long"),
    )


def remove_common_lines(
    docs: DataFrame,
    *,
    min_length: int = 20,
    min_documents: int = 3,
    batches: int = 4,
    fanout: int = 4,
) -> DataFrame:
    """Remove lines found in at least ``min_documents`` documents from the full ``text`` of all but one of them.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing ASCII letters. Trimmed
    lines shorter than ``min_length`` code points are ignored. Documents are indexed in ``batches`` by descending id,
    so the largest ``doc_id`` keeps all its copies of a line regardless of the batch count. ``n_lines`` is the original
    line count, and ``n_dropped`` is the number of lines removed.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id count as one document;
    rows with a null id count as one document with the lowest id. Other columns pass through unless their names collide
    with an output column.
    """
    if batches < 1 or fanout < 2:
        raise ValueError(
            "there must be at least one batch, and a fanout of at least two"
        )
    occurrences = stage(line_occurrences(docs, min_length))
    index = LineIndex(
        docs.sparkSession,
        new_temp_path(docs.sparkSession, "lines"),
        min_documents,
        fanout,
    )

    percentiles = [(batch + 1) / batches for batch in range(batches)]
    bounds = occurrences.agg(percentile_approx("doc_id", percentiles)).first()[0] or []
    batch_id = sum(
        (
            coalesce(col("doc_id") <= bound, lit(True)).cast("int")
            for bound in bounds[:-1]
        ),
        lit(0),
    )
    for batch in range(max(len(bounds), 1)):
        index.add(occurrences.filter(batch_id == batch), batch)
    return strip_lines(docs, occurrences, index.common_lines())
