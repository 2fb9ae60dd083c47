"""Tables with atomic writes, backed by plain Parquet files.

Every write is a regular Spark write to a new numbered subdirectory, and is committed once Spark creates its
``_SUCCESS`` marker. Interrupted writes are therefore never visible, a DataFrame is a snapshot of the table at read
time, and nothing is renamed or deleted, which also suits object stores. The subdirectories are hidden from a direct
read of the path, which would mix stale and current rows. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import BooleanType, StructType

from quadrangle.operators.joins import lookup
from quadrangle.sources.folders import find_paths, leave_marker
from quadrangle.sources.schemas import TEXT, build_schema

UPSERTS_BEFORE_COMPACTION = 32
WRITES_FOLDER = "_writes"

_WRITE_COLUMN = "table_write"
_DELETED_COLUMN = "row_deleted"
_COMPACTED = "compacted"
_KEY_MARKER = "_key."


class _Write(NamedTuple):
    number: int
    kind: str
    label: str

    @classmethod
    def of(cls, dir_name: str) -> _Write:
        number, kind, label = dir_name.removeprefix(f"{_WRITE_COLUMN}=").split("-", 2)
        return cls(int(number), kind, label)

    @property
    def folder(self) -> str:
        return f"{WRITES_FOLDER}/{_WRITE_COLUMN}={self.number:09d}-{self.kind}-{self.label}"


@dataclass
class Table:
    """A Parquet-backed table. Replace, append and upsert return the written rows, read back from storage.

    A write can be labelled, for example with a run or micro-batch name, so that a restarted job can identify
    completed work. ``key`` is required only for upserts. Written columns outside a declared ``schema`` remain
    in the files as an audit trail, but are not part of the table.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    key: Sequence[str] = ()
    _held: list[_Write] | None = field(default=None, init=False, repr=False)
    _last_begun: int = field(default=0, init=False, repr=False)

    def hold(self) -> Table:
        """Cache the write history to avoid repeated listings. Safe only while this job is the sole writer."""
        self._held, self._last_begun = self._finished(), self._find_last_begun()
        return self

    def has_only_grown(self) -> bool:
        """Return whether the table has been append-only since its first write, so no file contains stale rows."""
        return all(write.kind == "append" for write in self._finished()[1:])

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._finished())

    def labels(self) -> list[str]:
        """Return the labels of committed writes, oldest first."""
        return [write.label for write in self._finished()]

    def folders(self) -> list[str]:
        """Return the subdirectories that make up the current snapshot."""
        return [f"{self.path}/{write.folder}" for write in self._current()]

    def superseded(self) -> list[str]:
        """Return the subdirectories no longer needed by reads or restarts, for external cleanup."""
        writes = self._finished()
        active_writes = self._current()
        # Until another write follows a compaction, a restarted job may still need the write that preceded it.
        if not writes or writes[-1].label == _COMPACTED:
            return []
        return [
            f"{self.path}/{write.folder}" for write in writes[: -len(active_writes)]
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. An unwritten table is empty if it has a declared schema, and raises otherwise."""
        writes = self._current()
        if not writes and self.schema is None:
            raise FileNotFoundError(f"no complete table at {self.path}")
        if not writes:
            return self.spark.createDataFrame([], self.schema).limit(0)
        schema = self._schema_of(writes)
        upserts = [write for write in writes if write.kind == "upsert"]
        if not upserts:
            return self._scan(writes, schema)

        scan_schema = build_schema(
            *schema, **{_WRITE_COLUMN: TEXT, _DELETED_COLUMN: BooleanType()}
        )
        rows = self._scan(writes, scan_schema).filter(col(_DELETED_COLUMN).isNull())
        if len(writes) > 1:
            # A struct join key keeps this join separate from a downstream join on the same key, so both can be split.
            key = struct(*self._saved_key()).alias("_key")
            latest_upserts = (
                self._scan(upserts, scan_schema)
                .groupBy(key)
                .agg(F.max(_WRITE_COLUMN).alias("_latest"))
            )
            is_current = col("_latest").isNull() | (
                col(_WRITE_COLUMN) >= col("_latest")
            )
            rows = lookup(rows.select("*", key), latest_upserts, ["_key"]).filter(
                is_current
            )
        return rows.select(*schema.names)

    def written(self, label: str) -> DataFrame:
        """Read the rows of the latest write with the given label."""
        write = {write.label: write for write in self._finished()}[label]
        return self._scan([write], self._schema_of([write]))

    def replace(self, rows: DataFrame, label: str = "rows") -> DataFrame:
        """Overwrite the table with the given rows."""
        return self._write(rows, "replace", label)

    def create(
        self, build_initial_rows: Callable[[], DataFrame], label: str = "start"
    ) -> Table:
        """Create and populate the table if it does not exist."""
        if not self.exists():
            self.replace(build_initial_rows(), label)
        return self

    def append(self, rows: DataFrame, label: str) -> DataFrame:
        """Append rows idempotently, skipping the write if its label has already been committed."""
        return (
            self.written(label)
            if label in self.labels()
            else self._write(rows, "append", label)
        )

    def upsert(
        self, rows: DataFrame, label: str = "rows", deleting: DataFrame | None = None
    ) -> DataFrame:
        """Upsert rows, replacing all rows with the same key, and delete existing rows with a key in ``deleting``.

        Only the changes are written. They are merged with older rows on read until the next compaction.
        """
        if not self.key or self._saved_key() != list(self.key):
            raise ValueError(
                f"upserts into {self.path} need a key, and always the same one"
            )
        leave_marker(self.spark, f"{self.path}/{_KEY_MARKER}{'.'.join(self.key)}")
        if (
            sum(write.kind == "upsert" for write in self._current())
            >= UPSERTS_BEFORE_COMPACTION
        ):
            self.compact()
        if deleting is None:
            return self._write(rows, "upsert", label)
        tombstones = deleting.select(*self.key, lit(True).alias(_DELETED_COLUMN))
        changes = self._write(
            rows.unionByName(tombstones, allowMissingColumns=True), "upsert", label
        )
        return changes.filter(col(_DELETED_COLUMN).isNull()).drop(_DELETED_COLUMN)

    def delete(self, keys: DataFrame, label: str = "rows") -> None:
        """Delete the rows with the given keys."""
        self.upsert(self.read().limit(0), label, deleting=keys)

    def compact(self) -> None:
        """Rewrite the current snapshot into one subdirectory to keep reads fast after many small writes."""
        self.replace(self.read(), _COMPACTED)

    def _finished(self) -> list[_Write]:
        if self._held is not None:
            return self._held
        markers = find_paths(self.spark, f"{self.path}/{WRITES_FOLDER}/*/_SUCCESS")
        return [_Write.of(marker.split("/")[-2]) for marker in markers]

    def _find_last_begun(self) -> int:
        write_dirs = find_paths(
            self.spark, f"{self.path}/{WRITES_FOLDER}/{_WRITE_COLUMN}=*"
        )
        return _Write.of(write_dirs[-1].split("/")[-1]).number if write_dirs else 0

    def _current(self) -> list[_Write]:
        writes = self._finished()
        start = max(
            (index for index, write in enumerate(writes) if write.kind == "replace"),
            default=0,
        )
        return writes[start:]

    def _saved_key(self) -> list[str]:
        markers = find_paths(self.spark, f"{self.path}/{_KEY_MARKER}*")
        return (
            markers[0].rpartition(f"/{_KEY_MARKER}")[2].split(".")
            if markers
            else list(self.key)
        )

    def _schema_of(self, writes: Sequence[_Write]) -> StructType:
        if self.schema is None:
            self.schema = self._scan(writes).drop(_WRITE_COLUMN, _DELETED_COLUMN).schema
        return self.schema

    def _scan(
        self, writes: Sequence[_Write], schema: StructType | None = None
    ) -> DataFrame:
        write_dirs = [f"{self.path}/{write.folder}" for write in writes]
        rows = self.spark.read.load(
            write_dirs, "parquet", schema, basePath=f"{self.path}/{WRITES_FOLDER}"
        )
        return rows if schema is None else rows.select(*schema.names)

    def _write(self, rows: DataFrame, kind: str, label: str) -> DataFrame:
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-', unlike {label!r}"
            )
        # Sequence numbers of interrupted writes are not reused, so no directory is ever written twice.
        self._last_begun = (
            self._find_last_begun() if self._held is None else self._last_begun
        ) + 1
        write = _Write(self._last_begun, kind, label)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{write.folder}")
        if self._held is not None:
            self._held.append(write)
        if self.schema is None:
            self.schema = rows.drop(_DELETED_COLUMN).schema
        return self._scan([write], rows.schema)
