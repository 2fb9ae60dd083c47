"""Synthetic text generators and brute-force reference implementations for testing the operators."""

import random
import re
import string
from collections.abc import Iterable
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Names that collide with the operators' own columns, plus one that requires quoting.
CLASHING_NAMES = (
    "row",
    "document",
    "node",
    "count",
    "score",
    "kept",
    "lines",
    "matches",
    "position",
    "host",
    "a.b",
)

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(
    seed: object, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_words(text: str, *indices: int) -> str:
    """Alter the words at the given indices by appending ``x``."""
    return " ".join(
        f"{word}x" if index in indices else word
        for index, word in enumerate(text.split(" "))
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, "doc_id long, text string", list(rows)).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CLASHING_NAMES``, with its own name as the value."""
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def assert_passed_through(result: DataFrame, *overwritten_cols: str) -> None:
    """Assert that each clashing column appears once and is unchanged, except for ``overwritten_cols``."""
    assert len(set(result.columns)) == len(result.columns)
    row = result.first().asDict()
    assert [name for name in CLASHING_NAMES if row[name] != name] == list(
        overwritten_cols
    )


def read_sample_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(data_dir / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.translate(_LOWER_ASCII)


def shingles(text: str | None, shingle_size: int) -> frozenset[tuple[str, ...]]:
    """Return the distinct word shingles of a text. Non-blank text shorter than ``shingle_size`` yields one shingle."""
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def expected_near_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    """Return each document's id, shingle count, component id and keep flag, using all-pairs Jaccard similarity >= 0.8."""
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    ids_by_size = sorted(
        (doc_id for doc_id in shingle_sets if shingle_sets[doc_id]),
        key=lambda doc_id: len(shingle_sets[doc_id]),
    )
    candidate_pairs = (
        (a, b)
        for a, b in combinations(ids_by_size, 2)
        if 5 * len(shingle_sets[a]) >= 4 * len(shingle_sets[b])
    )
    edges = (
        (a, b)
        for a, b in candidate_pairs
        if 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    )
    component_ids = reference_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]
