"""Registry of runnable jobs and the reference SQL that defines their expected output."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGE_FOLDER = Path(__file__).parent
_JOB_PACKAGES = ("plans", "streaming")
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function with the signature ``(spark, data_dir, **options)`` as a job, keyed by its name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import the job modules and return all back-office jobs, keyed by name."""
    for package in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            [str(_PACKAGE_FOLDER / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's ``.sql`` files, keyed by file stem."""
    return {path.stem: path for path in sorted(_PACKAGE_FOLDER.rglob("*.sql"))}


def plain_sql(name: str) -> str:
    """Return a self-contained DuckDB query equivalent to running a job with its default options."""
    return expand_sql(sql_files()[name].read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Inline the ``.sql`` files listed in a statement's ``-- uses:`` header as CTEs."""
    header = re.search(r"^-- uses: (.+)$", statement, re.MULTILINE)
    if not header:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{plain_sql(name)})" for name in header.group(1).split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
