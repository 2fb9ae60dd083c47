"""Incremental refresh of the saved enrolment master from new calls and billing lines.

Progress is checkpointed per file, so a load may arrive in any number of parts and fully processed files are never
reread. If a processed file has changed or been deleted, the feed is treated as redelivered, triggering a full refresh.
"""

from __future__ import annotations

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    struct,
    zeroifnull,
)

from quadrangle.catalog import job
from quadrangle.functions.dates import local_time_literal
from quadrangle.functions.students import funding_class
from quadrangle.operators.joins import lookup, semi_join, anti_join
from quadrangle.operators.rows import all_of, union_all
from quadrangle.plans.enrolments.master import (
    FUNDING_COLUMNS,
    MASTER_COLUMNS,
    build_master,
    select_main_funding,
)
from quadrangle.plans.study.inputs import DUE_MONTH, SEMESTER, StudyInputs
from quadrangle.plans.study.summaries import (
    FUNDING_KEY,
    FUNDING_TOTALS,
    add_funding_metrics,
    count_calls,
    funding_totals,
)
from quadrangle.session import resolve_output_folder
from quadrangle.sources.extracts import conform_to_schema
from quadrangle.sources.schemas import (
    BIGINT,
    ENROLMENT_KEY,
    LOCAL_TIME,
    TEXT,
    build_schema,
)
from quadrangle.sources.tables import Table

FIRST_CUTOFF = datetime(2020, 7, 20)
FEEDS = ("calls", "billing")
# A batch reads each file's rows with ``since <= loaded_at < before``. ``newest`` is the file's max load time, if known.
READ_PLAN_SCHEMA = build_schema(
    feed=TEXT,
    path=TEXT,
    length=BIGINT,
    newest=LOCAL_TIME,
    since=LOCAL_TIME,
    before=LOCAL_TIME,
)

_EARLIEST = datetime(1600, 1, 1)
_LATEST = datetime(9000, 1, 1)
_RECOUNT = "recount"
_REPORTED_COLUMNS = {
    "qtd_chamadas": "calls",
    "sit_fin": "sit_fin",
    "bolsa_aluno": "bolsa_aluno",
}
_FILE_KEYS = ["feed", "path", "length"]


def _list_feed_files(inputs: StudyInputs) -> DataFrame:
    """List the file paths and sizes for both feeds without opening the files."""
    reader = inputs.calls.sparkSession.read.format("binaryFile")
    listings = {
        feed: reader.load(list(map(unquote, getattr(inputs, feed).inputFiles())))
        for feed in FEEDS
    }
    return union_all(
        listings[feed]
        .select(lit(feed), "_metadata.file_path", "length")
        .toDF(*_FILE_KEYS)
        for feed in FEEDS
    )


def _read_files(feed: DataFrame, paths: list[str]) -> DataFrame:
    return conform_to_schema(
        feed.sparkSession.read.parquet(*map(unquote, paths)), feed.schema, paths[0]
    )


def _read_planned_rows(inputs: StudyInputs, plan: DataFrame) -> StudyInputs:
    """Return the inputs with each feed restricted to the read plan's pending rows."""
    pending = plan.filter("since < before AND (newest IS NULL OR since <= newest)")
    feed_dfs = {feed: [getattr(inputs, feed).limit(0)] for feed in FEEDS}
    for feed, start, end, paths in (
        pending.groupBy("feed", "since", "before").agg(collect_list("path")).collect()
    ):
        in_range = (col("loaded_at") >= local_time_literal(start)) & (
            col("loaded_at") < local_time_literal(end)
        )
        feed_dfs[feed].append(
            _read_files(getattr(inputs, feed), paths).filter(in_range)
        )
    return inputs._replace(**{feed: union_all(dfs) for feed, dfs in feed_dfs.items()})


class IncrementalMaster:
    """Maintain a saved master and the billing totals used to select each enrolment's main funding.

    Each batch first saves its read plan, then tags its writes to both tables with the batch label. A restart resumes
    the last plan and skips tables that already have its label, so retries are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        due_month: int = DUE_MONTH,
        semester: str = SEMESTER,
    ):
        self.spark = spark
        self.due_month = due_month
        self.semester = semester
        state_dir = f"{folder}/incremental_master/{semester}-month-{due_month}"
        self.plans = Table(spark, f"{state_dir}/reading_plans", READ_PLAN_SCHEMA)
        self.master = Table(spark, f"{state_dir}/enrolments", key=ENROLMENT_KEY)
        self.totals = Table(spark, f"{state_dir}/funding_totals", key=FUNDING_KEY)

    def start(self, inputs: StudyInputs, cutoff: datetime) -> None:
        """Initialise the state from rows loaded before ``cutoff``, unless the master already exists."""
        if not self.master.exists():
            self._plan(inputs, cutoff, recount=True)
            self._carry_out(inputs)

    def advance(self, inputs: StudyInputs, cutoff: datetime | None = None) -> DataFrame:
        """Apply unprocessed rows, loaded before ``cutoff`` if given, and return the changed enrolments."""
        old_master = self.master.read()
        recount = not anti_join(
            self.plans.read(), _list_feed_files(inputs), _FILE_KEYS
        ).isEmpty()
        if not recount:
            self._carry_out(inputs)
        self._plan(inputs, cutoff, recount)
        self._carry_out(inputs)
        return _diff_masters(old_master, self.master.read())

    def _plan(
        self, inputs: StudyInputs, cutoff: datetime | None, recount: bool
    ) -> None:
        previous_plan = self.plans.read().limit(0) if recount else self.plans.read()
        files = _list_feed_files(inputs).join(previous_plan, _FILE_KEYS, "left")
        # A cutoff can leave files partly read. Record their max load time once to skip them when fully processed.
        if cutoff and (
            new_paths := [
                unquote(file.path) for file in files.filter("before IS NULL").collect()
            ]
        ):
            load_times = self.spark.read.parquet(*new_paths).select(
                "_metadata.file_path", col("loaded_at").cast(LOCAL_TIME)
            )
            max_load_times = (
                load_times.groupBy("file_path")
                .agg(F.max("loaded_at"))
                .toDF("path", "found")
            )
            files = files.join(max_load_times, "path", "left").withColumn(
                "newest", coalesce("newest", "found")
            )
        watermark = coalesce("before", local_time_literal(_EARLIEST))
        plan = files.withColumns(
            {
                "since": watermark,
                "before": greatest(watermark, local_time_literal(cutoff or _LATEST)),
            }
        )
        label = f"{_RECOUNT if recount else 'update'}-{len(self.plans.labels())}"
        self.plans.replace(plan.select(*READ_PLAN_SCHEMA.names), label)

    def _carry_out(self, inputs: StudyInputs) -> None:
        label = self.plans.labels()[-1]
        if label in self.master.labels():
            return
        batch = _read_planned_rows(inputs, self.plans.read())
        batch_totals = funding_totals(batch.billing, self.due_month)
        if label.startswith(_RECOUNT):
            self.totals.replace(batch_totals, label)
            self.master.replace(
                build_master(batch, self.due_month, self.semester), label
            )
            return

        if label not in self.totals.labels():
            saved_totals = self.totals.read().select(
                *FUNDING_KEY, struct(*FUNDING_TOTALS).alias("saved")
            )
            sums = {
                name: col(name) + zeroifnull(f"saved.{name}") for name in FUNDING_TOTALS
            }
            self.totals.upsert(
                batch_totals.join(saved_totals, FUNDING_KEY, "left")
                .withColumns(sums)
                .drop("saved"),
                label,
            )
        funding = select_main_funding(
            add_funding_metrics(
                semi_join(self.totals.read(), self.totals.written(label), ENROLMENT_KEY)
            )
        )
        self.master.upsert(
            _build_updated_rows(self.master.read(), count_calls(batch.calls), funding),
            label,
        )


def _build_updated_rows(
    master: DataFrame, new_calls: DataFrame, new_funding: DataFrame
) -> DataFrame:
    """Return updated master rows for enrolments with new calls or a recomputed main funding."""
    funding = new_funding.select(
        *ENROLMENT_KEY, struct(*FUNDING_COLUMNS).alias("new_funding")
    )
    current_funding = coalesce("new_funding", struct(*FUNDING_COLUMNS))
    return (
        lookup(master, new_calls.toDF("alucpf_weon", "new_calls"), ["alucpf_weon"])
        .join(funding, ENROLMENT_KEY, "left")
        .filter(col("new_calls").isNotNull() | col("new_funding").isNotNull())
        .withColumns({name: current_funding[name] for name in FUNDING_COLUMNS})
        .withColumn("qtd_chamadas", col("qtd_chamadas") + coalesce("new_calls", lit(0)))
        .withColumn(
            "bolsa_aluno", funding_class(col("sit_bolsa"), col("bolsa_prioridade"))
        )
        .select(*MASTER_COLUMNS)
    )


def _diff_masters(old_master: DataFrame, new_master: DataFrame) -> DataFrame:
    before, after = (
        df.select(
            *ENROLMENT_KEY,
            *(
                col(column).alias(f"{name}_{suffix}")
                for column, name in _REPORTED_COLUMNS.items()
            ),
        )
        for df, suffix in ((old_master, "before"), (new_master, "after"))
    )
    is_unchanged = all_of(
        col(f"{name}_before").eqNullSafe(col(f"{name}_after"))
        for name in _REPORTED_COLUMNS.values()
    )
    columns = [
        f"{name}_{suffix}"
        for name in _REPORTED_COLUMNS.values()
        for suffix in ("before", "after")
    ]
    return (
        before.join(after, ENROLMENT_KEY)
        .filter(~is_unchanged)
        .select(*ENROLMENT_KEY, *columns)
    )


@job
def enrolment_master_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    first_cutoff: datetime = FIRST_CUTOFF,
    cutoff: datetime | None = None,
    due_month: int = DUE_MONTH,
    semester: str = SEMESTER,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply newly loaded calls and billing lines to the saved master, and return the enrolments that changed.

    The first run initialises the master as of ``first_cutoff``. Each run then reads up to ``cutoff`` or, if none is
    given, all unprocessed rows regardless of load time.
    """
    inputs = StudyInputs.read(spark, data_dir)
    master = IncrementalMaster(
        spark, resolve_output_folder(spark, output_dir), due_month, semester
    )
    master.start(inputs, first_cutoff)
    return master.advance(inputs, cutoff)
