"""Runner for streaming queries that write to tables through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from quadrangle.session import short_step

FILES_PER_BATCH = 1000

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_stream(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch, with a label that is stable across replays.

    The query processes the available data and stops, or keeps running if ``trigger_interval`` (e.g. ``"5 minutes"``) is set.
    Unless the session configures a state store provider, RocksDB is used so that aggregation state can exceed memory.
    Intermediate results are cleaned up after each batch.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_step(stream_df.sparkSession):
            process_batch(batch_df, f"batch-{batch_id}")

    writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch)
    writer = writer.option("checkpointLocation", f"{job_dir}/checkpoint")
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    conf = stream_df.sparkSession.conf
    original_provider = conf.get(_STATE_STORE, None)
    conf.set(_STATE_STORE, original_provider or _ROCKSDB)
    try:
        query = writer.start()
    finally:
        if original_provider is None:
            conf.unset(_STATE_STORE)
    try:
        query.awaitTermination()
    finally:
        query.stop()
