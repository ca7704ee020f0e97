"""Run Structured Streaming queries that write to a store."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import count

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hourbook.functions.times import as_utc
from hourbook.sources.scratch import materialize, short_lived_tables
from hourbook.sources.store import Merge, Store, again_if_overtaken
from hourbook.sources.tables import Table, create_literal_df

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, Store], Store]
"""Callback that commits a micro-batch to the current tables. Must be idempotent."""

DEFAULT_INTERVAL_MINUTES = 15

FAILED_BATCHES = Table(
    "failed_batches",
    {"stream": "string", "failed_at": "timestamp_ntz", "error": "string"},
    key=("stream", "failed_at"),
    month_of="failed_at",
)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval, batch size and retry settings for a stream.

    The stream starts immediately and polls for new files every ``interval_minutes`` until stopped,
    restarting after failures. If the interval is ``None``, it processes the available files and
    terminates, or raises once ``retries`` is exhausted. ``on_batch`` is a heartbeat callback that
    receives the store revision each batch is about to modify.
    """

    interval_minutes: float | None = DEFAULT_INTERVAL_MINUTES
    files_per_batch: int | None = None
    retries: int = 0
    on_batch: Callable[[Store], None] | None = None

    def trigger(self) -> dict[str, str | bool]:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        if self.interval_minutes is None:
            return {"availableNow": True}
        return {
            "processingTime": f"{round(self.interval_minutes * 60_000)} milliseconds"
        }


CATCH_UP_TRIGGER = TriggerConfig(interval_minutes=None)


def run_stream(
    name: str,
    source: DataFrame,
    store: Store,
    handler: BatchHandler,
    trigger_config: TriggerConfig,
) -> Store:
    """Run the handler on each micro-batch until termination and return the latest store revision.

    The checkpoint is kept in the store, so a stream with the same name resumes where it stopped.
    Spark may then replay the last batch, which is safe because a :data:`BatchHandler` is
    idempotent. A batch that hits a write conflict is retried immediately; failures are recorded
    in ``failed_batches``.
    """

    @again_if_overtaken
    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with short_lived_tables(store.spark):
            snapshot = store.continued_in(store.path)
            if snapshot.restarts != store.restarts:
                raise RuntimeError(
                    f"{store.path} was emptied, so {name} must begin again"
                )
            if trigger_config.on_batch:
                trigger_config.on_batch(snapshot)
            handler(batch_df, snapshot)

    writer = (
        source.writeStream.outputMode("update")
        .trigger(**trigger_config.trigger())
        .foreachBatch(commit_batch)
    )
    for attempt in count(1):
        store = store.continued_in(store.path)
        checkpoint_dir = f"{store.path}/_checkpoints/{name}/{store.restarts}"
        try:
            _run_until_terminated(
                store.spark, writer.option("checkpointLocation", checkpoint_dir)
            )
            break
        except StreamingQueryException as error:
            _record_failure(store, name, error)
            if (
                trigger_config.interval_minutes is None
                and attempt > trigger_config.retries
            ):
                raise
            time.sleep(60 * (trigger_config.interval_minutes or 0))
    return store.continued_in(store.path)


def upsert_stream(
    updates: DataFrame, store: Store, table: Table, trigger_config: TriggerConfig
) -> Store:
    """Keep a table in sync with a streaming aggregate by upserting each batch's updated rows."""
    return run_stream(
        table.name,
        updates,
        store.create(table),
        lambda batch_df, snapshot: snapshot.commit(Merge(table, materialize(batch_df))),
        trigger_config,
    )


def _run_until_terminated(spark: SparkSession, writer: DataStreamWriter) -> None:
    with _use_rocksdb_state_store(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _record_failure(store: Store, stream_name: str, error: Exception) -> None:
    """Log a batch failure and record it in the store on a best-effort basis."""
    log.error("A batch of %s failed: %s", stream_name, error)
    failure = (stream_name, as_utc(datetime.now(timezone.utc)).isoformat(), str(error))
    failure_df = create_literal_df(store.spark, FAILED_BATCHES.columns, [failure])
    change = Merge.record(FAILED_BATCHES, failure_df)
    try:
        store.continued_in(store.path).commit(change)
    except Exception:
        log.exception("The failure could not be recorded in %s", store.path)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB to keep unbounded state off the heap, unless a provider is already configured."""
    if _STATE_STORE_PROVIDER_KEY in spark.conf.getAll:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
