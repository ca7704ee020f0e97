"""Streaming jobs that consume staged edits and deletion notices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.rules import reject_reason
from hourbook.operators.categories import (
    collect_keys_as_text,
    list_categories_for_all_events,
)
from hourbook.operators.joins import skew_aware_join
from hourbook.operators.ordering import collapse_consecutive_runs
from hourbook.operators.timesheets import PROJECT_DAYS
from hourbook.operators.versions import (
    REJECTED_STAGED,
    deduplicate_versions,
    extract_staged_versions,
)
from hourbook.plans.defaults import REPORT_ZONE
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Merge, Store
from hourbook.sources.tables import (
    DELETION_NOTICES,
    EVENTS,
    STAGED_EVENTS,
    STORED_TABLES,
    Table,
)
from hourbook.streaming.ledger import define_ledger_table, merge_in_order
from hourbook.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    upsert_stream,
    run_stream,
)

STAGED_ARRIVALS = define_ledger_table("staged_arrivals", "bigint")

DELETION_FLAGS = Table(
    "deletion_flags",
    {
        "event_id": "string",
        "notices": "bigint",
        "last_noticed_at": "timestamp_ntz",
        "staged_at": "timestamp_ntz",
        "is_deleted": "boolean",
    },
    key=("event_id",),
    month_of="last_noticed_at",
)

_TRACKED_COLUMNS = {
    "start_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
    "is_deleted": "boolean",
}
_EDIT_COLUMNS = {
    "arrival_no": "bigint",
    "staged_at": "timestamp_ntz",
} | _TRACKED_COLUMNS

EDIT_HISTORY = Table(
    "edit_history",
    {"event_id": "string"} | _EDIT_COLUMNS,
    key=("arrival_no",),
    month_of="staged_at",
)
CHANGE_LOG = Table(
    "change_log",
    {"event_id": "string", "version_no": "int"}
    | _EDIT_COLUMNS
    | {"arrivals": "bigint", "replaced_by": "bigint"},
    key=("event_id", "version_no"),
    month_of="staged_at",
)


def stream_apply_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    trigger_config: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Stream staged edits into the stored tables and return the events on termination.

    The highest arrival number takes precedence, so late or duplicate rows never overwrite newer
    ones. Invalid rows are written to ``rejected_staged_events``.
    """

    def process_batch(batch_df: DataFrame, snapshot: Store) -> Store:
        versions = deduplicate_versions(extract_staged_versions(batch_df))
        merge_result = merge_in_order(snapshot, STAGED_ARRIVALS, versions.winners)
        return snapshot.commit(
            *merge_result.changes, Merge.record(REJECTED_STAGED, versions.rejects)
        )

    input_store = Store.open(spark, data_dir)
    store = input_store.continued_in(store_dir).create(*STORED_TABLES)
    source = input_store.landing.stream(STAGED_EVENTS, trigger_config.files_per_batch)
    store = run_stream("apply_changes", source, store, process_batch, trigger_config)
    return list_categories_for_all_events(store.calendar(), collect_keys_as_text())


def stream_timesheet(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    zone: str = REPORT_ZONE,
    trigger_config: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Apply edits like :func:`stream_apply_changes` and maintain hours per mailbox, day and project.

    Each batch subtracts the hours of the events it replaces and adds those of their new versions,
    in the same revision as the events themselves. The timesheet is fully recomputed at startup
    and whenever another job has changed the events. It is returned when the stream terminates.
    """
    table = PROJECT_DAYS.table(zone)

    def process_batch(batch_df: DataFrame, snapshot: Store) -> Store:
        snapshot = PROJECT_DAYS.publish(snapshot, zone)
        versions = deduplicate_versions(extract_staged_versions(batch_df))
        merge_result = merge_in_order(snapshot, STAGED_ARRIVALS, versions.winners)
        corrections = PROJECT_DAYS.corrections(snapshot, merge_result.news, zone)
        return snapshot.commit(
            *merge_result.changes,
            Merge.record(REJECTED_STAGED, versions.rejects),
            PROJECT_DAYS.change(corrections, zone),
        )

    input_store = Store.open(spark, data_dir)
    store = input_store.continued_in(store_dir).create(*STORED_TABLES)
    source = input_store.landing.stream(STAGED_EVENTS, trigger_config.files_per_batch)
    store = PROJECT_DAYS.publish(
        run_stream(table.name, source, store, process_batch, trigger_config), zone
    )
    return store.read(table).select(PROJECT_DAYS.report_columns)


def stream_deletions(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    trigger_config: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain a soft-delete flag for each event that has a deletion notice.

    A notice marks the event as deleted unless a later edit overrides it. Notices for events that
    have not arrived yet are stored in the table but excluded from the result.
    """
    input_store = Store.open(spark, data_dir)
    notices = input_store.landing.stream(
        DELETION_NOTICES, trigger_config.files_per_batch
    )
    edits = _read_valid_edits(input_store, trigger_config)
    deletion_flags = (
        notices.filter("event_id IS NOT NULL")
        .dropDuplicates()
        .unionByName(edits, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            F.count("noticed_at").alias("notices"),
            F.max("noticed_at").alias("last_noticed_at"),
            F.max_by("staged_at", "arrival_no").alias("staged_at"),
            F.max_by("is_deleted", "arrival_no").alias("is_deleted"),
        )
        .filter("notices > 0")
        .withColumn(
            "is_deleted", F.expr("IF(staged_at > last_noticed_at, is_deleted, true)")
        )
    )
    store = upsert_stream(
        deletion_flags,
        input_store.continued_in(store_dir),
        DELETION_FLAGS,
        trigger_config,
    )
    stored_ids = store.read_or_empty(EVENTS).selectExpr("event_id", "true AS is_stored")
    return (
        store.read(DELETION_FLAGS)
        .join(stored_ids, "event_id", "left")
        .filter("is_stored OR staged_at IS NOT NULL")
        .drop("is_stored")
    )


def stream_change_log(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    trigger_config: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain an audit log with one version per change to an event's times or deletion flag.

    A late edit can split or renumber versions, so the edit history is also persisted and each
    batch recomputes the log for the affected event ids.
    """

    def process_batch(edits: DataFrame, snapshot: Store) -> Store:
        edits = materialize(edits.distinct())
        affected_ids = edits.select("event_id").distinct()
        previous_edits = skew_aware_join(
            snapshot.read(EDIT_HISTORY),
            affected_ids,
            "event_id",
            "left_semi",
            spread_by="arrival_no",
        )
        history = previous_edits.unionByName(edits).distinct()
        collapsed_edits = collapse_consecutive_runs(
            history, ["event_id"], "arrival_no", list(_TRACKED_COLUMNS)
        )
        versions = collapsed_edits.withColumnsRenamed(
            {
                "run_no": "version_no",
                "run_length": "arrivals",
                "next_run_at": "replaced_by",
            }
        )
        # Adding edits never reduces the version count, so an upsert leaves no stale rows.
        upsert = Merge(CHANGE_LOG, materialize(versions))
        return snapshot.commit(Merge.record(EDIT_HISTORY, edits), upsert)

    input_store = Store.open(spark, data_dir)
    store = input_store.continued_in(store_dir).create(EDIT_HISTORY, CHANGE_LOG)
    store = run_stream(
        CHANGE_LOG.name,
        _read_valid_edits(input_store, trigger_config),
        store,
        process_batch,
        trigger_config,
    )
    return store.read(CHANGE_LOG)


def _read_valid_edits(input_store: Store, trigger_config: TriggerConfig) -> DataFrame:
    staged_events = input_store.landing.stream(
        STAGED_EVENTS, trigger_config.files_per_batch
    )
    return staged_events.filter(reject_reason().isNull()).select(*EDIT_HISTORY.columns)
