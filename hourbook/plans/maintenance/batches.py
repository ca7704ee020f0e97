"""Jobs that merge a batch of staged edits into the stored tables, or run one merge step."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.aggregates import sum_columns
from hourbook.functions.rules import reject_reason
from hourbook.operators.categories import (
    list_categories_for_all_events,
    collect_names_as_text,
)
from hourbook.operators.joins import (
    skew_aware_join,
    materialize_unless_small,
    filter_by_events,
)
from hourbook.operators.merge import (
    with_previous_values,
    explode_category_names,
    changed_fields,
    update_link_dates,
    merge_batch,
    drop_noop_changes,
    diff_links,
)
from hourbook.operators.versions import (
    REJECTED_STAGED,
    deduplicate_versions,
    extract_staged_versions,
    winners,
)
from hourbook.plans.defaults import resolve_audit_time
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Merge, Overwrite, Store, again_if_overtaken
from hourbook.sources.tables import (
    CATEGORIES,
    DATED_LINKS,
    EVENT_FIELDS,
    EVENTS,
    LINKS,
    STAGED_EVENTS,
    Table,
)

VALID_STAGED = Table("valid_staged_events", STAGED_EVENTS.columns, STAGED_EVENTS.key)


@again_if_overtaken
def validate_events(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected staged rows to separate tables and return each row's status."""
    inputs = Store.open(spark, data_dir)
    validated = materialize(
        _read_distinct_staged(inputs).withColumn("reject_reason", reject_reason())
    )
    inputs.continued_in(store_dir).commit(
        Overwrite(VALID_STAGED, validated.filter("reject_reason IS NULL")),
        Merge.record(REJECTED_STAGED, validated.filter("reject_reason IS NOT NULL")),
    )
    return validated.selectExpr(
        "arrival_no",
        "event_id",
        "user_email",
        "reject_reason IS NULL AS is_valid",
        "reject_reason",
    )


def latest_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version of each staged event a merge would store: the last valid one to arrive."""
    latest = _read_latest_staged(Store.open(spark, data_dir))
    return latest.select(*EVENT_FIELDS, "categories", "arrival_no")


def distinct_event_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories a merge would link to each staged event, deduplicated by key."""
    return (
        explode_category_names(_read_latest_staged(Store.open(spark, data_dir)))
        .groupBy("event_id", "category_key")
        .agg(F.min_by("name", "order").alias("name"), F.count("*").alias("mentions"))
    )


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how the staged batch changes event counts, per mailbox and in total."""
    inputs = Store.open(spark, data_dir)
    stored = inputs.read(EVENTS)
    incoming = _read_latest_staged(inputs).select(
        "event_id", "user_email", "is_deleted", "created_at"
    )
    upserts = with_previous_values(stored, materialize(incoming))
    # Stored events count toward both the before and after totals. Each upsert adds one to its
    # mailbox and subtracts one from the replaced version's mailbox, which may be different.
    metric_columns = ("events_before", "events_after", "active_after", "inserted")
    count_deltas = (
        stored.selectExpr("user_email", "1", "1", "int(NOT is_deleted)", "0")
        .union(
            upserts.selectExpr(
                "user_email", "0", "1", "int(NOT is_deleted)", "int(is_new)"
            )
        )
        .union(
            upserts.selectExpr(
                "old_user_email", "0", "-1", "-int(NOT old_is_deleted)", "0"
            )
        )
        .toDF("user_email", *metric_columns)
        .filter("user_email IS NOT NULL")
    )
    mailbox_counts = materialize(
        count_deltas.groupBy("user_email").agg(*sum_columns(*metric_columns))
    )
    total = mailbox_counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metric_columns)
    )
    return mailbox_counts.unionByName(total, allowMissingColumns=True).withColumn(
        "net_change", F.expr("events_after - events_before")
    )


@again_if_overtaken
def upsert_events(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Upsert the latest staged versions into the event table and return the changes per event."""
    now = resolve_audit_time(now, store_dir)
    inputs = Store.open(spark, data_dir)
    store = inputs.continued_in(store_dir).create(EVENTS)
    latest = materialize_unless_small(
        winners(extract_staged_versions(_read_distinct_staged(inputs), now))
    )
    upserts = materialize(
        with_previous_values(store.read(EVENTS), latest).select(
            *EVENTS.columns,
            "arrival_no",
            "versions",
            F.expr("IF(is_new, 'inserted', 'updated') AS action"),
            changed_fields().alias("changed_fields"),
        )
    )
    changes = [Merge(EVENTS, upserts)]
    if store.folders.get(LINKS.name):
        changes.append(update_link_dates(store.read(DATED_LINKS), upserts))
    store.commit(*changes)
    return upserts.select(
        "event_id",
        "arrival_no",
        "versions",
        "action",
        "changed_fields",
        "created_at",
        "updated_at",
    )


@again_if_overtaken
def replace_event_links(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Sync each staged event's links to its categories; return kept, added and removed links."""
    now = resolve_audit_time(now, store_dir)
    inputs = Store.open(spark, data_dir)
    store = inputs.continued_in(store_dir).create(CATEGORIES, LINKS)
    category_lists = materialize(
        _read_latest_staged(inputs, now).select(
            "event_id", "categories", "arrival", "updated_at"
        )
    )
    # The events are not updated here, so their links must use the stored start date.
    start_dates = filter_by_events(store.read_or_empty(EVENTS), category_lists).select(
        "event_id", "start_date"
    )
    category_lists = category_lists.join(start_dates, "event_id", "left").withColumn(
        "start_date", F.coalesce("start_date", "updated_at")
    )
    link_diff = diff_links(
        store.read(CATEGORIES), store.read(DATED_LINKS), materialize(category_lists)
    )
    category_names = (
        store.commit(*link_diff.changes())
        .read(CATEGORIES)
        .select("category_id", "name")
    )
    named_links = skew_aware_join(
        link_diff.links, category_names, "category_id", spread_by="event_id"
    )
    return named_links.select("event_id", "name", "action", "created_at")


@again_if_overtaken
def apply_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Atomically merge the staged batch into events, categories and links; return all events.

    Invalid rows go to ``rejected_staged_events``. Categories keep their ids, retained links keep
    their audit timestamps, and readers never see a partially applied batch.
    """
    now = resolve_audit_time(now, store_dir)
    inputs = Store.open(spark, data_dir)
    store = inputs.continued_in(store_dir).create(EVENTS, CATEGORIES, LINKS)
    batch = deduplicate_versions(
        extract_staged_versions(inputs.read(STAGED_EVENTS), now)
    )
    changes = drop_noop_changes(store, merge_batch(store, batch.winners))
    store = store.commit(*changes, Merge.record(REJECTED_STAGED, batch.rejects))
    return list_categories_for_all_events(store.calendar(), collect_names_as_text())


def _read_distinct_staged(inputs: Store) -> DataFrame:
    return inputs.read(STAGED_EVENTS).distinct()


def _read_latest_staged(inputs: Store, now: datetime | None = None) -> DataFrame:
    return winners(extract_staged_versions(inputs.read(STAGED_EVENTS), now))
