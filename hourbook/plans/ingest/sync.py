"""End-to-end ingestion as a single batch job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.names import category_key
from hourbook.operators.categories import (
    collect_keys_as_text,
    list_categories_for_all_events,
    with_category_flags,
)
from hourbook.operators.intake import take_in
from hourbook.operators.merge import merge_batch, drop_noop_changes
from hourbook.operators.sync_windows import SyncDays
from hourbook.operators.timesheets import KEYED_DAY_OVERVIEW
from hourbook.plans.defaults import FIRST_SYNC_DAY, LAST_SYNC_DAY, REPORT_ZONE
from hourbook.sources.store import Store, again_if_overtaken
from hourbook.sources.tables import PAGE_LINES, STORED_TABLES


@again_if_overtaken
def sync_calendars(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    first_day: date = FIRST_SYNC_DAY,
    last_day: date = LAST_SYNC_DAY,
) -> DataFrame:
    """Merge the landed pages of all listed mailboxes into the store and return its events.

    Ingests events that overlap the date range in their mailbox's time zone. Failed fetches are
    discarded, invalid events go to ``rejected_page_entries``, and the last record received for
    each ID is kept. The job is idempotent, even after an interrupted run.
    """
    sync_days = SyncDays.between(first_day, last_day)
    inputs = Store.open(spark, data_dir)
    store = inputs.continued_in(store_dir).create(*STORED_TABLES)
    return list_categories_for_all_events(
        _sync(inputs, store, sync_days).calendar(), collect_keys_as_text()
    )


@again_if_overtaken
def sync_to_timesheet(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    first_day: date = FIRST_SYNC_DAY,
    last_day: date = LAST_SYNC_DAY,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Sync calendars, then write the resulting daily timesheet to the store and return it."""
    sync_days = SyncDays.between(first_day, last_day)
    inputs = Store.open(spark, data_dir)
    store = inputs.continued_in(store_dir).create(*STORED_TABLES)
    store = KEYED_DAY_OVERVIEW.publish(_sync(inputs, store, sync_days), zone)
    return store.read(KEYED_DAY_OVERVIEW.table(zone)).select(
        KEYED_DAY_OVERVIEW.report_columns
    )


@again_if_overtaken
def rebuild_store(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    first_day: date = FIRST_SYNC_DAY,
    last_day: date = LAST_SYNC_DAY,
) -> DataFrame:
    """Drop the store's tables, rebuild them from the landed pages only, and return the categories.

    Ledgers, logs and timesheets are dropped too. Both steps are committed atomically, so a
    failed rebuild leaves the store unchanged.
    """
    sync_days = SyncDays.between(first_day, last_day)
    inputs = Store.open(spark, data_dir)
    calendar = _sync(
        inputs, inputs.continued_in(store_dir).emptied(), sync_days
    ).calendar()
    category_usage = (
        calendar.links.join(calendar.events, "event_id")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_email").alias("mailboxes"),
        )
    )
    return (
        with_category_flags(calendar.categories)
        .join(category_usage, "category_id")
        .select(
            category_key().alias("category_key"),
            "name",
            "category_id",
            "is_project",
            "is_activity",
            "events",
            "mailboxes",
        )
    )


def _sync(inputs: Store, store: Store, sync_days: SyncDays) -> Store:
    batch = take_in(inputs.read(PAGE_LINES), inputs, sync_days)
    changes = drop_noop_changes(store, merge_batch(store, batch.versions.winners))
    return store.commit(*changes, *batch.set_aside())
