"""Timesheets per person."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.aggregates import sum_if
from hourbook.functions.times import minutes_between, quarter_hours, week_start
from hourbook.operators.categories import activity_links, get_project_links
from hourbook.operators.intervals import split_events_by_day
from hourbook.operators.lookups import active
from hourbook.operators.merge import merge_batch
from hourbook.operators.timesheets import DAY_OVERVIEW, project_entries
from hourbook.operators.versions import (
    REJECTED_STAGED,
    deduplicate_versions,
    extract_staged_versions,
)
from hourbook.plans.defaults import REPORT_ZONE, resolve_audit_time
from hourbook.sources.store import Merge, Store, again_if_overtaken
from hourbook.sources.tables import EVENTS, STAGED_EVENTS
from hourbook.sources.zones import with_mailbox_zone

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def day_overview(
    spark: SparkSession, data_dir: str, *, zone: str = REPORT_ZONE
) -> DataFrame:
    """Build the daily timesheet: quarter hours per mailbox, organizer, day, project and activity.

    Only active events with a project are included. Each counts in full for every project-activity
    pair it has, on its start date in ``zone``, so totals can exceed the elapsed time.
    """
    lines = DAY_OVERVIEW.lines(Store.open(spark, data_dir).calendar(), zone)
    return lines.select(DAY_OVERVIEW.report_columns).orderBy(
        "user_email", "event_date", "project_name", "activity_name", "user_name"
    )


def event_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timesheet duration, measured in minute boundaries crossed."""
    events = Store.open(spark, data_dir).read(EVENTS)
    return events.select(
        "event_id", "start_date", "end_date", minutes_between().alias("minutes")
    )


def attribute_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one timesheet entry per active event, project and activity (null if untagged)."""
    calendar = Store.open(spark, data_dir).calendar()
    return (
        active(calendar.events)
        .withColumn("minutes", minutes_between())
        .join(get_project_links(calendar), "event_id", "left")
        .join(activity_links(calendar), "event_id", "left")
        .select(
            "event_id",
            "project_name",
            "activity_name",
            "user_email",
            "start_date",
            "minutes",
        )
    )


def weekly_timesheet(
    spark: SparkSession, data_dir: str, *, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return weekly hours per mailbox and project, rounded per day and pivoted by weekday."""
    weekday = F.weekday("event_date")
    day_hours = {
        f"{name}_hours": quarter_hours(sum_if(weekday == index, "minutes"))
        for index, name in enumerate(WEEKDAYS)
    }
    group_keys = ("user_email", "week_start", "project_name")
    return (
        project_entries(Store.open(spark, data_dir).calendar(), zone)
        .withColumn("week_start", week_start("event_date"))
        .groupBy(*group_keys)
        .agg(
            *(hours.alias(name) for name, hours in day_hours.items()),
            F.sum("minutes").alias("week_minutes"),
        )
        .selectExpr(
            *group_keys,
            *day_hours,
            f"{' + '.join(day_hours)} AS week_hours",
            "week_minutes",
        )
    )


def local_day_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily project time in each mailbox's time zone, splitting events at midnight."""
    inputs = Store.open(spark, data_dir)
    calendar = inputs.calendar()
    events = with_mailbox_zone(active(calendar.events), inputs, spread_by="event_id")
    return (
        split_events_by_day(
            events.join(get_project_links(calendar), "event_id"), F.col("zone_name")
        )
        .groupBy("user_email", "local_date", "project_name")
        .agg(F.count("*").alias("events"), F.sum("minutes").alias("total_minutes"))
        .withColumn("total_hours", quarter_hours("total_minutes"))
    )


@again_if_overtaken
def refresh_timesheet(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    now: datetime | None = None,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Apply the staged batch, update the published timesheet and return the corrections.

    The timesheet is published first if it is missing or stale. Corrections are computed
    incrementally from the batch's events and committed with them, so a rerun produces none.
    """
    now = resolve_audit_time(now, store_dir)
    inputs = Store.open(spark, data_dir)
    store = DAY_OVERVIEW.publish(inputs.continued_in(store_dir), zone)
    batch = deduplicate_versions(
        extract_staged_versions(inputs.read(STAGED_EVENTS), now)
    )
    merged = merge_batch(store, batch.winners)
    corrections = DAY_OVERVIEW.corrections(store, merged, zone)
    store.commit(
        *merged.changes(),
        Merge.record(REJECTED_STAGED, batch.rejects),
        DAY_OVERVIEW.change(corrections, zone),
    )
    old_hours = quarter_hours(F.coalesce("old_minutes", F.lit(0)))
    return (
        corrections.withColumn(
            "new_minutes", F.expr("IF(entries > 0, total_minutes, NULL)")
        )
        .filter("NOT old_minutes <=> new_minutes")
        .select(
            *DAY_OVERVIEW.line,
            F.expr(
                "CASE WHEN old_minutes IS NULL THEN 'added' WHEN new_minutes IS NULL THEN 'removed'"
                " ELSE 'changed' END AS change"
            ),
            "old_minutes",
            "new_minutes",
            (F.col("total_hours") - old_hours).alias("hours_delta"),
        )
    )
