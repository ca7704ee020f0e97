"""Human-readable event listings: agendas, exports and digests."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions import ColumnOrName
from hourbook.functions.times import (
    as_utc,
    timestamp_literal,
    format_minute,
    overlaps,
    to_local,
)
from hourbook.operators.categories import (
    list_categories_for_events,
    collect_names_as_json,
    collect_names_as_text,
)
from hourbook.operators.joins import skew_aware_join, materialize_unless_small
from hourbook.operators.lookups import (
    active,
    filter_starting_between,
    filter_within_range,
)
from hourbook.operators.ordering import number_in_groups, top_per_group
from hourbook.plans.defaults import REPORT_ZONE, TODAY
from hourbook.sources.directory import read_listed_mailboxes
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Store
from hourbook.sources.tables import EVENT_FIELDS, EVENTS, MAILBOX_CALENDARS

log = logging.getLogger(__name__)

# Display placeholders for missing values.
NO_CATEGORIES = "No categories"
NO_SUBJECT = "No Subject"
NO_VALUE = "None"

START_ORDER = ("start_date", "event_id")


def events_on_day(
    spark: SparkSession, data_dir: str, *, today: date = TODAY, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return active events that start on a UTC day, with local times and categories as JSON."""
    calendar = Store.open(spark, data_dir).calendar(today, today)
    events = filter_starting_between(
        active(calendar.events), today, today + timedelta(days=1)
    )
    return (
        list_categories_for_events(events, calendar, collect_names_as_json())
        .orderBy(*START_ORDER)
        .select(
            "event_id",
            "user_email",
            "user_name",
            "subject",
            to_local("start_date", zone).alias("local_start"),
            to_local("end_date", zone).alias("local_end"),
            "description",
            "last_modified",
            "is_deleted",
            "created_at",
            "updated_at",
            "categories",
        )
    )


def events_in_year(
    spark: SparkSession, data_dir: str, *, year: int = 2023
) -> DataFrame:
    """Return events that start in a UTC year, including deleted ones, with categories as text."""
    calendar = Store.open(spark, data_dir).calendar(
        date(year, 1, 1), date(year, 12, 31)
    )
    events = filter_starting_between(
        calendar.events, date(year, 1, 1), date(year + 1, 1, 1)
    )
    return list_categories_for_events(events, calendar, collect_names_as_text())


def events_in_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2023, 1, 1),
    end: datetime = datetime(2023, 1, 31),
) -> DataFrame:
    """Return events fully contained in a time range, with their categories, and log the count."""
    store = Store.open(spark, data_dir)
    events = materialize_unless_small(
        filter_within_range(store.read(EVENTS, start), start, end).select(*EVENT_FIELDS)
    )
    count, with_categories = _get_event_count_and_categories(store, events)
    log.info("%d events lie between %s and %s", count, start, end)
    return with_categories.fillna(NO_CATEGORIES, "categories").orderBy(*START_ORDER)


def event_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2023, 1, 1),
    end: datetime = datetime(2023, 12, 31),
    zone: str = REPORT_ZONE,
    preview_length: int = 100,
) -> DataFrame:
    """Format the events within a time range for display, with a preview of each description."""
    calendar = Store.open(spark, data_dir).calendar(since=start)
    preview = F.concat(F.substring("description", 1, preview_length), F.lit("..."))
    organizer = F.coalesce("user_name", F.lit(NO_VALUE))
    events = filter_within_range(calendar.events, start, end).withColumn(
        "description_start", F.when(F.col("description") != "", preview)
    )
    return (
        list_categories_for_events(events, calendar, collect_names_as_text())
        .orderBy(*START_ORDER)
        .select(
            "event_id",
            "subject",
            _format_time_range(
                to_local("start_date", zone), to_local("end_date", zone)
            ).alias("local_time"),
            _format_time_range("start_date", "end_date").alias("utc_time"),
            F.format_string("%s (%s)", organizer, "user_email").alias("user_label"),
            F.coalesce("categories", F.lit(NO_VALUE)).alias("categories"),
            "description_start",
        )
    )


def recent_events(spark: SparkSession, data_dir: str, *, limit: int = 5) -> DataFrame:
    """Return the most recently stored events with their categories, to spot-check a sync."""
    store = Store.open(spark, data_dir)
    output_cols = (
        "event_id",
        "subject",
        "user_email",
        "start_date",
        "end_date",
        "created_at",
    )
    newest_first = (F.desc("created_at"), "event_id")
    row_number = F.row_number().over(Window.orderBy(*newest_first))
    latest_events = materialize(
        store.read(EVENTS).select(*output_cols).orderBy(*newest_first).limit(limit)
    )
    _, with_categories = _get_event_count_and_categories(store, latest_events)
    return with_categories.select(row_number.alias("place"), *output_cols, "categories")


def upcoming_events(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = as_utc(TODAY),
    horizon_days: int = 7,
    limit: int = 5,
) -> DataFrame:
    """Return up to ``limit`` ongoing or upcoming events per listed mailbox with a default calendar."""
    inputs = Store.open(spark, data_dir)
    horizon = now + timedelta(days=horizon_days)
    in_range = overlaps(timestamp_literal(now), timestamp_literal(horizon))
    events = active(inputs.read(EVENTS, until=horizon)).filter(in_range)
    with_default = (
        inputs.read(MAILBOX_CALENDARS).filter("is_default").select("user_email")
    )
    mailboxes = read_listed_mailboxes(inputs).join(
        with_default.distinct(), "user_email", "left_semi"
    )
    candidates = skew_aware_join(
        events, mailboxes, "user_email", "left_semi", spread_by="event_id"
    )
    return (
        top_per_group(candidates, ["user_email"], START_ORDER, limit)
        .fillna(NO_SUBJECT, "subject")
        .select("user_email", "place", "event_id", "subject", "start_date", "end_date")
    )


def page_events(
    spark: SparkSession, data_dir: str, *, page_size: int = 20
) -> DataFrame:
    """Paginate each mailbox's active events, ordered by start time."""
    if page_size < 1:
        raise ValueError("A page must hold at least one event")
    output_cols = ("event_id", "subject", "start_date")
    events = active(Store.open(spark, data_dir).read(EVENTS)).select(
        "user_email", *output_cols
    )
    return number_in_groups(events, ["user_email"], START_ORDER).selectExpr(
        "user_email",
        f"(row_no - 1) DIV {page_size:d} AS page_no",
        f"CAST((row_no - 1) % {page_size:d} AS int) AS position",
        *output_cols,
    )


def _get_event_count_and_categories(
    store: Store, events: DataFrame
) -> tuple[int, DataFrame]:
    """Return the event count and the events with categories, reading only their months' links."""
    count, min_start, max_start = events.agg(
        F.count("*"), F.min("start_date"), F.max("start_date")
    ).first()
    calendar = store.calendar(min_start or date.max, max_start or date.max)
    return count, list_categories_for_events(events, calendar, collect_names_as_text())


def _format_time_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.concat_ws(" to ", format_minute(start), format_minute(end))
