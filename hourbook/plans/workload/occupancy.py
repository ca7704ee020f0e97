"""Busy time, double bookings, free slots and work outside office hours."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.aggregates import sum_if
from hourbook.functions.times import (
    is_workday,
    local_date,
    local_hour_to_minute_index,
    local_hour_to_utc,
    week_start,
)
from hourbook.operators.intervals import (
    compute_daily_occupancy,
    find_overlapping_events,
    split_events_by_day,
    find_free_slots,
)
from hourbook.operators.joins import skew_aware_join
from hourbook.operators.lookups import active
from hourbook.operators.sync_windows import SyncDays
from hourbook.plans.defaults import REPORT_ZONE, TODAY
from hourbook.sources.directory import read_listed_mailboxes
from hourbook.sources.store import Store
from hourbook.sources.tables import EVENTS
from hourbook.sources.zones import with_mailbox_zone

OPENING_HOUR = 9
CLOSING_HOUR = 17


def daily_busy_time(
    spark: SparkSession, data_dir: str, *, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return busy time, with overlaps merged, and peak concurrent events per mailbox and day."""
    events = active(Store.open(spark, data_dir).read(EVENTS))
    return compute_daily_occupancy(split_events_by_day(events, zone)).withColumnRenamed(
        "local_date", "event_date"
    )


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active events that overlap others in the same mailbox, with their overlap counts."""
    return find_overlapping_events(
        active(Store.open(spark, data_dir).read(EVENTS))
    ).select("event_id", "user_email", "start_date", "end_date", "clashes", "same_time")


def free_slots(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    days: int = 28,
    min_slot_minutes: int = 30,
    opening_hour: int = OPENING_HOUR,
    closing_hour: int = CLOSING_HOUR,
) -> DataFrame:
    """Find each listed mailbox's upcoming free slots within its local office hours."""
    _validate_office_hours(opening_hour, closing_hour)
    inputs = Store.open(spark, data_dir)
    period = SyncDays.between(today, today + timedelta(days=days - 1))
    zone = F.col("zone_name")
    office_hours = {
        "opens": local_hour_to_utc("local_date", zone, opening_hour),
        "closes": local_hour_to_utc("local_date", zone, closing_hour),
    }

    def explode_workdays(df: DataFrame) -> DataFrame:
        """Explode rows into working days from ``first_day`` to ``last_day``, with office hours."""
        exploded_date = F.expr(
            "explode(IF(first_day <= last_day, sequence(first_day, last_day), NULL))"
        )
        workdays = df.withColumn("local_date", exploded_date).filter(
            is_workday("local_date")
        )
        return workdays.withColumns(office_hours)

    mailboxes = read_listed_mailboxes(inputs)
    mailbox_hours = explode_workdays(
        with_mailbox_zone(mailboxes, inputs, spread_by="user_email").withColumns(
            {"first_day": period.first, "last_day": period.last}
        )
    )
    stored = inputs.read(EVENTS, until=today + timedelta(days=days + 1))
    candidates = active(stored).filter(period.reach())
    events = skew_aware_join(
        candidates, mailboxes, "user_email", "left_semi", spread_by="event_id"
    )
    event_ranges = with_mailbox_zone(events, inputs, spread_by="event_id").withColumns(
        {
            "first_day": F.greatest(local_date("start_date", zone), period.first),
            "last_day": F.least(local_date("end_date", zone), period.last),
        }
    )
    clipped = explode_workdays(event_ranges).withColumns(
        {
            "start_date": F.greatest("start_date", "opens"),
            "end_date": F.least("end_date", "closes"),
        }
    )
    busy_intervals = clipped.filter("end_date > start_date")
    return find_free_slots(mailbox_hours, busy_intervals, min_slot_minutes).selectExpr(
        "user_email",
        "slot_start",
        "slot_end",
        "local_date",
        "(slot_end - slot_start) DIV INTERVAL 1 MINUTE AS minutes",
    )


def after_hours_load(
    spark: SparkSession,
    data_dir: str,
    *,
    opening_hour: int = OPENING_HOUR,
    closing_hour: int = CLOSING_HOUR,
) -> DataFrame:
    """Split booked minutes per mailbox and week into office hours, off hours and weekends."""
    _validate_office_hours(opening_hour, closing_hour)
    inputs = Store.open(spark, data_dir)
    events = with_mailbox_zone(
        active(inputs.read(EVENTS)), inputs, spread_by="event_id"
    )
    zone = F.col("zone_name")
    overlap_start = F.greatest(
        "first_minute", local_hour_to_minute_index("local_date", zone, opening_hour)
    )
    overlap_end = F.least(
        "end_minute", local_hour_to_minute_index("local_date", zone, closing_hour)
    )
    on_workday = is_workday("local_date")
    outside_minutes = F.expr("off_hours_minutes + weekend_minutes")
    return (
        split_events_by_day(events, zone)
        .withColumn("inside", F.greatest(overlap_end - overlap_start, F.lit(0)))
        .groupBy("user_email", week_start("local_date").alias("week_start"))
        .agg(
            sum_if(on_workday, "inside").alias("office_minutes"),
            sum_if(on_workday, F.expr("minutes - inside")).alias("off_hours_minutes"),
            sum_if(~on_workday, "minutes").alias("weekend_minutes"),
        )
        .withColumn(
            "outside_share",
            outside_minutes / (outside_minutes + F.col("office_minutes")),
        )
    )


def _validate_office_hours(opening_hour: int, closing_hour: int) -> None:
    if not 0 <= opening_hour < closing_hour <= 24:
        raise ValueError("Office hours must open and then close within one day")
