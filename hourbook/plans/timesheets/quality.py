"""Timesheet quality checks: missing or double-counted time, rounding drift and late tagging."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions.aggregates import sum_if
from hourbook.functions.names import is_project
from hourbook.functions.times import (
    hours_between,
    is_workday,
    format_month,
    to_quarter_hours,
    workday_index_to_date,
    workday_index,
)
from hourbook.operators.categories import (
    get_category_links,
    get_project_links,
    with_tag_counts,
)
from hourbook.operators.ordering import exact_median
from hourbook.operators.timesheets import DAY_OVERVIEW, timed_events
from hourbook.plans.defaults import REPORT_ZONE
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Store
from hourbook.sources.tables import Calendar


def untagged_time(
    spark: SparkSession, data_dir: str, *, zone: str = REPORT_ZONE
) -> DataFrame:
    """Sum minutes that lack a project or activity or are double counted, per mailbox and month."""
    calendar = Store.open(spark, data_dir).calendar()
    has_project = F.col("projects") > 0
    extra_entries = F.expr("projects * greatest(activities, 1) - 1")
    return (
        with_tag_counts(timed_events(calendar.events, zone), calendar)
        .groupBy("user_email", format_month("event_date").alias("month"))
        .agg(
            F.count("*").alias("events"),
            F.sum("minutes").alias("total_minutes"),
            sum_if(~has_project, "minutes").alias("no_project_minutes"),
            sum_if(has_project & (F.col("activities") == 0), "minutes").alias(
                "no_activity_minutes"
            ),
            sum_if(has_project, F.col("minutes") * extra_entries).alias(
                "extra_minutes"
            ),
            (F.count_if(has_project) / F.count("*")).alias("coverage"),
        )
    )


def rounding_drift(
    spark: SparkSession, data_dir: str, *, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return the minutes gained or lost to quarter-hour rounding, per project and month."""
    return (
        DAY_OVERVIEW.lines(Store.open(spark, data_dir).calendar(), zone)
        .withColumn("billed", to_quarter_hours("total_minutes") * 15)
        .groupBy("project_name", format_month("event_date").alias("month"))
        .agg(
            F.count("*").alias("lines"),
            F.sum("total_minutes").alias("exact_minutes"),
            F.sum("billed").alias("billed_minutes"),
            F.expr("sum(billed - total_minutes) AS drift_minutes"),
            F.expr("count_if(total_minutes > 0 AND billed = 0) AS lost_lines"),
        )
    )


def missing_timesheet_days(
    spark: SparkSession, data_dir: str, *, zone: str = REPORT_ZONE
) -> DataFrame:
    """Find the gaps between working days on which each mailbox logged project time."""
    logged_days = (
        _get_project_events(Store.open(spark, data_dir).calendar(), zone)
        .filter(is_workday("event_date"))
        .select("user_email", workday_index("event_date").alias("day"))
        .distinct()
    )
    next_logged_day = F.lead("day").over(
        Window.partitionBy("user_email").orderBy("day")
    )
    return (
        logged_days.withColumn("following", next_logged_day)
        .filter("following > day + 1")
        .select(
            "user_email",
            workday_index_to_date(F.col("day") + 1).alias("first_missing"),
            workday_index_to_date(F.col("following") - 1).alias("last_missing"),
            F.expr("following - day - 1 AS working_days"),
        )
    )


def late_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = REPORT_ZONE,
    grace_hours: float = 24,
) -> DataFrame:
    """Summarize late-tagged events per mailbox and month.

    An event is late if its first project tag was added more than ``grace_hours`` after it ended.
    """
    calendar = Store.open(spark, data_dir).calendar()
    first_tags = (
        get_category_links(calendar, is_project())
        .groupBy("event_id")
        .agg(F.min("created_at").alias("tagged_at"))
    )
    group_keys = ["user_email", "month"]
    events = materialize(
        timed_events(calendar.events, zone)
        .join(first_tags, "event_id")
        .select(
            "user_email",
            format_month("event_date").alias("month"),
            "minutes",
            hours_between("end_date", "tagged_at").alias("delay_hours"),
        )
    )
    is_late = F.col("delay_hours") > grace_hours
    medians = exact_median(events.filter(is_late), group_keys, "delay_hours")
    return (
        events.groupBy(*group_keys)
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_late).alias("late_events"),
            sum_if(is_late, "minutes").alias("late_minutes"),
        )
        .join(
            medians.withColumnRenamed("median", "median_late_hours"), group_keys, "left"
        )
    )


def unusual_days(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = REPORT_ZONE,
    mad_threshold: float = 4,
    min_deviation_minutes: int = 60,
    min_days: int = 5,
) -> DataFrame:
    """Find outliers in each mailbox's daily project time, for review before billing.

    An outlier differs from the mailbox's median by more than ``mad_threshold`` median absolute
    deviations (MAD) and by more than ``min_deviation_minutes``. Mailboxes with fewer than
    ``min_days`` logged days are skipped.
    """
    # With one row per day, window size is bounded by the date range, not by the event count.
    mailbox_window = Window.partitionBy("user_email")
    deviation = F.abs(F.expr("day_minutes - median_minutes"))
    return (
        _get_project_events(Store.open(spark, data_dir).calendar(), zone)
        .groupBy("user_email", "event_date")
        .agg(F.sum("minutes").alias("day_minutes"))
        .withColumn("median_minutes", F.median("day_minutes").over(mailbox_window))
        .withColumns(
            {
                "spread_minutes": F.median(deviation).over(mailbox_window),
                "days": F.count("*").over(mailbox_window),
            }
        )
        .filter(F.col("days") >= min_days)
        .filter(
            (deviation > mad_threshold * F.col("spread_minutes"))
            & (deviation > min_deviation_minutes)
        )
        .withColumn(
            "direction", F.expr("IF(day_minutes > median_minutes, 'high', 'low')")
        )
        .drop("days")
    )


def _get_project_events(calendar: Calendar, zone: str) -> DataFrame:
    """Return the timed events that have at least one project, one row per event."""
    events = timed_events(calendar.events, zone)
    return events.join(get_project_links(calendar), "event_id", "left_semi")
