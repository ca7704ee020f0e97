"""Time reports per project."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.functions.aggregates import sum_columns
from hourbook.functions.times import format_month, quarter_hours
from hourbook.operators.categories import get_project_links
from hourbook.operators.intervals import (
    split_events_by_day,
    allocate_overlapping_minutes,
)
from hourbook.operators.lookups import active
from hourbook.operators.ordering import top_per_group
from hourbook.operators.timesheets import named_entries, project_entries
from hourbook.plans.defaults import REPORT_ZONE
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Store


def project_month_rollup(
    spark: SparkSession, data_dir: str, *, zone: str = REPORT_ZONE
) -> DataFrame:
    """Roll up hours by project, month and activity, with subtotals and a grand total."""
    # Flagging one entry per event at each rollup level turns distinct event counts into sums. The
    # entries are already partitioned by event, so the window adds no shuffle.
    event_window = Window.partitionBy("event_id").orderBy(
        "project_name", "activity_name"
    )
    entries = named_entries(Store.open(spark, data_dir).calendar(), zone).withColumns(
        {
            "month": format_month("event_date"),
            "prior": F.lag(F.struct("project_name", "activity_name")).over(
                event_window
            ),
        }
    )
    group_keys = ("project_name", "month", "activity_name")
    grouping_sets = [
        ("user_email", *group_keys[:depth]) for depth in range(len(group_keys) + 1)
    ]
    level = F.expr(
        "CASE WHEN grouping(project_name) = 1 THEN 'total' WHEN grouping(month) = 1 THEN 'project'"
        " WHEN grouping(activity_name) = 1 THEN 'month' ELSE 'activity' END"
    )
    per_mailbox = entries.groupingSets(grouping_sets, "user_email", *group_keys).agg(
        level.alias("level"),
        F.sum("minutes").alias("total_minutes"),
        F.expr(
            "count_if(NOT prior <=> struct(project_name, activity_name)) AS in_activity"
        ),
        F.expr("count_if(NOT prior.project_name <=> project_name) AS in_project"),
        F.expr("count_if(prior IS NULL) AS in_total"),
    )
    event_count = F.expr(
        "CASE level WHEN 'activity' THEN in_activity WHEN 'total' THEN in_total ELSE in_project END"
    )
    return per_mailbox.groupBy("level", *group_keys).agg(
        *sum_columns("total_minutes"),
        quarter_hours(F.sum("total_minutes")).alias("total_hours"),
        F.sum(event_count).alias("events"),
        F.count("*").alias("mailboxes"),
    )


def allocated_project_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billable hours per mailbox and project without double counting.

    Each minute is split equally among the project events that overlap it, and each event's share
    is split equally among its projects.
    """
    calendar = Store.open(spark, data_dir).calendar()
    weight = 1 / F.count("*").over(Window.partitionBy("event_id"))
    project_events = active(calendar.events).join(
        get_project_links(calendar), "event_id"
    )
    day_segments = split_events_by_day(
        project_events.withColumn("weight", weight), "UTC"
    )
    return allocate_overlapping_minutes(day_segments, by=["project_name"]).selectExpr(
        "user_email",
        "project_name",
        "booked_minutes",
        "shared_minutes / 60 AS allocated_hours",
    )


def project_burn(
    spark: SparkSession, data_dir: str, *, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return daily, cumulative and rolling 28-day minutes per project, and contributors to date."""
    first_entry_date = F.min("event_date").over(
        Window.partitionBy("project_name", "user_email")
    )
    daily_totals = (
        project_entries(Store.open(spark, data_dir).calendar(), zone)
        .groupBy("project_name", "user_email", "event_date")
        .agg(*sum_columns("minutes"))
        .withColumn("is_newcomer", F.col("event_date") == first_entry_date)
        .groupBy("project_name", "event_date")
        .agg(
            F.sum("minutes").alias("day_minutes"),
            F.count_if("is_newcomer").alias("newcomers"),
        )
    )
    project_window = Window.partitionBy("project_name").orderBy(
        F.unix_date("event_date")
    )
    return daily_totals.select(
        "project_name",
        "event_date",
        "day_minutes",
        F.sum("day_minutes").over(project_window).alias("cumulative_minutes"),
        F.sum("day_minutes")
        .over(project_window.rangeBetween(-27, 0))
        .alias("last_28_days_minutes"),
        F.sum("newcomers").over(project_window).alias("contributors_so_far"),
    )


def top_projects(
    spark: SparkSession, data_dir: str, *, zone: str = REPORT_ZONE, count: int = 3
) -> DataFrame:
    """Return each mailbox's top projects per month, with their share of its total project time."""
    group_keys = ["user_email", "month"]
    project_totals = materialize(
        project_entries(Store.open(spark, data_dir).calendar(), zone)
        .groupBy(
            "user_email", format_month("event_date").alias("month"), "project_name"
        )
        .agg(F.sum("minutes").alias("total_minutes"))
        .filter("total_minutes > 0")
    )
    monthly_totals = project_totals.groupBy(*group_keys).agg(
        F.sum("total_minutes").alias("overall")
    )
    return (
        top_per_group(
            project_totals, group_keys, [F.desc("total_minutes"), "project_name"], count
        )
        .join(monthly_totals, group_keys)
        .selectExpr(
            *group_keys,
            "place",
            "project_name",
            "total_minutes",
            "total_minutes / overall AS share",
        )
    )
