"""Recurring appointments."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.aggregates import sum_columns
from hourbook.functions.names import category_key, is_project
from hourbook.functions.times import quarter_hours, week_start
from hourbook.operators.recurrence import occurrences
from hourbook.plans.defaults import TODAY
from hourbook.sources.store import Store
from hourbook.sources.tables import RECURRING_SERIES


def expand_recurrences(
    spark: SparkSession, data_dir: str, *, today: date = TODAY, years: int = 5
) -> DataFrame:
    """Expand each valid series into its occurrences within ``years`` before and after ``today``."""
    series = Store.open(spark, data_dir).read(RECURRING_SERIES)
    first_day, last_day = (
        F.add_months(F.lit(today), 12 * offset) for offset in (-years, years)
    )
    return occurrences(series, first_day, last_day).select(
        "series_id", "occurrence_no", "user_email", "subject", "start_date", "end_date"
    )


def planned_series_hours(
    spark: SparkSession, data_dir: str, *, today: date = TODAY, days: int = 90
) -> DataFrame:
    """Sum planned hours from recurring appointments per week and project (null if untagged)."""
    projects = F.array_distinct(
        F.transform(F.filter("categories", is_project), category_key)
    )
    series = (
        Store.open(spark, data_dir)
        .read(RECURRING_SERIES)
        .withColumn("projects", projects)
    )
    group_keys = ("project_key", "week_start")
    return (
        occurrences(series, today, today + timedelta(days=days))
        .withColumn("project_key", F.explode_outer("projects"))
        .withColumn("week_start", week_start("local_date"))
        .groupBy(*group_keys, "series_id", "user_email")
        .agg(
            F.count("*").alias("occurrences"),
            F.sum("duration_minutes").alias("planned_minutes"),
        )
        .groupBy(*group_keys)
        .agg(
            *sum_columns("occurrences"),
            F.count("*").alias("series"),
            F.count_distinct("user_email").alias("mailboxes"),
            *sum_columns("planned_minutes"),
        )
        .withColumn("planned_hours", quarter_hours("planned_minutes"))
    )
