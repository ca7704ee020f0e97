"""Expansion of recurring appointments into individual occurrences."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.times import to_utc
from hourbook.operators.joins import repartition_if_small
from hourbook.sources.zones import is_known_zone

FREQUENCIES = ("daily", "weekly", "monthly")


def filter_valid_series(series: DataFrame) -> DataFrame:
    """Return the series that can be expanded. Invalid series are dropped without an error."""
    return series.filter(
        F.expr(
            "local_start IS NOT NULL AND repeat_every >= 1 AND duration_minutes >= 0"
        )
        & F.col("frequency").isin(*FREQUENCIES)
        & is_known_zone(series.sparkSession, "zone_name")
    )


def occurrences(
    series: DataFrame, first_day: date | Column, last_day: date | Column
) -> DataFrame:
    """Return one row per occurrence with a local date from ``first_day`` to ``last_day``.

    Adds ``occurrence_no`` (zero-based from the series start), ``local_date``, and ``start_date``
    and ``end_date`` in UTC. Occurrences keep their local time across DST transitions; monthly ones
    are clamped to the last day of shorter months. The range of occurrence numbers is computed
    directly, so an old or unbounded series costs no more than a new one.
    """
    series_start = F.col("local_start").cast("date")
    is_monthly = F.col("frequency") == "monthly"
    step = F.expr("repeat_every * IF(frequency = 'weekly', 7L, 1L)")
    range_start = F.lit(first_day)
    range_end = F.least(F.lit(last_day), "until_date")

    def steps_until(day: Column) -> Column:
        months = F.months_between(F.trunc(day, "month"), F.trunc(series_start, "month"))
        return (
            F.when(is_monthly, months).otherwise(F.datediff(day, series_start)) / step
        )

    occurrence_numbers = F.expr("IF(_first <= _last, sequence(_first, _last), NULL)")
    exploded = (
        filter_valid_series(repartition_if_small(series, "series_id"))
        .withColumns(
            {
                "_first": F.greatest(F.ceil(steps_until(range_start)), F.lit(0)),
                "_last": F.floor(steps_until(range_end)),
                "_time_of_day": F.col("local_start")
                - series_start.cast("timestamp_ntz"),
            }
        )
        .withColumn("occurrence_no", F.explode(occurrence_numbers))
    )
    offset = (F.col("occurrence_no") * step).cast("int")
    day = F.when(is_monthly, F.add_months(series_start, offset)).otherwise(
        F.date_add(series_start, offset)
    )
    local_timestamp = F.col("local_date").cast("timestamp_ntz") + F.col("_time_of_day")
    return (
        exploded.withColumn("local_date", day)
        .filter(F.col("local_date").between(range_start, range_end))
        .withColumn("start_date", to_utc(local_timestamp, F.col("zone_name")))
        .withColumn(
            "end_date", F.expr("start_date + duration_minutes * INTERVAL 1 MINUTE")
        )
        .drop("_first", "_last", "_time_of_day")
    )
