"""Interval operators for splitting events by day and measuring overlaps.

Overlaps are found with a sweep line over start and end times, avoiding a self-join. Sweeps run per
mailbox and day over pre-aggregated boundaries, so even the busiest mailbox spans many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.functions.aggregates import preceding_rows_window, sum_if, sum_columns
from hourbook.functions.times import (
    Zone,
    local_hour_to_minute_index,
    minute_index_to_date,
    minute_index,
)
from hourbook.operators.joins import skew_aware_join
from hourbook.operators.ordering import with_running_sums
from hourbook.sources.scratch import materialize

MAILBOX_DAY_KEY = ("user_email", "local_date")


def split_events_by_day(events: DataFrame, zone: Zone) -> DataFrame:
    """Split events at local midnight, preserving their total duration in whole minutes.

    Each output interval covers minute indexes ``[first_minute, end_minute)`` on ``local_date``
    and has duration ``minutes``. Events that cover no whole minute are dropped.
    """
    spans = (
        events.withColumns(
            {"_start": minute_index("start_date"), "_end": minute_index("end_date")}
        )
        .withColumn("_first_day", minute_index_to_date("_start", zone))
        .withColumn("_last_day", minute_index_to_date(F.col("_end") - 1, zone))
    )
    day = F.col("local_date")

    def clamp_midnight(local_date: Column) -> Column:
        return F.least(
            F.greatest(local_hour_to_minute_index(local_date, zone), "_start"), "_end"
        )

    first_minute = F.when(day > F.col("_first_day"), clamp_midnight(day)).otherwise(
        F.col("_start")
    )
    end_minute = F.when(
        day < F.col("_last_day"), clamp_midnight(F.date_add(day, 1))
    ).otherwise(F.col("_end"))
    days = F.expr("explode(sequence(_first_day, greatest(_first_day, _last_day)))")
    return (
        spans.withColumn("local_date", days)
        .withColumns({"first_minute": first_minute, "end_minute": end_minute})
        .withColumn("minutes", F.expr("end_minute - first_minute"))
        .filter("minutes > 0")
        .drop("_start", "_end", "_first_day", "_last_day")
    )


def compute_daily_occupancy(intervals: DataFrame) -> DataFrame:
    """Compute booked and busy minutes, peak concurrency and the longest block per mailbox and day."""
    day_window = Window.partitionBy(*MAILBOX_DAY_KEY).orderBy("minute")
    deltas = (
        _explode_boundaries(intervals)
        .groupBy(*MAILBOX_DAY_KEY, "minute")
        .agg(*sum_columns("step"))
    )
    busy_blocks = (
        _build_segments(deltas)
        .withColumn("block", F.count_if(F.col("running") == 0).over(day_window))
        .filter("running > 0")
        .groupBy(*MAILBOX_DAY_KEY, "block")
        .agg(
            F.sum(F.expr("running * length")).alias("booked"),
            F.sum("length").alias("length"),
            F.max("running").alias("peak"),
        )
    )
    return busy_blocks.groupBy(*MAILBOX_DAY_KEY).agg(
        F.sum("booked").alias("booked_minutes"),
        F.sum("length").alias("busy_minutes"),
        F.max("peak").alias("peak_events"),
        F.max("length").alias("longest_block_minutes"),
    )


def allocate_overlapping_minutes(
    weighted_intervals: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Allocate each minute equally among the intervals that cover it and sum the allocations.

    ``weighted_intervals`` has one row per interval and ``by`` value, with each interval's
    ``weight`` summing to 1. Returns ``booked_minutes`` and ``shared_minutes`` per mailbox and ``by``.
    """
    minute_keys = [*MAILBOX_DAY_KEY, "minute"]
    boundaries = materialize(
        _explode_boundaries(weighted_intervals)
        .groupBy(*minute_keys, *by)
        .agg(
            F.expr("sum(step * weight) AS weight"),
            sum_if(F.col("step") > 0, "minutes").alias("booked_minutes"),
        )
    )
    deltas = boundaries.groupBy(*minute_keys).agg(F.expr("round(sum(weight)) AS step"))
    # The prefix sum grows by 1/n per minute while n intervals overlap. An interval's allocation
    # is the prefix sum at its end minus the prefix sum at its start.
    prefix_sum = F.sum(F.try_divide("length", "running")).over(
        preceding_rows_window(MAILBOX_DAY_KEY, "minute")
    )
    cumulative = _build_segments(deltas).select(
        *minute_keys, F.coalesce(prefix_sum, F.lit(0.0)).alias("reading")
    )
    return (
        boundaries.join(cumulative, minute_keys)
        .groupBy("user_email", *by)
        .agg(
            *sum_columns("booked_minutes"),
            F.expr("-sum(weight * reading) AS shared_minutes"),
        )
    )


def find_overlapping_events(events: DataFrame) -> DataFrame:
    """Return events that overlap others in their mailbox, with ``clashes`` and ``same_time`` counts.

    An event overlaps every other event that starts before it ends, except those that end by its
    start. Both terms are running counts, so the cost does not grow with the number of overlaps.
    """
    slot_keys = ["user_email", "start_date", "end_date"]
    events = events.filter("end_date > start_date")
    boundaries = (
        events.groupBy(*slot_keys)
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            *slot_keys,
            "stack(2, start_date, true, copies, 0L, end_date, false, 0L, copies)"
            " AS (moment, is_start, starts, ends)",
        )
        .withColumn("hour", F.floor(minute_index("moment") / 60))
    )
    # Ends sort before starts at the same timestamp, so back-to-back events do not overlap.
    cumulative = with_running_sums(
        boundaries, ["user_email"], "hour", ["moment", "is_start"], ["starts", "ends"]
    )
    counts = cumulative.groupBy(*slot_keys).agg(
        F.expr("sum(IF(is_start, -ends_so_far, starts_so_far)) - 1 AS clashes"),
        F.expr("sum(starts) - 1 AS same_time"),
    )
    return skew_aware_join(
        events,
        materialize(counts.filter("clashes > 0")),
        slot_keys,
        spread_by="event_id",
    )


def find_free_slots(
    working_hours: DataFrame, busy_intervals: DataFrame, min_minutes: int
) -> DataFrame:
    """Find gaps of at least ``min_minutes`` between ``busy_intervals`` within ``working_hours``.

    Both inputs have ``user_email`` and ``local_date``. Working hours run from ``opens`` to
    ``closes``; busy intervals run from ``start_date`` to ``end_date`` and must lie within them.
    Returns each gap's ``slot_start`` and ``slot_end``.
    """
    # A qualifying gap cannot fit between two starts in one bucket of min_minutes, so each bucket
    # can be merged into a single busy interval before sorting.
    bucket = F.floor(minute_index("start_date") / min_minutes)
    merged_intervals = (
        busy_intervals.groupBy(*MAILBOX_DAY_KEY, bucket.alias("cell"))
        .agg(
            F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
        )
        .drop("cell")
    )
    bounds = working_hours.selectExpr(
        *MAILBOX_DAY_KEY,
        "stack(2, opens, opens, closes, closes) AS (start_date, end_date)",
    )
    preceding_window = preceding_rows_window(MAILBOX_DAY_KEY, "start_date", "end_date")
    return (
        merged_intervals.unionByName(bounds)
        .select(
            *MAILBOX_DAY_KEY,
            F.max("end_date").over(preceding_window).alias("slot_start"),
            F.col("start_date").alias("slot_end"),
        )
        .filter(f"slot_end - slot_start >= INTERVAL {min_minutes:d} MINUTES")
    )


def _explode_boundaries(intervals: DataFrame) -> DataFrame:
    """Emit two rows per interval: ``step`` 1 at its start ``minute`` and -1 at its end."""
    return intervals.selectExpr(
        "*", "stack(2, first_minute, 1, end_minute, -1) AS (minute, step)"
    )


def _build_segments(deltas: DataFrame) -> DataFrame:
    """Split each mailbox's day at event boundaries, given the net ``step`` at each boundary.

    A segment starts at ``minute``, lasts ``length`` minutes and has ``running`` concurrent events.
    A day has at most one segment per minute, regardless of its event count.
    """
    day_window = Window.partitionBy(*MAILBOX_DAY_KEY).orderBy("minute")
    length = F.lead("minute").over(day_window) - F.col("minute")
    return deltas.withColumns(
        {"running": F.sum("step").over(day_window), "length": length}
    )
