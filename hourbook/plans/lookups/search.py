"""Queries for stored events by time, category or ID."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.times import as_utc, timestamp_literal
from hourbook.operators.lookups import (
    EventRequest,
    active,
    run_event_requests,
    filter_within_range,
)
from hourbook.plans.defaults import EXAMPLE_REQUESTS, TODAY, TRIAL_ID_PREFIX
from hourbook.sources.store import Store
from hourbook.sources.tables import DELETION_NOTICES, EVENT_FIELDS, EVENTS


def get_events(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Mapping[str, EventRequest] = EXAMPLE_REQUESTS,
) -> DataFrame:
    """Run several named searches, each by category or time range, and combine the results."""
    return run_event_requests(Store.open(spark, data_dir), requests)


def events_by_category(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = "Billable",
    mailbox: str | None = None,
) -> DataFrame:
    """Return a category's events, optionally for one mailbox. Unknown categories return no rows."""
    requests = {category: EventRequest(category, mailbox=mailbox)}
    return run_event_requests(Store.open(spark, data_dir), requests).drop("request")


def active_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events that are not deleted."""
    return active(Store.open(spark, data_dir).read(EVENTS)).select(*EVENT_FIELDS)


def events_since(
    spark: SparkSession, data_dir: str, *, since: datetime = as_utc(TODAY)
) -> DataFrame:
    """Return all stored columns of events starting at or after ``since``, including deleted ones."""
    events = Store.open(spark, data_dir).read(EVENTS, since)
    return events.filter(F.col("start_date") >= timestamp_literal(since))


def events_by_id(
    spark: SparkSession,
    data_dir: str,
    *,
    ids_path: str | None = None,
    prefix: str = TRIAL_ID_PREFIX,
) -> DataFrame:
    """Return events whose ID is in a list of any size or starts with ``prefix``.

    The list is read from the ``event_id`` column of the Parquet files at ``ids_path``, or from
    the deletion notices by default.
    """
    inputs = Store.open(spark, data_dir)
    ids = spark.read.parquet(ids_path) if ids_path else inputs.read(DELETION_NOTICES)
    requested_ids = ids.selectExpr("event_id", "true AS by_id").distinct()
    return (
        inputs.read(EVENTS)
        .withColumn("by_prefix", F.col("event_id").startswith(prefix))
        .join(requested_ids, "event_id", "left")
        .filter("by_id OR by_prefix")
        .selectExpr(
            *EVENT_FIELDS,
            "CASE WHEN by_id AND by_prefix THEN 'both' WHEN by_id THEN 'id'"
            " ELSE 'prefix' END AS matched_by",
        )
    )


def first_event_dates(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2026, 12, 31),
    limit: int = 5,
) -> DataFrame:
    """Return the earliest UTC start dates of events within a time range, with event counts."""
    events = filter_within_range(
        Store.open(spark, data_dir).read(EVENTS, since=start), start, end
    )
    daily_counts = events.groupBy(F.to_date("start_date").alias("event_date")).agg(
        F.count("*").alias("events")
    )
    total = daily_counts.agg(F.sum("events")).scalar()
    return (
        daily_counts.withColumn("events_in_range", total)
        .orderBy("event_date")
        .limit(limit)
    )
