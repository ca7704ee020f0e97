"""Query stored events. Time filters are range predicates, so they push down to the Parquet scan."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.names import category_key
from hourbook.functions.times import as_utc, timestamp_literal, is_within
from hourbook.operators.joins import (
    fits_broadcast,
    skew_aware_join,
    materialize_unless_small,
)
from hourbook.sources.store import Store
from hourbook.sources.tables import EVENT_FIELDS, EVENTS, Calendar


def active(events: DataFrame) -> DataFrame:
    """Filter out soft-deleted events."""
    return events.filter("is_deleted = false")


def filter_starting_between(events: DataFrame, start: date, end: date) -> DataFrame:
    """Return events that start at or after ``start`` and before ``end``, both in UTC."""
    event_start = F.col("start_date")
    return events.filter(
        (event_start >= timestamp_literal(start))
        & (event_start < timestamp_literal(end))
    )


def filter_within_range(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return events contained in an inclusive range. Raise ``ValueError`` if it is reversed."""
    return events.filter(_is_within_range(start, end))


@dataclass(frozen=True)
class EventRequest:
    """An event query by category or, if none is given, by time range, in one mailbox or all.

    Category matching ignores case and trailing spaces.
    """

    category: str | None = None
    start: datetime | None = None
    end: datetime | None = None
    mailbox: str | None = None

    def condition(self) -> Column:
        """Build the filter predicate. Category requests need each event's matched ``category_keys``."""
        if self.category:
            predicate = F.array_contains(
                "category_keys", category_key(F.lit(self.category))
            )
        elif self.start and self.end:
            predicate = _is_within_range(self.start, self.end)
        else:
            raise ValueError("A request needs a category, or both a start and an end")
        return (
            predicate
            if self.mailbox is None
            else predicate & (F.col("user_email") == self.mailbox)
        )


def run_event_requests(store: Store, requests: Mapping[str, EventRequest]) -> DataFrame:
    """Return the events for each named ``request``, including deleted ones, in one scan per table."""
    if not requests:
        raise ValueError("At least one request is needed")
    conditions = {name: request.condition() for name, request in requests.items()}
    if category_names := [
        request.category for request in requests.values() if request.category
    ]:
        calendar = store.calendar()
        events = calendar.events.join(
            _match_category_keys(calendar, category_names), "event_id", "left"
        )
    else:
        events = store.read(
            EVENTS, min(as_utc(request.start) for request in requests.values())
        )
    matched_requests = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    matched_events = events.filter(reduce(or_, conditions.values()))
    return matched_events.select(
        F.explode(matched_requests).alias("request"), *EVENT_FIELDS
    )


def _match_category_keys(calendar: Calendar, names: list[str]) -> DataFrame:
    """Return the matched ``category_keys`` for each event linked to any of the named categories."""
    categories = calendar.categories.select("category_id", category_key().alias("key"))
    matched = materialize_unless_small(
        categories.filter(
            F.col("key").isin([category_key(F.lit(name)) for name in names])
        )
    )
    links = skew_aware_join(
        calendar.links, matched, "category_id", spread_by="event_id"
    )
    keys_by_event = links.groupBy("event_id").agg(
        F.collect_set("key").alias("category_keys")
    )
    return (
        keys_by_event
        if fits_broadcast(calendar.events)
        else materialize_unless_small(keys_by_event)
    )


def _is_within_range(start: datetime, end: datetime) -> Column:
    if as_utc(end) < as_utc(start):
        raise ValueError(f"The range ends at {end}, before it starts at {start}")
    return is_within(timestamp_literal(start), timestamp_literal(end))
