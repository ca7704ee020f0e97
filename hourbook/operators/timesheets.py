"""Aggregation of events into timesheet lines, and incremental updates of published lines.

An event is attributed entirely to the day on which it starts, and counts in full for each of its
project-activity pairs. Minutes are summed per line before rounding.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.aggregates import sum_columns
from hourbook.functions.names import is_project
from hourbook.functions.times import local_date, minutes_between, quarter_hours
from hourbook.operators.categories import (
    activity_links,
    get_category_keys,
    get_project_activity_pairs,
    get_project_links,
)
from hourbook.operators.joins import (
    prefilter_for_join,
    filter_by_keys,
    materialize_unless_small,
)
from hourbook.operators.lookups import active
from hourbook.operators.merge import BatchMerge
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Merge, Overwrite, Store
from hourbook.sources.tables import Calendar, Table


def timed_events(events: DataFrame, zone: str) -> DataFrame:
    """Return active events with their ``minutes`` and ``event_date`` in the report time zone."""
    return active(events).withColumns(
        {"minutes": minutes_between(), "event_date": local_date("start_date", zone)}
    )


def project_entries(calendar: Calendar, zone: str) -> DataFrame:
    """Return one row per timed event and project."""
    return timed_events(calendar.events, zone).join(
        get_project_links(calendar), "event_id"
    )


def named_entries(calendar: Calendar, zone: str) -> DataFrame:
    """Return one row per timed event, project and activity (null if the event has no activity)."""
    return project_entries(calendar, zone).join(
        activity_links(calendar), "event_id", "left"
    )


def project_key_entries(calendar: Calendar, zone: str) -> DataFrame:
    """Like :func:`project_entries`, but identify projects by key rather than by exact name."""
    projects = get_category_keys(calendar, is_project(), "project_key")
    return timed_events(calendar.events, zone).join(projects, "event_id")


def keyed_entries(calendar: Calendar, zone: str) -> DataFrame:
    """Like :func:`named_entries`, but identify categories by key rather than by exact name."""
    return timed_events(calendar.events, zone).join(
        get_project_activity_pairs(calendar), "event_id"
    )


@dataclass(frozen=True)
class Timesheet:
    """A timesheet definition: the key columns of a line and the entries to aggregate."""

    name: str
    line: dict[str, str]
    entries: Callable[[Calendar, str], DataFrame]

    @property
    def report_columns(self) -> list[str]:
        """The columns exposed in reports. Stored lines also have an ``entries`` count."""
        return [*self.line, "total_minutes", "total_hours"]

    def table(self, zone: str) -> Table:
        """Return the published table. Each time zone has its own, as day boundaries differ."""
        metric_columns = {
            "entries": "bigint",
            "total_minutes": "bigint",
            "total_hours": "double",
        }
        suffix = re.sub(r"\W", "_", zone.lower().replace("+", "_plus_"))
        return Table(
            f"{self.name}_{suffix}",
            self.line | metric_columns,
            tuple(self.line),
            "event_date",
        )

    def lines(self, calendar: Calendar, zone: str) -> DataFrame:
        """Compute all lines from the stored tables."""
        return (
            self.entries(calendar, zone)
            .groupBy(*self.line)
            .agg(F.count("*").alias("entries"), F.sum("minutes").alias("total_minutes"))
            .withColumn("total_hours", quarter_hours("total_minutes"))
        )

    def publish(self, store: Store, zone: str) -> Store:
        """Write all lines to the store, unless they are already up to date with its events."""
        if store.is_current(self.table(zone)):
            return store
        return store.commit(
            Overwrite(self.table(zone), self.lines(store.calendar(), zone))
        )

    def corrections(self, store: Store, batch: BatchMerge, zone: str) -> DataFrame:
        """Return the published lines that a batch changes, with new totals and ``old_minutes``.

        Only the batch's events are processed: their old entries are subtracted and their new
        ones added. A line whose last entry was removed has zero ``entries``.
        """
        retractions, additions = (
            self.entries(snapshot, zone).selectExpr(
                *self.line, f"{sign} AS entries", f"{sign} * minutes AS total_minutes"
            )
            for snapshot, sign in ((batch.before(), -1), (batch.after(), 1))
        )
        deltas = materialize_unless_small(
            retractions.union(additions)
            .groupBy(*self.line)
            .agg(*sum_columns("entries", "total_minutes"))
            .filter("entries <> 0 OR total_minutes <> 0")
        )
        changed_keys = deltas.select(*self.line)
        published = filter_by_keys(
            prefilter_for_join(store.read(self.table(zone)), changed_keys), changed_keys
        )
        corrected = (
            published.withColumn("old_minutes", F.col("total_minutes"))
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy(*self.line)
            .agg(*sum_columns("entries", "total_minutes", "old_minutes"))
        )
        return materialize(
            corrected.withColumn("total_hours", quarter_hours("total_minutes"))
        )

    def change(self, corrections: DataFrame, zone: str) -> Merge:
        """Build the merge that applies :meth:`corrections` to the published table."""
        upserts = corrections.filter("entries > 0")
        return Merge(self.table(zone), upserts, removing=corrections.select(*self.line))


_PERSON_DAY_COLUMNS = {
    "user_email": "string",
    "user_name": "string",
    "event_date": "date",
}

DAY_OVERVIEW = Timesheet(
    "day_overview",
    _PERSON_DAY_COLUMNS | {"project_name": "string", "activity_name": "string"},
    named_entries,
)
KEYED_DAY_OVERVIEW = Timesheet(
    "keyed_day_overview",
    _PERSON_DAY_COLUMNS | {"project_key": "string", "activity_key": "string"},
    keyed_entries,
)
PROJECT_DAYS = Timesheet(
    "project_days",
    {"user_email": "string", "event_date": "date", "project_key": "string"},
    project_key_entries,
)
