"""Schemas of the stored tables and input tables. All timestamps are in UTC."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingTableError(LookupError):
    """A required table does not exist in the job's folder."""


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def create_literal_df(
    spark: SparkSession, columns: dict[str, str], rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Build a small DataFrame. Unlike ``createDataFrame``, this needs no Python on executors."""
    rows_json = json.dumps([dict(zip(columns, row)) for row in rows])
    parsed = F.from_json(F.lit(rows_json), f"array<struct<{to_ddl(columns)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column types and primary key.

    If ``month_of`` is set, the table is partitioned by the month of that timestamp column.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    month_of: str | None = None

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return to_ddl(self.columns)


@dataclass(frozen=True)
class Calendar:
    """The three stored tables: events, categories and the links between them."""

    events: DataFrame
    categories: DataFrame
    links: DataFrame

    def by_table(self) -> dict[Table, DataFrame]:
        """Map each table definition to its DataFrame."""
        return {EVENTS: self.events, CATEGORIES: self.categories, LINKS: self.links}


def with_event_start(links: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``event_start`` to each link, falling back to its ``created_at`` if no event matches."""
    event_starts = events.selectExpr("event_id", "start_date AS event_start")
    joined = links.join(event_starts, "event_id", "left")
    return joined.withColumn("event_start", F.coalesce("event_start", "created_at"))


EVENT_FIELDS = {
    "event_id": "string",
    "user_email": "string",
    "user_name": "string",
    "subject": "string",
    "description": "string",
    "start_date": "timestamp_ntz",
    "end_date": "timestamp_ntz",
    "last_modified": "timestamp_ntz",
    "is_deleted": "boolean",
}
"""Non-audit event fields. ``user_email`` is the mailbox; ``user_name`` is the organizer."""

AUDIT_FIELDS = {"created_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}

EVENTS = Table(
    "calendar_event",
    EVENT_FIELDS | AUDIT_FIELDS,
    key=("event_id",),
    month_of="start_date",
)
CATEGORIES = Table(
    "calendar_category",
    {"category_id": "bigint", "name": "string"} | AUDIT_FIELDS,
    key=("category_id",),
)
LINKS = Table(
    "calendar_event_calendar_category",
    {"event_id": "string", "category_id": "bigint"} | AUDIT_FIELDS,
    key=("event_id", "category_id"),
)
STORED_TABLES = (EVENTS, CATEGORIES, LINKS)

DATED_LINKS = Table(
    LINKS.name,
    LINKS.columns | {"event_start": "timestamp_ntz"},
    LINKS.key,
    month_of="event_start",
)
"""Storage layout of the links: partitioned by event month so time-range queries can prune."""

FLAGGED_CATEGORIES = Table(
    CATEGORIES.name,
    CATEGORIES.columns | {"is_project": "int", "is_activity": "int"},
    CATEGORIES.key,
)
PUBLISHED_TABLES = (EVENTS, FLAGGED_CATEGORIES, LINKS)
"""The three calendar tables as exposed to SQL users through views, a catalog or a database."""

EVENT_PAGES = Table(
    "event_pages",
    {
        "run_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "user_email": "string",
        "page_no": "bigint",
        "payload": "string",
    },
    key=("run_id", "user_email", "page_no"),
)
ARCHIVED_PAGES = Table(
    "archived_pages",
    EVENT_PAGES.columns | {"reason": "string"},
    EVENT_PAGES.key,
    month_of="fetched_at",
)
PAGE_LINES = Table(
    EVENT_PAGES.name,
    EVENT_PAGES.columns | {"file": "string", "damaged_line": "string"},
    EVENT_PAGES.key,
)
"""Landed pages with their source file, including corrupt lines with no recoverable key."""

USER_PAGES = Table(
    "user_pages",
    {
        "page_no": "bigint",
        "users": "array<struct<id: string, display_name: string, mail: string,"
        " user_principal_name: string>>",
        "next_link": "string",
    },
    key=("page_no",),
)
MAILBOX_SETTINGS = Table(
    "mailbox_settings",
    {"user_email": "string", "time_zone": "string"},
    key=("user_email",),
)
MAILBOX_CALENDARS = Table(
    "mailbox_calendars",
    {
        "calendar_id": "string",
        "user_email": "string",
        "name": "string",
        "is_default": "boolean",
    },
    key=("calendar_id",),
)
ZONE_PRIMARY = Table(
    "zone_primary",
    {"windows_name": "string", "iana_name": "string"},
    key=("windows_name",),
)
ZONE_XML = Table(
    "zone_xml", {"line_no": "bigint", "fragment": "string"}, key=("line_no",)
)
STAGED_EVENTS = Table(
    "staged_events",
    {"arrival_no": "bigint", "staged_at": "timestamp_ntz"}
    | EVENT_FIELDS
    | {"categories": "array<string>"},
    key=("arrival_no",),
)
DELETION_NOTICES = Table(
    "deletion_notices",
    {"event_id": "string", "noticed_at": "timestamp_ntz"},
    key=("event_id", "noticed_at"),
)
RECURRING_SERIES = Table(
    "recurring_series",
    {
        "series_id": "string",
        "user_email": "string",
        "subject": "string",
        "local_start": "timestamp_ntz",
        "zone_name": "string",
        "duration_minutes": "int",
        "frequency": "string",
        "repeat_every": "int",
        "until_date": "date",
        "categories": "array<string>",
    },
    key=("series_id",),
)
INPUT_TABLES = (
    EVENT_PAGES,
    USER_PAGES,
    MAILBOX_SETTINGS,
    MAILBOX_CALENDARS,
    ZONE_PRIMARY,
    ZONE_XML,
    STAGED_EVENTS,
    DELETION_NOTICES,
    RECURRING_SERIES,
)
