"""Validation rules that an event must pass before it is stored."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TEXT_LENGTH = 255
SHORT_TEXT_FIELDS = ("event_id", "user_email", "user_name", "subject")
TIME_FIELDS = ("start_date", "end_date", "last_modified")


def any_null(fields: Iterable[str]) -> Column:
    """Return whether any of the fields is null."""
    return F.greatest(*(F.isnull(field) for field in fields))


def has_long_text() -> Column:
    """Return whether the id, mailbox, organizer or subject is too long. Descriptions are exempt."""
    return (
        F.greatest(*(F.length(field) for field in SHORT_TEXT_FIELDS)) > MAX_TEXT_LENGTH
    )


def ends_before_start() -> Column:
    """Return whether the event ends before it starts. Zero-duration events are valid."""
    return F.col("end_date") < F.col("start_date")


def reject_reason() -> Column:
    """Return the first validation rule an event version fails, or null if it can be merged."""
    has_long_category = F.exists(
        "categories", lambda name: F.length(name) > MAX_TEXT_LENGTH
    )
    return (
        F.when(F.coalesce("event_id", F.lit("")) == "", "missing_id")
        .when(F.isnull("user_email"), "missing_mailbox")
        .when(any_null(TIME_FIELDS), "missing_time")
        .when(F.exists("categories", lambda name: name.isNull()), "null_category")
        .when(has_long_text() | has_long_category, "too_long")
        .when(ends_before_start(), "ends_before_start")
    )
