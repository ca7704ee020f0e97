"""Match copies of the same meeting across attendees' mailboxes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.aggregates import sum_columns
from hourbook.functions.fingerprints import fingerprint, set_fingerprint
from hourbook.functions.times import minutes_between
from hourbook.operators.joins import skew_aware_join, materialize_unless_small
from hourbook.operators.lookups import active
from hourbook.sources.scratch import materialize

MEETING_FIELDS = ("user_name", "subject", "start_date", "end_date")
"""Events that match on all of these fields are copies of the same meeting."""


def find_meeting_copies(events: DataFrame) -> DataFrame:
    """Return events whose ``meeting`` fingerprint appears in at least two mailboxes.

    Only active events with an organizer, a subject and a positive duration are considered.
    """
    candidates = (
        active(events)
        .filter("user_name <> '' AND subject <> '' AND end_date > start_date")
        .withColumn("meeting", fingerprint(*MEETING_FIELDS))
    )
    shared_meetings = (
        candidates.groupBy("meeting")
        .agg((F.min("user_email") < F.max("user_email")).alias("is_shared"))
        .filter("is_shared")
        .select("meeting")
    )
    return skew_aware_join(
        candidates,
        materialize_unless_small(shared_meetings),
        "meeting",
        "left_semi",
        spread_by="event_id",
    )


def build_roster_memberships(events: DataFrame) -> DataFrame:
    """Build the shared-meeting graph as one row per ``roster`` and member ``user_email``.

    A roster is a distinct attendee set, with its size (``attendees``), number of ``meetings`` and
    total ``minutes``. The output is linear in meeting copies; attendee pairs would be quadratic.
    """
    attendance = materialize(
        find_meeting_copies(events)
        .select("meeting", "user_email", minutes_between().alias("minutes"))
        .distinct()
    )
    rosters = attendance.groupBy("meeting").agg(
        set_fingerprint(fingerprint("user_email")).alias("roster"),
        F.count("*").alias("attendees"),
    )
    return materialize(
        skew_aware_join(attendance, rosters, "meeting", spread_by="user_email")
        .groupBy("roster", "user_email", "attendees")
        .agg(F.count("*").alias("meetings"), *sum_columns("minutes"))
    )
