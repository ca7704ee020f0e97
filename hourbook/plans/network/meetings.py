"""Reports on time spent in shared meetings and on top collaborators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.times import minutes_between
from hourbook.operators.categories import get_project_links
from hourbook.operators.colleagues import rank_top_colleagues
from hourbook.operators.meetings import (
    MEETING_FIELDS,
    find_meeting_copies,
    build_roster_memberships,
)
from hourbook.sources.store import Store
from hourbook.sources.tables import EVENTS


def shared_meetings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize person-minutes and project tagging for each meeting shared by several mailboxes."""
    calendar = Store.open(spark, data_dir).calendar()
    return (
        find_meeting_copies(calendar.events)
        .join(get_project_links(calendar), "event_id", "left")
        .groupBy(*MEETING_FIELDS)
        .agg(
            F.min("event_id").alias("meeting_id"),
            F.count_distinct("user_email").alias("attendees"),
            F.count_distinct("project_name").alias("projects"),
            F.expr(
                "count(DISTINCT user_email) FILTER (WHERE project_name IS NOT NULL) AS tagged"
            ),
        )
        .select(
            "meeting_id",
            F.col("user_name").alias("organizer"),
            "subject",
            "start_date",
            "end_date",
            "attendees",
            (F.col("attendees") * minutes_between()).alias("person_minutes"),
            "projects",
            F.expr("attendees - tagged AS untagged_attendees"),
        )
    )


def top_collaborators(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return each mailbox's top colleagues, ranked by shared meeting minutes."""
    memberships = build_roster_memberships(Store.open(spark, data_dir).read(EVENTS))
    return rank_top_colleagues(memberships, count).selectExpr(
        "user_email",
        "place",
        "colleague_email",
        "meetings",
        "minutes AS shared_minutes",
    )
