"""Organisational structure inferred from calendar data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.aggregates import sum_columns
from hourbook.operators.categories import get_project_links
from hourbook.operators.colleagues import count_colleagues
from hourbook.operators.components import connected_components
from hourbook.operators.joins import skew_aware_join
from hourbook.operators.lookups import active
from hourbook.operators.meetings import build_roster_memberships
from hourbook.operators.propagation import page_rank, propagate_labels
from hourbook.operators.similarity import find_similar_sets
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Store
from hourbook.sources.tables import EVENTS


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each mailbox to its connected component in the shared-meeting graph."""
    events = Store.open(spark, data_dir).read(EVENTS)
    memberships = build_roster_memberships(events).withColumnRenamed("user_email", "a")
    # Linking attendees to one hub per roster gives the same components as linking all pairs.
    hubs = memberships.groupBy("roster").agg(F.min("a").alias("b"))
    components = connected_components(
        skew_aware_join(memberships, hubs, "roster", spread_by="a")
    )
    labels = components.selectExpr("node AS user_email", "component AS label")
    return _with_group_name_and_size(events, labels, "group")


def meeting_communities(
    spark: SparkSession, data_dir: str, *, most_passes: int = 200
) -> DataFrame:
    """Detect teams by label propagation and return each mailbox's team and own meeting load.

    A team is a set of mailboxes that meet each other more than they meet anybody else, identified
    by its lowest email address. A mailbox with no shared meetings forms its own team. Join on
    ``user_email`` to report any timesheet per team. Raises an error if the labels do not converge
    within ``most_passes`` iterations.
    """
    events = Store.open(spark, data_dir).read(EVENTS)
    memberships = build_roster_memberships(events)
    meeting_load = memberships.groupBy("user_email").agg(
        *sum_columns("meetings"), (F.sum("minutes") / 60).alias("meeting_hours")
    )
    teams = _with_group_name_and_size(
        events, propagate_labels(memberships, most_passes), "team"
    )
    return teams.join(meeting_load, "user_email", "left").fillna(0)


def mailbox_influence(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Rank mailboxes by weighted PageRank in the shared-meeting graph."""
    memberships = build_roster_memberships(Store.open(spark, data_dir).read(EVENTS))
    return count_colleagues(memberships).join(
        page_rank(memberships, damping, tolerance), "user_email"
    )


def similar_mailboxes(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.6, min_projects: int = 3
) -> DataFrame:
    """Find all mailbox pairs with similar project sets, whose owners could cover for each other."""
    calendar = Store.open(spark, data_dir).calendar()
    project_events = active(calendar.events).join(
        get_project_links(calendar), "event_id"
    )
    mailbox_projects = project_events.selectExpr(
        "user_email AS owner", "project_name AS item"
    )
    return find_similar_sets(mailbox_projects, threshold, min_projects).toDF(
        "email_a", "email_b", "shared_projects", "similarity"
    )


def _with_group_name_and_size(
    events: DataFrame, labels: DataFrame, prefix: str
) -> DataFrame:
    """Return each mailbox with its group's id (the lowest email address) and size.

    A mailbox without a label forms its own group.
    """
    members = materialize(
        events.select("user_email")
        .distinct()
        .join(labels, "user_email", "left")
        .selectExpr("user_email", "coalesce(label, user_email) AS label")
    )
    groups = members.groupBy("label").agg(
        F.min("user_email").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return skew_aware_join(members, groups, "label", spread_by="user_email").drop(
        "label"
    )
