"""Label suggestions for events that lack a project or an activity."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.text import words
from hourbook.functions.times import timestamp_literal
from hourbook.operators.categories import activity_links, get_project_links
from hourbook.operators.joins import repartition_if_small
from hourbook.operators.lookups import active
from hourbook.operators.suggestions import suggest_labels
from hourbook.plans.defaults import TRAINING_CUTOFF
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Store


def suggest_activity(
    spark: SparkSession, data_dir: str, *, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Suggest an activity for each event without one, based on organisation-wide history.

    Trains on events with exactly one activity that start before ``training_cutoff``. Later ones
    are also scored and returned with their actual activity, for evaluation.
    """
    calendar = Store.open(spark, data_dir).calendar()
    training_data, scoring_data = _split(
        calendar.events, activity_links(calendar), F.lit(""), training_cutoff
    )
    return scoring_data.join(
        suggest_labels(training_data, scoring_data), "event_id", "left"
    ).selectExpr(
        "event_id",
        "label AS actual_activity",
        "suggested AS suggested_activity",
        "confidence",
    )


def suggest_project(
    spark: SparkSession, data_dir: str, *, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Suggest a project for each event without one, chosen from its mailbox's past projects.

    Trains on events with exactly one project that start before ``training_cutoff``. Later ones
    are also scored and returned with their actual project. Mailboxes with no history are excluded.
    """
    calendar = Store.open(spark, data_dir).calendar()
    mailbox = F.col("user_email")
    training_data, scoring_data = _split(
        calendar.events, get_project_links(calendar), mailbox, training_cutoff
    )
    return scoring_data.join(
        suggest_labels(training_data, scoring_data), "event_id"
    ).selectExpr(
        "event_id",
        "scope AS user_email",
        "label AS actual_project",
        "suggested AS suggested_project",
        "confidence",
    )


def _split(
    events: DataFrame, tags: DataFrame, scope: Column, training_cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split active events into training and scoring sets, excluding those with multiple tags."""
    labels = (
        tags.toDF("event_id", "label")
        .groupBy("event_id")
        .agg(F.min("label").alias("label"), F.count("*").alias("tags"))
    )
    is_training = F.isnotnull("label") & (
        F.col("start_date") < timestamp_literal(training_cutoff)
    )
    dataset = materialize(
        repartition_if_small(active(events), "event_id")
        .join(labels, "event_id", "left")
        .filter("coalesce(tags, 0) <= 1")
        .select(
            "event_id",
            "label",
            scope.alias("scope"),
            words("subject", "description").alias("words"),
            is_training.alias("is_example"),
        )
    )
    return dataset.filter("is_example"), dataset.filter("NOT is_example")
