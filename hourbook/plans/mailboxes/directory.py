"""Queries for directory users and their calendars."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.sources.directory import (
    summarize_mailbox_calendars,
    read_directory_users,
    read_listed_mailboxes,
    filter_users_with_mailbox,
)
from hourbook.sources.store import Store

log = logging.getLogger(__name__)

# Label placeholder for users without a display name.
NO_NAME = "No Name"


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all users from the directory pages, including those without a mailbox."""
    return read_directory_users(Store.open(spark, data_dir))


def users_with_mailbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email addresses that a sync covers, with the number of accounts sharing each."""
    return (
        filter_users_with_mailbox(read_users(spark, data_dir))
        .groupBy(F.col("mail").alias("user_email"))
        .agg(F.count_distinct("user_id").alias("accounts"))
    )


def user_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who have a mailbox, each labelled ``name (address)``, and log the count."""
    users = filter_users_with_mailbox(read_users(spark, data_dir))
    log.info("%d users have a mailbox", users.count())
    name = F.coalesce("display_name", F.lit(NO_NAME))
    return users.withColumn("label", F.format_string("%s (%s)", name, "mail"))


def default_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed mailbox with its default calendar, or nulls if it has none."""
    inputs = Store.open(spark, data_dir)
    return (
        read_listed_mailboxes(inputs)
        .join(summarize_mailbox_calendars(inputs), "user_email", "left")
        .fillna(0, ["calendars", "default_count"])
    )
