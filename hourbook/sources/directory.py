"""Readers for the user directory, which determines the mailboxes to sync."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.sources.store import Store
from hourbook.sources.tables import MAILBOX_CALENDARS, USER_PAGES


def read_directory_users(inputs: Store) -> DataFrame:
    """Return one row per user on each deduplicated page, skipping failed pages."""
    return (
        inputs.read(USER_PAGES)
        .dropDuplicates(["page_no"])
        .select("page_no", F.posexplode("users").alias("position", "account"))
        .filter(F.isnotnull("account"))
        .select("page_no", "position", "account.*")
        .withColumnRenamed("id", "user_id")
    )


def filter_users_with_mailbox(users: DataFrame) -> DataFrame:
    """Return the users whose email address is neither null nor empty."""
    return users.filter("mail <> ''")


def read_directory_addresses(inputs: Store) -> DataFrame:
    """Return the distinct ``mail`` values as ``user_email``, including null and empty values."""
    return (
        inputs.read(USER_PAGES)
        .selectExpr("explode(users.mail) AS user_email")
        .distinct()
    )


def read_listed_mailboxes(inputs: Store) -> DataFrame:
    """Return the addresses to sync: all directory addresses that are neither null nor empty."""
    return read_directory_addresses(inputs).filter("user_email <> ''")


def summarize_mailbox_calendars(inputs: Store) -> DataFrame:
    """Return each mailbox's calendar count and default calendar, breaking ties by lowest id."""
    default_calendar = F.min(
        F.when(F.col("is_default"), F.struct("calendar_id", "name"))
    )
    return (
        inputs.read(MAILBOX_CALENDARS)
        .groupBy("user_email")
        .agg(
            default_calendar["calendar_id"].alias("calendar_id"),
            default_calendar["name"].alias("calendar_name"),
            F.count("*").alias("calendars"),
            F.count_if("is_default").alias("default_count"),
        )
    )
