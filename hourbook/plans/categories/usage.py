"""Reports on categories and their usage across events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.operators.associations import mine_association_rules
from hourbook.operators.categories import (
    get_category_links,
    list_categories_for_all_events,
    collect_names_as_json,
    collect_names_as_text,
    with_category_flags,
)
from hourbook.operators.joins import skew_aware_join
from hourbook.operators.lookups import active
from hourbook.sources.store import Store
from hourbook.sources.tables import CATEGORIES, LINKS


def classify_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each category as a project, an activity, both or neither, from markers in its name."""
    return with_category_flags(
        Store.open(spark, data_dir).read(CATEGORIES).select("category_id", "name")
    )


def event_categories(
    spark: SparkSession, data_dir: str, *, event_id: str | None = None
) -> DataFrame:
    """Return the category ids and names for one event, or for all events."""
    store = Store.open(spark, data_dir)
    links = store.read(LINKS)
    if event_id is not None:
        links = links.filter(F.col("event_id") == event_id)
    category_names = store.read(CATEGORIES).select("category_id", "name")
    named_links = skew_aware_join(
        links, category_names, "category_id", spread_by="event_id"
    )
    return named_links.select("event_id", "category_id", "name")


def categories_as_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's sorted category names as one string; null if it has none."""
    calendar = Store.open(spark, data_dir).calendar()
    return list_categories_for_all_events(calendar, collect_names_as_text()).select(
        "event_id", "categories"
    )


def categories_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's category names as a sorted JSON array of objects; null if it has none."""
    calendar = Store.open(spark, data_dir).calendar()
    return list_categories_for_all_events(calendar, collect_names_as_json()).select(
        "event_id", "categories"
    )


def used_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories linked to an event, with usage counts and first and last use."""
    calendar = Store.open(spark, data_dir).calendar()
    usage = (
        calendar.links.join(calendar.events, "event_id")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(~F.col("is_deleted")).alias("active_events"),
            F.count_distinct("user_email").alias("mailboxes"),
            F.min("start_date").alias("first_start"),
            F.max("start_date").alias("last_start"),
        )
    )
    return calendar.categories.select("category_id", "name").join(usage, "category_id")


def category_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    least_events: int = 5,
    least_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules between categories on active events, to suggest default tags."""
    calendar = Store.open(spark, data_dir).calendar()
    tags = get_category_links(calendar).join(
        active(calendar.events), "event_id", "left_semi"
    )
    baskets = tags.selectExpr("event_id AS basket", "struct(category_id, name) AS item")
    return mine_association_rules(baskets, least_events, least_confidence).selectExpr(
        "item.name AS if_name",
        "other.name AS then_name",
        "together",
        "confidence",
        "lift",
    )
