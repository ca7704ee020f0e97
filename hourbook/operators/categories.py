"""Enrich events with categories, projects and activities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.names import category_key, is_activity, is_project
from hourbook.operators.joins import fits_broadcast, skew_aware_join, filter_by_events
from hourbook.sources.tables import PUBLISHED_TABLES, Calendar, Table

NAME_SEPARATOR = ", "


def with_category_flags(categories_df: DataFrame) -> DataFrame:
    """Add ``is_project`` and ``is_activity`` as 0/1 flag columns."""
    return categories_df.withColumns(
        {
            "is_project": is_project().cast("int"),
            "is_activity": is_activity().cast("int"),
        }
    )


def published(calendar: Calendar) -> dict[Table, DataFrame]:
    """Return the three tables exposed to SQL users, with both flags added to categories."""
    dfs = (calendar.events, with_category_flags(calendar.categories), calendar.links)
    return {
        table: df.select(*table.columns) for table, df in zip(PUBLISHED_TABLES, dfs)
    }


def get_category_links(
    calendar: Calendar, name_filter: Column | None = None
) -> DataFrame:
    """Join each link to its category's ``name``, dropping links to unknown categories.

    ``name_filter`` is a predicate on the name, evaluated once per category rather than per link.
    """
    categories_df = (
        calendar.categories
        if name_filter is None
        else calendar.categories.filter(name_filter)
    )
    return skew_aware_join(
        calendar.links,
        _select_names_and_keys(categories_df),
        "category_id",
        spread_by="event_id",
    )


def get_project_links(calendar: Calendar) -> DataFrame:
    """Return ``event_id`` and ``project_name`` for each project link."""
    return get_category_links(calendar, is_project()).selectExpr(
        "event_id", "name AS project_name"
    )


def activity_links(calendar: Calendar) -> DataFrame:
    """Return ``event_id`` and ``activity_name`` for each activity link."""
    activities_df = get_category_links(calendar, is_activity())
    return activities_df.selectExpr("event_id", "name AS activity_name")


def get_category_keys(
    calendar: Calendar, name_filter: Column, output_col: str
) -> DataFrame:
    """Return each event's distinct category keys, deduplicating spelling variants of a name."""
    # One shuffle on event_id serves both the deduplication and the downstream join to events.
    links_df = get_category_links(calendar, name_filter).repartition("event_id")
    return links_df.select(
        "event_id", F.col("category_key").alias(output_col)
    ).distinct()


def get_project_activity_pairs(calendar: Calendar) -> DataFrame:
    """Return each event's distinct (``project_key``, ``activity_key``) pairs.

    ``activity_key`` is null if the event has no activity. Events without a project are dropped.
    """
    links_df = get_category_links(calendar, is_project() | is_activity()).repartition(
        "event_id"
    )
    keys_df = links_df.groupBy("event_id").agg(
        F.collect_set(F.when(is_project(), F.col("category_key"))).alias("project_key"),
        F.collect_set(F.when(is_activity(), F.col("category_key"))).alias(
            "activity_key"
        ),
    )
    projects_df = keys_df.withColumn("project_key", F.explode("project_key"))
    return projects_df.withColumn("activity_key", F.explode_outer("activity_key"))


def with_tag_counts(events_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``projects`` and ``activities`` count columns to each event."""
    flags_df = with_category_flags(calendar.categories).select(
        "category_id", "is_project", "is_activity"
    )
    tags_df = flags_df.filter("is_project + is_activity > 0")
    counts_df = (
        skew_aware_join(calendar.links, tags_df, "category_id", spread_by="event_id")
        .groupBy("event_id")
        .agg(
            F.sum("is_project").alias("projects"),
            F.sum("is_activity").alias("activities"),
        )
    )
    return events_df.join(counts_df, "event_id", "left").fillna(
        0, ["projects", "activities"]
    )


def filter_events_without_project(
    events_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return events that have no project link and are therefore excluded from the timesheet."""
    return events_df.join(get_project_links(calendar), "event_id", "left_anti")


def collect_names_as_text() -> Column:
    """Aggregate names into a comma-separated ``categories`` string, sorted by code point."""
    names = F.sort_array(F.collect_list("name"))
    return F.array_join(names, NAME_SEPARATOR).alias("categories")


def collect_names_as_json() -> Column:
    """Aggregate names into ``categories`` as JSON (``[{"name":...}]``), sorted by code point."""
    return F.to_json(F.sort_array(F.collect_list(F.struct("name")))).alias("categories")


def collect_keys_as_text() -> Column:
    """Aggregate distinct category keys into a sorted, comma-separated ``category_keys`` string."""
    keys = F.sort_array(F.collect_set("category_key"))
    return F.array_join(keys, NAME_SEPARATOR).alias("category_keys")


def list_categories_for_all_events(calendar: Calendar, agg_expr: Column) -> DataFrame:
    """Return every event with its categories aggregated by ``agg_expr`` (null if it has none)."""
    links_df = calendar.links
    categories_df = _select_names_and_keys(calendar.categories)
    if fits_broadcast(categories_df) and not fits_broadcast(links_df):
        # Repartition before the join so no task sorts an entire file of links with names attached.
        links_df = links_df.repartition("event_id")
    category_links_df = skew_aware_join(
        links_df, categories_df, "category_id", spread_by="event_id"
    )
    return _join_category_listing(calendar.events, category_links_df, agg_expr)


def list_categories_for_events(
    events_df: DataFrame, calendar: Calendar, agg_expr: Column
) -> DataFrame:
    """Like :func:`list_categories_for_all_events`, but aggregate only the given events' links."""
    return _join_category_listing(
        events_df, filter_by_events(get_category_links(calendar), events_df), agg_expr
    )


def _select_names_and_keys(categories_df: DataFrame) -> DataFrame:
    return categories_df.select(
        "category_id", "name", category_key().alias("category_key")
    )


def _join_category_listing(
    events_df: DataFrame, category_links_df: DataFrame, agg_expr: Column
) -> DataFrame:
    # Aggregate links before the join to avoid duplicating or grouping by event descriptions.
    return events_df.join(
        category_links_df.groupBy("event_id").agg(agg_expr), "event_id", "left"
    )
