"""Checks for integrity constraints that file-based storage does not enforce."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.names import category_key
from hourbook.functions.rules import (
    MAX_TEXT_LENGTH,
    TIME_FIELDS,
    any_null,
    ends_before_start,
    has_long_text,
)
from hourbook.operators.joins import skew_aware_join
from hourbook.sources.store import Store
from hourbook.sources.tables import LINKS, STAGED_EVENTS


def integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uniqueness, not-null, check and foreign key violations in stored and staged data."""
    inputs = Store.open(spark, data_dir)
    calendar = inputs.calendar()
    event_rules = {
        "missing_value": any_null(("event_id", "user_email", *TIME_FIELDS)),
        "too_long": has_long_text(),
        "ends_before_start": ends_before_start(),
    }
    staged = inputs.read(STAGED_EVENTS).drop("description", "categories").distinct()

    categories = calendar.categories.withColumn("category_key", category_key())
    category_rules = {"too_long": F.length("name") > MAX_TEXT_LENGTH}

    known_categories = calendar.categories.selectExpr(
        "category_id", "true AS has_category"
    )
    known_events = calendar.events.selectExpr("event_id", "true AS has_event")
    links = skew_aware_join(
        calendar.links,
        known_categories.distinct(),
        "category_id",
        "left",
        spread_by="event_id",
    ).join(known_events.distinct(), "event_id", "left")
    link_rules = {
        "unknown_event": F.isnull("has_event"),
        "unknown_category": F.isnull("has_category"),
    }

    reports = (
        _count_violations(
            "events", calendar.events, "repeated_id", ["event_id"], event_rules
        ),
        _count_violations("staged", staged, "repeated_id", ["event_id"], event_rules),
        _count_violations(
            "categories", categories, "repeated_name", ["category_key"], category_rules
        ),
        _count_violations("links", links, "repeated_pair", LINKS.key, link_rules),
    )
    return reduce(DataFrame.union, reports)


def _count_violations(
    scope: str,
    df: DataFrame,
    key_rule: str,
    key_columns: Sequence[str],
    row_rules: dict[str, Column],
) -> DataFrame:
    """Count duplicate keys and violations of each row-level rule in a single pass."""
    per_key = df.groupBy(*key_columns).agg(
        F.count("*").alias("copies"),
        *(
            F.count_if(is_violation).alias(rule)
            for rule, is_violation in row_rules.items()
        ),
    )
    totals = per_key.selectExpr(
        "coalesce(sum(copies), 0) AS rows_checked",
        f"count_if(copies > 1 AND {key_columns[0]} IS NOT NULL) AS {key_rule}",
        *(f"coalesce(sum({rule}), 0) AS {rule}" for rule in row_rules),
    )
    return totals.unpivot(
        "rows_checked", [key_rule, *row_rules], "rule", "violations"
    ).select(F.lit(scope).alias("scope"), "rule", "violations", "rows_checked")
