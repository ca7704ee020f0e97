"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from hourbook.jobs import discover_jobs
from hourbook.sources import catalog
from hourbook.sources.tables import STORED_TABLES
from tests.support import (
    ANN,
    make_directory_pages,
    entry,
    executed_plans,
    page,
    session_settings,
)


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job_name):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            discover_jobs()[job_name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "events_on_day",
        "events_in_year",
        "events_in_range",
        "events_since",
        "upcoming_events",
        "free_slots",
    ],
)
def test_time_filters_are_pushed_down_to_every_event_scan(plan_of, name):
    pushed_filters = re.findall(
        r"calendar_event\.parquet.*PushedFilters: (.*), ReadSchema", plan_of(name)
    )
    assert pushed_filters and all(
        re.search(r"Than(OrEqual)?\(start_date", filters) for filters in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["day_overview", "weekly_timesheet", "daily_busy_time", "shared_meetings"]
)
def test_reports_prune_description_column(plan_of, name):
    assert "description" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "day_overview",
        "sync_stats",
        "normalize_events",
        "free_slots",
        "first_event_dates",
    ],
)
def test_plan_has_no_python_udfs_cartesian_products_or_nested_loop_joins(plan_of, name):
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan_of(name))


def test_timesheet_never_shuffles_on_mailbox_or_category_alone(plan_of):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?), \d+\)", plan_of("day_overview")
    )
    assert all(
        key.startswith("event_id") or "event_date" in key for key in shuffle_keys
    )


@pytest.mark.parametrize("name", ["sync_calendars", "normalize_events", "sync_stats"])
def test_payloads_are_read_by_one_query_and_never_shuffled(
    spark, folder, as_if_large, name
):
    data_dir = folder(
        event_pages=[page(1, 0, [entry("a")])], user_pages=make_directory_pages(ANN)
    )
    with executed_plans(spark) as plans:
        discover_jobs()[name](spark, data_dir).collect()
    (parse_plan,) = (plan for plan in plans if "payload#" in plan)
    assert parse_plan.count("from_json(") == 1 and "Exchange" not in parse_plan


def test_multiple_searches_scan_each_table_once(spark, sample_dir):
    aqe_disabled = session_settings(spark, {"spark.sql.adaptive.enabled": "false"})
    with aqe_disabled, executed_plans(spark) as plans:
        discover_jobs()["get_events"](spark, sample_dir).collect()
    scanned_tables = re.findall(r"Location: .*/(calendar_\w+)\.parquet", "".join(plans))
    assert sorted(scanned_tables) == sorted(table.name for table in STORED_TABLES)


def test_upcoming_events_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("upcoming_events"))
