"""Tests for the shuffle and write cost of small batches against tables too large to broadcast."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from hourbook.jobs import discover_jobs
from hourbook.operators import joins
from hourbook.operators.categories import (
    list_categories_for_all_events,
    collect_names_as_text,
)
from hourbook.operators.timesheets import PROJECT_DAYS, keyed_entries
from hourbook.sources.pages import decode
from hourbook.sources.store import Merge, Store
from hourbook.sources.tables import EVENTS
from tests.support import (
    ANN,
    at,
    get_shuffle_bytes_by_stage,
    collect_sorted_column,
    make_directory_pages,
    entry,
    make_event,
    executed_plans,
    page,
    get_rows_written_by_stage,
    session_settings,
    staged,
    stored,
    values,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

STORED_EVENT_COUNT = 10_000
TEXT_COUNT = 100

# Expected rows written per stored event. The first merge sorts and writes the event and its link,
# and joins them to get the link's month. A timesheet looks up the link's project and joins links
# to events again. Activities and distinct keys each require another pass over the links.
FIRST_MERGE = 6
TIMESHEET = 3
ACTIVITIES = 1
KEYS = 1


def make_incompressible_text(seed):
    """Return a long random description that shuffle compression cannot shrink."""
    return Random(seed).randbytes(4000).hex()


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("volume"),
        **stored(
            [
                make_event(f"e{n}", categories=["[PROJECT] A"])
                for n in range(STORED_EVENT_COUNT)
            ]
        ),
        staged_events=[staged(1, "e1", categories=["[PROJECT] B"]), staged(2, "new")],
        event_pages=[
            page(1, 0, [entry("e1", categories=["[PROJECT] B"]), entry("new")])
        ],
        user_pages=make_directory_pages(ANN),
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_has_no_false_negatives_at_any_fill_ratio(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    df = spark.range(600).selectExpr(
        "id % 300 AS a", "nullif(string(id % 3), '0') AS b"
    )
    keys_df = df.filter("a % 10 = 0").selectExpr("b", "int(a) AS a")
    candidates_df, unmatched_df = joins.split_by_bloom_filter(df, keys_df)
    assert values(candidates_df.union(unmatched_df)) == values(df)
    assert (
        joins.filter_by_keys(unmatched_df, keys_df).isEmpty()
        and not unmatched_df.isEmpty()
    )


def test_project_keys_are_shuffled_once_when_joined_to_events(spark, data):
    rows_before = get_rows_written_by_stage(spark)
    timesheet_df = PROJECT_DAYS.lines(Store.open(spark, data).calendar(), "UTC")
    assert collect_sorted_column(timesheet_df, "total_minutes") == [
        60 * STORED_EVENT_COUNT
    ]
    assert (get_rows_written_by_stage(spark) - rows_before).total() < (
        TIMESHEET + 0.5
    ) * STORED_EVENT_COUNT


def test_first_merge_copies_base_table_without_shuffle(spark, data, store_dir):
    store = Store.open(spark, data).continued_in(store_dir)
    updates_df = store.read(EVENTS).filter("event_id = 'e1'")
    updates_df = updates_df.withColumn(
        "start_date", F.expr("start_date + INTERVAL 31 DAYS")
    )
    rows_before = get_rows_written_by_stage(spark)
    merged_store = store.commit(Merge(EVENTS, updates_df))
    assert (
        get_rows_written_by_stage(spark) - rows_before
    ).total() < 1.1 * STORED_EVENT_COUNT
    assert collect_sorted_column(
        merged_store.read(EVENTS, since=at("2025-02-01")), "event_id"
    ) == ["e1"]
    assert merged_store.read(EVENTS).count() == STORED_EVENT_COUNT


def test_keyed_entries_adds_projects_and_activities_in_single_join(spark, folder):
    names = ["[PROJECT] A", "[project] a ", "[PROJECT] [ACTIVITY] B", "[ACTIVITY] C"]
    names_by_event = {"all": names, "project": names[:2], "activity": names[3:]}
    data_dir = folder(
        **stored(
            [
                make_event(event_id, categories=categories)
                for event_id, categories in names_by_event.items()
            ]
        )
    )
    entries_df = keyed_entries(Store.open(spark, data_dir).calendar(), "UTC")
    assert values(entries_df, "event_id", "project_key", "activity_key") == [
        ("all", "[project] [activity] b", "[activity] c"),
        ("all", "[project] [activity] b", "[project] [activity] b"),
        ("all", "[project] a", "[activity] c"),
        ("all", "[project] a", "[project] [activity] b"),
        ("project", "[project] a", None),
    ]
    assert (
        entries_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Join [event_id")
        == 1
    )


@pytest.mark.parametrize("words", [1, 1000])
def test_merge_does_not_shuffle_full_rows_for_deletes(
    spark, folder, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    rows = [
        make_event(f"e{n}", description=make_incompressible_text(n))
        for n in range(TEXT_COUNT)
    ]
    events_df = Store.open(
        spark, folder(**stored([*rows, rows[0], make_event(None)]))
    ).read(EVENTS)
    deletes_df = events_df.filter("event_id NOT LIKE '%0'").select(
        "event_id", "start_date"
    )
    bytes_before = get_shuffle_bytes_by_stage(spark)
    remaining_rows = values(
        Merge(EVENTS, events_df.limit(0), removing=deletes_df).applied_to(events_df)
    )
    assert (
        get_shuffle_bytes_by_stage(spark) - bytes_before
    ).total() < 0.3 * TEXT_COUNT * len(make_incompressible_text(0))
    assert remaining_rows == values(
        events_df.filter("event_id IS NULL OR event_id LIKE '%0'")
    )


def test_backfill_report_does_not_shuffle_unchanged_events(spark, data):
    report_df = discover_jobs()["backfill_sync"](spark, data)
    rows_before = get_rows_written_by_stage(spark)
    assert values(report_df, "event_id", "action") == [
        ("e1", "updated"),
        ("new", "inserted"),
    ]
    assert (
        get_rows_written_by_stage(spark) - rows_before
    ).total() < 0.1 * STORED_EVENT_COUNT


def test_large_link_table_is_shuffled_without_category_names(spark, data):
    calendar = Store.open(spark, data).calendar()
    broadcast_categories_only = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}
    )
    with broadcast_categories_only, executed_plans(spark) as plans:
        result_df = list_categories_for_all_events(calendar, collect_names_as_text())
        assert (
            collect_sorted_column(result_df, "categories")
            == ["[PROJECT] A"] * STORED_EVENT_COUNT
        )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    assert set(re.findall(r"(\w+)#", "".join(shuffle_inputs))) == {
        "event_id",
        "category_id",
    }
