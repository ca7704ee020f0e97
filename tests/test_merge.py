from datetime import datetime

import pytest

from hourbook.operators.versions import REJECTED_STAGED
from hourbook.plans.maintenance.batches import (
    VALID_STAGED,
    apply_batch,
    validate_events,
)
from hourbook.plans.maintenance.integrity import integrity_violations
from hourbook.sources.store import Store
from hourbook.sources.tables import CATEGORIES, EVENTS, LINKS, STORED_TABLES
from tests.support import (
    BO,
    STORED_AT,
    at,
    collect_sorted_column,
    make_event,
    staged,
    stored,
    values,
    write_tables,
)

NOW = datetime(2025, 3, 1)

EXISTING_EVENTS = [
    make_event("edited", categories=["Initial", "Work"]),
    make_event("cleared", categories=["Work"]),
    make_event("revived", is_deleted=True),
    make_event("untouched", categories=["work "]),
]
BATCH = [
    staged(1, "edited", categories=["Superseded"]),
    staged(
        2,
        "edited",
        "2024-06-01 09:00",
        categories=["WORK", "new one"],
        subject=None,
        user_email=BO,
        last_modified=at("2020-01-01"),
    ),
    staged(
        3, "edited", "2025-01-15 09:00", "2025-01-15 08:00", categories=["Rejected"]
    ),
    staged(4, "cleared", categories=None),
    staged(5, "revived"),
    staged(6, "new", categories=["Work", "work", "WORK ", "NEW ONE", "Another"]),
    staged(7, None),
    staged(7, None),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("batch")
    return write_tables(data_dir, **stored(EXISTING_EVENTS), staged_events=BATCH)


@pytest.fixture(scope="module")
def merged(spark, data, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("merged"))
    apply_batch(spark, data, store_dir=store_dir, now=NOW)
    return Store.open(spark, store_dir)


def read_table_rows(store, *tables):
    return [values(store.read(table)) for table in tables]


def test_last_valid_arrival_overwrites_all_columns_except_created_at(merged):
    events = {row.event_id: row for row in merged.read(EVENTS).collect()}
    edited = events["edited"]
    assert (edited.subject, edited.user_email) == (None, BO)
    assert (edited.start_date, edited.last_modified) == (
        at("2024-06-01 09:00"),
        at("2020-01-01"),
    )
    assert (edited.created_at, edited.updated_at) == (STORED_AT, NOW)
    assert (events["new"].created_at, events["new"].updated_at) == (NOW, NOW)
    assert not events["revived"].is_deleted
    assert events["untouched"].updated_at == STORED_AT
    assert merged.read(EVENTS).count() == 5


def test_merge_preserves_category_ids_and_inserts_first_seen_spelling(merged):
    assert values(merged.read(CATEGORIES), "category_id", "name", "created_at") == [
        (10, "Initial", STORED_AT),
        (20, "Work", STORED_AT),
        (30, "work ", STORED_AT),
        (31, "Another", NOW),
        (32, "new one", NOW),
    ]


def test_merge_replaces_links_and_preserves_timestamps_of_unchanged_links(merged):
    assert values(merged.read(LINKS)) == [
        ("edited", 20, STORED_AT, STORED_AT),
        ("edited", 32, NOW, NOW),
        ("new", 20, NOW, NOW),
        ("new", 31, NOW, NOW),
        ("new", 32, NOW, NOW),
        ("untouched", 30, STORED_AT, STORED_AT),
    ]


def test_invalid_rows_are_deduplicated_and_quarantined_intact(merged):
    assert values(
        merged.read(REJECTED_STAGED), "arrival_no", "categories", "reject_reason"
    ) == [
        (3, ["Rejected"], "ends_before_start"),
        (7, [], "missing_id"),
    ]


def test_merge_preserves_event_and_link_integrity(spark, merged):
    report_df = integrity_violations(spark, merged.path).filter(
        "scope IN ('events', 'links')"
    )
    assert set(collect_sorted_column(report_df, "violations")) == {0}


def test_apply_batch_is_idempotent(spark, data, merged):
    apply_batch(spark, data, store_dir=merged.path, now=NOW)
    tables = (*STORED_TABLES, REJECTED_STAGED)
    assert read_table_rows(Store.open(spark, merged.path), *tables) == read_table_rows(
        merged, *tables
    )


def test_validation_writes_valid_and_rejected_rows_to_separate_tables(
    spark, data, store_dir
):
    validate_events(spark, data, store_dir=store_dir)
    store = Store.open(spark, store_dir)
    assert collect_sorted_column(store.read(VALID_STAGED), "arrival_no") == [
        1,
        2,
        4,
        5,
        6,
    ]
    assert collect_sorted_column(store.read(REJECTED_STAGED), "arrival_no") == [3, 7]
