from datetime import date, datetime

import pytest

from hourbook.operators.versions import REJECTED_ENTRIES
from hourbook.plans.ingest.archive import archive_landed_pages
from hourbook.plans.ingest.sync import rebuild_store, sync_calendars
from hourbook.plans.timesheets.people import day_overview
from hourbook.sources.store import Store
from hourbook.sources.tables import EVENTS, INPUT_TABLES, LINKS, STORED_TABLES
from tests.support import (
    ANN,
    BO,
    at,
    collect_sorted_column,
    make_directory_pages,
    entry,
    make_event,
    append_table_file,
    page,
    stored,
    values,
)


def test_sync_rejects_reversed_date_range(spark, folder):
    with pytest.raises(ValueError, match="before it starts"):
        sync_calendars(
            spark, folder(), first_day=date(2025, 1, 2), last_day=date(2025, 1, 1)
        )


def test_sync_window_covers_full_days_in_mailbox_time_zone(spark, folder):
    entries = [
        entry("touches the start", "2025-01-14T22:00:00", "2025-01-14T23:00:00"),
        entry("runs into it", "2025-01-14T22:00:00", "2025-01-14T23:00:01"),
        entry("runs out of it", "2025-01-15T22:59:59", "2025-01-16T02:00:00"),
        entry("touches the end", "2025-01-15T23:00:00", "2025-01-16T02:00:00"),
    ]
    data_dir = folder(
        event_pages=[
            page(1, 0, entries),
            page(1, 0, [entry("unlisted")], user_email=BO),
        ],
        user_pages=make_directory_pages(ANN),
        mailbox_settings=[{"user_email": ANN, "time_zone": "W. Europe Standard Time"}],
    )
    noon = datetime(2025, 1, 15, 12)
    synced_df = sync_calendars(spark, data_dir, first_day=noon, last_day=noon)
    assert collect_sorted_column(synced_df, "event_id") == [
        "runs into it",
        "runs out of it",
    ]


def test_sync_creates_tables_and_is_idempotent(spark, tmp_path, store_dir):
    newer_entry = entry(
        "a", subject="First", lastModifiedDateTime="2025-01-10T00:00:00Z"
    )
    stale_entry = entry(
        "a",
        subject="Last",
        lastModifiedDateTime="2020-01-01",
        categories=["[PROJECT] P"],
    )
    inputs = {
        "event_pages": [
            page(1, 0, [newer_entry]),
            page(2, 0, [stale_entry, entry("b", end="2025-01-01")]),
        ],
        "user_pages": make_directory_pages(ANN),
    }
    for table in INPUT_TABLES:
        append_table_file(tmp_path / "landing", table.name, inputs.get(table.name, ()))

    snapshots = []
    tables = (*STORED_TABLES, REJECTED_ENTRIES)
    for _ in range(2):
        synced_df = sync_calendars(
            spark, str(tmp_path / "landing"), store_dir=store_dir
        )
        store = Store.open(spark, store_dir)
        partition_dirs = [store.folders[table.name] for table in (EVENTS, LINKS)]
        snapshots.append(
            [partition_dirs, *(values(store.read(table)) for table in tables)]
        )

    assert snapshots[0] == snapshots[1]
    assert values(
        synced_df, "subject", "created_at", "updated_at", "category_keys"
    ) == [("Last", at("2025-01-15 01:00"), at("2025-01-15 02:00"), "[project] p")]
    rejected_rows = values(store.read(REJECTED_ENTRIES), "event_id", "reject_reason")
    assert rejected_rows == [("b", "ends_before_start")]
    assert collect_sorted_column(day_overview(spark, store_dir), "total_hours") == [1.0]


def test_rebuild_discards_existing_rows_without_modifying_input(
    spark, folder, store_dir
):
    data_dir = folder(
        **stored([make_event("old", categories=["Old"])]),
        event_pages=[page(1, 0, [entry("new", categories=["New", "NEW"])])],
        user_pages=make_directory_pages(ANN),
    )
    categories_df = rebuild_store(spark, data_dir, store_dir=store_dir)
    assert values(categories_df) == [("new", "New", 1, 0, 0, 1, 1)]
    assert collect_sorted_column(
        Store.open(spark, store_dir).read(EVENTS), "event_id"
    ) == ["new"]
    assert collect_sorted_column(
        Store.open(spark, data_dir).read(EVENTS), "event_id"
    ) == ["old"]


def test_failed_rebuild_preserves_existing_tables(spark, folder, store_dir, tmp_path):
    store = (
        Store.open(spark, folder(**stored([make_event("old")])))
        .continued_in(store_dir)
        .create()
    )
    with pytest.raises(LookupError, match="event_pages"):
        rebuild_store(spark, str(tmp_path / "nothing"), store_dir=store_dir)
    assert Store.open(spark, store_dir) == store
    assert collect_sorted_column(store.read(EVENTS), "event_id") == ["old"]


def test_archive_moves_only_obsolete_fetches_and_is_idempotent(
    spark, folder, store_dir
):
    pages = [
        *[page(1, 0, [entry("a")])] * 2,
        page(2, 0, [entry("a"), entry("b")]),
        page(3, 0, [entry("b")]),
        page(3, 1, payload=None),
        page(4, 0, [entry("a"), entry("b", start="soon")]),
        page(5, 0, status=503),
    ]
    data_dir = folder(event_pages=pages)
    for _ in range(2):
        fetch_locations_df = archive_landed_pages(spark, data_dir, store_dir=store_dir)
        assert values(fetch_locations_df.drop("user_email", "payload_chars")) == [
            (1, "superseded", "archive", 0, 1),
            (2, "last_version", "landing", 1, 1),
            (3, "failed", "archive", 0, 2),
            (4, "latest_usable", "landing", 1, 1),
            (5, "latest", "landing", 0, 1),
        ]
