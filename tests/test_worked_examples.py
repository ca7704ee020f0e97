"""Test reports and writes against manually calculated expected rows."""

from datetime import date

from hourbook.plans.ingest.monitoring import mailbox_freshness
from hourbook.plans.ingest.sync import sync_to_timesheet
from hourbook.plans.lookups.listings import events_on_day
from hourbook.plans.maintenance.batches import (
    event_counts,
    replace_event_links,
    upsert_events,
)
from hourbook.plans.network.meetings import shared_meetings
from hourbook.plans.timesheets.people import weekly_timesheet
from hourbook.plans.timesheets.projects import project_burn, project_month_rollup
from hourbook.plans.timesheets.quality import late_entries, unusual_days
from hourbook.plans.workload.occupancy import after_hours_load
from hourbook.sources.store import Store
from hourbook.sources.tables import EVENTS, LINKS
from tests.support import (
    ANN,
    BO,
    CY,
    STORED_AT,
    at,
    make_directory_pages,
    entry,
    make_event,
    page,
    staged,
    stored,
    values,
)

P = "[PROJECT] P"
Q = "[PROJECT] Q"
REVIEW = "[ACTIVITY] Review"
BUILD = "[ACTIVITY] Build"
NOW = at("2025-06-01")

BATCH = {
    **stored(
        [
            make_event(event_id, categories=[P, REVIEW])
            for event_id in ("moves", "cleared", "untouched")
        ]
    ),
    "staged_events": [
        staged(
            1,
            "moves",
            "2025-03-02 09:00",
            subject=None,
            user_email=BO,
            categories=[P, Q],
        ),
        staged(2, "cleared", is_deleted=True),
        staged(3, "new", "2025-03-02 11:00", categories=[Q]),
    ],
}
EXPECTED_BATCH_LINKS = [
    ("moves", 10, STORED_AT),
    ("moves", 21, NOW),
    ("new", 21, NOW),
    ("untouched", 10, STORED_AT),
    ("untouched", 20, STORED_AT),
]


def assert_batch_is_stored(spark, store_dir):
    store = Store.open(spark, store_dir)
    columns = ("event_id", "subject", "start_date", "created_at", "updated_at")
    assert values(store.read(EVENTS), *columns) == [
        ("cleared", "Work", at("2025-01-15 09:00"), STORED_AT, NOW),
        ("moves", None, at("2025-03-02 09:00"), STORED_AT, NOW),
        ("new", "Work", at("2025-03-02 11:00"), NOW, NOW),
        ("untouched", "Work", at("2025-01-15 09:00"), STORED_AT, STORED_AT),
    ]
    assert values(store.read(LINKS).drop("updated_at")) == EXPECTED_BATCH_LINKS
    day_events_df = events_on_day(spark, store_dir, today=date(2025, 3, 2))
    assert values(day_events_df, "event_id", "categories") == [
        ("moves", '[{"name":"[PROJECT] P"},{"name":"[PROJECT] Q"}]'),
        ("new", '[{"name":"[PROJECT] Q"}]'),
    ]


def test_replacing_links_then_upserting_events_writes_both_to_new_month(
    spark, folder, store_dir
):
    data_dir = folder(**BATCH)
    replace_event_links(spark, data_dir, store_dir=store_dir, now=NOW)
    assert (
        values(Store.open(spark, store_dir).read(LINKS).drop("updated_at"))
        == EXPECTED_BATCH_LINKS
    )
    upsert_events(spark, data_dir, store_dir=store_dir, now=NOW)
    assert_batch_is_stored(spark, store_dir)


def test_event_counts(spark, folder):
    assert values(event_counts(spark, folder(**BATCH))) == [
        (None, 3, 4, 3, 1, 1),
        (ANN, 3, 3, 2, 1, 0),
        (BO, 0, 1, 1, 0, 1),
    ]


def test_sync_to_timesheet(spark, folder):
    late_entry = entry(
        "late", "2025-01-14T23:30:00", "2025-01-14T23:53:00", categories=[P, P.lower()]
    )
    data_dir = folder(
        **stored(
            [
                make_event("stored", user_name="", categories=[P]),
                make_event("late", categories=[Q]),
            ]
        ),
        event_pages=[
            page(1, 0, [late_entry]),
            page(2, 0, [late_entry, entry("no project")]),
        ],
        user_pages=make_directory_pages(ANN),
    )
    assert values(sync_to_timesheet(spark, data_dir)) == [
        (ANN, "", date(2025, 1, 15), "[project] p", None, 83, 1.5)
    ]


def test_weekly_timesheet(spark, folder):
    events = [
        make_event("sunday", "2025-01-12 10:00", categories=[P]),
        make_event("monday in Amsterdam", "2025-01-12 23:00", "2025-01-12 23:08", [P]),
        make_event(
            "tuesday", "2025-01-14 09:00", "2025-01-14 09:23", [P, REVIEW, BUILD]
        ),
    ]
    assert values(weekly_timesheet(spark, folder(**stored(events)))) == [
        (ANN, date(2025, 1, 6), P, 0, 0, 0, 0, 0, 0, 1, 1, 60),
        (ANN, date(2025, 1, 13), P, 0.25, 0.5, 0, 0, 0, 0, 0, 0.75, 31),
    ]


def test_project_month_rollup(spark, folder):
    events = [
        make_event("both activities", categories=[P, REVIEW, BUILD]),
        make_event(
            "february", "2025-01-31 23:00", "2025-01-31 23:20", [P], user_email=BO
        ),
    ]
    assert values(project_month_rollup(spark, folder(**stored(events)))) == [
        ("activity", P, "2025-01", BUILD, 60, 1, 1, 1),
        ("activity", P, "2025-01", REVIEW, 60, 1, 1, 1),
        ("activity", P, "2025-02", None, 20, 0.25, 1, 1),
        ("month", P, "2025-01", None, 120, 2, 1, 1),
        ("month", P, "2025-02", None, 20, 0.25, 1, 1),
        ("project", P, None, None, 140, 2.25, 2, 2),
        ("total", None, None, None, 140, 2.25, 2, 2),
    ]


def test_project_burn(spark, folder):
    email_by_day = {1: ANN, 28: BO, 29: ANN}
    events = [
        make_event(str(day), f"2025-01-{day:02d}", None, [P], user_email=email)
        for day, email in email_by_day.items()
    ]
    assert values(project_burn(spark, folder(**stored(events)))) == [
        (P, date(2025, 1, 1), 60, 60, 60, 1),
        (P, date(2025, 1, 28), 60, 120, 120, 2),
        (P, date(2025, 1, 29), 60, 180, 120, 2),
    ]


def test_late_entries(spark, folder):
    # All links were created at the start of 2024: 24, 25 and 48 hours after the 2023 events ended.
    start_times = [
        "2023-12-30 23:00",
        "2023-12-30 22:00",
        "2023-12-29 23:00",
        "2024-01-05 09:00",
    ]
    data_dir = folder(
        **stored([make_event(start, start, categories=[P, Q]) for start in start_times])
    )
    assert values(late_entries(spark, data_dir)) == [
        (ANN, "2023-12", 3, 2, 120, 36.5),
        (ANN, "2024-01", 1, 0, 0, None),
    ]


def test_unusual_days(spark, folder):
    end_times = ["00:10", "02:00", "02:10", "02:20", "02:30", "09:00"]
    events = [
        make_event(end, f"2025-01-1{i} 00:00", f"2025-01-1{i} {end}", [P])
        for i, end in enumerate(end_times)
    ]
    assert values(unusual_days(spark, folder(**stored(events)))) == [
        (ANN, date(2025, 1, 10), 10, 135, 15, "low"),
        (ANN, date(2025, 1, 15), 540, 135, 15, "high"),
    ]


def test_after_hours_load(spark, folder):
    events = [
        make_event("friday", "2025-01-17 16:00", "2025-01-17 17:30"),
        make_event("into monday", "2025-01-19 23:30", "2025-01-20 00:15"),
    ]
    assert values(after_hours_load(spark, folder(**stored(events)))) == [
        (ANN, date(2025, 1, 13), 60, 30, 30, 0.5),
        (ANN, date(2025, 1, 20), 0, 15, 0, 1),
    ]


def test_shared_meetings(spark, folder):
    events = [
        make_event("b", categories=[P]),
        make_event("double entry"),
        make_event("a", user_email=BO, categories=[P, Q]),
        make_event("c", user_email=CY),
        make_event("alone", user_email=CY, subject="Other"),
    ]
    assert values(shared_meetings(spark, folder(**stored(events)))) == [
        (
            "a",
            "Ann",
            "Work",
            at("2025-01-15 09:00"),
            at("2025-01-15 10:00"),
            3,
            180,
            2,
            1,
        )
    ]


def test_mailbox_freshness(spark, folder):
    pages = [
        page(1, 0, user_email=BO),
        page(5, 0),
        page(5, 0, status=503, user_email=BO),
    ]
    events = [
        make_event("a"),
        make_event("b", is_deleted=True),
        make_event("c", user_email="gone@corp.example"),
    ]
    data_dir = folder(
        **stored(events),
        event_pages=pages,
        user_pages=make_directory_pages(ANN, BO, CY),
    )
    assert values(mailbox_freshness(spark, data_dir)) == [
        (ANN, "fresh", 5, at("2025-01-15 05:00"), 0, 1),
        (BO, "stale", 1, at("2025-01-15 01:00"), 1, 0),
        (CY, "never_synced", None, None, 2, 0),
        ("gone@corp.example", "unlisted", None, None, 2, 1),
    ]
