"""Tests for parsing landed pages. Malformed payloads are synthetic and intentionally corrupted."""

import json

from hourbook.plans.ingest.entries import normalize_events, read_calendar_events
from hourbook.plans.ingest.monitoring import fetch_changes, fetch_outcomes, sync_stats
from tests.support import (
    ANN,
    BO,
    CY,
    at,
    collect_sorted_column,
    make_directory_pages,
    entry,
    page,
    values,
)

VALID_PAGE_JSON = '{"responses":[{"status":200,"body":{"value":[{"id":"a"}]}}]}'


def test_usable_page_requires_valid_json_and_first_status_200(spark, folder):
    usable_by_payload = {
        VALID_PAGE_JSON: True,
        f" {VALID_PAGE_JSON}\n": True,
        '{"responses":[{"status":200}]}': True,
        '{"responses":[{"status":200,"body":{}},{"status":503,"body":"busy"}]}': True,
        '{"responses":[{"status":503},{"status":200}]}': False,
        '{"responses":[]}': False,
        VALID_PAGE_JSON[:-1]: False,
        VALID_PAGE_JSON[:40]: False,
        VALID_PAGE_JSON + "}": False,
        VALID_PAGE_JSON + " trailing": False,
        VALID_PAGE_JSON + VALID_PAGE_JSON: False,
        f"{VALID_PAGE_JSON},{VALID_PAGE_JSON}": False,
        VALID_PAGE_JSON + "]}": False,
        VALID_PAGE_JSON + ',"x":1': False,
        VALID_PAGE_JSON + ',"whole":true}junk': False,
        '{"responses":[{"status":503}]},"page":' + VALID_PAGE_JSON: False,
        VALID_PAGE_JSON.replace("200", "200.7"): False,
        VALID_PAGE_JSON.replace("200", '"200"'): False,
        f"[{VALID_PAGE_JSON}]": False,
        VALID_PAGE_JSON.replace('"', "'"): False,
        "null": False,
        "": False,
        None: False,
    }
    pages = [
        page(run_id, 0, payload=payload)
        for run_id, payload in enumerate(usable_by_payload)
    ]
    outcomes_df = fetch_outcomes(spark, folder(event_pages=pages))
    assert values(outcomes_df, "run_id", "usable") == list(
        enumerate(usable_by_payload.values())
    )


def test_malformed_entry_does_not_affect_other_entries(spark, folder):
    entries = [
        entry("a"),
        5,
        entry("b", categories="x", body=[1]),
        None,
        {"id": "c", "start": 1},
    ]
    events_df = normalize_events(spark, folder(event_pages=[page(1, 0, entries)]))
    assert values(events_df, "position", "event_id", "reject_reason") == [
        (0, "a", None),
        (1, None, "missing_id"),
        (2, "b", None),
        (3, None, "missing_id"),
        (4, "c", "missing_time"),
    ]


def test_missing_fields_get_defaults(spark, folder):
    events_df = normalize_events(
        spark, folder(event_pages=[page(3, 0, [entry("a", subject=None)])])
    )
    actual = values(
        events_df, "user_name", "subject", "description", "categories", "last_modified"
    )
    assert actual == [("", "", "", [], at("2025-01-15 03:00"))]


def test_timestamps_are_converted_from_source_time_zone_to_utc(spark, folder):
    entries = [
        entry("home", zone="W. Europe Standard Time"),
        entry(
            "offset",
            "2025-01-15T09:00:00+03:00",
            "2025-01-15T09:00:00Z",
            zone="Unknown",
        ),
        entry("plain", zone=""),
        entry("unknown", zone="Unknown"),
    ]
    events_df = normalize_events(spark, folder(event_pages=[page(1, 0, entries)]))
    assert values(events_df, "event_id", "start_date", "reject_reason") == [
        ("home", at("2025-01-15 08:00"), None),
        ("offset", at("2025-01-15 06:00"), None),
        ("plain", at("2025-01-15 09:00"), None),
        ("unknown", None, "missing_time"),
    ]


def test_failed_page_discards_only_its_own_fetch(spark, folder):
    data_dir = folder(
        event_pages=[
            page(1, 0, [entry("lost")]),
            page(1, 1, status=429),
            page(1, 0, [entry("other mailbox"), entry(None)], user_email=BO),
            page(2, 0, [entry("next run")]),
            page(2, 0, [], user_email=CY),
        ],
        user_pages=make_directory_pages(ANN, BO, CY),
    )
    assert "lost" in collect_sorted_column(
        read_calendar_events(spark, data_dir), "event_id"
    )
    assert collect_sorted_column(normalize_events(spark, data_dir), "event_id") == [
        None,
        "next run",
        "other mailbox",
    ]
    assert values(sync_stats(spark, data_dir)) == [
        (1, ANN, "failed", 0, 0, 0, 0),
        (1, BO, "synced", 2, 1, 1, 1),
        (1, CY, "not_fetched", 0, 0, 0, 0),
        (2, ANN, "synced", 1, 1, 0, 1),
        (2, BO, "not_fetched", 0, 0, 0, 0),
        (2, CY, "empty", 0, 0, 0, 0),
    ]


def test_fetch_changes_skips_failed_fetches_but_includes_empty_ones(spark, folder):
    original_entries = [entry("a"), entry("b", categories=["x", "y"]), entry("c")]
    updated_entries = [
        entry("a", zone="", subject="also new"),
        entry("b", categories=["y", "x"]),
        entry("c", subject=""),
    ]
    pages = [
        page(1, 0, original_entries),
        page(2, 0, status=503),
        page(3, 0, updated_entries),
        page(4, 0, payload=json.dumps({"responses": [{"status": 200}]})),
        page(5, 0, updated_entries[:1]),
    ]
    changes_df = fetch_changes(spark, folder(event_pages=pages))
    assert values(changes_df, "run_id", "previous_run_id", "event_id", "change") == [
        (3, 1, "a", "moved"),
        (3, 1, "b", "recategorised"),
        (3, 1, "c", "retitled"),
        *((4, 3, event_id, "removed") for event_id in "abc"),
        (5, 4, "a", "added"),
    ]
