"""Test that streaming output is independent of arrival order, batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from hourbook.jobs import discover_jobs
from hourbook.sources.store import Store
from hourbook.sources.tables import EVENTS
from hourbook.streaming.edits import stream_apply_changes, stream_timesheet
from hourbook.streaming.health import stream_failure_alerts
from hourbook.streaming.runner import TriggerConfig
from hourbook.streaming.sync import backfill_sync, continuous_sync, keep_in_sync
from tests.awkward import generate_edge_case_tables
from tests.support import (
    ANN,
    assert_matches_definition,
    at,
    collect_sorted_column,
    make_directory_pages,
    entry,
    make_event,
    append_table_file,
    page,
    staged,
    stored,
    values,
)

INPUT_TABLES_BY_JOB = {
    "continuous_sync": ["event_pages"],
    "backfill_sync": ["event_pages"],
    "stream_fetch_health": ["event_pages"],
    "stream_failure_alerts": ["event_pages"],
    "stream_apply_changes": ["staged_events"],
    "stream_timesheet": ["staged_events"],
    "stream_change_log": ["staged_events"],
    "stream_deletions": ["staged_events", "deletion_notices"],
}
MICRO_BATCH_COUNT = 3


@pytest.mark.parametrize("name", INPUT_TABLES_BY_JOB)
def test_stream_matches_reference_with_out_of_order_data_and_restarts(
    spark, folder, store_dir, name
):
    tables = generate_edge_case_tables()
    rows_by_source = {
        source: tables.pop(source) for source in INPUT_TABLES_BY_JOB[name]
    }
    data_dir = folder(**tables)

    def assign_batch(position, row):
        keep_fetches_together = name.endswith("_sync")
        return (
            row["run_id"] if keep_fetches_together else position
        ) % MICRO_BATCH_COUNT

    for batch_id in range(MICRO_BATCH_COUNT):
        for source, rows in rows_by_source.items():
            append_table_file(
                data_dir,
                source,
                [row for n, row in enumerate(rows) if assign_batch(n, row) == batch_id],
            )
        result_df = discover_jobs()[name](spark, data_dir, store_dir=store_dir)
    assert_matches_definition(result_df, data_dir, name)


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_on_crash_before_or_after_commit(
    spark, folder, store_dir, monkeypatch, published
):
    categories = ["[PROJECT] A"]
    data_dir = folder(
        **stored(
            [
                make_event("a", categories=categories),
                make_event("b", categories=categories),
            ]
        ),
        staged_events=[staged(1, "a", "2025-01-16 09:00", categories=categories)],
    )
    original_commit = Store.commit

    def fail_on_events_commit(store, *changes):
        if all(change.table is not EVENTS for change in changes):
            return original_commit(store, *changes)
        if published:
            original_commit(store, *changes)
        raise OSError("made to fail")

    with monkeypatch.context() as patch:
        patch.setattr(Store, "commit", fail_on_events_commit)
        with pytest.raises(StreamingQueryException, match="made to fail"):
            stream_timesheet(spark, data_dir, store_dir=store_dir)

    assert collect_sorted_column(
        stream_timesheet(spark, data_dir, store_dir=store_dir), "total_minutes"
    ) == [60, 60]


def test_late_version_backdates_created_at_without_overwriting_event(
    spark, folder, store_dir
):
    data_dir = folder(staged_events=[staged(5, "a", subject="Newer")])
    stream_apply_changes(spark, data_dir, store_dir=store_dir)
    append_table_file(
        data_dir, "staged_events", [staged(1, "a", subject="Older", categories=["Old"])]
    )
    events_df = stream_apply_changes(spark, data_dir, store_dir=store_dir)
    assert values(
        events_df, "subject", "created_at", "updated_at", "category_keys"
    ) == [("Newer", at("2025-01-20 00:01"), at("2025-01-20 00:05"), None)]


def test_redelivered_page_of_failed_fetch_is_discarded(spark, folder, store_dir):
    valid_page = page(1, 0, [entry("a")])
    data_dir = folder(
        event_pages=[valid_page, page(1, 1, status=503)],
        user_pages=make_directory_pages(ANN),
    )
    continuous_sync(spark, data_dir, store_dir=store_dir)
    append_table_file(data_dir, "event_pages", [valid_page])
    assert continuous_sync(spark, data_dir, store_dir=store_dir).count() == 0


def test_late_pages_close_split_and_merge_alerts(spark, folder, store_dir):
    data_dir = folder()

    def ingest_and_get_alerts(*pages):
        append_table_file(data_dir, "event_pages", pages)
        return values(
            stream_failure_alerts(spark, data_dir, store_dir=store_dir).drop(
                "user_email"
            )
        )

    failed_pages = [page(run_id, 0, status=503) for run_id in (1, 2, 4)]
    assert ingest_and_get_alerts(*failed_pages) == [(1, 4, 3, None)]
    assert ingest_and_get_alerts(page(6, 0)) == [(1, 4, 3, 6)]
    assert ingest_and_get_alerts(page(3, 0)) == [(1, 2, 2, 3)]
    assert ingest_and_get_alerts(page(3, 1, status=429)) == [(1, 4, 4, 6)]
    assert ingest_and_get_alerts(page(3, 0)) == [(1, 4, 4, 6)]


def test_backfill_rejects_invalid_date_format(spark, folder):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        backfill_sync(spark, folder(), centre_date="1 November 2024")


def test_default_trigger_interval_is_15_minutes():
    assert TriggerConfig().trigger() == {"processingTime": "900000 milliseconds"}


def test_sync_service_processes_new_pages_until_stopped(spark, folder, store_dir):
    data_dir = folder(
        event_pages=[page(1, 0, [entry("a")])], user_pages=make_directory_pages(ANN)
    )

    def wait_for_events(expected_ids):
        deadline = time.monotonic() + 120
        while (
            collect_sorted_column(
                Store.open(spark, store_dir).read_or_empty(EVENTS), "event_id"
            )
            != expected_ids
        ):
            assert time.monotonic() < deadline and not sync_future.done()
            time.sleep(0.5)

    with ThreadPoolExecutor() as pool:
        sync_future = pool.submit(
            keep_in_sync, spark, data_dir, store_dir, interval_minutes=0.01
        )
        try:
            wait_for_events(["a"])
            append_table_file(data_dir, "event_pages", [page(2, 0, [entry("b")])])
            wait_for_events(["a", "b"])
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    sync_future.result()
