"""Tests for sync failure handling. Malformed lines are synthetic and intentionally corrupted."""

import json

import pytest
from hourbook.streaming.sync import backfill_sync
from tests.support import (
    ANN,
    at,
    make_directory_pages,
    entry,
    append_table_file,
    page,
    values,
)


def line(*args, **fields):
    return json.dumps(page(*args, **fields), default=str)


def test_files_per_batch_limit_does_not_split_fetch(spark, folder):
    data_dir = folder(
        event_pages=[page(1, 0, [entry("a")])], user_pages=make_directory_pages(ANN)
    )
    append_table_file(data_dir, "event_pages", [page(1, 1, status=503)])
    assert backfill_sync(
        spark, data_dir, centre_date="2025-01-15", files_per_batch=1
    ).isEmpty()
