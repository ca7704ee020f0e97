import csv
import inspect
from datetime import date, datetime

import pytest

from hourbook.cli import build_parser, get_job_kwargs, main
from hourbook.jobs import discover_jobs
from hourbook.streaming.runner import TriggerConfig
from tests.support import ANN, make_directory_pages, entry, page, values

NOW = datetime(2026, 6, 1, 12)


def parse_job_arguments(*argv):
    return get_job_kwargs(build_parser(NOW).parse_args(argv))


def parse_write_job_arguments(job, *options):
    return parse_job_arguments(job, "in", "--store-dir", "out", *options)


def test_all_jobs_have_docstrings():
    assert all(inspect.getdoc(job) for job in discover_jobs().values())


def test_date_defaults_use_current_time():
    assert parse_write_job_arguments("sync_calendars") == {
        "store_dir": "out",
        "first_day": date(2026, 3, 3),
        "last_day": date(2026, 8, 30),
    }
    assert parse_write_job_arguments("apply_batch")["now"] == NOW


def test_trigger_interval_defaults_to_15_minutes_and_can_be_overridden():
    assert parse_write_job_arguments("continuous_sync")["pace"] == TriggerConfig(15)
    assert parse_write_job_arguments("continuous_sync", "--interval-minutes", "5")[
        "pace"
    ] == TriggerConfig(5)
    assert parse_write_job_arguments("continuous_sync", "--once")[
        "pace"
    ] == TriggerConfig(None)


@pytest.mark.parametrize("options", [[], ["--centre-date", "01/11/2024"]])
def test_backfill_requires_valid_date(options):
    with pytest.raises(SystemExit):
        parse_write_job_arguments("backfill_sync", *options)


def test_write_job_requires_store_dir():
    with pytest.raises(SystemExit):
        parse_job_arguments("apply_batch", "in")


def test_invalid_request_exits_with_error_message(spark, folder, capsys):
    with pytest.raises(SystemExit):
        main(["get_events", folder()])
    assert "needs a category" in capsys.readouterr().err


def test_csv_output_preserves_arrays_quotes_and_whitespace(spark, folder, tmp_path):
    data_dir = folder(
        event_pages=[page(1, 0, [entry("a", subject=' Say "yes" ', categories=["x"])])]
    )
    main(
        [
            "normalize_events",
            data_dir,
            "--output",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    files = (tmp_path / "out").glob("*.csv")
    (row,) = (
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    )
    assert (row["subject"], row["categories"]) == (' Say "yes" ', '["x"]')


def test_raw_pages_to_csv_timesheet_end_to_end(
    spark, folder, store_dir, tmp_path, capsys
):
    entries = [entry("a", subject="Design", categories=["[PROJECT] A"])]
    data_dir = folder(
        event_pages=[page(1, 0, entries)], user_pages=make_directory_pages(ANN)
    )

    main(
        [
            "backfill_sync",
            data_dir,
            "--store-dir",
            store_dir,
            "--centre-date",
            "2025-01-01",
        ]
    )
    main(
        [
            "day_overview",
            store_dir,
            "--output",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )

    assert "Design" in capsys.readouterr().out
    output_df = spark.read.csv(str(tmp_path / "out"), header=True)
    assert values(output_df, "project_name", "total_hours") == [("[PROJECT] A", "1.0")]
