from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from hourbook.functions import names, times
from hourbook.functions.text import words
from tests.support import at, session_settings


@pytest.fixture(params=["UTC", "America/New_York", "Europe/Amsterdam"])
def any_zone(request, spark):
    with session_settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield spark


def evaluate_on_column(spark, function, inputs, dtype="string"):
    """Evaluate `function` on each input, passed as a column value rather than a literal."""
    df = spark.range(1).select(F.explode(F.lit(list(inputs))).alias("text"))
    return [
        value for (value,) in df.select(function(F.col("text").cast(dtype))).collect()
    ]


def test_minutes_round_to_nearest_quarter_hour(spark):
    expected_hours = {
        0: 0.0,
        7: 0.0,
        8: 0.25,
        22: 0.25,
        23: 0.5,
        52: 0.75,
        53: 1.0,
        -7: 0.0,
        -8: -0.25,
    }
    assert evaluate_on_column(
        spark, times.quarter_hours, expected_hours, "bigint"
    ) == list(expected_hours.values())


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2024-01-15 10:00:59", "2024-01-15 10:01:00", 1),
        ("2024-01-15 10:00:00", "2024-01-15 10:00:59.999999", 0),
        ("2024-01-15 10:01:00", "2024-01-15 10:00:59", -1),
        ("2024-03-10 01:30:00", "2024-03-10 02:30:00", 60),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:30", 1),
    ],
)
def test_minutes_between_counts_minute_boundaries(any_zone, start, end, minutes):
    def compute_duration(start_col):
        return times.minutes_between(start_col, times.timestamp_literal(at(end)))

    assert evaluate_on_column(any_zone, compute_duration, [start], "timestamp_ntz") == [
        minutes
    ]


@pytest.mark.parametrize(
    ("zone", "day", "utc"),
    [
        ("Europe/Amsterdam", "2024-03-31", "2024-03-30 23:00"),
        ("Europe/Amsterdam", "2024-04-01", "2024-03-31 22:00"),
        ("America/Santiago", "2024-09-08", "2024-09-08 04:00"),
        ("America/Havana", "2024-11-03", "2024-11-03 04:00"),
    ],
)
def test_midnight_in_dst_gap_or_overlap_uses_earlier_offset(any_zone, zone, day, utc):
    assert evaluate_on_column(
        any_zone, lambda value: times.local_hour_to_utc(value, zone), [day], "date"
    ) == [at(utc)]


def test_timezone_conversions_match_zoneinfo(any_zone):
    zones = [
        "Europe/Amsterdam",
        "America/New_York",
        "Australia/Lord_Howe",
        "Asia/Kathmandu",
    ]
    timestamps_df = any_zone.range(366 * 24).select(
        F.expr(
            "TIMESTAMP_NTZ '2024-01-01 00:15:00.000001' + id * INTERVAL 1 HOUR AS moment"
        ),
        F.explode(F.lit(zones)).alias("zone"),
    )
    zone = F.col("zone")
    converted_df = timestamps_df.select(
        "*", times.to_local("moment", zone), times.to_utc("moment", zone)
    )
    for timestamp, zone_name, local, utc in converted_df.collect():
        expected_local = timestamp.replace(tzinfo=timezone.utc).astimezone(
            ZoneInfo(zone_name)
        )
        assert local == expected_local.replace(tzinfo=None)
        assert utc == times.as_utc(timestamp.replace(tzinfo=ZoneInfo(zone_name)))


def test_next_workday_skips_weekend(spark):
    def get_next_workday(day):
        return times.workday_index_to_date(times.workday_index(day) + 1)

    days = evaluate_on_column(
        spark, get_next_workday, ["2025-01-16", "2025-01-17"], "date"
    )
    assert days == [date(2025, 1, 17), date(2025, 1, 20)]


@pytest.mark.parametrize(
    "text", ["20241101", "2024-11-1", "1-11-2024", "2024-13-01", "2024-W44-5"]
)
def test_parse_date_requires_valid_yyyy_mm_dd(text):
    with pytest.raises(ValueError):
        times.parse_date(text)


def test_timezone_aware_datetime_is_converted_to_utc():
    timestamp = datetime(2025, 1, 15, 9, tzinfo=timezone(timedelta(hours=2)))
    assert times.as_utc(timestamp) == datetime(2025, 1, 15, 7)


def test_markers_match_as_case_insensitive_bracketed_substrings(spark):
    expected = {
        "[PROJECT] A": (True, False),
        "b [project]": (True, False),
        "[Project][activity]": (True, True),
        "PROJECT notes": (False, False),
        "(ACTIVITY) misc": (False, False),
        "[ PROJECT ]": (False, False),
    }
    actual = zip(
        evaluate_on_column(spark, names.is_project, expected),
        evaluate_on_column(spark, names.is_activity, expected),
    )
    assert list(actual) == list(expected.values())


def test_category_key_lowercases_and_trims_only_trailing_spaces(spark):
    keys = evaluate_on_column(
        spark, names.category_key, ["WORK  ", " Work", "Work\t", "Über"]
    )
    assert keys == ["work", " work", "work\t", "über"]


def test_words_strips_markup_and_tokenizes_full_text(spark):
    texts = ["<p>Plan&nbsp;the Café plan</p> #12", None, "filler " * 20_000 + "last"]
    assert evaluate_on_column(spark, words, texts) == [
        ["plan", "the", "café"],
        [],
        ["filler", "last"],
    ]
