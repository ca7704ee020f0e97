from datetime import date

from hourbook.plans.workload.occupancy import (
    daily_busy_time,
    double_bookings,
    free_slots,
)
from hourbook.plans.workload.series import expand_recurrences
from tests.support import ANN, at, make_directory_pages, make_event, stored, values

SINGLE_DAY_EVENTS = [
    make_event("a", "2025-01-15 09:00", "2025-01-15 10:00"),
    make_event("A", "2025-01-15 09:00", "2025-01-15 10:00"),
    make_event("inside", "2025-01-15 09:10", "2025-01-15 09:20"),
    make_event("back to back", "2025-01-15 10:00", "2025-01-15 10:30"),
    make_event("after half an hour", "2025-01-15 11:00", "2025-01-15 11:30:00.5"),
    make_event("after just less", "2025-01-15 12:00", "2025-01-15 12:10"),
]


def series(local_start, frequency, until_date):
    return {
        "series_id": "s",
        "user_email": ANN,
        "local_start": at(local_start),
        "zone_name": "Europe/Amsterdam",
        "duration_minutes": 60,
        "frequency": frequency,
        "repeat_every": 1,
        "until_date": until_date,
    }


def test_overlapping_and_adjacent_events_merge_into_one_block(spark, folder):
    busy_time_df = daily_busy_time(spark, folder(**stored(SINGLE_DAY_EVENTS)))
    assert values(busy_time_df) == [(ANN, date(2025, 1, 15), 200, 130, 3, 90)]


def test_adjacent_events_are_not_double_bookings(spark, folder):
    double_bookings_df = double_bookings(spark, folder(**stored(SINGLE_DAY_EVENTS)))
    assert values(double_bookings_df, "event_id", "clashes", "same_time") == [
        ("A", 2, 1),
        ("a", 2, 1),
        ("inside", 2, 0),
    ]


def test_free_slots_require_minimum_duration(spark, folder):
    slots_df = free_slots(
        spark,
        folder(**stored(SINGLE_DAY_EVENTS), user_pages=make_directory_pages(ANN)),
        days=2,
    )
    assert values(slots_df, "slot_start", "minutes") == [
        (at("2025-01-15 10:30"), 30),
        (at("2025-01-15 12:10"), 290),
        (at("2025-01-16 09:00"), 480),
    ]


def test_monthly_series_restores_day_of_month_after_short_month(spark, folder):
    data_dir = folder(
        recurring_series=[series("2019-12-31 09:00", "monthly", date(2020, 3, 31))]
    )
    assert values(
        expand_recurrences(spark, data_dir), "occurrence_no", "start_date"
    ) == [
        (1, at("2020-01-31 08:00")),
        (2, at("2020-02-29 08:00")),
        (3, at("2020-03-31 07:00")),
    ]


def test_daily_series_preserves_local_time_across_dst_transition(spark, folder):
    data_dir = folder(
        recurring_series=[series("2024-03-30 02:30", "daily", date(2024, 4, 1))]
    )
    assert values(expand_recurrences(spark, data_dir), "start_date", "end_date") == [
        (at("2024-03-30 01:30"), at("2024-03-30 02:30")),
        (at("2024-03-31 01:30"), at("2024-03-31 02:30")),
        (at("2024-04-01 00:30"), at("2024-04-01 01:30")),
    ]
