import logging
from datetime import date, datetime

import pytest

from hourbook.operators.lookups import EventRequest
from hourbook.plans.categories.usage import event_categories
from hourbook.plans.lookups.listings import (
    event_digest,
    events_in_range,
    events_on_day,
    page_events,
)
from hourbook.plans.lookups.search import (
    events_by_category,
    events_by_id,
    first_event_dates,
    get_events,
)
from tests.support import (
    ANN,
    BO,
    at,
    collect_sorted_column,
    make_event,
    stored,
    values,
    write_tables,
)

EVENTS = [
    make_event(
        "late", "2024-07-01 23:30", categories=['b "quoted"/x', "Work", "work "]
    ),
    make_event("early", "2024-07-01 00:00", user_name=None, description="é" * 101),
    make_event(
        "deleted",
        "2024-07-01 12:00",
        is_deleted=True,
        user_email=BO,
        categories=["Work"],
    ),
    make_event("before", "2024-06-30 23:30"),
]
JULY_FIRST_RANGE = {"start": datetime(2024, 7, 1), "end": datetime(2024, 7, 1, 13)}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("lookups"), **stored(EVENTS))


@pytest.mark.parametrize(
    "search",
    [
        EventRequest(),
        EventRequest(mailbox=ANN),
        EventRequest(start=datetime(2024, 1, 1)),
        EventRequest(start=datetime(2024, 1, 2), end=datetime(2024, 1, 1)),
    ],
)
def test_get_events_rejects_incomplete_request_or_reversed_range(spark, data, search):
    with pytest.raises(ValueError):
        get_events(spark, data, requests={"search": search})


def test_category_filter_overrides_time_range(spark, data):
    requests = {
        "both": EventRequest("WORK", **JULY_FIRST_RANGE),
        "range": EventRequest(**JULY_FIRST_RANGE),
    }
    assert values(
        get_events(spark, data, requests=requests), "request", "event_id"
    ) == [
        ("both", "deleted"),
        ("both", "late"),
        ("range", "deleted"),
        ("range", "early"),
    ]


def test_events_by_category_filters_by_mailbox(spark, data):
    result_df = events_by_category(spark, data, category="work", mailbox=BO)
    assert collect_sorted_column(result_df, "event_id") == ["deleted"]
    assert events_by_category(spark, data, category="Nobody uses this").count() == 0


def test_events_by_id_reads_ids_from_custom_path(spark, data, tmp_path):
    spark.sql("SELECT 'late' AS event_id").write.parquet(str(tmp_path / "ids"))
    result_df = events_by_id(spark, data, ids_path=str(tmp_path / "ids"), prefix="ea")
    assert values(result_df, "event_id", "matched_by") == [
        ("early", "prefix"),
        ("late", "id"),
    ]


def test_events_in_range_returns_contained_events_sorted_by_start(spark, data, caplog):
    with caplog.at_level(logging.INFO, "hourbook"):
        rows = events_in_range(spark, data, **JULY_FIRST_RANGE).collect()
    actual = [(row.event_id, row.categories) for row in rows]
    assert actual == [("early", "No categories"), ("deleted", "Work")]
    assert "2 events" in caplog.text


def test_events_on_day_filters_by_utc_date_and_returns_local_times(spark, data):
    rows = events_on_day(
        spark, data, today=date(2024, 7, 1), zone="Asia/Tokyo"
    ).collect()
    categories_json = r'[{"name":"Work"},{"name":"b \"quoted\"/x"},{"name":"work "}]'
    assert [(row.event_id, row.local_start, row.categories) for row in rows] == [
        ("early", at("2024-07-01 09:00"), None),
        ("late", at("2024-07-02 08:30"), categories_json),
    ]


def test_event_digest_formats_fields_and_sorts_by_start(spark, data):
    first, second = event_digest(spark, data, **JULY_FIRST_RANGE).collect()
    assert first.local_time == "2024-07-01 02:00 to 2024-07-01 03:00"
    assert first.utc_time == "2024-07-01 00:00 to 2024-07-01 01:00"
    assert (first.user_label, first.categories) == (f"None ({ANN})", "None")
    assert (first.description_start, second.description_start) == (
        "é" * 100 + "...",
        None,
    )


def test_page_events_respects_page_size(spark, data):
    assert values(
        page_events(spark, data, page_size=2), "page_no", "position", "event_id"
    ) == [
        (0, 0, "before"),
        (0, 1, "early"),
        (1, 0, "late"),
    ]
    with pytest.raises(ValueError):
        page_events(spark, data, page_size=0)


def test_event_categories_filters_by_event_id(spark, data):
    assert values(event_categories(spark, data, event_id="deleted")) == [
        ("deleted", 20, "Work")
    ]


def test_first_event_dates_returns_earliest_dates_in_order(spark, folder):
    days = [9, 3, 28, 1, 17, 3, 22, 5, 12]
    data_dir = folder(
        **stored(
            [make_event(str(n), f"2024-05-{day:02d}") for n, day in enumerate(days)]
        )
    )
    rows = first_event_dates(spark, data_dir).collect()
    actual = [(row.event_date.day, row.events) for row in rows]
    assert actual == [(1, 1), (3, 2), (5, 1), (9, 1), (12, 1)]
