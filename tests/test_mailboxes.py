import logging

from hourbook.plans.mailboxes.directory import (
    default_calendars,
    read_users,
    user_labels,
)
from tests.support import ANN, BO, make_directory_pages, values


def test_failed_directory_page_does_not_drop_other_users(spark, folder, caplog):
    users = [{"id": "1", "mail": ANN}, None, {"id": "2", "display_name": "Room"}]
    data_dir = folder(
        user_pages=[{"page_no": 0, "users": users}, {"page_no": 1, "users": None}]
    )
    assert values(read_users(spark, data_dir), "position", "user_id") == [
        (0, "1"),
        (2, "2"),
    ]
    with caplog.at_level(logging.INFO, "hourbook"):
        assert values(user_labels(spark, data_dir), "label") == [(f"No Name ({ANN})",)]
    assert "1 users have a mailbox" in caplog.text


def test_default_calendars_returns_null_when_mailbox_has_no_default(spark, folder):
    calendars = [
        {"calendar_id": "b", "user_email": ANN, "name": "Second", "is_default": True},
        {"calendar_id": "a", "user_email": ANN, "name": "First", "is_default": True},
        {"calendar_id": "c", "user_email": BO, "name": "Side", "is_default": None},
    ]
    data_dir = folder(
        user_pages=make_directory_pages(ANN, BO), mailbox_calendars=calendars
    )
    assert values(default_calendars(spark, data_dir)) == [
        (ANN, "a", "First", 2, 2),
        (BO, None, None, 1, 0),
    ]
