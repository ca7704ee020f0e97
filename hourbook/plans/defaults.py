"""Default parameters shared by several jobs.

Reports never read the system clock, so runs are reproducible, and their default dates come from
a worked example. The CLI passes the actual dates; Python callers should do the same.
"""

from datetime import date, datetime, timedelta, timezone

from hourbook.functions.times import HOME_ZONE, as_utc
from hourbook.operators.lookups import EventRequest
from hourbook.operators.sync_windows import RADIUS_DAYS

REPORT_ZONE = HOME_ZONE

TODAY = date(2025, 1, 15)
TRIAL_RUN_TIME = datetime(2025, 2, 1)
TRAINING_CUTOFF = datetime(2025, 1, 1)

FIRST_SYNC_DAY = TODAY - timedelta(days=RADIUS_DAYS)
LAST_SYNC_DAY = TODAY + timedelta(days=RADIUS_DAYS)

TRIAL_ID_PREFIX = "trial_"

_EXAMPLE_MAILBOX = "bookings@corp.example"
_EXAMPLE_RANGE = {"start": datetime(2024, 12, 1), "end": datetime(2025, 1, 16)}

EXAMPLE_REQUESTS = {
    "category": EventRequest("[project] internal"),
    "category_mailbox": EventRequest(
        "[ACTIVITY] Review", mailbox=_EXAMPLE_MAILBOX, **_EXAMPLE_RANGE
    ),
    "range": EventRequest(**_EXAMPLE_RANGE),
    "range_mailbox": EventRequest(mailbox=_EXAMPLE_MAILBOX, **_EXAMPLE_RANGE),
    "unknown": EventRequest("No such label"),
}
"""One example request for each type of search."""


def resolve_audit_time(now: datetime | None, store_dir: str | None) -> datetime:
    """Return the audit timestamp: ``now`` if given, else the current time (fixed in trial runs)."""
    return now or (as_utc(datetime.now(timezone.utc)) if store_dir else TRIAL_RUN_TIME)
