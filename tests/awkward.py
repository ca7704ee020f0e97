"""Synthetic edge-case data for a small organisation.

Events cluster around DST transitions and report boundaries, and one hot mailbox holds a third of
them. Ids, names, lists and payloads include nulls, empty values, duplicates, spelling variants
and deliberately malformed values.
"""

from datetime import date, datetime, timedelta
from random import Random

from hourbook.sources.tables import LINKS
from tests.support import STORED_AT, at, entry, make_event, page, staged, stored

HOT_MAILBOX = "bookings@corp.example"
MAILBOXES = [f"person{index}@corp.example" for index in range(8)] + [
    "Person0@corp.example"
]

CATEGORY_NAMES = [
    *(f"[PROJECT] {name}" for name in ("Internal", "Alpha", "Alphas", "Béta", "Gamma")),
    *("[project] internal ", "[PROJECT]Alpha", "[PROJECT] [ACTIVITY] On call"),
    *("[ACTIVITY] Review", "[ACTIVITY] Build", "mentoring [Activity]"),
    *("Billable", " Billable", 'Say "yes", then\\no', "(PROJECT) no", "～", "🎂", ""),
]
NEW_CATEGORY_NAMES = ["[PROJECT] Fresh", "[project] FRESH  ", "BILLABLE", "Other"]

BOUNDARY_TIMES = [
    *("2023-01-01", "2023-01-31", "2023-12-31", "2024-01-01", "2024-02-29 23:00"),
    *("2024-03-10 02:30", "2024-03-31 01:00", "2024-04-07 03:00", "2024-09-08 04:00"),
    *("2024-10-05 15:30", "2024-10-16 22:00", "2024-10-27 01:00", "2024-11-03 05:00"),
    *(
        "2024-12-01",
        "2024-12-16",
        "2025-01-15",
        "2025-01-16",
        "2025-01-22",
        "2025-04-16",
    ),
    *("2025-01-15 10:00", "2025-01-17 15:00", "2025-02-11 16:00"),
]
SHIFTS_IN_SECONDS = [0, 0, 0, -0.000001, 59, -1800, 1800, -3600, 3600.5, 7200, -86400]
LENGTHS_IN_SECONDS = [
    0,
    1,
    420,
    480,
    1800,
    1800,
    3600,
    3600,
    5399.9,
    14400,
    -480,
    86400,
    260000,
]

ZONES = {
    "W. Europe Standard Time": "Europe/Berlin",
    "Andes": "America/Santiago",
    "Cane": "America/Havana",
    "Half Step": "Australia/Lord_Howe",
    "Two Zones": "Asia/Tokyo Etc/GMT-3",
}
ZONE_XML_FRAGMENTS = [
    '<!-- <mapZone other="Peak &amp; Pass" territory="001" type="Asia/Dhaka"/> -->',
    '<mapZone other="Peak &amp; Pass" territory="1" type="Asia/Dhaka"/>',
    '<mapZone other="Peak &amp; Pass" territory="001" type="Nowhere/Known"/>',
    '<mapZone type="Asia/Kathmandu" other="Peak &amp; Pass" territory="001"/>',
    '<mapZone other="Two Zones" territory="001" type="Asia/Tokyo"/>',
    '<mapZone other="Cane" territory="001" type="America/Halifax"/>',
    '<mapZone other="Unknown" territory="001" type="Europe/Oslo"',
    '<mapZone other="" territory="001" type="Europe/Oslo"/>',
]
ZONE_SETTINGS = [*ZONES, "Peak & Pass", "Unknown", "", None]

MALFORMED_TIMESTAMPS = [
    None,
    "",
    "2025",
    "soon",
    "2025-02-30T09:00:00",
    "2025-01-15 09:00:00",
]
MODIFIED_TIMESTAMPS = [None] * 8 + ["2025-01-02T03:04:05.1234567Z"] * 4 + [""]
MALFORMED_PAYLOADS = [
    None,
    "",
    "<html>",
    '{"responses":[]}',
    '{"responses":[{"status":200,"bo',
]


def generate_edge_case_tables(seed=7):
    rng = Random(seed)
    event_ids = [
        *(f"e{n}" for n in range(330)),
        "E1",
        "trial_1",
        "trial_2",
        "trialX",
        "Trial_3",
    ]
    events = [_random_event(rng, event_id) for event_id in event_ids]
    empty_email_event = make_event(
        "in a mailbox without an address", categories=CATEGORY_NAMES[:3], user_email=""
    )
    tables = stored(
        [*events, *_random_meeting_copies(rng, events), empty_email_event],
        unused=["Unused"],
    )
    audit_fields = {"created_at": STORED_AT, "updated_at": STORED_AT}
    tables[LINKS.name] += [
        {"event_id": "never stored", "category_id": 20, **audit_fields},
        {"event_id": "new1", "category_id": 20, **audit_fields},
        {"event_id": "e1", "category_id": 5, **audit_fields},
    ]
    incoming_ids = [
        *event_ids[:25],
        "E1",
        "trial_1",
        *(f"new{index}" for index in range(12)),
        "",
        None,
    ]
    return tables | {
        "event_pages": _add_duplicates(rng, _random_pages(rng, incoming_ids)),
        "staged_events": _add_duplicates(rng, _random_staged_events(rng, incoming_ids)),
        "deletion_notices": _add_duplicates(
            rng, _random_deletion_notices(rng, [*incoming_ids, "unknown", "e1 "])
        ),
        "recurring_series": [_random_series(rng, index) for index in range(70)],
        **_random_mailbox_tables(rng),
        "zone_primary": [
            {"windows_name": name, "iana_name": zone} for name, zone in ZONES.items()
        ],
        "zone_xml": [
            {"line_no": line_no, "fragment": text}
            for line_no, text in enumerate(ZONE_XML_FRAGMENTS)
        ],
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_mailbox(rng):
    return HOT_MAILBOX if rng.random() < 1 / 3 else rng.choice(MAILBOXES)


def _random_time_range(rng):
    start = at(rng.choice(BOUNDARY_TIMES)) + timedelta(
        seconds=rng.choice(SHIFTS_IN_SECONDS)
    )
    return start, start + timedelta(seconds=rng.choice(LENGTHS_IN_SECONDS))


def _random_text_fields(rng):
    return {
        "user_name": rng.choice(["Ann", "Ann", "Ann", "Bø", "", None]),
        "subject": rng.choice(
            ["Plan", "Plan", " PLAN ", "Tab\there", "🎂" * 255, "", None]
        ),
        "description": rng.choice(["<p>Short</p>", "🎂é" * 80, "", None]),
    }


def _random_event(rng, event_id):
    categories = rng.sample(CATEGORY_NAMES, rng.choice([0, 1, 2, 3, 3, 6]))
    if "[ACTIVITY] Build" in categories and "Billable" not in categories:
        categories.append("Billable")
    start, end = _random_time_range(rng)
    created_at = end + timedelta(hours=rng.choice([-50, 24, 24.001, 30, 100]))
    fields = {
        "is_deleted": rng.random() < 0.1,
        "created_at": created_at,
        **_random_text_fields(rng),
    }
    return make_event(
        event_id, start, end, categories, user_email=_random_mailbox(rng), **fields
    )


def _random_meeting_copies(rng, events):
    shared_columns = ("user_name", "subject", "start_date", "end_date")
    return [
        _random_event(rng, f"{original['event_id']} copy {index}")
        | {name: original[name] for name in shared_columns}
        for original in events[:30]
        for index in range(rng.randint(1, 3))
    ]


def _random_incoming_categories(rng):
    categories = rng.choices(CATEGORY_NAMES + NEW_CATEGORY_NAMES, k=rng.randint(0, 4))
    return rng.choices(
        [categories, None, [*categories, None], ["x" * 256]], [20, 2, 1, 1]
    )[0]


def _random_staged_events(rng, event_ids):
    overrides = [
        {"user_email": None},
        {"last_modified": None},
        {"subject": "x" * 256},
        *[{}] * 20,
    ]
    return [
        staged(
            3 * index,
            "e2" if rng.random() < 1 / 3 else rng.choice(event_ids),
            *rng.choice(
                [_random_time_range(rng), ("2025-01-15 09:00", "2025-01-15 09:20")]
            ),
            _random_incoming_categories(rng),
            user_email=_random_mailbox(rng),
            is_deleted=rng.random() < 0.15,
            staged_at=datetime(2025, 1, 20) + timedelta(days=rng.randrange(4)),
            **_random_text_fields(rng),
        )
        | rng.choice(overrides)
        for index in range(150)
    ]


def _random_deletion_notices(rng, event_ids):
    return [
        {
            "event_id": rng.choice(event_ids),
            "noticed_at": datetime(2025, 1, rng.randint(19, 23)),
        }
        for _ in range(60)
    ]


def _random_entry(rng, event_id):
    offset_suffix = rng.choice(["", "", "", "Z", "+05:45", "-03:30"])
    start, end = (
        rng.choices(
            [
                timestamp.isoformat() + offset_suffix,
                timestamp.date().isoformat(),
                rng.choice(MALFORMED_TIMESTAMPS),
            ],
            [25, 1, 1],
        )[0]
        for timestamp in _random_time_range(rng)
    )
    text_fields = _random_text_fields(rng)
    return entry(
        event_id,
        start,
        end,
        rng.choice(ZONE_SETTINGS),
        subject=text_fields["subject"],
        body=rng.choice([{"content": text_fields["description"]}, None]),
        organizer={"emailAddress": {"name": text_fields["user_name"]}},
        categories=_random_incoming_categories(rng),
        lastModifiedDateTime=rng.choice(MODIFIED_TIMESTAMPS),
        showAs="busy",
    )


def _random_pages(rng, event_ids):
    pages = []
    for mailbox in [HOT_MAILBOX, *MAILBOXES, "left@corp.example"]:
        entries = [_random_entry(rng, rng.choice(event_ids)) for _ in range(12)]
        for run_id in rng.sample([1, 2, 23, 24, 100, 101], 5):
            changes = [
                _random_entry(rng, entries[0]["id"]),
                {"subject": "New"},
                {"categories": []},
            ]
            entries = [
                old_entry | rng.choice([*changes, *[{}] * 12]) for old_entry in entries
            ]
            for page_no in range(rng.randint(1, 3)):
                page_row = page(
                    run_id,
                    2 * page_no,
                    entries[4 * page_no :][: rng.choice([0, 3, 4, 4, 4])],
                    status=rng.choices([200, 429, 503], [14, 1, 1])[0],
                    user_email=mailbox,
                )
                page_row["fetched_at"] += timedelta(minutes=31 * page_no)
                if rng.random() < 0.1:
                    page_row["payload"] = rng.choice(MALFORMED_PAYLOADS)
                pages.append(page_row)
    return pages


def _random_series(rng, index):
    start_times = [
        "2019-01-31 09:00",
        "2024-03-30 02:30",
        "2024-10-20 02:30",
        "2025-01-31 00:30:15",
    ]
    return {
        "series_id": f"s{index}",
        "user_email": _random_mailbox(rng),
        "subject": _random_text_fields(rng)["subject"],
        "local_start": at(rng.choice([*start_times * 3, "2031-01-01", None])),
        "zone_name": rng.choice([*[*ZONES.values()] * 2, "+02:00", None]),
        "duration_minutes": rng.choice([0, 25, 25, 90, 90, 2000, -30, None]),
        "frequency": rng.choice([*["daily", "weekly", "monthly"] * 3, "Daily", None]),
        "repeat_every": rng.choice([1, 1, 1, 2, 5, 2**31 - 1, 0, None]),
        "until_date": rng.choice([None, None, date(2025, 3, 30), date(2018, 1, 1)]),
        "categories": _random_incoming_categories(rng),
    }


def _random_mailbox_tables(rng):
    addresses = [
        HOT_MAILBOX,
        *MAILBOXES[:7],
        MAILBOXES[0],
        "idle@corp.example",
        "",
        None,
    ]
    users = [
        {
            "id": f"u{index}",
            "mail": address,
            "display_name": rng.choice(["Ann", "", None]),
        }
        for index, address in enumerate(addresses)
    ]
    users_by_page = [[None, *users[:6]], None, [], users[5:]]
    user_pages = [
        {"page_no": page_no, "users": users}
        for page_no, users in enumerate(users_by_page)
    ]
    settings = [
        {"user_email": mailbox, "time_zone": zone}
        for mailbox, zone in zip([HOT_MAILBOX, *MAILBOXES], ZONE_SETTINGS)
    ]
    calendars = [
        {
            "calendar_id": f"c{index}",
            "user_email": _random_mailbox(rng),
            "name": rng.choice(["Calendar", None]),
            "is_default": rng.choice([True, True, False, None]),
        }
        for index in range(18)
    ]
    return {
        "user_pages": user_pages + user_pages[:1],
        "mailbox_settings": settings + settings[:2],
        "mailbox_calendars": calendars,
    }
