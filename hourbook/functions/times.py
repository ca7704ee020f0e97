"""Clock arithmetic on ``timestamp_ntz`` columns that hold UTC.

``timestampdiff``, ``date_trunc`` and ``date_format`` consult the session's time zone even for
zoneless input, so nothing here uses them: every result is the same in any session.
"""

import re
from collections.abc import Callable
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourbook.functions import ColumnOrName, as_column

Zone = Column | str
"""An IANA zone name, or a column of such names."""

# The zone that the service is asked to answer in, and so that of most times and mailboxes.
HOME_ZONE = "Europe/Amsterdam"

MINUTES_PER_DAY = 24 * 60

# Inside this module a time is a count of ticks, microseconds since a Monday before any real date.
# Such counts are never negative, and much cheaper to compute with than timestamps.
_EPOCH_DATE = date.min
_MICROSECOND_INTERVAL = "INTERVAL '0.000001' SECOND"
_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR
_UNIX_EPOCH_MICROS = (date(1970, 1, 1) - _EPOCH_DATE).days * _MICROS_PER_DAY


def as_utc(moment: datetime | date) -> datetime:
    """A parameter as naive UTC. A date means its midnight; a naive time is taken as UTC."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time.min)
    if moment.tzinfo is None:
        return moment
    return moment.astimezone(timezone.utc).replace(tzinfo=None)


def parse_date(text: str) -> date:
    """A parameter written as ``YYYY-MM-DD``. Any other text is refused."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"Expected a date as YYYY-MM-DD, not {text!r}")
    return date.fromisoformat(text)


def timestamp_literal(moment: datetime | date) -> Column:
    """A parameter as a literal UTC timestamp."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def to_local(utc: ColumnOrName, zone: Zone) -> Column:
    """What clocks in ``zone`` show at a UTC instant."""
    return _micros_to_timestamp(
        _convert_timezone(F.from_utc_timestamp, _timestamp_to_micros(utc), zone)
    )


def to_utc(local: ColumnOrName, zone: Zone) -> Column:
    """The UTC instant of a clock time. A skipped or repeated time takes the earlier offset."""
    return _micros_to_timestamp(
        _convert_timezone(F.to_utc_timestamp, _timestamp_to_micros(local), zone)
    )


def local_date(utc: ColumnOrName, zone: Zone) -> Column:
    """The date in ``zone`` at a UTC instant."""
    return _micros_to_local_date(_timestamp_to_micros(utc), zone)


def local_hour_to_utc(day: ColumnOrName, zone: Zone, hour: int = 0) -> Column:
    """The UTC instant at which clocks in ``zone`` strike ``hour`` on ``day``."""
    return _micros_to_timestamp(_local_hour_to_micros(day, zone, hour))


def minute_index(moment: ColumnOrName) -> Column:
    """The number of the minute that holds a timestamp, on one continuous scale."""
    return _count_whole_units(_timestamp_to_micros(moment), _MICROS_PER_MINUTE)


def minute_index_to_date(index: ColumnOrName, zone: Zone) -> Column:
    """The date in ``zone`` on which a numbered minute begins."""
    return _micros_to_local_date(as_column(index) * _MICROS_PER_MINUTE, zone)


def local_hour_to_minute_index(day: ColumnOrName, zone: Zone, hour: int = 0) -> Column:
    """The number of the minute in which clocks in ``zone`` strike ``hour`` on ``day``."""
    return _count_whole_units(
        _local_hour_to_micros(day, zone, hour), _MICROS_PER_MINUTE
    )


def minutes_between(
    start: ColumnOrName = "start_date", end: ColumnOrName = "end_date"
) -> Column:
    """Minute boundaries crossed: 10:00:59 to 10:01:00 is one. Negative if the end comes first."""
    return minute_index(end) - minute_index(start)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """The time that passes, in hours, to the microsecond."""
    return (_timestamp_to_micros(end) - _timestamp_to_micros(start)) / _MICROS_PER_HOUR


def overlaps(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Whether an event starts before ``high`` and ends after ``low``."""
    return (F.col("start_date") < as_column(high)) & (
        F.col("end_date") > as_column(low)
    )


def is_within(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Whether an event starts at or after ``low`` and ends at or before ``high``."""
    return (F.col("start_date") >= as_column(low)) & (
        F.col("end_date") <= as_column(high)
    )


def to_quarter_hours(minutes: ColumnOrName) -> Column:
    """Whole minutes as the nearest number of quarter hours. Whole minutes never tie."""
    return F.floor((as_column(minutes) + 7) / 15)


def quarter_hours(minutes: ColumnOrName) -> Column:
    """Whole minutes as hours, to the nearest quarter."""
    return to_quarter_hours(minutes) / 4


def format_month(moment: ColumnOrName) -> Column:
    """``YYYY-MM`` of a date or timestamp."""
    return F.substring(as_column(moment).cast("date").cast("string"), 1, 7)


def format_minute(moment: ColumnOrName) -> Column:
    """``YYYY-MM-DD hh:mm`` of a timestamp."""
    return F.substring(as_column(moment).cast("string"), 1, 16)


def week_start(day: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def is_workday(day: ColumnOrName) -> Column:
    """Whether a date is Monday to Friday."""
    return F.weekday(day) < 5


def workday_index(day: ColumnOrName) -> Column:
    """Numbers working days so that each Monday directly follows the Friday before it."""
    days = F.datediff(day, F.expr(f"DATE '{_EPOCH_DATE}'"))
    return F.floor(days / 7) * 5 + F.weekday(day)


def workday_index_to_date(index: ColumnOrName) -> Column:
    """The date of a numbered working day; the inverse of :func:`workday_index`."""
    index = as_column(index)
    days = F.floor(index / 5) * 7 + index % 5
    return F.date_add(F.expr(f"DATE '{_EPOCH_DATE}'"), days.cast("int"))


def _timestamp_to_micros(moment: ColumnOrName) -> Column:
    return _count_whole_units(
        as_column(moment) - F.expr(f"TIMESTAMP_NTZ '{_EPOCH_DATE}'"),
        F.expr(_MICROSECOND_INTERVAL),
    )


def _micros_to_timestamp(ticks: Column) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{_EPOCH_DATE}'") + ticks * F.expr(
        _MICROSECOND_INTERVAL
    )


def _micros_to_local_date(ticks: Column, zone: Zone) -> Column:
    days = _count_whole_units(
        _convert_timezone(F.from_utc_timestamp, ticks, zone), _MICROS_PER_DAY
    )
    return F.date_add(F.expr(f"DATE '{_EPOCH_DATE}'"), days.cast("int"))


def _local_hour_to_micros(day: ColumnOrName, zone: Zone, hour: int) -> Column:
    clock = (
        F.datediff(day, F.expr(f"DATE '{_EPOCH_DATE}'")) * _MICROS_PER_DAY
        + hour * _MICROS_PER_HOUR
    )
    return _convert_timezone(F.to_utc_timestamp, clock, zone)


def _convert_timezone(
    convert: Callable[[Column, Zone], Column], ticks: Column, zone: Zone
) -> Column:
    """Converts to or from a zone.

    Most of the cost lies in parsing the zone's name. These conversions do that once for a constant
    name, whereas ``convert_timezone`` does it twice for every row.
    """

    def converted(name: Zone) -> Column:
        return (
            F.unix_micros(convert(F.timestamp_micros(ticks - _UNIX_EPOCH_MICROS), name))
            + _UNIX_EPOCH_MICROS
        )

    if isinstance(zone, str):
        return converted(zone)
    at_home = F.when(zone == HOME_ZONE, converted(HOME_ZONE))
    return at_home.when(zone == "UTC", ticks).otherwise(converted(zone))


def _count_whole_units(amount: Column, unit: Column | int) -> Column:
    """How many whole units the amount holds."""
    return F.call_function("div", amount, F.lit(unit))
