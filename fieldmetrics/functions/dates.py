"""Helpers for dates and timezone-naive timestamps, independent of the session time zone and locale."""

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldmetrics.functions.columns import ColumnOrName, as_column, nested_literal

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

ONE_DAY = dt.timedelta(days=1)

_EPOCH = dt.date(1970, 1, 1)
_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def day_before(cls, run_date: dt.date) -> "Period":
        """Return the period covering only the day before ``run_date``."""
        return cls(run_date - ONE_DAY, run_date - ONE_DAY)

    @classmethod
    def month_to(cls, date: dt.date) -> "Period":
        """Return the month-to-date period ending on ``date``."""
        return cls(date.replace(day=1), date)

    @classmethod
    def month_of(cls, date: dt.date) -> "Period":
        """Return the calendar month containing ``date``."""
        return cls.month_to(
            date.replace(day=calendar.monthrange(date.year, date.month)[1])
        )

    def holds_date(self, date: ColumnOrName) -> Column:
        """Check whether a date falls within the period."""
        return as_column(date).between(date_literal(self.start), date_literal(self.end))

    def holds_time(self, timestamp: ColumnOrName) -> Column:
        """Check whether a timestamp falls within the period, using a range to allow predicate pushdown."""
        timestamp = as_column(timestamp)
        return (timestamp >= midnight(self.start)) & (
            timestamp < midnight(self.end + ONE_DAY)
        )


def date_literal(date: dt.date) -> Column:
    """Convert a date to a literal column."""
    return F.lit(date.isoformat()).cast("date")


def midnight(date: dt.date) -> Column:
    """Return the start of ``date`` as a ``timestamp_ntz`` literal."""
    return F.lit(date.isoformat()).cast("timestamp_ntz")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string; null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_time(text: ColumnOrName) -> Column:
    """Parse a strict ``YYYY-MM-DD HH:MM:SS`` string; null for other formats and invalid timestamps."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN} \d\d:\d\d:\d\d\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_time_as(text: ColumnOrName, pattern: str) -> Column:
    """Parse a timestamp with a Spark datetime pattern, truncated to seconds; null if parsing fails."""
    # Parse as UTC so that timestamps in the session time zone's DST gap remain valid.
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    return midnight(_EPOCH) + F.unix_seconds(instant) * F.expr("INTERVAL 1 SECOND")


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole seconds since midnight."""
    return F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timezone-naive timestamp to the hour."""
    day_start = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return day_start + F.hour(timestamp) * F.expr("INTERVAL 1 HOUR")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in whole seconds for two timezone-naive timestamps."""
    return (as_column(end) - as_column(start)).cast("bigint")


def time_slot(timestamp: ColumnOrName, slot_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, counted from the epoch."""
    return F.floor(seconds_between(midnight(_EPOCH), timestamp) / slot_seconds)


def slot_start(slot: ColumnOrName, slot_seconds: int) -> Column:
    """Return the start timestamp of a :func:`time_slot` bucket."""
    return midnight(_EPOCH) + as_column(slot) * slot_seconds * F.expr(
        "INTERVAL 1 SECOND"
    )


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def month_start(date: ColumnOrName) -> Column:
    """Return the first day of a date's month."""
    return F.trunc(date, "month")


def month_name(month_number: ColumnOrName) -> Column:
    """Return the full English name for a month number (1-12)."""
    return F.get(
        nested_literal(MONTH_NAMES, "array<string>"), as_column(month_number) - 1
    )


def weekday_name(date: ColumnOrName) -> Column:
    """Return the full English name of a date's weekday."""
    return F.get(nested_literal(WEEKDAY_NAMES, "array<string>"), F.weekday(date))


def format_hms(seconds: ColumnOrName) -> Column:
    """Format a time of day or duration, given in seconds, as zero-padded ``HH:MM:SS``."""
    seconds = as_column(seconds)
    parts = (F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)
    return F.when(seconds.isNotNull(), F.format_string("%02d:%02d:%02d", *parts))


def parse_hms(text: str) -> int:
    """Convert an ``HH:MM:SS`` config value to seconds."""
    hours, minutes, seconds = (int(part) for part in text.split(":"))
    return hours * 3600 + minutes * 60 + seconds
