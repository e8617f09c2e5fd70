"""Timestamp arithmetic and ISO-8601 parsing and formatting. Always uses UTC, regardless of the session time zone."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pulseward.functions.sql import literal, matches

# Durations in microseconds, the unit of Spark timestamps.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
_ZONED_TIME_PATTERN = _LOCAL_TIME_PATTERN + r"(Z|[+-]\d\d:\d\d)"


class Period(NamedTuple):
    """A half-open time interval, ``[start, end)``."""

    start: datetime
    end: datetime

    @classmethod
    def before(cls, end: datetime, **duration: float) -> "Period":
        """Return the period of the given duration ending at ``end``, for example ``Period.before(now, hours=2)``."""
        return cls(end - timedelta(**duration), end)

    def holds(self, ts: str = "ts") -> str:
        """Build a predicate that checks ``ts`` is within this period and can be pushed down to the table scan."""
        return f"{ts} >= {literal(self.start)} AND {ts} < {literal(self.end)}"


def add_micros(ts: str, micros: int | str) -> str:
    """Add a number of microseconds to ``ts``."""
    return f"timestamp_micros(unix_micros({ts}) + {micros})"


def micros_between(earlier: str, later: str) -> str:
    """Return the number of microseconds from ``earlier`` to ``later``."""
    return f"(unix_micros({later}) - unix_micros({earlier}))"


def floor_timestamp(ts: str, micros: int) -> str:
    """Round ``ts`` down to a multiple of ``micros`` since the epoch."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {micros}))"


def to_utc_date(ts: str) -> str:
    """Return the UTC date of ``ts``."""
    return f"date_from_unix_date(int(floor(unix_seconds({ts}) / 86400)))"


def day_order(day: str) -> tuple[int, ...]:
    """Return a sort key for a Spark-formatted date string, whose year may be signed or longer than four digits."""
    return tuple(map(int, day.rsplit("-", 2)))


def format_utc_timestamp(ts: str) -> str:
    """Format ``ts`` in UTC, for example ``2026-04-10 09:05:00``."""
    return f"string(timestampadd(SECOND, unix_seconds({ts}), TIMESTAMP_NTZ '1970-01-01 00:00:00'))"


def format_iso_timestamp(ts: str) -> str:
    """Format ``ts`` as ISO-8601, truncated to milliseconds, for example ``2026-04-10T09:05:00.000Z``."""
    millis = f"lpad(string(pmod(unix_millis({ts}), 1000)), 3, '0')"
    return f"concat(replace({format_utc_timestamp(ts)}, ' ', 'T'), '.', {millis}, 'Z')"


def parse_iso_timestamp(text: str) -> str:
    """Parse ISO-8601 ``text`` into a timestamp, truncated to milliseconds. Return null for any other format.

    Timestamps without a time zone are treated as UTC.
    """
    zoned = f"""CASE WHEN {matches(text, _ZONED_TIME_PATTERN)} THEN {text}
                     WHEN {matches(text, _LOCAL_TIME_PATTERN)} THEN concat({text}, 'Z') END"""
    return f"timestamp_millis(unix_millis(try_cast({zoned} AS timestamp_ltz)))"
