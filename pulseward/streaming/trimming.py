"""Retention helpers for stream history. The retention cutoff (``horizon``) is always the start of a UTC day."""

from collections.abc import Collection
from datetime import UTC, datetime, timedelta

from pulseward.functions.times import day_order, to_utc_date

HISTORY_DAYS = 30


def get_retention_cutoff(
    days: Collection[str], as_of: datetime, keep_days: int
) -> str | None:
    """Return the cutoff date for a history with rows on ``days``, or None if nothing would be trimmed.

    The latest day is always retained, so an incorrect ``as_of`` can't make a stream reject all of its input.
    """
    if keep_days < 0:
        raise ValueError("keep_days must not be negative")
    requested_cutoff = str((as_of.astimezone(UTC) - timedelta(days=keep_days)).date())
    horizon = min(
        requested_cutoff,
        max(days, key=day_order, default=requested_cutoff),
        key=day_order,
    )
    return horizon if any(is_trimmed_day(day, horizon) for day in days) else None


def is_trimmed_day(day: str, horizon: str) -> bool:
    """Return whether ``day`` is before the retention cutoff."""
    return day_order(day) < day_order(horizon)


def is_before_cutoff(ts_column: str, horizon: str) -> str:
    """Return a SQL predicate matching rows whose ``ts_column`` is before the retention cutoff."""
    return f"({to_utc_date(ts_column)} < DATE '{horizon}') IS TRUE"
