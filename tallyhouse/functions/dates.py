"""Date and time helpers. All are independent of the session time zone."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, make_dt_interval, month, year


def in_date_range(column: str, start: date | None, end: date | None) -> Column:
    """Check whether a date is within inclusive bounds; a bound of ``None`` is ignored."""
    condition = lit(True)
    if start is not None:
        condition &= col(column) >= start
    if end is not None:
        condition &= col(column) <= end
    return condition


def get_quarter_bounds(day: date) -> tuple[date, date]:
    """Return the first and last day of the calendar quarter containing ``day``."""
    last_month = (day.month + 2) // 3 * 3
    _, last_day = calendar.monthrange(day.year, last_month)
    return date(day.year, last_month - 2, 1), date(day.year, last_month, last_day)


def calendar_months_between(start: str, end: str) -> Column:
    """Return the number of calendar months from date column ``start`` to date column ``end``."""
    return 12 * (year(end) - year(start)) + month(end) - month(start)


def period_number(column: str, start_dates: Sequence[date]) -> Column:
    """Return the 1-based period of a ``timestamp_ntz``; each start date begins a new period."""
    return sum(
        ((col(column) >= start_of_day(day)).cast("int") for day in start_dates), lit(1)
    )


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def truncate_to_hour(column: str) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour.

    ``date_trunc`` would convert through the session time zone and shift times in a DST gap.
    """
    midnight = col(column).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(column))
