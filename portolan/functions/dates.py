"""Calendar expressions used by the loan book and the time-series reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Day-first text form of a date, as shown on contract reports (e.g. 30.04.2020).
DAY_FIRST_FORMAT = "dd.MM.yyyy"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date_literal(value: _dt.date | str) -> Column:
    """A date literal from a ``datetime.date`` or ISO text ``yyyy-MM-dd``."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def month_diff(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Number of calendar-month boundaries from ``a`` to ``b`` (signed): 31 January to
    1 February is 1. Unlike ``months_between`` it ignores the day of month."""
    a, b = _col(a), _col(b)
    return (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)


def format_day(c: ColumnOrName) -> Column:
    """Date as ``dd.MM.yyyy`` text."""
    return F.date_format(_col(c), DAY_FIRST_FORMAT)


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def week_start(c: ColumnOrName) -> Column:
    """The Monday on or before the date, as a date."""
    return F.date_trunc("week", _col(c)).cast("date")


def whole_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole days from ``start`` to ``end`` (both dates or midnight timestamps)."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def add_months_clamped(c: ColumnOrName, n: ColumnOrName | int) -> Column:
    """Add ``n`` months; a day past the target month's end becomes its last day."""
    months = F.lit(n) if isinstance(n, int) else _col(n)
    return F.add_months(_col(c), months)


def month_ends(first: _dt.date | str, last: _dt.date | str) -> Column:
    """Array of month-end dates from ``first``'s month through ``last``'s month."""
    first_c, last_c = as_date_literal(first), as_date_literal(last)
    starts = F.sequence(F.trunc(first_c, "month"), F.trunc(last_c, "month"), F.expr("interval 1 month"))
    return F.transform(starts, lambda d: F.last_day(d))


def _months_until(month: Column, targets: tuple[int, ...]) -> Column:
    """Smallest ``j >= 1`` such that ``month + j`` (mod 12) is one of ``targets``."""
    steps = [F.pmod(F.lit(t) - month - 1, F.lit(12)) + 1 for t in targets]
    return steps[0] if len(steps) == 1 else F.least(*steps)


def drifted_day(start: ColumnOrName, k: ColumnOrName) -> Column:
    """Day of month of the ``k``-th date when each date is the previous one plus one
    calendar month, clamped to month end (31 January, 29 February, 29 March, ...).

    The day is the start day capped by the shortest month passed so far. Only Februaries
    (28 or 29 days) and the 30-day months can lower it, so the cap is: 31 until the first
    30-day month, then 30 until the first February, then that February's length, and 28
    from the February after a leap February. This is O(1) per row instead of a running
    minimum over all earlier months.
    """
    start, k = _col(start), _col(k)
    first_month = F.trunc(start, "month")
    m = F.month(start)
    to_feb = _months_until(m, (2,))
    to_30 = _months_until(m, (4, 6, 9, 11))
    feb_year = F.year(F.add_months(first_month, to_feb))
    feb_len = F.dayofmonth(F.last_day(F.make_date(feb_year, F.lit(2), F.lit(1))))
    cap = (
        F.when((k >= to_feb + 12) & (feb_len == 29), F.lit(28))
        .when(k >= to_feb, feb_len)
        .when(k >= to_30, F.lit(30))
        .otherwise(F.lit(31))
    )
    return F.least(F.dayofmonth(start), cap)


def drifted_date(start: ColumnOrName, k: ColumnOrName) -> Column:
    """The ``k``-th date of a month-by-month series from ``start`` with month-end drift."""
    start, k = _col(start), _col(k)
    month_k = F.add_months(F.trunc(start, "month"), k)
    return F.make_date(F.year(month_k), F.month(month_k), drifted_day(start, k))


# Month-first text form of a report date, as entered by users (e.g. 04.30.2020).
MONTH_FIRST_FORMAT = "MM.dd.yyyy"


def parse_day(c: ColumnOrName, fmt: str = MONTH_FIRST_FORMAT) -> Column:
    """Date from text in ``fmt``; NULL when the text does not match."""
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("date")
