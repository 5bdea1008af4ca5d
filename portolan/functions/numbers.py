"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text that holds an integer: optional minus sign, then ASCII digits only.
INTEGER_TEXT = r"^-?[0-9]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: ColumnOrName) -> Column:
    """Read integer text as a long: the trimmed text must be an optional minus sign and
    digits; anything else (the empty string, decimals, words, overflow) becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("long"))


def safe_ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """``a / b`` as doubles; NULL when either is NULL or ``b`` is 0."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def percent(a: ColumnOrName, b: ColumnOrName, scale: int = 2) -> Column:
    """``round(a / b * 100, scale)``, rounding half away from zero on the shortest decimal
    form of the double; NULL when either input is NULL or ``b`` is 0."""
    return F.round(safe_ratio(a, b) * F.lit(100.0), scale)


def percent_of_ratio(ratio: ColumnOrName, scale: int = 2) -> Column:
    """``round(ratio * 100, scale)`` for a quotient computed elsewhere (e.g. a max of
    quotients)."""
    return F.round(_col(ratio) * F.lit(100.0), scale)
