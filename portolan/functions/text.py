"""Text expressions: address splitting, case-insensitive matching, recoding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Longest part a right-to-left dotted-name split returns; longer parts read as NULL.
MAX_NAME_PART = 128
# Most parts a right-to-left dotted-name split accepts; more gives NULL for every part.
MAX_NAME_PARTS = 4


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: ColumnOrName) -> Column:
    """Key for comparisons that ignore case and trailing spaces."""
    return F.lower(F.rtrim(_col(c)))


def in_list_ignore_case(c: ColumnOrName, values: Iterable[str]) -> Column:
    """Membership in ``values``, ignoring case and trailing spaces on both sides."""
    folded = sorted({v.rstrip(" ").lower() for v in values})
    return fold(c).isin(folded)


def ends_with_ignore_case(c: ColumnOrName, suffix: str) -> Column:
    return F.lower(_col(c)).endswith(suffix.lower())


def before_first(c: ColumnOrName, sep: str = ",") -> Column:
    """Text before the first ``sep``; NULL when there is none."""
    c = _col(c)
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substring(c, F.lit(1), pos - 1))


def after_first(c: ColumnOrName, sep: str = ",") -> Column:
    """Text after the first ``sep``, untrimmed; the whole text when there is none."""
    c = _col(c)
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substring(c, pos + 1, F.length(c))).otherwise(c)


def dotted_parts(c: ColumnOrName, separators: str = ",") -> Column:
    """Split into dot-separated parts after turning each separator into a period."""
    c = _col(c)
    for s in separators:
        c = F.replace(c, F.lit(s), F.lit("."))
    return F.split(c, r"\.", -1)


def part_from_right(parts: Column, n: int) -> Column:
    """The ``n``-th part counted from the right (1 = last) of a dotted-name split.

    More than four parts gives NULL for every ``n``; so does a missing part, an empty
    part or one longer than 128 characters. Parts are not trimmed.
    """
    size = F.size(parts)
    part = F.when(size >= n, F.element_at(parts, -n))
    ok = (size <= MAX_NAME_PARTS) & (F.length(part) > 0) & (F.length(part) <= MAX_NAME_PART)
    return F.when(ok, part)


def owner_parts(c: ColumnOrName) -> tuple[Column, Column, Column]:
    """Street, city and state of a ``street, city, state`` text, read right to left."""
    parts = dotted_parts(c)
    return part_from_right(parts, 3), part_from_right(parts, 2), part_from_right(parts, 1)


def recode(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace values found in ``mapping`` (matched ignoring case and trailing spaces);
    other values, and NULL, pass through unchanged."""
    c = _col(c)
    out = None
    for src, dst in mapping.items():
        cond = fold(c) == F.lit(src.rstrip(" ").lower())
        out = F.when(cond, F.lit(dst)) if out is None else out.when(cond, F.lit(dst))
    return c if out is None else out.otherwise(c)


def normalize_name(c: ColumnOrName) -> Column:
    """Trimmed, inner white-space runs made one space, lower-cased."""
    squeezed = F.regexp_replace(_col(c), r"\s+", " ")
    return F.lower(F.regexp_replace(squeezed, r"^\s+|\s+$", ""))


def city_key(c: ColumnOrName) -> Column:
    """Upper-cased, trimmed city for grouping."""
    return F.upper(F.trim(_col(c)))


def concat_text(*cols: ColumnOrName) -> Column:
    """Join values as text; NULL contributes an empty string (never a NULL result)."""
    return F.concat_ws("", *[_col(c).cast("string") for c in cols])


def trimmed_length(c: ColumnOrName) -> Column:
    """Length in characters, ignoring trailing spaces."""
    return F.length(F.rtrim(_col(c)))
