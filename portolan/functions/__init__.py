"""Column expressions shared by the jobs. All are native Spark expressions, so they stay
inside whole-stage code generation; none runs Python per row."""

from portolan.functions.dates import (
    add_months_clamped,
    as_date_literal,
    drifted_date,
    drifted_day,
    format_day,
    month_diff,
    month_ends,
    month_start,
    parse_day,
    week_start,
    whole_days,
)
from portolan.functions.numbers import parse_int, percent, percent_of_ratio, safe_ratio
from portolan.functions.text import (
    after_first,
    before_first,
    city_key,
    concat_text,
    dotted_parts,
    ends_with_ignore_case,
    fold,
    in_list_ignore_case,
    normalize_name,
    owner_parts,
    part_from_right,
    recode,
    trimmed_length,
)

__all__ = [
    "add_months_clamped",
    "after_first",
    "as_date_literal",
    "before_first",
    "drifted_date",
    "drifted_day",
    "city_key",
    "concat_text",
    "dotted_parts",
    "ends_with_ignore_case",
    "fold",
    "format_day",
    "in_list_ignore_case",
    "month_diff",
    "month_ends",
    "month_start",
    "normalize_name",
    "owner_parts",
    "parse_day",
    "parse_int",
    "part_from_right",
    "percent",
    "percent_of_ratio",
    "recode",
    "safe_ratio",
    "trimmed_length",
    "week_start",
    "whole_days",
]
