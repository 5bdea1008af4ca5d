"""Reusable DataFrame operators."""

from portolan.operators.fill import fill_from_peers, fill_from_peers_window
from portolan.operators.series import (
    gap_runs,
    increments,
    isotonic_fit,
    previous_reported,
    trailing_days,
)
from portolan.operators.versions import (
    delete_where,
    distinct_plans,
    first_per_key,
    latest_per_key,
    lowest_id_per_key,
    unique_payments,
)

__all__ = [
    "delete_where",
    "distinct_plans",
    "fill_from_peers",
    "fill_from_peers_window",
    "first_per_key",
    "gap_runs",
    "increments",
    "isotonic_fit",
    "latest_per_key",
    "lowest_id_per_key",
    "previous_reported",
    "trailing_days",
    "unique_payments",
]
