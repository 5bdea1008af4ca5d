"""Structured Streaming versions of the ingest jobs and running totals."""

from portolan.streaming.jobs import (
    contract_paid_stream,
    daily_payment_totals_stream,
    payments_ingest_stream,
    table_stream,
    upsert_case_stream,
    vaccination_increment_stream,
)

__all__ = [
    "contract_paid_stream",
    "daily_payment_totals_stream",
    "payments_ingest_stream",
    "table_stream",
    "upsert_case_stream",
    "vaccination_increment_stream",
]
