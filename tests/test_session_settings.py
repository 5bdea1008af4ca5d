"""Results do not depend on session settings a caller may change: ANSI mode, the session
time zone and the shuffle partition count."""

from __future__ import annotations

import pytest

from portolan.plans import installments, sales, timeseries
from portolan.streaming import jobs
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (installments.arrears_aging_report, installments.PORTFOLIO_AGING_SQL),
    (installments.loan_schedule_report, installments.SCHEDULE_SQL),
    (timeseries.ts_late_reports, timeseries.LATE_REPORTS_SQL),
    (timeseries.ts_weekly_totals, timeseries.WEEKLY_TOTALS_SQL),
    (sales.sales_parcel_history, sales.PARCEL_HISTORY_SQL),
    (jobs.stream_daily_payment_totals, jobs.DAILY_PAYMENT_TOTALS_SQL),
]


@pytest.fixture()
def unusual_session(spark):
    settings = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "37",
    }
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_same_results_under_other_settings(spark, small_dir, unusual_session, query, sql):
    assert_same(query(spark, small_dir), duck_for(small_dir), sql)
