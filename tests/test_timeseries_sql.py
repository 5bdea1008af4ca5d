"""Time-series reports against equivalent SQL at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from portolan.plans import timeseries as ts
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (ts.ts_detail_rows, ts.DETAIL_ROWS_SQL),
    (ts.ts_fatality_rate, ts.FATALITY_RATE_SQL),
    (ts.ts_infection_rate, ts.INFECTION_RATE_SQL),
    (ts.ts_peak_infection, ts.PEAK_INFECTION_SQL),
    (ts.ts_peak_deaths_location, ts.PEAK_DEATHS_LOCATION_SQL),
    (ts.ts_peak_deaths_continent, ts.PEAK_DEATHS_CONTINENT_SQL),
    (ts.ts_global_totals, ts.GLOBAL_TOTALS_SQL),
    (ts.ts_segment_totals, ts.SEGMENT_TOTALS_SQL),
    (ts.ts_coverage, ts.COVERAGE_SQL),
    (ts.coverage_snapshot_job, ts.COVERAGE_SNAPSHOT_SQL),
    (ts.ts_delta_selected, ts.DELTA_SELECTED_SQL),
    (ts.ts_cumulative_delta, ts.CUMULATIVE_DELTA_SQL),
    (ts.vaccination_dynamics_job, ts.VACCINATION_INCREMENTS_SQL),
    (ts.ts_rolling_average, ts.ROLLING_AVERAGE_SQL),
    (ts.ts_reproduction_number, ts.REPRODUCTION_NUMBER_SQL),
    (ts.ts_weekly_totals, ts.WEEKLY_TOTALS_SQL),
    (ts.ts_continent_daily, ts.CONTINENT_DAILY_SQL),
    (ts.ts_rollup_consistency, ts.ROLLUP_CONSISTENCY_SQL),
    (ts.ts_vaccination_rollup_consistency, ts.VACCINATION_ROLLUP_CONSISTENCY_SQL),
    (ts.ts_counter_regressions, ts.COUNTER_REGRESSIONS_SQL),
    (ts.ts_reporting_gaps, ts.REPORTING_GAPS_SQL),
    (ts.ts_late_reports, ts.LATE_REPORTS_SQL),
    (ts.ts_revision_history, ts.REVISION_HISTORY_SQL),
    (ts.ts_first_report_dates, ts.FIRST_REPORT_DATES_SQL),
    (ts.ts_monthly_fatality, ts.MONTHLY_FATALITY_SQL),
    (ts.ts_coverage_monthly, ts.COVERAGE_MONTHLY_SQL),
    (ts.ts_peak_day, ts.PEAK_DAY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_equivalent_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck_for(data_dir), sql)
