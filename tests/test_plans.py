"""Plan shape: no Cartesian products or nested-loop joins, no window without a partition
key, Python only where documented, and filters and projections reach the Parquet scan."""

from __future__ import annotations

import pytest

from portolan.plans import installments, sales, timeseries

# Steps that run Python by design: the isotonic fit and nothing else among these.
PYTHON_ALLOWED = {"ts_monotone_counters"}

QUERIES = {
    "arrears_aging_report": installments.arrears_aging_report,
    "contract_ledger_report": installments.contract_ledger_report,
    "loan_aging_history": installments.loan_aging_history_report,
    "loan_roll_rates": installments.loan_roll_rates_report,
    "loan_installment_allocation": installments.loan_installment_allocation_report,
    "loan_top_debtors": installments.loan_top_debtors_report,
    "contract_audit_sample": installments.contract_audit_sample_report,
    "loan_cohort_collection_rate": installments.loan_cohort_collection_rate_report,
    "loan_dunning_candidates": installments.loan_dunning_candidates_report,
    "loan_payment_channel_mix": installments.loan_payment_channel_mix_report,
    "loan_early_payoff": installments.loan_early_payoff_report,
    "ts_coverage": timeseries.ts_coverage,
    "ts_rolling_average": timeseries.ts_rolling_average,
    "ts_rollup_consistency": timeseries.ts_rollup_consistency,
    "ts_monotone_counters": timeseries.ts_monotone_counters,
    "housing_cleanup": sales.housing_cleanup,
    "sales_parcel_history": sales.sales_parcel_history,
    "ts_vaccination_rollup_consistency": timeseries.ts_vaccination_rollup_consistency,
    "clean_fill_candidates": sales.clean_fill_candidates,
    "buyer_duplicate_candidates": sales.buyer_duplicate_candidates,
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, mid_dir, name):
    fn = QUERIES[name]
    if name == "housing_cleanup":
        from portolan.sources import load
        df = fn(load(spark, mid_dir, "property_sales"))
    else:
        df = fn(spark, mid_dir)
    plan = physical_plan(df)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan, "a window or sort collapses to one partition"
    python_ops = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
    if name not in PYTHON_ALLOWED:
        assert not any(op in plan for op in python_ops), plan
    else:
        assert "BatchEvalPython" not in plan


@pytest.fixture()
def full_metadata(spark):
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "10000")
    yield
    spark.conf.set(key, old)


def test_single_contract_filter_reaches_scan(spark, mid_dir, full_metadata):
    df = installments.contract_card_report(spark, mid_dir, merchant_id=11, contract_number=2)
    scans = [line for line in physical_plan(df).splitlines() if "installment_plan.parquet" in line]
    assert scans and all("EqualTo(merchant_id,11)" in line and "EqualTo(contract_number,2)" in line for line in scans)


def test_projection_reaches_scan(spark, mid_dir, full_metadata):
    plan = physical_plan(timeseries.ts_peak_deaths_continent(spark, mid_dir))
    assert "ReadSchema: struct<continent:string,location:string,date:timestamp_ntz,total_deaths:string,loaded_at:timestamp_ntz>" in plan


def test_broadcast_only_below_the_bound(spark, small_dir):
    from portolan.plans.common import broadcast_bounded
    from portolan.sources import load

    colors = load(spark, small_dir, "colors")
    payments = load(spark, small_dir, "payments")
    hinted = broadcast_bounded(colors, max_rows=100)
    refused = broadcast_bounded(payments, max_rows=100)
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in refused._jdf.queryExecution().logical().toString().lower()
