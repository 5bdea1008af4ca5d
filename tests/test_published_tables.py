"""Stored tables and views that later sessions find by name, and the payoff forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from portolan.operators import distinct_plans
from portolan.plans import contact_center, dashboard, prepayment
from portolan.plans.installments import read_payments
from portolan.sources import load, publish_table
from tests.compare import assert_same, spark_rows
from tests.conftest import duck_for


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("query, sql", [
    (contact_center.contact_center_lookup, contact_center.CONTRACT_OVERVIEW_SQL),
    (dashboard.epidemic_dashboard_job, dashboard.EPIDEMIC_DAYS_SQL),
    (prepayment.loan_prepayment_forecast, prepayment.PREPAYMENT_FORECAST_SQL),
], ids=["contracts", "dashboard", "prepayment"])
def test_matches_equivalent_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck_for(data_dir), sql)


def test_one_contract_is_found_by_name_in_one_bucket(spark, small_dir):
    rows = contact_center.refresh_lookup(spark, small_dir, table="agents").collect()
    wanted = max(rows, key=lambda r: len(r["payments"]))
    later = spark.newSession()
    found = contact_center.find_contract(later, wanted["merchant_id"], wanted["contract_number"], "agents")
    assert found.collect() == [wanted]
    # Buckets are pruned either way, but plans only show it with this setting.
    later.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    found = contact_center.find_contract(later, wanted["merchant_id"], wanted["contract_number"], "agents")
    assert "SelectedBucketsCount: 1 out of 64" in found._jdf.queryExecution().executedPlan().toString()


def test_next_installment_and_contract_without_payments(spark):
    plans = spark.createDataFrame(
        [(1, k, 5, 6, None, day, 3, 10) for k, day in enumerate(
            (dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 4, 30), dt.date(2020, 6, 1), dt.date(2019, 1, 1)))],
        "merchant_id int, contract_number long, client_id long, phone_id long, color_id int, date_purch date, qu_inst int, inst int")
    payments = spark.createDataFrame([], "payment_id long, merchant_id int, contract_number long, date_payment date, payment int")
    names = spark.createDataFrame([], "client_id long, client_name string, phone_number string, phone_id long, phone_name string")
    rows = contact_center.contract_overview(plans, payments, names, names).orderBy("contract_number").collect()
    assert [r["next_installment_date"] for r in rows] == [None, None, dt.date(2020, 5, 30), dt.date(2020, 6, 1), None]
    assert rows[0]["payments"] == [] and (rows[0]["paid"], rows[0]["balance"], rows[0]["debt"]) == (0, 30, 30)


def test_dashboard_keeps_the_callers_names(spark, small_dir):
    place = load(spark, small_dir, "case_reports").where("continent IS NOT NULL").first()["location"]
    result = dashboard.epidemic_dashboard_job(spark, small_dir, "chart_days", "chart_view", [f"{place.upper()}  "])
    later = spark.newSession()
    assert spark_rows(later.table("chart_view")) == spark_rows(later.table("chart_days")) == spark_rows(result)
    assert {r["location"] for r in result.select("location").distinct().collect()} == {place}


def test_publishing_replaces_only_published_tables(spark):
    publish_table(spark.range(3), "numbers_published")
    old = spark.table("numbers_published")
    publish_table(spark.range(5), "numbers_published", "id", 4)
    assert (old.count(), spark.table("numbers_published").count()) == (3, 5)
    spark.range(2).createOrReplaceTempView("numbers_view")
    with pytest.raises(ValueError):
        publish_table(spark.range(1), "numbers_view")


def test_forecast_beats_the_average(spark, mid_dir):
    plans, payments = distinct_plans(load(spark, mid_dir, "installment_plan")), read_payments(spark, mid_dir)
    total = {"forecast": 0.0, "average": 0.0}
    for as_of in (dt.date(2019, 12, 31), dt.date(2020, 6, 30), dt.date(2020, 12, 31)):
        row = prepayment.backtest(plans, payments, as_of).agg(
            F.sum(F.abs(F.col("expected") - F.col("actual"))).alias("forecast"), F.sum(F.abs(F.col("average") - F.col("actual"))).alias("average")).first()
        total = {k: v + row[k] for k, v in total.items()}
    assert total["forecast"] < total["average"], total
