"""Month-end run: every report is written, computed from the validated inputs."""

from __future__ import annotations

import datetime as dt

from portolan.plans import ingest
from portolan.plans import installments as book
from portolan.plans import month_end
from portolan.sources import load, read_table
from tests.compare import spark_rows


def test_month_end_run_writes_all_reports(spark, small_dir):
    manifest = {r.report: r for r in month_end.month_end_reporting_run(spark, small_dir).collect()}
    assert set(manifest) == {
        "contract_arrears", "portfolio_aging", "merchant_aging", "contract_card", "contract_ledger",
        "contract_balance", "top_debtors", "buyer_exposure", "collection_forecast",
    }
    raw_plans = load(spark, small_dir, "installment_plan")
    plans, _ = ingest.validate_contracts(raw_plans)
    payments, _ = ingest.validate_payments(load(spark, small_dir, "payments"), raw_plans)
    aging = read_table(spark, manifest["portfolio_aging"].path)
    assert spark_rows(aging) == spark_rows(book.portfolio_aging(plans, payments))
    assert manifest["contract_arrears"].rows == plans.count()


def test_report_date_reaches_every_report(spark, small_dir):
    as_of = dt.date(2019, 9, 30)
    manifest = {r.report: r for r in month_end.month_end_reporting_run(spark, small_dir, as_of).collect()}
    assert {r.as_of for r in manifest.values()} == {as_of}
    raw_plans = load(spark, small_dir, "installment_plan")
    plans, _ = ingest.validate_contracts(raw_plans)
    payments, _ = ingest.validate_payments(load(spark, small_dir, "payments"), raw_plans)
    want = {"contract_balance": book.balance(plans, payments, as_of), "top_debtors": book.top_debtors(plans, payments, as_of),
            "buyer_exposure": book.buyer_exposure(plans, payments, load(spark, small_dir, "buyers"), as_of)}
    for name, report in want.items():
        assert spark_rows(read_table(spark, manifest[name].path)) == spark_rows(report)
