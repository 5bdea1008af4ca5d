"""Month-end reporting run: ingest the new reports and payments, then produce every
contract and loan-book report for one report date.

The run writes into one fresh folder:

- ``tables/``: current case and vaccination tables, validated contracts and payments
  (with quarantine folders), via the batch ingest jobs;
- ``reports/<name>``: contract card, ledger, balance, per-contract arrears, portfolio
  aging, merchant aging, top debtors, buyer exposure and collection forecast.

The per-contract arrears table is written once; aging, balances, top debtors and buyer
exposure are read from it, so payments are summed up a single time. Independent ingests and reports
are submitted from a small thread pool so their Spark jobs share the cluster. The run
returns a manifest with one row per written report.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from portolan.plans import ingest
from portolan.plans import installments as book
from portolan.sources import load, read_table, replace_table, run_dir
from portolan.sources.schemas import CURRENT_CASES, CURRENT_VACCINATIONS


def month_end_run(spark: SparkSession, data_dir: str, as_of: _dt.date = book.DEFAULT_AS_OF,
                  root: str | None = None, parallel_reports: int = 4) -> DataFrame:
    root = root or run_dir(spark, "month_end")
    plans_raw = load(spark, data_dir, "installment_plan")
    # The four ingests are independent; they run side by side.
    steps = {
        "cases": lambda: ingest.ingest_reports(spark, load(spark, data_dir, "case_reports"), f"{root}/tables/cases",
                                               ingest.DEATH_COUNTS, CURRENT_CASES),
        "vaccinations": lambda: ingest.ingest_reports(spark, load(spark, data_dir, "vaccination_reports"),
                                                      f"{root}/tables/vaccinations", ingest.VACCINATION_COUNTERS,
                                                      CURRENT_VACCINATIONS),
        "contracts": lambda: ingest.ingest_contracts(spark, plans_raw, f"{root}/tables/contracts"),
        "payments": lambda: ingest.ingest_payments(spark, load(spark, data_dir, "payments"), plans_raw,
                                                   f"{root}/tables/payments"),
    }
    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        tables = {name: f.result() for name, f in futures.items()}
    plans, payments = tables["contracts"], tables["payments"]
    merchants, buyers = load(spark, data_dir, "merchants"), load(spark, data_dir, "buyers")
    phones, brands, colors = (load(spark, data_dir, t) for t in ("phones", "brands", "colors"))

    def write(name: str, df: DataFrame) -> tuple[str, str]:
        path = f"{root}/reports/{name}"
        replace_table(df, path)
        return name, path

    # The arrears table feeds most reports, so it is written first; the other reports are
    # independent and are submitted together so their stages share the cluster.
    written = [write("contract_arrears", book.arrears(plans, payments, as_of))]
    arrears = read_table(spark, written[0][1])
    reports = {
        "portfolio_aging": book.aging_from_book(arrears),
        "merchant_aging": book.merchant_aging_from_book(arrears, merchants),
        "contract_card": book.contract_card(plans, merchants, buyers, phones, brands, colors, as_of),
        "contract_ledger": book.ledger(plans, payments),
        "contract_balance": book.balance_from_book(arrears),
        "top_debtors": book.top_debtors_from_book(arrears),
        "buyer_exposure": book.buyer_exposure_from_book(arrears, buyers),
        "collection_forecast": book.collection_forecast(plans, as_of),
    }
    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        written += list(pool.map(lambda item: write(*item), reports.items()))

    manifest = [(name, read_table(spark, path).count(), path, as_of) for name, path in written]
    return spark.createDataFrame(manifest, "report string, rows long, path string, as_of date")


def month_end_reporting_run(spark: SparkSession, data_dir: str, as_of: _dt.date = book.DEFAULT_AS_OF) -> DataFrame:
    """Ingest everything new and write all reports for the report date ``as_of``."""
    return month_end_run(spark, data_dir, as_of)
