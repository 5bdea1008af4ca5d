"""The command-line runner writes a job's result, passing the report date through."""

from __future__ import annotations

import os
import tempfile

import pytest

from portolan.__main__ import main, resolve
from portolan.plans import installments
from tests.compare import spark_rows


def test_cli_writes_job_output(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "balance")
    main(["installments.contract_balance_report", small_dir, "--output", out, "--as-of", "2019-06-30"])
    import datetime as dt

    expected = installments.contract_balance_report(spark, small_dir, as_of=dt.date(2019, 6, 30))
    assert spark_rows(spark.read.parquet(out)) == spark_rows(expected)


def test_cli_reports_on_one_contract(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "schedule")
    row = installments.loan_schedule_report(spark, small_dir).first()
    main(["installments.loan_schedule_report", small_dir, "--output", out,
          "--merchant-id", str(row.merchant_id), "--contract-number", str(row.contract_number)])
    everything = installments.loan_schedule_report(spark, small_dir)
    expected = everything.where(f"merchant_id = {row.merchant_id} AND contract_number = {row.contract_number}")
    assert spark_rows(spark.read.parquet(out)) == spark_rows(expected)


def test_cli_rejects_unknown_jobs_and_dates():
    with pytest.raises(SystemExit):
        resolve("installments.no_such_report")
    with pytest.raises(SystemExit):
        main(["installments.loan_schedule_report", "/nowhere", "--as-of", "2020-04-30"])
