"""Batch ingest: equivalent SQL, multi-run merges and re-run idempotency."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portolan.plans import ingest
from portolan.sources import load, run_dir
from portolan.sources.schemas import CURRENT_CASES
from tests.compare import assert_same, spark_rows
from tests.conftest import duck_for

CASES = [
    (ingest.ingest_case_reports, ingest.INGEST_CASES_SQL),
    (ingest.ingest_vaccination_reports, ingest.INGEST_VACCINATIONS_SQL),
    (ingest.ingest_installment_contracts, ingest.INGEST_CONTRACTS_SQL),
    (ingest.ingest_payments_job, ingest.INGEST_PAYMENTS_SQL),
]

@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_equivalent_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck_for(data_dir), sql)

def test_case_merge_over_runs_equals_single_load_and_reruns_change_nothing(spark, odd_dir):
    raw = load(spark, odd_dir, "case_reports")
    single = ingest.ingest_reports(spark, raw, run_dir(spark, "t_single"), ingest.DEATH_COUNTS, CURRENT_CASES)
    root = run_dir(spark, "t_runs")
    # Deliver the rows in three runs, newest publications first, then re-run the first run.
    cut1, cut2 = "2021-01-01", "2022-01-01"
    runs = [
        raw.filter(F.col("loaded_at") >= F.lit(cut2).cast("timestamp_ntz")),
        raw.filter((F.col("loaded_at") >= F.lit(cut1).cast("timestamp_ntz")) & (F.col("loaded_at") < F.lit(cut2).cast("timestamp_ntz"))),
        raw.filter(F.col("loaded_at") < F.lit(cut1).cast("timestamp_ntz")),
    ]
    for part in runs + runs[:1]:
        table = ingest.ingest_reports(spark, part, root, ingest.DEATH_COUNTS, CURRENT_CASES)
    assert spark_rows(table) == spark_rows(single)

def test_payments_rerun_appends_nothing(spark, small_dir):
    root = run_dir(spark, "t_pay")
    pays, plans = load(spark, small_dir, "payments"), load(spark, small_dir, "installment_plan")
    first = ingest.ingest_payments(spark, pays, plans, root).count()
    second = ingest.ingest_payments(spark, pays, plans, root)
    assert second.count() == first
    assert second.select("payment_id").distinct().count() == first

def test_contracts_quarantine_reasons(spark):
    # Invented plan rows: a valid one, a zero-month one, and a key with two different rows.
    rows = [
        (10, 1, 5, 7, 1, "2020-01-15", 6, 100),
        (10, 2, 5, 7, 1, "2020-01-15", 0, 100),
        (11, 3, 5, 7, 1, "2020-01-15", 6, 100),
        (11, 3, 5, 7, 2, "2020-01-15", 6, 100),
        (10, 1, 5, 7, 1, "2020-01-15", 6, 100),
    ]
    df = spark.createDataFrame(rows, "merchant_id int, contract_number long, client_id long, phone_id long, color_id int, d string, qu_inst int, inst int")
    df = df.withColumn("date_purch", F.to_date("d")).select(
        "merchant_id", "contract_number", "client_id", "phone_id", "color_id", "date_purch", "qu_inst", "inst"
    )
    valid, rejected = ingest.validate_contracts(df)
    assert [tuple(r) for r in valid.select("merchant_id", "contract_number").collect()] == [(10, 1)]
    reasons = {(r.contract_number, r.reason) for r in rejected.collect()}
    assert reasons == {
        (2, "qu_inst missing or below 1"),
        (3, "conflicting rows for contract"),
    }


def test_compaction_keeps_the_table_and_drops_old_deltas_from_reads(spark, small_dir):
    from portolan.sources.versioned import committed_versions, read_log

    raw = load(spark, small_dir, "case_reports")
    root = run_dir(spark, "t_compact")
    cut = F.lit("2021-06-01").cast("timestamp_ntz")
    ingest.ingest_reports(spark, raw.filter(F.col("loaded_at") < cut), root, ingest.DEATH_COUNTS, CURRENT_CASES)
    before = ingest.ingest_reports(spark, raw.filter(F.col("loaded_at") >= cut), root, ingest.DEATH_COUNTS, CURRENT_CASES)
    expected = spark_rows(before)
    after = ingest.compact_reports(spark, root, CURRENT_CASES)
    assert spark_rows(after) == expected
    base = committed_versions(spark, root)[-1]
    assert read_log(spark, root, CURRENT_CASES).select("_version").distinct().collect()[0][0] == base
    rerun = ingest.ingest_reports(spark, raw, root, ingest.DEATH_COUNTS, CURRENT_CASES)
    assert spark_rows(rerun) == expected
    assert read_log(spark, root, CURRENT_CASES).filter(F.col("_version") > base).count() == 0


def test_contract_upsert_replaces_changed_rows(spark):
    # Invented plans: run 1 stores two contracts, run 2 changes the amount of one.
    schema = "merchant_id int, contract_number long, client_id long, phone_id long, color_id int, date_purch date, qu_inst int, inst int"
    import datetime as dt

    day = dt.date(2020, 1, 15)
    first = spark.createDataFrame([(10, 1, 5, 7, 1, day, 6, 100), (10, 2, 5, 7, 1, day, 6, 100)], schema)
    second = spark.createDataFrame([(10, 2, 5, 7, 1, day, 6, 150)], schema)
    root = run_dir(spark, "t_upsert")
    ingest.ingest_contracts(spark, first, root)
    table = ingest.ingest_contracts(spark, second, root)
    assert sorted((r.contract_number, r.inst) for r in table.collect()) == [(1, 100), (2, 150)]
    again = ingest.ingest_contracts(spark, second, root)
    assert sorted((r.contract_number, r.inst) for r in again.collect()) == [(1, 100), (2, 150)]
