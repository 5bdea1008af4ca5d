"""Streaming jobs: a table fed in chunks, stopped part-way and restarted, must end equal
to the batch result."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from portolan.plans import ingest, timeseries
from portolan.sources import load, run_dir
from portolan.streaming import jobs
from tests.compare import assert_same, spark_rows
from tests.conftest import duck_for

CHUNKS = 4


def write_chunks(spark, data_dir: str, table: str) -> list[str]:
    """Copy ``table`` into CHUNKS files that keep its row order; returns their folders."""
    rows = load(spark, data_dir, table).coalesce(1).withColumn("__i", F.monotonically_increasing_id())
    total = rows.count()
    base = tempfile.mkdtemp(prefix=f"chunks-{table}-")
    folders = []
    for k in range(CHUNKS):
        lo, hi = total * k // CHUNKS, total * (k + 1) // CHUNKS
        folder = os.path.join(base, f"part-{k:03d}")
        rows.filter((F.col("__i") >= lo) & (F.col("__i") < hi)).drop("__i").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def run_in_two_legs(spark, table: str, data_dir: str, start):
    """Stream the first chunk, stop, then restart from the checkpoint with all chunks."""
    folders = write_chunks(spark, data_dir, table)
    feed = tempfile.mkdtemp(prefix=f"feed-{table}-")
    root = run_dir(spark, f"test_stream_{table}")
    os.rename(folders[0], os.path.join(feed, os.path.basename(folders[0])))
    start(jobs.table_stream(spark, feed, table, files_per_trigger=1), root)
    for f in folders[1:]:
        os.rename(f, os.path.join(feed, os.path.basename(f)))
    return start(jobs.table_stream(spark, feed, table, files_per_trigger=1), root)


@pytest.fixture(scope="module")
def data_dir(mid_dir):
    return mid_dir


def test_case_upsert_equals_batch_ingest(spark, data_dir):
    out = run_in_two_legs(spark, "case_reports", data_dir, lambda s, r: jobs.upsert_case_stream(spark, s, r))
    assert_same(out, duck_for(data_dir), ingest.INGEST_CASES_SQL)


def test_vaccination_increments_equal_batch(spark, data_dir):
    out = run_in_two_legs(spark, "vaccination_reports", data_dir, lambda s, r: jobs.vaccination_increment_stream(spark, s, r))
    assert_same(out, duck_for(data_dir), timeseries.VACCINATION_INCREMENTS_SQL)


def test_payments_ingest_equals_batch(spark, data_dir):
    plans = load(spark, data_dir, "installment_plan")
    out = run_in_two_legs(spark, "payments", data_dir, lambda s, r: jobs.payments_ingest_stream(spark, s, plans, r))
    assert_same(out, duck_for(data_dir), ingest.INGEST_PAYMENTS_SQL)


def test_contract_paid_equals_batch(spark, data_dir):
    plans = load(spark, data_dir, "installment_plan")
    out = run_in_two_legs(spark, "payments", data_dir, lambda s, r: jobs.contract_paid_stream(spark, s, plans, r))
    assert_same(out, duck_for(data_dir), jobs.CONTRACT_PAID_SQL)


def test_daily_totals_equal_batch(spark, data_dir):
    out = run_in_two_legs(spark, "payments", data_dir, lambda s, r: jobs.daily_payment_totals_stream(spark, s, r))
    assert_same(out, duck_for(data_dir), jobs.DAILY_PAYMENT_TOTALS_SQL)


def test_each_day_is_written_once_when_it_closes(spark, tmp_path):
    """A feed made up for the test, in three files: the second closes the first day, the third brings a
    late payment and a repeated one."""
    import datetime as dt

    schema = "payment_id long, merchant_id int, contract_number long, date_payment date, payment int, channel string, received_at timestamp_ntz"
    row = lambda i, day, amount, received: (i, 1, 1, dt.date(2020, 1, day), amount, "web", dt.datetime(2020, 1, received, 12))
    files = [[row(1, 1, 10, 1), row(2, 2, 20, 2)], [row(3, 9, 5, 9)], [row(4, 1, 99, 10), row(1, 1, 10, 10), row(5, 3, None, 10)]]
    feed, root = str(tmp_path / "feed"), str(tmp_path / "out")
    after = []
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{feed}/{n}")
        result = jobs.daily_payment_totals_stream(spark, jobs.table_stream(spark, feed, "payments"), root)
        closed = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/closed") if n else result.limit(0)
        after.append((sorted(tuple(r)[1:] for r in result.collect()), sorted(tuple(r)[1:4] for r in closed.collect())))
    first, second, third, ninth = (dt.date(2020, 1, d) for d in (1, 2, 3, 9))
    assert after[0] == ([(first, 1, 10), (second, 1, 20)], [])
    assert after[1] == ([(first, 1, 10), (second, 1, 20), (ninth, 1, 5)], [(first, 1, 10)])
    assert after[2] == ([(first, 1, 10), (second, 1, 20), (third, 1, None), (ninth, 1, 5)], [(first, 1, 10), (second, 1, 20)])


def test_registered_stream_entry_points_run(spark, small_dir):
    out = jobs.stream_case_reports_upsert(spark, small_dir)
    again = jobs.stream_case_reports_upsert(spark, small_dir)
    assert spark_rows(out) == spark_rows(again)
