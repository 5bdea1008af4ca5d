"""Jobs over tables of several files, and jobs that go on with the folder of an earlier call."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from portolan.plans import ingest
from portolan.sources import load
from portolan.streaming import jobs

TABLES = ("case_reports", "payments", "installment_plan")


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def halves(spark, small_dir, tmp_path_factory):
    """Two data folders whose tables are folders of part files and make up the small tables."""
    base = tmp_path_factory.mktemp("halves")
    for table in TABLES:
        df = load(spark, small_dir, table)
        for i in (0, 1):
            part = df if table == "installment_plan" else df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == i)
            part.repartition(3).write.parquet(str(base / str(i) / f"{table}.parquet"))
    return [str(base / "0"), str(base / "1")]


@pytest.mark.parametrize("stream, batch", [
    (jobs.stream_case_reports_upsert, ingest.ingest_case_reports),
    (jobs.stream_payments_ingest, ingest.ingest_payments_job),
])
def test_stream_reads_all_files_of_a_table(spark, halves, stream, batch):
    found = rows(stream(spark, halves[0]))
    assert found and len(found) == len(rows(batch(spark, halves[0])))


@pytest.mark.parametrize("job", [ingest.ingest_case_reports, ingest.ingest_payments_job])
def test_ingest_continues_with_its_folder(spark, small_dir, halves, tmp_path, job):
    root = os.path.join(tmp_path, uuid.uuid4().hex)
    job(spark, halves[0], root=root)
    both = job(spark, halves[1], root=root)
    assert both.count() == job(spark, small_dir).count()


def test_contracts_with_missing_values_are_stored_once(spark, small_dir, tmp_path):
    root = os.path.join(tmp_path, "contracts")
    for _ in range(2):
        ingest.ingest_installment_contracts(spark, small_dir, root=root)
    assert spark.read.parquet(f"{root}/table/*").groupBy("merchant_id", "contract_number").count().where("count > 1").isEmpty()
