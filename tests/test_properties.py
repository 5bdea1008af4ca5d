"""Properties that must hold on any input: checked on the odd tables (nulls, repeats,
repeated keys) and on generated values."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from portolan.functions import parse_int
from portolan.operators import fill_from_peers
from portolan.plans import installments as book
from portolan.plans import sales, timeseries
from portolan.sources import load
from tests.compare import spark_rows


def test_increments_sum_to_last_reported_value(spark, odd_dir):
    vacc = load(spark, odd_dir, "vaccination_reports")
    inc = timeseries.delta_selected(vacc, None)
    last = F.last("value").over(Window.partitionBy("counter", "location").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    per = inc.withColumn("__last", last).groupBy("counter", "location").agg(
        F.sum("increment").alias("s"), F.first("__last").alias("l"))
    assert per.filter(F.col("s") != F.col("l")).count() == 0


def test_fill_keeps_rows_and_dedupe_is_idempotent(spark, odd_dir):
    df = load(spark, odd_dir, "property_sales")
    filled = fill_from_peers(df, "parcel_id", "unique_id", "property_address")
    assert filled.count() == df.count()
    assert filled.select("unique_id").distinct().count() == df.select("unique_id").distinct().count()
    once = sales.deduplicate(df)
    assert spark_rows(sales.deduplicate(once)) == spark_rows(once)


def test_due_plus_remaining_is_total(spark, odd_dir):
    book_rows = book.arrears(book.read_plans(spark, odd_dir), book.read_payments(spark, odd_dir))
    assert book_rows.filter(F.col("due_amount") + F.col("remaining") != F.col("total")).count() == 0


def test_repartitioning_changes_nothing(spark, odd_dir):
    plans, pays = book.read_plans(spark, odd_dir), book.read_payments(spark, odd_dir)
    a = book.portfolio_aging(plans, pays)
    b = book.portfolio_aging(plans.repartition(7, "client_id"), pays.repartition(3))
    assert spark_rows(a) == spark_rows(b)
    cases = load(spark, odd_dir, "case_reports")
    assert spark_rows(timeseries.rolling_average(cases)) == spark_rows(timeseries.rolling_average(cases.repartition(5)))


def _python_parse(text):
    if text is None:
        return None
    t = text.strip(" ")
    if re.fullmatch(r"-?[0-9]+", t) and -(2**63) <= int(t) < 2**63:
        return int(t)
    return None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.from_regex(r"\A ?-?[0-9]{0,5}(\.[0-9])? ?\Z"),
    st.text(alphabet="0123456789-+ .e,", max_size=6),
), min_size=1, max_size=20))
def test_parse_int_matches_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.n for r in df.select(parse_int("t").alias("n")).collect()]
    assert got == [_python_parse(v) for v in values]
