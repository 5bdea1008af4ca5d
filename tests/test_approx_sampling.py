"""Approximate aggregates within their error bounds, the audit sample's exact counts and
reproducibility, and the isotonic fit against a brute-force definition."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from portolan.operators.series import isotonic_fit
from portolan.plans import installments as book
from portolan.plans import sales, timeseries
from tests.conftest import duck_for


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_distinct_buyers_within_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.merchant_id, r.month): (r.buyers, r.contracts) for r in book.approx_distinct_buyers_report(spark, data_dir).collect()}
    exact = duck_for(data_dir).execute(book.APPROX_DISTINCT_BUYERS_EXACT_SQL).fetchall()
    assert len(got) == len(exact)
    for m, month, buyers, contracts in exact:
        est, n = got[(m, month)]
        assert n == contracts
        assert abs(est - buyers) <= (1 if buyers < 20 else 0.05 * buyers)


def _rank_ok(con, sql_values: str, groups: dict, qs: list[float]) -> None:
    """Each reported value's rank range must meet ceil(q*n) within 1% of n."""
    for key, (n, values) in groups.items():
        ranks = con.execute(sql_values, list(key)).fetchall()
        vals = sorted(v for (v,) in ranks)
        for q, v in zip(qs, values):
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            slack = math.ceil(0.01 * n)
            assert lo - slack <= target <= hi + slack, (key, q, v, lo, hi, target)


def test_approx_payment_quantiles_within_rank_bound(spark, mid_dir):
    out = book.approx_payment_quantiles_report(spark, mid_dir).collect()
    groups = {(r.merchant_id, r.channel): (r.payments, [r.p25, r.p50, r.p75]) for r in out}
    con = duck_for(mid_dir)
    con.execute("CREATE TEMP TABLE up AS SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id) = 1")
    counts = dict(((m, c), n) for m, c, n in con.execute(
        "SELECT merchant_id, channel, COUNT(payment) FROM up GROUP BY ALL HAVING COUNT(payment) > 0").fetchall())
    assert {k: v[0] for k, v in groups.items()} == counts
    _rank_ok(con, "SELECT payment FROM up WHERE merchant_id = ? AND channel = ? AND payment IS NOT NULL", groups, [0.25, 0.5, 0.75])


def test_approx_price_quantiles_within_rank_bound(spark, mid_dir):
    out = sales.approx_price_quantiles_report(spark, mid_dir).collect()
    groups = {(r.city, r.sale_year): (r.sales, [r.p50, r.p90]) for r in out}
    con = duck_for(mid_dir)
    con.execute("""CREATE TEMP TABLE ps AS SELECT upper(trim(substr(property_address, instr(property_address, ',') + 1))) AS city,
      year(sale_date) AS y, sale_price FROM property_sales WHERE instr(property_address, ',') > 0 AND sale_price IS NOT NULL""")
    _rank_ok(con, "SELECT sale_price FROM ps WHERE city = ? AND y = ?", groups, [0.5, 0.9])


def test_audit_sample_counts_rows_and_seed(spark, odd_dir):
    plans = book.read_plans(spark, odd_dir)
    first = book.audit_sample(plans, seed=3)
    again = book.audit_sample(plans.repartition(5), seed=3)
    other = book.audit_sample(plans, seed=4)
    sizes = {r.merchant_id: r.c for r in plans.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    drawn = {r.merchant_id: r.n for r in first.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert drawn == {m: math.ceil(c / 100) for m, c in sizes.items()}
    assert first.exceptAll(plans).count() == 0
    key = lambda df: sorted((r.merchant_id, r.contract_number) for r in df.collect())
    assert key(first) == key(again)
    assert key(first) != key(other)


def _brute_isotonic(y: list[float]) -> list[float]:
    """fitted_i = max over j <= i of min over k >= i of mean(y[j..k])."""
    n = len(y)
    pre = np.concatenate([[0.0], np.cumsum(y)])
    mean = lambda j, k: (pre[k + 1] - pre[j]) / (k - j + 1)
    return [max(min(mean(j, k) for k in range(i, n)) for j in range(i + 1)) for i in range(n)]


def test_isotonic_fit_matches_definition(spark):
    # Invented series with falls, ties and a single-row location.
    series = {
        "A": [1.0, 3.0, 2.0, 2.0, 5.0, 4.0, 4.0, 7.0, 1.0, 9.0],
        "B": [5.0, 4.0, 3.0, 2.0, 1.0],
        "C": [2.0],
        "D": [1.0, 2.0, 3.0],
    }
    rows = [(loc, i, v) for loc, ys in series.items() for i, v in enumerate(ys)]
    df = spark.createDataFrame(rows, "location string, day int, total_cases double")
    got = {}
    for r in isotonic_fit(df, "location", "day", "total_cases", "fitted").collect():
        got.setdefault(r.location, {})[r.day] = r.fitted
    for loc, ys in series.items():
        fitted = [got[loc][i] for i in range(len(ys))]
        assert np.allclose(fitted, _brute_isotonic(ys))


def test_monotone_counters_properties(spark, odd_dir):
    out = timeseries.ts_monotone_counters(spark, odd_dir)
    w = F.lag("fitted_total").over(Window.partitionBy("location").orderBy("date"))
    assert out.withColumn("p", w).filter(F.col("fitted_total") < F.col("p") - 1e-6).count() == 0
    sums = out.groupBy("location").agg(F.sum("total_cases").alias("a"), F.sum("fitted_total").alias("b"), F.sum("fitted_new").alias("n"),
                                       F.max("fitted_total").alias("m"))
    for r in sums.collect():
        assert abs(r.a - r.b) <= 1e-6 * max(1.0, abs(r.a))
        assert abs(r.n - r.m) <= 1e-6 * max(1.0, abs(r.m))


def test_price_per_acre_within_rank_bound(spark, mid_dir):
    out = sales.sales_price_per_acre(spark, mid_dir).collect()
    groups = {(r.land_use, r.city, r.sale_year): (r.sales, [r.median_price_per_acre]) for r in out}
    con = duck_for(mid_dir)
    con.execute("""CREATE TEMP TABLE pa AS WITH reps AS (SELECT * FROM property_sales QUALIFY row_number() OVER (
        PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference ORDER BY unique_id) = 1)
      SELECT land_use, upper(trim(substr(property_address, instr(property_address, ',') + 1))) AS city,
        year(sale_date) AS y, sale_price / acreage AS v FROM reps
      WHERE instr(property_address, ',') > 0 AND sale_price IS NOT NULL AND acreage > 0""")
    counts = {(a, b, c): n for a, b, c, n in con.execute("SELECT land_use, city, y, COUNT(*) FROM pa GROUP BY ALL").fetchall()}
    assert {k: v[0] for k, v in groups.items()} == counts
    _rank_ok(con, "SELECT v FROM pa WHERE land_use = ? AND city = ? AND y = ?", groups, [0.5])
