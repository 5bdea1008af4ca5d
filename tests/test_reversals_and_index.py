"""Reversal matching and the price index against plain definitions."""

from __future__ import annotations

import numpy as np
import pytest

from portolan.plans import provisions, valuation
from portolan.plans.sales import DISTINCT_SALES_SQL
from tests.conftest import duck_for


def _matched(payments: list[tuple]) -> dict:
    """Reversal id to the id it takes back, one reversal at a time."""
    taken, out = set(), {}
    for date, pid, contract, amount in sorted((d, p, c, a) for p, c, d, a in payments if a < 0):
        fits = [(d, p) for p, c, d, a in payments if c == contract and a == -amount and d <= date and p not in taken]
        out[pid] = max(fits)[1] if fits else None
        taken.add(out[pid])
    return out


def test_reversals_take_back_the_latest_free_payment(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (1, int(rng.integers(4))), int(rng.integers(1, 25)), int(rng.choice([5, 5, 7, -5, -7]))) for i in range(300)]
    df = spark.createDataFrame([(p, *c, f"2020-01-{d:02}", a) for p, c, d, a in rows],
                               "payment_id long, merchant_id int, contract_number long, day string, payment int")
    got = provisions.match_reversals(df.selectExpr("*", "CAST(day AS date) AS date_payment")).collect()
    assert {r.reversal_id: r.original_id for r in got} == _matched(rows)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_reversals_of_the_loan_book(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = duck_for(data_dir).execute("""SELECT DISTINCT payment_id, merchant_id, contract_number, date_payment, payment FROM payments
        WHERE payment <> 0 AND (merchant_id, contract_number) IN (SELECT (merchant_id, contract_number) FROM payments WHERE payment < 0)""").fetchall()
    got = provisions.loan_reversal_matching_report(spark, data_dir).collect()
    assert {r.reversal_id: r.original_id for r in got} == _matched([(p, (m, c), d, a) for p, m, c, d, a in rows])


def test_price_index_is_the_least_squares_fit(spark, mid_dir):
    sales = duck_for(mid_dir).execute(f"""WITH {DISTINCT_SALES_SQL} SELECT parcel_id, CAST(date_trunc('quarter', sale_date) AS DATE), sale_price
        FROM reps WHERE sale_price > 0 ORDER BY parcel_id, sale_date, unique_id""").fetchall()
    quarters = sorted({q for _, q, _ in sales})
    pairs = [(quarters.index(a[1]), quarters.index(b[1]), np.log(b[2] / a[2])) for a, b in zip(sales, sales[1:]) if a[0] == b[0]]
    x = np.zeros((len(pairs), len(quarters)))
    for row, (a, b, _) in zip(x, pairs):
        row[b] += 1
        row[a] -= 1
    levels = np.linalg.lstsq(x[:, 1:], np.array([g for _, _, g in pairs]), rcond=None)[0]
    got = sorted(valuation.sales_price_index(spark, mid_dir).collect())
    assert [r.quarter for r in got] == quarters
    assert sum(r.sales for r in got) == len(sales) and sum(r.pairs for r in got) == len(pairs)
    assert np.allclose([r.price_index for r in got], 100 * np.exp(np.append(0, levels)))


def test_quarters_without_a_link_have_no_index(spark):
    rows = [(1, "a", "2020-01-05", 100), (2, "a", "2020-04-05", 150), (3, "b", "2020-07-05", 90)]
    df = spark.createDataFrame(rows, "unique_id long, parcel_id string, day string, sale_price long").selectExpr(
        "*", "CAST(day AS timestamp_ntz) AS sale_date", "'x' AS property_address", "day AS legal_reference")
    got = [(r.sales, r.pairs, r.price_index and round(r.price_index, 6)) for r in sorted(valuation.price_index(df).collect())]
    assert got == [(1, 0, 100.0), (1, 1, 150.0), (1, 0, None)]
