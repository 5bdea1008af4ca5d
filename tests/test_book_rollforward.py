"""Monthly roll-forward: equal to its SQL, and ended months stay as they were stored."""

from __future__ import annotations

import datetime as dt

import pytest

from portolan.plans import rollforward
from portolan.sources import load
from portolan.sources.versioned import commit
from tests.compare import assert_same
from tests.conftest import duck_for


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_months_match_equivalent_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(rollforward.loan_book_rollforward(spark, data_dir), duck_for(data_dir), rollforward.ROLLFORWARD_SQL)


def _write(spark, folder, contracts, payments):
    spark.createDataFrame([(1, c, 1, 1, 1, d, n, i) for c, d, n, i in contracts], load(spark, folder[0], "installment_plan").schema).write.mode(
        "overwrite").parquet(f"{folder[1]}/installment_plan.parquet")
    spark.createDataFrame([(k, 1, c, d, p, "cash", dt.datetime.combine(r, dt.time(9))) for k, (c, d, p, r) in enumerate(payments)],
                          load(spark, folder[0], "payments").schema).write.mode("overwrite").parquet(f"{folder[1]}/payments.parquet")


def test_ended_months_stay_as_stored(spark, small_dir, tmp_path):
    day = lambda m, d=5: dt.date(2020, m, d)
    folder, root = (small_dir, str(tmp_path / "data")), str(tmp_path / "book")
    contracts, payments = [(1, day(1), 3, 100)], [(1, day(1), 100, day(1)), (1, day(1), 50, day(3))]
    _write(spark, folder, contracts, payments)
    run = lambda: [tuple(r)[2:] for r in rollforward.loan_book_rollforward(spark, folder[1], root).orderBy("month").collect()]
    first = run()
    assert first == [(0, 300, 100, 0, 0, 200), (200, 0, 0, 0, 0, 200), (200, 0, 50, 0, 50, 150)]
    # A contract of January turns up late, and a payment is taken back in April.
    _write(spark, folder, contracts + [(2, day(1, 9), 2, 10)], payments + [(1, day(3), -50, day(4))])
    assert run() == first[:2] + [(200, 20, 50, 0, 50, 170), (170, 0, 0, 50, -50, 220)]
    assert run() == first[:2] + [(200, 20, 50, 0, 50, 170), (170, 0, 0, 50, -50, 220)]


def test_empty_store_changes_nothing(spark, mid_dir, tmp_path):
    root = str(tmp_path / "book")
    commit(spark.createDataFrame([], rollforward.MONTHS), root)
    assert rollforward.loan_book_rollforward(spark, mid_dir, root).count() > 0
