"""Small hand-built tables with known answers: month-end drift, split and late payments,
negative due counts, text counters, address splitting and peer filling.

All rows here are invented for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from portolan.functions import owner_parts
from portolan.operators import fill_from_peers
from portolan.plans import installments as book
from portolan.plans import sales, timeseries

D = dt.date
AS_OF = D(2020, 4, 30)
PLAN_SCHEMA = "merchant_id int, contract_number long, client_id long, phone_id long, color_id int, date_purch date, qu_inst int, inst int"
PAY_SCHEMA = "payment_id long, merchant_id int, contract_number long, date_payment date, payment int, channel string, received_at timestamp_ntz"


@pytest.fixture(scope="module")
def loan_tables(spark):
    plans = [
        (11, 1, 1, 1, 1, D(2020, 1, 15), 6, 100),
        (11, 2, 2, 1, 1, D(2019, 10, 20), 3, 200),
        (11, 3, 3, 1, 1, D(2020, 4, 1), 2, 100),
        (12, 1, 4, 1, 1, D(2020, 2, 29), 4, 50),
        (12, 2, 5, 1, 1, D(2020, 3, 31), 3, 300),
        (12, 3, 6, 1, 1, D(2019, 8, 31), 6, 10),
    ]
    pays = [
        (11, 1, D(2020, 1, 15), 100), (11, 1, D(2020, 2, 10), 60), (11, 1, D(2020, 2, 20), 40),
        (11, 2, D(2019, 10, 20), 200), (11, 2, D(2019, 11, 20), 200), (11, 2, D(2020, 2, 5), 200),
        (11, 3, D(2020, 4, 1), 30),
        (12, 2, D(2020, 3, 31), 300), (12, 2, D(2020, 4, 30), 300), (12, 2, D(2020, 5, 15), 300),
        (12, 3, D(2019, 8, 31), 10),
    ]
    pay_rows = [
        (i, m, c, d, p, "card", dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1))
        for i, (m, c, d, p) in enumerate(pays)
    ]
    # One re-delivered copy of a payment: it must count once.
    pay_rows.append(pay_rows[0])
    return spark.createDataFrame(plans, PLAN_SCHEMA), book.unique_payments(spark.createDataFrame(pay_rows, PAY_SCHEMA))


def test_contract_terms(loan_tables):
    plans, pays = loan_tables
    got = {
        (r.merchant_id, r.contract_number): (r.due_amount, r.paid, r.debt, r.missed)
        for r in book.arrears(plans, pays, AS_OF).collect()
    }
    assert got == {
        (11, 1): (400, 200, 200, 2),
        (11, 2): (600, 600, 0, 1),
        (11, 3): (100, 30, 70, 0),
        (12, 1): (150, None, None, None),
        (12, 2): (600, 900, 0, -1),
        (12, 3): (60, 10, 50, 5),
    }


def test_portfolio_aging(loan_tables):
    plans, pays = loan_tables
    rows = {(r.contract_status, r.debt_status): r for r in book.portfolio_aging(plans, pays, AS_OF).collect()}
    a = rows[("Actual", "Have a debt")]
    assert (a.installment_amount, a.amount_due, a.already_paid, a.contracts, a.total_debt, a.remaining_without_debt) == (
        800, 500, 230, 2, 270, 300)
    assert (a.missed_0, a.missed_1, a.missed_2, a.missed_3, a.missed_4_plus) == (1, 0, 1, 0, 0)
    assert (a.debt_missed_0, a.debt_missed_1, a.debt_missed_2) == (70, 0, 200)
    n = rows[("Actual", "No debt")]
    assert (n.installment_amount, n.amount_due, n.already_paid, n.contracts, n.total_debt) == (1100, 750, 900, 2, 0)
    f = rows[("Finished", "Have a debt")]
    assert (f.contracts, f.total_debt, f.missed_4_plus, f.debt_missed_4_plus) == (1, 50, 1, 50)
    g = rows[("Finished", "No debt")]
    assert (g.contracts, g.already_paid, g.missed_1) == (1, 600, 1)


def test_ledger_split_payments_and_month_after_term(loan_tables):
    plans, pays = loan_tables
    led = book.ledger(plans, pays).filter(F.col("merchant_id") == 11)
    rows = sorted(
        (r.contract_number, r.year, r.month, r.monthly_installment, r.paid_amount, r.payment_date_text or "")
        for r in led.collect()
    )
    c1 = [r[1:5] for r in rows if r[0] == 1]
    assert c1 == [
        (2020, 1, 100, 100), (2020, 2, 0, 40), (2020, 2, 100, 60), (2020, 3, 100, 0),
        (2020, 4, 100, 0), (2020, 5, 100, 0), (2020, 6, 100, 0),
    ]
    c2 = [r[1:5] for r in rows if r[0] == 2]
    # The schedule ends on 2020-02-05, so 20 February is past the end and February is absent.
    assert c2 == [(2019, 10, 200, 200), (2019, 11, 200, 200), (2019, 12, 200, 0), (2020, 1, 0, 0)]


def test_schedule_month_end_drift(spark):
    plans = spark.createDataFrame([(12, 9, 1, 1, 1, D(2020, 1, 31), 4, 10)], PLAN_SCHEMA)
    pays = spark.createDataFrame([], PAY_SCHEMA)
    dates = [r.date_range for r in book.schedule(plans, pays).orderBy("date_range").collect()]
    assert dates == [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 29), D(2020, 4, 29)]


def test_increments_span_gaps_and_keep_decreases(spark):
    rows = [
        ("EU", "X", dt.datetime(2021, 1, d), v, None, None, dt.datetime(2021, 2, 1))
        for d, v in [(1, None), (2, "9"), (3, None), (4, "100"), (5, " 95 "), (6, "")]
    ]
    vacc = spark.createDataFrame(
        [("X1",) + r for r in rows],
        "iso_code string, continent string, location string, date timestamp_ntz, people_vaccinated string, "
        "people_fully_vaccinated string, total_boosters string, loaded_at timestamp_ntz",
    )
    got = [r.new_vacc for r in timeseries.vaccination_increments(vacc).orderBy("date").collect()]
    assert got == [None, 9, None, 91, -5, None]


def test_fill_from_peers_lowest_id_and_null_key(spark):
    df = spark.createDataFrame(
        [(1, "P", None), (2, "P", "B"), (3, "P", "A"), (4, None, None), (5, None, "C")],
        "unique_id long, parcel_id string, property_address string",
    )
    got = {r.unique_id: r.property_address for r in fill_from_peers(df, "parcel_id", "unique_id", "property_address").collect()}
    assert got == {1: "B", 2: "B", 3: "A", 4: None, 5: "C"}


def test_address_splitting(spark):
    df = spark.createDataFrame(
        [("1 OAK ST, TOWN",), ("UNKNOWN",)], "property_address string"
    )
    got = [(r.property_split_address, r.property_split_city) for r in sales.split_property_address(df).collect()]
    assert got == [("1 OAK ST", " TOWN"), (None, "UNKNOWN")]
    owners = spark.createDataFrame(
        [("1 OAK ST, TOWN, TN",), ("1 ST. JOHN AVE, TOWN, TN",), ("TOWN, TN",), ("1 N. ST. JOHN AVE, TOWN, TN",), (None,)],
        "owner_address string",
    )
    got = [tuple(r) for r in owners.select(*owner_parts("owner_address")).collect()]
    assert got == [
        ("1 OAK ST", " TOWN", " TN"),
        (" JOHN AVE", " TOWN", " TN"),
        (None, "TOWN", " TN"),
        (None, None, None),
        (None, None, None),
    ]


def test_value_counts_and_recode(spark):
    df = spark.createDataFrame([("Y",), ("Y",), (None,), ("n ",), ("Maybe",)], "sold_as_vacant string")
    counts = {r.sold_as_vacant: r.value_count for r in sales.value_counts(df).collect()}
    assert counts == {None: 0, "Y": 2, "n ": 1, "Maybe": 1}
    recoded = [r.sold_as_vacant for r in sales.recode_column(df).collect()]
    assert recoded == ["Yes", "Yes", None, "No", "Maybe"]


def test_deduplicate_keeps_lowest_id_with_null_keys(spark):
    df = spark.createDataFrame(
        [(7, "P", None, 5, "L"), (3, "P", None, 5, "L"), (4, "P", "A", 5, "L")],
        "unique_id long, parcel_id string, property_address string, sale_price long, legal_reference string",
    ).withColumn("sale_date", F.lit(dt.datetime(2015, 1, 1)).cast("timestamp_ntz"))
    once = sales.deduplicate(df)
    assert sorted(r.unique_id for r in once.collect()) == [3, 4]
    assert sorted(r.unique_id for r in sales.deduplicate(once).collect()) == [3, 4]


def test_drifted_dates_match_month_by_month_iteration(spark):
    from calendar import monthrange

    from portolan.functions import drifted_date

    def step(d):
        y, m = (d.year + 1, 1) if d.month == 12 else (d.year, d.month + 1)
        return D(y, m, min(d.day, monthrange(y, m)[1]))

    starts = [D(2019, 1, 1) + dt.timedelta(days=i) for i in range(0, 3 * 366)]
    horizon = 60
    expected = []
    for s in starts:
        d = s
        for k in range(horizon):
            expected.append((s, k, d))
            d = step(d)
    df = spark.createDataFrame([(s, k) for s, k, _ in expected], "start date, k int")
    got = df.select("start", "k", drifted_date(F.col("start"), F.col("k")).alias("d")).collect()
    assert sorted((r.start, r.k, r.d) for r in got) == sorted(expected)


def test_early_payoff_reversal_within_the_crossing_day(spark):
    plans = spark.createDataFrame([(11, 5, 1, 1, 1, D(2020, 1, 10), 6, 100)], PLAN_SCHEMA)
    t = dt.datetime(2020, 3, 1)
    pays = spark.createDataFrame(
        [
            (1, 11, 5, D(2020, 1, 10), 300, "card", t),
            (2, 11, 5, D(2020, 2, 10), 400, "card", t),  # running 700 >= 600: paid off here
            (3, 11, 5, D(2020, 2, 10), -200, "card", t),  # reversal the same day
            (4, 11, 5, D(2020, 3, 1), 50, "card", t),
        ],
        PAY_SCHEMA,
    )
    row = book.early_payoff(plans, pays).first()
    assert (row.payoff_date, row.last_due, row.months_early) == (D(2020, 2, 10), D(2020, 6, 10), 4)


def test_installment_allocation_day_totals(spark):
    plans = spark.createDataFrame([(11, 6, 1, 1, 1, D(2020, 1, 10), 3, 100)], PLAN_SCHEMA)
    t = dt.datetime(2020, 5, 1)
    pays = spark.createDataFrame(
        [
            (1, 11, 6, D(2020, 1, 12), 60, "card", t),
            (2, 11, 6, D(2020, 1, 12), 60, "card", t),
            (3, 11, 6, D(2020, 3, 15), 150, "card", t),
            (4, 11, 6, D(2020, 3, 16), -40, "card", t),
        ],
        PAY_SCHEMA,
    )
    got = [(r.k, r.paid_amount, r.paid_date, r.days_late) for r in book.installment_allocation(plans, pays).orderBy("k").collect()]
    assert got == [(0, 100, D(2020, 1, 12), 2), (1, 100, D(2020, 3, 15), 34), (2, 70, None, None)]


def test_text_and_date_helpers(spark):
    from portolan.functions import concat_text, format_day, month_diff, parse_day, parse_int, percent, trimmed_length

    df = spark.createDataFrame(
        [("2020", None, "ab  ", "04.30.2020", " -12 ", 1.005, 100.0), ("2021", "1", "", "2020-04-30", "1.5", 1.0, 0.0)],
        "y string, m string, t string, d string, n string, a double, b double",
    )
    rows = df.select(
        concat_text("y", "m").alias("c"), trimmed_length("t").alias("l"), parse_day("d").alias("p"),
        parse_int("n").alias("i"), percent("a", "b").alias("pct"),
    ).collect()
    assert [tuple(r) for r in rows] == [("2020", 2, D(2020, 4, 30), -12, 1.01), ("20211", 0, None, None, None)]
    edge = spark.createDataFrame([(D(2020, 1, 31), D(2020, 2, 1))], "a date, b date")
    r = edge.select(month_diff("a", "b").alias("md"), format_day("a").alias("f")).first()
    assert (r.md, r.f) == (1, "31.01.2020")


def test_delete_where_keeps_null_predicates(spark):
    from portolan.operators import delete_where

    df = spark.createDataFrame([(1,), (2,), (None,)], "n int")
    assert sorted((r.n for r in delete_where(df, F.col("n") > 1).collect()), key=lambda v: (v is None, v)) == [1, None]


def test_parcel_history_busy_parcel_matches_brute_force(spark):
    import random

    rng = random.Random(5)
    # Invented sales: one busy parcel over many months (several per day, some without a
    # price) and a quiet parcel.
    rows = []
    for i in range(400):
        day = dt.datetime(2015, 1, 1) + dt.timedelta(days=rng.randrange(0, 900))
        rows.append((i + 1, "HOT", day, None if i % 17 == 0 else rng.randrange(1000, 9000), f"L{i}"))
    rows += [(1001, "Q", dt.datetime(2016, 5, 1), 500, "Q1"), (1002, "Q", dt.datetime(2017, 5, 1), 700, "Q2")]
    df = spark.createDataFrame(rows, "unique_id long, parcel_id string, sale_date timestamp_ntz, sale_price long, legal_reference string")
    df = df.withColumn("property_address", F.lit("1 MAIN ST, TOWN"))
    got = {r.unique_id: (r.sale_seq, r.previous_price, r.days_since_previous) for r in sales.parcel_history(df).collect()}
    expected = {}
    for parcel in ("HOT", "Q"):
        ordered = sorted((r for r in rows if r[1] == parcel), key=lambda r: (r[2], r[0]))
        for seq, r in enumerate(ordered, start=1):
            prev = ordered[seq - 2] if seq > 1 else None
            expected[r[0]] = (seq, prev[3] if prev else None, (r[2].date() - prev[2].date()).days if prev else None)
    assert got == expected


def test_dunning_candidates(spark):
    plans = spark.createDataFrame([
        (11, 1, 1, 1, 1, D(2020, 1, 15), 6, 100),   # paid Jan-Mar, nothing in April: reminder
        (11, 2, 2, 1, 1, D(2020, 1, 15), 6, 100),   # missed February: already in arrears
        (11, 3, 3, 1, 1, D(2020, 1, 15), 6, 100),   # paid in April too: nothing to do
        (11, 4, 4, 1, 1, D(2020, 4, 20), 6, 100),   # first installment this month: reminder
        (11, 5, 5, 1, 1, D(2019, 1, 15), 3, 100),   # finished: nothing due
    ], PLAN_SCHEMA)
    t = dt.datetime(2020, 5, 1)
    pays = [(1, 1, m) for m in (1, 2, 3)] + [(2, 2, m) for m in (1, 3)] + [(3, 3, m) for m in (1, 2, 3, 4)]
    pays = spark.createDataFrame(
        [(i, 11, c, D(2020, m, 15), 100, "card", t) for i, (_, c, m) in enumerate(pays)], PAY_SCHEMA
    )
    got = sorted((r.contract_number, r.installment_number, r.due_date) for r in book.dunning_candidates(plans, pays, AS_OF).collect())
    assert got == [(1, 4, D(2020, 4, 15)), (4, 1, D(2020, 4, 20))]
