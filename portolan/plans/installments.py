"""Installment-loan book: contract card, schedule, ledger, balances and arrears aging.

A contract is ``(merchant_id, contract_number)``. Plans are distinct ``installment_plan``
rows; payments count once per ``payment_id``. Every report covers all contracts at once;
the single-contract reports take an optional contract filter that Spark pushes down to
the Parquet scan.

Contract terms at a report date ``as_of`` (``n = qu_inst``):

- ``last_due``: ``date_purch`` plus ``n - 1`` months, clamped to the month's last day.
- ``elapsed``: calendar-month boundaries from ``date_purch`` to ``as_of``.
- ``due_count``: ``n`` once ``elapsed + 1 >= n``, else ``elapsed + 1`` (negative for
  contracts starting two or more months after ``as_of``); ``due_amount = due_count * inst``.
- ``total = n * inst``; ``remaining = total - due_amount``.
- ``paid``: all non-NULL payments of any date, NULL when there are none.
- ``paid_months``: distinct calendar months with any payment row up to ``last_due``'s
  month, NULL when there are none; ``missed = due_count - paid_months``.
- ``debt``: ``due_amount - paid`` clamped at 0 (NULL when ``paid`` is NULL).
- ``contract_status``: ``Finished`` once ``elapsed >= n``, else ``Actual``;
  ``debt_status``: ``Have a debt`` when ``paid < due_amount``, else ``No debt``.

Plan shape: payments are de-duplicated by id and pre-aggregated per contract and calendar
month (partial aggregation collapses a hot contract on the map side); that small table
is joined to the plans once and rolled up per plan row on the join's partitioning
(:func:`with_payments`). Running totals go over one row per contract and day, the
loan-book history over one row per contract and month. Catalog tables of fixed size
(merchants, phones, brands, colors) are broadcast after a bounded size check; tables that
grow with the data (plans, payments, buyers) are shuffled, and adaptive execution splits
skewed partitions such as the largest merchant's.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions import as_date_literal, drifted_date, format_day, month_diff, month_start
from portolan.operators import distinct_plans, unique_payments
from portolan.plans.common import broadcast_bounded, spread
from portolan.sources import load

KEY = ["merchant_id", "contract_number"]
DEFAULT_AS_OF = _dt.date(2020, 4, 30)
# Month ends covered by the loan-book history reports.
HISTORY_FIRST_MONTH_END = _dt.date(2018, 1, 31)
HISTORY_LAST_MONTH_END = _dt.date(2021, 12, 31)

FINISHED, ACTUAL = "Finished", "Actual"
HAVE_DEBT, NO_DEBT = "Have a debt", "No debt"
BUCKETS = ["0", "1", "2", "3", "4+"]
# Ranges in which the keys of a random sample are counted.
KEY_RANGES = 4096


# --------------------------------------------------------------------------- inputs

def _installment_numbers():
    """0 to ``qu_inst`` - 1; none for a contract without installments."""
    return F.when(F.col("qu_inst") > 0, F.sequence(F.lit(0), F.col("qu_inst") - 1))


def read_plans(spark: SparkSession, data_dir: str, merchant_id: int | None = None,
               contract_number: int | None = None) -> DataFrame:
    """Distinct plan rows, optionally for one contract (filter pushed to the scan)."""
    plans = load(spark, data_dir, "installment_plan")
    return distinct_plans(_only_contract(plans, merchant_id, contract_number))


def read_payments(spark: SparkSession, data_dir: str, merchant_id: int | None = None,
                  contract_number: int | None = None) -> DataFrame:
    """Payments once per ``payment_id``, optionally for one contract."""
    pays = load(spark, data_dir, "payments")
    return unique_payments(_only_contract(pays, merchant_id, contract_number))


def _only_contract(df: DataFrame, merchant_id: int | None, contract_number: int | None) -> DataFrame:
    if merchant_id is not None:
        df = df.filter(F.col("merchant_id") == F.lit(merchant_id))
    if contract_number is not None:
        df = df.filter(F.col("contract_number") == F.lit(contract_number))
    return df


# --------------------------------------------------------------------------- terms

def last_due(date_purch: Column, qu_inst: Column) -> Column:
    return F.add_months(date_purch, qu_inst - 1)


def contract_terms(plans: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Add the per-contract terms that depend only on the plan and the report date."""
    n, inst = F.col("qu_inst"), F.col("inst")
    elapsed = month_diff(F.col("date_purch"), as_date_literal(as_of))
    due_count = F.when(elapsed + 1 >= n, n).otherwise(elapsed + 1).cast("int")
    return plans.withColumns({
        "last_due": last_due(F.col("date_purch"), n),
        "elapsed": elapsed,
        "due_count": due_count,
        "due_amount": due_count.cast("long") * inst,
        "total": n.cast("long") * inst,
        "contract_status": F.when(elapsed >= n, F.lit(FINISHED)).otherwise(F.lit(ACTUAL)),
    }).withColumn("remaining", F.col("total") - F.col("due_amount"))


def payment_months(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Per contract and calendar month with a payment row (orphans dropped): ``payments``
    (rows), ``paid`` (non-NULL sum, NULL if none), ``last_payment`` and ``counted`` (1 when
    the month is not after ``last_due``'s month)."""
    # Dealt by month as well, a busy contract spreads over its months.
    per_month = (
        spread(payments.withColumn("month", month_start("date_payment")), *KEY, "month")
        .groupBy(*KEY, "month")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("payment").alias("paid"),
            F.max("date_payment").alias("last_payment"),
        )
    )
    keys = plans.select(*KEY, last_due(F.col("date_purch"), F.col("qu_inst")).alias("__last_due"))
    return (
        spread(per_month, *KEY).join(keys, on=KEY, how="inner")
        .withColumn("counted", (F.col("month") <= month_start("__last_due")).cast("int"))
        .drop("__last_due")
    )


def with_payments(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Every plan row with its payment figures: ``payments`` (rows), ``paid`` (non-NULL
    sum), ``paid_months`` (distinct payment months up to ``last_due``'s month) and
    ``last_payment_date``; all NULL for a contract without payments.

    Payments are first rolled up per contract and month (partial aggregation on the map
    side), then joined once to the plans; the final per-plan aggregate reuses the join's
    partitioning on the contract key, so the plans are read and shuffled once.
    """
    per_month = payments.groupBy(*KEY, month_start("date_payment").alias("__month")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("payment").alias("__paid"),
        F.max("date_payment").alias("__last"),
    )
    joined = plans.join(per_month, KEY, "left")
    counted = (F.col("__month") <= month_start(last_due(F.col("date_purch"), F.col("qu_inst")))).cast("int")
    return joined.groupBy(*plans.columns).agg(
        F.sum("__n").alias("payments"),
        F.sum("__paid").cast("long").alias("paid"),
        F.nullif(F.sum(counted), F.lit(0)).cast("int").alias("paid_months"),
        F.max("__last").alias("last_payment_date"),
    )


def payment_summary(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per contract with payment rows: ``payments``, ``paid``, ``paid_months``
    (NULL when no month is counted) and ``last_payment_date``."""
    return with_payments(plans, payments).filter(F.col("payments").isNotNull()).select(
        *KEY, "payments", "paid", "paid_months", "last_payment_date"
    )


def arrears(plans: DataFrame, payments: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every arrears term per contract, with bucket '0'..'3', '4+' (NULL when ``missed`` is
    NULL or negative)."""
    book = contract_terms(with_payments(plans, payments), as_of)
    paid, due = F.col("paid"), F.col("due_amount")
    missed = (F.col("due_count") - F.col("paid_months")).cast("int")
    book = book.withColumns({
        "debt": F.when(due - paid < 0, F.lit(0).cast("long")).otherwise(due - paid),
        "missed": missed,
        "debt_status": F.when(paid < due, F.lit(HAVE_DEBT)).otherwise(F.lit(NO_DEBT)),
    })
    m = F.col("missed")
    bucket = (
        F.when(m.isNull() | (m < 0), F.lit(None).cast("string"))
        .when(m >= 4, F.lit("4+"))
        .otherwise(m.cast("string"))
    )
    return book.withColumn("bucket", bucket)


# --------------------------------------------------------------------------- reports

def contract_card(plans: DataFrame, merchants: DataFrame, buyers: DataFrame, phones: DataFrame,
                  brands: DataFrame, colors: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Contract card: parties, product, terms and installments due by ``as_of``."""
    terms = contract_terms(plans, as_of)
    phone_brand = broadcast_bounded(
        phones.select("phone_id", "phone_name", "brand_id")
        .join(broadcast_bounded(brands.select("brand_id", "brand_name")), "brand_id", "left")
        .drop("brand_id")
    )
    out = (
        terms.join(broadcast_bounded(merchants.select("merchant_id", "merchant_name")), "merchant_id", "left")
        .join(buyers.select("client_id", "client_name"), "client_id", "left")
        .join(phone_brand, "phone_id", "left")
        .join(broadcast_bounded(colors.select("color_id", "color_name")), "color_id", "left")
    )
    return out.select(
        "merchant_id", "contract_number", "merchant_name", "client_name", "brand_name",
        "phone_name", "color_name", "qu_inst", "inst",
        format_day("date_purch").alias("purchase_date_text"),
        "due_count", "due_amount",
    )


def schedule(plans: DataFrame, payments: DataFrame, payment_dates: DataFrame | None = None) -> DataFrame:
    """Monthly schedule from purchase to the later of ``last_due`` and the last payment.

    Each next date is the previous one plus a calendar month, clamped to that month's
    end, so a day 31 drifts to 29 after a leap February and stays there: the day of month
    is the start day capped by the shortest month passed (see
    :func:`portolan.functions.dates.drifted_day`). Month offsets are generated per
    contract with ``sequence`` and exploded, never in a driver loop.
    """
    # Only the latest payment date is needed here; a maximum is unaffected by copies, so
    # callers may pass the raw payment rows and skip a de-duplication shuffle.
    dates = payments if payment_dates is None else payment_dates
    last_pay = dates.groupBy(*KEY).agg(F.max("date_payment").alias("__last_payment"))
    d0, n = F.col("date_purch"), F.col("qu_inst")
    base = (
        plans.join(last_pay, on=KEY, how="left")
        .withColumn("__last_due", last_due(d0, n))
        .withColumn("__end", F.greatest(F.col("__last_due"), F.col("__last_payment")))
        .withColumn("__months", month_diff(d0, F.col("__end")))
        .filter(d0.isNotNull() & n.isNotNull() & (F.col("__end") >= d0))
    )
    ks = F.sequence(F.lit(0), F.col("__months"))
    return (
        base.select(*KEY, "date_purch", "inst", "__last_due", "__end", F.explode(ks).alias("__k"))
        .withColumn("date_range", drifted_date(F.col("date_purch"), F.col("__k")))
        .filter(F.col("date_range") <= F.col("__end"))
        .select(
            *KEY, "date_range",
            F.when(F.col("date_range") <= F.col("__last_due"), F.col("inst"))
            .otherwise(F.lit(0)).cast("int").alias("m_payment"),
        )
    )


def horizon(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Per contract: first installment day, ``last_due``, and the schedule's end date,
    the later of ``last_due`` and the latest payment (NULL payment dates ignored)."""
    last_pay = payments.groupBy(*KEY).agg(F.max("date_payment").alias("__last_payment"))
    out = plans.join(last_pay, on=KEY, how="left").withColumn("last_due", last_due(F.col("date_purch"), F.col("qu_inst")))
    return out.select(
        *KEY, F.col("date_purch").alias("start_date"), "last_due",
        F.greatest(F.col("last_due"), F.col("__last_payment")).alias("end_date"),
    )


def ledger(plans: DataFrame, payments: DataFrame, payment_dates: DataFrame | None = None) -> DataFrame:
    """Schedule months set against payments made in the same calendar month.

    One row per (schedule date, matching payment), or one row without a payment. The
    month's installment shows on its first row by payment date, then amount; payments in
    months without a schedule date do not appear.
    """
    sched = schedule(plans, payments, payment_dates).withColumn("__month", month_start("date_range"))
    pays = payments.select(*KEY, "date_payment", "payment", "payment_id").withColumn(
        "__month", month_start("date_payment")
    )
    joined = sched.join(pays, on=KEY + ["__month"], how="left")
    w = Window.partitionBy(*KEY, "__month").orderBy(
        F.col("date_payment").asc_nulls_last(), F.col("payment").asc_nulls_last(),
        F.col("payment_id").asc_nulls_last(),
    )
    first = F.row_number().over(w) == 1
    return joined.select(
        *KEY,
        F.year("date_range").alias("year"),
        F.month("date_range").alias("month"),
        F.when(first, F.col("m_payment")).otherwise(F.lit(0)).cast("int").alias("monthly_installment"),
        format_day("date_payment").alias("payment_date_text"),
        F.coalesce(F.col("payment"), F.lit(0)).cast("int").alias("paid_amount"),
    )


def balance(plans: DataFrame, payments: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Plan amount, paid, remaining balance and unclamped debt against what was due."""
    return balance_from_book(contract_terms(with_payments(plans, payments), as_of))


def balance_from_book(book: DataFrame) -> DataFrame:
    """The balances of a per-contract arrears table (see :func:`arrears`)."""
    return book.select(
        *KEY, "total", "paid",
        (F.col("total") - F.col("paid")).alias("balance_total"),
        (F.col("due_amount") - F.col("paid")).alias("including_debt"),
    )


def paid_months(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct payment months per contract, up to the month of ``last_due``."""
    return (
        payment_summary(plans, payments)
        .filter(F.col("paid_months").isNotNull())
        .select(*KEY, "paid_months")
    )


def contract_arrears(plans: DataFrame, payments: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return arrears(plans, payments, as_of).select(
        *KEY, "last_due", "due_count", "due_amount", "total", "paid", "debt", "remaining",
        "paid_months", "missed", "contract_status", "debt_status", "bucket",
    )


def _bucket_counts_and_debts() -> list[Column]:
    m, debt = F.col("missed"), F.col("debt")
    conds = [m == 0, m == 1, m == 2, m == 3, m >= 4]
    names = ["0", "1", "2", "3", "4_plus"]
    counts = [F.sum(F.when(c, 1).otherwise(0)).cast("long").alias(f"missed_{s}") for c, s in zip(conds, names)]
    debts = [
        F.coalesce(F.sum(F.when(c, debt).otherwise(0)), F.lit(0)).cast("long").alias(f"debt_missed_{s}")
        for c, s in zip(conds, names)
    ]
    return counts + debts


def portfolio_aging(plans: DataFrame, payments: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Loan book at ``as_of`` by contract status and debt status: amounts, debt and the
    five arrears buckets (counts and debts)."""
    return aging_from_book(arrears(plans, payments, as_of))


def aging_from_book(book: DataFrame) -> DataFrame:
    """The status-pair roll-up of a per-contract arrears table (see :func:`arrears`)."""
    return book.groupBy("contract_status", "debt_status").agg(
        F.sum("total").cast("long").alias("installment_amount"),
        F.sum("due_amount").cast("long").alias("amount_due"),
        F.sum("paid").cast("long").alias("already_paid"),
        F.count(F.lit(1)).alias("contracts"),
        F.sum("debt").cast("long").alias("total_debt"),
        F.sum("remaining").cast("long").alias("remaining_without_debt"),
        *_bucket_counts_and_debts(),
    )


def merchant_aging(plans: DataFrame, payments: DataFrame, merchants: DataFrame,
                   as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Aging by merchant, contract status and debt status."""
    return merchant_aging_from_book(arrears(plans, payments, as_of), merchants)


def merchant_aging_from_book(book: DataFrame, merchants: DataFrame) -> DataFrame:
    agg = book.groupBy("merchant_id", "contract_status", "debt_status").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("total").cast("long").alias("installment_amount"),
        F.sum("due_amount").cast("long").alias("amount_due"),
        F.sum("paid").cast("long").alias("already_paid"),
        F.sum("debt").cast("long").alias("total_debt"),
    )
    names = broadcast_bounded(merchants.select("merchant_id", "merchant_name"))
    return agg.join(names, "merchant_id", "left").select(
        "merchant_id", "merchant_name", "contract_status", "debt_status", "contracts",
        "installment_amount", "amount_due", "already_paid", "total_debt",
    )


def _debt_paid_zero(book: DataFrame) -> DataFrame:
    """Terms with ``paid`` 0 when a contract has no payment, and debt clamped at 0."""
    out = book.withColumn("paid", F.coalesce(F.col("paid"), F.lit(0).cast("long")))
    return out.withColumn("debt", F.greatest(F.col("due_amount") - F.col("paid"), F.lit(0).cast("long")))


def buyer_exposure(plans: DataFrame, payments: DataFrame, buyers: DataFrame,
                   as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per buyer across contracts: financed, paid, outstanding and debt."""
    return buyer_exposure_from_book(contract_terms(with_payments(plans, payments), as_of), buyers)


def buyer_exposure_from_book(book: DataFrame, buyers: DataFrame) -> DataFrame:
    """The roll-up by buyer of a per-contract arrears table (see :func:`arrears`)."""
    per_client = _debt_paid_zero(book).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum("total").cast("long").alias("financed"),
        F.sum("paid").cast("long").alias("paid"),
        F.sum("debt").cast("long").alias("debt"),
    )
    names = buyers.select("client_id", F.trim(F.col("client_name")).alias("client_name"))
    return per_client.join(names, "client_id", "left").select(
        "client_id", "client_name", "contracts", "financed", "paid",
        (F.col("financed") - F.col("paid")).alias("outstanding"), "debt",
    )


def top_debtors(plans: DataFrame, payments: DataFrame, as_of: _dt.date = DEFAULT_AS_OF,
                top: int = 10) -> DataFrame:
    """Per merchant, the ``top`` contracts with the largest debt (ties by contract number)."""
    return top_debtors_from_book(contract_terms(with_payments(plans, payments), as_of), top)


def top_debtors_from_book(book: DataFrame, top: int = 10) -> DataFrame:
    """The largest debts of a per-contract arrears table (see :func:`arrears`).

    ``row_number() <= top`` is planned with a partial per-partition limit before the
    shuffle, so even the largest merchant ships at most ``top`` rows per map task.
    """
    w = Window.partitionBy("merchant_id").orderBy(F.col("debt").desc(), F.col("contract_number").asc())
    return (
        _debt_paid_zero(book).filter(F.col("debt") > 0)
        .withColumn("debt_rank", F.row_number().over(w))
        .filter(F.col("debt_rank") <= top)
        .select("merchant_id", F.col("debt_rank").cast("int"), "contract_number", "debt")
    )


def collection_forecast(plans: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Installments falling due in each month after ``as_of``'s month, per merchant.

    Only the future installments of each contract are generated: ``k`` runs from the
    first month after ``as_of`` to ``qu_inst - 1``.
    """
    elapsed = month_diff(F.col("date_purch"), as_date_literal(as_of))
    first_k = F.greatest(F.lit(0), elapsed + 1)
    last_k = F.col("qu_inst") - 1
    ks = F.when(first_k <= last_k, F.sequence(first_k, last_k)).otherwise(F.array().cast("array<int>"))
    due = plans.select("merchant_id", "date_purch", "inst", F.explode(ks).alias("k"))
    return (
        due.withColumn("month", F.trunc(F.add_months(F.col("date_purch"), F.col("k")), "month"))
        .groupBy("merchant_id", "month")
        .agg(F.count(F.lit(1)).alias("installments"), F.sum("inst").cast("long").alias("amount_due"))
    )


def contract_payment_months(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Amount and number of payments per contract and calendar month."""
    return payment_months(plans, payments).select(
        *KEY, "month", F.col("payments").cast("long"), F.col("paid").cast("long")
    )


def merchant_collections(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Money collected per merchant and month, with the number of paying contracts."""
    months = payment_months(plans, payments)
    return months.groupBy("merchant_id", "month").agg(
        F.sum("payments").cast("long").alias("payments"),
        F.sum("paid").cast("long").alias("collected"),
        F.count(F.lit(1)).alias("contracts"),
    )


def channel_mix(plans: DataFrame, payments: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per merchant, month and payment channel: payments, amount collected, the channel's
    share of the merchant's month, and payments that arrived more than ``late_after_days``
    after their date (payments of planned contracts, once per id)."""
    pays = payments.join(plans.select(*KEY), KEY, "left_semi").withColumn("month", month_start("date_payment"))
    late = F.col("received_at") > F.date_add("date_payment", late_after_days + 1).cast("timestamp_ntz")
    per_channel = pays.groupBy("merchant_id", "month", "channel").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment").cast("long").alias("collected"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_arrivals"),
    )
    per_month = per_channel.groupBy("merchant_id", "month").agg(F.sum("collected").alias("__month_total"))
    return per_channel.join(per_month, ["merchant_id", "month"]).select(
        "merchant_id", "month", "channel", "payments", "collected",
        F.try_divide(F.col("collected").cast("double"), F.col("__month_total").cast("double")).alias("collected_share"),
        "late_arrivals",
    )


def cohort_collection_rate(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Per merchant, purchase cohort (month of purchase) and calendar month: the amount
    of installments falling due that month, the payments made that month by the cohort's
    contracts, and their ratio. Both sides are pre-aggregated to this grain before the
    join, so the join touches one row per cohort month and side."""
    cohort = plans.select(*KEY, "date_purch", "qu_inst", "inst", F.trunc("date_purch", "month").alias("cohort"))
    due = (
        cohort.select("merchant_id", "cohort", "inst",
                      F.explode(_installment_numbers()).alias("k"), "date_purch")
        .filter(F.col("k") >= 0)
        .groupBy("merchant_id", "cohort", F.trunc(F.add_months("date_purch", F.col("k")), "month").alias("month"))
        .agg(F.sum("inst").cast("long").alias("amount_due"))
    )
    paid = (
        payments.groupBy(*KEY, month_start("date_payment").alias("month"))
        .agg(F.sum("payment").alias("__paid"))
        .join(cohort.select(*KEY, "cohort"), KEY, "inner")
        .groupBy("merchant_id", "cohort", "month")
        .agg(F.sum("__paid").cast("long").alias("collected"))
    )
    return (
        due.join(paid, ["merchant_id", "cohort", "month"], "full")
        .select(
            "merchant_id", "cohort", "month",
            F.coalesce("amount_due", F.lit(0).cast("long")).alias("amount_due"),
            F.coalesce("collected", F.lit(0).cast("long")).alias("collected"),
        )
        .withColumn("collection_rate", F.try_divide(F.col("collected").cast("double"), F.col("amount_due").cast("double")))
    )


def dunning_candidates(plans: DataFrame, payments: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Contracts due for a first reminder at ``as_of``: an installment falls due in the
    report month, every earlier installment month has a payment, and no payment has
    arrived in the report month yet (payments dated after ``as_of`` are not known).

    Payment months are rolled up per contract first (partial aggregation), then joined to
    the contracts whose current installment falls in the report month.
    """
    report_month = F.trunc(as_date_literal(as_of), "month")
    elapsed = month_diff(F.col("date_purch"), as_date_literal(as_of))
    due_now = plans.withColumn("__elapsed", elapsed).filter(
        (F.col("__elapsed") >= 0) & (F.col("__elapsed") < F.col("qu_inst"))
    )
    months = (
        payments.filter(F.col("date_payment") <= as_date_literal(as_of))
        .select(*KEY, month_start("date_payment").alias("month"))
        .distinct()
    )
    joined = due_now.select(*KEY, "client_id", "date_purch", "inst", "__elapsed").join(months, KEY, "left")
    first_month = F.trunc("date_purch", "month")
    earlier = (F.col("month") >= first_month) & (F.col("month") < report_month)
    per_contract = joined.groupBy(*KEY, "client_id", "date_purch", "inst", "__elapsed").agg(
        F.count(F.when(earlier, F.lit(1))).alias("__paid_earlier"),
        F.count(F.when(F.col("month") == report_month, F.lit(1))).alias("__paid_now"),
    )
    return per_contract.filter(
        (F.col("__paid_earlier") == F.col("__elapsed")) & (F.col("__paid_now") == 0)
    ).select(
        *KEY, "client_id",
        (F.col("__elapsed") + 1).cast("int").alias("installment_number"),
        F.add_months("date_purch", F.col("__elapsed")).alias("due_date"),
        "inst",
    )


def orphan_payments(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments naming a contract with no plan row."""
    return payments.join(plans.select(*KEY), on=KEY, how="left_anti").select(
        "payment_id", "merchant_id", "contract_number", "date_payment", "payment"
    )


def overpayments(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Contracts whose payments exceed the full amount financed."""
    totals = with_payments(plans, payments).withColumn("total", F.col("qu_inst").cast("long") * F.col("inst"))
    return (
        totals.filter(F.col("paid") > F.col("total"))
        .select(*KEY, "total", "paid", (F.col("paid") - F.col("total")).alias("overpaid"))
    )


def _amounts_by_contract(payments: DataFrame) -> DataFrame:
    """Payments with an amount, dealt by contract. Those without a plan row leave in the join with the plans' terms."""
    return spread(payments.filter(F.col("payment").isNotNull()), *KEY)


def _running_by_day(daily: DataFrame) -> DataFrame:
    """Running total over a contract's payment days (``day_paid`` per day). One row per
    contract and day, so the window is bounded by the calendar, not by payment count."""
    w = (
        Window.partitionBy(*KEY)
        .orderBy("date_payment")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("running", F.sum("day_paid").over(w))


def early_payoff(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Contracts paid in full before the month of their last installment.

    The running total in date-then-id order first reaches the amount financed on the day
    where (total of earlier days + the highest running total within the day) reaches it.
    Payments are reduced to one row per contract and day (the day's sum and its intraday
    peak, from a window over one contract-day), then a window over days finds the day.
    """
    pays = _amounts_by_contract(payments)
    w_day = (
        Window.partitionBy(*KEY, "date_payment")
        .orderBy("payment_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    daily = (
        pays.withColumn("__prefix", F.sum(F.col("payment").cast("long")).over(w_day))
        .groupBy(*KEY, "date_payment")
        .agg(F.sum(F.col("payment").cast("long")).alias("day_paid"), F.max("__prefix").alias("day_peak"))
    )
    running = _running_by_day(daily)
    totals = plans.select(
        *KEY, (F.col("qu_inst").cast("long") * F.col("inst")).alias("total"),
        last_due(F.col("date_purch"), F.col("qu_inst")).alias("last_due"),
    )
    before = F.col("running") - F.col("day_paid")
    crossed = (
        running.join(totals, KEY, "inner")
        .filter(before + F.col("day_peak") >= F.col("total"))
        .groupBy(*KEY)
        .agg(F.min("date_payment").alias("payoff_date"))
    )
    return (
        crossed.join(totals, KEY, "inner")
        .filter(month_start("payoff_date") < month_start("last_due"))
        .select(
            *KEY, "payoff_date", "last_due",
            month_diff(F.col("payoff_date"), F.col("last_due")).cast("int").alias("months_early"),
        )
    )


def installment_allocation(plans: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate payments to installments oldest first.

    With installment ``k`` covering the amount range ``[k * inst, (k + 1) * inst)`` and a
    payment day covering ``(running - day_paid, running]`` of the contract's running
    total, that day completes exactly the installments whose upper bound falls in its
    range; their paid date is that day. All allocated payments are positive, so payments
    of one day can be summed first (partial aggregation, a calendar-bounded window), and
    the completions are generated per day and equi-joined to the installments: no range
    join, no per-contract loop.
    """
    pays = _amounts_by_contract(payments.filter(F.col("payment") > 0))
    daily = pays.groupBy(*KEY, "date_payment").agg(F.sum(F.col("payment").cast("long")).alias("day_paid"))
    running = _running_by_day(daily)
    terms = plans.select(*KEY, "date_purch", "qu_inst", F.col("inst").cast("long").alias("inst"))
    days = running.join(terms, KEY, "inner")
    before = F.col("running") - F.col("day_paid")
    first_k = F.floor(before / F.col("inst")).cast("int")
    last_k = F.least(F.floor(F.col("running") / F.col("inst")).cast("int") - 1, F.col("qu_inst") - 1)
    completes = (
        days.select(
            *KEY, "date_payment",
            F.when(first_k <= last_k, F.sequence(first_k, last_k))
            .otherwise(F.array().cast("array<int>")).alias("__ks"),
        )
        .select(*KEY, F.explode("__ks").alias("k"), F.col("date_payment").alias("paid_date"))
    )
    totals = daily.groupBy(*KEY).agg(F.sum("day_paid").alias("__paid"))
    inst_rows = (
        terms.join(totals, KEY, "left")
        .select(*KEY, "date_purch", "inst", "__paid",
                F.explode(_installment_numbers()).alias("k"))
        .filter(F.col("k") >= 0)
    )
    allocated = F.least(
        F.greatest(F.coalesce(F.col("__paid"), F.lit(0)) - F.col("k") * F.col("inst"), F.lit(0)),
        F.col("inst"),
    )
    return (
        spread(inst_rows, *KEY, "k").join(completes, KEY + ["k"], "left")
        .select(
            *KEY, F.col("k").cast("int"),
            F.add_months(F.col("date_purch"), F.col("k")).alias("due_date"),
            allocated.cast("long").alias("paid_amount"),
            "paid_date",
        )
        .withColumn("days_late", F.datediff("paid_date", "due_date").cast("int"))
    )


def brand_summary(plans: DataFrame, phones: DataFrame, brands: DataFrame) -> DataFrame:
    """Contracts, buyers and amount financed per phone brand (unknown brand is one group)."""
    phone_brand = broadcast_bounded(
        phones.select("phone_id", "brand_id")
        .join(broadcast_bounded(brands.select("brand_id", "brand_name")), "brand_id", "left")
        .select("phone_id", "brand_name")
    )
    return (
        plans.join(phone_brand, "phone_id", "left")
        .groupBy("brand_name")
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.count_distinct("client_id").alias("buyers"),
            F.sum(F.col("qu_inst").cast("long") * F.col("inst")).cast("long").alias("financed"),
            F.avg("qu_inst").alias("avg_months"),
        )
    )


# --------------------------------------------------------------------------- history

def month_end_book(plans: DataFrame, payments: DataFrame, first_month_end: _dt.date,
                   last_month_end: _dt.date) -> DataFrame:
    """The loan book at every month end ``e`` in a range, per contract.

    Rows: each contract at each month end from ``max(purchase month, first)`` to ``last``,
    with ``elapsed``, ``due_count = min(elapsed + 1, qu_inst)``, ``due``, ``paid_e`` (all
    payments dated on or before ``e``), ``paid_months_e`` (payment months up to ``e`` and
    up to ``last_due``'s month), ``debt`` and ``missed``.

    Payment months and grid months are unioned per contract and one running sum in month
    order gives both cumulative figures, avoiding a non-equi join of months to payments.
    """
    first_m = F.trunc(as_date_literal(first_month_end), "month")
    last_m = F.trunc(as_date_literal(last_month_end), "month")
    grid_start = F.greatest(F.trunc(F.col("date_purch"), "month"), first_m)
    months = F.when(grid_start <= last_m, F.sequence(grid_start, last_m, F.expr("interval 1 month")))
    grid = plans.select(
        *KEY, "date_purch", "qu_inst", "inst",
        F.explode(months).alias("month"),
        F.lit(1).alias("__grid"), F.lit(0).cast("long").alias("__amount"), F.lit(0).alias("__counted"),
    )
    pay = payment_months(plans, payments).select(
        *KEY,
        F.lit(None).cast("date").alias("date_purch"), F.lit(None).cast("int").alias("qu_inst"),
        F.lit(None).cast("int").alias("inst"), "month",
        F.lit(0).alias("__grid"), F.coalesce(F.col("paid"), F.lit(0)).cast("long").alias("__amount"),
        F.col("counted").alias("__counted"),
    )
    w = (
        Window.partitionBy(*KEY)
        .orderBy(F.col("month"), F.col("__grid"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    book = (
        spread(grid.unionByName(pay), *KEY)
        .withColumn("paid_e", F.sum("__amount").over(w))
        .withColumn("paid_months_e", F.sum("__counted").over(w))
        .filter(F.col("__grid") == 1)
        .drop("__grid", "__amount", "__counted")
    )
    elapsed = month_diff(F.col("date_purch"), F.col("month"))
    due_count = F.least(elapsed + 1, F.col("qu_inst"))
    due = due_count.cast("long") * F.col("inst")
    return book.select(
        *KEY, "date_purch", "qu_inst", "inst",
        F.last_day("month").alias("month_end"),
        elapsed.alias("elapsed"),
        due_count.alias("due_count"),
        due.alias("due"),
        "paid_e", "paid_months_e",
        F.greatest(due - F.col("paid_e"), F.lit(0).cast("long")).alias("debt"),
        (due_count - F.col("paid_months_e")).alias("missed"),
    )


def arrears_bucket(missed: Column) -> Column:
    """Bucket of a number of missed installments; being ahead counts as none missed."""
    return F.when(missed >= 4, F.lit("4+")).when(missed <= 0, F.lit("0")).otherwise(missed.cast("string"))


def aging_history(plans: DataFrame, payments: DataFrame,
                  first_month_end: _dt.date = HISTORY_FIRST_MONTH_END,
                  last_month_end: _dt.date = HISTORY_LAST_MONTH_END) -> DataFrame:
    """Arrears bucket counts and debt of the whole book at every month end, using only
    payments dated by that month end."""
    book = month_end_book(plans, payments, first_month_end, last_month_end)
    return (
        book.withColumn("bucket", arrears_bucket(F.col("missed")))
        .groupBy("month_end", "bucket")
        .agg(F.count(F.lit(1)).alias("contracts"), F.sum("debt").cast("long").alias("total_debt"))
    )


def roll_rates(plans: DataFrame, payments: DataFrame,
               first_month_end: _dt.date = _dt.date(2018, 2, 28),
               last_month_end: _dt.date = HISTORY_LAST_MONTH_END) -> DataFrame:
    """Movements between arrears buckets from one month end to the next."""
    prior_first = _dt.date(first_month_end.year, first_month_end.month, 1) - _dt.timedelta(days=1)
    book = month_end_book(plans, payments, prior_first, last_month_end).withColumn(
        "bucket", arrears_bucket(F.col("missed"))
    )
    w = Window.partitionBy(*KEY).orderBy("month_end")
    moved = (
        book.withColumn("from_bucket", F.lag("bucket").over(w))
        .withColumn("__prev_end", F.lag("month_end").over(w))
        .filter(F.col("from_bucket").isNotNull())
        .filter(F.col("__prev_end") == F.last_day(F.add_months(F.col("month_end"), -1)))
        .filter(F.col("month_end") >= as_date_literal(first_month_end))
    )
    return moved.groupBy("month_end", "from_bucket", F.col("bucket").alias("to_bucket")).agg(
        F.count(F.lit(1)).alias("contracts")
    )


def vintage_curves(plans: DataFrame, payments: DataFrame,
                   last_month_end: _dt.date = HISTORY_LAST_MONTH_END) -> DataFrame:
    """Share of each purchase-month cohort in arrears after each number of months on book."""
    first = _dt.date(1900, 1, 31)
    book = month_end_book(plans, payments, first, last_month_end)
    return (
        book.groupBy(F.trunc("date_purch", "month").alias("cohort"), F.col("elapsed").cast("int").alias("months_on_book"))
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.sum(F.when(F.col("paid_e") < F.col("due"), 1).otherwise(0)).cast("long").alias("in_arrears"),
        )
        .withColumn("arrears_share", F.col("in_arrears") / F.col("contracts"))
    )


# --------------------------------------------------------------------------- approximate

def approx_distinct_buyers(plans: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buyers per merchant and purchase month by HyperLogLog++ (``rsd`` relative
    standard deviation), with the exact contract count."""
    keys = ["merchant_id", "month"]
    dated = plans.withColumn("month", month_start("date_purch"))
    buyers = dated.groupBy(*keys).agg(F.approx_count_distinct("client_id", rsd).alias("buyers"))
    # Counted apart from the sketch: mixed with a distinct aggregate, the sketch would be
    # kept per contract before merging.
    contracts = dated.select(*keys, "contract_number").distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("contracts")
    )
    return buyers.join(contracts, keys)


def approx_payment_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of payment amounts per merchant and channel (Greenwald-Khanna sketches
    merged across partitions; rank error about ``1 / accuracy``)."""
    pays = payments.filter(F.col("payment").isNotNull())
    q = F.percentile_approx("payment", [0.25, 0.5, 0.75], accuracy)
    return pays.groupBy("merchant_id", "channel").agg(
        F.count(F.lit(1)).alias("payments"), q.alias("__q")
    ).select(
        "merchant_id", "channel", "payments",
        F.col("__q")[0].cast("int").alias("p25"),
        F.col("__q")[1].cast("int").alias("p50"),
        F.col("__q")[2].cast("int").alias("p75"),
    )


def _uniform_key(seed: int, *cols: str) -> Column:
    """A seeded pseudo-random number in [0, 1) computed from the row's key columns, so the
    same seed draws the same rows however the data is partitioned."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def audit_sample(plans: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """``ceil(fraction * c)`` contracts drawn uniformly without replacement per merchant
    with ``c`` contracts; a given seed repeats the sample.

    Every contract gets a seeded uniform key and the lowest keys of each merchant win. Keys are
    counted in narrow ranges first; only the range in which a merchant's sample ends is
    ranked, so even the largest merchant is never sorted as a whole.
    """
    key = _uniform_key(seed, "merchant_id", "contract_number")
    keyed = plans.withColumn("__r", key).withColumn("__range", F.floor(F.col("__r") * KEY_RANGES))
    merchant = Window.partitionBy("merchant_id")
    counts = keyed.groupBy("merchant_id", "__range").agg(F.count(F.lit(1)).alias("__n"))
    upto = F.sum("__n").over(merchant.orderBy("__range").rowsBetween(Window.unboundedPreceding, 0))
    ends = (
        counts.withColumn("__need", F.ceil(F.sum("__n").over(merchant) * F.lit(fraction)))
        .withColumn("__left", F.col("__need") - upto + F.col("__n"))
        .filter(F.col("__left").between(1, F.col("__n")))
        .select("merchant_id", F.col("__range").alias("__last"), "__left")
    )
    w = Window.partitionBy("merchant_id", "__range").orderBy("__r", "contract_number")
    return (
        keyed.join(ends, "merchant_id")
        .filter(F.col("__range") <= F.col("__last"))
        .withColumn("__rank", F.row_number().over(w))
        .filter((F.col("__range") < F.col("__last")) | (F.col("__rank") <= F.col("__left")))
        .select(*plans.columns)
    )


# --------------------------------------------------------------------------- jobs

def _sources(spark: SparkSession, data_dir: str, merchant_id: int | None = None,
             contract_number: int | None = None) -> tuple[DataFrame, DataFrame]:
    return (
        read_plans(spark, data_dir, merchant_id, contract_number),
        read_payments(spark, data_dir, merchant_id, contract_number),
    )


def arrears_aging_report(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Loan book report at ``as_of`` by contract status and debt status."""
    return portfolio_aging(*_sources(spark, data_dir), as_of)


def contract_card_report(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                         merchant_id: int | None = None, contract_number: int | None = None) -> DataFrame:
    """Contract card: parties, product, terms and installments due by ``as_of``."""
    plans = read_plans(spark, data_dir, merchant_id, contract_number)
    dims = [load(spark, data_dir, t) for t in ("merchants", "buyers", "phones", "brands", "colors")]
    return contract_card(plans, *dims, as_of=as_of)


def contract_ledger_report(spark: SparkSession, data_dir: str, merchant_id: int | None = None,
                           contract_number: int | None = None) -> DataFrame:
    """Schedule months set against payments made in the same calendar month."""
    plans, payments = _sources(spark, data_dir, merchant_id, contract_number)
    raw = _only_contract(load(spark, data_dir, "payments"), merchant_id, contract_number)
    return ledger(plans, payments, payment_dates=raw)


def contract_balance_report(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                            merchant_id: int | None = None, contract_number: int | None = None) -> DataFrame:
    """Plan amount, paid, remaining balance and unclamped debt against what was due."""
    return balance(*_sources(spark, data_dir, merchant_id, contract_number), as_of)


def loan_horizon_report(spark: SparkSession, data_dir: str, merchant_id: int | None = None,
                        contract_number: int | None = None) -> DataFrame:
    """Per contract: first installment day, ``last_due``, and the schedule's end date, the
    later of ``last_due`` and the latest payment (NULL payment dates ignored)."""
    # Only the latest payment date is needed, which copies do not change.
    payments = _only_contract(load(spark, data_dir, "payments"), merchant_id, contract_number)
    return horizon(read_plans(spark, data_dir, merchant_id, contract_number), payments)


def loan_schedule_report(spark: SparkSession, data_dir: str, merchant_id: int | None = None,
                         contract_number: int | None = None) -> DataFrame:
    """Monthly schedule from purchase to the later of ``last_due`` and the last payment."""
    payments = _only_contract(load(spark, data_dir, "payments"), merchant_id, contract_number)
    return schedule(read_plans(spark, data_dir, merchant_id, contract_number), payments)


def loan_contract_arrears_report(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                                 merchant_id: int | None = None, contract_number: int | None = None) -> DataFrame:
    return contract_arrears(*_sources(spark, data_dir, merchant_id, contract_number), as_of)


def loan_paid_months_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payment months per contract, up to the month of ``last_due``."""
    return paid_months(*_sources(spark, data_dir))


def loan_brand_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts, buyers and amount financed per phone brand (unknown brand is one group)."""
    return brand_summary(read_plans(spark, data_dir), load(spark, data_dir, "phones"), load(spark, data_dir, "brands"))


def loan_buyer_exposure_report(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per buyer across contracts: financed, paid, outstanding and debt."""
    return buyer_exposure(*_sources(spark, data_dir), load(spark, data_dir, "buyers"), as_of)


def loan_top_debtors_report(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per merchant, the ``top`` contracts with the largest debt (ties by contract number)."""
    return top_debtors(*_sources(spark, data_dir), as_of)


def loan_collection_forecast_report(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Installments falling due in each month after ``as_of``'s month, per merchant."""
    return collection_forecast(read_plans(spark, data_dir), as_of)


def loan_payment_months_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and number of payments per contract and calendar month."""
    return contract_payment_months(*_sources(spark, data_dir))


def loan_merchant_collections_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money collected per merchant and month, with the number of paying contracts."""
    return merchant_collections(*_sources(spark, data_dir))


def loan_merchant_aging_report(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Aging by merchant, contract status and debt status."""
    return merchant_aging(*_sources(spark, data_dir), load(spark, data_dir, "merchants"), as_of)


def loan_aging_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrears bucket counts and debt of the whole book at every month end, using only
    payments dated by that month end."""
    return aging_history(*_sources(spark, data_dir))


def loan_roll_rates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements between arrears buckets from one month end to the next."""
    return roll_rates(*_sources(spark, data_dir))


def loan_vintage_curves_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each purchase-month cohort in arrears after each number of months on book."""
    return vintage_curves(*_sources(spark, data_dir))


def loan_early_payoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts paid in full before the month of their last installment."""
    return early_payoff(*_sources(spark, data_dir))


def loan_overpayments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts whose payments exceed the full amount financed."""
    return overpayments(*_sources(spark, data_dir))


def loan_payment_channel_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, month and payment channel: payments, amount collected, the channel's
    share of the merchant's month, and payments that arrived more than
    ``late_after_days`` after their date (payments of planned contracts, once per id)."""
    return channel_mix(*_sources(spark, data_dir))


def loan_cohort_collection_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, purchase cohort (month of purchase) and calendar month: the amount of
    installments falling due that month, the payments made that month by the cohort's
    contracts, and their ratio. Both sides are pre-aggregated to this grain before the
    join, so the join touches one row per cohort month and side."""
    return cohort_collection_rate(*_sources(spark, data_dir))


def loan_dunning_candidates_report(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Contracts due for a first reminder at ``as_of``: an installment falls due in the
    report month, every earlier installment month has a payment, and no payment has
    arrived in the report month yet (payments dated after ``as_of`` are not known)."""
    return dunning_candidates(*_sources(spark, data_dir), as_of)


def loan_orphan_payments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments naming a contract with no plan row."""
    return orphan_payments(*_sources(spark, data_dir))


def loan_installment_allocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate payments to installments oldest first."""
    return installment_allocation(*_sources(spark, data_dir))


def approx_distinct_buyers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers per merchant and purchase month by HyperLogLog++ (``rsd`` relative
    standard deviation), with the exact contract count."""
    return approx_distinct_buyers(read_plans(spark, data_dir))


def approx_payment_quantiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of payment amounts per merchant and channel (Greenwald-Khanna sketches
    merged across partitions; rank error about ``1 / accuracy``)."""
    return approx_payment_quantiles(read_payments(spark, data_dir))


def contract_audit_sample_report(spark: SparkSession, data_dir: str, seed: int = 17) -> DataFrame:
    """``ceil(fraction * c)`` contracts drawn uniformly without replacement per merchant
    with ``c`` contracts; a given seed repeats the sample."""
    return audit_sample(read_plans(spark, data_dir), seed=seed)



# --------------------------------------------------------------------------- equivalent SQL
# DuckDB statements over the raw tables (registered as views under their own names) that
# state what the reports above return; the test suite compares both.

_BOOK_SQL = """
WITH plans AS (SELECT DISTINCT * FROM installment_plan),
pays AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
terms AS (
  SELECT *, CAST(date_purch + to_months(qu_inst - 1) AS DATE) AS last_due,
    (year(DATE '2020-04-30') - year(date_purch)) * 12 + month(DATE '2020-04-30') - month(date_purch) AS elapsed
  FROM plans),
terms2 AS (
  SELECT *, CASE WHEN elapsed + 1 >= qu_inst THEN qu_inst ELSE elapsed + 1 END AS due_count,
    CAST(qu_inst AS BIGINT) * inst AS total
  FROM terms),
summary AS (
  SELECT p.merchant_id, p.contract_number, CAST(SUM(p.payment) AS BIGINT) AS paid,
    NULLIF(COUNT(DISTINCT CASE WHEN date_trunc('month', p.date_payment) <= date_trunc('month', t.last_due)
                               THEN date_trunc('month', p.date_payment) END), 0) AS paid_months
  FROM pays p JOIN terms t ON p.merchant_id = t.merchant_id AND p.contract_number = t.contract_number
  GROUP BY p.merchant_id, p.contract_number),
book AS (
  SELECT t.*, CAST(t.due_count AS BIGINT) * t.inst AS due_amount, s.paid, s.paid_months,
    CAST(t.due_count - s.paid_months AS INTEGER) AS missed
  FROM terms2 t LEFT JOIN summary s ON t.merchant_id = s.merchant_id AND t.contract_number = s.contract_number),
book2 AS (
  SELECT *, CASE WHEN due_amount - paid < 0 THEN 0 ELSE due_amount - paid END AS debt,
    total - due_amount AS remaining,
    CASE WHEN elapsed >= qu_inst THEN 'Finished' ELSE 'Actual' END AS contract_status,
    CASE WHEN paid < due_amount THEN 'Have a debt' ELSE 'No debt' END AS debt_status
  FROM book)
"""

PORTFOLIO_AGING_SQL = _BOOK_SQL + """
SELECT contract_status, debt_status,
  CAST(SUM(total) AS BIGINT) AS installment_amount, CAST(SUM(due_amount) AS BIGINT) AS amount_due,
  CAST(SUM(paid) AS BIGINT) AS already_paid, COUNT(*) AS contracts, CAST(SUM(debt) AS BIGINT) AS total_debt,
  CAST(SUM(remaining) AS BIGINT) AS remaining_without_debt,
  CAST(SUM(CASE WHEN missed = 0 THEN 1 ELSE 0 END) AS BIGINT) AS missed_0,
  CAST(SUM(CASE WHEN missed = 1 THEN 1 ELSE 0 END) AS BIGINT) AS missed_1,
  CAST(SUM(CASE WHEN missed = 2 THEN 1 ELSE 0 END) AS BIGINT) AS missed_2,
  CAST(SUM(CASE WHEN missed = 3 THEN 1 ELSE 0 END) AS BIGINT) AS missed_3,
  CAST(SUM(CASE WHEN missed >= 4 THEN 1 ELSE 0 END) AS BIGINT) AS missed_4_plus,
  CAST(COALESCE(SUM(CASE WHEN missed = 0 THEN debt ELSE 0 END), 0) AS BIGINT) AS debt_missed_0,
  CAST(COALESCE(SUM(CASE WHEN missed = 1 THEN debt ELSE 0 END), 0) AS BIGINT) AS debt_missed_1,
  CAST(COALESCE(SUM(CASE WHEN missed = 2 THEN debt ELSE 0 END), 0) AS BIGINT) AS debt_missed_2,
  CAST(COALESCE(SUM(CASE WHEN missed = 3 THEN debt ELSE 0 END), 0) AS BIGINT) AS debt_missed_3,
  CAST(COALESCE(SUM(CASE WHEN missed >= 4 THEN debt ELSE 0 END), 0) AS BIGINT) AS debt_missed_4_plus
FROM book2 GROUP BY contract_status, debt_status
"""

CONTRACT_ARREARS_SQL = _BOOK_SQL + """
SELECT merchant_id, contract_number, last_due, CAST(due_count AS INTEGER) AS due_count, due_amount, total,
  paid, debt, remaining, CAST(paid_months AS INTEGER) AS paid_months, missed, contract_status, debt_status,
  CASE WHEN missed IS NULL OR missed < 0 THEN NULL WHEN missed >= 4 THEN '4+' ELSE CAST(missed AS VARCHAR) END AS bucket
FROM book2
"""

CONTRACT_BALANCE_SQL = _BOOK_SQL + """
SELECT merchant_id, contract_number, total, paid, total - paid AS balance_total, due_amount - paid AS including_debt
FROM book2
"""

PAID_MONTHS_SQL = _BOOK_SQL + """
SELECT merchant_id, contract_number, CAST(paid_months AS INTEGER) AS paid_months FROM book2 WHERE paid_months IS NOT NULL
"""

CONTRACT_CARD_SQL = _BOOK_SQL + """
SELECT b.merchant_id, b.contract_number, m.merchant_name, c.client_name, br.brand_name, ph.phone_name,
  co.color_name, b.qu_inst, b.inst, strftime(b.date_purch, '%d.%m.%Y') AS purchase_date_text,
  CAST(b.due_count AS INTEGER) AS due_count, b.due_amount
FROM book2 b
LEFT JOIN merchants m ON b.merchant_id = m.merchant_id
LEFT JOIN buyers c ON b.client_id = c.client_id
LEFT JOIN phones ph ON b.phone_id = ph.phone_id
LEFT JOIN brands br ON ph.brand_id = br.brand_id
LEFT JOIN colors co ON b.color_id = co.color_id
"""

MERCHANT_AGING_SQL = _BOOK_SQL + """
SELECT b.merchant_id, m.merchant_name, contract_status, debt_status, COUNT(*) AS contracts,
  CAST(SUM(total) AS BIGINT) AS installment_amount, CAST(SUM(due_amount) AS BIGINT) AS amount_due,
  CAST(SUM(paid) AS BIGINT) AS already_paid, CAST(SUM(debt) AS BIGINT) AS total_debt
FROM book2 b LEFT JOIN merchants m ON b.merchant_id = m.merchant_id
GROUP BY b.merchant_id, m.merchant_name, contract_status, debt_status
"""

BUYER_EXPOSURE_SQL = _BOOK_SQL + """,
z AS (SELECT *, COALESCE(paid, 0) AS paid0 FROM book2)
SELECT z.client_id, trim(b.client_name) AS client_name, COUNT(*) AS contracts,
  CAST(SUM(total) AS BIGINT) AS financed, CAST(SUM(paid0) AS BIGINT) AS paid,
  CAST(SUM(total) - SUM(paid0) AS BIGINT) AS outstanding,
  CAST(SUM(greatest(due_amount - paid0, 0)) AS BIGINT) AS debt
FROM z LEFT JOIN buyers b ON z.client_id = b.client_id
GROUP BY z.client_id, trim(b.client_name)
"""

TOP_DEBTORS_SQL = _BOOK_SQL + """,
z AS (SELECT merchant_id, contract_number, greatest(due_amount - COALESCE(paid, 0), 0) AS debt FROM book2)
SELECT merchant_id, CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY debt DESC, contract_number) AS INTEGER) AS debt_rank,
  contract_number, CAST(debt AS BIGINT) AS debt
FROM z WHERE debt > 0
QUALIFY debt_rank <= 10
"""

OVERPAYMENTS_SQL = _BOOK_SQL + """
SELECT merchant_id, contract_number, total, paid, paid - total AS overpaid FROM book2 WHERE paid > total
"""

ORPHAN_PAYMENTS_SQL = _BOOK_SQL + """
SELECT payment_id, merchant_id, contract_number, date_payment, payment FROM pays p
WHERE NOT EXISTS (SELECT 1 FROM plans i WHERE i.merchant_id = p.merchant_id AND i.contract_number = p.contract_number)
"""

PAYMENT_MONTHS_SQL = _BOOK_SQL + """
SELECT merchant_id, contract_number, CAST(date_trunc('month', date_payment) AS DATE) AS month,
  COUNT(*) AS payments, CAST(SUM(payment) AS BIGINT) AS paid
FROM pays p WHERE EXISTS (SELECT 1 FROM plans i WHERE i.merchant_id = p.merchant_id AND i.contract_number = p.contract_number)
GROUP BY ALL
"""

MERCHANT_COLLECTIONS_SQL = _BOOK_SQL + """
SELECT merchant_id, CAST(date_trunc('month', date_payment) AS DATE) AS month, COUNT(*) AS payments,
  CAST(SUM(payment) AS BIGINT) AS collected, COUNT(DISTINCT contract_number) AS contracts
FROM pays p WHERE EXISTS (SELECT 1 FROM plans i WHERE i.merchant_id = p.merchant_id AND i.contract_number = p.contract_number)
GROUP BY ALL
"""

COLLECTION_FORECAST_SQL = """
WITH plans AS (SELECT DISTINCT * FROM installment_plan),
inst AS (SELECT merchant_id, inst, CAST(date_trunc('month', date_purch + to_months(k)) AS DATE) AS month
         FROM plans, range(0, 1000) r(k) WHERE k < qu_inst)
SELECT merchant_id, month, COUNT(*) AS installments, CAST(SUM(inst) AS BIGINT) AS amount_due
FROM inst WHERE month > DATE '2020-04-01' GROUP BY ALL
"""

BRAND_SUMMARY_SQL = """
WITH plans AS (SELECT DISTINCT * FROM installment_plan)
SELECT b.brand_name, COUNT(*) AS contracts, COUNT(DISTINCT p.client_id) AS buyers,
  CAST(SUM(CAST(p.qu_inst AS BIGINT) * p.inst) AS BIGINT) AS financed, AVG(p.qu_inst) AS avg_months
FROM plans p LEFT JOIN phones ph ON p.phone_id = ph.phone_id LEFT JOIN brands b ON ph.brand_id = b.brand_id
GROUP BY b.brand_name
"""

_SCHEDULE_SQL = """
WITH plans AS (SELECT DISTINCT * FROM installment_plan),
pays AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
lp AS (SELECT merchant_id, contract_number, MAX(date_payment) AS last_payment FROM pays GROUP BY ALL),
base AS (
  SELECT p.*, CAST(p.date_purch + to_months(p.qu_inst - 1) AS DATE) AS last_due, lp.last_payment
  FROM plans p LEFT JOIN lp ON p.merchant_id = lp.merchant_id AND p.contract_number = lp.contract_number),
base2 AS (SELECT *, greatest(last_due, COALESCE(last_payment, last_due)) AS end_date FROM base),
steps AS (
  SELECT b.*, k, CAST(date_trunc('month', date_purch) + to_months(k) AS DATE) AS mk FROM base2 b, range(0, 1000) r(k)
  WHERE k <= (year(end_date) - year(date_purch)) * 12 + month(end_date) - month(date_purch)),
days AS (
  SELECT *, min(least(day(date_purch), day(last_day(mk)))) OVER (PARTITION BY merchant_id, contract_number ORDER BY k) AS dd
  FROM steps),
sched AS (
  SELECT merchant_id, contract_number, inst, last_due, end_date, make_date(year(mk), month(mk), dd) AS date_range FROM days)
"""

HORIZON_SQL = """WITH plans AS (SELECT DISTINCT * FROM installment_plan),
lp AS (SELECT merchant_id, contract_number, MAX(date_payment) AS last_payment FROM payments GROUP BY ALL)
SELECT p.merchant_id, p.contract_number, p.date_purch AS start_date,
  CAST(p.date_purch + to_months(p.qu_inst - 1) AS DATE) AS last_due,
  greatest(CAST(p.date_purch + to_months(p.qu_inst - 1) AS DATE),
           COALESCE(lp.last_payment, CAST(p.date_purch + to_months(p.qu_inst - 1) AS DATE))) AS end_date
FROM plans p LEFT JOIN lp ON p.merchant_id = lp.merchant_id AND p.contract_number = lp.contract_number"""

SCHEDULE_SQL = _SCHEDULE_SQL + """
SELECT merchant_id, contract_number, date_range,
  CAST(CASE WHEN date_range <= last_due THEN inst ELSE 0 END AS INTEGER) AS m_payment
FROM sched WHERE date_range <= end_date
"""

LEDGER_SQL = _SCHEDULE_SQL + """,
s2 AS (SELECT *, CAST(CASE WHEN date_range <= last_due THEN inst ELSE 0 END AS INTEGER) AS m_payment
       FROM sched WHERE date_range <= end_date),
j AS (
  SELECT s2.*, p.date_payment, p.payment, p.payment_id FROM s2 LEFT JOIN pays p
  ON s2.merchant_id = p.merchant_id AND s2.contract_number = p.contract_number
  AND date_trunc('month', s2.date_range) = date_trunc('month', p.date_payment))
SELECT merchant_id, contract_number, CAST(year(date_range) AS INTEGER) AS year, CAST(month(date_range) AS INTEGER) AS month,
  CAST(CASE WHEN row_number() OVER (PARTITION BY merchant_id, contract_number, year(date_range), month(date_range)
       ORDER BY date_payment NULLS LAST, payment NULLS LAST, payment_id NULLS LAST) = 1 THEN m_payment ELSE 0 END AS INTEGER)
    AS monthly_installment,
  strftime(date_payment, '%d.%m.%Y') AS payment_date_text, CAST(COALESCE(payment, 0) AS INTEGER) AS paid_amount
FROM j
"""

_HISTORY_SQL = """
WITH plans AS (SELECT DISTINCT * FROM installment_plan),
pays AS (SELECT p.* FROM payments p WHERE EXISTS (SELECT 1 FROM installment_plan i WHERE i.merchant_id = p.merchant_id
         AND i.contract_number = p.contract_number)
         QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
ends AS (SELECT CAST(last_day(d) AS DATE) AS e FROM range(DATE '{first}', DATE '2022-01-01', INTERVAL 1 MONTH) t(d)),
grid AS (
  SELECT p.merchant_id, p.contract_number, p.date_purch, p.qu_inst, p.inst,
    CAST(p.date_purch + to_months(p.qu_inst - 1) AS DATE) AS last_due, e.e,
    (year(e.e) - year(p.date_purch)) * 12 + month(e.e) - month(p.date_purch) AS elapsed
  FROM plans p JOIN ends e ON p.date_purch <= e.e),
agg AS (
  SELECT g.merchant_id, g.contract_number, g.e, g.elapsed, g.qu_inst, g.inst, g.date_purch,
    COALESCE(SUM(p.payment), 0) AS paid_e,
    COUNT(DISTINCT CASE WHEN date_trunc('month', p.date_payment) <= date_trunc('month', g.last_due)
                        THEN date_trunc('month', p.date_payment) END) AS pm
  FROM grid g LEFT JOIN pays p ON g.merchant_id = p.merchant_id AND g.contract_number = p.contract_number
    AND p.date_payment <= g.e
  GROUP BY ALL),
terms AS (
  SELECT *, least(elapsed + 1, qu_inst) AS dc, CAST(least(elapsed + 1, qu_inst) AS BIGINT) * inst AS due FROM agg),
bk AS (
  SELECT *, greatest(due - paid_e, 0) AS debt, dc - pm AS missed,
    CASE WHEN dc - pm >= 4 THEN '4+' WHEN dc - pm <= 0 THEN '0' ELSE CAST(dc - pm AS VARCHAR) END AS bucket
  FROM terms)
"""

AGING_HISTORY_SQL = _HISTORY_SQL.replace("{first}", "2018-01-01") + """
SELECT e AS month_end, bucket, COUNT(*) AS contracts, CAST(SUM(debt) AS BIGINT) AS total_debt FROM bk GROUP BY ALL
"""

ROLL_RATES_SQL = _HISTORY_SQL.replace("{first}", "2018-01-01") + """,
mv AS (SELECT e, bucket, lag(bucket) OVER (PARTITION BY merchant_id, contract_number ORDER BY e) AS from_bucket FROM bk)
SELECT e AS month_end, from_bucket, bucket AS to_bucket, COUNT(*) AS contracts
FROM mv WHERE from_bucket IS NOT NULL AND e >= DATE '2018-02-28' GROUP BY ALL
"""

VINTAGE_CURVES_SQL = _HISTORY_SQL.replace("{first}", "2017-01-01") + """
SELECT CAST(date_trunc('month', date_purch) AS DATE) AS cohort, CAST(elapsed AS INTEGER) AS months_on_book,
  COUNT(*) AS contracts, CAST(SUM(CASE WHEN paid_e < due THEN 1 ELSE 0 END) AS BIGINT) AS in_arrears,
  SUM(CASE WHEN paid_e < due THEN 1 ELSE 0 END) / COUNT(*) AS arrears_share
FROM bk GROUP BY ALL
"""

EARLY_PAYOFF_SQL = """
WITH plans AS (SELECT DISTINCT * FROM installment_plan),
pays AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
r AS (
  SELECT p.merchant_id, p.contract_number, p.date_payment, p.payment_id,
    SUM(p.payment) OVER (PARTITION BY p.merchant_id, p.contract_number ORDER BY p.date_payment, p.payment_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM pays p WHERE p.payment IS NOT NULL AND EXISTS (SELECT 1 FROM plans i WHERE i.merchant_id = p.merchant_id
    AND i.contract_number = p.contract_number)),
t AS (SELECT merchant_id, contract_number, CAST(qu_inst AS BIGINT) * inst AS total,
      CAST(date_purch + to_months(qu_inst - 1) AS DATE) AS last_due FROM plans),
f AS (
  SELECT r.merchant_id, r.contract_number, arg_min(r.date_payment, (r.date_payment, r.payment_id)) AS payoff_date
  FROM r JOIN t USING (merchant_id, contract_number) WHERE r.running >= t.total GROUP BY ALL)
SELECT f.merchant_id, f.contract_number, f.payoff_date, t.last_due,
  CAST((year(t.last_due) - year(f.payoff_date)) * 12 + month(t.last_due) - month(f.payoff_date) AS INTEGER) AS months_early
FROM f JOIN t USING (merchant_id, contract_number)
WHERE date_trunc('month', f.payoff_date) < date_trunc('month', t.last_due)
"""

INSTALLMENT_ALLOCATION_SQL = """
WITH plans AS (SELECT DISTINCT * FROM installment_plan),
pays AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
r AS (
  SELECT p.merchant_id, p.contract_number, p.date_payment,
    SUM(CAST(p.payment AS BIGINT)) OVER (PARTITION BY p.merchant_id, p.contract_number ORDER BY p.date_payment, p.payment_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM pays p WHERE p.payment > 0 AND EXISTS (SELECT 1 FROM plans i WHERE i.merchant_id = p.merchant_id
    AND i.contract_number = p.contract_number)),
tot AS (SELECT merchant_id, contract_number, MAX(running) AS paid FROM r GROUP BY ALL),
k AS (
  SELECT p.merchant_id, p.contract_number, p.date_purch, CAST(p.inst AS BIGINT) AS inst, k.k FROM plans p, range(0, 1000) k(k)
  WHERE k.k < p.qu_inst)
SELECT merchant_id, contract_number, k, due_date, paid_amount, paid_date,
  CAST(paid_date - due_date AS INTEGER) AS days_late
FROM (
  SELECT k.merchant_id, k.contract_number, CAST(k.k AS INTEGER) AS k, CAST(k.date_purch + to_months(k.k) AS DATE) AS due_date,
    CAST(least(greatest(COALESCE(tot.paid, 0) - k.k * k.inst, 0), k.inst) AS BIGINT) AS paid_amount,
    (SELECT min(r.date_payment) FROM r WHERE r.merchant_id = k.merchant_id AND r.contract_number = k.contract_number
       AND r.running >= (k.k + 1) * k.inst) AS paid_date
  FROM k LEFT JOIN tot ON k.merchant_id = tot.merchant_id AND k.contract_number = tot.contract_number)
"""

APPROX_DISTINCT_BUYERS_EXACT_SQL = """
WITH plans AS (SELECT DISTINCT * FROM installment_plan)
SELECT merchant_id, CAST(date_trunc('month', date_purch) AS DATE) AS month,
  COUNT(DISTINCT client_id) AS buyers, COUNT(DISTINCT contract_number) AS contracts
FROM plans GROUP BY ALL
"""

CHANNEL_MIX_SQL = """WITH plans AS (SELECT DISTINCT merchant_id, contract_number FROM installment_plan),
pays AS (SELECT p.* FROM payments p WHERE EXISTS (SELECT 1 FROM plans i WHERE i.merchant_id = p.merchant_id
         AND i.contract_number = p.contract_number)
         QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
c AS (SELECT merchant_id, CAST(date_trunc('month', date_payment) AS DATE) AS month, channel, COUNT(*) AS payments,
  CAST(SUM(payment) AS BIGINT) AS collected,
  CAST(SUM(CASE WHEN received_at > CAST(date_payment + INTERVAL 8 DAY AS TIMESTAMP) THEN 1 ELSE 0 END) AS BIGINT) AS late_arrivals
  FROM pays GROUP BY ALL)
SELECT merchant_id, month, channel, payments, collected,
  CAST(collected AS DOUBLE) / NULLIF(CAST(SUM(collected) OVER (PARTITION BY merchant_id, month) AS DOUBLE), 0) AS collected_share,
  late_arrivals
FROM c"""

COHORT_COLLECTION_RATE_SQL = """WITH plans AS (SELECT DISTINCT * FROM installment_plan),
pays AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1),
due AS (SELECT merchant_id, CAST(date_trunc('month', date_purch) AS DATE) AS cohort,
          CAST(date_trunc('month', date_purch + to_months(k)) AS DATE) AS month, CAST(SUM(inst) AS BIGINT) AS amount_due
        FROM plans, range(0, 1000) r(k) WHERE k < qu_inst GROUP BY ALL),
paid AS (SELECT p.merchant_id, CAST(date_trunc('month', i.date_purch) AS DATE) AS cohort,
          CAST(date_trunc('month', p.date_payment) AS DATE) AS month, CAST(SUM(p.payment) AS BIGINT) AS collected
        FROM pays p JOIN plans i ON p.merchant_id = i.merchant_id AND p.contract_number = i.contract_number GROUP BY ALL)
SELECT COALESCE(d.merchant_id, p.merchant_id) AS merchant_id, COALESCE(d.cohort, p.cohort) AS cohort,
  COALESCE(d.month, p.month) AS month, COALESCE(d.amount_due, 0) AS amount_due, COALESCE(p.collected, 0) AS collected,
  CAST(COALESCE(p.collected, 0) AS DOUBLE) / NULLIF(CAST(COALESCE(d.amount_due, 0) AS DOUBLE), 0) AS collection_rate
FROM due d FULL JOIN paid p ON d.merchant_id = p.merchant_id AND d.cohort = p.cohort AND d.month = p.month"""

DUNNING_CANDIDATES_SQL = """WITH plans AS (SELECT DISTINCT * FROM installment_plan),
d AS (SELECT *, (year(DATE '2020-04-30') - year(date_purch)) * 12 + month(DATE '2020-04-30') - month(date_purch) AS e
      FROM plans),
due AS (SELECT * FROM d WHERE e >= 0 AND e < qu_inst),
m AS (SELECT DISTINCT merchant_id, contract_number, CAST(date_trunc('month', date_payment) AS DATE) AS month
      FROM payments WHERE date_payment <= DATE '2020-04-30'),
c AS (SELECT u.merchant_id, u.contract_number, u.client_id, u.date_purch, u.inst, u.e,
        COUNT(CASE WHEN m.month >= date_trunc('month', u.date_purch) AND m.month < DATE '2020-04-01' THEN 1 END) AS earlier,
        COUNT(CASE WHEN m.month = DATE '2020-04-01' THEN 1 END) AS now
      FROM due u LEFT JOIN m ON u.merchant_id = m.merchant_id AND u.contract_number = m.contract_number GROUP BY ALL)
SELECT merchant_id, contract_number, client_id, CAST(e + 1 AS INTEGER) AS installment_number,
  CAST(date_purch + to_months(e) AS DATE) AS due_date, inst
FROM c WHERE earlier = e AND now = 0"""
