"""Batch ingest: typed loading, validation with quarantine, and merges into current
tables.

- Report tables (cases, vaccinations) merge by ``(location, date)``: the row with the
  latest ``loaded_at`` wins, so re-running the same or older rows changes nothing and a
  late revision replaces the stored row.
- Contracts upsert by ``(merchant_id, contract_number)`` after validation.

Merges are merge-on-read change logs (:mod:`portolan.sources.versioned`): a run appends
only the rows that change the table, so its cost follows the delivery, not the table.
- Payments append only ``payment_id`` values the table has not seen.

Tables live under a caller-given root in the shared work folder; each merge writes a new
committed version (see :mod:`portolan.sources.versioned`), and rejected rows go to a
quarantine folder with a reason.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions import parse_int
from portolan.operators import delete_where, latest_per_key
from portolan.sources import load, run_dir
from portolan.sources.schemas import (
    CURRENT_CASES,
    CURRENT_VACCINATIONS,
    INSTALLMENT_PLAN,
    PAYMENTS,
)
from portolan.sources.versioned import SEQUENCE, append_changes, commit, compact, read_all, read_log

REPORT_KEY = ["location", "date"]
CONTRACT_KEY = ["merchant_id", "contract_number"]
DEATH_COUNTS = ["total_deaths", "new_deaths"]
ROWS_PER_FILE = 250_000
VACCINATION_COUNTERS = ["people_vaccinated", "people_fully_vaccinated", "total_boosters"]


def type_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Read integer text columns as longs (blank or malformed text becomes NULL)."""
    return df.withColumns({c: parse_int(c) for c in columns})


def merge_latest(current: DataFrame | None, incoming: DataFrame, keys: list[str] = REPORT_KEY,
                 version: str = "loaded_at") -> DataFrame:
    """Per key, the newest row among the stored table and the incoming rows."""
    rows = incoming if current is None else current.unionByName(incoming)
    return latest_per_key(rows, keys, version)


def current_reports(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The current report table: newest ``loaded_at`` per key over the live change log."""
    logged = read_log(spark, root, schema)
    if logged is None:
        return None
    return latest_per_key(logged, REPORT_KEY, "loaded_at").select(*schema.fieldNames())


def ingest_reports(spark: SparkSession, incoming: DataFrame, root: str, counters: list[str],
                   schema: T.StructType) -> DataFrame:
    """Type the counters of ``incoming`` and merge them into the current table at
    ``root``; returns the current table.

    Merge on read: only incoming rows newer than the stored row of their key are
    appended as a delta (re-running old or equal rows appends nothing). The stored
    table is scanned once and only its rows for incoming keys are shuffled; nothing is
    rewritten. :func:`compact_reports` folds the deltas into a new base.
    """
    newest = latest_per_key(type_columns(incoming, counters).select(*schema.fieldNames()), REPORT_KEY, "loaded_at")
    stored = current_reports(spark, root, schema)
    if stored is not None:
        stored_at = stored.join(newest.select(*REPORT_KEY), REPORT_KEY, "left_semi").select(
            *REPORT_KEY, F.col("loaded_at").alias("__stored_at")
        )
        newest = (
            newest.join(stored_at, REPORT_KEY, "left")
            .filter(F.col("__stored_at").isNull() | (F.col("loaded_at") > F.col("__stored_at")))
            .drop("__stored_at")
        )
    append_changes(newest, root)
    return current_reports(spark, root, schema)


def compact_reports(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """Rewrite the current report table as a new base so readers skip older deltas."""
    current = current_reports(spark, root, schema)
    if current is None:
        return None
    compact(current, root)
    return current_reports(spark, root, schema)


def _keep(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``checked`` kept on disk until ``unpersist``, and its rows in parts of about ``ROWS_PER_FILE``. Valid and
    rejected rows are written apart; without this, each write would check all rows again."""
    kept = checked.persist(StorageLevel.DISK_ONLY)
    return kept, kept.coalesce(1 + kept.count() // ROWS_PER_FILE)


def _valid_and_rejected(checked: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Rows without a ``reason``, in the columns of ``schema``, and the others."""
    valid = delete_where(checked, F.col("reason").isNotNull()).select(*schema.fieldNames())
    return valid, checked.filter(F.col("reason").isNotNull())


def _contract_problem(plans: DataFrame) -> Column:
    c = F.col
    return (
        F.when(c("merchant_id").isNull(), F.lit("missing merchant_id"))
        .when(c("contract_number").isNull(), F.lit("missing contract_number"))
        .when(c("date_purch").isNull(), F.lit("missing date_purch"))
        .when(c("qu_inst").isNull() | (c("qu_inst") < 1), F.lit("qu_inst missing or below 1"))
        .when(c("inst").isNull() | (c("inst") < 1), F.lit("inst missing or below 1"))
    )


def check_contracts(plans: DataFrame) -> DataFrame:
    """Distinct plan rows with the ``reason`` to reject them, NULL for valid ones. A key with two
    different rows is rejected whole."""
    rows = plans.distinct()
    per_key = rows.groupBy(*CONTRACT_KEY).agg(F.count(F.lit(1)).alias("__rows"))
    return rows.join(per_key, CONTRACT_KEY, "left").withColumn(
        "reason",
        F.coalesce(_contract_problem(rows), F.when(F.col("__rows") > 1, F.lit("conflicting rows for contract"))),
    ).drop("__rows")


def validate_contracts(plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct plan rows into (valid, quarantined with ``reason``)."""
    return _valid_and_rejected(check_contracts(plans), INSTALLMENT_PLAN)


def current_contracts(spark: SparkSession, root: str) -> DataFrame | None:
    """The contracts table: per key, the row of the latest run that upserted it."""
    logged = read_log(spark, f"{root}/table", INSTALLMENT_PLAN)
    if logged is None:
        return None
    return latest_per_key(logged, CONTRACT_KEY, SEQUENCE).select(*INSTALLMENT_PLAN.fieldNames())


def ingest_contracts(spark: SparkSession, incoming: DataFrame, root: str) -> DataFrame:
    """Validate plans, quarantine rejects and upsert the rest by contract key.

    Upserts are appended as a delta; the table reads the latest delta per key, so a run
    costs its own size plus one scan of the keys already stored (to skip unchanged rows).
    """
    kept, checked = _keep(check_contracts(incoming))
    valid, rejected = _valid_and_rejected(checked, INSTALLMENT_PLAN)
    stored = current_contracts(spark, root)
    if stored is not None:
        valid = valid.subtract(stored)  # equal rows, with NULLs taken as equal
    append_changes(valid, f"{root}/table")
    commit(rejected, f"{root}/quarantine")
    kept.unpersist()
    return current_contracts(spark, root)


def check_payments(payments: DataFrame, plans: DataFrame) -> DataFrame:
    """Payments (once per ``payment_id``) with the ``reason`` to reject them, NULL for valid ones:
    a payment needs a plan row for its contract and an amount."""
    unique = payments.dropDuplicates(["payment_id"])
    keys = plans.select(*CONTRACT_KEY).distinct().withColumn("__known", F.lit(True))
    return unique.join(keys, CONTRACT_KEY, "left").withColumn(
        "reason",
        F.when(F.col("__known").isNull(), F.lit("no plan for contract"))
        .when(F.col("payment").isNull(), F.lit("missing amount")),
    ).drop("__known")


def validate_payments(payments: DataFrame, plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split payments (once per ``payment_id``) into (valid, quarantined with ``reason``)."""
    return _valid_and_rejected(check_payments(payments, plans), PAYMENTS)


def ingest_payments(spark: SparkSession, incoming: DataFrame, plans: DataFrame, root: str) -> DataFrame:
    """Validate payments, quarantine rejects and append unseen ``payment_id`` values."""
    kept, checked = _keep(check_payments(incoming, plans))
    valid, rejected = _valid_and_rejected(checked, PAYMENTS)
    existing = read_all(spark, f"{root}/table", PAYMENTS)
    fresh = valid if existing is None else valid.join(existing.select("payment_id"), "payment_id", "left_anti")
    commit(fresh.select(*PAYMENTS.fieldNames()), f"{root}/table")
    commit(rejected, f"{root}/quarantine")
    kept.unpersist()
    return read_all(spark, f"{root}/table", PAYMENTS)


# Entry points. ``root`` is the folder of the stored table: called again with the same one, a job merges
# into it; without it, every call starts an empty table in a new folder.

def ingest_case_reports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load case reports with the declared schema into a fresh current table."""
    return ingest_reports(spark, load(spark, data_dir, "case_reports"), root or run_dir(spark, "current_cases"),
                          DEATH_COUNTS, CURRENT_CASES)


def ingest_vaccination_reports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Type the counters of ``incoming`` and merge them into the current table at ``root``;
    returns the current table."""
    return ingest_reports(spark, load(spark, data_dir, "vaccination_reports"), root or run_dir(spark, "current_vaccinations"),
                          VACCINATION_COUNTERS, CURRENT_VACCINATIONS)


def ingest_installment_contracts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validate plans, quarantine rejects and upsert the rest by contract key."""
    return ingest_contracts(spark, load(spark, data_dir, "installment_plan"), root or run_dir(spark, "contracts"))


def ingest_payments_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validate payments, quarantine rejects and append unseen ``payment_id`` values."""
    return ingest_payments(spark, load(spark, data_dir, "payments"), load(spark, data_dir, "installment_plan"),
                           root or run_dir(spark, "payments"))


# --------------------------------------------------------------------------- equivalent SQL

def _int_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '-?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


INGEST_CASES_SQL = f"""SELECT iso_code, continent, location, date, population, total_cases, new_cases,
  {_int_sql('total_deaths')} AS total_deaths, {_int_sql('new_deaths')} AS new_deaths, loaded_at
FROM case_reports QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC) = 1"""

INGEST_VACCINATIONS_SQL = f"""SELECT iso_code, continent, location, date, {_int_sql('people_vaccinated')} AS people_vaccinated,
  {_int_sql('people_fully_vaccinated')} AS people_fully_vaccinated, {_int_sql('total_boosters')} AS total_boosters, loaded_at
FROM vaccination_reports QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC) = 1"""

INGEST_CONTRACTS_SQL = """WITH d AS (SELECT DISTINCT * FROM installment_plan),
k AS (SELECT merchant_id, contract_number, COUNT(*) AS n FROM d GROUP BY ALL)
SELECT d.* FROM d JOIN k ON d.merchant_id = k.merchant_id AND d.contract_number = k.contract_number
WHERE k.n = 1 AND d.date_purch IS NOT NULL AND d.qu_inst >= 1 AND d.inst >= 1"""

INGEST_PAYMENTS_SQL = """SELECT payment_id, merchant_id, contract_number, date_payment, payment, channel, received_at
FROM payments p WHERE payment IS NOT NULL AND EXISTS (SELECT 1 FROM installment_plan i
  WHERE i.merchant_id = p.merchant_id AND i.contract_number = p.contract_number)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1"""
