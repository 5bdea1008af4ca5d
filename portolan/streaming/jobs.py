"""Structured Streaming jobs over the report and payment feeds.

Every job reads its table as a file stream (one file per trigger, so files are consumed
in arrival order), keeps what must be remembered in Spark's state store, and writes each
micro-batch with ``foreachBatch`` to a folder named after the batch id. The stream's
checkpoint records which files each batch read; after a stop or a lost executor the same
batch is recomputed from the same files and overwrites its own folder, so nothing is lost
and nothing is written twice.

Published tables are read from those batch folders:

- change logs (current cases, paid-to-date, increments): per key, the row of the latest
  batch;
- append logs (ingested payments, closed days): all batches.

For very large state (a payment id per row) configure the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) before starting the jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.operators import latest_per_key
from portolan.plans.ingest import DEATH_COUNTS, type_columns, validate_payments
from portolan.plans.timeseries import COUNTERS, INCREMENT_NAMES, detail
from portolan.operators.series import increments
from portolan.sources import load, run_dir
from portolan.sources.schemas import CURRENT_CASES, PAYMENTS, SCHEMAS
from portolan.sources.versioned import commit, committed_versions, read_all, read_latest, version_path

BATCH = "_batch"
LOCATION_BUCKET = "_location_bucket"
# Hash buckets of the location in the vaccination current-row log (folders per bucket).
LOCATION_BUCKETS = 64
CONTRACT_KEY = ["merchant_id", "contract_number"]
# A day's payment total closes this many days after the payment date.
CLOSE_AFTER_DAYS = 8


# --------------------------------------------------------------------------- plumbing

# Files read per micro-batch: large enough to amortise a batch's fixed cost on a busy
# feed, small enough to keep a batch's shuffle and state update modest.
FILES_PER_TRIGGER = 64


def table_stream(spark: SparkSession, folder: str, table: str, name_filter: str | None = None,
                 files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream the Parquet files of ``table`` found under ``folder`` (recursively), oldest
    first. ``name_filter`` restricts the file names."""
    reader = (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
    )
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(folder)


def dataset_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table of a data folder, whether it is one file or a folder of part files."""
    # As a pattern, the path may name either; a plain path to a stream has to be a folder.
    return table_stream(spark, f"{data_dir}/{table}.parque[t]", table)


def _batch_writer(folder: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        commit(batch.withColumn(BATCH, F.lit(batch_id)), folder, version=batch_id)

    return write


def _location_bucket():
    return F.pmod(F.xxhash64(F.col("location")), F.lit(LOCATION_BUCKETS)).cast("int")


def run_until_caught_up(stream: DataFrame, mode: str, sink: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything available now, then stop (a restart resumes from the
    checkpoint)."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_from_log(spark: SparkSession, folder: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch of a change log."""
    logged = read_all(spark, folder, T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())]))
    if logged is None:
        return spark.createDataFrame([], schema)
    return latest_per_key(logged, keys, BATCH).select(*schema.fieldNames())


# --------------------------------------------------------------------------- case reports

def upsert_case_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Keep the current case table (newest ``loaded_at`` per location and day) from a
    stream of published reports; returns the table after the stream is caught up.

    The state store holds the newest row per key; in update mode only keys touched by a
    micro-batch are written to the change log, so a batch costs its own size.
    """
    others = [c for c in SCHEMAS["case_reports"].fieldNames() if c not in ("location", "date", "loaded_at")]
    newest = stream.groupBy("location", "date").agg(F.max(F.struct("loaded_at", *others)).alias("__r"))
    flat = newest.select("location", "date", "__r.*")
    typed = type_columns(flat, DEATH_COUNTS).select(*CURRENT_CASES.fieldNames())
    run_until_caught_up(typed, "update", _batch_writer(f"{root}/log"), f"{root}/_checkpoint")
    return current_cases_table(spark, root)


def current_cases_table(spark: SparkSession, root: str) -> DataFrame:
    return latest_from_log(spark, f"{root}/log", CURRENT_CASES, ["location", "date"])


# --------------------------------------------------------------------------- vaccinations

_VACC_CURRENT = T.StructType([
    T.StructField("continent", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    *[T.StructField(c, T.LongType()) for c in COUNTERS],
    T.StructField("loaded_at", T.TimestampNTZType()),
])

_INCREMENTS = T.StructType([
    T.StructField("continent", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    *[T.StructField(n, T.LongType()) for n in INCREMENT_NAMES],
])


def vaccination_increment_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Maintain daily increments of the vaccination counters from a stream of counter
    reports that may arrive late and out of order.

    The state store keeps the newest report per location and day. Each micro-batch logs
    the changed reports, then recomputes the increments of the locations it touched
    (a late report also changes the next reported day) from their current rows, and logs
    those series. A location's series is bounded by the calendar. The current-row log is
    written in folders by a hash bucket of the location, so a batch reads back only the
    buckets of the locations it touched (partition pruning), not the whole log.
    """
    others = ["continent", *COUNTERS]
    newest = stream.groupBy("location", "date").agg(F.max(F.struct("loaded_at", *others)).alias("__r"))
    flat = type_columns(newest.select("location", "date", "__r.*"), COUNTERS).select(*_VACC_CURRENT.fieldNames())
    logged = T.StructType(_VACC_CURRENT.fields + [
        T.StructField(BATCH, T.LongType()), T.StructField(LOCATION_BUCKET, T.IntegerType()),
    ])

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn(BATCH, F.lit(batch_id)).withColumn(LOCATION_BUCKET, _location_bucket())
        changed.write.mode("overwrite").partitionBy(LOCATION_BUCKET).parquet(version_path(f"{root}/current", batch_id))
        buckets = [r[0] for r in changed.select(LOCATION_BUCKET).distinct().collect()]
        versions = committed_versions(spark, f"{root}/current")
        log = (
            spark.read.schema(logged)
            .option("basePath", f"{root}/current")
            .parquet(*[version_path(f"{root}/current", v) for v in versions])
        )
        nearby = log.filter(F.col(LOCATION_BUCKET).isin(buckets))
        current = latest_per_key(nearby, ["location", "date"], BATCH).select(*_VACC_CURRENT.fieldNames())
        touched = batch.select("location").distinct()
        rows = detail(current.join(touched, "location", "left_semi"))
        series = increments(rows, COUNTERS, ["location"], "date", INCREMENT_NAMES).select(*_INCREMENTS.fieldNames())
        commit(series.withColumn(BATCH, F.lit(batch_id)), f"{root}/increments", version=batch_id)

    run_until_caught_up(flat, "update", write, f"{root}/_checkpoint")
    return vaccination_increments_table(spark, root)


def vaccination_increments_table(spark: SparkSession, root: str) -> DataFrame:
    """Per location, the series written by the latest batch that recomputed it."""
    schema = T.StructType(_INCREMENTS.fields + [T.StructField(BATCH, T.LongType())])
    logged = read_all(spark, f"{root}/increments", schema)
    if logged is None:
        return spark.createDataFrame([], _INCREMENTS)
    last = F.max(BATCH).over(Window.partitionBy("location"))
    return logged.withColumn("__last", last).filter(F.col(BATCH) == F.col("__last")).select(*_INCREMENTS.fieldNames())


# --------------------------------------------------------------------------- payments

def payments_ingest_stream(spark: SparkSession, stream: DataFrame, plans: DataFrame, root: str) -> DataFrame:
    """Ingest payments in arrival order with the batch rules: each ``payment_id`` once
    (state store), orphans and missing amounts to quarantine, valid rows appended."""
    unique = stream.dropDuplicates(["payment_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        valid, rejected = validate_payments(batch, plans)
        commit(valid, f"{root}/table", version=batch_id)
        commit(rejected, f"{root}/quarantine", version=batch_id)

    run_until_caught_up(unique, "append", write, f"{root}/_checkpoint")
    return ingested_payments_table(spark, root)


def ingested_payments_table(spark: SparkSession, root: str) -> DataFrame:
    table = read_all(spark, f"{root}/table", PAYMENTS)
    return table if table is not None else spark.createDataFrame([], PAYMENTS)


_PAID = T.StructType([
    T.StructField("merchant_id", T.IntegerType()), T.StructField("contract_number", T.LongType()),
    T.StructField("payments", T.LongType()), T.StructField("paid", T.LongType()),
    T.StructField("last_payment_date", T.DateType()),
])


def contract_paid_stream(spark: SparkSession, stream: DataFrame, plans: DataFrame, root: str) -> DataFrame:
    """Paid-to-date per contract kept current as payments stream in."""
    keys = plans.select(*CONTRACT_KEY).distinct()
    paid = (
        stream.dropDuplicates(["payment_id"])
        .join(keys, CONTRACT_KEY, "left_semi")
        .groupBy(*CONTRACT_KEY)
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("payment").cast("long").alias("paid"),
            F.max("date_payment").alias("last_payment_date"),
        )
    )
    run_until_caught_up(paid, "update", _batch_writer(f"{root}/log"), f"{root}/_checkpoint")
    return contract_paid_table(spark, root)


def contract_paid_table(spark: SparkSession, root: str) -> DataFrame:
    return latest_from_log(spark, f"{root}/log", _PAID, CONTRACT_KEY)


_DAILY = T.StructType([
    T.StructField("merchant_id", T.IntegerType()), T.StructField("date_payment", T.DateType()),
    T.StructField("payments", T.LongType()), T.StructField("collected", T.LongType()),
])

_DAY_KEY = ["merchant_id", "date_payment"]
_DAILY_STATE = T.StructType(_DAILY.fields + [
    T.StructField("last_arrival", T.TimestampNTZType()),
])
_CLOSED = T.StructType(_DAILY.fields + [T.StructField(BATCH, T.LongType())])
_CLOCK = T.StructType([T.StructField("clock", T.TimestampNTZType())])


def daily_payment_totals_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Collected amounts per merchant and payment day. A payment counts only if it
    arrived before the day's closing time (midnight starting the eighth day after it);
    later arrivals are ignored.

    Each ``payment_id`` counts once (exact streaming de-duplication). The state store keeps
    one running total per merchant and day. After every micro-batch the stream's clock is the
    latest arrival seen; the days whose closing time it has passed since the last batch are
    written to the closed days, once. Only if the feed delivers an on-time payment after the
    clock has passed is its day written again, corrected. No Python runs per key.

    Returns the closed days and those still open at the end, which closes them all.
    """
    deadline = F.date_add("date_payment", CLOSE_AFTER_DAYS).cast("timestamp_ntz")
    on_time = F.col("received_at") < deadline
    totals = (
        stream.dropDuplicates(["payment_id"])
        .groupBy("merchant_id", "date_payment")
        .agg(
            F.count(F.when(on_time, F.lit(1))).alias("payments"),
            F.sum(F.when(on_time, F.col("payment"))).cast("long").alias("collected"),
            F.max("received_at").alias("last_arrival"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = commit(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), f"{root}/days", version=batch_id)
        before = read_latest(spark, f"{root}/clock", _CLOCK, before=batch_id)
        before = before.first()["clock"] if before is not None else None
        clock = max((c for c in (before, changed.agg(F.max("last_arrival")).first()[0]) if c is not None), default=None)
        commit(spark.createDataFrame([(clock,)], _CLOCK), f"{root}/clock", version=batch_id)
        if clock is None:
            return
        days = latest_from_log(spark, f"{root}/days", _DAILY_STATE, _DAY_KEY)
        due = days.filter((F.col("payments") > 0) & (deadline <= F.lit(clock)))
        if before is not None:
            # Bounds on the day itself, which let files of long closed days be skipped.
            newly = due.filter((deadline > F.lit(before)) & (F.col("date_payment") >= F.lit(before.date()) - F.expr(f"INTERVAL {CLOSE_AFTER_DAYS} DAYS")))
            written = read_all(spark, f"{root}/closed", _CLOSED)
            again = due.join(changed.select(*_DAY_KEY), _DAY_KEY, "left_semi").filter(deadline <= F.lit(before))
            if written is not None:
                # Arrivals after the closing time touch a day without changing its total.
                same = latest_per_key(written.filter(F.col(BATCH) < batch_id), _DAY_KEY, BATCH).select(*_DAY_KEY, "payments")
                again = again.join(same, [*_DAY_KEY, "payments"], "left_anti").select(*due.columns)
            due = newly.union(again)
        commit(due.select(*_DAILY.fieldNames(), F.lit(batch_id).cast("long").alias(BATCH)), f"{root}/closed", version=batch_id)

    run_until_caught_up(totals, "update", write, f"{root}/_checkpoint")
    closed = closed_days_table(spark, root)
    days = latest_from_log(spark, f"{root}/days", _DAILY_STATE, _DAY_KEY).filter("payments > 0").select(*_DAILY.fieldNames())
    return closed.union(days.join(closed, _DAY_KEY, "left_anti"))


def closed_days_table(spark: SparkSession, root: str) -> DataFrame:
    """Days that have closed so far, with their final totals."""
    return latest_from_log(spark, f"{root}/closed", _DAILY, _DAY_KEY)


# --------------------------------------------------------------------------- entry points
# ``root`` is the folder that holds a job's tables and checkpoint. Called again with the same one,
# a job goes on where it stopped; without it, every call starts in a new folder.

def stream_case_reports_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the current case table (newest ``loaded_at`` per location and day) from a
    stream of published reports; returns the table after the stream is caught up."""
    stream = dataset_stream(spark, data_dir, "case_reports")
    return upsert_case_stream(spark, stream, root or run_dir(spark, "stream_cases"))


def stream_vaccination_increments(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Maintain daily increments of the vaccination counters from a stream of counter
    reports that may arrive late and out of order."""
    stream = dataset_stream(spark, data_dir, "vaccination_reports")
    return vaccination_increment_stream(spark, stream, root or run_dir(spark, "stream_vaccinations"))


def stream_payments_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest payments in arrival order with the batch rules: each ``payment_id`` once
    (state store), orphans and missing amounts to quarantine, valid rows appended."""
    stream = dataset_stream(spark, data_dir, "payments")
    plans = load(spark, data_dir, "installment_plan")
    return payments_ingest_stream(spark, stream, plans, root or run_dir(spark, "stream_payments"))


def stream_contract_paid(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Paid-to-date per contract kept current as payments stream in."""
    stream = dataset_stream(spark, data_dir, "payments")
    plans = load(spark, data_dir, "installment_plan")
    return contract_paid_stream(spark, stream, plans, root or run_dir(spark, "stream_contract_paid"))


def stream_daily_payment_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Collected amounts per merchant and payment day. A payment counts only if it arrived
    before the day's closing time (midnight starting the eighth day after it); later
    arrivals are ignored. Each day is written once, when it closes; the end of the table
    closes the rest."""
    stream = dataset_stream(spark, data_dir, "payments")
    return daily_payment_totals_stream(spark, stream, root or run_dir(spark, "stream_daily_totals"))


def batches_written(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids that have a committed output folder (for monitoring and tests)."""
    return committed_versions(spark, folder)


# --------------------------------------------------------------------------- equivalent SQL

CONTRACT_PAID_SQL = """WITH plans AS (SELECT DISTINCT merchant_id, contract_number FROM installment_plan),
pays AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1)
SELECT p.merchant_id, p.contract_number, COUNT(*) AS payments, CAST(SUM(p.payment) AS BIGINT) AS paid,
  MAX(p.date_payment) AS last_payment_date
FROM pays p JOIN plans i ON p.merchant_id = i.merchant_id AND p.contract_number = i.contract_number GROUP BY ALL"""

DAILY_PAYMENT_TOTALS_SQL = """WITH pays AS (SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at) = 1)
SELECT merchant_id, date_payment, COUNT(*) AS payments, CAST(SUM(payment) AS BIGINT) AS collected
FROM pays WHERE received_at < CAST(date_payment + INTERVAL 8 DAY AS TIMESTAMP) GROUP BY ALL"""
