"""Fatality corrected for the time between cases and deaths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions import parse_int, percent
from portolan.plans.timeseries import current, detail
from portolan.sources import load

MAX_LAG = 42  # days
MIN_DAYS = 30  # fewer pairs of days say nothing about a lag
TOLERANCE = 1e-9  # correlations this close count as equal


def death_lags(rows: DataFrame) -> DataFrame:
    """Per location, the days by which weekly deaths follow weekly cases best: ``lag_days`` with the
    highest correlation, the shortest of equal ones, NULL where none is defined.

    ``rows`` has one row per location and day. Windows hold one location's days.
    """
    rows = rows.select("location", F.col("date").cast("date").alias("day"), "new_cases", parse_int("new_deaths").alias("new_deaths"))
    span = rows.groupBy("location").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select("location", F.explode(F.sequence("first", "last")).alias("day")).join(rows, ["location", "day"], "left")
    order = Window.partitionBy("location").orderBy("day")
    week = order.rowsBetween(-6, 0)
    days = days.select("location", "day", *[F.coalesce(F.sum(c).over(week), F.lit(0)).cast("double").alias(c) for c in ("new_cases", "new_deaths")])
    later = F.collect_list("new_deaths").over(order.rowsBetween(0, MAX_LAG))
    pairs = days.select("location", "new_cases", later.alias("later")).select("location", "new_cases", F.posexplode("later").alias("lag", "deaths"))
    spread = F.stddev_pop("new_cases") * F.stddev_pop("deaths")
    lags = pairs.groupBy("location", "lag").agg(
        F.count(F.lit(1)).alias("n"), F.try_divide(F.covar_pop("new_cases", "deaths"), spread).alias("r")
    ).where((F.col("n") >= MIN_DAYS) & F.col("r").isNotNull())
    best = lags.withColumn("best", F.max("r").over(Window.partitionBy("location"))).where(F.col("r") >= F.col("best") - TOLERANCE)
    return best.groupBy("location").agg(F.min("lag").alias("lag_days"))


def lagged_fatality(cases: DataFrame) -> DataFrame:
    """Deaths so far as a percentage of the cases reported ``lag_days`` earlier, per location and day."""
    rows = detail(current(cases))
    lagged = rows.join(death_lags(rows), "location", "left")
    earlier = rows.select("location", F.col("date").alias("earlier"), F.col("total_cases").alias("cases_then"))
    lagged = lagged.withColumn("earlier", F.col("date") - F.make_dt_interval("lag_days"))
    return lagged.join(earlier, ["location", "earlier"], "left").select(
        "location", "date", "lag_days", percent(parse_int("total_deaths"), "cases_then").alias("death_percentage"))


def ts_lagged_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fatality per detail location, corrected for the lag between cases and deaths there."""
    return lagged_fatality(load(spark, data_dir, "case_reports"))


LAGGED_FATALITY_SQL = f"""
WITH cur AS (SELECT *, CASE WHEN regexp_full_match(trim(new_deaths), '-?[0-9]+') THEN TRY_CAST(trim(new_deaths) AS BIGINT) END AS nd,
    CASE WHEN regexp_full_match(trim(total_deaths), '-?[0-9]+') THEN TRY_CAST(trim(total_deaths) AS BIGINT) END AS td
  FROM (SELECT * FROM case_reports QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC) = 1)
  WHERE continent IS NOT NULL),
g AS (SELECT location, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS date FROM cur GROUP BY location),
w AS (SELECT location, date, coalesce(sum(new_cases) OVER k, 0) AS c, coalesce(sum(nd) OVER k, 0) AS d
      FROM g LEFT JOIN cur USING (location, date) WINDOW k AS (PARTITION BY location ORDER BY date ROWS 6 PRECEDING)),
r AS (SELECT a.location, l, CASE WHEN min(a.c) < max(a.c) AND min(b.d) < max(b.d) THEN corr(a.c, b.d) END AS r
      FROM w a, range(0, {MAX_LAG + 1}) t(l), w b WHERE b.location = a.location AND b.date = a.date + to_days(CAST(l AS INTEGER))
      GROUP BY ALL HAVING count(*) >= {MIN_DAYS}),
best AS (SELECT location, CAST(min(l) AS INTEGER) AS lag_days FROM r JOIN (SELECT location, max(r) AS m FROM r GROUP BY ALL) USING (location)
         WHERE r >= m - {TOLERANCE} GROUP BY ALL)
SELECT a.location, a.date, lag_days, round(a.td / nullif(b.total_cases, 0) * 100, 2) AS death_percentage
FROM cur a LEFT JOIN best USING (location) LEFT JOIN cur b ON b.location = a.location AND b.date = a.date - to_days(lag_days)"""
