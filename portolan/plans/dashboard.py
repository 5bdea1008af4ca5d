"""The table behind the epidemic charts: cases, deaths and vaccination side by side per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions import in_list_ignore_case, parse_int, percent, safe_ratio
from portolan.operators import trailing_days
from portolan.plans.timeseries import _CUR, COUNTERS, _int_sql, _pct_sql, current, detail, typed_vaccinations
from portolan.sources import load, publish_table, publish_table_view

TABLE, VIEW = "epidemic_days", "epidemic_dashboard"
COVERAGE = ["vaccinated_percent", "fully_vaccinated_percent", "boosted_percent"]


def epidemic_days(cases: DataFrame, vaccinations: DataFrame, locations: Sequence[str] | None = None) -> DataFrame:
    """One row per location and day in either table: new cases of the last seven days per 100,000
    people, deaths as a percentage of cases, and the latest known vaccination coverage.

    Locations without cases have no population and therefore no rates. ``locations`` are matched
    regardless of case and trailing spaces.
    """
    if locations is not None:
        cases, vaccinations = (t.where(in_list_ignore_case("location", locations)) for t in (cases, vaccinations))
    key = ["location", "date"]
    cases = detail(current(cases)).select(*key, "continent", "population", "total_cases", "new_cases", parse_int("total_deaths").alias("total_deaths"))
    counters = typed_vaccinations(detail(current(vaccinations))).select(*key, F.col("continent").alias("_continent"), *COUNTERS)
    days = cases.join(counters, key, "full").withColumn("_day", F.unix_date(F.col("date").cast("date")))

    # One pass over each location's days, of which the calendar allows only so many.
    whole = Window.partitionBy("location")
    so_far = whole.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.select(
        F.coalesce("continent", "_continent").alias("continent"), *key, "total_cases", "total_deaths",
        F.max("population").over(whole).alias("population"),
        F.sum("new_cases").over(trailing_days(["location"], "_day", 7)).alias("recent_cases"),
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in COUNTERS])
    return days.select(
        "continent", *key,
        (safe_ratio("recent_cases", "population") * 100_000).alias("incidence_7day"),
        percent("total_deaths", "total_cases").alias("death_percentage"),
        *[percent(c, "population").alias(name) for c, name in zip(COUNTERS, COVERAGE)])


def epidemic_dashboard_job(spark: SparkSession, data_dir: str, table: str = TABLE, view: str = VIEW,
                           locations: Sequence[str] | None = None) -> DataFrame:
    """Store the days as table ``table``, publish them as view ``view``, and return the view. Both
    outlive the session."""
    days = epidemic_days(load(spark, data_dir, "case_reports"), load(spark, data_dir, "vaccination_reports"), locations)
    publish_table(days, table)
    return publish_table_view(spark, view, table, days.columns)


EPIDEMIC_DAYS_SQL = f"""WITH {_CUR},
c AS (SELECT * FROM cur WHERE continent IS NOT NULL), v AS (SELECT * FROM vcur WHERE continent IS NOT NULL),
d AS (SELECT coalesce(c.continent, v.continent) AS continent, location, date, population, new_cases, total_cases,
  {_int_sql('total_deaths')} AS deaths, {_int_sql('people_vaccinated')} AS pv,
  {_int_sql('people_fully_vaccinated')} AS pf, {_int_sql('total_boosters')} AS tb FROM c FULL JOIN v USING (location, date)),
w AS (SELECT continent, location, date, deaths, total_cases, max(population) OVER (PARTITION BY location) AS people,
  sum(new_cases) OVER (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS cases7,
  last_value(pv IGNORE NULLS) OVER o AS pv, last_value(pf IGNORE NULLS) OVER o AS pf, last_value(tb IGNORE NULLS) OVER o AS tb
  FROM d WINDOW o AS (PARTITION BY location ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT continent, location, date, cases7 / NULLIF(people, 0) * 100000 AS incidence_7day,
  {_pct_sql('deaths', 'total_cases')} AS death_percentage, {_pct_sql('pv', 'people')} AS vaccinated_percent,
  {_pct_sql('pf', 'people')} AS fully_vaccinated_percent, {_pct_sql('tb', 'people')} AS boosted_percent FROM w"""
