"""Epidemic time-series reports over daily case and vaccination reports.

Reports are keyed by ``(location, date)``. A published row may be revised later, so every
report starts from the *current* rows: per exact key, the row with the latest
``loaded_at`` (``row_number() = 1``, planned with a partial group limit before the
shuffle). Detail rows have a ``continent``; roll-up rows (World, continents, income
groups) have it NULL. Text counters are read as integers only when, trimmed, they are an
optional minus sign and digits. Percentages are ``round(a / b * 100, 2)``, rounding half
away from zero on the double's shortest decimal form, and NULL for a zero denominator.

Per-location windows (previous value, trailing seven days, isotonic fit) hold one row per
location and day, a bound set by the calendar rather than by data volume, so their
partitions stay small however many locations arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portolan.functions import (
    ends_with_ignore_case,
    in_list_ignore_case,
    month_start,
    parse_int,
    percent,
    percent_of_ratio,
    safe_ratio,
    week_start,
    whole_days,
)
from portolan.operators import gap_runs, increments, isotonic_fit, latest_per_key, previous_reported, trailing_days
from portolan.sources import cast_to_schema, load, publish_table, publish_table_view, run_dir, stage, unique_name

COUNTERS = ["people_vaccinated", "people_fully_vaccinated", "total_boosters"]
INCREMENT_NAMES = ["new_vacc", "new_full_vacc", "new_boost_vacc"]
# A sample watch list for the per-location reports; matching ignores case and trailing
# spaces, so the names may be written in any case.
DEFAULT_LOCATIONS = ("gohuristan", "HUMARIRIA", "jekakaria ", "world")
INCOME_SUFFIX = "income"


# --------------------------------------------------------------------------- inputs

def current(df: DataFrame) -> DataFrame:
    """Current rows of a report table: the latest ``loaded_at`` per ``(location, date)``."""
    return latest_per_key(df, ("location", "date"), "loaded_at")


def current_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of a report table: the latest ``loaded_at`` per ``(location, date)``."""
    return current(load(spark, data_dir, "case_reports"))


def current_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of a report table: the latest ``loaded_at`` per ``(location, date)``."""
    return current(load(spark, data_dir, "vaccination_reports"))


def detail(df: DataFrame) -> DataFrame:
    return df.filter(F.col("continent").isNotNull())


def rollups(df: DataFrame) -> DataFrame:
    return df.filter(F.col("continent").isNull())


def typed_cases(df: DataFrame) -> DataFrame:
    """Death counts read as integers."""
    return df.withColumns({"total_deaths": parse_int("total_deaths"), "new_deaths": parse_int("new_deaths")})


def typed_vaccinations(df: DataFrame) -> DataFrame:
    """Vaccination counters read as integers."""
    return df.withColumns({c: parse_int(c) for c in COUNTERS})


# --------------------------------------------------------------------------- reports

def detail_rows(cases: DataFrame) -> DataFrame:
    """All columns of the current detail rows, in location and date order."""
    return detail(current(cases)).orderBy("location", "date")


def fatality_rate(cases: DataFrame, locations: Sequence[str] = DEFAULT_LOCATIONS) -> DataFrame:
    """Deaths as a percentage of cases per day for the listed locations."""
    rows = current(cases.filter(in_list_ignore_case("location", locations)))
    deaths = parse_int("total_deaths")
    return rows.select(
        "location", "date", "total_cases", deaths.alias("total_deaths"),
        percent(deaths, "total_cases").alias("death_percentage"),
    )


def infection_rate(cases: DataFrame) -> DataFrame:
    """Cases as a percentage of population per location and day, roll-ups included."""
    return current(cases).select(
        "location", "date", "population", "total_cases",
        percent("total_cases", "population").alias("cases_percentage"),
    )


def peak_infection(cases: DataFrame) -> DataFrame:
    """Highest case count and highest share infected per (location, population)."""
    return (
        current(cases)
        .groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("highest_infection_count"),
            percent_of_ratio(F.max(safe_ratio("total_cases", "population"))).alias("highest_cases_percentage"),
        )
        .orderBy(F.col("highest_cases_percentage").desc_nulls_last())
    )


def peak_deaths_by_location(cases: DataFrame) -> DataFrame:
    """Highest cumulative death count per detail location, compared as numbers."""
    return (
        detail(current(cases))
        .groupBy("location")
        .agg(F.max(parse_int("total_deaths")).alias("highest_death_count"))
        .orderBy(F.col("highest_death_count").desc_nulls_last())
    )


def peak_deaths_by_continent(cases: DataFrame) -> DataFrame:
    """Largest cumulative death count of any single location per continent."""
    return (
        detail(current(cases))
        .groupBy("continent")
        .agg(F.max(parse_int("total_deaths")).alias("highest_death_count"))
        .orderBy(F.col("highest_death_count").desc_nulls_last())
    )


def global_totals(cases: DataFrame) -> DataFrame:
    """Summed new cases and new deaths over current detail rows, and their ratio."""
    totals = detail(current(cases)).agg(
        F.sum("new_cases").alias("total_cases"),
        F.sum(parse_int("new_deaths")).cast("long").alias("total_deaths"),
    )
    return totals.withColumn("death_percentage", percent("total_deaths", "total_cases"))


def segment_totals(cases: DataFrame, suffix: str = INCOME_SUFFIX) -> DataFrame:
    """Totals and death percentage per roll-up location whose name ends with ``suffix``."""
    rows = rollups(current(cases)).filter(ends_with_ignore_case("location", suffix))
    return (
        rows.groupBy("location")
        .agg(
            F.sum("new_cases").alias("total_cases"),
            F.sum(parse_int("new_deaths")).cast("long").alias("total_deaths"),
        )
        .withColumn("death_percentage", percent("total_deaths", "total_cases"))
    )


def _coverage_pairs(vaccinations: DataFrame, cases: DataFrame) -> DataFrame:
    vacc = detail(current(vaccinations)).select("continent", "location", "date", *COUNTERS)
    case_pop = current(cases).select("location", "date", "population")
    return vacc.join(case_pop, ["location", "date"], "inner")


def _coverage_peaks(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("continent", "location").agg(
        F.max(F.col("population").try_cast("long")).alias("population"),
        *[F.max(parse_int(c)).alias(c) for c in COUNTERS],
    )


def coverage(vaccinations: DataFrame, cases: DataFrame) -> DataFrame:
    """Peak first-dose, full and booster coverage per detail location as percentages of
    population, over days present in both tables; 0 when a peak or population is NULL."""
    peaks = _coverage_peaks(_coverage_pairs(vaccinations, cases))
    pct = [
        F.coalesce(percent(c, "population"), F.lit(0.0)).alias(n)
        for c, n in zip(COUNTERS, ["vaccination_percent", "full_vaccination_percent", "boost_vaccination_percent"])
    ]
    return peaks.select("continent", "location", "population", *pct)


COVERAGE_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("population", T.DecimalType(18, 0)),
    T.StructField("vaccination_percent", T.DoubleType()),
    T.StructField("full_vaccination_percent", T.DoubleType()),
    T.StructField("boost_vaccination_percent", T.DoubleType()),
])


def coverage_snapshot(vaccinations: DataFrame, cases: DataFrame) -> DataFrame:
    """Coverage over pairs with a known population, in the snapshot's declared types."""
    pairs = _coverage_pairs(vaccinations, cases).filter(F.col("population").isNotNull())
    peaks = _coverage_peaks(pairs)
    pct = [F.coalesce(percent(c, "population"), F.lit(0.0)) for c in COUNTERS]
    return peaks.select("continent", "location", "population", *pct)


def delta_selected(vaccinations: DataFrame, locations: Sequence[str] | None = DEFAULT_LOCATIONS) -> DataFrame:
    """Each counter's increments per reported day for the listed locations (every detail
    location when ``locations`` is None), one row per (counter, location, date)."""
    if locations is not None:
        vaccinations = vaccinations.filter(in_list_ignore_case("location", locations))
    rows = detail(current(vaccinations))
    stacked = rows.select(
        "continent", "location", "date",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("counter"), parse_int(c).alias("value")) for c in COUNTERS
        ])).alias("__c"),
    ).select("__c.counter", "continent", "location", "date", "__c.value").filter(F.col("value").isNotNull())
    prev = previous_reported("value", ["counter", "location"], "date")
    return stacked.withColumn("increment", F.col("value") - F.coalesce(prev, F.lit(0)))


def vaccination_increments(vaccinations: DataFrame) -> DataFrame:
    """Per current detail (location, date): increments of the three counters, NULL on days
    a counter is unreported. One window pass computes all three."""
    rows = typed_vaccinations(detail(current(vaccinations))).select("continent", "location", "date", *COUNTERS)
    inc = increments(rows, COUNTERS, ["location"], "date", INCREMENT_NAMES)
    return inc.select("continent", "location", "date", *INCREMENT_NAMES)


def rolling_average(cases: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day means of new cases and new deaths per detail location."""
    rows = typed_cases(detail(current(cases))).withColumn("__day", F.unix_date(F.col("date").cast("date")))
    w = trailing_days(["location"], "__day", days)
    return rows.select(
        "location", "date",
        F.avg("new_cases").over(w).alias("cases_7day_avg"),
        F.avg("new_deaths").over(w).alias("deaths_7day_avg"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
    )


def reproduction_number(cases: DataFrame) -> DataFrame:
    """New cases of the trailing seven days over those of the seven days that ended four days earlier,
    per detail location and day. Days without a report count as 0; NULL where the earlier sum is not
    positive or corrections make the later one negative."""
    rows = detail(current(cases)).withColumn("__day", F.unix_date(F.col("date").cast("date")))
    w = Window.partitionBy("location").orderBy("__day")
    sums = {name: F.coalesce(F.sum("new_cases").over(w.rangeBetween(*days)), F.lit(0.0))
            for name, days in (("cases_7day", (-6, 0)), ("previous_7day", (-10, -4)))}
    ratio = F.when((F.col("previous_7day") > 0) & (F.col("cases_7day") >= 0), F.col("cases_7day") / F.col("previous_7day"))
    return rows.withColumns(sums).select("location", "date", *sums, ratio.alias("reproduction_number"))


def weekly_totals(cases: DataFrame) -> DataFrame:
    """Weekly (Monday-start) new cases and deaths per location, roll-ups included."""
    rows = typed_cases(current(cases))
    return rows.groupBy("location", week_start("date").alias("week_start")).agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").cast("long").alias("new_deaths"),
        F.count(F.lit(1)).cast("int").alias("reported_days"),
        F.max_by("total_cases", "date").alias("end_total_cases"),
    )


def continent_daily(cases: DataFrame) -> DataFrame:
    """Daily new cases and deaths per continent from current detail rows."""
    rows = typed_cases(detail(current(cases)))
    return rows.groupBy("continent", "date").agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").cast("long").alias("new_deaths"),
        F.count(F.lit(1)).alias("locations"),
    )


def rollup_consistency(cases: DataFrame) -> DataFrame:
    """World and continent roll-up rows against the sum of the detail rows they cover."""
    cur = current(cases)
    det = detail(cur).select("continent", "date", "new_cases")
    per_continent = det.groupBy(F.col("continent").alias("location"), "date").agg(
        F.sum("new_cases").alias("detail_new_cases")
    )
    world = det.groupBy("date").agg(F.sum("new_cases").alias("detail_new_cases")).withColumn(
        "location", F.lit("World")
    )
    names = det.select(F.col("continent").alias("location")).distinct().union(
        det.sparkSession.createDataFrame([("World",)], "location string")
    )
    ups = rollups(cur).join(names, "location", "left_semi").select("location", "date", "new_cases")
    sums = per_continent.unionByName(world)
    return (
        ups.join(sums, ["location", "date"], "left")
        .select(
            "location", "date", F.col("new_cases").alias("rollup_new_cases"),
            F.coalesce(F.col("detail_new_cases"), F.lit(0.0)).alias("detail_new_cases"),
        )
        .withColumn("difference", F.col("rollup_new_cases") - F.col("detail_new_cases"))
    )


def vaccination_rollup_consistency(vaccinations: DataFrame) -> DataFrame:
    """World and continent roll-up rows of the vaccination counters against the sum of the
    detail locations they cover on the same day (reported values only), with the number
    of detail locations reporting first doses that day."""
    cur = typed_vaccinations(current(vaccinations))
    det = detail(cur)
    sums = [F.sum(c).alias(f"detail_{c}") for c in COUNTERS]
    reporting = F.count("people_vaccinated").alias("reporting_locations")
    per_continent = det.groupBy(F.col("continent").alias("location"), "date").agg(*sums, reporting)
    world = det.groupBy("date").agg(*sums, reporting).withColumn("location", F.lit("World"))
    names = det.select(F.col("continent").alias("location")).distinct().union(
        det.sparkSession.createDataFrame([("World",)], "location string")
    )
    ups = rollups(cur).join(names, "location", "left_semi").select(
        "location", "date", *[F.col(c).alias(f"rollup_{c}") for c in COUNTERS]
    )
    out = ups.join(per_continent.unionByName(world), ["location", "date"], "left")
    return out.select(
        "location", "date",
        *[F.col(f"{p}_{c}") for c in COUNTERS for p in ("rollup", "detail")],
        F.coalesce(F.col("reporting_locations"), F.lit(0)).alias("reporting_locations"),
    )


def counter_regressions(cases: DataFrame) -> DataFrame:
    """Days where a location's cumulative case count falls below its previous report."""
    rows = current(cases).filter(F.col("total_cases").isNotNull())
    w = Window.partitionBy("location").orderBy("date")
    return (
        rows.withColumn("previous_total", F.lag("total_cases").over(w))
        .filter(F.col("total_cases") < F.col("previous_total"))
        .select(
            "location", "date", "previous_total", "total_cases",
            (F.col("previous_total") - F.col("total_cases")).alias("decrease"),
        )
    )


def reporting_gaps(cases: DataFrame) -> DataFrame:
    """Runs of calendar days without any report inside each location's reporting period."""
    days = cases.select("location", F.col("date").cast("date").alias("day"))
    return gap_runs(days, "location", "day")


def late_reports(cases: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per location and report month: rows, rows published more than a week after the
    day they describe, and the largest delay in whole days. Every published row counts."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("date"), F.col("loaded_at"))
    day_us = 86_400 * 1_000_000
    return cases.groupBy("location", month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.sum(F.when(delay_us > late_after_days * day_us, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.floor(F.max(delay_us) / F.lit(day_us)).cast("int").alias("max_delay_days"),
    )


def revision_history(cases: DataFrame) -> DataFrame:
    """First and last published figures of each (location, date) published more than
    once with different figures."""
    rows = cases.distinct()
    return (
        rows.groupBy("location", "date")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min_by("total_cases", "loaded_at").alias("first_total_cases"),
            F.max_by("total_cases", "loaded_at").alias("last_total_cases"),
        )
        .filter(F.col("versions") >= 2)
    )


def first_report_dates(cases: DataFrame) -> DataFrame:
    """First case date and first death date per detail location, and the days between."""
    rows = typed_cases(detail(current(cases)))
    out = rows.groupBy("location").agg(
        F.min(F.when(F.col("total_cases") > 0, F.col("date"))).alias("first_case_date"),
        F.min(F.when(F.col("total_deaths") > 0, F.col("date"))).alias("first_death_date"),
    )
    return out.withColumn(
        "days_to_first_death", whole_days("first_case_date", "first_death_date").cast("int")
    )


def monthly_fatality(cases: DataFrame) -> DataFrame:
    """Cumulative cases, deaths and fatality at each location's last report of a month."""
    rows = typed_cases(current(cases))
    last = rows.groupBy("location", month_start("date").alias("month")).agg(
        F.max("date").alias("end_date"),
        F.max_by(F.struct("total_cases", "total_deaths"), "date").alias("__end"),
    )
    return last.select(
        "location", "month", "end_date",
        F.col("__end.total_cases").alias("total_cases"),
        F.col("__end.total_deaths").alias("total_deaths"),
        percent("__end.total_deaths", "__end.total_cases").alias("death_percentage"),
    )


def coverage_monthly(vaccinations: DataFrame, cases: DataFrame) -> DataFrame:
    """Month-end value of each counter per detail location, as a share of population."""
    rows = typed_vaccinations(detail(current(vaccinations)))
    months = rows.groupBy("location", month_start("date").alias("month")).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("date"))).alias(c) for c in COUNTERS]
    )
    population = current(cases).groupBy("location").agg(F.max("population").alias("__pop"))
    out = months.join(population, "location", "left")
    return out.select(
        "location", "month", "people_vaccinated",
        percent("people_vaccinated", "__pop").alias("vaccinated_percent"),
        percent("people_fully_vaccinated", "__pop").alias("fully_vaccinated_percent"),
        percent("total_boosters", "__pop").alias("boosted_percent"),
    )


def peak_day(cases: DataFrame) -> DataFrame:
    """The day with the most new cases per detail location (earliest on ties)."""
    rows = detail(current(cases)).filter(F.col("new_cases").isNotNull())
    w = Window.partitionBy("location").orderBy(F.col("new_cases").desc(), F.col("date").asc())
    return (
        rows.withColumn("__rn", F.row_number().over(w))
        .filter(F.col("__rn") == 1)
        .select("location", F.col("date").alias("peak_date"), F.col("new_cases").alias("peak_new_cases"))
    )


def monotone_counters(cases: DataFrame) -> DataFrame:
    """Closest non-decreasing cumulative case series per location (isotonic fit) and the
    daily increments it implies."""
    rows = current(cases).filter(F.col("total_cases").isNotNull()).select("location", "date", "total_cases")
    fitted = isotonic_fit(rows, "location", "date", "total_cases", "fitted_total")
    w = Window.partitionBy("location").orderBy("date")
    prev = F.lag("fitted_total").over(w)
    return fitted.select(
        "location", "date", "total_cases", "fitted_total",
        F.when(prev.isNull(), F.col("fitted_total")).otherwise(F.col("fitted_total") - prev).alias("fitted_new"),
    )


# --------------------------------------------------------------------------- jobs

INCREMENT_TABLE_SCHEMAS = {
    counter: T.StructType([
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField(counter, T.DecimalType(18, 0)),
        T.StructField(name, T.DecimalType(18, 0)),
    ])
    for counter, name in zip(COUNTERS, INCREMENT_NAMES)
}


def coverage_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the coverage snapshot as a typed table and return it read back through its
    session view."""
    snapshot = coverage_snapshot(load(spark, data_dir, "vaccination_reports"), load(spark, data_dir, "case_reports"))
    path = run_dir(spark, "coverage_snapshot")
    return stage(snapshot, path, unique_name("percent_population_vaccinated"), COVERAGE_SNAPSHOT_SCHEMA)


def vaccination_dynamics_job(spark: SparkSession, data_dir: str, tables: Sequence[str] = INCREMENT_NAMES,
                             view: str = "vaccinations_dynamic") -> DataFrame:
    """Store one typed increment table per counter (reported days only) under the names ``tables``,
    publish the wide per-day result as the view ``view``, and return it. Tables and view outlive the
    session.

    The increments are computed once, into a table of their own behind the view, ``<view>_days``.
    """
    rows = typed_vaccinations(detail(current(load(spark, data_dir, "vaccination_reports"))))
    wide = increments(rows.select("continent", "location", "date", *COUNTERS), COUNTERS, ["location"], "date", INCREMENT_NAMES)
    wide = publish_table(wide, f"{view}_days")
    for table, counter, name in zip(tables, COUNTERS, INCREMENT_NAMES):
        reported = wide.filter(F.col(counter).isNotNull()).select("continent", "location", "date", counter, name)
        publish_table(cast_to_schema(reported, INCREMENT_TABLE_SCHEMAS[counter]), table)
    return publish_table_view(spark, view, f"{view}_days", ["continent", "location", "date", *INCREMENT_NAMES])


def ts_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns of the current detail rows, in location and date order."""
    return detail_rows(load(spark, data_dir, "case_reports"))


def ts_fatality_rate(spark: SparkSession, data_dir: str, locations: Sequence[str] = DEFAULT_LOCATIONS) -> DataFrame:
    """Deaths as a percentage of cases per day for the listed locations."""
    return fatality_rate(load(spark, data_dir, "case_reports"), locations)


def ts_infection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases as a percentage of population per location and day, roll-ups included."""
    return infection_rate(load(spark, data_dir, "case_reports"))


def ts_peak_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest case count and highest share infected per (location, population)."""
    return peak_infection(load(spark, data_dir, "case_reports"))


def ts_peak_deaths_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cumulative death count per detail location, compared as numbers."""
    return peak_deaths_by_location(load(spark, data_dir, "case_reports"))


def ts_peak_deaths_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest cumulative death count of any single location per continent."""
    return peak_deaths_by_continent(load(spark, data_dir, "case_reports"))


def ts_global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed new cases and new deaths over current detail rows, and their ratio."""
    return global_totals(load(spark, data_dir, "case_reports"))


def ts_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and death percentage per roll-up location whose name ends with ``suffix``."""
    return segment_totals(load(spark, data_dir, "case_reports"))


def ts_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak first-dose, full and booster coverage per detail location as percentages of
    population, over days present in both tables; 0 when a peak or population is NULL."""
    return coverage(load(spark, data_dir, "vaccination_reports"), load(spark, data_dir, "case_reports"))


def ts_delta_selected(spark: SparkSession, data_dir: str, locations: Sequence[str] | None = DEFAULT_LOCATIONS) -> DataFrame:
    """Each counter's increments per reported day for the listed locations (every detail
    location when ``locations`` is None), one row per (counter, location, date)."""
    return delta_selected(load(spark, data_dir, "vaccination_reports"), locations)


def ts_cumulative_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increments of every counter for every current detail location, long form."""
    return delta_selected(load(spark, data_dir, "vaccination_reports"), None)


def ts_rolling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing ``days``-day means of new cases and new deaths per detail location."""
    return rolling_average(load(spark, data_dir, "case_reports"))


def ts_reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day reproduction number per detail location and day."""
    return reproduction_number(load(spark, data_dir, "case_reports"))


def ts_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday-start) new cases and deaths per location, roll-ups included."""
    return weekly_totals(load(spark, data_dir, "case_reports"))


def ts_continent_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new cases and deaths per continent from current detail rows."""
    return continent_daily(load(spark, data_dir, "case_reports"))


def ts_rollup_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """World and continent roll-up rows against the sum of the detail rows they cover."""
    return rollup_consistency(load(spark, data_dir, "case_reports"))


def ts_vaccination_rollup_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """World and continent roll-up rows of the vaccination counters against the sum of the
    detail locations they cover on the same day (reported values only), with the number
    of detail locations reporting first doses that day."""
    return vaccination_rollup_consistency(load(spark, data_dir, "vaccination_reports"))


def ts_counter_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days where a location's cumulative case count falls below its previous report."""
    return counter_regressions(load(spark, data_dir, "case_reports"))


def ts_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of calendar days without any report inside each location's reporting period."""
    return reporting_gaps(load(spark, data_dir, "case_reports"))


def ts_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and report month: rows, rows published more than a week after the day
    they describe, and the largest delay in whole days. Every published row counts."""
    return late_reports(load(spark, data_dir, "case_reports"))


def ts_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last published figures of each (location, date) published more than once
    with different figures."""
    return revision_history(load(spark, data_dir, "case_reports"))


def ts_first_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First case date and first death date per detail location, and the days between."""
    return first_report_dates(load(spark, data_dir, "case_reports"))


def ts_monthly_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative cases, deaths and fatality at each location's last report of a month."""
    return monthly_fatality(load(spark, data_dir, "case_reports"))


def ts_coverage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end value of each counter per detail location, as a share of population."""
    return coverage_monthly(load(spark, data_dir, "vaccination_reports"), load(spark, data_dir, "case_reports"))


def ts_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day with the most new cases per detail location (earliest on ties)."""
    return peak_day(load(spark, data_dir, "case_reports"))


def ts_monotone_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closest non-decreasing cumulative case series per location (isotonic fit) and the
    daily increments it implies."""
    return monotone_counters(load(spark, data_dir, "case_reports"))


# --------------------------------------------------------------------------- equivalent SQL
# DuckDB statements over the raw tables that state what the reports above return.


def _int_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '-?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


def _pct_sql(a: str, b: str) -> str:
    q = f"(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0) * 100)"
    return f"CAST(round(CAST(CAST({q} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


_CUR = """cur AS (SELECT * FROM case_reports
  QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC) = 1),
vcur AS (SELECT * FROM vaccination_reports
  QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY loaded_at DESC) = 1)"""

_LOCS_SQL = ", ".join("'" + n.rstrip(" ").lower() + "'" for n in DEFAULT_LOCATIONS)

DETAIL_ROWS_SQL = f"WITH {_CUR} SELECT * FROM cur WHERE continent IS NOT NULL"

FATALITY_RATE_SQL = f"""WITH {_CUR}
SELECT location, date, total_cases, {_int_sql('total_deaths')} AS total_deaths,
  {_pct_sql(_int_sql('total_deaths'), 'total_cases')} AS death_percentage
FROM cur WHERE lower(rtrim(location)) IN ({_LOCS_SQL})"""

INFECTION_RATE_SQL = f"""WITH {_CUR}
SELECT location, date, population, total_cases, {_pct_sql('total_cases', 'population')} AS cases_percentage FROM cur"""

PEAK_INFECTION_SQL = f"""WITH {_CUR}
SELECT location, population, MAX(total_cases) AS highest_infection_count,
  CAST(round(CAST(CAST(MAX(total_cases / NULLIF(population, 0)) * 100 AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
    AS highest_cases_percentage
FROM cur GROUP BY location, population"""

PEAK_DEATHS_LOCATION_SQL = f"""WITH {_CUR}
SELECT location, MAX({_int_sql('total_deaths')}) AS highest_death_count FROM cur WHERE continent IS NOT NULL GROUP BY location"""

PEAK_DEATHS_CONTINENT_SQL = f"""WITH {_CUR}
SELECT continent, MAX({_int_sql('total_deaths')}) AS highest_death_count FROM cur WHERE continent IS NOT NULL GROUP BY continent"""

GLOBAL_TOTALS_SQL = f"""WITH {_CUR},
t AS (SELECT SUM(new_cases) AS total_cases, CAST(SUM({_int_sql('new_deaths')}) AS BIGINT) AS total_deaths
      FROM cur WHERE continent IS NOT NULL)
SELECT total_cases, total_deaths, {_pct_sql('total_deaths', 'total_cases')} AS death_percentage FROM t"""

SEGMENT_TOTALS_SQL = f"""WITH {_CUR},
t AS (SELECT location, SUM(new_cases) AS total_cases, CAST(SUM({_int_sql('new_deaths')}) AS BIGINT) AS total_deaths
      FROM cur WHERE continent IS NULL AND lower(location) LIKE '%income' GROUP BY location)
SELECT location, total_cases, total_deaths, {_pct_sql('total_deaths', 'total_cases')} AS death_percentage FROM t"""

_COVERAGE_PEAKS = f"""{_CUR},
pairs AS (SELECT v.continent, v.location, c.population, v.people_vaccinated, v.people_fully_vaccinated, v.total_boosters
          FROM vcur v JOIN cur c ON v.location = c.location AND v.date = c.date WHERE v.continent IS NOT NULL {{pop}}),
peaks AS (SELECT continent, location, MAX(CAST(trunc(population) AS BIGINT)) AS population,
  MAX({_int_sql('people_vaccinated')}) AS pv, MAX({_int_sql('people_fully_vaccinated')}) AS pf,
  MAX({_int_sql('total_boosters')}) AS tb FROM pairs GROUP BY continent, location)"""

COVERAGE_SQL = "WITH " + _COVERAGE_PEAKS.replace("{pop}", "") + f"""
SELECT continent, location, population,
  COALESCE({_pct_sql('pv', 'population')}, 0) AS vaccination_percent,
  COALESCE({_pct_sql('pf', 'population')}, 0) AS full_vaccination_percent,
  COALESCE({_pct_sql('tb', 'population')}, 0) AS boost_vaccination_percent
FROM peaks"""

COVERAGE_SNAPSHOT_SQL = "WITH " + _COVERAGE_PEAKS.replace("{pop}", "AND c.population IS NOT NULL") + f"""
SELECT continent, location, CAST(population AS DECIMAL(18, 0)) AS population,
  COALESCE({_pct_sql('pv', 'population')}, 0) AS vaccination_percent,
  COALESCE({_pct_sql('pf', 'population')}, 0) AS full_vaccination_percent,
  COALESCE({_pct_sql('tb', 'population')}, 0) AS boost_vaccination_percent
FROM peaks"""

DELTA_SELECTED_SQL = f"""WITH {_CUR},
s AS (
  SELECT 'people_vaccinated' AS counter, continent, location, date, {_int_sql('people_vaccinated')} AS value FROM vcur
  WHERE continent IS NOT NULL AND lower(rtrim(location)) IN ({_LOCS_SQL})
  UNION ALL
  SELECT 'people_fully_vaccinated', continent, location, date, {_int_sql('people_fully_vaccinated')} FROM vcur
  WHERE continent IS NOT NULL AND lower(rtrim(location)) IN ({_LOCS_SQL})
  UNION ALL
  SELECT 'total_boosters', continent, location, date, {_int_sql('total_boosters')} FROM vcur
  WHERE continent IS NOT NULL AND lower(rtrim(location)) IN ({_LOCS_SQL}))
SELECT counter, continent, location, date, value,
  value - COALESCE(lag(value) OVER (PARTITION BY counter, location ORDER BY date), 0) AS increment
FROM s WHERE value IS NOT NULL"""

CUMULATIVE_DELTA_SQL = DELTA_SELECTED_SQL.replace(f"AND lower(rtrim(location)) IN ({_LOCS_SQL})", "")

VACCINATION_INCREMENTS_SQL = f"""WITH {_CUR},
d AS (SELECT continent, location, date, {_int_sql('people_vaccinated')} AS pv,
  {_int_sql('people_fully_vaccinated')} AS pf, {_int_sql('total_boosters')} AS tb FROM vcur WHERE continent IS NOT NULL),
a AS (SELECT location, date, pv - COALESCE(lag(pv) OVER (PARTITION BY location ORDER BY date), 0) AS new_vacc
      FROM d WHERE pv IS NOT NULL),
b AS (SELECT location, date, pf - COALESCE(lag(pf) OVER (PARTITION BY location ORDER BY date), 0) AS new_full_vacc
      FROM d WHERE pf IS NOT NULL),
c AS (SELECT location, date, tb - COALESCE(lag(tb) OVER (PARTITION BY location ORDER BY date), 0) AS new_boost_vacc
      FROM d WHERE tb IS NOT NULL)
SELECT d.continent, d.location, d.date, a.new_vacc, b.new_full_vacc, c.new_boost_vacc FROM d
LEFT JOIN a ON d.location = a.location AND d.date = a.date
LEFT JOIN b ON d.location = b.location AND d.date = b.date
LEFT JOIN c ON d.location = c.location AND d.date = c.date"""

ROLLING_AVERAGE_SQL = f"""WITH {_CUR},
d AS (SELECT location, date, new_cases, {_int_sql('new_deaths')} AS nd FROM cur WHERE continent IS NOT NULL)
SELECT location, date,
  AVG(new_cases) OVER w AS cases_7day_avg, AVG(nd) OVER w AS deaths_7day_avg,
  CAST(COUNT(*) OVER w AS INTEGER) AS days_in_window
FROM d WINDOW w AS (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

REPRODUCTION_NUMBER_SQL = f"""WITH {_CUR},
d AS (SELECT location, date,
  coalesce(SUM(new_cases) OVER (w RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW), 0) AS cases_7day,
  coalesce(SUM(new_cases) OVER (w RANGE BETWEEN INTERVAL 10 DAYS PRECEDING AND INTERVAL 4 DAYS PRECEDING), 0) AS previous_7day
  FROM cur WHERE continent IS NOT NULL WINDOW w AS (PARTITION BY location ORDER BY date))
SELECT *, CASE WHEN previous_7day > 0 AND cases_7day >= 0 THEN cases_7day / previous_7day END AS reproduction_number FROM d"""

WEEKLY_TOTALS_SQL = f"""WITH {_CUR}
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start, SUM(new_cases) AS new_cases,
  CAST(SUM({_int_sql('new_deaths')}) AS BIGINT) AS new_deaths, CAST(COUNT(*) AS INTEGER) AS reported_days,
  arg_max_null(total_cases, date) AS end_total_cases
FROM cur GROUP BY ALL"""

CONTINENT_DAILY_SQL = f"""WITH {_CUR}
SELECT continent, date, SUM(new_cases) AS new_cases, CAST(SUM({_int_sql('new_deaths')}) AS BIGINT) AS new_deaths,
  COUNT(DISTINCT location) AS locations
FROM cur WHERE continent IS NOT NULL GROUP BY ALL"""

ROLLUP_CONSISTENCY_SQL = f"""WITH {_CUR},
det AS (SELECT continent, date, new_cases FROM cur WHERE continent IS NOT NULL),
names AS (SELECT DISTINCT continent AS location FROM det UNION SELECT 'World'),
sums AS (SELECT continent AS location, date, SUM(new_cases) AS s FROM det GROUP BY ALL
         UNION ALL SELECT 'World', date, SUM(new_cases) FROM det GROUP BY ALL)
SELECT u.location, u.date, u.new_cases AS rollup_new_cases, COALESCE(s.s, 0) AS detail_new_cases,
  u.new_cases - COALESCE(s.s, 0) AS difference
FROM cur u LEFT JOIN sums s ON u.location = s.location AND u.date = s.date
WHERE u.continent IS NULL AND u.location IN (SELECT location FROM names)"""

COUNTER_REGRESSIONS_SQL = f"""WITH {_CUR},
d AS (SELECT location, date, total_cases, lag(total_cases) OVER (PARTITION BY location ORDER BY date) AS previous_total
      FROM cur WHERE total_cases IS NOT NULL)
SELECT location, date, previous_total, total_cases, previous_total - total_cases AS decrease
FROM d WHERE total_cases < previous_total"""

REPORTING_GAPS_SQL = """WITH d AS (SELECT DISTINCT location, CAST(date AS DATE) AS day FROM case_reports),
l AS (SELECT location, day, lag(day) OVER (PARTITION BY location ORDER BY day) AS prev FROM d)
SELECT location, CAST(prev + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end,
  CAST(day - prev - 1 AS INTEGER) AS missing_days
FROM l WHERE day - prev > 1"""

LATE_REPORTS_SQL = """SELECT location, CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*) AS report_rows,
  CAST(SUM(CASE WHEN loaded_at - date > INTERVAL 7 DAYS THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
  CAST(floor(MAX(epoch_us(loaded_at) - epoch_us(date)) / 86400000000.0) AS INTEGER) AS max_delay_days
FROM case_reports GROUP BY ALL"""

REVISION_HISTORY_SQL = """WITH d AS (SELECT DISTINCT * FROM case_reports)
SELECT location, date, COUNT(*) AS versions, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
  arg_min_null(total_cases, loaded_at) AS first_total_cases, arg_max_null(total_cases, loaded_at) AS last_total_cases
FROM d GROUP BY ALL HAVING COUNT(*) >= 2"""

FIRST_REPORT_DATES_SQL = f"""WITH {_CUR},
f AS (SELECT location, MIN(CASE WHEN total_cases > 0 THEN date END) AS first_case_date,
  MIN(CASE WHEN {_int_sql('total_deaths')} > 0 THEN date END) AS first_death_date
  FROM cur WHERE continent IS NOT NULL GROUP BY location)
SELECT *, CAST(CAST(first_death_date AS DATE) - CAST(first_case_date AS DATE) AS INTEGER) AS days_to_first_death FROM f"""

MONTHLY_FATALITY_SQL = f"""WITH {_CUR},
m AS (SELECT location, CAST(date_trunc('month', date) AS DATE) AS month, MAX(date) AS end_date,
  arg_max_null(total_cases, date) AS total_cases, arg_max_null({_int_sql('total_deaths')}, date) AS total_deaths
  FROM cur GROUP BY ALL)
SELECT location, month, end_date, total_cases, total_deaths, {_pct_sql('total_deaths', 'total_cases')} AS death_percentage
FROM m"""

COVERAGE_MONTHLY_SQL = f"""WITH {_CUR},
d AS (SELECT location, date, {_int_sql('people_vaccinated')} AS pv, {_int_sql('people_fully_vaccinated')} AS pf,
  {_int_sql('total_boosters')} AS tb FROM vcur WHERE continent IS NOT NULL),
m AS (SELECT location, CAST(date_trunc('month', date) AS DATE) AS month,
  arg_max(pv, date) FILTER (WHERE pv IS NOT NULL) AS pv, arg_max(pf, date) FILTER (WHERE pf IS NOT NULL) AS pf,
  arg_max(tb, date) FILTER (WHERE tb IS NOT NULL) AS tb FROM d GROUP BY ALL),
p AS (SELECT location, MAX(population) AS pop FROM cur GROUP BY location)
SELECT m.location, m.month, m.pv AS people_vaccinated, {_pct_sql('m.pv', 'p.pop')} AS vaccinated_percent,
  {_pct_sql('m.pf', 'p.pop')} AS fully_vaccinated_percent, {_pct_sql('m.tb', 'p.pop')} AS boosted_percent
FROM m LEFT JOIN p ON m.location = p.location"""

PEAK_DAY_SQL = f"""WITH {_CUR}
SELECT location, date AS peak_date, new_cases AS peak_new_cases FROM cur
WHERE continent IS NOT NULL AND new_cases IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location ORDER BY new_cases DESC, date) = 1"""

VACCINATION_ROLLUP_CONSISTENCY_SQL = f"""WITH {_CUR},
t AS (SELECT continent, location, date, {_int_sql('people_vaccinated')} AS pv, {_int_sql('people_fully_vaccinated')} AS pf,
  {_int_sql('total_boosters')} AS tb FROM vcur),
det AS (SELECT * FROM t WHERE continent IS NOT NULL),
names AS (SELECT DISTINCT continent AS location FROM det UNION SELECT 'World'),
sums AS (SELECT continent AS location, date, CAST(SUM(pv) AS BIGINT) AS spv, CAST(SUM(pf) AS BIGINT) AS spf,
           CAST(SUM(tb) AS BIGINT) AS stb, COUNT(pv) AS n FROM det GROUP BY ALL
         UNION ALL
         SELECT 'World', date, CAST(SUM(pv) AS BIGINT), CAST(SUM(pf) AS BIGINT), CAST(SUM(tb) AS BIGINT), COUNT(pv)
         FROM det GROUP BY ALL)
SELECT u.location, u.date, u.pv AS rollup_people_vaccinated, s.spv AS detail_people_vaccinated,
  u.pf AS rollup_people_fully_vaccinated, s.spf AS detail_people_fully_vaccinated,
  u.tb AS rollup_total_boosters, s.stb AS detail_total_boosters, COALESCE(s.n, 0) AS reporting_locations
FROM t u LEFT JOIN sums s ON u.location = s.location AND u.date = s.date
WHERE u.continent IS NULL AND u.location IN (SELECT location FROM names)"""
