"""Property values over time: how well assessments follow prices, and a price index."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.plans.sales import DISTINCT_SALES_SQL, deduplicate, parcel_history
from portolan.sources import load


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group, the mean of the middle two for an even number.

    Values are counted in narrow ranges first, and only the ranges that hold the middle are sorted,
    so a group with a large share of all rows is never sorted as a whole.
    """
    rows = rows.select(*keys, value, F.coalesce(F.floor(F.log(value) * 200), F.lit(-1 << 40)).alias("range"))
    group = Window.partitionBy(*keys)
    counts = rows.groupBy(*keys, "range").agg(F.count(F.lit(1)).alias("n")).select(
        *keys, "range", "n", F.sum("n").over(group).alias("total"),
        (F.sum("n").over(group.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"))
    middle = counts.where("before < total DIV 2 + 1 AND before + n >= (total + 1) DIV 2").drop("n")
    rank = F.col("before") + F.row_number().over(Window.partitionBy(*keys, "range").orderBy(value))
    ranked = rows.join(middle, [*keys, "range"]).withColumn("rank", rank)
    return ranked.where("rank IN ((total + 1) DIV 2, total DIV 2 + 1)").groupBy(*keys).agg(F.avg(value).alias("median"))


def assessment_ratios(sales: DataFrame) -> DataFrame:
    """How closely and how evenly assessed values follow prices, per tax district and sale year."""
    keys = ["tax_district", "sale_year"]
    assessed = F.col("land_value") + F.col("building_value")
    rows = deduplicate(sales).where(F.col("sale_price") > 0).where(assessed.isNotNull()).select(
        "tax_district", F.year("sale_date").alias("sale_year"), "sale_price", assessed.alias("assessed"),
        (assessed / F.col("sale_price")).alias("ratio"))
    spread = rows.join(exact_medians(rows, keys, "ratio"), keys).groupBy(*keys, "median").agg(
        F.count(F.lit(1)).alias("sales"), F.avg(F.abs(F.col("ratio") - F.col("median"))).alias("distance"),
        F.avg("ratio").alias("mean"), (F.sum("assessed") / F.sum("sale_price")).alias("weighted"))
    return spread.select(
        *keys, "sales", F.col("median").alias("median_ratio"),
        F.try_divide(100 * F.col("distance"), F.col("median")).alias("dispersion"),
        F.try_divide("mean", "weighted").alias("price_related_differential"))


def price_index(sales: DataFrame) -> DataFrame:
    """Quarterly price index from repeat sales of the same parcels, 100 in the first quarter.

    Spark reduces the pairs of successive sales to one row for each pair of quarters. That table is
    bounded by the calendar, so the least-squares levels are solved from it on the driver.
    Quarters that no chain of pairs links to the first have no index.
    """
    history = parcel_history(sales.where("sale_price > 0"))
    earlier = F.date_sub(F.col("sale_date").cast("date"), F.col("days_since_previous"))
    cells = history.groupBy(F.trunc("sale_date", "quarter").alias("quarter"), F.trunc(earlier, "quarter").alias("earlier")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col("sale_price") / F.col("previous_price"))).alias("growth")).collect()
    quarters = sorted({c["quarter"] for c in cells})
    at = {q: i for i, q in enumerate(quarters)}
    sold, pairs = np.zeros(len(at), int), np.zeros(len(at), int)
    weights, growth = np.zeros((len(at), len(at))), np.zeros(len(at))
    for cell in cells:
        later = at[cell["quarter"]]
        sold[later] += cell["n"]
        if cell["earlier"] is not None:
            first = at[cell["earlier"]]
            pairs[later] += cell["n"]
            weights[[later, first], [first, later]] += cell["n"] if first != later else 0
            growth[later] += cell["growth"]
            growth[first] -= cell["growth"]
    linked = np.arange(len(at)) == 0
    while (more := linked | (weights[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = more
    free = np.flatnonzero(linked)[1:]
    levels = np.where(linked, 0.0, np.nan)
    levels[free] = np.linalg.solve((np.diag(weights.sum(axis=1)) - weights)[np.ix_(free, free)], growth[free])
    rows = [(q, int(sold[i]), int(pairs[i]), float(100 * np.exp(levels[i])) if linked[i] else None) for q, i in at.items()]
    return sales.sparkSession.createDataFrame(rows, "quarter date, sales long, pairs long, price_index double")


def sales_assessment_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessment ratio study per tax district and sale year."""
    return assessment_ratios(load(spark, data_dir, "property_sales"))


def sales_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly price index from repeat sales."""
    return price_index(load(spark, data_dir, "property_sales"))


ASSESSMENT_RATIOS_SQL = f"""WITH {DISTINCT_SALES_SQL},
r AS (SELECT tax_district, CAST(year(sale_date) AS INTEGER) AS sale_year, land_value + building_value AS assessed, sale_price,
        (land_value + building_value) / sale_price AS ratio
      FROM reps WHERE sale_price > 0 AND land_value + building_value IS NOT NULL),
m AS (SELECT tax_district, sale_year, median(ratio) AS median_ratio FROM r GROUP BY ALL)
SELECT tax_district, sale_year, COUNT(*) AS sales, median_ratio,
  100 * AVG(abs(ratio - median_ratio)) / NULLIF(median_ratio, 0) AS dispersion,
  AVG(ratio) / NULLIF(SUM(assessed) / SUM(sale_price), 0) AS price_related_differential
FROM r JOIN m USING (tax_district, sale_year) GROUP BY tax_district, sale_year, median_ratio"""
