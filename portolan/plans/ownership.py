"""Who owns several parcels, also under different names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.operators.links import linked_groups
from portolan.sources import load, work_dir


def _plain(text: Column) -> Column:
    """Upper-cased, trimmed, inner white space made one space."""
    return F.upper(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def _owner_marks(names: Column, address: Column) -> Column:
    """Joint owners' names and the mailing address as comparable texts, told apart by a first letter."""
    names = F.transform(F.split(names, "&"), lambda n: F.concat(F.lit("n"), _plain(n)))
    address = F.array(F.concat(F.lit("a"), _plain(address)))
    none = F.array().cast("array<string>")
    return F.filter(F.concat(F.coalesce(names, none), F.coalesce(address, none)), lambda m: F.length(m) > 1)


def landlord_portfolios(sales: DataFrame) -> DataFrame:
    """Parcels grouped by their present owners: ``portfolio`` is the lowest parcel that shared names and
    mailing addresses lead to, ``parcels`` the number in it.

    The latest sale of a parcel tells its owner. Parcels without any name or address are left out.
    """
    latest = sales.where("parcel_id IS NOT NULL").groupBy("parcel_id").agg(
        F.max_by(F.struct("owner_name", "owner_address"), F.struct("sale_date", "unique_id")).alias("owner"))
    marks = latest.select("parcel_id", F.explode(_owner_marks(F.col("owner.owner_name"), F.col("owner.owner_address"))).alias("mark"))
    found = linked_groups(marks, "parcel_id", "mark").withColumnRenamed("group", "portfolio")
    return found.join(found.groupBy("portfolio").agg(F.count(F.lit(1)).alias("parcels")), "portfolio").select(
        "parcel_id", "portfolio", "parcels")


def sales_landlord_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolios of parcels held by the same owners."""
    work_dir(spark)
    return landlord_portfolios(load(spark, data_dir, "property_sales"))
