"""Property-sale cleaning and sale reports, plus buyer record matching.

The cleaning steps are column-parameterised operators composed with ``DataFrame.transform``:
date standardisation, filling a missing value from the same key's other rows, address
splitting, flag recoding and de-duplication. ``housing_cleanup`` runs them in order and
writes the result to a new location, never over its input.

A sale entered more than once is a group of rows equal in parcel, property address,
price, sale date and legal reference (NULL equals NULL); the lowest ``unique_id``
represents it. The pick is ``row_number() = 1`` over those five columns, which Spark plans
with a partial group limit before the shuffle, so a large group of copies collapses on
the map side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portolan.functions import (
    after_first,
    before_first,
    city_key,
    normalize_name,
    owner_parts,
    recode,
)
from portolan.operators import fill_from_peers, lowest_id_per_key
from portolan.sources import load, replace_table, run_dir

SALE_KEY = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]
VACANCY_CODES = {"Y": "Yes", "N": "No"}
CLEANUP_DROPPED = ["owner_address", "tax_district", "property_address", "sale_date"]


# --------------------------------------------------------------------------- operators

def standardize_date(df: DataFrame, src: str = "sale_date", dst: str = "sale_date_converted") -> DataFrame:
    """Add a date-only copy of a timestamp column."""
    return df.withColumn(dst, F.to_date(F.col(src)))


def fill_candidates(df: DataFrame, key: str = "parcel_id", id_col: str = "unique_id",
                    col: str = "property_address") -> DataFrame:
    """Each row with a NULL ``col`` against every other row of the same key, with the value
    proposed to fill it. Only rows needing a fill form the left side of the join, so the
    pairs produced are exactly the output."""
    a = df.filter(F.col(key).isNotNull() & F.col(col).isNull()).select(
        F.col(key).alias("__k"), F.col(id_col).alias(id_col), F.col(col).alias("__own")
    )
    # Only parcels with a missing value can produce pairs, so only their rows are
    # shuffled into the pair join (a semi-join on the few keys that need filling).
    b = df.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("__k"), F.col(id_col).alias("peer_" + id_col), F.col(col).alias("peer_address")
    ).join(a.select("__k").distinct(), "__k", "left_semi")
    pairs = a.join(b, "__k").filter(F.col(id_col) != F.col("peer_" + id_col))
    return pairs.select(
        F.col("__k").alias(key), id_col, "peer_" + id_col, "peer_address",
        F.coalesce(F.col("__own"), F.col("peer_address")).alias("proposed_address"),
    )


def split_property_address(df: DataFrame, col: str = "property_address",
                           names: Sequence[str] = ("property_split_address", "property_split_city")) -> DataFrame:
    """Split at the first comma into street (NULL without a comma) and city (untrimmed;
    the whole text without a comma)."""
    return df.withColumns({names[0]: before_first(col), names[1]: after_first(col)})


def split_owner_address(df: DataFrame, col: str = "owner_address",
                        names: Sequence[str] = ("owner_split_address", "owner_split_city", "owner_split_state")) -> DataFrame:
    """Split ``street, city, state`` from the right, commas read as periods."""
    street, city, state = owner_parts(col)
    return df.withColumns({names[0]: street, names[1]: city, names[2]: state})


def value_counts(df: DataFrame, col: str = "sold_as_vacant") -> DataFrame:
    """Frequency of each stored value, rarest first; the NULL group counts 0."""
    return df.groupBy(col).agg(F.count(F.col(col)).alias("value_count")).orderBy("value_count")


def recode_column(df: DataFrame, col: str = "sold_as_vacant", mapping: Mapping[str, str] = VACANCY_CODES) -> DataFrame:
    return df.withColumn(col, recode(col, mapping))


def deduplicate(df: DataFrame, keys: Sequence[str] = SALE_KEY, id_col: str = "unique_id") -> DataFrame:
    """One row per distinct sale: the lowest id among rows equal in ``keys``."""
    return lowest_id_per_key(df, keys, id_col)


def housing_cleanup(df: DataFrame) -> DataFrame:
    """The full cleaning chain; ``row_num`` records the kept row's rank (always 1)."""
    cleaned = (
        df.transform(standardize_date)
        .transform(lambda d: fill_from_peers(d, "parcel_id", "unique_id", "property_address"))
        .transform(split_property_address)
        .transform(split_owner_address)
        .transform(recode_column)
        .transform(deduplicate)
        .withColumn("row_num", F.lit(1))
    )
    return cleaned.drop(*CLEANUP_DROPPED)


def address_parts(df: DataFrame) -> DataFrame:
    parts = split_property_address(df, names=("property_street", "property_city"))
    parts = split_owner_address(parts, names=("owner_street", "owner_city", "owner_state"))
    return parts.select("unique_id", "property_street", "property_city", "owner_street", "owner_city", "owner_state")


def _property_city(df: DataFrame) -> DataFrame:
    """Rows whose property address has a comma, with ``city`` = the trimmed, upper-cased
    text after the first comma."""
    addr = F.col("property_address")
    return df.filter(F.instr(addr, ",") > 0).withColumn("city", city_key(after_first(addr)))


def parcel_history(df: DataFrame) -> DataFrame:
    """Per parcel: order of each distinct sale, previous price and days since it.

    Two levels, so one busy parcel never sits in a single task: sales are numbered and
    paired with their predecessor within (parcel, sale month); a small per-month table
    (sales count and last sale of each month) gives each month its starting number and
    the sale before its first one, through a window of at most one row per month.
    """
    order = [F.col("sale_date"), F.col("unique_id")]
    sales = (
        deduplicate(df)
        .filter(F.col("parcel_id").isNotNull())
        .select("unique_id", "parcel_id", "sale_date", "sale_price")
        .withColumn("__bucket", F.trunc(F.col("sale_date").cast("date"), "month"))
    )
    inner = Window.partitionBy("parcel_id", "__bucket").orderBy(*order)
    local = sales.select(
        "*",
        F.row_number().over(inner).alias("__seq"),
        F.lag("sale_price").over(inner).alias("__prev_price"),
        F.lag("sale_date").over(inner).alias("__prev_date"),
    )
    buckets = sales.groupBy("parcel_id", "__bucket").agg(
        F.count(F.lit(1)).alias("__n"),
        F.max_by(F.struct("sale_price", "sale_date"), F.struct("sale_date", "unique_id")).alias("__last"),
    )
    across = Window.partitionBy("parcel_id").orderBy("__bucket")
    carried = buckets.select(
        "parcel_id", "__bucket",
        F.coalesce(F.sum("__n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"),
        F.lag("__last").over(across).alias("__before"),
    )
    first_in_bucket = F.col("__seq") == 1
    prev_price = F.when(first_in_bucket, F.col("__before.sale_price")).otherwise(F.col("__prev_price"))
    prev_date = F.when(first_in_bucket, F.col("__before.sale_date")).otherwise(F.col("__prev_date"))
    return local.join(carried, ["parcel_id", "__bucket"]).select(
        "unique_id", "parcel_id", "sale_date", "sale_price",
        (F.col("__offset") + F.col("__seq")).cast("int").alias("sale_seq"),
        prev_price.alias("previous_price"),
        F.datediff(F.col("sale_date").cast("date"), prev_date.cast("date")).alias("days_since_previous"),
    )


def city_year_summary(df: DataFrame) -> DataFrame:
    """Number of distinct sales and price statistics per property city and sale year."""
    sales = _property_city(deduplicate(df))
    return sales.groupBy("city", F.year("sale_date").alias("sale_year")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count("sale_price").alias("priced_sales"),
        F.sum("sale_price").alias("total_price"),
        F.avg("sale_price").alias("avg_price"),
        F.max("sale_price").alias("max_price"),
    )


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Every group of rows entered more than once: size, kept id and the ids to drop.

    The partial aggregate counts and finds the minimum id map-side; the id list is built
    only for groups that really repeat, after filtering on the count.
    """
    sizes = df.groupBy(*SALE_KEY).agg(F.count(F.lit(1)).alias("group_size"), F.min("unique_id").alias("kept_id"))
    renamed = [f"__k{i}" for i in range(len(SALE_KEY))]
    repeated = sizes.filter(F.col("group_size") >= 2).toDF(*renamed, "group_size", "kept_id")
    cond = [F.col(c).eqNullSafe(F.col(r)) for c, r in zip(SALE_KEY, renamed)]
    members = df.select(*SALE_KEY, "unique_id").join(repeated, cond)
    dropped = members.filter(F.col("unique_id") != F.col("kept_id")).groupBy(
        *SALE_KEY, "group_size", "kept_id"
    ).agg(F.array_sort(F.collect_list("unique_id")).alias("dropped_ids"))
    return dropped.select(*SALE_KEY, "group_size", "kept_id", "dropped_ids")


def owner_elsewhere(df: DataFrame) -> DataFrame:
    """Sales whose owner's mailing city differs from the property's city."""
    prop = F.when(F.instr("property_address", ",") > 0, after_first("property_address"))
    owner_split = F.split(F.col("owner_address"), ",", -1)
    owner = F.when(F.size(owner_split) >= 2, F.element_at(owner_split, -2))
    rows = df.select("unique_id", "parcel_id", city_key(prop).alias("property_city"), city_key(owner).alias("owner_city"))
    return rows.filter(
        F.col("property_city").isNotNull() & F.col("owner_city").isNotNull()
        & (F.lower(F.col("property_city")) != F.lower(F.col("owner_city")))
    )


def vacant_share(df: DataFrame) -> DataFrame:
    """Share of distinct sales sold as vacant per land use and sale year."""
    sales = deduplicate(df)
    flag = F.lower(F.trim(F.col("sold_as_vacant")))
    out = sales.groupBy("land_use", F.year("sale_date").alias("sale_year")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.count("sold_as_vacant").alias("flagged"),
        F.sum(F.when(flag.isin("y", "yes"), 1).otherwise(0)).cast("long").alias("vacant_sales"),
    )
    return out.withColumn("vacant_share", F.try_divide(F.col("vacant_sales").cast("double"), F.col("flagged").cast("double")))


def approx_price_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of sale prices per property city and year, from
    mergeable quantile sketches (rank error about ``1 / accuracy``)."""
    rows = _property_city(df.filter(F.col("property_address").isNotNull() & F.col("sale_price").isNotNull()))
    q = F.percentile_approx("sale_price", [0.5, 0.9], accuracy)
    return rows.groupBy("city", F.year("sale_date").alias("sale_year")).agg(
        F.count(F.lit(1)).alias("sales"), q.alias("__q")
    ).select("city", "sale_year", "sales", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"))


def price_per_acre(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median sale price per acre by land use, property city and sale year, over distinct
    priced sales with a positive acreage (mergeable quantile sketch)."""
    sales = _property_city(deduplicate(df)).filter(
        F.col("sale_price").isNotNull() & (F.col("acreage") > 0)
    )
    per_acre = F.col("sale_price") / F.col("acreage")
    return sales.groupBy("land_use", "city", F.year("sale_date").alias("sale_year")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx(per_acre, 0.5, accuracy).alias("median_price_per_acre"),
    )


def buyer_duplicates(buyers: DataFrame) -> DataFrame:
    """Pairs of buyer records with the same normalised name and birth date."""
    rows = buyers.filter(F.col("birth_date").isNotNull()).select(
        "client_id", normalize_name("client_name").alias("normalized_name"), "birth_date"
    ).filter(F.col("normalized_name").isNotNull())
    # Keep only (name, birth date) groups with two or more records (a partially
    # aggregated count), so single records never reach the pair join.
    repeated = rows.groupBy("normalized_name", "birth_date").agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") > 1)
    rows = rows.join(repeated.select("normalized_name", "birth_date"), ["normalized_name", "birth_date"], "left_semi")
    other = rows.select(
        F.col("client_id").alias("other_client_id"), F.col("normalized_name").alias("__n"), F.col("birth_date").alias("__b")
    )
    pairs = rows.join(
        other, (rows["normalized_name"] == other["__n"]) & (rows["birth_date"] == other["__b"])
    ).filter(F.col("client_id") < F.col("other_client_id"))
    return pairs.select("client_id", "other_client_id", "normalized_name", "birth_date")


# --------------------------------------------------------------------------- jobs

def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property sale records from ``data_dir``."""
    return load(spark, data_dir, "property_sales")


def clean_standardize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_date(_sales(spark, data_dir)).select("unique_id", "sale_date", "sale_date_converted")


def clean_split_property(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_property_address(_sales(spark, data_dir)).select(
        "unique_id", "property_address", "property_split_address", "property_split_city"
    )


def clean_split_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_owner_address(_sales(spark, data_dir)).select(
        "unique_id", "owner_address", "owner_split_address", "owner_split_city", "owner_split_state"
    )


def clean_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = _sales(spark, data_dir)
    return sales.select("unique_id", "sold_as_vacant", recode("sold_as_vacant", VACANCY_CODES).alias("sold_as_vacant_recoded"))


def housing_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sale records, clean them, write the result to a new location and
    return it read back."""
    cleaned = housing_cleanup(_sales(spark, data_dir))
    return replace_table(cleaned, run_dir(spark, "housing_cleanup"))


def clean_fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with a NULL ``col`` against every other row of the same key, with the value
    proposed to fill it. Only rows needing a fill form the left side of the join, so the
    pairs produced are exactly the output."""
    return fill_candidates(_sales(spark, data_dir))


def clean_value_counts(spark: SparkSession, data_dir: str, column: str = "sold_as_vacant") -> DataFrame:
    """Frequency of each stored value, rarest first; the NULL group counts 0."""
    return value_counts(_sales(spark, data_dir), column)


def clean_fill_from_peers(spark: SparkSession, data_dir: str, key: str = "parcel_id", id_column: str = "unique_id",
                          column: str = "property_address") -> DataFrame:
    """Fill NULL ``column`` from the row of the same ``key`` with the lowest ``id_column`` among
    those that have a value. Rows keep their count; a NULL key never fills."""
    return fill_from_peers(_sales(spark, data_dir), key, id_column, column)


def clean_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct sale: the lowest id among rows equal in ``keys``."""
    return deduplicate(_sales(spark, data_dir))


def sales_parcel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parcel: order of each distinct sale, previous price and days since it."""
    return parcel_history(_sales(spark, data_dir))


def sales_city_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct sales and price statistics per property city and sale year."""
    return city_year_summary(_sales(spark, data_dir))


def sales_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every group of rows entered more than once: size, kept id and the ids to drop."""
    return duplicate_groups(_sales(spark, data_dir))


def sales_owner_elsewhere(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose owner's mailing city differs from the property's city."""
    return owner_elsewhere(_sales(spark, data_dir))


def sales_vacant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct sales sold as vacant per land use and sale year."""
    return vacant_share(_sales(spark, data_dir))


def sales_address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return address_parts(_sales(spark, data_dir))


def approx_price_quantiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of sale prices per property city and year, from mergeable
    quantile sketches (rank error about ``1 / accuracy``)."""
    return approx_price_quantiles(_sales(spark, data_dir))


def sales_price_per_acre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median sale price per acre by land use, property city and sale year, over distinct
    priced sales with a positive acreage (mergeable quantile sketch)."""
    return price_per_acre(_sales(spark, data_dir))


def buyer_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of buyer records with the same normalised name and birth date."""
    return buyer_duplicates(load(spark, data_dir, "buyers"))


# --------------------------------------------------------------------------- equivalent SQL
# DuckDB statements over the raw tables that state what the jobs above return.

_SALES_COLS = (
    "unique_id, parcel_id, land_use, property_address, sale_date, sale_price, legal_reference, sold_as_vacant, "
    "multiple_parcels, owner_name, owner_address, acreage, tax_district, land_value, building_value, year_built, "
    "bedrooms, full_bath, half_bath"
)

DISTINCT_SALES_SQL = """reps AS (SELECT * FROM property_sales QUALIFY row_number() OVER (
  PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference ORDER BY unique_id) = 1)"""


def _owner_part_sql(n: int, col: str = "owner_address") -> str:
    parts = f"string_split(replace({col}, ',', '.'), '.')"
    part = f"(CASE WHEN len({parts}) >= {n} THEN {parts}[len({parts}) - {n - 1}] END)"
    return f"(CASE WHEN len({parts}) <= 4 AND length({part}) BETWEEN 1 AND 128 THEN {part} END)"


def _street_sql(col: str) -> str:
    return f"(CASE WHEN instr({col}, ',') > 0 THEN substr({col}, 1, instr({col}, ',') - 1) END)"


def _city_sql(col: str) -> str:
    return f"(CASE WHEN instr({col}, ',') > 0 THEN substr({col}, instr({col}, ',') + 1) ELSE {col} END)"


FILL_CANDIDATES_SQL = """SELECT a.parcel_id, a.unique_id, b.unique_id AS peer_unique_id, b.property_address AS peer_address,
  COALESCE(a.property_address, b.property_address) AS proposed_address
FROM property_sales a JOIN property_sales b ON a.parcel_id = b.parcel_id AND a.unique_id <> b.unique_id
WHERE a.property_address IS NULL"""

VALUE_COUNTS_SQL = "SELECT sold_as_vacant, COUNT(sold_as_vacant) AS value_count FROM property_sales GROUP BY sold_as_vacant"

FILL_FROM_PEERS_SQL = f"""WITH f AS (SELECT parcel_id, arg_min(property_address, unique_id) AS fill FROM property_sales
  WHERE parcel_id IS NOT NULL AND property_address IS NOT NULL GROUP BY parcel_id)
SELECT {_SALES_COLS.replace('property_address,', 'CASE WHEN s.parcel_id IS NOT NULL THEN COALESCE(s.property_address, f.fill) END AS property_address,').replace('unique_id, parcel_id', 's.unique_id, s.parcel_id')}
FROM property_sales s LEFT JOIN f ON s.parcel_id = f.parcel_id"""

DEDUPLICATE_SQL = f"WITH {DISTINCT_SALES_SQL} SELECT {_SALES_COLS} FROM reps"

PARCEL_HISTORY_SQL = f"""WITH {DISTINCT_SALES_SQL}
SELECT unique_id, parcel_id, sale_date, sale_price,
  CAST(row_number() OVER w AS INTEGER) AS sale_seq, lag(sale_price) OVER w AS previous_price,
  CAST(CAST(sale_date AS DATE) - CAST(lag(sale_date) OVER w AS DATE) AS INTEGER) AS days_since_previous
FROM reps WHERE parcel_id IS NOT NULL WINDOW w AS (PARTITION BY parcel_id ORDER BY sale_date, unique_id)"""

CITY_YEAR_SUMMARY_SQL = f"""WITH {DISTINCT_SALES_SQL}
SELECT upper(trim(substr(property_address, instr(property_address, ',') + 1))) AS city,
  CAST(year(sale_date) AS INTEGER) AS sale_year, COUNT(*) AS sales, COUNT(sale_price) AS priced_sales,
  CAST(SUM(sale_price) AS BIGINT) AS total_price, AVG(sale_price) AS avg_price, MAX(sale_price) AS max_price
FROM reps WHERE instr(property_address, ',') > 0 GROUP BY ALL"""

DUPLICATE_GROUPS_SQL = """SELECT parcel_id, property_address, sale_price, sale_date, legal_reference, COUNT(*) AS group_size,
  MIN(unique_id) AS kept_id, list_sort(list(unique_id))[2:] AS dropped_ids
FROM property_sales GROUP BY parcel_id, property_address, sale_price, sale_date, legal_reference HAVING COUNT(*) >= 2"""

OWNER_ELSEWHERE_SQL = """WITH c AS (
  SELECT unique_id, parcel_id,
    upper(trim(CASE WHEN instr(property_address, ',') > 0 THEN substr(property_address, instr(property_address, ',') + 1) END)) AS property_city,
    upper(trim(CASE WHEN len(string_split(owner_address, ',')) >= 2
               THEN string_split(owner_address, ',')[len(string_split(owner_address, ',')) - 1] END)) AS owner_city
  FROM property_sales)
SELECT * FROM c WHERE property_city IS NOT NULL AND owner_city IS NOT NULL AND lower(property_city) <> lower(owner_city)"""

VACANT_SHARE_SQL = f"""WITH {DISTINCT_SALES_SQL},
g AS (SELECT land_use, CAST(year(sale_date) AS INTEGER) AS sale_year, COUNT(*) AS sales, COUNT(sold_as_vacant) AS flagged,
  CAST(SUM(CASE WHEN lower(trim(sold_as_vacant)) IN ('y', 'yes') THEN 1 ELSE 0 END) AS BIGINT) AS vacant_sales
  FROM reps GROUP BY ALL)
SELECT *, vacant_sales / NULLIF(flagged, 0) AS vacant_share FROM g"""

ADDRESS_PARTS_SQL = f"""SELECT unique_id, {_street_sql('property_address')} AS property_street,
  {_city_sql('property_address')} AS property_city, {_owner_part_sql(3)} AS owner_street,
  {_owner_part_sql(2)} AS owner_city, {_owner_part_sql(1)} AS owner_state
FROM property_sales"""

HOUSING_CLEANUP_SQL = f"""WITH f AS (SELECT parcel_id, arg_min(property_address, unique_id) AS fill FROM property_sales
  WHERE parcel_id IS NOT NULL AND property_address IS NOT NULL GROUP BY parcel_id),
s AS (SELECT p.* REPLACE (CASE WHEN p.parcel_id IS NOT NULL THEN COALESCE(p.property_address, f.fill) END AS property_address)
      FROM property_sales p LEFT JOIN f ON p.parcel_id = f.parcel_id),
r AS (SELECT * FROM s QUALIFY row_number() OVER (
  PARTITION BY parcel_id, property_address, sale_price, sale_date, legal_reference ORDER BY unique_id) = 1)
SELECT unique_id, parcel_id, land_use, sale_price, legal_reference,
  CASE WHEN lower(rtrim(sold_as_vacant)) = 'y' THEN 'Yes' WHEN lower(rtrim(sold_as_vacant)) = 'n' THEN 'No'
       ELSE sold_as_vacant END AS sold_as_vacant,
  multiple_parcels, owner_name, acreage, land_value, building_value, year_built, bedrooms, full_bath, half_bath,
  CAST(sale_date AS DATE) AS sale_date_converted, {_street_sql('property_address')} AS property_split_address,
  {_city_sql('property_address')} AS property_split_city, {_owner_part_sql(3)} AS owner_split_address,
  {_owner_part_sql(2)} AS owner_split_city, {_owner_part_sql(1)} AS owner_split_state, 1 AS row_num
FROM r"""

BUYER_DUPLICATES_SQL = """WITH n AS (SELECT client_id, lower(regexp_replace(trim(regexp_replace(client_name, '\\s+', ' ', 'g')), '^\\s+|\\s+$', '', 'g')) AS nm, birth_date
  FROM buyers WHERE birth_date IS NOT NULL)
SELECT a.client_id, b.client_id AS other_client_id, a.nm AS normalized_name, a.birth_date
FROM n a JOIN n b ON a.nm = b.nm AND a.birth_date = b.birth_date AND a.client_id < b.client_id"""

STANDARDIZE_DATE_SQL = "SELECT unique_id, sale_date, CAST(sale_date AS DATE) AS sale_date_converted FROM property_sales"

SPLIT_PROPERTY_SQL = f"""SELECT unique_id, property_address, {_street_sql('property_address')} AS property_split_address,
  {_city_sql('property_address')} AS property_split_city FROM property_sales"""

SPLIT_OWNER_SQL = f"""SELECT unique_id, owner_address, {_owner_part_sql(3)} AS owner_split_address,
  {_owner_part_sql(2)} AS owner_split_city, {_owner_part_sql(1)} AS owner_split_state FROM property_sales"""

RECODE_SQL = """SELECT unique_id, sold_as_vacant,
  CASE WHEN lower(rtrim(sold_as_vacant)) = 'y' THEN 'Yes' WHEN lower(rtrim(sold_as_vacant)) = 'n' THEN 'No'
       ELSE sold_as_vacant END AS sold_as_vacant_recoded
FROM property_sales"""
