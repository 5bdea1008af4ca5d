"""Declared schemas of the input tables.

Reading with a declared schema skips footer-based inference, pins the types the jobs
rely on (text counters stay text until parsed, timestamps have no time zone) and lets
Parquet prune every column a query does not name.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


CASE_REPORTS = _schema(
    ("iso_code", _S), ("continent", _S), ("location", _S), ("date", _TS),
    ("population", _D), ("total_cases", _D), ("new_cases", _D),
    ("total_deaths", _S), ("new_deaths", _S), ("loaded_at", _TS),
)

VACCINATION_REPORTS = _schema(
    ("iso_code", _S), ("continent", _S), ("location", _S), ("date", _TS),
    ("people_vaccinated", _S), ("people_fully_vaccinated", _S), ("total_boosters", _S),
    ("loaded_at", _TS),
)

PROPERTY_SALES = _schema(
    ("unique_id", _L), ("parcel_id", _S), ("land_use", _S), ("property_address", _S),
    ("sale_date", _TS), ("sale_price", _L), ("legal_reference", _S), ("sold_as_vacant", _S),
    ("multiple_parcels", _S), ("owner_name", _S), ("owner_address", _S), ("acreage", _D),
    ("tax_district", _S), ("land_value", _L), ("building_value", _L), ("year_built", _I),
    ("bedrooms", _I), ("full_bath", _I), ("half_bath", _I),
)

INSTALLMENT_PLAN = _schema(
    ("merchant_id", _I), ("contract_number", _L), ("client_id", _L), ("phone_id", _L),
    ("color_id", _I), ("date_purch", _DATE), ("qu_inst", _I), ("inst", _I),
)

PAYMENTS = _schema(
    ("payment_id", _L), ("merchant_id", _I), ("contract_number", _L),
    ("date_payment", _DATE), ("payment", _I), ("channel", _S), ("received_at", _TS),
)

BUYERS = _schema(
    ("client_id", _L), ("client_name", _S), ("phone_number", _S), ("city", _S),
    ("birth_date", _DATE), ("registered_at", _TS),
)

MERCHANTS = _schema(("merchant_id", _I), ("merchant_name", _S), ("city", _S), ("onboarded", _DATE))

PHONES = _schema(
    ("phone_id", _L), ("phone_name", _S), ("brand_id", _I), ("release_year", _I),
    ("list_price", _I),
)

BRANDS = _schema(("brand_id", _I), ("brand_name", _S))

COLORS = _schema(("color_id", _I), ("color_name", _S))

SCHEMAS: dict[str, T.StructType] = {
    "case_reports": CASE_REPORTS,
    "vaccination_reports": VACCINATION_REPORTS,
    "property_sales": PROPERTY_SALES,
    "installment_plan": INSTALLMENT_PLAN,
    "payments": PAYMENTS,
    "buyers": BUYERS,
    "merchants": MERCHANTS,
    "phones": PHONES,
    "brands": BRANDS,
    "colors": COLORS,
}

# Output schema of the current case table: death counts typed as integers.
CURRENT_CASES = _schema(
    ("iso_code", _S), ("continent", _S), ("location", _S), ("date", _TS),
    ("population", _D), ("total_cases", _D), ("new_cases", _D),
    ("total_deaths", _L), ("new_deaths", _L), ("loaded_at", _TS),
)

# Output schema of the current vaccination table: counters typed as integers.
CURRENT_VACCINATIONS = _schema(
    ("iso_code", _S), ("continent", _S), ("location", _S), ("date", _TS),
    ("people_vaccinated", _L), ("people_fully_vaccinated", _L), ("total_boosters", _L),
    ("loaded_at", _TS),
)
