"""Column profiles, owner portfolios, orphan payments and lagged fatality against plain definitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from portolan.operators.links import linked_groups
from portolan.plans import fatality, ownership, profile, provisions
from portolan.sources import load
from portolan.sources.schemas import SCHEMAS
from tests.compare import assert_same
from tests.conftest import duck_for


@pytest.mark.parametrize("query,sql", [
    (provisions.loan_orphan_matching_report, provisions.ORPHAN_MATCHING_SQL),
    (fatality.ts_lagged_fatality, fatality.LAGGED_FATALITY_SQL),
], ids=["orphans", "fatality"])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_equivalent_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck_for(data_dir), sql)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_profiles_match_each_column(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck_for(data_dir)
    got = {(r[0], r[1]): tuple(r)[2:7] for r in profile.table_profile_job(spark, data_dir).collect()}
    want = {}
    for table, schema in SCHEMAS.items():
        for c in schema.fieldNames():
            want[table, c] = con.execute(f"""SELECT coalesce(sum(n), 0), coalesce(sum(n) FILTER (v IS NULL), 0),
                coalesce(sum(n) FILTER (typeof(v) = 'VARCHAR' AND trim(CAST(v AS VARCHAR), ' \t\n') = ''), 0), count(v), coalesce(max(n) FILTER (v IS NOT NULL), 0)
                FROM (SELECT {c} AS v, count(*) AS n FROM {table} GROUP BY ALL)""").fetchone()
    assert got == want


def test_profile_of_odd_values(spark):
    rows = [(0.0, "b", 10), (-0.0, "  ", 9), (float("nan"), "", None), (float("nan"), "B", 9), (None, None, -1)]
    df = spark.createDataFrame(rows, "x double, s string, n int")
    got = {r[1]: tuple(r)[2:] for r in profile.profile_columns(df, "t").collect()}
    assert got == {"x": (5, 1, 0, 2, 2, "0.0", "NaN"), "s": (5, 1, 2, 4, 1, "", "b"), "n": (5, 1, 0, 3, 2, "-1", "10")}
    none = profile.profile_columns(df.limit(0), "t").collect()
    assert sorted(map(tuple, none)) == [("t", c, 0, 0, 0, 0, 0, None, None) for c in "nsx"]


def _groups(members: list[tuple]) -> dict:
    """Node to the smallest node of its group, joined one token at a time."""
    group = {n: {n} for n, _ in members}
    first: dict = {}
    for node, token in members:
        a, b = group[node], group[first.setdefault(token, node)]
        if a is not b:
            a |= b
            for n in b:
                group[n] = a
    return {n: min(g) for n, g in group.items()}


def test_long_chains_and_common_tokens_are_one_group(spark):
    members = [(i, f"t{i + k}") for i in range(100) for k in (0, 1)] + [(i, "common") for i in range(200, 300)] + [(500, "own")]
    got = linked_groups(spark.createDataFrame(members, "id long, token string"), "id", "token").collect()
    assert {r[0]: r[1] for r in got} == _groups(members) and len(got) == 201


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_portfolios_of_the_sale_records(spark, request, which):
    data_dir = request.getfixturevalue(which)
    latest: dict = {}
    for r in load(spark, data_dir, "property_sales").where("parcel_id IS NOT NULL").orderBy("sale_date", "unique_id").collect():
        latest[r.parcel_id] = r
    plain = lambda text: " ".join((text or "").split()).upper()
    members = [(p, m) for p, r in latest.items()
               for m in [("name", plain(n)) for n in (r.owner_name or "").split("&")] + [("address", plain(r.owner_address))] if m[1]]
    want = _groups(members)
    got = ownership.sales_landlord_portfolios(spark, data_dir)
    assert {r.parcel_id: r.portfolio for r in got.collect()} == want
    assert got.groupBy("portfolio").agg((F.count("*") - F.first("parcels")).alias("off")).where("off != 0").isEmpty()
