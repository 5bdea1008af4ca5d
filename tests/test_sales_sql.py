"""Property-sale cleaning and sale reports against equivalent SQL."""

from __future__ import annotations

import pytest

from portolan.plans import sales, valuation
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (sales.clean_fill_candidates, sales.FILL_CANDIDATES_SQL),
    (sales.clean_value_counts, sales.VALUE_COUNTS_SQL),
    (sales.clean_fill_from_peers, sales.FILL_FROM_PEERS_SQL),
    (sales.clean_deduplicate, sales.DEDUPLICATE_SQL),
    (sales.sales_parcel_history, sales.PARCEL_HISTORY_SQL),
    (sales.sales_city_year_summary, sales.CITY_YEAR_SUMMARY_SQL),
    (sales.sales_duplicate_groups, sales.DUPLICATE_GROUPS_SQL),
    (sales.sales_owner_elsewhere, sales.OWNER_ELSEWHERE_SQL),
    (valuation.sales_assessment_ratios, valuation.ASSESSMENT_RATIOS_SQL),
    (sales.sales_vacant_share, sales.VACANT_SHARE_SQL),
    (sales.sales_address_parts, sales.ADDRESS_PARTS_SQL),
    (sales.housing_cleanup_job, sales.HOUSING_CLEANUP_SQL),
    (sales.clean_standardize_date, sales.STANDARDIZE_DATE_SQL),
    (sales.clean_split_property, sales.SPLIT_PROPERTY_SQL),
    (sales.clean_split_owner, sales.SPLIT_OWNER_SQL),
    (sales.clean_recode, sales.RECODE_SQL),
    (sales.buyer_duplicate_candidates, sales.BUYER_DUPLICATES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_equivalent_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck_for(data_dir), sql)
