"""Installment reports against equivalent SQL at sf0.01."""

from __future__ import annotations

import pytest

from portolan.plans import installments as inst
from portolan.plans import provisions
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = [
    (inst.arrears_aging_report, inst.PORTFOLIO_AGING_SQL),
    (inst.loan_contract_arrears_report, inst.CONTRACT_ARREARS_SQL),
    (inst.contract_balance_report, inst.CONTRACT_BALANCE_SQL),
    (inst.loan_paid_months_report, inst.PAID_MONTHS_SQL),
    (inst.contract_card_report, inst.CONTRACT_CARD_SQL),
    (inst.loan_merchant_aging_report, inst.MERCHANT_AGING_SQL),
    (inst.loan_buyer_exposure_report, inst.BUYER_EXPOSURE_SQL),
    (inst.loan_top_debtors_report, inst.TOP_DEBTORS_SQL),
    (inst.loan_overpayments_report, inst.OVERPAYMENTS_SQL),
    (inst.loan_orphan_payments_report, inst.ORPHAN_PAYMENTS_SQL),
    (inst.loan_payment_channel_mix_report, inst.CHANNEL_MIX_SQL),
    (inst.loan_cohort_collection_rate_report, inst.COHORT_COLLECTION_RATE_SQL),
    (inst.loan_dunning_candidates_report, inst.DUNNING_CANDIDATES_SQL),
    (inst.loan_payment_months_report, inst.PAYMENT_MONTHS_SQL),
    (inst.loan_merchant_collections_report, inst.MERCHANT_COLLECTIONS_SQL),
    (inst.loan_collection_forecast_report, inst.COLLECTION_FORECAST_SQL),
    (inst.loan_brand_summary_report, inst.BRAND_SUMMARY_SQL),
    (inst.loan_schedule_report, inst.SCHEDULE_SQL),
    (inst.loan_horizon_report, inst.HORIZON_SQL),
    (inst.contract_ledger_report, inst.LEDGER_SQL),
    (inst.loan_aging_history_report, inst.AGING_HISTORY_SQL),
    (inst.loan_roll_rates_report, inst.ROLL_RATES_SQL),
    (inst.loan_vintage_curves_report, inst.VINTAGE_CURVES_SQL),
    (provisions.loan_loss_provision_report, provisions.LOSS_PROVISION_SQL),
    (inst.loan_early_payoff_report, inst.EARLY_PAYOFF_SQL),
    (inst.loan_installment_allocation_report, inst.INSTALLMENT_ALLOCATION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_equivalent_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), duck_for(data_dir), sql)
