"""Tests for error-prone report semantics and for report publishing."""

from datetime import date
from claimstar.plans.reports import standard
from claimstar.warehouse.star import FeedStar
from tests.support import make_feeds, collect_sorted_rows, collect_column


def make_star(spark, **rows_by_feed):
    return FeedStar(make_feeds(spark, **rows_by_feed))


def test_claim_with_unmatched_hospital_is_excluded_only_from_hospital_reports(spark):
    claims = [
        *({"avg_payment": payment} for payment in (1.0, 1.01, None)),
        {"provider_id": 9},
    ]
    star = make_star(spark, claims=claims)
    assert collect_sorted_rows(standard.payments_by_state(star)) == [
        ("AA", 3, 1.01, 2.01)
    ]
    assert collect_column(standard.payer_summary(star), "total_claims") == [4]


def test_top_hospitals_groups_by_name_and_breaks_ties_alphabetically(spark):
    names = [*"LKJIHGFEDCB", "Z", "Z"]
    star = make_star(
        spark,
        hospitals=[
            {"provider_id": n, "hospital_name": name} for n, name in enumerate(names)
        ],
        claims=[{"provider_id": n} for n in range(len(names))],
    )
    assert collect_column(standard.top_hospitals(star), "hospital_name") == [
        *"ZBCDEFGHIJ"
    ]


def test_share_paid_is_mean_of_ratios_excluding_zero_charges(spark):
    amounts = [(50.0, 100.0), (100.0, 1000.0), (30.0, 0.0)]
    claims = [
        {"avg_payment": payment, "covered_charges": charges}
        for payment, charges in amounts
    ]
    assert collect_sorted_rows(standard.payer_mix(make_star(spark, claims=claims))) == [
        ("Medicare", 3, 60.0, 366.67, 30.0)
    ]


def test_monthly_trend_groups_by_admission_month(spark):
    claim = {"admit_date": date(2024, 1, 31), "discharge_date": date(2024, 2, 2)}
    trend = standard.monthly_trend(make_star(spark, claims=[claim]))
    assert collect_sorted_rows(trend) == [(2024, 1, "January", 1, 38.0)]


def test_null_readmission_flag_is_counted_but_excluded_from_rate(spark):
    star = make_star(
        spark, claims=[{"readmission_flag": flag} for flag in (1, 0, 0, None)]
    )
    assert collect_sorted_rows(standard.readmission_by_diagnosis(star)) == [
        ("Example fever", 4, 1, 33.3)
    ]


def test_profile_uses_patient_insurance_type_not_claim_payer(spark):
    star = make_star(spark, claims=[{"payer_type": "Self-Pay"}] * 2)
    assert collect_sorted_rows(standard.age_insurance_profile(star)) == [
        ("45-59", "Medicare", 2, 38.0, 4.0)
    ]


def test_efficient_hospitals_requires_more_than_100_claims(spark):
    star = make_star(
        spark,
        hospitals=[{}, {"provider_id": 2, "bed_count": 20}],
        claims=[{}] * 100 + [{"provider_id": 2}] * 101,
    )
    assert collect_sorted_rows(
        standard.efficient_hospitals(star), "bed_count", "total_claims"
    ) == [(20, 101)]
