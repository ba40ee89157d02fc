"""Example-based tests for the boundary conditions of each analysis."""

from datetime import date, timedelta

import pytest

from claimstar.plans.networks.sites import cluster_duplicate_hospitals
from claimstar.plans.networks.transfers import find_transfer_networks
from claimstar.plans.spending.growth import decompose_spending_growth
from claimstar.plans.spending.payments import (
    compute_patient_spend_concentration,
    find_payment_outliers,
)
from claimstar.plans.spending.price_list import build_hospital_price_list
from claimstar.plans.utilization import timelines
from claimstar.plans.utilization.occupancy import compute_monthly_bed_occupancy
from tests.support import make_feeds, make_source_df, collect_sorted_rows


def day(offset):
    return date(2024, 1, 1) + timedelta(days=offset)


def stay(claim_id, admit_day, discharge_day, provider_id=1, patient_id="P1"):
    dates = {"admit_date": day(admit_day), "discharge_date": day(discharge_day)}
    return {
        "claim_id": claim_id,
        "provider_id": provider_id,
        "patient_id": patient_id,
    } | dates


def test_readmission_window_is_1_to_30_days_after_discharge(spark):
    stays = [
        stay("A", 0, 5),
        stay("transfer", 5, 6),
        stay("B", 36, 40),
        stay("C", 71, 72),
    ]
    readmitted_df = timelines.readmissions(
        make_source_df(spark, "claims", stays)
    ).filter("readmitted")
    assert collect_sorted_rows(readmitted_df) == [
        ("transfer", "P1", "B", 30, True, False)
    ]


def test_nested_stay_does_not_end_episode_early(spark):
    stays = [
        stay("A", 0, 20),
        stay("B", 2, 3, 2),
        stay("C", 21, 22, None),
        stay("D", 24, 24),
    ]
    assert collect_sorted_rows(
        timelines.episodes_of_care(make_source_df(spark, "claims", stays))
    ) == [
        ("P1", day(0), day(22), 3, 2, 114.0),
        ("P1", day(24), day(24), 1, 1, 38.0),
    ]


def test_same_day_transfer_is_not_an_overlap(spark):
    stays = [
        stay("A", 50, 60),
        stay("B", 0, 400, 2),
        stay("C", 400, 402),
        stay("D", 55, 55, 3),
    ]
    overlaps_df = timelines.find_overlapping_stays(
        make_source_df(spark, "claims", stays)
    )
    assert collect_sorted_rows(overlaps_df) == [("A", "B", "P1", 1, 2, 10)]


def test_prior_utilization_lookback_is_365_days(spark):
    stays = [
        stay("A", 0, 1),
        stay("B", 1, 2, 2),
        stay("C", 366, 367),
        stay("D", 366, 368),
    ]
    utilization_df = timelines.prior_utilization(
        make_source_df(spark, "claims", stays)
    ).filter("claim_id = 'D'")
    assert collect_sorted_rows(utilization_df) == [
        ("D", "P1", day(366), 1, 1, 38.0, 365)
    ]


def test_bed_occupancy_splits_stays_across_months(spark):
    feeds = make_feeds(
        spark, claims=[stay("A", 29, 33), stay("B", 30, 31), stay("C", 31, 31)]
    )
    assert collect_sorted_rows(compute_monthly_bed_occupancy(feeds)) == [
        (1, date(2024, 1, 1), 3, 2, pytest.approx(3 / 310)),
        (1, date(2024, 2, 1), 2, 1, pytest.approx(2 / 290)),
    ]


def test_payment_at_iqr_fence_is_not_an_outlier(spark):
    payments = [1.0] * 4 + [2.0] * 5 + [5.0, 5.01]
    outliers_df = find_payment_outliers(
        make_source_df(
            spark, "claims", [{"avg_payment": payment} for payment in payments]
        )
    )
    assert collect_sorted_rows(
        outliers_df, "avg_payment", "lower_quartile", "upper_quartile"
    ) == [(5.01, 1.0, 2.0)]


def test_patients_with_equal_spend_are_distributed_across_percentiles(spark):
    claims = spark.range(250).selectExpr(
        "STRING(id) AS patient_id", "1D AS avg_payment"
    )
    rows = collect_sorted_rows(compute_patient_spend_concentration(claims))
    assert [row[:2] for row in rows] == list(enumerate([2, 3] * 50, start=1))
    assert (rows[49][-1], rows[-1][-1]) == (0.5, 1.0)


def test_clustering_avoids_pair_explosion_on_shared_phone_number(spark):
    # The phone number is synthetic.
    hospitals = spark.range(50_000).selectExpr(
        "id AS feed_pos",
        "id AS provider_id",
        "'(000) 555-0100' AS phone",
        "'' AS address",
        "'' AS zip_code",
    )
    sites = (
        cluster_duplicate_hospitals(hospitals)
        .groupBy("site_id", "cluster_size")
        .count()
    )
    assert collect_sorted_rows(sites) == [(0, 50_000, 50_000)]


def test_placeholder_patient_links_only_hospitals_with_another_patients_transfer(spark):
    transfer_df = make_source_df(
        spark, "claims", [stay("A", 0, 5, 7, "P2"), stay("B", 6, 9, 8, "P2")]
    )
    placeholder_df = spark.range(50_000).selectExpr(
        "'unknown' AS patient_id",
        "id AS provider_id",
        "DATE '2024-06-01' AS admit_date",
        "DATE '2024-06-01' AS discharge_date",
    )
    networks = find_transfer_networks(
        placeholder_df.unionByName(transfer_df.select(*placeholder_df.columns))
    )
    assert collect_sorted_rows(networks.filter("network_size > 1")) == [
        (7, 7, 2, 1),
        (8, 7, 2, 1),
    ]


def test_growth_is_decomposed_into_volume_price_and_mix(spark):
    claim_values = [(2023, "A01", 100.0), (2023, "B01", 300.0)]
    claim_values += [
        (2024, "A01", 150.0),
        (2024, "B01", 450.0),
        (2024, None, 400.0),
        (2024, "A01", 0.0),
    ]
    claim_values += [(2026, "A01", 100.0)]
    claims = [
        {"claim_id": f"C{n}", "admit_date": date(year, 6, 1)}
        | {"diagnosis_code": code, "avg_payment": payment}
        for n, (year, code, payment) in enumerate(claim_values)
    ]
    factors = decompose_spending_growth(make_feeds(spark, claims=claims))
    assert collect_sorted_rows(factors) == [
        ("AA", 2024, 3, 1000.0, 2.5, 1.5, 1.25, pytest.approx(4 / 3))
    ]


def test_price_list_pools_small_groups_and_suppresses_pools_below_min_patients(spark):
    claim_values = [
        (1, "A01", "P1"),
        (1, "A01", "P2"),
        (1, "B01", "P1"),
        (1, "B01", "P1"),
    ]
    claim_values += [
        (1, None, "P3"),
        (2, "A01", "P1"),
        (2, "B01", "P1"),
        (2, "B01", None),
    ]
    claims = [
        {
            "claim_id": f"C{n}",
            "provider_id": provider,
            "diagnosis_code": code,
            "patient_id": patient,
        }
        for n, (provider, code, patient) in enumerate(claim_values)
    ]
    assert collect_sorted_rows(
        build_hospital_price_list(
            make_source_df(spark, "claims", claims), min_patients=2
        )
    ) == [
        (1, "A01", False, 2, 2, 100.0, 38.0),
        (1, None, False, 3, 2, 100.0, 38.0),
        (2, None, True, None, None, None, None),
    ]
