"""Tests that compare job output on small synthetic inputs with hand-calculated results.

Each row lists only its overrides of the valid default in ``tests.support``: claim C1 for patient
P1 at hospital 1, from 1 to 5 March 2024, for diagnosis A01, with 38 of 100 paid by Medicare.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from claimstar.jobs import all_jobs
from claimstar.plans.spending.trends import unbilled_payments
from claimstar.runtime.scratch import scratch_scope
from claimstar.sources.feeds import read_source
from tests.support import make_source_df, collect_sorted_rows, write_tables

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
DISCHARGE = date(2024, 3, 5)
SUBMITTED = datetime(2024, 3, 6)
UPDATED = datetime(2024, 4, 1)


def bill(claim_id, admit_date, submission_month, payment):
    submitted_at = datetime(submission_month.year, submission_month.month, 20)
    return {
        "claim_id": claim_id,
        "admit_date": admit_date,
        "submitted_at": submitted_at,
        "avg_payment": payment,
    }


def baskets(*groups):
    """Build one claim per patient and code for each (patient count, diagnosis codes) group."""
    return [
        {"patient_id": f"P{group_index}-{patient_index}", "diagnosis_code": code}
        for group_index, (patient_count, codes) in enumerate(groups)
        for patient_index in range(patient_count)
        for code in codes
    ]


def make_payer_claims(payer, *amounts):
    return [
        {"payer_type": payer, "avg_payment": payment, "covered_charges": charges}
        for payment, charges in amounts
    ]


BILLS = [
    bill("C1", JANUARY, JANUARY, 60.0),
    bill("C1", JANUARY, MARCH, 999.0),
    bill("C2", JANUARY, FEBRUARY, 20.0),
    bill("C3", FEBRUARY, FEBRUARY, 120.0),
    bill("C4", FEBRUARY, MARCH, 30.0),
]

# Job name -> (input tables, expected rows in ascending order).
EXAMPLES = {
    "payer_mix": (
        {
            "claims": make_payer_claims(
                "Near", (20633.11, 50000.11), (24383.72, 70000.03)
            )
            + make_payer_claims("Half", (1.0, 3.0), (1.0, 3.0), (2003.0, 6000.0))
            + make_payer_claims("Owed", (-1.0, 3.0), (-1.0, 3.0), (-2003.0, 6000.0))
            + make_payer_claims("Free", (5.0, 0.0))
        },
        [
            ("Free", 1, 5.0, 0.0, None),
            ("Half", 3, 668.33, 2002.0, 33.4),
            ("Near", 2, 22508.42, 60000.07, 38.0),
            ("Owed", 3, -668.33, 2002.0, -33.4),
        ],
    ),
    "payments_by_diagnosis": (
        {
            "claims": [
                {},
                {"diagnosis_code": "B", "avg_payment": 0.01, "length_of_stay": 1},
            ]
            * 2
            + [{"diagnosis_code": "unknown"}],
            "diagnoses": [{}, {"diagnosis_code": "B"}],
        },
        [("Infection", "Example fever", 4, 19.01, 2.5)],
    ),
    "month_over_month": (
        {"claims": [{"admit_date": JANUARY}] * 4 + [{}, {"admit_date": None}]},
        [
            (JANUARY, 4, None, None, None),
            (FEBRUARY, 0, -4, -100.0, None),
            (MARCH, 1, 1, None, None),
        ],
    ),
    "claim_lag_triangle": (
        {"claims": BILLS},
        [
            (JANUARY, 0, 1, 60.0, 60.0, 0.75),
            (JANUARY, 1, 1, 20.0, 80.0, 1.0),
            (FEBRUARY, 0, 1, 120.0, 120.0, 0.8),
            (FEBRUARY, 1, 1, 30.0, 150.0, 1.0),
        ],
    ),
    "unbilled_payments": (
        {"claims": BILLS},
        [
            (JANUARY, 80.0, 0.0, 0.0),
            (FEBRUARY, 120.0, 30.0, 120 * 20 * 60 / (60**2 + 2**2)),
        ],
    ),
    "top_hospitals_per_state": (
        {
            "claims": [
                {"provider_id": provider_id, "avg_payment": 10.0}
                for provider_id in (1, 2, 3, 4, 4, 9)
            ],
            "hospitals": [
                {"provider_id": provider_id, "hospital_name": f"H{provider_id}"}
                for provider_id in (1, 2, 3, 4)
            ],
        },
        [
            ("AA", 2024, 1, 4, "H4", 2, 20.0, 0.4),
            ("AA", 2024, 2, 1, "H1", 1, 10.0, 0.2),
            ("AA", 2024, 3, 2, "H2", 1, 10.0, 0.2),
        ],
    ),
    "payer_gap_by_diagnosis": (
        {
            "claims": [
                {},
                {"avg_payment": 2.0},
                {"avg_payment": None},
                {"payer_type": "medicare"},
            ]
            + [{"payer_type": "Private Insurance", "avg_payment": 50.0}],
            "diagnoses": [{}],
        },
        [("A01", "Example fever", 5, 20.0, None, 50.0, None, 2.5)],
    ),
    "payment_variance_by_hospital": (
        {
            "claims": [
                {"claim_id": f"C{n % 4}", "avg_payment": payment}
                for n, payment in enumerate([1.0, 32.3, 43.7, 43.71, 32.29])
            ]
        },
        [(1, "Medicare", 4, 152.0, 152.0, 1, 1)],
    ),
    "case_mix_scorecard": (
        {
            "claims": [
                {"avg_payment": 30.0, "length_of_stay": 2},
                {"provider_id": 2, "avg_payment": 10.0, "length_of_stay": 6},
                {
                    "provider_id": 2,
                    "avg_payment": 80.0,
                    "length_of_stay": None,
                    "patient_id": "P2",
                },
            ],
            "patients": [{}, {"patient_id": "P2", "age": 80}],
        },
        [(1, 1, 1.5, 0.5, None), (2, 2, 0.9, 1.5, None)],
    ),
    "patient_state_flows": (
        {
            "claims": [
                {},
                {},
                {"patient_id": "P2"},
                {"provider_id": 2},
                {"patient_id": "unknown"},
            ],
            "patients": [{}, {"patient_id": "P2"}],
            "hospitals": [{}, {"provider_id": 2, "state": "BB"}],
        },
        [("AA", "AA", 3, 2, 114.0, 0.75), ("AA", "BB", 1, 1, 38.0, 0.25)],
    ),
    "stay_against_typical": (
        {
            "claims": [{"length_of_stay": days} for days in (8, 9, 1, -1, None)],
            "diagnoses": [{}],
        },
        [(1, "Infection", 3, 18, 12.0, 1.5, 1)],
    ),
    "readmission_by_discharge_day": (
        {
            "claims": [{"readmission_flag": flag} for flag in (1, 1, 0, None)]
            + [{"discharge_date": date(2024, 3, 10), "readmission_flag": None}],
            "hospitals": [{}],
        },
        [
            ("Rural", 1, "Tuesday", False, 4, 66.7),
            ("Rural", 6, "Sunday", True, 1, None),
        ],
    ),
    "orphan_references": (
        {
            "claims": [
                {},
                {"provider_id": 7},
                {"provider_id": 7, "admit_date": JANUARY},
            ]
            + [{"patient_id": None, "avg_payment": None}],
            **dict.fromkeys(("hospitals", "patients", "diagnoses"), [{}]),
        },
        [
            ("hospitals", "7", 2, 76.0, JANUARY, MARCH),
            ("patients", None, 1, 0.0, MARCH, MARCH),
        ],
    ),
    "recoverable_orphans": (
        {
            "claims": [
                {"patient_id": patient} for patient in ("P1", " p1", " p1", "P2 ", "P3")
            ],
            "patients": [{"patient_id": patient} for patient in ("P1", "P2", "p2")],
        },
        [("patients", " p1", "P1", 2, 76.0)],
    ),
    "listing_conflicts": (
        {
            "claims": [{}, {}],
            "patients": [{}, {"age": 51}, {"race": None}],
            "hospitals": [{}, {}],
        },
        [("patients", "P1", 3, "age,race", 2)],
    ),
    "correction_profile": (
        {
            "claims": [{"payer_type": None}, {"claim_id": "C2"}, {"claim_id": "C3"}],
            "claim_updates": [
                {"avg_payment": 40.0},
                {"claim_id": "C2", "avg_payment": None},
                {"claim_id": "C3", "avg_payment": 1.0, "update_kind": "void"},
            ],
        },
        [("avg_payment", 2, 0, 1, -36.0), ("payer_type", 1, 1, 0, 2.0)],
    ),
    "claim_rule_audit": (
        {
            "claims": [
                {"avg_payment": 100.0, "payer_type": None},
                {"discharge_date": JANUARY},
                {"covered_charges": -1.0, "payer_type": "", "readmission_flag": 9},
            ]
        },
        [(2, rule, "C1", 1) for rule in ("discharge_before_admit", "stay_mismatch")]
        + [
            (3, rule, "C1", 1)
            for rule in (
                "bad_flag",
                "negative_amount",
                "payment_over_charge",
                "unknown_payer",
            )
        ],
    ),
    "clean_claims": (
        {
            "claims": [
                {},
                {
                    "claim_id": " c1",
                    "patient_id": " ",
                    "payer_type": "self-pay ",
                    "avg_payment": 1.0,
                },
                {"claim_id": "  "},
            ]
        },
        [
            (
                "C1",
                1,
                None,
                "A01",
                MARCH,
                DISCHARGE,
                4,
                100.0,
                1.0,
                "Self-Pay",
                "Below",
                0,
                2,
            )
        ],
    ),
    "duplicate_billing": (
        {
            "claims": [{}, {"claim_id": "C2"}, {"avg_payment": 5.0}, {"claim_id": "C3"}]
            + [{"claim_id": "C4", "provider_id": 2}] * 2
        },
        [("P1", 1, MARCH, "A01", 3, "C2", 43.0)],
    ),
    "coverage_at_admission": (
        {
            "claims": [{}, {"admit_date": FEBRUARY}, {"patient_id": "unknown"}],
            "patients": [{}],
            "patient_updates": [
                {"updated_at": datetime(2024, 3, 1, 23), "insurance_type": "Other"}
            ],
        },
        [
            (1, "C1", "Other", "update", False),
            (2, "C1", "Medicare", "feed", True),
            (3, "C1", None, "none", None),
        ],
    ),
    "frequent_diagnosis_sets": (
        {
            "claims": baskets((5, "ABCA"), (1, "AB"), (4, "AD"), (7, "X")),
            "diagnoses": [{"diagnosis_code": code} for code in "ABCD"],
        },
        [
            ("A+B", 2, 6, 1.0),
            ("A+B+C", 3, 5, 1 / 0.6),
            ("A+C", 2, 5, 1.0),
            ("B+C", 2, 5, 1 / 0.6),
        ],
    ),
    "payer_rate_fit": (
        {
            "claims": [
                {"covered_charges": 10.0, "avg_payment": 3.0},
                {"claim_id": "C2", "covered_charges": 20.0, "avg_payment": 11.0},
                {"claim_id": "C3", "payer_type": "Medicaid"},
            ]
        },
        [("Medicare", 2024, 2, 0.5, 1 - 5 / 130)],
    ),
    "member_month_costs": (
        {
            "claims": [
                {},
                {"claim_id": "C2"},
                {"claim_id": "C3", "patient_id": "P3", "admit_date": FEBRUARY},
            ],
            "patients": [{}, {"patient_id": "P2"}],
            "patient_updates": [
                {
                    "patient_id": "P2",
                    "updated_at": datetime(2024, 3, 1, 23),
                    "state": "BB",
                },
                {"patient_id": "P3", "updated_at": datetime(2024, 2, 2)},
            ],
        },
        [
            (FEBRUARY, "AA", "Medicare", 2, 0, 0, 0.0, 0.0, 0.0),
            (MARCH, "AA", "Medicare", 2, 1, 2, 76.0, 38.0, 1000.0),
            (MARCH, "BB", "Medicare", 1, 0, 0, 0.0, 0.0, 0.0),
        ],
    ),
    "payment_ledger": (
        {
            "claims": [{}, {"length_of_stay": 9}],
            "claim_updates": [
                {"provider_id": 2},
                {"update_kind": "void"},
                {"update_kind": "void"},
            ],
        },
        [
            ("C1", 1, "booking", SUBMITTED, 1, "Medicare", 38.0),
            ("C1", 2, "reversal", UPDATED, 1, "Medicare", -38.0),
            ("C1", 3, "booking", UPDATED, 2, "Medicare", 38.0),
            ("C1", 4, "reversal", UPDATED, 2, "Medicare", -38.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(session, tmp_path_factory):
    """Return a future per example. Jobs run concurrently as planning dominates their runtime."""

    def run_job(name, data_dir):
        with scratch_scope():
            return collect_sorted_rows(
                all_jobs()[name](session, write_tables(data_dir, **EXAMPLES[name][0]))
            )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_calculated_result(results, name):
    assert results[name].result() == [
        tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in row
        )
        for row in EXAMPLES[name][1]
    ]


def test_every_cube_grouping_set_includes_all_claims(spark, tmp_path):
    claims = [{}, {"provider_id": 9, "avg_payment": 2.0}]
    data_dir = write_tables(tmp_path, claims=claims, hospitals=[{}], diagnoses=[{}])
    cube = collect_sorted_rows(all_jobs()["spending_cube"](spark, data_dir))
    assert len(cube) == 8 + 2 * 8
    assert [row[1:] for row in cube if row[0] in ("state,year", "total")] == [
        ("AA", None, None, 2024, 1, 38.0),
        (None, None, None, 2024, 1, 2.0),
        (None, None, None, None, 2, 40.0),
    ]


def test_feed_profile_distinguishes_empty_string_from_null(spark, tmp_path):
    patients = [{"race": race} for race in ("", "", None, "é😀")]
    profile = collect_sorted_rows(
        all_jobs()["feed_profile"](spark, write_tables(tmp_path, patients=patients))
    )
    assert len(profile) == 31
    assert ("patients", "race", 4, 1, 2, 2, 2) in profile
    assert ("patients", "age", 4, 0, 1, 4, None) in profile
    assert ("claims", "claim_id", 0, 0, 0, 0, None) in profile


def test_unbilled_payments_counts_multi_year_lag_as_of_requested_month(spark):
    old_month = date(2019, 1, 1)
    claims = [
        bill("C1", old_month, old_month, 50.0),
        bill("C2", old_month, date(2023, 6, 1), 50.0),
        *BILLS[3:],
    ]
    claims.append(bill("C5", MARCH, MARCH, 7.0))
    actual = collect_sorted_rows(
        unbilled_payments(make_source_df(spark, "claims", claims), as_of=FEBRUARY)
    )
    assert actual == [
        (old_month, 100.0, 0.0, 0.0),
        (FEBRUARY, 120.0, 30.0, pytest.approx(120, rel=0.01)),
    ]


def test_unbilled_estimate_is_robust_to_mistyped_years(spark, medium_dir):
    claims = read_source(spark, medium_dir, "claims")
    mistyped_claims = [
        bill(f"T{year}", date(year, 3, 1), MARCH, 9000.0) for year in (2042, 1923, 1924)
    ]
    before, after = (
        sum(row.expected_later for row in unbilled_payments(df).collect())
        for df in (
            claims,
            claims.union(make_source_df(spark, "claims", mistyped_claims)),
        )
    )
    assert before > 0 and after == pytest.approx(before, rel=0.01)
