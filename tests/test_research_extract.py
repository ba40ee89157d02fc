"""The extract for outside analysts. The secrets and patients here are made up for the tests."""

import hmac
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from claimstar.warehouse.research import (
    RESEARCH_EXTRACT,
    ExtractCounts,
    hmac_sha256,
    publish_research_extract,
    run_research_extract,
)
from tests.support import make_feeds, collect_sorted_rows


@pytest.mark.parametrize("secret", [b"short", b"long" * 20])
def test_token_matches_hmac_of_id(spark, secret):
    (token,) = spark.range(1).select(hmac_sha256(lit("Pé1"), secret)).first()
    assert token == hmac.new(secret, "Pé1".encode(), "sha256").hexdigest()


def test_masks_quasi_identifiers_progressively_for_remaining_patients(
    spark, warehouse, as_if_huge
):
    demographics = [
        *[{"race": None}] * 3,
        *({"race": race} for race in "ABC"),
        *({"state": state} for state in ("BB", "CC", None)),
        *({"state": "DD", "gender": gender} for gender in "MMU"),
        {"age": 20},
        {"age": 20},
        {"age": 20},
    ]
    patients = [
        attributes | {"patient_id": f"P{n}"}
        for n, attributes in enumerate(demographics)
    ]
    claims = [{"claim_id": f"C{n}", "patient_id": f"P{n % 14}"} for n in range(16)]
    feeds = make_feeds(
        spark, patients=patients, claims=[*claims, claims[0], {"claim_id": None}]
    )
    assert publish_research_extract(warehouse, feeds, b"first", 3) == ExtractCounts(
        12, 2, 14, 2
    )
    assert Counter(row[1:6] for row in warehouse.read(RESEARCH_EXTRACT).collect()) == {
        (0, "45-59", "F", None, "AA"): 5,
        (1, "45-59", "F", "*", "AA"): 3,
        (2, "45-59", "F", "*", "*"): 3,
        (3, "45-59", "*", "*", "*"): 3,
    }

    publish_research_extract(warehouse, make_feeds(spark), b"second", 1)
    token = hmac.new(b"second", b"P1", "sha256").hexdigest()
    expected = (token, 0, "45-59", "F", "Group A", "AA", 2024, "A01", 4, 38.0)
    assert collect_sorted_rows(warehouse.namespace.table(RESEARCH_EXTRACT)) == [
        expected
    ]


def test_sample_extract_satisfies_k_anonymity_of_11(spark, medium_dir):
    patients = {row[:6] for row in run_research_extract(spark, medium_dir).collect()}
    assert len({token for token, *_ in patients}) == len(patients)
    assert min(Counter(patient[1:] for patient in patients).values()) >= 11
