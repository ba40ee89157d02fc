"""Tests for provisioning, the three refresh modes, and checks on a persisted star schema."""

import uuid

import pytest
from claimstar.schemas import FACT_CLAIMS, Table
from claimstar.warehouse.checks import required_column_check
from claimstar.warehouse.loads import truncate_and_load
from claimstar.warehouse.quarantine import QUARANTINE_TABLES, refresh_with_quarantine
from claimstar.warehouse.store import Warehouse
from tests.support import make_feeds, collect_sorted_rows, read_star_rows, raise_stopped


def test_quarantine_preserves_invalid_rows_and_is_idempotent(spark, warehouse):
    feeds = make_feeds(
        spark,
        hospitals=[{"provider_id": 2, "city": None}, {}],
        claims=[{"provider_id": 2}, {}],
    )
    for _ in range(2):
        counts = refresh_with_quarantine(warehouse, feeds)
    assert counts == dict(
        hospitals=(1, 1), patients=(1, 0), diagnoses=(1, 0), claims=(1, 1)
    )
    for feed, reason in {"hospitals": "no_city", "claims": "no_hospital"}.items():
        invalid_row = collect_sorted_rows(feeds[feed])[0]
        assert collect_sorted_rows(warehouse.read(QUARANTINE_TABLES[feed])) == [
            (*invalid_row, reason)
        ]
    assert required_column_check(warehouse.star()).filter("null_rows > 0").isEmpty()


def test_star_catalog_tables_stay_readable_after_unrelated_load(spark, warehouse):
    numbers = spark.range(3)
    numbers.write.saveAsTable(f"{warehouse.namespace.name}.{FACT_CLAIMS.name}")
    truncate_and_load(warehouse, Table("notes", numbers.schema), numbers)
    assert warehouse.star().fact.count() == 3


def test_persisted_star_can_be_attached_by_location(spark, warehouse):
    refresh_with_quarantine(
        warehouse, make_feeds(spark, claims=[{}, {"claim_id": None}])
    )
    attached = Warehouse.create(
        spark, f"attached_{uuid.uuid4().hex}", warehouse.location
    )
    assert read_star_rows(attached) == read_star_rows(warehouse)
    reasons = attached.namespace.sql("SELECT reason FROM quarantined_claims")
    assert collect_sorted_rows(reasons) == [("no_claim_id",)]
