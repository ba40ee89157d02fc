"""Test that incremental jobs are idempotent and produce the same tables regardless of batching."""

from datetime import date, datetime

import pytest

from claimstar.jobs import get_reference_sql
from claimstar.maintenance import claim_book, monthly_totals
from claimstar.maintenance.claim_book import (
    CURRENT_CLAIMS,
    split_by_arrival,
    merge_claim_updates,
)
from claimstar.maintenance.compaction import compact_table
from claimstar.maintenance.coverage import COVERAGE_HISTORY, store_coverage_history
from claimstar.maintenance.late_claims import append_claims, stage_claim_batch
from claimstar.maintenance.monthly_totals import MONTHLY_TOTALS
from claimstar.maintenance.patients import upsert_patients
from claimstar.schemas import DIM_PATIENTS, FACT_CLAIMS
from claimstar.sources.feeds import read_source
from claimstar.warehouse.loads import load_dimension
from tests.support import (
    Stopped,
    assert_matches_sql,
    make_feeds,
    make_source_df,
    collect_sorted_rows,
)


def test_merge_handles_interruption_out_of_order_batches_and_replays(
    spark, warehouse, awkward_dir
):
    claims_df = read_source(spark, awkward_dir, "claims")
    batches = list(
        split_by_arrival(read_source(spark, awkward_dir, "claim_updates"), 3)
    )

    def yield_batch_then_fail():
        yield batches[2]
        raise Stopped

    with pytest.raises(Stopped):
        merge_claim_updates(warehouse, claims_df, yield_batch_then_fail())
    merge_claim_updates(warehouse, claims_df, reversed(batches))
    history = warehouse.history()
    merge_claim_updates(warehouse, claims_df, batches[:1])

    assert warehouse.history() == history
    reference_sql = get_reference_sql(claim_book.run_merge_claim_updates)
    assert_matches_sql(
        warehouse.read(CURRENT_CLAIMS.claims), reference_sql, awkward_dir
    )


def test_stale_update_does_not_restore_voided_claim_after_compaction(spark, warehouse):
    claims_df = make_source_df(spark, "claims", [{}])
    for update, expected_count in [
        (
            {"update_id": 1, "update_kind": "void", "updated_at": datetime(2024, 5, 1)},
            0,
        ),
        ({"update_id": 2, "updated_at": datetime(2024, 4, 1)}, 0),
        ({"update_id": 3, "updated_at": datetime(2024, 5, 1)}, 1),
    ]:
        batch_df = make_source_df(spark, "claim_updates", [update])
        assert merge_claim_updates(warehouse, claims_df, [batch_df]) == expected_count
        compact_table(warehouse, CURRENT_CLAIMS.claims)


def get_segment_row_counts(warehouse, table):
    """Return the row count of each live segment, oldest first."""
    return [entry.row_count for entry in warehouse.history().live(table)]


def test_single_row_merge_or_upsert_writes_one_row_until_compaction(spark, warehouse):
    claims_df = make_source_df(
        spark, "claims", [{"claim_id": f"C{n}"} for n in range(50)]
    )
    merge_claim_updates(
        warehouse,
        claims_df,
        [make_source_df(spark, "claim_updates", [{"avg_payment": 1.0}])],
    )
    patients = [{"patient_id": f"P{n}"} for n in range(50)]
    load_dimension(warehouse, make_feeds(spark, patients=patients), DIM_PATIENTS)
    upsert_patients(warehouse, make_source_df(spark, "patient_updates", [{"age": 1}]))

    for table, updated_col in {
        CURRENT_CLAIMS.claims: "avg_payment",
        DIM_PATIENTS: "age",
    }.items():
        counts_sql = f"SELECT count(*), count_if({updated_col} = 1) FROM {table.name}"
        assert get_segment_row_counts(warehouse, table) == [50, 1]
        assert collect_sorted_rows(warehouse.namespace.sql(counts_sql)) == [(50, 1)]
        assert [compact_table(warehouse, table) for _ in range(2)] == [49, 0]
        assert get_segment_row_counts(warehouse, table.superseded) == []
        assert collect_sorted_rows(warehouse.namespace.sql(counts_sql)) == [(50, 1)]


def test_retrying_interrupted_batch_stores_corrected_rows(spark, warehouse):
    stage_claim_batch(
        warehouse.begin("claims batch w1"), make_source_df(spark, "claims", [{}])
    )
    corrected_df = make_source_df(
        spark, "claims", [{"claim_id": "NEW1"}, {"claim_id": "NEW2"}]
    )
    assert append_claims(warehouse, corrected_df, "w1") == 2
    assert collect_sorted_rows(warehouse.read(FACT_CLAIMS), "claim_id") == [
        ("NEW1",),
        ("NEW2",),
    ]


def test_restatement_rewrites_affected_partitions_and_drops_empty_ones(
    spark, warehouse
):
    def get_segments_by_partition():
        return {
            entry.part: entry.segment
            for entry in warehouse.history().live(MONTHLY_TOTALS)
        }

    claims = [
        {"claim_id": f"C{month}", "admit_date": date(2024, month, 9)}
        for month in (1, 2, 3)
    ]
    monthly_totals.initialize_monthly_totals(
        warehouse, make_source_df(spark, "claims", claims)
    )
    before = get_segments_by_partition()
    updates_df = make_source_df(
        spark, "claim_updates", [{"claim_id": "C1", "admit_date": date(2024, 2, 1)}]
    )
    assert collect_sorted_rows(
        monthly_totals.restate_monthly_totals(warehouse, updates_df)
    ) == [
        (date(2024, 1, 1), 1, 0, 38.0, 0.0, True),
        (date(2024, 2, 1), 1, 2, 38.0, 76.0, True),
        (date(2024, 3, 1), 1, 1, 38.0, 38.0, False),
    ]
    after = get_segments_by_partition()
    assert {month: after[month] == before[month] for month in after} == {
        "2024-02-01": False,
        "2024-03-01": True,
    }
    assert (
        monthly_totals.restate_monthly_totals(warehouse, updates_df)
        .filter("restated")
        .isEmpty()
    )
    assert get_segments_by_partition() == after


def test_upsert_preserves_surrogate_keys_and_ignores_replayed_and_stale_updates(
    spark, warehouse
):
    load_dimension(warehouse, make_feeds(spark, patients=[{}, {}]), DIM_PATIENTS)
    updates_df = make_source_df(
        spark, "patient_updates", [{"age": 80}, {"patient_id": "P2"}]
    )
    upserted_df = upsert_patients(warehouse, updates_df)
    assert collect_sorted_rows(
        upserted_df, "patient_key", "age_group", "change_kind"
    ) == [
        (1, "45-59", "unchanged"),
        (2, "75+", "updated"),
        (3, "45-59", "inserted"),
    ]
    history = warehouse.history()
    stale_update = {"update_id": 9, "updated_at": datetime(2023, 1, 1), "age": 20}
    upsert_patients(
        warehouse,
        updates_df.union(make_source_df(spark, "patient_updates", [stale_update])),
    )
    assert warehouse.history() == history


def test_store_coverage_history_is_idempotent(spark, warehouse):
    moved_at = datetime(2024, 1, 1, 8)
    returned_at = datetime(2024, 1, 1, 9)
    changes = [
        {"updated_at": returned_at},
        {"updated_at": moved_at, "state": "BB"},
        {"age": 51},
    ]
    sources = make_source_df(spark, "patients", [{}]), make_source_df(
        spark, "patient_updates", changes
    )
    assert [store_coverage_history(warehouse, *sources) for _ in range(2)] == [3, 3]
    assert collect_sorted_rows(warehouse.read(COVERAGE_HISTORY)) == [
        ("P1", 1, "Medicare", "AA", None, moved_at, False),
        ("P1", 2, "Medicare", "BB", moved_at, returned_at, False),
        ("P1", 3, "Medicare", "AA", returned_at, None, True),
    ]
