"""Tests for exactly-once stream processing, regardless of arrival order or point of failure."""

import random
import threading
from collections import defaultdict
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial
from itertools import cycle, product
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimstar.jobs import all_jobs, get_reference_sql
from claimstar.maintenance import claim_book
from claimstar.operators import joins
from claimstar.operators.membership import possibly_among
from claimstar.runtime.session import map_concurrently
from claimstar.schemas import DIM_DATE, FACT_CLAIMS, FEED_DIMENSIONS
from claimstar.sources.feeds import read_feeds
from claimstar.streaming import alerts, intake, totals
from claimstar.streaming.batches import (
    replayed,
    start_micro_batch_load,
    read_source_stream,
)
from claimstar.warehouse.loads import run_fact_claims, stage_dimensions
from claimstar.warehouse.store import Warehouse
from tests.support import (
    CLAIM_LINE,
    Stopped,
    assert_matches_sql,
    make_source_df,
    collect_sorted_rows,
    write_csv,
)

# Prefilters for stored rows by batch key: none, approximate (with false positives), and exact.
JOIN_PREFILTERS = [
    joins._skip_prefilter,
    partial(possibly_among, words=8),
    joins._semi_join_keys,
]


@contextmanager
def stopping(published):
    """Inject a failure into the next micro-batch, just before or after its load is published."""
    original_publish = Warehouse.publish

    def publish_with_failure(warehouse, load):
        if published:
            original_publish(warehouse, load)
        raise Stopped

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Warehouse, "publish", publish_with_failure)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            yield


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Land randomly ordered rows in three batches, failing and restarting on the first two."""

    def deliver_in_batches(start_query, *table_names):
        def run_query():
            streams = (
                read_source_stream(spark, str(tmp_path / name), name)
                for name in table_names
            )
            start_query(*streams).awaitTermination()

        for batch in range(3):
            for name in table_names:
                table = pq.read_table(f"{awkward_dir}/{name}.parquet")
                order = random.Random(0).sample(range(len(table)), len(table))
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(
                    table.take(order[batch::3]), tmp_path / name / f"{batch}.parquet"
                )
            if batch < 2:
                with stopping(published=bool(batch)):
                    run_query()
            run_query()

    return deliver_in_batches


@pytest.fixture
def feeds(spark, awkward_dir):
    return read_feeds(spark, awkward_dir)


@pytest.fixture
def check(awkward_dir):
    return lambda result, job: assert_matches_sql(
        result, get_reference_sql(all_jobs()[job]), awkward_dir
    )


def test_dedup(warehouse, deliver, check):
    deliver(lambda claims: intake.start_claim_dedup(warehouse, claims), "claims")
    check(warehouse.read(intake.SUBMISSIONS), "stream_claim_dedup")


def test_daily_intake(warehouse, feeds, deliver, check):
    deliver(
        lambda claims: totals.start_daily_intake(warehouse, claims, feeds["hospitals"]),
        "claims",
    )
    check(totals.daily_intake(warehouse), "stream_daily_intake")


def test_correction_match(warehouse, deliver, check):
    table_names = ("claims", "claim_updates")
    deliver(
        lambda *streams: alerts.start_correction_match(warehouse, *streams),
        *table_names,
    )
    check(warehouse.read(alerts.CORRECTION_MATCHES), "stream_correction_match")


def test_readmission_alerts(warehouse, deliver, check):
    deliver(lambda claims: alerts.start_readmission_alerts(warehouse, claims), "claims")
    check(warehouse.read(alerts.READMISSION_ALERTS), "stream_readmission_alerts")
    assert len(warehouse.history().live(alerts.READMISSION_ALERTS)) == 3


@pytest.mark.parametrize("first", range(3))
def test_results_are_independent_of_join_prefilter(
    spark, awkward_dir, check, monkeypatch, first
):
    job_names = [
        *(
            name
            for name in all_jobs()
            if name.startswith("stream_") and get_reference_sql(all_jobs()[name])
        ),
        "incremental_refresh",
        "repair_late_patients",
    ]
    # Each job runs in its own thread and cycles through the prefilters.
    prefilters = defaultdict(
        lambda: cycle(JOIN_PREFILTERS[first:] + JOIN_PREFILTERS[:first])
    )
    monkeypatch.setattr(
        joins, "_narrowing", lambda *_: next(prefilters[threading.get_ident()])
    )
    monkeypatch.setattr(claim_book, "_SOUGHT_IDS", 0)
    map_concurrently(
        spark, lambda name: check(all_jobs()[name](spark, awkward_dir), name), job_names
    )


def test_claim_for_other_patient_does_not_duplicate_existing_alert(
    spark, warehouse, monkeypatch
):
    readmission = {
        "claim_id": "C2",
        "admit_date": date(2024, 3, 9),
        "discharge_date": date(2024, 3, 9),
    }
    with warehouse.load() as load:
        alerts._stage_readmission_alerts(
            load, make_source_df(spark, "claims", [{}, readmission])
        )
    assert load.loaded_rows["readmission_alerts"] == 1
    for prefilters in product(JOIN_PREFILTERS, repeat=2):
        monkeypatch.setattr(joins, "_narrowing", Mock(side_effect=prefilters))
        load = warehouse.begin()
        alerts._stage_readmission_alerts(
            load, make_source_df(spark, "claims", [{"patient_id": "P2"}])
        )
        assert load.loaded_rows["readmission_alerts"] == 0


@pytest.mark.parametrize("order", [(0, 1, 2), (1, 0, 2)])
def test_frequent_patient_alerts_emitted_once_with_high_cardinality_batch(
    spark, warehouse, order
):
    def make_claim(patient_id, day_offset):
        stay_date = date(2022, 1, 1) + timedelta(day_offset)
        dates = {"admit_date": stay_date, "discharge_date": stay_date}
        return {
            "claim_id": f"{patient_id}-{day_offset}",
            "patient_id": patient_id,
        } | dates

    batches = [
        [
            make_claim(f"F{n}", 3 * n + 2 * visit)
            for n in range(300)
            for visit in range(30)
        ],
        [make_claim(f"W{n}", n % 1000) for n in range(13_000)],
        [make_claim("P1", 0)],
    ]
    for batch_index in order:
        with warehouse.load() as load:
            alerts._stage_readmission_alerts(
                load, make_source_df(spark, "claims", batches[batch_index])
            )
    alerts_df = warehouse.read(alerts.READMISSION_ALERTS)
    assert alerts_df.count() == alerts_df.distinct().count() == 99_000


def assert_facts_equal_ignoring_key_order(streamed_df, batch_df):
    common_columns = [
        name for name in batch_df.columns[1:] if name in streamed_df.columns
    ]
    assert collect_sorted_rows(streamed_df, *common_columns) == collect_sorted_rows(
        batch_df, *common_columns
    )
    assert collect_sorted_rows(streamed_df, "claim_key") == collect_sorted_rows(
        batch_df, "claim_key"
    )


def test_fact_load(spark, warehouse, feeds, awkward_dir, deliver, check):
    with warehouse.load() as load:
        stage_dimensions(load, feeds, *FEED_DIMENSIONS)
    deliver(lambda claims: intake.start_fact_load(warehouse, claims), "claims")
    fact = warehouse.namespace.table(FACT_CLAIMS)
    assert_facts_equal_ignoring_key_order(fact, run_fact_claims(spark, awkward_dir))
    check(warehouse.read(DIM_DATE), "dim_date")


def test_backfill_streams_all_claims_into_fact_table(spark, small_dir):
    streamed_df = intake.run_stream_fact_load(spark, small_dir)
    assert_facts_equal_ignoring_key_order(
        streamed_df, run_fact_claims(spark, small_dir)
    )
    assert collect_sorted_rows(streamed_df, "feed_pos") == collect_sorted_rows(
        read_feeds(spark, small_dir).claims, "feed_pos"
    )


@pytest.mark.parametrize("files", [1, 6])
def test_replay_streams_full_table_in_micro_batches(
    spark, warehouse, feeds, tmp_path, files
):
    feeds.claims.repartition(files).write.parquet(str(tmp_path / "claims.parquet"))
    batch_sizes = []
    with replayed(spark, str(tmp_path), "claims") as stream:
        query = start_micro_batch_load(
            stream, warehouse, "count", lambda _, df: batch_sizes.append(df.count())
        )
        query.awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, feeds.claims.count())


def test_csv_landing_ingests_each_file_exactly_once(spark, warehouse, tmp_path):
    def run_query():
        lines = intake.read_csv_stream(spark, str(tmp_path))
        intake.start_csv_landing(warehouse, lines).awaitTermination()

    # The files are synthetic, and some lines are deliberately malformed.
    fractional_cent_line = CLAIM_LINE.replace("38.00", "1.005")
    write_csv(tmp_path / "a.csv", "claims", [CLAIM_LINE, fractional_cent_line, "cut"])
    with stopping(published=True):
        run_query()
    write_csv(tmp_path / "b.csv", "claims", [])
    write_csv(tmp_path / "c.csv", "patients", [CLAIM_LINE])
    with stopping(published=False):
        run_query()
    run_query()

    assert collect_sorted_rows(warehouse.read(intake.LANDED_FILES)) == [
        ("a.csv", True, 2, 1, 39.01),
        ("b.csv", True, 0, 0, 0.0),
        ("c.csv", False, 0, 1, 0.0),
    ]
    assert collect_sorted_rows(warehouse.read(intake.LANDED_CLAIMS), "avg_payment") == [
        (1.005,),
        (38.0,),
    ]
    assert collect_sorted_rows(warehouse.read(intake.LANDED_REJECTS)) == [
        ("a.csv", "bad_shape", "cut"),
        ("c.csv", "bad_header", CLAIM_LINE),
    ]
