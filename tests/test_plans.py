"""Properties of the physical plans that keep jobs cheap on large tables."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from claimstar.jobs import all_jobs
from claimstar.maintenance import claim_book
from claimstar.operators import skew
from claimstar.operators.skew import HotKeys
from claimstar.plans.reports import measures, standard
from claimstar.plans.utilization import timelines
from claimstar.sources.feeds import read_feeds
from claimstar.warehouse.checks import required_column_check
from claimstar.warehouse.ingest import stage_delivery
from claimstar.warehouse.loads import stage_dimensions
from claimstar.warehouse.star import FeedStar, Star, build_fact
from claimstar.warehouse.store import Load
from tests.support import (
    make_source_df,
    get_physical_plan,
    session_settings,
    get_shuffled_columns,
)

# Jobs that run as a single query plan, mapped to the claim columns each one needs.
CLAIM_COLUMNS = {
    "payments_by_state": {"provider_id", "avg_payment"},
    "top_hospitals": {"provider_id", "avg_payment"},
    "readmission_summary": {"diagnosis_code", "readmission_flag"},
    "age_insurance_profile": {"patient_id", "length_of_stay", "avg_payment"},
    "payer_summary": {"payer_type", "avg_payment"},
    "monthly_trend": {"admit_date", "avg_payment"},
    "surrogate_key": {"feed_pos", "claim_id"},
    "approx_heavy_billers": {"provider_id", "diagnosis_code"},
    "stay_against_typical": {"provider_id", "diagnosis_code", "length_of_stay"},
}


@pytest.fixture
def plan(spark, small_dir):
    """Yield a function that returns a job's physical plan with auto-broadcast disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield lambda name: get_physical_plan(all_jobs()[name](spark, small_dir))


@pytest.mark.parametrize("name", CLAIM_COLUMNS)
def test_job_prunes_columns_and_runs_in_parallel_in_jvm(plan, name):
    plan_text = plan(name)
    read_schemas = re.findall(r"claims\.parquet.*ReadSchema: struct<(.*)>", plan_text)
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == CLAIM_COLUMNS[name]
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan_text)


def test_report_aggregates_claims_before_shuffle_and_join(plan):
    claims_side, hospitals_side = plan("payments_by_state").split("claims.parquet")
    operators = re.findall("Join|Exchange|HashAggregate", claims_side)
    assert operators[-4:] == ["Join", "HashAggregate", "Exchange", "HashAggregate"]
    assert hospitals_side.count("Exchange") == 1


def test_reports_reuse_rollup_only_when_it_covers_their_query(spark, awkward_dir):
    star = FeedStar(read_feeds(spark, awkward_dir))
    rollups = {
        ("hospital_key", "payer_type"): [
            measures.claim_count(),
            measures.mean_payment(),
        ]
    }
    pre_aggregated = measures.PreAggregatedStar(star, rollups)
    for report, reads_claims in {
        standard.payments_by_state: False,
        standard.top_hospitals: False,
        standard.efficient_hospitals: True,
        standard.benchmark_by_state: True,
    }.items():
        files = report(pre_aggregated).inputFiles()
        assert any(file.endswith("claims.parquet") for file in files) == reads_claims
        assert report(pre_aggregated).collect() == report(star).collect()


def test_row_counts_skip_key_lookups(plan):
    assert "Join" not in plan("table_row_counts")


@pytest.mark.parametrize("name", ["required_column_check", "key_integrity_check"])
def test_feed_checks_count_ids_without_joins(plan, name):
    assert "Join" not in plan(name)


def test_fact_load_detects_hot_keys_once(plan, monkeypatch):
    find_each_spy = Mock(side_effect=HotKeys.find_each)
    monkeypatch.setattr(HotKeys, "find_each", find_each_spy)
    plan("fact_claims")
    assert find_each_spy.call_count == 1


def test_fact_load_shuffles_full_claim_rows_once(
    spark, as_if_huge, warehouse, awkward_dir
):
    feeds = read_feeds(spark, awkward_dir)
    load = warehouse.begin()
    stage_dimensions(load, feeds)
    shuffles = get_shuffled_columns(build_fact(feeds.claims, Star(load.read)))
    assert sum("claim_id" in columns for columns in shuffles) == 1


def test_staged_tables_and_result_do_not_revalidate_csv(
    plan, warehouse, small_dir, monkeypatch
):
    replace_all_mock = Mock()
    monkeypatch.setattr(Load, "replace_all", replace_all_mock)
    result_df = stage_delivery(warehouse.begin(), small_dir)
    for df in (result_df, *replace_all_mock.call_args.args[0].values()):
        assert not re.search("RLIKE|Join", get_physical_plan(df))


def test_small_batch_ids_are_pushed_down_to_claims_scan(spark, warehouse, small_dir):
    claim_book.merge_claim_updates(warehouse, read_feeds(spark, small_dir).claims, [])
    stored_df = warehouse.read(claim_book.CURRENT_CLAIMS.claims)
    pruned_df = claim_book._prune_by_claim_ids(
        stored_df, make_source_df(spark, "claim_updates", [{}])
    )
    assert "EqualTo(claim_id,C1)" in get_physical_plan(pruned_df)
    ids = [row.claim_id for row in stored_df.collect()]
    assert ids == sorted(ids)


def test_top_n_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan("efficient_hospitals")


def test_sample_applies_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit.*30, Partial", plan("audit_sample"))


@pytest.mark.parametrize("name", ["episodes_of_care", "prior_year_utilization"])
def test_timeline_shuffles_once_by_claim_and_once_by_patient(plan, name):
    assert plan(name).count("Exchange") == 2


@pytest.mark.parametrize(
    "timeline", [timelines.episodes_of_care, timelines.prior_utilization]
)
@pytest.mark.parametrize("count", [20_000, 60_000])
def test_timeline_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, timeline, count
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2000, raising=False)
    ids = spark.range(count).selectExpr(
        "id AS feed_pos", "'C' || id AS claim_id", "'P' || id AS patient_id"
    )
    claims = ids.crossJoin(make_source_df(spark, "claims", [{}]).drop(*ids.columns))
    result = timeline(claims).withColumn("task", spark_partition_id()).toArrow()
    partition_sizes = result["task"].value_counts().field("counts").to_pylist()
    assert sum(partition_sizes) == count
    assert max(partition_sizes) < 4000
