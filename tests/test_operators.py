"""Test DataFrame operators against brute-force results on small inputs with hot keys and extreme values."""

import math
import random
import re
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from claimstar.operators.frames import create_local_dataframe
from claimstar.operators.joins import (
    fan_out_join,
    lookup_surrogate_key,
    flag_in_dimension,
    prefilter_by_keys,
    skew_safe_join,
)
from claimstar.operators.latest import earliest, latest
from claimstar.operators.membership import possibly_among
from claimstar.operators.numbering import (
    add_range_bucket,
    surrogate_key,
    add_prefix_sum,
    add_sort_position,
)
from claimstar.operators.ranking import exact_quantiles, top_n_per_group
from claimstar.operators.sizing import repartition_if_small
from claimstar.operators.skew import SALT_COLUMN, HotKeys, apply_by_key_size
from claimstar.operators.temporal import as_of_join
from claimstar.schemas import LONG, STRING, columns
from tests.support import get_physical_plan, collect_sorted_rows, session_settings

KEYED_SCHEMA = columns(feed_pos=LONG, key=LONG)


def make_skewed_rows(count=600):
    """Return rows in which about a third have key 0 and a third have a null key."""
    return [(n, (0, None, n % 50)[n % 3]) for n in range(count)]


def make_sparse_positions():
    rng = random.Random(1)
    boundary_values = {
        sign * 2**bits + offset
        for bits in range(63)
        for sign in (1, -1)
        for offset in (-1, 0, 1)
    }
    random_values = {
        rng.randrange(-(2**bits), 2**bits) for bits in (4, 17, 41, 63) * 60
    }
    return sorted(boundary_values | random_values | {-(2**63), 2**63 - 1})


@pytest.mark.parametrize("partitions", [1, 11])
def test_surrogate_keys_are_consecutive_for_sparse_positions(
    spark, as_if_huge, partitions
):
    positions = make_sparse_positions()
    df = create_local_dataframe(
        spark, [(p, 0) for p in positions], KEYED_SCHEMA
    ).repartition(partitions)
    keyed_df = surrogate_key(df, "id", after=10)
    assert collect_sorted_rows(keyed_df, "id", "feed_pos") == list(
        enumerate(positions, start=11)
    )


def test_prefix_sum_excludes_current_row(spark):
    rows = [(position, position % 7 - 2) for position in make_sparse_positions()]
    totals_df = add_prefix_sum(
        create_local_dataframe(spark, rows, KEYED_SCHEMA),
        col("feed_pos"),
        col("key"),
        "sum",
    )
    expected_sums = accumulate((weight for _, weight in rows), initial=0)
    assert collect_sorted_rows(totals_df) == [
        (*row, total) for row, total in zip(rows, expected_sums)
    ]


def test_surrogate_key_joins_extra_columns_despite_duplicate_positions(
    spark, as_if_huge
):
    rows = [(p, p % 5 or None) for p in make_sparse_positions()] + [
        (1, 1),
        (1, 3),
        (1, None),
    ]
    df = create_local_dataframe(spark, rows, KEYED_SCHEMA)
    keyed_df = surrogate_key(df, "id", annex=df.selectExpr("*", "key * 10 AS found"))
    assert collect_sorted_rows(keyed_df.drop("id")) == collect_sorted_rows(
        df.selectExpr("*", "key * 10")
    )
    assert collect_sorted_rows(keyed_df, "id", "feed_pos") == list(
        enumerate(sorted(p for p, _ in rows), 1)
    )


def test_surrogate_keys_follow_custom_sort_order(spark):
    df = create_local_dataframe(
        spark, [("Z1",), ("A1",), ("M1",)], columns(code=STRING)
    ).repartition(3)
    keyed_df = surrogate_key(
        add_sort_position(df, [desc("code")], "place"), "id", "place"
    )
    assert collect_sorted_rows(keyed_df, "id", "code") == [
        (1, "Z1"),
        (2, "M1"),
        (3, "A1"),
    ]


@pytest.mark.parametrize(("kind", "value"), [(LONG, 5), (STRING, "five")])
def test_latest_and_earliest_preserve_nulls_in_selected_row(spark, kind, value):
    schema = columns(KEYED_SCHEMA, value=kind)
    df = create_local_dataframe(
        spark, [(1, 1, value), (2, 1, None), (3, None, value)], schema
    )
    assert collect_sorted_rows(latest(df, ["key"], ["feed_pos"], ["value"])) == [
        (1, None),
        (None, value),
    ]
    assert collect_sorted_rows(earliest(df, ["key"], ["feed_pos"], ["value"])) == [
        (1, value),
        (None, value),
    ]


def test_salting_targets_only_hot_keys_and_distributes_them_evenly(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    df = spark.range(300_000).selectExpr("id", key_expr)
    hot_keys = HotKeys.find(df, ["key"])
    group_counts_df = hot_keys.scatter(df, "id").groupBy("key", SALT_COLUMN).count()
    assert len(hot_keys.salts) == 2
    assert group_counts_df.agg(F.max("count")).first()[0] < 8000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    left_df = create_local_dataframe(spark, make_skewed_rows(), KEYED_SCHEMA)
    right_df = create_local_dataframe(
        spark, [(0, 1), (0, 2), (5, 3), (None, 4)], columns(key=LONG, value=LONG)
    )
    joined_df = skew_safe_join(
        left_df, right_df.withColumn("key", col("key").cast("int")), ["key"], how
    )
    assert SALT_COLUMN in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


def test_join_broadcasts_only_tables_within_size_threshold(spark):
    df = spark.range(10**7).selectExpr("id AS feed_pos", "id AS key")
    small_df, large_df = (spark.range(size).toDF("key") for size in (10, 10**9))
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_safe_join(df, small_df, ["key"])
    )
    assert "Broadcast" not in get_physical_plan(skew_safe_join(df, large_df, ["key"]))
    assert prefilter_by_keys(df, large_df, ["key"]) is df


def test_prefilter_avoids_shuffle_when_batch_is_too_large_to_broadcast(spark):
    history_df = spark.range(1_000_000).selectExpr("id AS key")
    batch_df = spark.range(0, 1_000_000, 50).selectExpr("INT(id) AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        filtered_df = prefilter_by_keys(history_df, batch_df, ["key"])
        assert re.search(
            "BroadcastHashJoin.*_word.*LeftSemi", get_physical_plan(filtered_df)
        )
        matched_keys = {key for (key,) in filtered_df.collect()}
    assert matched_keys >= set(range(0, 1_000_000, 50))
    assert len(matched_keys) < 20_100


@pytest.mark.parametrize(("words", "most_strays"), [(1, 4000), (256, 80)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_strays
):
    schema = columns(name=STRING, number=LONG)
    rows = [((None, "", "é", "a", "A")[n % 5], n // 5 - 500) for n in range(5000)]
    sampled_keys = random.Random(5).sample(rows, 1000)
    keys_df = create_local_dataframe(spark, sampled_keys * 2, schema)
    matched_rows = collect_sorted_rows(
        possibly_among(create_local_dataframe(spark, rows, schema), keys_df, words)
    )
    assert set(sampled_keys) <= set(matched_rows)
    assert (
        len(set(matched_rows)) == len(matched_rows) <= len(sampled_keys) + most_strays
    )


def test_repartitions_only_tables_with_fewer_splits_than_cores(spark):
    tiny_df = spark.range(10)
    huge_df = spark.range(10**12)
    assert repartition_if_small(tiny_df, "id") is tiny_df
    assert repartition_if_small(huge_df, "id") is huge_df
    repartitioned_df = repartition_if_small(spark.range(600_000, numPartitions=1), "id")
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )


def test_skew_safe_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_safe_join(spark.range(1), spark.range(1), ["id"], "full")


def test_lookup_uses_latest_duplicate_and_keeps_unmatched_rows(spark):
    dimension_df = create_local_dataframe(
        spark, [(1, 7), (2, 8), (3, 7), (4, None)], columns(id=LONG, key=LONG)
    )
    df = create_local_dataframe(spark, [(1, 7), (2, 9), (3, None)], KEYED_SCHEMA)
    result_df = lookup_surrogate_key(df, dimension_df, "key", "id")
    assert collect_sorted_rows(result_df, "feed_pos", "id") == [
        (1, 3),
        (2, None),
        (3, None),
    ]


def test_lookup_prefilters_large_dimension_for_small_batch(spark):
    dimension_df = spark.range(3_000_000).selectExpr("id", "id DIV 2 AS key")
    result_df = lookup_surrogate_key(
        create_local_dataframe(spark, [(1, 7), (2, None)], KEYED_SCHEMA),
        dimension_df,
        "key",
        "id",
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(result_df))
    assert collect_sorted_rows(result_df, "feed_pos", "id") == [(1, 15), (2, None)]


@pytest.mark.parametrize(
    ("limit", "filtered"), [("10m", False), ("1k", True), ("-1", False)]
)
def test_flag_in_dimension_result_is_independent_of_broadcast_threshold(
    spark, limit, filtered
):
    df = spark.range(6000).selectExpr("id AS feed_pos", "nullif(id DIV 2, 7) AS key")
    dimension_df = spark.range(4000).selectExpr("nullif(id DIV 2, 9) AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        flagged_df = flag_in_dimension(df, dimension_df, "key", "listed")
        assert ("_word" in get_physical_plan(flagged_df)) == filtered
        assert collect_sorted_rows(flagged_df, "feed_pos", "listed") == [
            (n, n < 4000 and n // 2 not in (7, 9)) for n in range(6000)
        ]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force(spark, as_if_huge, forward):
    rows = [
        (n, key, None if n % 17 == 0 else n % 23) for n, key in make_skewed_rows(200)
    ]
    events = [
        (key, time, tiebreaker)
        for key in (0, 2, None)
        for time in (3, 19)
        for tiebreaker in (1, 2)
    ]
    joined_df = as_of_join(
        create_local_dataframe(spark, rows, columns(KEYED_SCHEMA, at=LONG)),
        create_local_dataframe(spark, events, columns(key=LONG, time=LONG, tie=LONG)),
        "key",
        col("at"),
        ["time", "tie"],
        "feed_pos",
        forward,
    )

    def find_nearest_event(key, as_of):
        candidates = [
            event[1:]
            for event in events
            if None not in (key, as_of) and event[0] == key
        ]
        if forward:
            return min(
                (event for event in candidates if event[0] >= as_of), default=None
            )
        return max((event for event in candidates if event[0] <= as_of), default=None)

    assert collect_sorted_rows(joined_df, "feed_pos", "match") == [
        (n, find_nearest_event(key, as_of)) for n, key, as_of in rows
    ]


def test_apply_by_key_size_routes_each_row_to_exactly_one_path(spark, as_if_huge):
    def make_path_tagger(path):
        return lambda df: df.withColumn("path", lit(path))

    rows = make_skewed_rows()
    tagged_df = apply_by_key_size(
        create_local_dataframe(spark, rows, KEYED_SCHEMA),
        "key",
        make_path_tagger("usual"),
        make_path_tagger("hot"),
    )
    assert collect_sorted_rows(tagged_df) == [
        (n, key, "usual" if key else "hot") for n, key in rows
    ]


def test_top_n_per_group_matches_full_sort(spark):
    rows = make_skewed_rows()
    top_df = top_n_per_group(
        create_local_dataframe(spark, rows, KEYED_SCHEMA),
        ["key"],
        [desc("feed_pos")],
        3,
        "rank",
        "feed_pos",
    )
    ranked_rows = [
        (n, key, sum(m >= n for m, other_key in rows if other_key == key))
        for n, key in rows
    ]
    assert collect_sorted_rows(top_df) == [row for row in ranked_rows if row[2] <= 3]


def test_exact_quantiles_match_full_sort(spark):
    rng = random.Random(2)
    groups = {
        1: [5],
        2: [7] * 40 + [-7] * 40,
        3: [rng.randrange(10**6, 10**6 + 300) for _ in range(501)],
        4: make_sparse_positions(),
    }
    quantiles = {"low": Fraction(1, 4), "median": Fraction(1, 2), "top": Fraction(1)}
    df = create_local_dataframe(
        spark,
        [(v, key) for key, values in groups.items() for v in values],
        KEYED_SCHEMA,
    )
    assert collect_sorted_rows(
        exact_quantiles(df, ["key"], "feed_pos", quantiles, "feed_pos")
    ) == [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in groups.items()
    ]


@pytest.mark.parametrize("left, right", [(1000, 1000), (2, 3000), (3000, 2)])
def test_fan_out_join_balances_partitions_with_hot_key_on_either_side(
    spark, left, right
):
    left_df = spark.range(left).selectExpr("id DIV 9999 AS key", "id AS a")
    right_df = spark.range(right).selectExpr("id DIV 9999 AS key", "id AS b")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = fan_out_join(left_df, right_df, ["key"], "a")
        partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
            F.count("*"), F.sum(expr("a * b"))
        )
        _, counts, products = zip(*partition_stats_df.collect())
    assert (sum(counts), sum(products)) == (
        left * right,
        sum(range(left)) * sum(range(right)),
    )
    assert max(counts) < 0.4 * left * right


def test_range_buckets_are_ordered_and_bounded_in_size_for_single_key(
    spark, as_if_huge
):
    bucketed_df = add_range_bucket(
        spark.range(50).selectExpr("0 AS key", "-id AS at"), ["key", "at"], "range"
    )
    buckets = [bucket for _, bucket in collect_sorted_rows(bucketed_df, "at", "range")]
    assert buckets == sorted(buckets) and max(map(buckets.count, buckets)) == 4
