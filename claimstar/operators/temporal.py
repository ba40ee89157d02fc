"""As-of joins and interval overlap checks, using one sort per key instead of comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    last,
    lead,
    lit,
    struct,
)

from claimstar.operators.frames import drop_nulls
from claimstar.operators.latest import earliest, latest
from claimstar.operators.skew import SALT_COLUMN, HotKeys, apply_by_key_size


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    at: Column,
    event_order: Sequence[str],
    spread_by: Column | str,
    forward: bool = False,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add a ``match`` struct with the key's latest event at or before ``at``, or null if none.

    With ``forward``, match the earliest event at or after ``at`` instead. The first column of
    ``event_order`` is a coarse time, such as a date, to compare with ``at``; the rest break ties.

    Rows and events are sorted together and scanned in one pass. For hot keys, the rows are salted,
    and the events are deduplicated to one per time value and replicated to every salt.
    """
    time_col, *tiebreakers = event_order
    payload = struct(*(name for name in events.columns if name != key))
    probes = rows.withColumns({"_time": at, "_is_probe": lit(True)})
    candidates = drop_nulls(events, key, time_col).select(
        key,
        col(time_col).alias("_time"),
        struct(*tiebreakers).alias("_tie"),
        payload.alias("match"),
    )
    if census is None:
        census = rows.select(key).union(events.select(key))
    partition_cols = [key]
    if hot_keys := HotKeys.find(census, [key]):
        regular_events, hot_events = hot_keys.split(candidates)
        deduped = (earliest if forward else latest)(
            hot_events, [key, "_time"], ["_tie"], ["match"]
        )
        candidates = hot_keys.replicate(
            regular_events.unionByName(deduped, allowMissingColumns=True)
        )
        probes = hot_keys.scatter(probes, spread_by)
        partition_cols = [key, SALT_COLUMN]

    # Rows with a null time sort before every event, so they never match.
    sort_order = desc_nulls_first if forward else asc_nulls_first
    fill_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(sort_order("_time"), asc_nulls_first("_is_probe"), sort_order("_tie"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        probes.unionByName(candidates, allowMissingColumns=True)
        .withColumn("match", last("match", ignorenulls=True).over(fill_window))
        .filter("_is_probe")
        .select(*rows.columns, "match")
    )


def prune_isolated_intervals(
    rows: DataFrame,
    key: str,
    start: Column,
    end: Column,
    census: DataFrame | None = None,
) -> DataFrame:
    """Return a superset of the rows whose closed interval overlaps another with the same key.

    Most intervals have no overlap, so this greatly reduces the input to a pairwise search. Rows
    with hot keys are always kept.
    """
    window = Window.partitionBy(key).orderBy("_start")
    max_prior_end = F.max("_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (col("_start") <= max_prior_end) | (
        lead("_start").over(window) <= col("_end")
    )

    def filter_overlapping(regular_rows: DataFrame) -> DataFrame:
        intervals = regular_rows.withColumns({"_start": start, "_end": end})
        return (
            intervals.withColumn("_meets", has_overlap)
            .filter("_meets")
            .select(*rows.columns)
        )

    return apply_by_key_size(
        rows, key, filter_overlapping, lambda hot_rows: hot_rows, census
    )
