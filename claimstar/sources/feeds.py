"""Access raw feeds and update logs, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from claimstar.operators.frames import drop_nulls
from claimstar.operators.latest import latest
from claimstar.schemas import FEED_SCHEMAS, NATURAL_KEY_BY_FEED, SOURCE_SCHEMAS
from claimstar.sources.exports import export

# The latest update to a record wins, with ties broken by arrival order.
UPDATE_ORDER = ("updated_at", "update_id")


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(data_dir, name))


def get_latest_feed_rows(
    feed_df: DataFrame, natural_key: str, *value_cols: str
) -> DataFrame:
    """Return ``value_cols`` from the last row in feed order for each non-null natural key."""
    return latest(
        drop_nulls(feed_df, natural_key), [natural_key], ["feed_pos"], value_cols
    )


def current_claims(claims: DataFrame, *value_cols: str) -> DataFrame:
    """Return ``value_cols`` from each claim's latest submission, so a resent claim counts once."""
    return deduplicate_claims(latest, claims, ["feed_pos"], value_cols)


def deduplicate_claims(
    dedup_fn: Callable[..., DataFrame],
    claims: DataFrame,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    *extra_exprs: Column,
) -> DataFrame:
    """Keep one row per non-null claim id, selected by ``dedup_fn`` (``latest`` or ``earliest``).

    Claim ids share long prefixes, so their hash leads the key to let the sort compare numbers.
    """
    hashed = drop_nulls(claims, "claim_id").withColumn("_hash", xxhash64("claim_id"))
    return dedup_fn(
        hashed, ["_hash", "claim_id"], order_cols, value_cols, *extra_exprs
    ).drop("_hash")


class Feeds:
    """Lazily loaded DataFrames for the four feeds, each with a ``feed_pos`` column."""

    def __init__(self, read_feed: Callable[[str], DataFrame]):
        self._open = cache(read_feed)

    @classmethod
    def of(cls, **frames: DataFrame) -> Feeds:
        return cls(frames.__getitem__)

    def replacing(self, **overrides: DataFrame) -> Feeds:
        """Return a copy with the named feeds replaced by the given DataFrames."""
        return Feeds(lambda name: overrides[name] if name in overrides else self[name])

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    @property
    def claims(self) -> DataFrame:
        return self["claims"]

    def current(self, name: str, *value_cols: str) -> DataFrame:
        """Return the natural key and ``value_cols`` from the named feed's latest row per key."""
        return get_latest_feed_rows(self[name], NATURAL_KEY_BY_FEED[name], *value_cols)


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(partial(read_source, spark, data_dir))


def write_feeds(feeds: Feeds, data_dir: str, submitted_at: datetime) -> None:
    """Write the feeds to ``data_dir``, adding ``submitted_at`` to claims if the column is absent."""
    if "submitted_at" not in feeds.claims.columns:
        timestamp = lit(submitted_at.isoformat()).cast("timestamp_ntz")
        feeds = feeds.replacing(
            claims=feeds.claims.withColumn("submitted_at", timestamp)
        )
    for name in FEED_SCHEMAS:
        df = feeds[name].select(*SOURCE_SCHEMAS[name].names)
        export(df, source_path(data_dir, name), "parquet")
