"""Pure transformations that build four dimensions and one fact table from the four feeds.

Nothing is cleaned or deduplicated here. Every feed row becomes one star row, and a claim with no
matching dimension row gets a null foreign key. The checks and refresh jobs handle those cases.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from claimstar.functions.dates import calendar_attributes, date_key
from claimstar.functions.rules import age_band
from claimstar.operators.joins import (
    lookup_surrogate_key,
    flag_in_dimension,
    skew_safe_join,
)
from claimstar.operators.numbering import surrogate_key
from claimstar.operators.sizing import fits_broadcast
from claimstar.operators.skew import SkewProfile
from claimstar.runtime.scratch import materialize
from claimstar.schemas import (
    DIM_DATE,
    DIM_PATIENTS,
    FACT_CLAIMS,
    FEED_DIMENSIONS,
    FEED_BY_TABLE,
    FOREIGN_KEYS,
    NATURAL_KEY_BY_FEED,
    Table,
)
from claimstar.sources.feeds import Feeds, get_latest_feed_rows

_NATURAL_ID_BY_DIMENSION = {
    table: NATURAL_KEY_BY_FEED[FEED_BY_TABLE[table]] for table in FEED_DIMENSIONS
}


class Star:
    """The five star schema tables, stored or computed. Each is opened lazily on first use."""

    def __init__(self, open_table: Callable[[Table], DataFrame]):
        self.table = cache(open_table)

    @property
    def fact(self) -> DataFrame:
        return self.table(FACT_CLAIMS)

    def fact_totals(
        self, keys: Sequence[str], aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Aggregate the fact table into named counts and sums, by ``keys`` or at a finer grain."""
        return self.fact.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )

    def attributes(self, foreign_key: str, *columns: str) -> DataFrame:
        """Select columns from the referenced dimension, with its key aliased to ``foreign_key``."""
        dimension = FOREIGN_KEYS[foreign_key]
        return self.table(dimension).selectExpr(
            f"{dimension.key} AS {foreign_key}", *columns
        )

    def join(
        self, df: DataFrame, foreign_key: str, *columns: str, **aliases: str
    ) -> DataFrame:
        """Join dimension columns onto fact rows. ``aliases`` maps output names to source columns.

        This is an inner join, so rows with no matching dimension row are dropped.
        """
        dimension_df = self.attributes(foreign_key, *columns, *aliases.values())
        dimension_df = dimension_df.toDF(foreign_key, *columns, *aliases)
        return skew_safe_join(
            df, dimension_df, [foreign_key], "inner", "claim_key", self.fact
        )


class FeedStar(Star):
    """A star schema view of the raw feeds that uses natural keys instead of surrogate keys.

    Dimensions are deduplicated to the latest row per natural key, which is the row that claims
    reference, so claim reports match those on the stored star. Skipping surrogate key generation
    and lookups makes this the cheap way to report on feeds that were never loaded. If the claims
    have no ``claim_key`` column, their feed position is used.
    """

    def __init__(self, feeds: Feeds):
        super().__init__(self._open)
        self._feeds = feeds

    def attributes(self, foreign_key: str, *columns: str) -> DataFrame:
        dimension = FOREIGN_KEYS[foreign_key]
        if dimension is DIM_DATE:
            return super().attributes(foreign_key, *columns)
        feed = FEED_BY_TABLE[dimension]
        feed_df = _with_derived_columns(dimension, self._feeds[feed])
        natural_key = NATURAL_KEY_BY_FEED[feed]
        value_columns = [name for name in columns if name != natural_key] or [
            "feed_pos"
        ]
        latest_df = get_latest_feed_rows(feed_df, natural_key, *value_columns)
        return latest_df.selectExpr(f"{natural_key} AS {foreign_key}", *columns)

    def _open(self, table: Table) -> DataFrame:
        if table is DIM_DATE:
            return materialize(build_calendar(self._feeds.claims), "calendar")
        if table is not FACT_CLAIMS:
            return self.attributes(*table.schema.names)
        claims = self._feeds.claims
        key_columns = {
            dim.key: col(NATURAL_KEY_BY_FEED[FEED_BY_TABLE[dim]])
            for dim in FEED_DIMENSIONS
        }
        if table.key not in claims.columns:
            key_columns[table.key] = col("feed_pos")
        return claims.withColumns(key_columns | _date_keys()).selectExpr(
            *table.schema.names
        )


def _with_derived_columns(table: Table, df: DataFrame) -> DataFrame:
    return (
        df.withColumn("age_group", age_band(col("age")))
        if table is DIM_PATIENTS
        else df
    )


def _date_keys() -> dict[str, Column]:
    return {
        f"{column}_key": date_key(column) for column in ("admit_date", "discharge_date")
    }


def build_dimension(table: Table, feed_df: DataFrame) -> DataFrame:
    """Build the hospital, patient or diagnosis dimension, keying all rows 1 to N in feed order."""
    keyed_df = surrogate_key(feed_df, table.key)
    return _with_derived_columns(table, keyed_df).selectExpr(*table.schema.names)


def build_calendar(claims: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per distinct admission or discharge date."""
    dates_df = claims.select(
        explode(array("admit_date", "discharge_date")).alias("full_date")
    )
    return (
        dates_df.filter("full_date IS NOT NULL")
        .distinct()
        .withColumns(
            {"date_key": date_key("full_date")} | calendar_attributes("full_date")
        )
        .selectExpr(*DIM_DATE.schema.names)
    )


def _build_key_profile(claims: DataFrame) -> SkewProfile:
    return SkewProfile(claims, list(_NATURAL_ID_BY_DIMENSION.values()))


def _with_dimension_keys(
    df: DataFrame, tables: Sequence[Table], dimensions: Star, census: SkewProfile
) -> DataFrame:
    for table in tables:
        df = lookup_surrogate_key(
            df,
            dimensions.table(table),
            _NATURAL_ID_BY_DIMENSION[table],
            table.key,
            census=census,
        )
    return df


def _with_dates_and_lineage(keyed_df: DataFrame) -> DataFrame:
    unmatched_id = F.expr("CASE WHEN patient_key IS NULL THEN patient_id END")
    return keyed_df.withColumns(_date_keys() | {"unmatched_patient_id": unmatched_id})


def resolve_keys(
    claims: DataFrame, dimensions: Star, census: DataFrame | None = None
) -> DataFrame:
    """Add the fact table's five foreign keys to claim rows.

    Unmatched patient ids are kept in ``unmatched_patient_id`` so their keys can be backfilled.
    """
    skew_profile = _build_key_profile(claims if census is None else census)
    return _with_dates_and_lineage(
        _with_dimension_keys(claims, FEED_DIMENSIONS, dimensions, skew_profile)
    )


def resolve_provisional_keys(claims: DataFrame, dimensions: Star) -> DataFrame:
    """Like :func:`resolve_keys`, but use matched natural keys in place of surrogate keys.

    This yields the same null keys without having to shuffle valid claims.
    """
    skew_profile = _build_key_profile(claims)
    for table, natural_key in _NATURAL_ID_BY_DIMENSION.items():
        flagged_df = flag_in_dimension(
            claims, dimensions.table(table), natural_key, "_listed", census=skew_profile
        )
        claims = flagged_df.withColumn(
            table.key, F.expr(f"IF(_listed, {natural_key}, NULL)")
        )
        claims = claims.drop("_listed")
    return _with_dates_and_lineage(claims)


def build_fact(claims: DataFrame, dimensions: Star, after: int = 0) -> DataFrame:
    """Build the fact table with lineage, keying every claim row from ``after + 1`` in feed order.

    Full claim rows are shuffled only once, to assign surrogate keys. Dimensions too large to
    broadcast are joined to just the feed positions and natural keys, and the resolved foreign
    keys are joined back in that same shuffle.
    """
    broadcast_dims = []
    shuffle_dims = []
    skew_profile = _build_key_profile(claims)
    for table, natural_key in _NATURAL_ID_BY_DIMENSION.items():
        lookup_df = dimensions.table(table).select(natural_key, table.key)
        (broadcast_dims if fits_broadcast(lookup_df) else shuffle_dims).append(table)
    natural_keys_df = claims.select(
        "feed_pos", *map(_NATURAL_ID_BY_DIMENSION.get, shuffle_dims)
    )
    resolved_keys_df = (
        _with_dimension_keys(natural_keys_df, shuffle_dims, dimensions, skew_profile)
        if shuffle_dims
        else None
    )
    numbered_df = surrogate_key(
        claims, FACT_CLAIMS.key, after=after, annex=resolved_keys_df
    )
    keyed_df = _with_dimension_keys(
        numbered_df, broadcast_dims, dimensions, skew_profile
    )
    return FACT_CLAIMS.conform(_with_dates_and_lineage(keyed_df))


def build_draft_star(
    feeds: Feeds, key_resolver: Callable[[DataFrame, Star], DataFrame] = resolve_keys
) -> Star:
    """Build the star that a refresh would store, using feed positions as surrogate keys.

    Positions have gaps but the same uniqueness and order as the final keys, so the draft has the
    same rows, nulls, duplicates and orphans, and can be validated before keys are generated. For
    row and null counts, ``key_resolver`` can be the cheaper :func:`resolve_provisional_keys`.
    """

    def build_draft_table(table: Table) -> DataFrame:
        if table is DIM_DATE:
            return build_calendar(feeds.claims)
        df = feeds[FEED_BY_TABLE[table]].withColumn(table.key, col("feed_pos"))
        if table is FACT_CLAIMS:
            df = key_resolver(df, star)
        return _with_derived_columns(table, df).selectExpr(*table.schema.names)

    star = Star(build_draft_table)
    return star
