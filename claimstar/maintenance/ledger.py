"""A ledger of bookings and reversals that provides an audit trail of every payment change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from claimstar.operators.frames import drop_nulls
from claimstar.operators.numbering import add_range_bucket
from claimstar.operators.skew import apply_by_key_size
from claimstar.schemas import DOUBLE, LONG, STRING, TIMESTAMP, Table, columns
from claimstar.sources.feeds import read_source
from claimstar.warehouse.loads import truncate_and_load
from claimstar.warehouse.store import Warehouse

PAYMENT_LEDGER = Table(
    "payment_ledger",
    columns(
        claim_id=STRING,
        entry_no=LONG,
        entry_kind=STRING,
        posted_at=TIMESTAMP,
        provider_id=LONG,
        payer_type=STRING,
        amount=DOUBLE,
    ),
    required=("claim_id", "entry_no", "entry_kind", "posted_at", "amount"),
)

_BOOKING_TERMS_SQL = (
    "struct(provider_id, payer_type, coalesce(avg_payment, 0) + 0 AS amount)"
)
_ORDER_COLUMNS = ["updated_at", "arrival"]


def _build_version_log(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """Union submissions and updates. Submissions have null ``updated_at``, voids null ``terms``."""
    submission_rows = claims.selectExpr(
        "claim_id",
        "feed_pos AS arrival",
        "submitted_at AS posted_at",
        f"{_BOOKING_TERMS_SQL} AS terms",
    )
    update_rows = updates.selectExpr(
        "claim_id",
        "updated_at",
        "update_id AS arrival",
        "updated_at AS posted_at",
        f"IF(update_kind = 'void', NULL, {_BOOKING_TERMS_SQL}) AS terms",
    )
    return drop_nulls(
        update_rows.unionByName(submission_rows, allowMissingColumns=True), "claim_id"
    )


def payment_ledger(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """Build ledger entries from each claim's versions: submissions first, then updates.

    A version that changes the hospital, payer or payment reverses the open booking and posts a new
    one. A void posts only the reversal. A claim's amounts therefore sum to its latest payment. A
    redelivered update sorts next to the original, so it posts nothing.
    """
    return apply_by_key_size(
        _build_version_log(claims, updates),
        "claim_id",
        _build_entries,
        _build_entries_by_range,
    )


def _post_entries(versions: DataFrame, window: WindowSpec, offset: Column) -> DataFrame:
    """Explode versions into ledger entries. The ``open`` column must hold the previous booking."""
    prior_entries = F.sum("entries").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    entries_sql = "array(('reversal' AS kind, open AS terms), ('booking' AS kind, terms AS terms))"
    return (
        versions.filter("NOT open <=> terms")
        .withColumn("entries", _entry_count("open", "terms"))
        .withColumn("before", offset + coalesce(prior_entries, lit(0)))
        .selectExpr(
            "*",
            f"posexplode(filter({entries_sql}, own -> own.terms IS NOT NULL)) AS (place, entry)",
        )
        .selectExpr(
            "claim_id",
            "before + place + 1 AS entry_no",
            "entry.kind AS entry_kind",
            "posted_at",
            "entry.terms.provider_id",
            "entry.terms.payer_type",
            "IF(entry.kind = 'booking', entry.terms.amount, 0 - entry.terms.amount) AS amount",
        )
    )


def _entry_count(old_col: str, new_col: str) -> Column:
    return expr(
        f"IF({old_col} <=> {new_col}, 0, INT({old_col} IS NOT NULL) + INT({new_col} IS NOT NULL))"
    )


def _build_entries(versions: DataFrame) -> DataFrame:
    window = Window.partitionBy("claim_id").orderBy(*_ORDER_COLUMNS)
    return _post_entries(
        versions.withColumn("open", lag("terms").over(window)), window, lit(0)
    )


def _build_entries_by_range(versions: DataFrame) -> DataFrame:
    """Build entries for skewed claim ids, splitting their versions into ranges across tasks."""
    partition_cols = ["claim_id", "range"]
    window = Window.partitionBy(*partition_cols).orderBy(*_ORDER_COLUMNS)
    bucketed = add_range_bucket(
        versions.distinct(), ["claim_id", *_ORDER_COLUMNS], "range"
    ).withColumns(
        {"leads": row_number().over(window) == 1, "open": lag("terms").over(window)}
    )
    by_range = Window.partitionBy("claim_id").orderBy("range")
    entries_after_first = when(col("leads"), 0).otherwise(_entry_count("open", "terms"))
    entry_total = F.sum(col("inside") + _entry_count("carried", "first"))
    summaries = (
        bucketed.groupBy(*partition_cols)
        .agg(
            min_by("terms", struct(*_ORDER_COLUMNS)).alias("first"),
            max_by("terms", struct(*_ORDER_COLUMNS)).alias("last"),
            F.sum(entries_after_first).alias("inside"),
        )
        .withColumn("carried", lag("last").over(by_range))
        .withColumn(
            "earlier",
            entry_total.over(by_range.rowsBetween(Window.unboundedPreceding, -1)),
        )
    )
    joined = bucketed.join(summaries, partition_cols).withColumn(
        "open", expr("IF(leads, carried, open)")
    )
    return _post_entries(joined, window, coalesce("earlier", lit(0)))


def store_payment_ledger(
    warehouse: Warehouse, claims: DataFrame, updates: DataFrame
) -> int:
    """Rebuild the stored ledger from the full log, so that late updates are ordered correctly."""
    return truncate_and_load(warehouse, PAYMENT_LEDGER, payment_ledger(claims, updates))


def run_payment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the bookings and reversals derived from submissions, corrections and voids."""
    warehouse = Warehouse.scratch(spark)
    sources = (
        read_source(spark, data_dir, name) for name in ("claims", "claim_updates")
    )
    store_payment_ledger(warehouse, *sources)
    return warehouse.read(PAYMENT_LEDGER)
