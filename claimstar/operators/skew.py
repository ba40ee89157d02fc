"""Detect and salt hot keys, which have too many rows for one task.

Sampling only determines how rows are partitioned. Every row is still processed, so results never
depend on the sample.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from claimstar.operators.frames import create_local_dataframe
from claimstar.schemas import LONG, columns

SALT_COLUMN = "_salt"
ROWS_PER_SALT = 4000
ROWS_PER_TASK = 250_000

# Limits on the keys collected and broadcast, and on the replication of a join's other side.
# Any key outside the top 10,000 accounts for less than 0.01% of all rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 16_384
_SAMPLES_PER_SALT = 16


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of the columns ``on``, stored as a salt count per key hash.

    ``table_rows`` is the estimated row count of the source table, or 0 for a very small table.
    """

    on: dict[str, str]
    salts: dict[int, int]
    table_rows: int

    @classmethod
    def find(
        cls, rows: DataFrame, on: Sequence[str], rows_per_salt: float = math.inf
    ) -> HotKeys:
        """Estimate from a sample which keys have enough rows to need at least two salts.

        Each salt covers the smaller of ``ROWS_PER_SALT`` and ``rows_per_salt`` rows.
        """
        return cls.find_each(rows, [on], rows_per_salt)[0]

    @classmethod
    def find_each(
        cls,
        rows: DataFrame,
        keys: Sequence[Sequence[str]],
        rows_per_salt: float = math.inf,
    ) -> list[HotKeys]:
        """Like :meth:`find`, but profile several keys in a single pass over the table."""
        rows_per_salt = min(rows_per_salt, ROWS_PER_SALT)
        fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
        # Append a constant dummy key so that the same aggregation estimates the total row count.
        hashes = array(*(xxhash64(*on) for on in keys), lit(0))
        top_keys = (
            rows.select(*dict.fromkeys(name for on in keys for name in on))
            .sample(fraction, seed=0)
            .select(posexplode(hashes).alias("key", "hash"))
            .groupBy("key", "hash")
            .agg(floor(F.count("*") / (fraction * rows_per_salt)).alias("salts"))
            .filter("salts > 1")
            .orderBy(desc("salts"))
            .limit(MAX_HOT_KEYS + 1)
        )
        salt_counts, table_rows = [{} for _ in keys], 0
        for key_index, key_hash, num_salts in top_keys.collect():
            if key_index == len(keys):
                table_rows = round(num_salts * rows_per_salt)
            else:
                salt_counts[key_index][key_hash] = min(num_salts, MAX_SALTS)
        return [
            cls(dict(rows.select(*on).dtypes), salts, table_rows)
            for on, salts in zip(keys, salt_counts)
        ]

    def __bool__(self) -> bool:
        return bool(self.salts)

    def heaviest(self, count: int) -> HotKeys:
        return HotKeys(
            self.on, dict(Counter(self.salts).most_common(count)), self.table_rows
        )

    def scatter(self, rows: DataFrame, spread_by: Column | str) -> DataFrame:
        """Assign each hot-key row one of its key's salts; other rows get salt 0.

        The salt is a hash of ``spread_by``, so partitioning is deterministic across task retries.
        """
        salt = pmod(xxhash64(spread_by), coalesce("_salts", lit(1)))
        return self._matched(rows, "left").withColumn(SALT_COLUMN, salt).drop("_salts")

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot-key row across all of its key's salts; other rows get salt 0."""
        all_salts = explode(expr("sequence(0, coalesce(_salts, 1) - 1)"))
        return (
            self._matched(rows, "left")
            .withColumn(SALT_COLUMN, all_salts)
            .drop("_salts")
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with regular keys and those with hot keys, in that order."""
        return self._matched(rows, "left_anti"), self._matched(rows, "left_semi")

    def _matched(self, rows: DataFrame, how: str) -> DataFrame:
        salt_counts = create_local_dataframe(
            rows.sparkSession, self.salts.items(), columns(_key_hash=LONG, _salts=LONG)
        )
        key_hash = xxhash64(*(col(name).cast(dtype) for name, dtype in self.on.items()))
        return rows.join(
            broadcast(salt_counts), key_hash == col("_key_hash"), how
        ).drop("_key_hash")


class SkewProfile:
    """A table's hot keys for each of several columns, computed lazily in a single pass."""

    def __init__(self, rows: DataFrame, cols: Sequence[str]):
        self.rows = rows
        self._names = cols

    @cached_property
    def hot(self) -> dict[str, HotKeys]:
        return dict(
            zip(
                self._names,
                HotKeys.find_each(self.rows, [[name] for name in self._names]),
            )
        )


def apply_by_key_size(
    rows: DataFrame,
    key: str,
    transform_regular: Callable[[DataFrame], DataFrame],
    transform_hot: Callable[[DataFrame], DataFrame],
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply separate transforms to regular and hot keys, and union the results.

    ``transform_regular`` receives the keys that fit in one task, so it can use a window per key.
    ``transform_hot`` must compute the same result while keeping each hot key distributed across
    tasks; it is only called if there are hot keys. ``census`` is a cheaper table with the same hot
    keys as ``rows`` and a similar row count.

    Regular rows are repartitioned by key, with at most about ``ROWS_PER_TASK`` per task. Adaptive
    query execution would size partitions by compressed bytes, which greatly underestimates the
    memory needed for sorting and grouping.
    """
    hot_keys = HotKeys.find(rows if census is None else census, [key])
    if not hot_keys:
        return transform_regular(_repartition_by_key(rows, key, hot_keys.table_rows))
    regular_rows, hot_rows = hot_keys.split(rows)
    return transform_regular(
        _repartition_by_key(regular_rows, key, hot_keys.table_rows)
    ).unionByName(transform_hot(hot_rows))


def _repartition_by_key(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    num_partitions = math.ceil(row_count / ROWS_PER_TASK)
    if num_partitions <= 1:
        return rows.repartition(key)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), key
    )
