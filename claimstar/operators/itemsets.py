"""Level-wise frequent itemset mining, based on Apriori (Agrawal and Srikant, 1994).

Each level is one aggregation, so very common items are partially aggregated in every task instead
of being shuffled to one. Baskets with the same prefix and remaining items are merged at each level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from claimstar.operators.frames import union_all
from claimstar.operators.joins import skew_safe_join
from claimstar.runtime.scratch import materialize, materialize_with_metric


def find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return ``items, freq`` for every itemset contained in at least ``min_count`` baskets.

    ``baskets`` has the same two columns. All baskets must list their distinct items in the same
    order, which the itemsets preserve. Rarest first is cheapest, because an itemset is only
    extended with items that come later in that order.
    """
    total_freq = F.sum("freq").alias("freq")
    projected = baskets.selectExpr(
        "slice(items, 1, 0) AS items", "items AS rest", "freq"
    )
    levels = []
    while True:
        candidates = projected.selectExpr(
            "*", "posexplode(rest) AS (place, item)"
        ).selectExpr(
            "array_append(items, item) AS items",
            "slice(rest, place + 2, size(rest)) AS rest",
            "freq",
        )
        frequent, num_frequent = materialize_with_metric(
            candidates.groupBy("items")
            .agg(total_freq)
            .filter(col("freq") >= min_count),
            count("*"),
            "sets",
        )
        levels.append(frequent)
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if num_frequent <= len(levels):
            return union_all(levels)
        pruned = skew_safe_join(candidates, frequent, ["items"], "left_semi", "rest")
        merged = (
            pruned.filter("size(rest) > 0").groupBy("items", "rest").agg(total_freq)
        )
        projected = materialize(merged, "baskets")
