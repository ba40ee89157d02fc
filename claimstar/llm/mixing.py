"""Mix sources according to target weights, with exact token counts.

Each source's documents are ordered by hash. Its token budget covers a number of full epochs plus a
prefix of that order, which ends inside one document. Only that cutoff has to be computed, using a
distributed prefix sum over document sizes; the documents themselves are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from claimstar.llm.frames import private_name, running_total, with_struct_fields
from claimstar.operators.joins import skew_safe_join
from claimstar.runtime.scratch import materialize

_WHITESPACE = r"\x20\x09-\x0D"


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{_WHITESPACE}]+")), lit(0)).cast("long")


def first_words(text: Column | str, count: Column) -> Column:
    """Truncate the text after its first ``count`` words."""
    words = split(text, f"(?<=[^{_WHITESPACE}])(?=[{_WHITESPACE}])")
    return array_join(F.slice(words, 1, count.cast("int")), "")


def _source_key(source: str) -> Column:
    """Build a non-null string join key that treats null as a separate source."""
    return coalesce(concat(lit(":"), col(source).cast("string")), lit(""))


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign the weights in ``pattern`` cyclically to sources sorted by code point, nulls last."""
    sources = materialize(
        docs.select(col(source).alias("source")).distinct(), "sources"
    )
    ranked = running_total(sources, lit(0), [asc_nulls_last("source")], lit(1), "place")
    weights = lit([float(weight) for weight in pattern])
    weight = weights[(col("place") % len(pattern)).cast("int")]
    return ranked.select(col("source").alias(source), weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: str = "size",
    source: str = "source",
    id_columns: Sequence[str] = ("doc_id",),
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add the number of tokens sampled from each document across all epochs.

    ``size`` holds each document's token count, and ``weights`` has one ``weight`` per ``source``.
    ``budget`` is divided among the sources and defaults to the total corpus size. Each target is
    capped at ``max_epochs`` passes over its source; the excess is redistributed by weight until no
    target exceeds its cap or every source is capped.

    The new columns are ``source_size``, the source's ``target`` and the document's ``taken``, which
    sums per source to the target rounded to a whole token. The sampling order depends only on
    ``seed``, ``id_columns`` and ``size``, so results are deterministic regardless of partitioning.

    A null or negative size counts as 0. Null is treated as a separate source, and sources without a
    positive weight get no tokens. Rows with the same id and size, including null ids, are sampled
    equally: if the cutoff falls on them, the remaining tokens are split evenly, rounded down. Empty
    input produces empty output. Existing columns with the output names are replaced.
    """
    tokens = greatest(col(size).cast("long"), lit(0))
    doc_hash = xxhash64(lit(seed), *id_columns)
    doc_groups = materialize(
        docs.select(
            _source_key(source).alias("key"),
            doc_hash.alias("lot"),
            tokens.alias("size"),
        )
        .groupBy("key", "lot", "size")
        .agg(F.count("*").alias("copies"), F.sum("size").alias("tokens")),
        "sizes",
    )
    source_weights = weights.groupBy(_source_key(source).alias("key")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize(
        doc_groups.groupBy("key")
        .agg(F.sum("tokens").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0))),
        "sources",
    )
    targets = sources.select(
        "key", "source_size", _allocate_budget(sources, budget, max_epochs)
    )
    plans = materialize(_with_cutoffs(targets, doc_groups), "cuts")

    sort_key = struct(doc_hash.alias("lot"), tokens.alias("size")).alias("place")
    keyed = docs.select(
        struct("*").alias("doc"), _source_key(source).alias("key"), sort_key
    )
    partial_epoch = (
        "CASE WHEN place < cut THEN place.size WHEN place = cut THEN part ELSE 0 END"
    )
    temp_col = private_name("share")
    allocated = skew_safe_join(
        keyed, plans, ["key"], "inner", "place", census=doc_groups
    ).selectExpr(
        "doc.*",
        f"(source_size, target, epochs * place.size + {partial_epoch} AS taken) AS {temp_col}",
    )
    return with_struct_fields(allocated, col(temp_col)).drop(temp_col)


def _allocate_budget(sources: DataFrame, budget: int | None, max_epochs: int) -> Column:
    """Return each source's token target: its weight times a common scale factor, up to its cap.

    Uses water-filling: each iteration raises the scale so that uncapped sources absorb the budget
    left over by capped ones.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    scale, prev_capped_count = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        total_tokens, capped_count, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return least(weight * scale, cap.cast("double")).alias("target")
        remaining = (total_tokens if budget is None else budget) - capped_tokens
        scale = max(scale, remaining / uncapped_weight)
        prev_capped_count = capped_count


def _with_cutoffs(targets: DataFrame, doc_groups: DataFrame) -> DataFrame:
    """Add each source's full ``epochs``, cutoff (``cut``) and tokens taken there (``part``)."""
    rounded_target = "floor(target + 0.5)"
    budgets = targets.selectExpr(
        "*",
        f"{rounded_target} div greatest(source_size, 1) AS epochs",
        f"{rounded_target} % greatest(source_size, 1) AS rest",
    )
    totals = running_total(
        doc_groups, col("key"), ["lot", "size"], col("tokens"), "before"
    )
    cutoffs = (
        skew_safe_join(
            totals,
            budgets.select("key", "rest"),
            ["key"],
            "inner",
            "lot",
            census=doc_groups,
        )
        .filter("before < rest AND rest <= before + tokens")
        .selectExpr(
            "key", "struct(lot, size) AS cut", "(rest - before) div copies AS part"
        )
    )
    return budgets.join(cutoffs, "key", "left")


def repeat_documents(
    mixed: DataFrame, size: str = "size", text: str = "text"
) -> DataFrame:
    """Explode the mix into one row per document and zero-based ``epoch``. Sizes are word counts.

    The document at the cutoff is truncated after its last sampled word. Documents with no sampled
    words, including null and empty ones, are dropped. An existing ``epoch`` column is replaced.
    """
    n_words, taken = col(size), col("taken")
    epochs = sequence(lit(0), (ceil(taken / n_words) - 1).cast("int"))
    remaining = taken - col("epoch") * n_words
    return (
        mixed.filter(taken > 0)
        .withColumn("epoch", explode(when(taken > 0, epochs)))
        .withColumn(
            text,
            when(remaining < n_words, first_words(text, remaining)).otherwise(
                col(text)
            ),
        )
    )
