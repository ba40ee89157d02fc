"""Reassemble CSV records that span multiple lines because of quoted line breaks.

Whether a line starts inside quotes depends on all preceding lines in its file. However, each line
either preserves that state, toggles it, or resets it to a fixed value. The state can therefore be
derived with running aggregates from the last reset and the parity of the toggles since then, so
large files are still read and validated in parallel.

A quote that is never properly closed does not merge any lines: its line becomes a single malformed
record, and the following lines are treated as separate records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_replace,
)

from claimstar.functions.csv_fields import has_unclosed_quote, is_well_quoted
from claimstar.runtime.scratch import materialize

# Longer records are treated as unclosed quotes, which bounds the lines a task must buffer.
MAX_RECORD_LINES = 10_000

_FILE_KEYS = ["feed", "file_name"]
_BLOCK_LINES = 16_384


def assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge LF-delimited lines into one row per record, keyed by its first line's ``line_id``.

    Embedded line breaks are preserved. A record's trailing carriage return is stripped.
    """
    with_record_ids = lines.join(
        _assign_multiline_record_ids(lines), [*_FILE_KEYS, "line_id"], "left"
    )
    sorted_lines_expr = "sort_array(collect_list(struct(line_id, line_text))).line_text"
    return (
        with_record_ids.groupBy(
            *_FILE_KEYS, coalesce("record_id", "line_id").alias("first_line")
        )
        .agg(
            _strip_trailing_cr(array_join(expr(sorted_lines_expr), "\n")).alias(
                "line_text"
            )
        )
        .selectExpr("first_line AS line_id", *_FILE_KEYS, "line_text")
    )


def _strip_trailing_cr(text: Column) -> Column:
    return regexp_replace(text, r"\r\z", "")


def _assign_multiline_record_ids(lines: DataFrame) -> DataFrame:
    """Map each line of a multiline record to a ``record_id``, the id of the record's first line."""
    text = _strip_trailing_cr(col("line_text"))
    continuation_text = concat(lit('"'), text)
    quote_flags = lines.filter(col("line_text").contains('"')).select(
        *_FILE_KEYS,
        "line_id",
        has_unclosed_quote(text).alias("opens"),
        has_unclosed_quote(continuation_text).alias("stays"),
        is_well_quoted(continuation_text).alias("closes"),
    )
    toggle_counts = _aggregate_preceding_lines(
        quote_flags, F.sum, expr("BIGINT(opens AND closes)"), "flips"
    )
    odd_parity = "(coalesce(flips, 0) % 2 = 1)"
    resets_state = "IF(opens, NOT closes, NOT stays)"
    reset_anchor = expr(
        f"IF({resets_state}, struct(line_id, opens != {odd_parity} AS state), NULL)"
    )
    in_quotes = f"(coalesce(anchor.state, false) != {odd_parity})"
    boundary_flags = _aggregate_preceding_lines(
        toggle_counts, F.max, reset_anchor, "anchor"
    ).selectExpr(
        *_FILE_KEYS,
        "line_id",
        f"opens AND NOT ({in_quotes} AND (stays OR closes)) AS starts",
        f"{in_quotes} AND closes AS ends",
    )
    return (
        _aggregate_preceding_lines(
            boundary_flags.filter("starts OR ends"),
            F.max,
            expr("IF(starts, line_id, NULL)"),
            "first",
        )
        .filter(f"ends AND line_id - first < {MAX_RECORD_LINES}")
        .selectExpr(
            *_FILE_KEYS,
            "explode(sequence(first, line_id)) AS line_id",
            "first AS record_id",
        )
    )


def _aggregate_preceding_lines(
    lines: DataFrame, agg_fn: Callable[[str], Column], value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the running sum or max of ``value`` over a file's preceding lines.

    Each window partition holds one block of lines, led by a carry-in row that aggregates all
    preceding blocks.
    """
    block_id = expr(f"line_id DIV {_BLOCK_LINES}")
    with_blocks = materialize(
        lines.withColumns({"block": block_id, name: value}), "quotes"
    )

    def aggregate_preceding(*partition_cols: str, order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return agg_fn(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    block_totals = with_blocks.groupBy(*_FILE_KEYS, "block").agg(
        agg_fn(name).alias(name)
    )
    carry_in_rows = block_totals.withColumn(
        name, aggregate_preceding(*_FILE_KEYS, order_col="block")
    )
    return (
        with_blocks.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumn(
            name, aggregate_preceding(*_FILE_KEYS, "block", order_col="line_id")
        )
        .filter("line_id IS NOT NULL")
    )
