"""Read CSV deliveries, either with per-line validation or in a single fail-fast read.

A delivery is a folder of files named after their feeds, such as ``claims.csv`` or
``claims_00017.csv.gz``. Files within a feed are ordered by name.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    forall,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    split,
    transform,
    when,
)

from claimstar.functions.csv_fields import (
    matches_schema,
    has_expected_field_count,
    is_well_quoted,
    extract_raw_fields,
    normalize_line,
    cast_fields,
)
from claimstar.operators.frames import union_all
from claimstar.operators.joins import skew_safe_join
from claimstar.operators.numbering import add_prefix_sum, add_sort_position
from claimstar.operators.sizing import repartition_if_small
from claimstar.runtime.filesystem import (
    count_entries,
    list_entry_names,
    exists,
    list_file_names,
)
from claimstar.runtime.scratch import materialize
from claimstar.schemas import FEED_SCHEMAS
from claimstar.sources.exports import read_csv
from claimstar.sources.feeds import Feeds, read_source, source_path
from claimstar.sources.records import assemble_multiline_records

logger = logging.getLogger(__name__)

# Line validation outcomes. Only the first failed check is reported.
BAD_HEADER = "bad_header"
BAD_SHAPE = "bad_shape"
BAD_VALUE = "bad_value"
ACCEPTED = "accepted"

_SPLIT_COLUMNS = ["file_path", "split_start"]
_EXTENSION_GLOB = "{csv,csv.gz,csv.bz2}"
_FEED_FILE_GLOB = f"{{{','.join(FEED_SCHEMAS)}}}*.{_EXTENSION_GLOB}"


@dataclass(frozen=True)
class CsvRules:
    """Parsing options that relax the strict CSV format.

    ``tolerant`` maps each file's columns by header name and ignores extra columns. It also accepts
    null markers such as ``NA``, integers written as ``50.0`` and dates with slashes.
    ``multi_line`` allows line breaks in quoted fields.
    """

    tolerant: bool = False
    multi_line: bool = False


def read_csv_feeds(
    spark: SparkSession,
    folder: str,
    multi_line: bool = False,
    date_format: str = "yyyy-MM-dd",
) -> Feeds:
    """Read a delivery's feeds, failing fast on an invalid header or value.

    ``multi_line`` allows line breaks in quoted fields but limits parallelism to one task per file.
    A file that starts with a feed name but does not match the CSV file pattern is also an error.
    """
    ignored_files = list_ignored_files(spark, folder)
    if misnamed := [
        name for name in ignored_files if name.lower().startswith(tuple(FEED_SCHEMAS))
    ]:
        raise ValueError(
            f"{folder} has feed files that are not named {_FEED_FILE_GLOB}: {misnamed}"
        )

    def read_feed(feed: str) -> DataFrame:
        df = read_csv(
            spark,
            folder,
            FEED_SCHEMAS[feed],
            pathGlobFilter=_get_feed_glob(spark, folder, feed),
            multiLine=multi_line,
            dateFormat=date_format,
        )
        return number_in_file_order(_add_split_columns(df), "feed_pos").replace(
            float("nan"), None
        )

    return Feeds(read_feed)


def read_delivery(
    spark: SparkSession,
    folder: str,
    multi_line: bool = False,
    feeds: Collection[str] = tuple(FEED_SCHEMAS),
) -> DataFrame:
    """Read the raw lines of a delivery of ``feeds`` as ``line_id, feed, file_name, line_text``.

    With ``multi_line``, a record containing quoted line breaks counts as one line. Instead of CSV
    files, the folder may contain their lines packed into a ``feed_lines.parquet`` table.
    """

    def read_feed_lines(feed: str) -> DataFrame:
        pattern = _get_feed_glob(spark, folder, feed)
        line_sep = "\n" if multi_line else None
        return select_text_lines(
            spark.read.text(folder, lineSep=line_sep, pathGlobFilter=pattern), feed
        )

    if _is_packed_delivery(spark, folder):
        lines = read_source(spark, folder, "feed_lines")
    else:
        lines = number_in_file_order(union_all(map(read_feed_lines, feeds)), "line_id")
    return (
        materialize(assemble_multiline_records(lines), "records")
        if multi_line
        else lines
    )


def list_ignored_files(spark: SparkSession, folder: str) -> list[str]:
    """Log and return entries other than feed CSV files, hidden files and ``_SUCCESS``."""
    if _is_packed_delivery(spark, folder):
        return []
    known_files = list_file_names(spark, folder, _FEED_FILE_GLOB) | {"_SUCCESS"}
    ignored_files = [
        name
        for name in list_entry_names(spark, folder, "[!.]*")
        if name not in known_files
    ]
    if ignored_files:
        logger.warning(
            "%s has files that belong to no feed and are not read: %s",
            folder,
            ignored_files,
        )
    return ignored_files


def _is_packed_delivery(spark: SparkSession, folder: str) -> bool:
    is_packed = exists(spark, source_path(folder, "feed_lines"))
    if is_packed and count_entries(spark, folder, _FEED_FILE_GLOB):
        raise ValueError(f"{folder} holds both CSV files and a table of packed lines")
    return is_packed


def _get_feed_glob(spark: SparkSession, folder: str, feed: str) -> str:
    pattern = f"{feed}*.{_EXTENSION_GLOB}"
    if not count_entries(spark, folder, pattern):
        raise FileNotFoundError(f"{folder} has no file named {pattern}")
    return pattern


def _add_split_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "_metadata.file_path", "_metadata.file_block_start AS split_start"
    )


def select_text_lines(text_df: DataFrame, feed: str) -> DataFrame:
    """Select lines from a batch or streaming text source, with their feed, file name and split."""
    file_name_expr = "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B')) AS file_name"
    return _add_split_columns(text_df).selectExpr(
        f"'{feed}' AS feed", file_name_expr, "value AS line_text", *_SPLIT_COLUMNS
    )


def number_in_file_order(df: DataFrame, position_col: str) -> DataFrame:
    """Replace the split columns with a 1-based ``position_col``, ordered by path and file offset.

    ``df`` must be unshuffled. A task reads each split sequentially, so a row's offset within it is
    known at scan time. Only one summary row per split is sorted, and large files are still read in
    parallel. The scan is materialized because a rescan might split the files differently.
    """
    scanned = materialize(
        df.withColumn("_scanned", monotonically_increasing_id()), "scan"
    )
    split_stats = scanned.groupBy(*_SPLIT_COLUMNS).agg(
        F.min("_scanned").alias("_first"), count("*").alias("_rows")
    )
    split_offsets = add_prefix_sum(
        add_sort_position(split_stats, _SPLIT_COLUMNS, "_order"),
        col("_order"),
        col("_rows"),
        "_earlier",
    )
    with_offsets = skew_safe_join(
        scanned,
        materialize(split_offsets, "splits"),
        _SPLIT_COLUMNS,
        "inner",
        "_scanned",
    )
    position_expr = f"_earlier + _scanned - _first + 1 AS {position_col}"
    return with_offsets.selectExpr(position_expr, *df.drop(*_SPLIT_COLUMNS).columns)


def parse_file_headers(lines: DataFrame, tolerant: bool = False) -> DataFrame:
    """Return the ``header_line`` id and ``header_ok`` flag for each file of a known feed.

    In ``tolerant`` mode, each expected column must appear exactly once, in any order. The result
    then also includes the field count (``width``) and the expected columns' indexes (``places``).
    """
    feed, text = col("feed"), col("line_text")
    expected_header = coalesce(
        *(
            when(feed == name, ",".join(schema.names))
            for name, schema in FEED_SCHEMAS.items()
        )
    )
    by_file = lines.filter(feed.isin(*FEED_SCHEMAS)).groupBy("feed", "file_name")
    header_line = F.min("line_id").alias("header_line")
    if not tolerant:
        is_exact_match = min_by(text == expected_header, "line_id").alias("header_ok")
        return materialize(by_file.agg(header_line, is_exact_match), "headers")

    actual_names = col("named")
    expected_names = split(expected_header, ",")
    has_each_column_once = forall(
        expected_names,
        lambda name: size(actual_names) == size(array_remove(actual_names, name)) + 1,
    )
    layout_cols = {
        "header_ok": is_well_quoted(text) & has_each_column_once,
        "width": size(actual_names),
        "places": transform(
            expected_names,
            lambda name: (array_position(actual_names, name) - 1).cast("int"),
        ),
    }
    headers = by_file.agg(header_line, min_by(text, "line_id").alias("line_text"))
    parsed_headers = headers.withColumn("named", extract_raw_fields(text)).withColumns(
        layout_cols
    )
    return materialize(parsed_headers.drop("line_text", "named"), "headers")


def validate_lines(
    lines: DataFrame, headers: DataFrame, feeds: Collection[str], tolerant: bool = False
) -> DataFrame:
    """Return every non-header line of ``feeds`` with its validation ``outcome``.

    The result is materialized so that each line is validated only once. In ``tolerant`` mode,
    lines are normalized to the strict format (``rewritten``) before the schema check.
    """

    def validate_feed(feed: str) -> DataFrame:
        text = col("line_text")
        schema = FEED_SCHEMAS[feed]
        feed_lines = repartition_if_small(lines.filter(col("feed") == feed), "line_id")
        joined = skew_safe_join(
            feed_lines, headers, ["feed", "file_name"], "inner", "line_id"
        )
        outcome = when(~col("header_ok"), BAD_HEADER)
        if tolerant:
            normalized = normalize_line(col("fields"), col("places"), schema)
            joined = joined.withColumn("fields", extract_raw_fields(text)).withColumn(
                "rewritten", normalized
            )
            is_well_formed = is_well_quoted(text) & (size("fields") == col("width"))
            has_valid_values = matches_schema(col("rewritten"), schema)
            outcome = (
                outcome.when(~is_well_formed, BAD_SHAPE)
                .when(has_valid_values, ACCEPTED)
                .otherwise(BAD_VALUE)
            )
        else:
            joined = joined.withColumn("rewritten", lit(None).cast("string"))
            outcome = outcome.when(matches_schema(text, schema), ACCEPTED)
            outcome = outcome.when(
                has_expected_field_count(text, schema), BAD_VALUE
            ).otherwise(BAD_SHAPE)
        output_cols = *lines.columns, "rewritten", outcome.alias("outcome")
        return joined.filter("line_id > header_line").select(*output_cols)

    return materialize(union_all(map(validate_feed, feeds)), "checked-lines")


def get_accepted_rows(validated_lines: DataFrame, feed: str) -> DataFrame:
    """Parse a feed's accepted lines into typed rows, using ``line_id`` as ``feed_pos``."""
    fields = extract_raw_fields(coalesce("rewritten", "line_text"))
    return (
        validated_lines.filter((col("feed") == feed) & (col("outcome") == ACCEPTED))
        .withColumns({"feed_pos": col("line_id"), "fields": fields})
        .select(
            "feed_pos", "file_name", *cast_fields(col("fields"), FEED_SCHEMAS[feed])
        )
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with ``outcome`` renamed to ``reason``."""
    return validated_lines.filter(col("outcome") != ACCEPTED).withColumnRenamed(
        "outcome", "reason"
    )
