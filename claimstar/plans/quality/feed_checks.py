"""Pre-load data quality checks that report actionable issues to feed owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, greatest, lit, when
from pyspark.sql.types import DataType

from claimstar.functions.money import money_total
from claimstar.functions.rules import BENCHMARK_LABELS, PAYERS
from claimstar.operators.frames import create_local_dataframe, union_all
from claimstar.schemas import (
    FEED_DIMENSIONS,
    FEED_BY_TABLE,
    FEED_SCHEMAS,
    LONG,
    NATURAL_KEY_BY_FEED,
    STRING,
    columns,
)
from claimstar.sources.feeds import Feeds, read_feeds, read_source


def find_orphan_references(feeds: Feeds, feed: str) -> DataFrame:
    """Find ids that claims reference but ``feed`` lacks, with the payments excluded from reports.

    Claims with a null id are grouped into one row.
    """
    natural_key = NATURAL_KEY_BY_FEED[feed]
    referenced_keys = feeds.claims.groupBy(natural_key).agg(
        count("*").alias("total_claims"),
        money_total("avg_payment").alias("total_payments"),
        F.min("admit_date").alias("first_admit"),
        F.max("admit_date").alias("last_admit"),
    )
    dimension_keys = feeds[feed].select(natural_key).distinct()
    return referenced_keys.join(dimension_keys, natural_key, "left_anti").select(
        lit(feed).alias("dimension"),
        col(natural_key).cast("string").alias("missing_id"),
        *referenced_keys.columns[1:],
    )


def orphan_references(feeds: Feeds) -> DataFrame:
    """Find orphan references for all three dimension feeds. A claim may count under several."""
    return union_all(
        find_orphan_references(feeds, FEED_BY_TABLE[table]) for table in FEED_DIMENSIONS
    )


def claim_rule_audit(claims: DataFrame) -> DataFrame:
    """Return one row per claim row and violated format rule. Nulls are not violations."""
    rules = {
        "discharge_before_admit": expr("discharge_date < admit_date"),
        "stay_mismatch": expr("length_of_stay != datediff(discharge_date, admit_date)"),
        "negative_amount": expr("covered_charges < 0 OR avg_payment < 0"),
        "payment_over_charge": expr("avg_payment > covered_charges"),
        "unknown_payer": ~col("payer_type").isin(*PAYERS),
        "unknown_label": ~col("compared_to_national").isin(*BENCHMARK_LABELS),
        "bad_flag": expr("readmission_flag NOT IN (0, 1)"),
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return (
        claims.filter(greatest(*rules.values()))
        .select(
            "feed_pos",
            explode(violations).alias("rule_name"),
            "claim_id",
            "provider_id",
        )
        .filter("rule_name IS NOT NULL")
    )


def feed_profile(feeds: Feeds) -> DataFrame:
    """Profile each feed column: nulls, exact distinct count, top value frequency and max length.

    Columns of the same type are aggregated together, so each is read once and needs no cast.
    """
    feed_columns = [
        (feed, column) for feed, schema in FEED_SCHEMAS.items() for column in schema
    ]

    def profile_columns(data_type: DataType) -> DataFrame:
        values = union_all(
            feeds[feed].selectExpr(f"{index}L AS column_no", f"{column.name} AS value")
            for index, (feed, column) in enumerate(feed_columns)
            if column.dataType == data_type
        )
        length = F.length("value") if data_type == STRING else lit(None)
        return (
            values.groupBy("column_no", "value")
            .count()
            .groupBy("column_no")
            .agg(
                F.sum("count").alias("total_rows"),
                expr("sum(IF(value IS NULL, count, 0))").alias("null_rows"),
                count("value").alias("distinct_values"),
                expr("max(IF(value IS NULL, 0, count))").alias("top_value_rows"),
                F.max(length.cast("long")).alias("max_length"),
            )
        )

    column_lookup = create_local_dataframe(
        feeds.claims.sparkSession,
        [
            (index, feed, column.name)
            for index, (feed, column) in enumerate(feed_columns)
        ],
        columns(column_no=LONG, feed=STRING, column_name=STRING),
    )
    data_types = dict.fromkeys(column.dataType for _, column in feed_columns)
    return (
        column_lookup.join(
            union_all(map(profile_columns, data_types)), "column_no", "left"
        )
        .fillna(0, ["total_rows", "null_rows", "distinct_values", "top_value_rows"])
        .drop("column_no")
    )


def run_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hospital, patient and diagnosis ids in claims that are missing from their feeds."""
    return orphan_references(read_feeds(spark, data_dir))


def run_claim_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every claim that violates a rule on dates, stay, amounts, payer, label or flag."""
    return claim_rule_audit(read_source(spark, data_dir, "claims"))


def run_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four feeds: nulls, distinct values, skew and max length."""
    return feed_profile(read_feeds(spark, data_dir))
