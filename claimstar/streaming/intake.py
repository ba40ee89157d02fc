"""Streaming claim ingestion: CSV landing, deduplication and fact table loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from claimstar.functions.money import as_amount
from claimstar.maintenance.late_claims import stage_claim_batch
from claimstar.operators.joins import prefilter_by_keys
from claimstar.schemas import (
    BOOLEAN,
    CLAIM_SCHEMA,
    DATE,
    DOUBLE,
    FACT_CLAIMS,
    FEED_DIMENSIONS,
    FOREIGN_KEYS,
    LONG,
    STRING,
    TIMESTAMP,
    Table,
    columns,
)
from claimstar.sources.delivery import (
    get_accepted_rows,
    validate_lines,
    parse_file_headers,
    number_in_file_order,
    rejected_lines,
    select_text_lines,
)
from claimstar.sources.feeds import read_feeds
from claimstar.streaming.batches import (
    filter_to_lookback,
    replayed,
    start_micro_batch_load,
)
from claimstar.warehouse.loads import stage_dimensions
from claimstar.warehouse.store import Load, Warehouse

LANDED_CLAIMS = Table("landed_claims", columns(CLAIM_SCHEMA, file_name=STRING))
LANDED_REJECTS = Table(
    "landed_rejects", columns(file_name=STRING, reason=STRING, line_text=STRING)
)
LANDED_FILES = Table(
    "landed_files",
    columns(
        file_name=STRING,
        header_ok=BOOLEAN,
        accepted_lines=LONG,
        rejected_lines=LONG,
        total_payments=DOUBLE,
    ),
)
SUBMISSIONS = Table(
    "claim_submissions",
    columns(CLAIM_SCHEMA, submitted_at=TIMESTAMP),
    lineage=columns(day=DATE),
)


def read_csv_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw lines of claims CSV files moved into a landing folder."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return select_text_lines(spark.readStream.options(**options).text(folder), "claims")


def _stage_csv_files(load: Load, batch_df: DataFrame) -> None:
    lines = number_in_file_order(batch_df, "line_id")
    headers = parse_file_headers(lines)
    validated_lines = validate_lines(lines, headers, ["claims"])
    load.append_all(
        {
            LANDED_CLAIMS: get_accepted_rows(validated_lines, "claims"),
            LANDED_REJECTS: rejected_lines(validated_lines),
        }
    )

    # CSV amounts may have fractional cents or overflow the decimal type.
    decimal_payment = expr("try_cast(avg_payment AS DECIMAL(28, 2))")
    overflow_payment = when(decimal_payment.isNull(), col("avg_payment"))
    accepted_stats = (
        load.added(LANDED_CLAIMS)
        .groupBy("file_name")
        .agg(
            count("*").alias("accepted_lines"),
            (
                as_amount(F.sum(decimal_payment)) + as_amount(F.sum(overflow_payment))
            ).alias("total_payments"),
        )
    )
    rejected_stats = (
        load.added(LANDED_REJECTS)
        .groupBy("file_name")
        .agg(count("*").alias("rejected_lines"))
    )
    file_stats = headers.join(accepted_stats, "file_name", "left").join(
        rejected_stats, "file_name", "left"
    )
    load.append(LANDED_FILES, file_stats.fillna(0))


def start_csv_landing(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Ingest each file from :func:`read_csv_stream` once, with strict claims schema validation.

    Accepted claims go to ``landed_claims``, rejected lines and their reason to ``landed_rejects``,
    and one audit row per file to ``landed_files``. An invalid header rejects the whole file.
    """
    return start_micro_batch_load(
        lines, warehouse, "csv_landing", _stage_csv_files, every
    )


def _stage_new_submissions(load: Load, batch_df: DataFrame) -> None:
    recent = filter_to_lookback(load.stored(SUBMISSIONS), "day", batch_df.select("day"))
    existing = prefilter_by_keys(
        recent.select(*batch_df.columns), batch_df, ["submitted_at"]
    )
    submissions = (
        batch_df.withColumn("seen", lit(False))
        .unionByName(existing.withColumn("seen", lit(True)))
        .groupBy(*batch_df.columns)
        .agg(bool_or("seen").alias("seen"))
    )
    load.append(SUBMISSIONS, submissions.filter("NOT seen"))


def start_claim_dedup(
    warehouse: Warehouse, claims: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate submissions into ``claim_submissions``, however late a duplicate arrives.

    A claim resubmitted with any changed value is a correction and is kept.
    """
    submissions = claims.selectExpr(
        *SUBMISSIONS.schema.names, "DATE(submitted_at) AS day"
    )
    return start_micro_batch_load(
        submissions, warehouse, "claim_dedup", _stage_new_submissions, every
    )


def start_fact_load(
    warehouse: Warehouse, claims: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append claims to the fact table with gap-free keys, and new dates to the date dimension."""
    return start_micro_batch_load(
        claims, warehouse, "fact_load", stage_claim_batch, every
    )


def run_stream_claim_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the claim feed, dropping exact duplicates and keeping corrections."""
    warehouse = Warehouse.scratch(spark)
    with replayed(spark, data_dir, "claims") as claims:
        start_claim_dedup(warehouse, claims).awaitTermination()
    return warehouse.read(SUBMISSIONS)


def run_stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dimensions, then stream the claim feed into the fact table."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.load() as load:
        stage_dimensions(load, read_feeds(spark, data_dir), *FEED_DIMENSIONS)
    with replayed(spark, data_dir, "claims") as claims:
        start_fact_load(warehouse, claims).awaitTermination()
    fact = warehouse.snapshot().stored(FACT_CLAIMS)
    return fact.select(
        "feed_pos", "claim_key", "claim_id", *FOREIGN_KEYS, "avg_payment"
    )
