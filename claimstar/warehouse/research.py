"""A claims extract for external analysts, with pseudonymized ids and k-anonymous demographics."""

from __future__ import annotations

import hashlib
import secrets
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    sha2,
    struct,
    unhex,
    when,
    year,
)

from claimstar.functions.rules import age_band
from claimstar.operators.joins import skew_safe_join
from claimstar.runtime.scratch import materialize, scratch_scope
from claimstar.schemas import DOUBLE, LONG, STRING, Table, columns
from claimstar.sources.feeds import Feeds, current_claims, read_feeds
from claimstar.warehouse.loads import truncate_and_load
from claimstar.warehouse.store import Warehouse

QUASI_IDENTIFIERS = ("age_group", "gender", "race", "state")
MASKING_ORDER = ("race", "state", "gender")
MASK = "*"

RESEARCH_EXTRACT = Table(
    "research_extract",
    columns(
        person_token=STRING,
        mask_level=LONG,
        **dict.fromkeys(QUASI_IDENTIFIERS, STRING),
        admit_year=LONG,
        diagnosis_code=STRING,
        length_of_stay=LONG,
        avg_payment=DOUBLE,
    ),
    # Cluster by token so that row order does not leak the ordering of patient ids.
    clustered_by="person_token",
)

# Block size and inner/outer pad bytes for HMAC-SHA256 (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


class ExtractCounts(NamedTuple):
    """Counts of released and suppressed patients and claims. Only patients with claims count."""

    released_patients: int
    withheld_patients: int
    released_claims: int
    withheld_claims: int


def hmac_sha256(value: Column, secret: bytes) -> Column:
    """Return the value's hex HMAC-SHA256. Query plans expose the secret, so keep them private."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = hashlib.sha256(secret).digest() if len(secret) > _HMAC_BLOCK_BYTES else secret
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK_BYTES, b"\0"))
        for pad in _HMAC_PADS
    )
    inner_digest = unhex(sha2(concat(lit(inner_key), value.cast("binary")), 256))
    return sha2(concat(lit(outer_key), inner_digest), 256)


def _mask_quasi_identifiers(patients: DataFrame, min_patients: int) -> DataFrame:
    """Return each ``traits`` group's ``mask_level`` (null if suppressed) and ``released`` values."""
    groups = patients.groupBy("traits").agg(count("*").alias("patients"))
    groups = groups.selectExpr(
        "*", "CAST(NULL AS BIGINT) AS mask_level", "traits AS released"
    )
    for level in range(len(MASKING_ORDER) + 1):
        masked_columns = MASKING_ORDER[:level]
        fields_sql = ", ".join(
            f"'{MASK}' AS {c}" if c in masked_columns else f"traits.{c}"
            for c in QUASI_IDENTIFIERS
        )
        candidate_values = expr(
            f"IF(mask_level IS NULL, struct({fields_sql}), released)"
        )
        groups = materialize(groups.withColumn("released", candidate_values), "traits")
        group_sizes = (
            groups.filter("mask_level IS NULL")
            .groupBy("released")
            .agg(F.sum("patients"))
        )
        qualifying_level = when(col("pool") >= min_patients, level)
        groups = (
            groups.join(group_sizes.toDF("released", "pool"), "released", "left")
            .withColumn("mask_level", coalesce("mask_level", qualifying_level))
            .drop("pool")
        )
    return groups


def publish_research_extract(
    warehouse: Warehouse, feeds: Feeds, secret: bytes, min_patients: int = 11
) -> ExtractCounts:
    """Overwrite ``research_extract`` with each claim's latest submission, tokenizing patient ids.

    Patients are released once at least ``min_patients`` unreleased patients share the same
    quasi-identifiers. Race, then state, then gender are masked to reach that threshold, and any
    remaining patients are suppressed. Tokens are deterministic for a given ``secret``. Neither
    the secret nor any source id is stored.
    """
    claim_columns = (
        "patient_id",
        "admit_date",
        "diagnosis_code",
        "length_of_stay",
        "avg_payment",
    )
    patients = feeds.current("patients", "age", *QUASI_IDENTIFIERS[1:])
    with scratch_scope():
        claims = materialize(
            current_claims(feeds.claims, *claim_columns).select(*claim_columns),
            "claims",
        )
        patients_with_claims = materialize(
            patients.withColumn("age_group", age_band(col("age")))
            .join(
                claims.groupBy("patient_id").agg(count("*").alias("claims")),
                "patient_id",
            )
            .select("patient_id", "claims", struct(*QUASI_IDENTIFIERS).alias("traits")),
            "people",
        )
        groups = materialize(
            _mask_quasi_identifiers(patients_with_claims, min_patients), "traits"
        )
        count_exprs = (
            expr(
                f"coalesce(sum({measure}) FILTER (WHERE mask_level IS {null_check}), 0)"
            )
            for measure in ("1", "claims")
            for null_check in ("NOT NULL", "NULL")
        )
        patient_mask_levels = skew_safe_join(
            patients_with_claims, groups, ["traits"], "inner", "patient_id"
        )
        released_patients = patient_mask_levels.filter("mask_level IS NOT NULL").select(
            "patient_id",
            hmac_sha256(col("patient_id"), secret).alias("person_token"),
            "mask_level",
            "released.*",
        )
        extract_df = skew_safe_join(
            claims, released_patients, ["patient_id"], "inner", struct(*claim_columns)
        )
        truncate_and_load(
            warehouse,
            RESEARCH_EXTRACT,
            extract_df.withColumn("admit_year", year("admit_date")),
        )
        return ExtractCounts(*patient_mask_levels.agg(*count_exprs).first())


def run_research_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pseudonymized claims with masked quasi-identifiers, using a random per-run secret."""
    warehouse = Warehouse.scratch(spark)
    publish_research_extract(
        warehouse, read_feeds(spark, data_dir), secrets.token_bytes()
    )
    return warehouse.read(RESEARCH_EXTRACT)
