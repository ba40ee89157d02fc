"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage consumes the previous stage's output. Results are materialized to shared storage between
stages, so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from claimstar.llm.frames import materialize_and_clean_up, read_table
from claimstar.llm.jaccard_join import remove_near_duplicates
from claimstar.llm.jobs import QUALITY_THRESHOLD, SOURCE_WEIGHTS, with_round_trip_check
from claimstar.llm.line_rules import clean_lines
from claimstar.llm.mixing import (
    mix_sources,
    repeat_documents,
    assign_cyclic_weights,
    word_count,
)
from claimstar.llm.quality_classifier import score_quality, train_quality_model
from claimstar.llm.shingles import Similarity

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_well_scored(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``.

    Null text is scored as an empty string. If no document has a label, all are kept.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    accepted_df = score_quality(docs, model).filter(col("score") >= QUALITY_THRESHOLD)
    return accepted_df.select(*DOCUMENT_COLUMNS)


def clean_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules.

    Null and empty texts are dropped as too short.
    """
    return _recompute_n_chars(
        clean_lines(docs).filter("kept").withColumn("text", col("cleaned_text"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping each group's lowest id.

    Duplicate rows are reduced to one. Texts with no words belong to no group and are kept.
    """
    return remove_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), Similarity(width=5, percent=80)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, upsample and truncate documents to match each source's target share of words.

    Repeated documents keep their id. Null is a separate source. Texts with no words are dropped.
    """
    sized_df = docs.withColumn("size", word_count("text"))
    mixed_df = mix_sources(sized_df, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return _recompute_n_chars(repeat_documents(mixed_df))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into piece ids, with a round-trip check. Null text yields null ids."""
    return with_round_trip_check(docs).select(
        "doc_id", "lang", "source", "ids", "n_tokens", "round_trip"
    )


# Every stage processes whole texts, preserves nulls in other columns, drops input columns outside
# the document schema, and returns an empty result for empty input.
STAGES = [
    ("quality_classifier", keep_well_scored),
    ("quality_rules", clean_by_rules),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs
