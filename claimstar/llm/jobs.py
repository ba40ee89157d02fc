"""Predefined jobs that run each corpus operator on a data directory with production parameters.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text) as
``<name>.parquet``. Each ``<job>.sql`` file next to this module is the equivalent DuckDB query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, crc32, lit

from claimstar.llm.chat import format_conversations, text_parts
from claimstar.llm.curve_search import nearest_neighbours
from claimstar.llm.frames import read_table
from claimstar.llm.jaccard_join import jaccard_join
from claimstar.llm.language import identify_languages, train_language_model
from claimstar.llm.licenses import scan_licenses
from claimstar.llm.line_rules import clean_lines
from claimstar.llm.mixing import mix_sources, assign_cyclic_weights, word_count
from claimstar.llm.quality_classifier import score_quality, train_quality_model
from claimstar.llm.shingles import Similarity
from claimstar.llm.token_counts import count_tokens
from claimstar.llm.unigram import UnigramModel, decode_pieces, encode_pieces
from claimstar.runtime.scratch import materialize

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3

# Notices whose exact matches are reported separately from all other matches.
BASE_WORDINGS = ("cc by", "general public license", "all rights reserved")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether a document is in the given fold. A null ``doc_id`` belongs to no fold."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def run_jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies: 90% of three-word shingles alike."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), Similarity(width=3, percent=90)
    )


def run_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as piece ids and check that they decode to the original text."""
    encoded = with_round_trip_check(read_table(spark, data_dir, "documents"))
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def with_round_trip_check(docs: DataFrame) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text)."""
    model = UnigramModel.load(get_tokenizer_path(PIECE_VOCABULARY))
    decoded = decode_pieces(encode_pieces(docs, model), model, output="round_trip")
    return decoded.withColumns(
        {
            "n_tokens": coalesce(array_size("ids"), lit(0)).cast("long"),
            "round_trip": col("round_trip").eqNullSafe(col("text")),
        }
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, in up to 3 epochs."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "words"
    )
    mixed = mix_sources(doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def run_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run line-level cleaning and return each document's quality flags and metrics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return clean_lines(docs).drop("text", "cleaned_text")


def run_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of exact base notice matches."""

    def is_exact_base_match(match: Column) -> Column:
        return (match.edits == 0) & match.wording.isin(*BASE_WORDINGS)

    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("notices", is_exact_base_match)
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def run_formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with its loss spans and token count."""
    return format_text_turns(read_table(spark, data_dir, "conversations"))


def format_text_turns(turns: DataFrame) -> DataFrame:
    """Format conversations in which each turn has a single plain ``text`` value."""
    tokenizer = UnigramModel.load(get_tokenizer_path(PIECE_VOCABULARY))
    return format_conversations(
        turns.withColumn("parts", text_parts("text")), tokenizer
    )


def run_language_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document's quality with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )
