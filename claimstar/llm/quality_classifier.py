"""Text quality classifier: an additive model over language-agnostic surface features."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from claimstar.llm import columnar
from claimstar.llm.additive_model import AdditiveModel, BoostingConfig, fit
from claimstar.llm.columnar import Lines, Words
from claimstar.llm.frames import bounded_sample, sliced_udf
from claimstar.llm.line_rules import SENTENCE_END, SYMBOLS

FEATURES = (
    "words",
    "word_length",
    "distinct_words",
    "stuttered_words",
    "repeated_words",
    "upper_case_words",
    "letterless_words",
    "short_words",
    "sentence_ends",
    "symbols",
    "exclamations",
    "punctuation",
    "digits",
    "line_length",
    "duplicate_lines",
    "ended_lines",
)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``FEATURES`` per text.

    All features except the word count are ratios or means. Texts without words get all zeros.
    """
    words, lines = Words.of(texts), Lines.of(texts)
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    n_chars = words.total(lengths)
    doc_word_keys = columnar.composite_keys(
        columnar.parent_row_indices(words.offsets), words.ids
    )

    def count_runs(keys: np.ndarray) -> np.ndarray:
        return columnar.row_sums(np.diff(keys, prepend=-1) != 0, words.offsets)

    def count_chars(charset: str) -> np.ndarray:
        return words.total(columnar.character_counts(vocabulary, charset))

    def matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
        return columnar.flags(pc.match_substring_regex(strings, pattern))

    per_word = {
        "word_length": n_chars,
        "distinct_words": count_runs(np.sort(doc_word_keys)),
        "stuttered_words": words.counts - count_runs(doc_word_keys),
        "repeated_words": words.in_repeated_windows(3),
        "upper_case_words": words.total(pc.utf8_is_upper(vocabulary)),
        "letterless_words": words.total(~matches_regex(vocabulary, r"\pL")),
        "short_words": words.total(lengths <= 3),
        "sentence_ends": words.total(matches_regex(vocabulary, SENTENCE_END)),
    }
    per_character = {
        "symbols": count_chars(SYMBOLS),
        "exclamations": count_chars("!?"),
        "punctuation": count_chars(string.punctuation),
        "digits": count_chars(string.digits),
    }
    per_line = {
        "line_length": words.counts,
        "duplicate_lines": lines.duplicates(),
        "ended_lines": columnar.row_sums(
            matches_regex(lines.trimmed, SENTENCE_END), lines.offsets
        ),
    }
    n_lines = columnar.row_sums(lines.worded, lines.offsets)
    features = {"words": words.counts}
    for counts, total in (
        (per_word, words.counts),
        (per_character, n_chars),
        (per_line, n_lines),
    ):
        features |= {
            name: count / np.maximum(total, 1) for name, count in counts.items()
        }
    return np.column_stack([features[name] for name in FEATURES])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = 40_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model on the labelled ``docs`` to predict the binary ``label`` from text alone.

    At most ``max_examples`` labelled documents are sampled by hash. This bounds both the label
    broadcast and the features collected to the driver for fitting; no text leaves the executors.

    Null labels and keys are ignored, multiple labels for a document are averaged, and duplicate
    documents count once. With no training examples, the model scores everything 0.5.
    """
    targets = (
        labels.select(col(key).alias("key"), col(label).cast("double").alias("label"))
        .dropna()
        .groupBy("key")
        .agg(avg("label").alias("label"))
    )
    texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    matched_labels = targets.join(texts.select("key").distinct(), "key", "left_semi")

    def featurize(batch: pa.Array) -> pa.Array:
        offsets = np.arange(len(batch) + 1) * len(FEATURES)
        return columnar.list_array(text_features(batch).ravel(), offsets)

    examples = (
        texts.join(
            broadcast(bounded_sample(matched_labels, "key", max_examples)), "key"
        )
        .select(
            "key",
            "label",
            sliced_udf(featurize, "array<double>")("text").alias("features"),
        )
        .distinct()
        .orderBy(xxhash64("key", "features"))
        .limit(max_examples)
        .toArrow()
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return fit(
        features.reshape(-1, len(FEATURES)), examples["label"].to_numpy(), boosting
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability of label 1 for the full text, without a shuffle.

    Null text is scored as empty text, and identical texts get identical scores. Nulls in other
    columns pass through, and empty input produces empty output. An existing ``score`` column is
    replaced.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_features(texts)))

    return docs.withColumn("score", sliced_udf(score_batch, "double")(text))
