"""Tests for the additive quality model: shape functions, interactions and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from claimstar.llm import quality_classifier
from claimstar.llm.additive_model import BoostingConfig, fit
from claimstar.llm.jobs import run_quality_scores
from claimstar.llm.quality_classifier import (
    FEATURES,
    score_quality,
    text_features,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    write_data_dir,
    prose,
    read_sample_rows,
    make_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_learns_nonlinear_shape_function():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 2))
    model = fit(
        features, (np.abs(features[:, 0]) < 0.5).astype(float), BoostingConfig(pairs=0)
    )
    signal = model.tables[(0,)]
    noise = model.tables[(1,)]
    assert signal[len(signal) // 2] > 1 and max(signal[0], signal[-1]) < -1
    assert np.abs(noise).max() < 0.5


def test_learns_pairwise_interaction_and_generalizes_to_unseen_rows():
    features = np.random.default_rng(1).normal(size=(6000, 4))
    labels = features[:, 1] * features[:, 3] > 0
    model = fit(features[:4000], labels[:4000].astype(float), BoostingConfig(pairs=1))
    assert [term for term in model.tables if len(term) == 2] == [(1, 3)]
    assert ((model.probabilities(features[4000:]) > 0.5) == labels[4000:]).mean() > 0.93


def test_features_match_expected_values_regardless_of_adjacent_rows():
    text = "GO GO to 42 #tags!\n\nand GO on"
    batch_features = text_features(pa.array(["x GO", None, text, "on and on"]))
    assert (
        batch_features[2] == text_features(pa.array([text]))[0]
    ).all() and not batch_features[1].any()
    assert dict(zip(FEATURES, batch_features[2])) == pytest.approx(
        {
            "words": 8,
            "word_length": 21 / 8,
            "distinct_words": 6 / 8,
            "stuttered_words": 1 / 8,
            "repeated_words": 0,
            "upper_case_words": 3 / 8,
            "letterless_words": 1 / 8,
            "short_words": 7 / 8,
            "sentence_ends": 1 / 8,
            "symbols": 1 / 21,
            "exclamations": 1 / 21,
            "punctuation": 2 / 21,
            "digits": 2 / 21,
            "line_length": 4,
            "duplicate_lines": 0,
            "ended_lines": 1 / 2,
        }
    )


def test_respects_max_examples_and_scores_all_rows_including_edge_cases(
    spark, monkeypatch
):
    good_texts = [prose(80, n) for n in range(60)]
    spam_texts = [f"WIN{n}!! " * 80 for n in range(60)]
    texts = [
        *good_texts,
        *spam_texts,
        *EDGE_CASE_TEXTS,
        prose(300_000, 0),
        good_texts[0],
        "no id",
    ]
    docs = make_docs(spark, texts, ids=[*range(len(texts) - 2), 0, None])
    label_rows = [(n, int(n < 60)) for n in range(120)] + [
        (0, 1),
        (1, 0),
        (121, None),
        (None, 1),
    ]
    label_rows += [(unmatched_id, 0) for unmatched_id in range(1000, 2000)]
    training_sizes = []

    def fit_spy(features, labels, boosting):
        training_sizes.append(len(labels))
        return fit(features, labels, boosting)

    monkeypatch.setattr(quality_classifier, "fit", fit_spy)
    docs = with_conflicting_columns(docs, "score", "quality", "label", "key")
    model = train_quality_model(
        docs, make_df(spark, label_rows, LABELS_SCHEMA), max_examples=100
    )
    scored_df = score_quality(docs, model)
    rows = collect_sorted_rows(scored_df, "text", "score")
    scores = dict(rows)
    assert (
        training_sizes == [100]
        and len(rows) == len(texts)
        and len(set(rows)) == len(scores)
    )
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    assert min(map(scores.get, good_texts)) > 0.5 > max(map(scores.get, spam_texts))
    assert "Exchange" not in get_physical_plan(scored_df)


def test_model_trained_on_empty_input_returns_neutral_scores(spark):
    model = train_quality_model(make_docs(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert (
        collect_sorted_rows(
            score_quality(make_docs(spark, ["any", None]), model), "score"
        )
        == [(0.5,)] * 2
    )
    assert score_quality(make_docs(spark, []), model).collect() == []


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(medium_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(b"%d" % doc_id) % 5 == 0
    }
    label_rows = [
        (doc_id, label ^ (doc_id in held_out_ids))
        for doc_id, label in true_labels.items()
    ]
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    data_dir = write_data_dir(
        tmp_path, documents=docs, labels=make_df(spark, label_rows, LABELS_SCHEMA)
    )
    result = collect_sorted_rows(run_quality_scores(spark, data_dir))
    assert result == collect_sorted_rows(run_quality_scores(spark, medium_dir))
    correct = [
        held_out and prediction == true_labels[doc_id]
        for doc_id, held_out, _, prediction in result
        if doc_id in held_out_ids
    ]
    assert sum(correct) >= 0.95 * len(held_out_ids)
