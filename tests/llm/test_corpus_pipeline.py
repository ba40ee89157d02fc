"""Tests that each pipeline stage applies to the previous stage's output. All data is synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from claimstar.llm.jobs import PIECE_VOCABULARY, get_tokenizer_path
from claimstar.llm.unigram import UnigramModel
from claimstar.runtime.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    write_data_dir,
    prose,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_stages_remove_injected_defects_and_keep_clean_documents(spark, tmp_path):
    clean = {n: prose(200, n) for n in range(40)}
    spam = {n: f"WIN{n}!! " * 90 for n in range(40, 80)}
    injected = {
        80: prose(30, 80),
        81: prose(200, 81) + "\nAll rights reserved.",
        82: clean[3],
        83: clean[4] + "\nOne more sentence ends this copy.",
    }
    texts = clean | spam | injected
    sources = ["small" if n < 4 else "large" for n in texts]
    docs = make_docs(spark, list(texts.values()), list(texts), sources=sources)
    labels = make_df(spark, [(n, int(n in clean)) for n in range(80)], LABELS_SCHEMA)
    input_dir = write_data_dir(tmp_path, labels=labels)
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(docs := materialize(stage(spark, docs, input_dir)))

    assert {tuple(output.columns) for output in outputs[:-1]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    scored, rule_filtered, deduplicated, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in outputs[:-1]
    )
    assert dict(scored) == clean | injected
    assert dict(rule_filtered) == clean | {
        81: prose(200, 81),
        82: injected[82],
        83: injected[83],
    }
    assert dict(deduplicated) == clean | {81: prose(200, 81)}

    word_counts = Counter()
    for source, text, n_chars in collect_sorted_rows(
        outputs[3], "source", "text", "n_chars"
    ):
        word_counts[source] += len(text.split())
        assert n_chars == len(text)
    assert word_counts == {
        "large": round(41 * 200 * 5 / 7),
        "small": round(41 * 200 * 2 / 7),
    }

    model = UnigramModel.load(get_tokenizer_path(PIECE_VOCABULARY))
    doc_ids, token_ids = zip(*collect_sorted_rows(outputs[-1], "doc_id", "ids"))
    assert sorted(zip(doc_ids, model.decode(pa.array(token_ids)).to_pylist())) == mixed


@pytest.mark.parametrize(
    "name, rows",
    [
        ("quality_classifier", 25),
        ("quality_rules", 1),
        ("ngram_jaccard_join", 16),
        ("mix_sources", 19),
        ("sentencepiece", 25),
    ],
)
def test_stage_handles_edge_cases_duplicates_long_text_and_conflicting_columns(
    spark, tmp_path, name, rows
):
    ids = [None, *range(1, len(EDGE_CASE_TEXTS))] * 2 + [99]
    docs = make_docs(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(30_000, 0)], ids)
    input_df = with_conflicting_columns(
        docs, "score", "kept", "size", "taken", "epoch", "ids", "round_trip"
    )
    input_dir = write_data_dir(tmp_path, labels=make_df(spark, [], LABELS_SCHEMA))
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, input_df, input_dir).collect())
        == rows
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    input_dir = write_data_dir(
        tmp_path,
        documents=make_docs(spark, []),
        labels=make_df(spark, [], LABELS_SCHEMA),
    )
    assert corpus_pipeline.run(spark, input_dir).collect() == []
