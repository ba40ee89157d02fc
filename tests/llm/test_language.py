"""Tests for language identification: cross-parsing versus naive search, and held-out accuracy."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimstar.llm.jobs import run_language_guesses
from claimstar.llm.language import (
    LanguageModel,
    SuffixAutomaton,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    make_docs,
    write_data_dir,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

OTHER_LANGUAGE = {"syllables": "жи ра мо ту не ск ов ль"}


def count_greedy_phrases(text, sample):
    count = 0
    while text:
        match_length = max(n for n in range(len(text) + 1) if text[:n] in sample)
        text, count = text[max(match_length, 1) :], count + 1
    return count


@given(st.text("abc", min_size=1, max_size=60), st.text("abcd", max_size=40))
def test_automaton_parses_text_into_longest_matches(sample, text):
    lane = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    automaton = SuffixAutomaton.of(sample.encode())
    assert automaton.phrases(lane, np.array([False]))[0] == count_greedy_phrases(
        text, sample
    )
    assert automaton.targets.max() < 2 * len(sample)


@pytest.mark.parametrize(
    "sample",
    [prose(150, 0).lower().replace("\n", " "), "a" * 7],
    ids=["prose", "one letter"],
)
def test_matches_span_lanes_but_not_documents(sample):
    texts = [
        sample,
        prose(200, 1).lower().replace("\n", " "),
        "a" * 1024,
        "",
        "a" * 700,
    ]
    model = LanguageModel({"xa": SuffixAutomaton.of(sample.encode())})
    bits = model.entropies(pa.array(texts))[:, 0] * [len(text) for text in texts]
    phrase_counts = bits / math.log2(len(sample) + 256)
    assert phrase_counts == pytest.approx(
        [count_greedy_phrases(text, sample) for text in texts]
    )


def test_tie_predicts_first_language_with_zero_confidence():
    automaton = SuffixAutomaton.of(b"one sample")
    (tied,) = (
        LanguageModel({"aa": automaton, "bb": automaton})
        .predict(pa.array(["sample"]))
        .to_pylist()
    )
    (single,) = (
        LanguageModel({"bb": automaton}).predict(pa.array(["sample"])).to_pylist()
    )
    assert (tied, single) == (
        {"lang_pred": "aa", "score": 0},
        {"lang_pred": "bb", "score": 1},
    )


def test_predicts_from_full_text_and_marks_texts_without_letters_undetermined(spark):
    training_texts = [
        prose(200, 1),
        prose(200, 1),
        prose(200, 2, **OTHER_LANGUAGE),
        "no label",
        None,
        "",
    ]
    model = train_language_model(
        make_docs(spark, training_texts, langs=["xa", "xa", "xb", None, "xc", "xd"])
    )
    assert list(model.automata) == ["xa", "xb"]

    mixed_language_text = prose(3000, 3) + prose(200_000, 4, **OTHER_LANGUAGE)
    texts = [
        prose(9, 5),
        prose(9, 5).upper(),
        mixed_language_text,
        None,
        "",
        " 12 -- 3\x00 😀",
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(make_docs(spark, texts), "score", "lang_pred"), model
    )
    predictions = [
        row[1:]
        for row in collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    ]
    assert [language for language, _ in predictions[:3]] == ["xa", "xa", "xb"]
    assert predictions[0] == predictions[1] and 0 < predictions[0][1] < 1
    assert predictions[3:] == [("und", 0.0)] * 3
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(make_docs(spark, []))
    assert identify_languages(make_docs(spark, []), model).collect() == []
    assert collect_sorted_rows(
        identify_languages(make_docs(spark, ["text"]), model), "lang_pred"
    ) == [("und",)]


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = read_sample_rows(medium_dir, "documents")
    ids = [doc["doc_id"] for doc in docs]
    texts = [doc["text"] for doc in docs]
    held_out_labels = {
        d["doc_id"]: d["lang"] for d in docs if zlib.crc32(b"%d" % d["doc_id"]) % 4 == 2
    }
    langs = [
        "leaked" if doc["doc_id"] in held_out_labels else doc["lang"] for doc in docs
    ]
    data_dir = write_data_dir(tmp_path, documents=make_docs(spark, texts, ids, langs))
    held_out_rows = run_language_guesses(spark, data_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out_rows} == set(held_out_labels)
    assert sum(
        row.lang_pred == held_out_labels[row.doc_id] for row in held_out_rows
    ) >= 0.98 * len(held_out_labels)
