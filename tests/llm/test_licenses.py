"""Tests that seed-based fuzzy matching finds every license notice within its edit distance limit.

All notices in this module are synthetic or deliberately misspelt.
"""

import random
import re

import pyarrow as pa
import pytest

from claimstar.llm.jobs import run_license_notices
from claimstar.llm.licenses import Notice, NoticeFinder, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    write_data_dir,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

BASE_LICENSE_PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(phrase, n_edits, rng):
    for _ in range(n_edits):
        position = rng.randrange(len(phrase))
        inserted, n_deleted = rng.choice([("", 1), ("x", 1), ("e", 0), (" ", 0)])
        phrase = phrase[:position] + inserted + phrase[position + n_deleted :]
    return phrase


def base_columns(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    first, last = (matches[index][0] if matches else None for index in (0, -1))
    return (
        len(words),
        len(matches),
        first,
        last,
        ",".join(sorted({label for _, label in matches})),
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_reports_minimum_edit_distance_only_within_max_edits(max_edits):
    phrase = "free to use and share"
    rng = random.Random(max_edits)
    texts = [f"see a {add_typos(phrase, n % 5, rng)} e now" for n in range(400)]
    result = NoticeFinder([Notice("free", phrase, max_edits)]).scan(pa.array(texts))
    for text, matches in zip(texts, result.field("notices").to_pylist()):
        words = text.split()
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(span, phrase) for span in spans)
        assert [match["edits"] for match in matches] == [min_distance] * (
            min_distance <= max_edits
        ), text


def test_rejects_notice_too_short_for_max_edits():
    with pytest.raises(ValueError, match="edits"):
        NoticeFinder([Notice("short", "MIT", 2)])


def test_match_offsets_refer_to_original_text(spark):
    text = (
        "Größe 😀\n# All rigths\n#   RESERVED. Not occ by, nor cc byte; but (CC-BY-SA)."
    )
    docs = with_conflicting_columns(
        make_docs(spark, [text, text, "All rihts reserved", None]), "labels", "score"
    )
    result_df = scan_licenses(docs)
    first_row, second_row, fuzzy_row, null_row = sorted(result_df.collect())
    assert [
        (m.label, m.word, text[m.start : m.end], m.edits) for m in first_row.notices
    ] == [
        ("reserved", 2, "All rigths\n#   RESERVED", 2),
        ("cc-by", 12, "CC-BY", 0),
        ("cc-by-sa", 12, "CC-BY-SA", 0),
    ]
    assert first_row[1:] == second_row[1:]
    assert (first_row.labels, first_row.score) == (
        ["cc-by", "cc-by-sa", "reserved"],
        1.0,
    )
    assert fuzzy_row.score == pytest.approx(18 / 19)
    assert (null_row.n_words, null_row.notices, null_row.labels, null_row.score) == (
        0,
        [],
        [],
        0.0,
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert scan_licenses(make_docs(spark, [])).collect() == []


def test_job_base_columns_match_naive_phrase_search(spark, small_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *map(bytes.decode, BASE_LICENSE_PHRASES),
        "cc",
        "al",
        "a",
        "d",
        "by",
        "é",
    ]
    texts = [doc["text"] for doc in read_sample_rows(small_dir, "documents")]
    texts += [
        *EDGE_CASE_TEXTS,
        prose(100_000, 1) + " CC_BY",
        "General Public Licence",
        "cc by " * 500,
    ]
    texts += [rng.choice(" -\n").join(rng.choices(fragments, k=8)) for _ in range(300)]
    result_df = run_license_notices(
        spark, write_data_dir(tmp_path, documents=make_docs(spark, texts))
    )
    rows = collect_sorted_rows(result_df)
    assert [row[1:6] for row in rows] == list(map(base_columns, texts))
    for *_, base_labels, labels, score in rows:
        assert (
            set(base_labels.split(",")) - {""} <= set(labels.split(","))
            and 0 <= score <= 1
        )
