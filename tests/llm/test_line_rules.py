"""Tests that line rules remove non-prose lines and drop a document only if too much is removed."""

import pyarrow as pa
import pytest

from claimstar.llm.jobs import run_quality_rules
from claimstar.llm.line_rules import QualityRules, clean_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_job_matches_its_sql,
    make_docs,
    write_data_dir,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

# Synthetic web page lines, mapped to the rules each one fails.
LINES = {
    "": set(),
    '"No," he said.': set(),
    "これは文です。": set(),
    "A line of real length may end without a mark, as it does when a page is cut short here": set(),
    "Posted in news": {"punctuation"},
    "BUY!!! NOW!!! $$$ WIN!!!": {"punctuation"},
    "News | Sport | Weather.": {"navigation"},
    "Read more...": {"navigation"},
    "Home": {"punctuation", "navigation"},
    "This site USES COOKIES.": {"boilerplate"},
    "The study asked who reads a privacy policy. " * 6: set(),
}


def apply_rules(text, **overrides):
    return QualityRules(**overrides).apply(pa.array([text], pa.string()))[0].as_py()


@pytest.mark.parametrize("line", LINES)
def test_line_fails_expected_rules(line):
    failure_masks = QualityRules().failing_lines(pa.array([line.strip()]))
    assert {rule for rule, mask in failure_masks.items() if mask[0]} == LINES[line]


def test_base_counts_match_expected_values():
    result = apply_rules("a b c d\n\n\na b c d\n é#> a b\n a b c d")
    fields = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert [result[field] for field in fields] == [15, 17, 2, 1, 12]


def test_document_thresholds_are_inclusive():
    distinct_words = " ".join(f"w{n}" for n in range(50))
    assert [
        apply_rules(text)["base_failed"]
        for text in (distinct_words, distinct_words[3:])
    ] == [False, True]
    assert [
        apply_rules(distinct_words + " x" * count)["base_failed"] for count in (50, 51)
    ] == [False, True]
    assert [
        apply_rules(f"{line}\nMenu", min_words=1)["kept"]
        for line in ("Prose.", "Less.")
    ] == [1, 0]


def test_clean_lines_removes_failing_lines_and_preserves_other_columns(spark):
    body = prose(120, 1)
    page = f"Home | News | About\n{body}\n\nAll rights reserved."
    docs = with_conflicting_columns(
        make_docs(spark, [page, page, None], ids=[1, 1, None]), "kept", "other"
    )
    cleaned_df = clean_lines(docs)
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "kept", "cleaned_text", "other"
    ) == [
        *[(1, True, f"{body}\n", "theirs")] * 2,
        (None, False, "", "theirs"),
    ]
    plan = get_physical_plan(cleaned_df.filter("kept"))
    assert "Exchange" not in plan and plan.count("EvalPython") == 1
    assert clean_lines(make_docs(spark, [])).collect() == []


def test_job_matches_reference_sql_on_sample_and_edge_cases(spark, small_dir, tmp_path):
    edge_case_docs = make_docs(
        spark,
        [*EDGE_CASE_TEXTS, *LINES, "\n".join(LINES), prose(20_000, 2), "a " * 999],
    )
    for data_dir in (small_dir, write_data_dir(tmp_path, documents=edge_case_docs)):
        assert_job_matches_its_sql(spark, run_quality_rules, data_dir)


def test_filter_decisions_agree_with_sample_labels(spark, medium_dir):
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(medium_dir, "labels")
    }
    eligible_rows = (
        run_quality_rules(spark, medium_dir).filter("n_words >= 50").collect()
    )
    for label, min_recall in [(1, 0.98), (0, 0.85)]:
        correct = [
            row.kept == label
            for row in eligible_rows
            if labels_by_id.get(row.doc_id) == label
        ]
        assert sum(correct) >= min_recall * len(correct)
