"""Tests that token counts derived from pre-token frequencies match encoding each text directly."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from claimstar.llm.jobs import WORD_TOKENIZER, run_token_counts, get_tokenizer_path
from claimstar.llm.token_counts import (
    count_tokens,
    load_tokenizer,
    piece_counts,
    pre_token_table,
    pre_tokenize,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [*"aZs'.,1 \n\té́  \u0085Σ汉\x00\x1f", "<|endoftext|>", "<|", "'ll"]


def encoded_length(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_pre_token_piece_counts_sum_to_encoded_length(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
    def check_token_count(text):
        counts = piece_counts(tokenizer, pre_tokenize(pa.array([text]))[0])
        assert sum(counts.to_pylist()) == encoded_length(tokenizer, text)

    check_token_count()


def test_rejects_tokenizer_that_merges_across_pre_token_boundaries(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    tokenizer.pre_tokenizer = WhitespaceSplit()
    tokenizer.save(str(tmp_path / "changed.json"))
    with pytest.raises(ValueError, match="punctuation"):
        load_tokenizer(str(tmp_path / "changed.json"))


@pytest.mark.parametrize(
    "name, max_common", [(WORD_TOKENIZER, 0), (BYTE_TOKENIZER, 40)]
)
def test_shuffle_path_matches_tokenizer_on_edge_cases_and_duplicate_rows(
    spark, as_if_huge, name, max_common
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(60_000, 1),
        "x" * 5000,
        "same row",
        "same row",
        "no id",
        "no id too",
    ]
    ids = [*range(len(texts) - 4), 99, 99, None, None]
    docs = with_conflicting_columns(
        make_docs(spark, texts, ids), "n_tokens", "row", "pre_token", "common"
    )
    keep_columns = ("doc_id", "row", "n_tokens", "common")
    counts_df = count_tokens(
        docs, get_tokenizer_path(name), keep_columns, max_common=max_common
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        (doc_id, "theirs", len((text or "").encode()), encoded_length(tokenizer, text))
        for doc_id, text in zip(ids, texts)
    ]
    assert (
        collect_sorted_rows(counts_df, "doc_id", "row", "n_bytes", "n_tokens")
        == expected
    )


def test_each_distinct_pre_token_has_one_row(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    pre_tokens_df = pre_token_table(
        make_docs(spark, ["A cat, a cat.", "A cat's"]), tokenizer
    )
    assert collect_sorted_rows(pre_tokens_df) == [
        (" a", 1, 1),
        (" cat", 2, 1),
        (" cat's", 1, 2),
        (",", 1, 1),
        (".", 1, 1),
        ("A", 2, 1),
    ]


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(make_docs(spark, []), get_tokenizer_path(WORD_TOKENIZER)).collect()
        == []
    )


def test_job_matches_tokenizer_on_all_sample_documents(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc in read_sample_rows(small_dir, "documents"):
        n_tokens = encoded_length(tokenizer, doc["text"])
        expected.append(
            (doc["doc_id"], len(doc["text"].encode()), n_tokens, n_tokens > 2048)
        )
    assert collect_sorted_rows(run_token_counts(spark, small_dir)) == sorted(expected)
