"""Tests for unigram encoding: optimal segmentation and lossless decoding."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from claimstar.llm.double_array import DoubleArrayTrie
from claimstar.llm.jobs import (
    PIECE_VOCABULARY,
    run_piece_round_trip,
    get_tokenizer_path,
)
from claimstar.llm.unigram import UnigramModel, decode_pieces, encode_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    prose,
    read_sample_rows,
    make_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

# Piece types in a SentencePiece model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


@pytest.fixture(scope="module")
def model():
    return UnigramModel.load(get_tokenizer_path(PIECE_VOCABULARY))


def write_unigram_model(path, scored_pieces, keeps_spaces=True):
    """Write a unigram model protobuf with byte fallback and the given (piece, score) pairs."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)]
    pieces += [(piece, score, NORMAL) for piece, score in scored_pieces]
    serialized_pieces = b"".join(
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    normalizer = encode_field(1, b"identity") + bytes([0x20, not keeps_spaces])
    path.write_bytes(
        serialized_pieces
        + encode_field(2, b"\x98\x02\x01")
        + encode_field(3, normalizer)
    )
    return str(path)


@given(st.sets(st.binary(min_size=1, max_size=4), max_size=40), st.randoms())
def test_trie_finds_all_key_occurrences(keys, rng):
    entries = {key: key_id for key_id, key in enumerate(sorted(keys))}
    data = b"".join(rng.choices([*entries, b"\x00", b"\xff"], k=12))
    starts = np.arange(len(data))
    matches = DoubleArrayTrie.of(entries).matches(
        np.frombuffer(data, np.uint8), starts, np.full(len(data), len(data))
    )
    assert sorted(map(tuple, matches.T)) == sorted(
        (start, start + len(key), key_id)
        for key, key_id in entries.items()
        for start in starts
        if data.startswith(key, start)
    )


def test_segmentation_scores_match_sentencepiece_viterbi(model, tmp_path, small_dir):
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_VOCABULARY))
    scored_pieces = [
        (processor.id_to_piece(n), model.scores[n]) for n in range(259, len(processor))
    ]
    path = write_unigram_model(tmp_path / "unigram.model", scored_pieces)
    texts = [doc["text"] for doc in read_sample_rows(small_dir, "documents")]
    lines = [line for text in texts for line in text.split("\n")]
    lines += [text for text in EDGE_CASE_TEXTS if text is not None and "▁" not in text]

    actual = UnigramModel.load(path).encode(pa.array(lines)).to_pylist()
    expected = SentencePieceProcessor(model_file=path).encode(lines, num_threads=1)
    assert actual == model.encode(pa.array(lines)).to_pylist()
    # SentencePiece sums scores in single precision, so it may break near ties differently.
    score_diffs = [
        model.scores[a].sum() - model.scores[b].sum()
        for a, b in zip(actual, expected)
        if a != b
    ]
    assert len(score_diffs) < len(lines) / 50 and all(
        0 <= diff < 0.01 for diff in score_diffs
    )


def test_encode_maximises_total_score_and_breaks_ties_by_longer_last_piece(tmp_path):
    scores = {
        "▁": -1.5,
        "a": -2.5,
        "b": -2.5,
        "c": -9.5,
        "ab": -1.5,
        "bc": -1.5,
        "aa": -3.5,
    }
    small_model = UnigramModel.load(
        write_unigram_model(tmp_path / "small.model", scores.items())
    )
    encoded = small_model.encode(pa.array(["abc", "aaa", "aéb"])).to_pylist()
    assert [small_model.surfaces.take(ids).to_pylist() for ids in encoded] == [
        [b" ", b"a", b"bc"],
        [b" ", b"a", b"aa"],
        [b" ", b"a", b"\xc3", b"\xa9", b"b"],
    ]


def test_load_rejects_model_with_lossy_normalisation(tmp_path):
    with pytest.raises(ValueError, match="normalisation"):
        UnigramModel.load(
            write_unigram_model(
                tmp_path / "lossy.model", [("a", -1.5)], keeps_spaces=False
            )
        )


@given(texts=st.lists(st.none() | st.text() | st.text(" ▁a\n"), min_size=1, max_size=5))
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_edge_case_long_and_duplicate_texts_round_trip_without_shuffle(spark, model):
    unspaced_text = "".join(random.Random(0).choices("汉字abc", k=200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(400_000, 1),
        unspaced_text,
        "=" * 5000,
    ]
    docs = with_conflicting_columns(make_docs(spark, texts), "ids", "back")
    decoded_df = decode_pieces(encode_pieces(docs, model), model, output="back")
    assert collect_sorted_rows(decoded_df, "doc_id", "back") == list(enumerate(texts))
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert collect_sorted_rows(
        encode_pieces(make_docs(spark, [None, ""]), model), "ids"
    ) == [([],), (None,)]
    assert encode_pieces(make_docs(spark, []), model).collect() == []


def test_invalid_ids_decode_to_replacement_characters(spark, model):
    lead_byte_id = int(model.byte_ids[0xC3])
    rows = [(0, [1, 2]), (1, [0, -5, 99_999, None]), (2, [lead_byte_id]), (3, None)]
    decoded_df = decode_pieces(make_df(spark, rows, "n int, ids array<int>"), model)
    assert collect_sorted_rows(decoded_df, "n", "text") == [
        (0, ""),
        (1, "�" * 4),
        (2, "�"),
        (3, None),
    ]


def test_all_sample_documents_round_trip(spark, small_dir):
    valid_df = run_piece_round_trip(spark, small_dir).filter(
        "round_trip AND n_tokens = size(ids)"
    )
    assert valid_df.count() == len(read_sample_rows(small_dir, "documents"))
