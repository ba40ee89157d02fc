"""Unigram (Kudo, 2018) encoding and decoding with a SentencePiece vocabulary.

A text is encoded as the piece sequence with the highest total log score, found by running the
Viterbi algorithm over the matches of a double-array trie. Out-of-vocabulary characters use byte
fallback. The ``sentencepiece`` library is only used to read the vocabulary file.

Pieces can only contain leading spaces, so each word is segmented independently together with its
preceding spaces, and each distinct word is segmented only once per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from claimstar.llm import columnar
from claimstar.llm.double_array import DoubleArrayTrie
from claimstar.llm.frames import sliced_udf

# SentencePiece's space marker, and the penalty subtracted from the lowest score for unknown pieces.
SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

_BYTE_FALLBACK = -1


@dataclass(frozen=True)
class UnigramModel:
    """Unigram tokenizer with a trie of text pieces and the log score and decoded bytes of each id.

    The last score is for out-of-vocabulary characters. ``byte_ids`` maps each byte to its piece id.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    adds_space: bool

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        """Load a ``.model`` file that has byte fallback and applies no text normalisation.

        BPE vocabularies store merge ranks instead of log scores. These are converted to log
        probabilities using Zipf's law, which preserves the pieces and ids but not the merge order.
        """
        reader = SentencePieceProcessor(model_file=path)
        surfaces, byte_ids, text_ids = [], {}, []
        for piece_id in range(reader.get_piece_size()):
            piece = reader.id_to_piece(piece_id)
            if reader.is_byte(piece_id):
                surfaces.append(bytes([int(piece.strip("<>"), 16)]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif (
                reader.is_control(piece_id)
                or reader.is_unknown(piece_id)
                or reader.is_unused(piece_id)
            ):
                surfaces.append(
                    "\ufffd".encode() if reader.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                text_ids.append(piece_id)
        probe = "A\u00a0ﬁ\n  b "
        normalized = reader.normalize(probe).replace(SPACE_MARKER, " ")
        spans_words = any(
            b" " in surfaces[piece_id].lstrip(b" ") for piece_id in text_ids
        )
        if (
            len(byte_ids) != 256
            or normalized not in (probe, f" {probe}")
            or spans_words
        ):
            raise ValueError(
                "need byte pieces, no normalisation, and pieces that end with a word"
            )

        text_scores = np.array([reader.get_score(piece_id) for piece_id in text_ids])
        if np.all(text_scores == np.round(text_scores)):
            weights = 1 / (1 + np.argsort(np.argsort(-text_scores, kind="stable")))
            text_scores = np.log(weights / weights.sum())
        scores = np.full(
            len(surfaces) + 1, text_scores.min() - _UNKNOWN_PENALTY, np.float32
        )
        scores[text_ids] = text_scores
        return cls(
            DoubleArrayTrie.of({surfaces[piece_id]: piece_id for piece_id in text_ids}),
            # Sums of float32 scores are exact in float64, so rounding does not affect ties.
            scores.astype(np.float64),
            pa.array([*surfaces, "\ufffd".encode()], pa.large_binary()),
            np.array([byte_ids[byte] for byte in range(256)], np.int32),
            normalized != probe,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids, preserving nulls."""
        texts = texts.cast(pa.string())
        if self.adds_space:
            prefixed = pc.binary_join_element_wise(" ", texts, "")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, offsets = columnar.byte_view(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start[:-1])
        indices, words = columnar.dictionary_encode(
            columnar.strings_from_offsets(data, starts)
        )
        encoded_words = self._segment(words).take(indices)
        text_offsets = columnar.list_offsets(encoded_words)[
            np.searchsorted(starts, offsets)
        ]
        return pa.ListArray.from_arrays(
            text_offsets, encoded_words.flatten(), mask=texts.is_null()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, removing any prefix space added during encoding."""
        flat_ids = pc.fill_null(ids.flatten(), -1).to_numpy()
        offsets = columnar.list_offsets(ids)
        invalid_id = len(self.surfaces) - 1
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids > invalid_id), invalid_id, flat_ids
        )
        pieces = columnar.list_array(self.surfaces.take(flat_ids), offsets)
        text_bytes = pc.binary_join(
            pieces, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        prefix = b" " if self.adds_space else b""
        texts = [
            raw.removeprefix(prefix).decode(errors="replace") for raw in text_bytes
        ]
        return pa.array(texts, pa.string(), mask=columnar.flags(ids.is_null()))

    def _segment(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids of each word's highest-scoring segmentation."""
        data, offsets = columnar.byte_view(words)
        starts, ends, pieces = self._lattice(data, offsets)
        best_path = _viterbi_paths(starts, ends, self.scores[pieces], len(data))
        starts = starts[best_path]
        ends = ends[best_path]
        pieces = pieces[best_path]
        id_counts = np.where(pieces == _BYTE_FALLBACK, ends - starts, 1)
        ids = np.repeat(pieces, id_counts)
        id_offsets = columnar.lengths_to_offsets(id_counts)
        fallback_idx = np.flatnonzero(ids == _BYTE_FALLBACK)
        edge = np.searchsorted(id_offsets, fallback_idx, side="right") - 1
        ids[fallback_idx] = self.byte_ids[
            data[starts[edge] + fallback_idx - id_offsets[edge]]
        ]
        return columnar.list_array(ids, id_offsets[np.searchsorted(starts, offsets)])

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the starts, ends and ids of all matching pieces and byte fallback edges."""
        char_starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        char_ends = np.append(char_starts, np.int32(len(data)))[1:]
        chars_per_word = np.diff(np.searchsorted(char_starts, offsets))
        edges = self.trie.matches(
            data, char_starts, np.repeat(offsets[1:].astype(np.int32), chars_per_word)
        )
        end_by_start = np.zeros(len(data), np.int32)
        end_by_start[char_starts] = char_ends
        end_by_start[edges[0][end_by_start[edges[0]] == edges[1]]] = 0
        oov_starts = np.flatnonzero(end_by_start)
        fallback = [
            oov_starts,
            end_by_start[oov_starts],
            np.full(len(oov_starts), _BYTE_FALLBACK),
        ]
        return np.concatenate((edges, np.array(fallback, np.int32)), axis=1)


def _viterbi_paths(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edge indices, in order, of the highest-scoring path from 0 to ``size``.

    Ties are broken in favour of the longer last edge. Every path passes through the positions that
    no edge spans. The segments between these boundaries are independent, so they are all processed
    together, one byte per vectorized step.
    """
    span_deltas = np.bincount(starts + 1, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    is_boundary = np.cumsum(span_deltas) == 0
    boundaries = np.flatnonzero(is_boundary)
    depth = starts - boundaries[np.cumsum(is_boundary) - 1][starts]
    order = np.argsort(
        depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
    )

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for run_start, run_end in columnar.run_boundaries(depth[order]):
        edges = order[run_start:run_end]
        path_scores = scores[edges] + (best_scores[starts[edges]] if run_start else 0)
        improved = np.flatnonzero(path_scores > best_scores[ends[edges]])
        targets = ends[edges[improved]]
        best_scores[targets], backpointers[targets] = (
            path_scores[improved],
            edges[improved],
        )

    on_path = np.zeros(size + 1, bool)
    positions = boundaries[1:]
    while len(positions):
        on_path[positions] = True
        positions = starts[backpointers[positions]]
        positions = positions[~is_boundary[positions]]
    return backpointers[on_path]


def encode_pieces(
    docs: DataFrame, model: UnigramModel, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Add ``output``, the piece ids of each full text, without BOS or EOS tokens. No shuffle.

    Null text encodes to null and empty text to an empty list. A literal space marker in the text is
    encoded as bytes, so every text round-trips exactly. Ties between segmentations are broken in
    favour of the longer last piece. Duplicate rows get the same ids, nulls in other columns pass
    through, and empty input produces empty output. An existing ``output`` column is replaced.
    """

    def estimate_size(texts: pa.Array) -> pa.Array:
        """Double the byte length to halve the slice size, as the lattice needs extra memory."""
        return pc.multiply(pc.binary_length(texts), 2)

    return docs.withColumn(
        output, sliced_udf(model.encode, "array<int>", estimate_size)(text)
    )


def decode_pieces(
    df: DataFrame, model: UnigramModel, ids: str = "ids", output: str = "text"
) -> DataFrame:
    """Add ``output``, the text decoded from the piece ids, with space markers restored to spaces.

    Null decodes to null and an empty list to empty text. Control ids are skipped. Null or unknown
    ids and invalid UTF-8 decode to U+FFFD. Other rows and columns are handled as in
    :func:`encode_pieces`.
    """

    def estimate_size(id_lists: pa.Array) -> pa.Array:
        return pc.list_value_length(id_lists)

    return df.withColumn(output, sliced_udf(model.decode, "string", estimate_size)(ids))
