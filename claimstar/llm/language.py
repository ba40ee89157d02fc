"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a sample of one language. Fewer
phrases mean higher similarity: ``phrases * log2(sample length) / text length`` estimates the cross
entropy, and the language with the lowest value is predicted. A suffix automaton of the sample finds
each longest match in one step per byte.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    greatest,
    lit,
    pmod,
    substring,
    xxhash64,
)

from claimstar.llm import columnar
from claimstar.llm.frames import sliced_udf, with_struct_fields

UNDETERMINED = "und"

# Texts are split into lanes of this many bytes for vectorized parsing. Parses from different
# offsets converge quickly, so a lane's last bytes nearly always predict the next one's start state.
LANE_BYTES = 256
_WARMUP_BYTES = 64

# Digits, punctuation and whitespace carry little language signal, so each class is normalized to
# a single byte. This frees byte 0 for lane padding.
_CHAR_CLASSES = {
    "0": string.digits,
    ".": string.punctuation,
    " ": "".join(map(chr, range(0x21))),
}
_NORMALIZATION_TABLE = bytes.maketrans(
    "".join(_CHAR_CLASSES.values()).encode(),
    "".join(k * len(v) for k, v in _CHAR_CLASSES.items()).encode(),
)


def normalize_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated normalized bytes and the offset of each text."""
    data, offsets = columnar.byte_view(pc.utf8_lower(texts))
    return (
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
        offsets,
    )


def _parse(
    get_transition: Callable, state: int | np.ndarray, input_columns: Iterable
) -> tuple:
    """Return the final state and the number of phrases started, for one lane or many at once."""
    n_phrases = 0
    for column in input_columns:
        entry = get_transition(state + column)
        n_phrases += entry & 1
        state = entry >> 1
    return state, n_phrases


@dataclass(frozen=True)
class SuffixAutomaton:
    """The transitions of the minimal automaton that accepts every substring of a sample."""

    length: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        """Build the automaton incrementally in linear time (Blumer et al., 1985)."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, max_lengths, last = [-1], [0], 0
        for symbol in sample:
            state, last = last, len(transitions)
            transitions.append({})
            max_lengths.append(max_lengths[state] + 1)
            suffix_links.append(0)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            next_state = transitions[state][symbol]
            if max_lengths[next_state] == max_lengths[state] + 1:
                suffix_links[last] = next_state
                continue
            clone = len(transitions)
            transitions.append(dict(transitions[next_state]))
            max_lengths.append(max_lengths[state] + 1)
            suffix_links.append(suffix_links[next_state])
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == next_state:
                transitions[state][symbol] = clone
                state = suffix_links[state]
        return cls(
            len(sample),
            np.repeat(
                np.arange(len(transitions), dtype=np.int32),
                [len(edges) for edges in transitions],
            ),
            np.fromiter(
                (symbol for edges in transitions for symbol in edges), np.uint8
            ),
            np.fromiter(
                (target for edges in transitions for target in edges.values()), np.int32
            ),
        )

    def phrases(self, lanes: np.ndarray, is_continuation: np.ndarray) -> np.ndarray:
        """Count the longest matches that start in each column of ``lanes``.

        An unseen byte counts as one match. A lane flagged in ``is_continuation`` resumes from the
        predicted end state of the previous lane. Mispredicted lanes are parsed again, so the counts
        equal those of a single sequential pass.
        """
        byte_to_column, table, initial_state = self._parsing_table()
        initial_states = np.full(lanes.shape[1], initial_state, np.int32)
        predicted_states, _ = _parse(
            table.take, initial_states, map(byte_to_column.take, lanes[-_WARMUP_BYTES:])
        )
        start_states = np.where(
            is_continuation, np.roll(predicted_states, 1), initial_states
        )
        end_states, phrase_counts = _parse(
            table.take, start_states, map(byte_to_column.take, lanes)
        )
        for lane in np.flatnonzero(is_continuation).tolist():
            if start_states[lane] != end_states[lane - 1]:
                input_columns = byte_to_column[lanes[:, lane]].tolist()
                end_states[lane], phrase_counts[lane] = _parse(
                    table.item, end_states.item(lane - 1), input_columns
                )
        return phrase_counts

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the byte-to-column mapping, a dense transition table and the start row's offset.

        Each entry is twice the offset of the next row, plus 1 if a phrase starts. If the automaton
        has no transition, the next phrase starts at the root. The table is rebuilt on each call so
        that a task holds only one language's table in memory at a time.
        """
        alphabet = np.unique(self.symbols)
        byte_to_column = np.ones(256, np.uint8)
        byte_to_column[0], byte_to_column[alphabet] = 0, np.arange(len(alphabet)) + 2
        width = len(alphabet) + 2
        no_match_state = int(self.targets.max(initial=0)) + 1
        entries = 2 * width * self.targets
        from_root = self.sources == 0
        fallback_row = np.full(width, 2 * width * no_match_state + 1, np.int32)
        fallback_row[0] -= 1
        fallback_row[byte_to_column[self.symbols[from_root]]] = entries[from_root] + 1
        table = np.tile(fallback_row, no_match_state + 1)
        table[self.sources * width + byte_to_column[self.symbols]] = entries
        return byte_to_column, table, width * no_match_state


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def entropies(self, texts: pa.Array) -> np.ndarray:
        """Estimate cross entropy in bits per byte for each text (rows) and language (columns)."""
        data, offsets = normalize_bytes(texts)
        lengths = np.diff(offsets)
        lane_offsets = columnar.lengths_to_offsets(-(-lengths // LANE_BYTES))
        padded = np.zeros(lane_offsets[-1] * LANE_BYTES, np.uint8)
        for padded_start, start, length in zip(
            lane_offsets * LANE_BYTES, offsets, lengths
        ):
            padded[padded_start : padded_start + length] = data[start : start + length]
        lanes = np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T)
        is_continuation = ~np.isin(np.arange(lane_offsets[-1]), lane_offsets)
        bits = np.empty((len(texts), len(self.automata)))
        for language_index, automaton in enumerate(self.automata.values()):
            phrase_counts = columnar.row_sums(
                automaton.phrases(lanes, is_continuation), lane_offsets
            )
            # Each phrase is encoded as either a position in the sample or a literal byte.
            bits[:, language_index] = phrase_counts * math.log2(automaton.length + 256)
        return bits / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        is_classifiable = columnar.flags(
            pc.match_substring_regex(texts, r"\pL")
        ) & bool(self.automata)
        entropies = np.pad(
            self.entropies(texts), [(0, 0), (0, 2)], constant_values=np.inf
        )[is_classifiable]
        best, second_best = np.sort(entropies)[:, :2].T
        label_indices = np.full(len(texts), len(self.automata))
        scores = np.zeros(len(texts))
        label_indices[is_classifiable], scores[is_classifiable] = (
            entropies.argmin(axis=1),
            1 - best / second_best,
        )
        labels = pa.array([*self.automata, UNDETERMINED])
        return columnar.to_struct_array(
            lang_pred=labels.take(label_indices), score=scores
        )


def train_language_model(
    labelled_docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_rows: int = 160,
    excerpt_chars: int = 300,
    max_excerpts: int = 16_000,
) -> LanguageModel:
    """Build each language's automaton from a bounded sample of its labelled rows.

    For each language, take the ``sample_rows`` distinct texts with the lowest hashes and extract
    ``excerpt_chars`` characters from each at a hash-derived offset. If the total exceeds
    ``max_excerpts``, the limit is lowered for every language. Only the excerpts are collected to
    the driver, and the model uses about 7 kB per excerpt. Rows with a null label or a null or empty
    text are ignored, and duplicate rows count once.
    """
    text_hash = xxhash64(text)
    start = 1 + pmod(
        text_hash, greatest(F.length(text) - excerpt_chars, lit(0)) + 1
    ).cast("int")
    excerpts = labelled_docs.filter(col(label).isNotNull() & (col(text) != "")).select(
        col(label).cast("string").alias("language"),
        text_hash.alias("lot"),
        substring(text, start, excerpt_chars).alias("excerpt"),
    )
    # Spark applies the rank limit within each task before the shuffle.
    rank = dense_rank().over(Window.partitionBy("language").orderBy("lot"))
    sample = (
        excerpts.withColumn("place", rank)
        .filter(col("place") <= sample_rows)
        .distinct()
    )
    automata = {}
    collected_rows = sample.orderBy("place", "lot", "language").take(max_excerpts)
    for language, rows in groupby(sorted(collected_rows), lambda row: row.language):
        sample_text = pa.array([" ".join(row.excerpt for row in rows)])
        automata[language] = SuffixAutomaton.of(
            normalize_bytes(sample_text)[0].tobytes()
        )
    return LanguageModel(automata)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed from each row's full text without a shuffle.

    The score is the fraction of bits that the best language saves over the second best. It is 0 for
    a tie, which is broken by language name, and 1 if the model has only one language. Null, empty
    or letterless texts get ``und`` with score 0, as do all texts if the model has no languages.
    Duplicate rows get identical results, nulls in other columns are preserved and empty input
    produces empty output. Existing columns with the same names as the outputs are overwritten.
    """
    return with_struct_fields(
        docs, sliced_udf(model.predict, "lang_pred string, score double")(text)
    )
