"""NumPy and Arrow helpers for use inside tasks. Null texts are treated as empty throughout."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of roughly this many bytes to bound Python worker memory.
SLICE_BYTES = 2 * 2**20
_BYTES_PER_ROW = 64


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes, and their start offsets plus the final end."""
    binary = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Build a zero-copy string array over ``data``, split at the offsets in ``starts``."""
    offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    return pa.LargeStringArray.from_buffers(len(starts), offsets, pa.py_buffer(data))


def slice_by_size(rows: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Yield balanced slices of whole rows whose ``sizes`` sum to roughly ``SLICE_BYTES``."""
    cumulative_bytes = np.cumsum(
        pc.fill_null(sizes, 0).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    )
    total_bytes = int(cumulative_bytes.max(initial=1))
    for start, end in run_boundaries(
        (cumulative_bytes - 1) * round(total_bytes / SLICE_BYTES) // total_bytes
    ):
        yield rows.slice(start, end - start)


def run_boundaries(keys: np.ndarray) -> Iterable[tuple[int, int]]:
    """Return the start and exclusive end of each run of equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(keys)]) if len(keys) else ()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column ``key``. Input must be sorted by ``key``."""
    buffered, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in run_boundaries(keys):
            if buffered and keys[start] != current_key:
                yield pa.concat_batches(buffered)
                buffered = []
            current_key = keys[start]
            buffered.append(batch.slice(start, end - start))
    if buffered:
        yield pa.concat_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer or boolean array. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())


def flags(booleans: pa.Array) -> np.ndarray:
    return pc.fill_null(booleans, False).to_numpy(zero_copy_only=False)


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index, and the dictionary of distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def composite_keys(*columns: np.ndarray) -> np.ndarray:
    """Combine non-negative columns into integer keys that match exactly when all columns match."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        base = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + column
    return keys


def duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and all but one occurrence of each."""
    order = np.argsort(keys)
    tie_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[tie_indices + 1]] = True
    is_duplicated = is_redundant.copy()
    is_duplicated[order[tie_indices]] = True
    return is_duplicated, is_redundant


class Words(NamedTuple):
    """Texts split on ASCII whitespace, with each word encoded as a vocabulary index."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        tokens = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        ids, vocabulary = dictionary_encode(tokens.flatten())
        non_empty = ids != pc.index(vocabulary, "").as_py()
        return cls(
            ids[non_empty],
            lengths_to_offsets(row_sums(non_empty, list_offsets(tokens))),
            vocabulary,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum over each text's words, given one integer or boolean per vocabulary entry."""
        return row_sums(np.asarray(vocab_values)[self.ids], self.offsets)

    def in_repeated_windows(self, n: int) -> np.ndarray:
        """Count each text's words covered by an ``n``-gram that repeats within that text."""
        row_indices = parent_row_indices(self.offsets)
        starts = np.flatnonzero(
            np.arange(len(row_indices)) + n <= self.offsets[row_indices + 1]
        )
        ngram_keys = composite_keys(
            row_indices[starts], *(self.ids[starts + i] for i in range(n))
        )
        repeated_starts = starts[duplicate_masks(ngram_keys)[0]]
        is_covered = np.zeros(len(row_indices), bool)
        for i in range(n):
            is_covered[repeated_starts + i] = True
        return row_sums(is_covered, self.offsets)


class Lines(NamedTuple):
    """Texts split on ``\\n``, with each line stored both raw and trimmed of ASCII whitespace."""

    whole: pa.Array
    trimmed: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Lines:
        lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
        raw_lines = lines.flatten()
        return cls(raw_lines, pc.ascii_trim_whitespace(raw_lines), list_offsets(lines))

    @property
    def worded(self) -> np.ndarray:
        return pc.binary_length(self.trimmed).to_numpy() > 0

    def duplicates(self) -> np.ndarray:
        """Count the non-blank lines in each text that duplicate an earlier line."""
        _, is_redundant = duplicate_masks(
            composite_keys(
                parent_row_indices(self.offsets), dictionary_encode(self.whole)[0]
            )
        )
        return row_sums(is_redundant & self.worded, self.offsets)


def character_counts(texts: pa.Array, characters: str) -> np.ndarray:
    """Count the total occurrences of the given ASCII characters in each text."""
    data, offsets = byte_view(texts)
    lookup_table = bytes(code in characters.encode("ascii") for code in range(256))
    positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(lookup_table), bool)
    )
    return np.diff(np.searchsorted(positions, offsets))


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
