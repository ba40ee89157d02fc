"""Word shingling and candidate signatures for a Jaccard similarity threshold."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from claimstar.llm import columnar
from claimstar.llm.columnar import Words


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class _SignatureLayout(NamedTuple):
    """Signature parameters for pairs where the smaller set's size has bit length ``size_bits``."""

    size_bits: int
    groups: int
    shown: int
    slack: int


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity threshold for near-duplicate texts.

    Two texts link if their sets of ``width``-word shingles are at least ``percent`` % similar.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return 1 - self.percent / 100

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
        """
        words = Words.of(pc.ascii_lower(texts))
        word_bytes = words.vocabulary.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            words.ids
        ]
        remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(len(hashes))
        shingles = hashes
        for step in range(1, self.width):
            shingles = _splitmix64(shingles) + np.roll(hashes, -step) * (
                remaining > step
            )
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        sets = []
        for start, count in zip(words.offsets.tolist(), counts.tolist()):
            ordered = np.sort(shingles[start : start + count].view(np.int64))
            sets.append(np.delete(ordered, np.flatnonzero(ordered[1:] == ordered[:-1])))
        return sets

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's signatures. Any two linked sets have several in common.

        Shingles are bucketed by hash, and each signature is a bucket's checksum. Two linked sets
        differ in a bounded number of shingles, and so in at most that many buckets. If each emits
        signatures for that many of its largest buckets plus ``slack + 1`` more, both include the
        ``slack + 1`` largest buckets on which they agree.
        """
        signatures, hashes = [], shingles.view(np.uint64)
        for layout in self._layouts(len(hashes)):
            buckets = (hashes % layout.groups).astype(np.intp)
            checksums = (
                np.arange(layout.groups, dtype=np.uint64) * 64 + layout.size_bits
            )
            np.add.at(checksums, buckets, hashes)
            by_size = np.argsort(
                -np.bincount(buckets, minlength=layout.groups), kind="stable"
            )
            signatures.append(checksums[by_size[: layout.shown]])
        return np.concatenate(signatures).view(np.int64)

    def signatures_to_isolate(self, size: int) -> int:
        """Return how many unshared signatures prove that a set of this size has no links."""
        layouts = list(self._layouts(size))
        return sum(layout.shown for layout in layouts) - min(
            layout.slack for layout in layouts
        )

    def _layouts(self, size: int) -> Iterator[_SignatureLayout]:
        min_match_size = -(-size * self.percent // 100)
        for bits in range(min_match_size.bit_length(), size.bit_length() + 1):
            max_diff, own_diff = (
                self._differences(n) for n in (2**bits - 1, min(size, 2**bits - 1))
            )
            slack = max_diff // 8 + 1
            yield _SignatureLayout(
                bits, max_diff + 2 * slack + 1, own_diff + slack + 1, slack
            )

    def _differences(self, smaller_size: int) -> int:
        """Return the maximum size of the symmetric difference between two linked sets."""
        return smaller_size * (100 - self.percent) // self.percent


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = columnar.lengths_to_offsets([len(array) for array in arrays])
    return columnar.list_array(np.concatenate(arrays), offsets)


def to_numpy_arrays(lists: pa.Array) -> list[np.ndarray]:
    return np.split(lists.flatten().to_numpy(), columnar.list_offsets(lists)[1:-1])
