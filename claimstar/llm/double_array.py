"""A double-array trie over bytes (Aoe, 1989), with vectorized prefix search from many offsets."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

# The search for a free base starts this many slots from the end, which keeps construction linear.
_SEARCHED_SLOTS = 512


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where node ``n`` has child ``base[n] + b`` on byte ``b`` if its ``check`` equals ``n``.

    ``value`` holds the value of the key that ends at each node, or -1 if none. The root is node 0.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        bases, checks, values = {}, {}, {}
        occupied = 1
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[node], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            # One bit per slot. Pick the first base where no child collides with an occupied slot.
            min_base = max(occupied.bit_length() - _SEARCHED_SLOTS, 0)
            collisions = 0
            for byte in children:
                collisions |= occupied >> (min_base + byte)
            bases[node] = base = (
                min_base + (~collisions & (collisions + 1)).bit_length() - 1
            )
            occupied |= sum(1 << byte for byte in children) << base
            for byte, child_keys in children.items():
                checks[base + byte] = node
                queue.append((base + byte, depth + 1, child_keys))

        def to_dense(sparse: dict[int, int], default: int) -> np.ndarray:
            array = np.full(occupied.bit_length() + 256, default, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(to_dense(bases, 0), to_dense(checks, -1), to_dense(values, -1))

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Find all keys in ``data`` that begin at one of ``starts`` and end within its limit.

        The three rows of the result are the matches' start offsets, exclusive ends and values.
        """
        results, length = [np.empty((3, 0), np.int32)], 0
        nodes = np.zeros(len(starts), np.int32)
        while len(starts):
            children = self.base.take(nodes) + data.take(starts + length)
            length += 1
            has_child = self.check.take(children) == nodes
            values = self.value.take(children)
            matched = np.flatnonzero(has_child & (values >= 0))
            results.append(
                np.array(
                    [starts[matched], starts[matched] + length, values[matched]],
                    np.int32,
                )
            )
            active = np.flatnonzero(has_child & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            nodes = children[active]
        return np.concatenate(results, axis=1)
