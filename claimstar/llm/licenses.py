"""Detect short license notices with fuzzy matching.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, at least one of which must appear
unchanged in any match. A single Aho-Corasick pass finds the seeds of all notices, and only a small
window around each seed is verified with the ``regex`` library's fuzzy matching.

Text is normalized before matching: words are runs of ASCII letters, digits and non-ASCII
characters, with A-Z lowercased and a single space between words. Punctuation, line breaks and
comment markers do not count as edits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    length,
    lit,
    transform,
)

from claimstar.llm.frames import sliced_udf, with_struct_fields


class Notice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    wording: str
    max_edits: int = 0


# Standard short notices for common licenses. Phrases within a few edits of another license's
# notice require an exact match.
NOTICES = (
    Notice("agpl", "GNU Affero General Public License", 2),
    Notice("apache-2.0", "Apache License, Version 2.0", 1),
    Notice("apache", "licensed under the Apache License", 3),
    Notice("bsd", "Redistribution and use in source and binary forms", 4),
    Notice("cc-by", "CC BY"),
    Notice("cc-by", "Creative Commons Attribution", 3),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Attribution-NonCommercial", 2),
    Notice("cc-by-nd", "CC BY-ND"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Attribution-ShareAlike", 2),
    Notice("cc0", "CC0 1.0 Universal", 1),
    Notice("gpl", "General Public License", 2),
    Notice("lgpl", "GNU Lesser General Public License", 2),
    Notice("mit", "MIT License"),
    Notice("mit", "under the MIT License", 1),
    Notice("mit", "Permission is hereby granted, free of charge", 4),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "All rights reserved", 2),
)

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD.match(chr(code)) else 0x20 for code in bytes(range(256)).lower()
)
_MATCH_TYPE = pa.struct(
    [("label", pa.string()), ("wording", pa.string())]
    + [(name, pa.int64()) for name in ("word", "start", "end", "edits")]
)
_RESULT_SCHEMA = (
    "n_words long, notices array<struct<"
    "label: string, wording: string, word: long, start: long, end: long, edits: long>>"
)


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


class _Hit(NamedTuple):
    """A match in the normalized text, which has a space before and after every word."""

    start: int
    end: int
    edits: int
    notice: int


class NoticeFinder:
    """Matches notices using an Aho-Corasick seed index and one fuzzy regex verifier per notice."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._notices = [
            n._replace(wording=b" ".join(_tokenize(n.wording)).decode())
            for n in notices
        ]
        if not notices or any(len(n.wording) <= 2 * n.max_edits for n in self._notices):
            raise ValueError(
                "give at least one notice, each over twice as long as its edits"
            )
        self._verifiers = [
            regex.compile(f"(?b)(?<= )(?! )(?:{wording}){{e<={max_edits}}}(?<! )(?= )")
            for _, wording, max_edits in self._notices
        ]
        seed_locations = defaultdict(list)
        for notice_index, (_, wording, max_edits) in enumerate(self._notices):
            boundaries = [
                len(wording) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in pairwise(boundaries):
                seed_locations[wording[start:end]].append((notice_index, end))
        self._seeds = ahocorasick.Automaton()
        for seed, locations in seed_locations.items():
            self._seeds.add_word(seed, locations)
        self._seeds.make_automaton()

    def scan(self, texts: pa.Array) -> pa.StructArray:
        word_counts, matches = [], []
        for text in texts.to_pylist():
            words = _tokenize(text or "")
            normalized = b" ".join([b"", *words, b""]).decode()
            word_counts.append(len(words))
            matches.append(
                list(
                    self._located(
                        _resolve_overlaps(self._verified(normalized)), normalized, text
                    )
                )
            )
        columns = [
            pa.array(word_counts, pa.int64()),
            pa.array(matches, pa.list_(_MATCH_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "notices"])

    def _verified(self, normalized: str) -> Iterator[_Hit]:
        candidates = {
            (notice_index, end_index + 1 - seed_end)
            for end_index, locations in self._seeds.iter(normalized)
            for notice_index, seed_end in locations
        }
        for notice_index, start in candidates:
            _, wording, max_edits = self._notices[notice_index]
            window_start = max(start - max_edits - 1, 0)
            window = normalized[window_start : start + len(wording) + max_edits + 1]
            if match := self._verifiers[notice_index].search(window):
                span = window_start + match.start(), window_start + match.end()
                yield _Hit(*span, sum(match.fuzzy_counts), notice_index)

    def _located(self, hits: list[_Hit], normalized: str, text: str) -> Iterator[tuple]:
        """Yield hits in order, each with its first word's index and span in the original text."""
        word_spans = [word.span() for word in _WORD.finditer(text)] if hits else []
        first_word, prev_start = -1, 0
        for hit in sorted(hits):
            first_word = first_word + normalized.count(" ", prev_start, hit.start)
            prev_start = hit.start
            last_word = first_word + normalized.count(" ", hit.start, hit.end)
            label, wording, _ = self._notices[hit.notice]
            yield label, wording, first_word, word_spans[first_word][0], word_spans[
                last_word
            ][1], hit.edits


def _resolve_overlaps(hits: Iterator[_Hit]) -> list[_Hit]:
    """Among overlapping matches of a notice, keep the one with fewest edits, or all exact ones."""
    resolved: list[_Hit] = []
    for hit in sorted(set(hits), key=lambda hit: (hit.notice, hit)):
        previous = (
            resolved[-1] if resolved and resolved[-1].notice == hit.notice else None
        )
        if (
            previous is None
            or previous.end <= hit.start
            or previous.edits == hit.edits == 0
        ):
            resolved.append(hit)
        elif hit.edits < previous.edits:
            resolved[-1] = hit
    return resolved


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, text: str = "text"
) -> DataFrame:
    """Add the license notices found in each document, without a shuffle.

    The ``notices`` column lists matches by position. Each has the notice's ``label`` and normalized
    ``wording``, the index of its first ``word`` among the text's ``n_words``, its ``start`` and
    exclusive ``end`` in code points of the original text (all zero-based), and its edit distance,
    ``edits``. Matches align to word boundaries. ``labels`` holds the sorted distinct labels, and
    ``score`` is the highest ``1 - edits / length(wording)``, or 0 if there is no match.

    Null or empty texts have no words or matches, and long texts are not truncated. Different
    notices that match at the same position are listed in the order given. Rows are scanned
    independently, so duplicate rows get identical results, nulls in other columns are preserved and
    empty input produces empty output. Existing columns with the same names as the outputs are
    overwritten.
    """
    scanned = with_struct_fields(
        docs, sliced_udf(NoticeFinder(notices).scan, _RESULT_SCHEMA)(text)
    )
    match_scores = transform(
        "notices", lambda match: 1 - match.edits / length(match.wording)
    )
    return scanned.withColumns(
        {
            "labels": array_sort(array_distinct("notices.label")),
            "score": coalesce(array_max(match_scores), lit(0.0)),
        }
    )
