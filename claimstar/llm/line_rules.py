"""Line-level cleaning: remove non-prose lines, then flag documents that lose too much text."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimstar.llm import columnar
from claimstar.llm.columnar import Lines, Words
from claimstar.llm.frames import sliced_udf, with_struct_fields

# Characters that are common in markup and spam but rare in prose.
SYMBOLS = "#*$%&|<>"

# Terminal punctuation in common scripts, optionally followed by closing quotes or brackets.
SENTENCE_END = r"""[.!?…:;。！？؟।]["'”’»)\]]*$"""

# Website menu entries, matched against the whole line.
MENU_ENTRIES = (
    "about us",
    "back to top",
    "contact",
    "contact us",
    "home",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)

# Phrases that mark a short line as website boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, punctuation_lines long, navigation_lines long, "
    "boilerplate_lines long, lost_share double, cleaned_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document-level rules, line-level rules and the fraction of text removed."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_fragment_chars: int = 80
    max_punctuation_share: float = 0.25
    min_menu_separators: int = 2
    max_menu_entry_chars: int = 30
    max_boilerplate_chars: int = 200
    menu_entries: tuple[str, ...] = MENU_ENTRIES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.4

    def failing_lines(self, lines: pa.Array) -> dict[str, np.ndarray]:
        """Return a mask of the trimmed lines that fail each rule. Blank lines always pass.

        - ``punctuation``: a short line with no terminal punctuation, or a punctuation-heavy line.
        - ``navigation``: short entries between separators, or a single known menu entry.
        - ``boilerplate``: a short line that contains a boilerplate phrase.
        """
        lengths = pc.utf8_length(lines).to_numpy()

        def match_pattern(pattern: str, max_chars: int) -> np.ndarray:
            mask = lengths <= max_chars
            short_lines = lines.filter(mask)
            mask[mask] = columnar.flags(
                pc.match_substring_regex(short_lines, pattern, ignore_case=True)
            )
            return mask

        def match_any_phrase(
            phrases: tuple[str, ...], template: str, max_chars: int
        ) -> np.ndarray:
            pattern = template.format("|".join(map(re.escape, phrases)))
            return match_pattern(pattern, max_chars) & bool(phrases)

        is_short = lengths <= self.max_fragment_chars
        is_fragment = is_short & ~match_pattern(SENTENCE_END, self.max_fragment_chars)
        # Allow four punctuation marks (two quotes, a comma and a full stop) regardless of length.
        excess_punctuation = columnar.character_counts(lines, string.punctuation) - 4
        n_separators = columnar.character_counts(lines, "|>")
        is_menu_list = (n_separators >= self.min_menu_separators) & (
            lengths <= self.max_menu_entry_chars * (n_separators + 1)
        )
        is_menu_entry = match_any_phrase(
            self.menu_entries, "^(?:{})[[:punct:] ]*$", self.max_menu_entry_chars
        )
        return {
            "punctuation": (lengths > 0) & is_fragment
            | (excess_punctuation > self.max_punctuation_share * lengths),
            "navigation": is_menu_list | is_menu_entry,
            "boilerplate": match_any_phrase(
                self.boilerplate_phrases, "{}", self.max_boilerplate_chars
            ),
        }

    def apply(self, texts: pa.Array) -> pa.StructArray:
        words, lines = Words.of(texts), Lines.of(texts)
        n_repeat_words = words.in_repeated_windows(3)
        base_failed = (words.counts < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * words.counts
        )
        failure_masks = self.failing_lines(lines.trimmed)
        is_removed = np.logical_or.reduce(list(failure_masks.values()))
        lengths = pc.utf8_length(lines.trimmed).to_numpy()
        removed_chars = columnar.row_sums(lengths * is_removed, lines.offsets)
        removed_fraction = removed_chars / np.maximum(
            columnar.row_sums(lengths, lines.offsets), 1
        )
        remaining_lines = columnar.list_array(
            lines.whole.filter(~is_removed).cast(pa.string()),
            columnar.lengths_to_offsets(~is_removed)[lines.offsets],
        )
        return columnar.to_struct_array(
            n_words=words.counts,
            word_chars=words.total(pc.utf8_length(words.vocabulary)),
            n_symbols=columnar.character_counts(texts, SYMBOLS),
            n_dup_lines=lines.duplicates(),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (removed_fraction <= self.max_lost_share),
            **{
                f"{rule}_lines": columnar.row_sums(mask, lines.offsets)
                for rule, mask in failure_masks.items()
            },
            lost_share=removed_fraction,
            cleaned_text=pc.binary_join(remaining_lines, "\n"),
        )


def clean_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add each document's cleaned text, quality flags and metrics, without a shuffle.

    Metrics on the original text are ``n_words`` (split on ASCII whitespace), ``word_chars``
    (characters in those words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words in trigrams that occur at least twice).
    ``base_failed`` flags a text that is too short or too repetitive, regardless of the line rules.

    ``cleaned_text`` excludes the lines counted in ``punctuation_lines``, ``navigation_lines`` and
    ``boilerplate_lines``, and ``lost_share`` is the fraction of characters removed. ``kept`` is
    true unless the document failed the base rules or lost more than ``rules.max_lost_share``.
    Values exactly at a threshold pass.

    A null or empty text has zero counts and an empty cleaned text, and is not kept. Long texts are
    not truncated. Rows are evaluated independently, so duplicate rows get identical results, nulls
    in other columns are preserved and empty input produces empty output. Existing columns with the
    same names as the outputs are overwritten.
    """
    return with_struct_fields(docs, sliced_udf(rules.apply, _RESULT_SCHEMA)(text))
