"""ASCII-only text normalization that preserves accented and non-Latin characters."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    nullif,
    translate,
    trim,
    try_element_at,
    when,
)


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing spaces; return null if the result is empty."""
    return nullif(trim(text), lit(""))


def ascii_upper(text: Column) -> Column:
    """Uppercase only the ASCII letters a to z."""
    uppercased = translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return when(text.rlike("[a-z]"), uppercased).otherwise(text)


def normalize_label(text: Column, labels: Sequence[str]) -> Column:
    """Return the label matching ``text`` ignoring ASCII case, or ``text`` if none matches."""
    label_map = create_map(
        *(lit(part) for label in labels for part in (label.upper(), label))
    )
    normalized = coalesce(try_element_at(label_map, ascii_upper(text)), text)
    return when(text.isin(*labels), text).otherwise(normalized)
