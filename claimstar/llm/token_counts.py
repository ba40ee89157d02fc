"""Compute exact token counts without encoding full documents.

A pre-token is a span of text whose boundaries no piece crosses, usually a word or punctuation mark.
A corpus has far fewer distinct pre-tokens than occurrences, so each is encoded once, and a
document's count is the sum of ``frequency * pieces`` over its pre-tokens. Per-document token ids
are never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from tokenizers import Tokenizer

from claimstar.llm import columnar
from claimstar.llm.frames import sliced_udf, with_struct_fields
from claimstar.operators.joins import skew_safe_join
from claimstar.runtime.scratch import materialize

_MAX_COMMON_TOKEN_BYTES = 64
_PROBE_TEXT = "It's one, two.  Three\n\n4.5,\tsix...\u00a0 seven \n"


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of pre-tokens and each text's offset into it.

    Texts are split before whitespace that follows non-whitespace, and before a full stop or comma
    that follows an ASCII letter. Normalisation and any further splitting are left to the tokenizer.
    """
    data, offsets = columnar.byte_view(texts)
    padded = np.concatenate((np.zeros(3, np.uint8), data))
    spaces = np.flatnonzero((data == 0x20) | (data >= 0x09) & (data <= 0x0D))
    # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    may_follow_space = (padded[spaces + 1] == 0xC2) | np.isin(
        padded[spaces], (0xE1, 0xE2, 0xE3)
    )
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = padded[punctuation + 2] | 0x20
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True
    is_start[spaces[(padded[spaces + 2] > 0x20) & ~may_follow_space]] = True
    is_start[punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = True
    starts = np.flatnonzero(is_start[:-1])
    return columnar.strings_from_offsets(data, starts), np.searchsorted(starts, offsets)


def piece_counts(tokenizer: Tokenizer, pre_tokens: pa.Array) -> pa.Array:
    """Return the number of pieces each pre-token encodes to."""
    texts = pre_tokens.to_pylist()
    return pa.array(
        [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts],
        "int32",
    )


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` JSON file and validate that it respects pre-token boundaries."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    full_ids, *split_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [probe, *pre_tokenize(pa.array([probe]))[0].to_pylist()]
    )
    if tokenizer.pre_tokenizer is None or full_ids != [
        id_ for ids in split_ids for id_ in ids
    ]:
        raise ValueError("the tokenizer must split text at white space and punctuation")
    return tokenizer


def pre_token_table(
    docs: DataFrame, tokenizer: Tokenizer, text: str = "text"
) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and ``pieces``."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in columnar.slice_by_size(batch[0], pc.binary_length(batch[0])):
                ids, vocabulary = columnar.dictionary_encode(pre_tokenize(texts)[0])
                names = ["pre_token", "occurrences"]
                yield pa.record_batch(
                    [vocabulary.cast(pa.string()), np.bincount(ids)], names
                )

    return (
        docs.select(text)
        .mapInArrow(count_pre_tokens, "pre_token string, occurrences long")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn(
            "pieces", sliced_udf(partial(piece_counts, tokenizer), "int")("pre_token")
        )
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    max_common: int = 600_000,
) -> DataFrame:
    """Return the ``keep`` columns, UTF-8 size ``n_bytes`` and ``n_tokens`` for each document.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. Counts match that library's with no
    special tokens added, truncation or padding; a special token in the text counts as one token.

    Frequent pre-tokens would be hot join keys, so up to ``max_common`` of them, at most 64 bytes
    each, are sent to every task for a map-side join. The rest use a shuffle join, so this setting
    never affects the counts.

    Null or empty text has 0 bytes and 0 tokens, and long text is counted in full. Duplicate rows
    and rows with null ids are preserved, and empty input produces empty output. Other columns are
    not read, and a ``keep`` column with the same name as an output column is replaced.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    lookup = materialize(pre_token_table(docs, tokenizer, text), "pre-tokens")
    common_tokens, common_pieces = _most_common_pre_tokens(lookup, max_common)

    def join_common(texts: pa.Array) -> pa.Array:
        pre_tokens, starts = pre_tokenize(texts)
        indices, vocabulary = columnar.dictionary_encode(pre_tokens)
        keys = columnar.parent_row_indices(starts) * len(vocabulary) + indices
        keys, frequency = np.unique(keys, return_counts=True)
        rows, ids = np.divmod(keys, len(vocabulary))
        matches = pc.index_in(common_tokens, vocabulary.cast(common_tokens.type))
        pieces = np.full(len(vocabulary), -1)
        pieces[matches.drop_null().to_numpy()] = common_pieces.filter(
            matches.is_valid()
        )
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        is_rare = pieces[ids] < 0
        rare_tokens = columnar.to_struct_array(
            pre_token=vocabulary.take(ids[is_rare]), frequency=frequency[is_rare]
        )
        return columnar.to_struct_array(
            n_bytes=pc.fill_null(pc.binary_length(texts), 0),
            common=columnar.row_sums(
                np.where(is_rare, 0, frequency * pieces[ids]), offsets
            ),
            others=columnar.list_array(
                rare_tokens, columnar.lengths_to_offsets(is_rare)[offsets]
            ),
        )

    schema = "n_bytes long, common long, others array<struct<pre_token: string, frequency: int>>"
    partial_counts = materialize(
        docs.select(
            struct(*keep).alias("kept"),
            sliced_udf(join_common, schema)(text).alias("n"),
        ).select("kept", "n.*", monotonically_increasing_id().alias("row")),
        "token-sums",
    )
    rare_counts = (
        skew_safe_join(
            partial_counts.select("row", inline("others")),
            lookup,
            ["pre_token"],
            "inner",
            "row",
        )
        .groupBy("row")
        .agg(F.sum(col("frequency").cast("long") * col("pieces")).alias("rare"))
    )
    counts_sql = "struct(n_bytes, common + coalesce(rare, 0) AS n_tokens)"
    totals = partial_counts.join(rare_counts, "row", "left").select(
        "kept.*", expr(counts_sql).alias("_counts")
    )
    return with_struct_fields(totals, col("_counts")).drop("_counts")


def _most_common_pre_tokens(lookup: DataFrame, limit: int) -> tuple[pa.Array, pa.Array]:
    """Return the most frequent short pre-tokens and their piece counts.

    Uses a frequency histogram to avoid a global sort.
    """
    candidates = lookup.filter(octet_length("pre_token") <= _MAX_COMMON_TOKEN_BYTES)
    bucket = floor(8 * log2("occurrences"))
    histogram = sorted(candidates.groupBy(bucket).count().collect(), reverse=True)
    within_limit = np.cumsum([count for _, count in histogram]) <= limit
    top_buckets = [value for (value, _), fits in zip(histogram, within_limit) if fits]
    selected = (
        candidates.filter(bucket.isin(top_buckets))
        .select("pre_token", "pieces")
        .toArrow()
    )
    return selected["pre_token"].combine_chunks(), selected["pieces"].combine_chunks()
