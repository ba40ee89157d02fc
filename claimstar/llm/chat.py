"""Format conversations of typed content parts as training text, and compute verification digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    col,
    collect_list,
    expr,
    lit,
    lower,
    named_struct,
    octet_length,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from claimstar.llm import columnar
from claimstar.llm.chat_template import (
    Flattener,
    Template,
    parse_turns,
    parse_part,
    unescape,
)
from claimstar.llm.frames import running_total, sliced_udf
from claimstar.llm.unigram import UnigramModel
from claimstar.operators.skew import HotKeys

_SEGMENT_SCHEMA = (
    "formatted string, loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<start: long, type: string, uri: string, n_tokens: long>>, "
    "n_turns long, n_tokens long"
)
_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 binary, loss_chars long, loss_sha256 binary, "
    "formatted_chars long, n_attachments long, n_tokens long"
)
_SKEW_THRESHOLD_TURNS = 500
_DIGESTS_PER_BATCH = 4096


def text_parts(text: Column | str) -> Column:
    """Wrap a plain text column in an array containing a single text part."""
    return array(named_struct(lit("type"), lit("text"), lit("text"), text))


def format_conversations(
    turns_df: DataFrame,
    tokenizer: UnigramModel,
    template: Template = Template(),
    max_turns: int = 128,
) -> DataFrame:
    """Return one row of training text per ``conv_id`` and ``segment`` of up to ``max_turns`` turns.

    ``turns_df`` needs ``conv_id``, ``turn``, ``role`` and ``parts``; other columns are ignored. A
    part is a struct with a ``type`` and any of ``text``, ``uri``, ``width``, ``height``,
    ``seconds`` and ``pages``. Segments are numbered from 0 and concatenate to the full
    conversation, so a very large conversation can be formatted across many tasks. A first segment
    with fewer than ``max_turns`` turns holds the entire conversation and is flagged ``whole``.

    ``formatted`` is the text of ``n_turns`` turns. ``loss_spans`` locates the trained roles' text
    within it, and ``attachments`` lists the placeholders with their URIs and expanded token counts.
    ``n_tokens`` is the sum of attachment tokens, control tokens and text tokens from ``tokenizer``.

    Turns are ordered by ``turn`` (nulls last), then by role and parts; duplicate rows are kept. A
    null role, text, part or parts array is treated as empty, and rows with a null ``conv_id`` form
    one conversation. Long texts are not truncated. Empty input produces an empty result.
    """
    turns_df = turns_df.select("conv_id", "turn", "role", "parts")
    order_by = [asc_nulls_last("turn"), "role", "parts"]
    segment_type = to_arrow_type(StructType.fromDDL(_SEGMENT_SCHEMA))

    def group_into_segments(numbered_df: DataFrame) -> DataFrame:
        text_bytes = F.sum(octet_length(to_json("parts"))).alias("size")
        sorted_turns = array_sort(collect_list(struct("place", "role", "parts"))).alias(
            "turns"
        )
        segment = expr(f"place div {max_turns} AS segment")
        return numbered_df.groupBy("conv_id", segment).agg(
            struct(text_bytes, sorted_turns).alias("own")
        )

    def format_segments(batch: pa.Array) -> pa.Array:
        flatteners = [
            _flatten_turns(turns, template)
            for turns in batch.field("turns").to_pylist()
        ]
        tokens = tokenizer.encode(
            pa.array([text for flattener in flatteners for text in flattener.plain])
        )
        text_offsets = columnar.lengths_to_offsets(
            [len(flattener.plain) for flattener in flatteners]
        )
        token_counts = np.diff(columnar.list_offsets(tokens)[text_offsets]).tolist()
        return pa.array(
            [_segment_row(*pair) for pair in zip(flatteners, token_counts)],
            segment_type,
        )

    hot_keys = HotKeys.find(turns_df, ["conv_id"], _SKEW_THRESHOLD_TURNS)
    regular_df, skewed_df = hot_keys.split(turns_df) if hot_keys else (turns_df, None)
    turn_index = row_number().over(Window.partitionBy("conv_id").orderBy(*order_by)) - 1
    segments_df = group_into_segments(
        regular_df.withColumn("place", turn_index.cast("long"))
    )
    if hot_keys:
        numbered_skewed_df = running_total(
            skewed_df, col("conv_id"), order_by, lit(1), "place"
        )
        segments_df = segments_df.unionByName(group_into_segments(numbered_skewed_df))
    formatted = sliced_udf(
        format_segments, _SEGMENT_SCHEMA, lambda batch: batch.field("size")
    )("own")
    is_whole = f"segment = 0 AND flat.n_turns < {max_turns} AS whole"
    return segments_df.withColumn("flat", formatted).selectExpr(
        "conv_id", "segment", is_whole, "flat.*"
    )


def _flatten_turns(turns: list[dict], template: Template) -> Flattener:
    flattener = Flattener(template)
    for turn in turns:
        flattener.add_turn(
            turn["role"], (parse_part(part) for part in turn["parts"] or () if part)
        )
    return flattener


def _segment_row(flattener: Flattener, n_text_tokens: int) -> tuple:
    n_tokens = (
        n_text_tokens
        + flattener.control_tokens
        + sum(count for *_, count in flattener.attachments)
    )
    return (
        flattener.formatted,
        flattener.loss_spans,
        flattener.attachments,
        flattener.control_tokens // 2,
        n_tokens,
    )


def conversation_digests(segments_df: DataFrame) -> DataFrame:
    """Parse formatted segments into hashes and counts per ``conv_id`` for round-trip verification.

    ``turns_sha256`` hashes each turn's role and content, each followed by a newline.
    ``loss_sha256`` hashes the ``loss_chars`` unescaped characters covered by the loss mask.

    A ``whole`` segment is hashed map-side, so only its digest is shuffled. Hashing is sequential,
    so a single task streams a longer conversation's segments in order, one batch at a time.
    """
    digest_type = StructType.fromDDL(_DIGEST_SCHEMA)
    schema = StructType([segments_df.schema["conv_id"], *digest_type])
    arrow_type = to_arrow_type(digest_type)
    arrow_schema = to_arrow_schema(schema)

    def digest_whole_segments(batch: pa.Array) -> pa.Array:
        return pa.array(
            [segment and _compute_digest([segment]) for segment in batch.to_pylist()],
            arrow_type,
        )

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(rows, lambda row: row["conv_id"])
        digests = (
            {"conv_id": conv_id} | _finalize_digest(group)
            for conv_id, group in conversations
        )
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    is_whole = col("whole")
    content = struct("formatted", "loss_spans", "attachments", "n_tokens")
    digest_udf = sliced_udf(
        digest_whole_segments,
        _DIGEST_SCHEMA,
        lambda batch: pc.binary_length(batch.field(0)),
    )
    return (
        segments_df.withColumn("digest", digest_udf(when(is_whole, content)))
        .select(
            "conv_id", "segment", "digest", when(~is_whole, content).alias("unread")
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(finalize_digests, schema)
        .withColumns(
            {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
        )
    )


def _finalize_digest(rows: Iterator[dict]) -> dict:
    """Return a conversation's precomputed digest, or compute it from the ``unread`` segments."""
    first_row = next(rows)
    return first_row["digest"] or _compute_digest(
        row["unread"] for row in chain([first_row], rows)
    )


def _compute_digest(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_attachments", "n_tokens"), 0
    )
    for segment in segments:
        formatted = segment["formatted"]
        for role, content in parse_turns(formatted):
            turns_hash.update(f"{role}\n{content}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(formatted)
        counts["n_attachments"] += len(segment["attachments"])
        counts["n_tokens"] += segment["n_tokens"]
    return counts | {
        "turns_sha256": turns_hash.digest(),
        "loss_sha256": loss_hash.digest(),
    }
