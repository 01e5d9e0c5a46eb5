"""Format conversations for training and validate the output with a round-trip parse."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from platemart.llm.batches import slice_batch, with_arrow_columns
from platemart.llm.chat_parts import part_from
from platemart.llm.chat_template import (
    ChatStyle,
    ConversationFlattener,
    parse_turns,
    unescape,
)
from platemart.operators.joins import skew_join
from platemart.operators.keys import with_consecutive_ids
from platemart.sources.scratch import materialize

SEGMENT_TURNS = 1024
_FORMATTED_SCHEMA = (
    "formatted string, n_turns bigint, loss_spans array<struct<start: bigint, end: bigint>>, "
    "attachments array<struct<kind: string, uri: string, start: bigint, n_tokens: bigint>>, attachment_tokens bigint"
)
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_DIGEST_BATCH_SIZE = 4096


def text_parts(text: Column | str) -> Column:
    """Wrap a text column in a ``parts`` array containing a single text part."""
    text = col(text) if isinstance(text, str) else text
    return array(struct(lit("text").alias("kind"), text.alias("text")))


def format_conversations(
    turns: DataFrame,
    style: ChatStyle = ChatStyle(),
    *,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Flatten turns with columns ``conv_id``, ``turn``, ``role`` and ``parts`` into one string per conversation.

    ``parts`` is an array of structs with any subset of the ``PART_COLUMNS`` fields; other columns are ignored. Returns
    ``conv_id``, ``segment``, ``formatted``, ``n_turns``, ``loss_spans`` (character offsets), ``attachments`` (the URI
    and token count of each placeholder, in order) and ``attachment_tokens`` (the sum of those counts).

    Conversations are split into segments of up to ``segment_turns`` turns, regardless of turn numbering, to bound
    task memory. Each segment is one output row, numbered from 0. Concatenating them gives the full conversation.

    Turns are sorted by number, nulls last, with ties broken by role and parts. Duplicate rows are kept, and rows with
    a null ``conv_id`` form one conversation. A null role or text is treated as empty, and null parts are skipped.
    Text is never truncated. Empty input produces no rows.
    """
    short_convs, long_convs = _assign_segments(turns, segment_turns)
    return _format_segments(short_convs.union(long_convs), style)


def round_trip_digests(
    turns: DataFrame, *, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Format conversations of plain ``text`` turns, parse the output, and compute digests of the parsed content.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256``, over each turn's newline-terminated role and text;
    ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans; and ``formatted_chars``. Matching
    digests computed from the input confirm that formatting is lossless.

    Segments must be hashed in order, so each multi-segment conversation is streamed through a single task.
    Single-segment conversations skip this repartition.
    """
    turns = turns.select("conv_id", "turn", "role", text_parts("text").alias("parts"))
    short_convs, long_convs = (
        _format_segments(df, ChatStyle())
        for df in _assign_segments(turns, segment_turns)
    )
    sorted_long_convs = long_convs.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    schema = StructType(
        [
            StructField("conv_id", turns.schema["conv_id"].dataType),
            *StructType.fromDDL(_DIGEST_SCHEMA),
        ]
    )
    compute_digests = partial(_digest_batches, schema=to_arrow_schema(schema))
    return short_convs.mapInArrow(compute_digests, schema).union(
        sorted_long_convs.mapInArrow(compute_digests, schema)
    )


def _assign_segments(
    turns: DataFrame, segment_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Assign a ``segment`` to each turn, returning single-segment and multi-segment conversations separately.

    Only the turns of multi-segment conversations are ranked, using a range-partitioned sort.
    """
    # Wrap the ID in a struct to make the join key null-safe.
    key = struct("conv_id").alias("key")
    role = coalesce("role", lit("")).alias("role")
    turns, columns = turns.select(key, "turn", role, "parts"), (
        "key.conv_id",
        "turn",
        "role",
        "parts",
    )
    long_keys = materialize(
        turns.groupBy("key").count().where(col("count") > segment_turns).select("key")
    )
    first_segment = lit(0).cast("bigint").alias("segment")
    if long_keys.isEmpty():
        return turns.select(*columns, first_segment), turns.select(
            *columns, first_segment
        ).limit(0)

    short_convs, long_convs = (
        skew_join(turns, long_keys, ["key"], how) for how in ("left_anti", "left_semi")
    )
    # Identical turns can be ranked in any order, so the partition ID tiebreaker spreads them across range partitions.
    ranked = with_consecutive_ids(
        long_convs, "rank", [col("key"), _sortable_turn(), spark_partition_id()]
    )
    min_ranks = materialize(ranked.groupBy("key").agg(F.min("rank").alias("first")))
    segment = floor((col("rank") - col("first")) / segment_turns).alias("segment")
    return short_convs.select(*columns, first_segment), skew_join(
        ranked, min_ranks, ["key"]
    ).select(*columns, segment)


def _sortable_turn() -> Column:
    return struct(isnull("turn").alias("is_last"), "turn", "role", "parts")


def _format_segments(turns: DataFrame, style: ChatStyle) -> DataFrame:
    segments = turns.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(_sortable_turn())).alias("turns")
    )
    return with_arrow_columns(
        segments,
        partial(_flatten_conversations, style=style),
        _FORMATTED_SCHEMA,
        "turns",
    ).drop("turns")


def _flatten_conversations(conversations: pa.Array, style: ChatStyle) -> list[tuple]:
    results = []
    for turns in conversations.to_pylist():
        flattener = ConversationFlattener(style)
        for turn in turns:
            flattener.add_turn(
                turn["role"], map(part_from, filter(None, turn["parts"] or []))
            )
        n_tokens = sum(attachment["n_tokens"] for attachment in flattener.attachments)
        results.append(
            (
                flattener.formatted,
                len(turns),
                flattener.loss_spans,
                flattener.attachments,
                n_tokens,
            )
        )
    return list(zip(*results))


def _digest_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    segments = (
        row
        for batch in batches
        for chunk in slice_batch(batch)
        for row in chunk.to_pylist()
    )
    digests = (
        {"conv_id": conv_id, **_digest_conversation(group)}
        for conv_id, group in groupby(segments, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _digest_conversation(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for segment in segments:
        formatted = segment["formatted"]
        counts["formatted_chars"] += len(formatted)
        for role, text in parse_turns(formatted):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in segment["loss_spans"]:
            text = unescape(formatted[span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
