r"""Render conversations as training text with a loss mask, using Spark expressions only.

Consecutive turns with the same role are merged into one message, delimited by a separator token::

    <|im_start|>user
    first turn<|im_sep|>second turn<|im_end|>

Roles and texts are escaped by inserting a backslash after any ``<`` that precedes ``|`` or ``\``. This prevents
special-token injection, and removing the backslash after each ``<`` restores the original content.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadledger.llm.salting import join_salted, salt_from, collect_salts
from loadledger.operators.joins import broadcast_if_small
from loadledger.operators.ranking import with_global_rank
from loadledger.sources.workspace import write_staging_table

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
ROLE_NEWLINE = "<|nl|>"
TURNS_PER_SEGMENT = 512


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _escape(text: Column) -> Column:
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def _unescape(text: Column) -> Column:
    return _replace(text, "<\\", "<")


def _drop_last(items: Column) -> Column:
    return F.slice(items, 1, F.size(items) - 1)


def _merge_same_role(turns: Column) -> Column:
    """Merge consecutive same-role turns into messages, each with a ``role`` and the ``texts`` of its turns."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        merged_message = last_message.withField(
            "texts", F.array_append(last_message.texts, turn.text)
        )
        with_merged_message = F.array_append(_drop_last(messages), merged_message)
        with_new_message = F.array_append(
            messages,
            F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts")),
        )
        return F.when(last_message.role == turn.role, with_merged_message).otherwise(
            with_new_message
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _pieces(message: Column, trained_role: str) -> Column:
    """Build a struct per turn with its escaped ``body``, template ``opening`` and ``closing``, and ``trained`` flag."""
    header = F.concat(
        F.lit(START), _replace(_escape(message.role), "\n", ROLE_NEWLINE), F.lit("\n")
    )
    return F.transform(
        message.texts,
        lambda text, idx: F.struct(
            F.when(idx == 0, header).otherwise(SEPARATOR).alias("opening"),
            _escape(text).alias("body"),
            F.when(idx == F.size(message.texts) - 1, END)
            .otherwise("")
            .alias("closing"),
            (message.role == trained_role).alias("trained"),
        ),
    )


def _loss_spans(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        start = acc.cursor + F.length(piece.opening)
        stop = start + F.length(piece.body)
        with_new_span = F.array_append(
            acc.spans, F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(piece.trained, with_new_span).otherwise(acc.spans)
        return F.struct(
            (stop + F.length(piece.closing)).alias("cursor"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, stop: int>>")
    return F.aggregate(
        pieces,
        F.struct(F.lit(0).alias("cursor"), empty_spans.alias("spans")),
        accumulate_spans,
    ).spans


def find_long_conversations(
    turns_df: DataFrame, turns_per_segment: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Return the ``long_id`` of each multi-segment conversation, broadcast if small. The text column is not read."""
    counts_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).count()
    return broadcast_if_small(
        write_staging_table(
            counts_df.filter(F.col("count") > turns_per_segment).select("long_id")
        )
    )


def _segment_by_position(turns_df: DataFrame, turns_per_segment: int) -> DataFrame:
    """Assign segments by rank. Range partitioning spreads a conversation, even its duplicate rows, across tasks."""
    # Row ids are stable tiebreakers only once materialized. The struct makes the join on conv_id null-safe.
    row_id = F.monotonically_increasing_id().alias("row")
    numbered_df = write_staging_table(
        turns_df.select(F.struct("conv_id").alias("conversation"), "turn", row_id)
    )
    ranked_df = with_global_rank(numbered_df, numbered_df.columns).withColumn(
        "salt", salt_from("rank")
    )
    offsets_df = write_staging_table(
        ranked_df.groupBy("conversation").agg(
            F.min("rank").alias("first"), collect_salts()
        )
    )
    segment = F.floor((F.col("rank") - F.col("first")) / turns_per_segment).alias(
        "segment"
    )
    return join_salted(ranked_df, offsets_df, "conversation").select(
        "conversation.conv_id", "turn", segment
    )


def _with_segments(turns_df: DataFrame, turns_per_segment: int) -> DataFrame:
    """Add each turn's ``segment``. Only turns from long conversations are shuffled to compute it."""
    long_ids_df = find_long_conversations(turns_df, turns_per_segment)
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    single_segment_df = turns_df.withColumn("segment", F.lit(0).cast("long"))
    if long_ids_df.isEmpty():
        return single_segment_df
    multi_segment_df = _segment_by_position(
        turns_df.join(long_ids_df, is_long, "left_semi"), turns_per_segment
    )
    return single_segment_df.join(long_ids_df, is_long, "left_anti").unionByName(
        multi_segment_df
    )


def format_conversations(
    turns_df: DataFrame,
    trained_role: str = "assistant",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``segment``, the ``formatted`` text and its ``loss_spans``: the 0-based
    ``[start, stop)`` code point offsets of each ``trained_role`` text. Each row holds up to
    ``turns_per_segment`` turns, regardless of their numbering. A typical conversation fits in
    segment 0, while a very long one is split across rows and tasks. Each segment starts a new message, so
    segments are valid both individually and when concatenated in order.

    Null roles and texts become empty strings. Null turn numbers sort first, and ties are broken by role, then text.
    Duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation. Empty input gives empty output.
    """
    if turns_per_segment < 1:
        raise ValueError("a segment must hold at least one turn")
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    segments_df = (
        _with_segments(
            turns_df.select("conv_id", F.struct("turn", role, text).alias("turn")),
            turns_per_segment,
        )
        .groupBy("conv_id", "segment")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    pieces = F.flatten(
        F.transform(
            _merge_same_role(F.col("turns")),
            lambda message: _pieces(message, trained_role),
        )
    )
    rendered = F.transform(
        "pieces", lambda piece: F.concat(piece.opening, piece.body, piece.closing)
    )
    return segments_df.withColumn("pieces", pieces).select(
        "conv_id",
        "segment",
        F.array_join(rendered, "").alias("formatted"),
        _loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original turns, as an array of ``role`` and ``text`` structs."""

    def parse_message(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        role = _unescape(
            _replace(F.substr(header, F.lit(len(START) + 1)), ROLE_NEWLINE, "\n")
        )
        bodies = F.split(F.substr(message, F.length(header) + 2), re.escape(SEPARATOR))
        return F.transform(
            bodies,
            lambda body: F.struct(role.alias("role"), _unescape(body).alias("text")),
        )

    messages = F.array_remove(F.split(formatted, re.escape(END)), "")
    return F.flatten(F.transform(messages, parse_message))


def text_under_mask(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
    bodies = F.transform(
        loss_spans,
        lambda span: F.substr(formatted, span.start + 1, span.stop - span.start),
    )
    return F.array_join(F.transform(bodies, _unescape), "")
