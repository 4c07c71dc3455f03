"""Format chat turns as training text with a loss mask, using only Spark expressions.

A block of consecutive turns from the same role is written as::

    <|im_start|>role<|im_sep|>first turn<|im_next|>second turn<|im_end|>

and ends with a newline. Within roles and texts, a ``<`` followed by ``|`` or a backslash is escaped by inserting a
backslash after it. Escaped text cannot contain a marker, so :func:`parse_turns` recovers every turn exactly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    isnull,
    length,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from reelkin.llm.expressions import slice_utf32, let, prefix_sums, encode_utf32
from reelkin.llm.tables import text_or_empty
from reelkin.operators.ranking import add_group_row_numbers
from reelkin.scratch import stage

START = "<|im_start|>"
BODY = "<|im_sep|>"
NEXT = "<|im_next|>"
END = "<|im_end|>\n"

_BLOCKS_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 1024,
) -> DataFrame:
    """Format ``turns_df(conv_id, turn, role, text)`` as ``(conv_id, segment, n_blocks, formatted, loss_spans)``.

    ``loss_spans`` holds the ``(start, end)`` code point offsets of each text from a trained role. A conversation
    normally produces one row, with segment 0. Conversations longer than ``segment_turns`` are split into several
    well-formed rows, so that no task collects more than that many turns at once.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, and ties are broken by role and
    then text. Duplicate rows are kept, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    normalized_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS)))
    blocks_df = (
        _assign_segments(normalized_df, segment_turns)
        .groupBy("conversation", "segment")
        .agg(_merge(sorted_turns).alias("blocks"))
    )
    parts_df = blocks_df.withColumn(
        "parts",
        flatten(transform("blocks", lambda block: _parts(block, trained_roles))),
    )
    return parts_df.select(
        "conversation.conv_id",
        "segment",
        size("blocks").alias("n_blocks"),
        array_join(col("parts")["text"], "").alias("formatted"),
        _loss_spans(col("parts")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of unescaped ``(role, text)`` turns."""

    def parse_block(fields: Column) -> Column:
        role = unescape(replace(fields[0], lit(START))).alias("role")
        return transform(
            _split_on_marker(fields[1], NEXT),
            lambda text: struct(role, unescape(text).alias("text")),
        )

    blocks = array_remove(_split_on_marker(formatted, END), "")
    return flatten(
        transform(blocks, lambda block: let(_split_on_marker(block, BODY), parse_block))
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text covered by the loss mask, with no separator between turns."""

    def extract_spans(utf32_text: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: unescape(slice_utf32(utf32_text, span["start"], span["end"])),
        )

    return array_join(let(encode_utf32(formatted), extract_spans), "")


def escape(text: Column) -> Column:
    """Escape the text so that it cannot contain a chat marker."""
    return replace(replace(text, lit("<\\"), lit("<\\\\")), lit("<|"), lit("<\\|"))


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return replace(text, lit("<\\"), lit("<"))


def _assign_segments(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Add each turn's ``segment``. Only oversized conversations need row numbers, which use a distributed sort."""
    oversized_df = stage(
        turns_df.groupBy("conversation").count().filter(col("count") > segment_turns)
    )
    first_segment = lit(0).cast("long")
    if oversized_df.isEmpty():
        return turns_df.withColumn("segment", first_segment)
    numbered_df = add_group_row_numbers(
        turns_df.join(oversized_df, "conversation", "left_semi"),
        "conversation",
        _TURN_SORT_COLUMNS,
        "segment",
    )
    single_segment_df = turns_df.join(
        oversized_df, "conversation", "left_anti"
    ).withColumn("segment", first_segment)
    return single_segment_df.unionByName(
        numbered_df.withColumn("segment", floor(col("segment") / segment_turns))
    )


def _merge(turns: Column) -> Column:
    """Merge consecutive turns from the same role into ``(role, texts)`` blocks. The turns must be sorted."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        new_texts = array(turn["text"])
        extended_block = array(
            struct(turn["role"], concat(last_block["texts"], new_texts))
        ).cast(_BLOCKS_SCHEMA)
        with_extended_block = concat(
            F.slice(blocks, 1, size(blocks) - 1), extended_block
        )
        with_new_block = concat(
            blocks, array(struct(turn["role"], new_texts)).cast(_BLOCKS_SCHEMA)
        )
        return when(last_block["role"] == turn["role"], with_extended_block).otherwise(
            with_new_block
        )

    return aggregate(turns, array().cast(_BLOCKS_SCHEMA), append_turn)


def _parts(block: Column, trained_roles: Sequence[str]) -> Column:
    """Return a block's markers and texts in order, as ``(text, trained)`` structs."""

    def build_part(text: Column, is_trained: Column) -> Column:
        return struct(text.alias("text"), is_trained.alias("trained"))

    def format_turn(text: Column, index: Column) -> Column:
        prefix = when(
            index == 0, concat(lit(START), escape(block["role"]), lit(BODY))
        ).otherwise(lit(NEXT))
        return array(
            build_part(prefix, lit(False)),
            build_part(escape(text), block["role"].isin(*trained_roles)),
        )

    return concat(
        flatten(transform(block["texts"], format_turn)),
        array(build_part(lit(END), lit(False))),
    )


def _loss_spans(parts: Column) -> Column:
    def build_span(part: Column, end: Column) -> Column:
        return when(
            part["trained"],
            struct((end - length(part["text"])).alias("start"), end.alias("end")),
        )

    end_offsets = prefix_sums(transform(parts, lambda part: length(part["text"])))
    return array_compact(zip_with(parts, end_offsets, build_span))


def _split_on_marker(text: Column, marker: str) -> Column:
    return split(text, re.escape(marker))
