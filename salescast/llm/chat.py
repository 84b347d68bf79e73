"""Format conversations as training text, with a loss mask over the assistant's messages."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salescast.llm.batches import (
    append_columns,
    to_span_array,
    to_byte_buffer,
    lengths_to_offsets,
    slice_batch,
    expand_ranges,
)
from salescast.llm.text import sanitize_text
from salescast.operators.joins import broadcast_if_small
from salescast.operators.ranking import with_row_number

# Sort key for turns: null turn numbers sort last, and ties are broken by role, then text.
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_AUDITS_PER_BATCH = 4096
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``before_role`` + role + ``before_text`` + text + ``after_text``.

    Roles and text are escaped by doubling backslashes and inserting a backslash after the first character of
    each control string. This prevents message content from injecting a turn, and ``unescape`` reverses it.
    """

    before_role: str = "<|"
    before_text: str = "|>\n"
    after_text: str = "</s>\n"
    control_strings: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )
        if not (
            self.before_text.startswith(self.control_strings)
            and self.after_text.startswith(self.control_strings)
        ):
            raise ValueError(
                "What follows a role or a text must begin with a control string."
            )

    def escape(self, text: Column) -> Column:
        escapes = [
            ("\\", "\\\\"),
            *(
                (control, f"{control[0]}\\{control[1:]}")
                for control in self.control_strings
            ),
        ]
        return reduce(
            lambda acc, pair: F.replace(acc, *map(F.lit, pair)), escapes, text
        )

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text back into (role, text) pairs."""
        pattern = "(.*?)".join(
            map(re.escape, (self.before_role, self.before_text, self.after_text))
        )
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in re.findall(pattern, formatted, re.DOTALL)
        ]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Format rows of (``conv_id``, ``turn``, ``role``, ``text``) as training text.

    Returns ``conv_id``, ``part``, ``text``, ``loss_spans`` (the code point ranges of the trained role's messages)
    and ``is_whole``. A conversation with at most ``turns_per_part`` turns produces a single row, part 0. Longer
    ones are split into parts, which are built by separate tasks and must be concatenated in order.

    A null role or text is treated as an empty string. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no rows.
    """
    clean_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    short_df, long_df = (
        _format_parts(df, template) for df in _assign_parts(clean_df, turns_per_part)
    )
    # is_whole is a literal in each branch of the union, so filtering on it prunes the other branch from the plan.
    return short_df.withColumn("is_whole", F.lit(True)).unionByName(
        long_df.withColumn("is_whole", F.lit(False))
    )


def audit_formatted(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute checksums of the model's inputs and training targets.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text, each followed by a newline),
    ``loss_chars`` and ``loss_sha256`` (of the unescaped text in the loss spans) and ``formatted_chars``.
    Single-part conversations need no shuffle. SHA-256 must be computed sequentially, so the parts of a long
    conversation are shuffled to one task and streamed in order, with only a few in memory at a time.
    """

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for chunk in slice_batch(batch, batch["text"])
            for part in chunk.to_pylist()
        )
        audits = (
            _audit_conversation(template, conv_id, group)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while rows := list(islice(audits, _AUDITS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _AUDIT_SCHEMA)

    schema = from_arrow_schema(_AUDIT_SCHEMA)
    short_audits_df = formatted_df.where("is_whole").mapInArrow(audit_batches, schema)
    long_parts_df = (
        formatted_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return short_audits_df.unionByName(long_parts_df.mapInArrow(audit_batches, schema))


def _assign_parts(
    turns_df: DataFrame, turns_per_part: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each turn a ``part`` and return short and long conversations separately. Only long ones need ranking."""
    turn_counts_df = turns_df.groupBy(F.col("conv_id").alias("long_id")).count()
    long_ids_df = broadcast_if_small(
        turn_counts_df.where(F.col("count") > turns_per_part).select("long_id")
    )
    join_cond = F.col("conv_id").eqNullSafe(F.col("long_id"))
    ranked_df = with_row_number(
        turns_df.join(long_ids_df, join_cond, "left_semi"),
        _TURN_ORDER,
        "part",
        by=["conv_id"],
    )
    short_df = turns_df.join(long_ids_df, join_cond, "left_anti").withColumn(
        "part", F.lit(0)
    )
    return short_df, ranked_df.withColumn(
        "part", F.floor((F.col("part") - 1) / turns_per_part)
    )


def _format_parts(df: DataFrame, template: ChatTemplate) -> DataFrame:
    grouped_df = df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")
    )

    def prepare_turn(turn: Column) -> Column:
        escaped = (template.escape(turn[name]).alias(name) for name in ("role", "text"))
        return F.struct(
            *escaped, (turn["role"] == template.trained_role).alias("trained")
        )

    schema = "text string, loss_spans array<struct<start: long, end: long>>"
    return append_columns(
        grouped_df,
        F.transform("turns", prepare_turn),
        schema,
        partial(_render_conversations, template),
        ["turns"],
    )


def _render_conversations(
    template: ChatTemplate, conversations: pa.Array
) -> tuple[pa.Array, pa.Array]:
    """Return the formatted text and loss spans of each conversation.

    The five segments of every turn are scattered into one buffer, which backs the text array without a copy.
    """
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(pc.list_value_length(conversations).to_numpy())
    segments = [
        pa.repeat(template.before_role, len(turns)),
        turns.field("role"),
        pa.repeat(template.before_text, len(turns)),
        turns.field("text"),
        pa.repeat(template.after_text, len(turns)),
    ]
    segments_per_turn, text_index = len(segments), 3
    segment_buffers = [to_byte_buffer(segment) for segment in segments]
    lengths = np.column_stack([np.diff(offsets) for _, offsets in segment_buffers])
    byte_offsets = lengths_to_offsets(lengths.ravel())

    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for i, (data, _) in enumerate(segment_buffers):
        output[expand_ranges(byte_offsets[i:-1:segments_per_turn], lengths[:, i])] = (
            data
        )
    text_offsets = pa.py_buffer(byte_offsets[segments_per_turn * turn_offsets])
    texts = pa.Array.from_buffers(
        pa.large_string(), len(conversations), [None, text_offsets, buffer]
    )

    char_offsets = lengths_to_offsets(
        np.column_stack(
            [pc.utf8_length(segment).to_numpy() for segment in segments]
        ).ravel()
    )
    loss_turns = np.flatnonzero(turns.field("trained").to_numpy(zero_copy_only=False))
    span_offsets = np.searchsorted(loss_turns, turn_offsets)
    conv_starts = np.repeat(
        char_offsets[segments_per_turn * turn_offsets[:-1]], np.diff(span_offsets)
    )
    loss_segments = segments_per_turn * loss_turns + text_index
    return texts, to_span_array(
        char_offsets[loss_segments] - conv_starts,
        char_offsets[loss_segments + 1] - conv_starts,
        span_offsets,
    )


def _audit_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterable[dict]
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_AUDIT_SCHEMA.names, values))
