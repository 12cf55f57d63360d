"""Format conversations for supervised training using a declarative chat template.

A template consists of a finite-state machine over roles and a list of segments to render for each turn.
The state is the previous turn's role, so conversations are validated in blocks of turns, each of which needs
only the last role of the preceding block. A conversation is never collected into a single row.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from string import Formatter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from phenoloom.llm.batches import rows_to_batches, batches_to_rows
from phenoloom.llm.columns import null_to_empty

TURNS_PER_BLOCK = 4096

# Maps the character after a backslash to its unescaped value. The hyphen only breaks up a control string.
_UNESCAPED = {"\\": "\\", "n": "\n", "-": ""}

_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "well_formed": pa.bool_(),
    }
)


class Segment(NamedTuple):
    """Part of a turn: a pattern with optional ``{role}`` or ``{text}`` fields, and the roles to compute loss for."""

    pattern: str
    loss_for: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format and allowed role transitions of a conversation.

    A conversation starts with one of ``openers``, transitions from each role to one of its ``successors``, and
    ends with one of ``closers``. ``controls`` are the control strings that roles and texts must not be able to inject.
    For the output to be parseable, a control string must follow ``{text}``, and one or a newline must follow ``{role}``.
    """

    segments: Sequence[Segment]
    controls: Sequence[str]
    openers: Sequence[str]
    successors: Mapping[str, Sequence[str]]
    closers: Sequence[str]

    def __post_init__(self) -> None:
        if not self.controls or any(
            len(token) < 2 or "\\" in token or token[0] in _UNESCAPED
            for token in self.controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and no '-' or 'n' at the start"
            )

    def escape(self, text: Column) -> Column:
        """Escape text by doubling backslashes and inserting a backslash and a hyphen into each control string."""
        control_start_regex = "|".join(
            rf"\Q{token[0]}\E(?=\Q{token[1:]}\E)" for token in self.controls
        )
        return F.regexp_replace(
            F.replace(text, F.lit("\\"), F.lit("\\\\")), control_start_regex, r"$0\\-"
        )

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether ``role`` is a valid transition from ``state``, which is null before the first turn."""
        allowed = F.when(state.isNull(), role.isin(*self.openers))
        for previous_role, next_roles in self.successors.items():
            allowed = allowed.when(state == previous_role, role.isin(*next_roles))
        return allowed.otherwise(False)

    def turn_pattern(self) -> re.Pattern:
        """Compile a regex that matches one formatted turn and captures its escaped ``role`` and ``text``."""
        parts = Formatter().parse("".join(segment.pattern for segment in self.segments))
        groups = {"role": "(?P<role>.*?)", "text": "(?P<text>(?s:.)*?)", None: ""}
        return re.compile(
            "".join(
                re.escape(literal) + groups[field] for literal, field, _, _ in parts
            )
        )


CHATML = ChatTemplate(
    segments=(
        Segment("<|im_start|>{role}\n"),
        Segment("{text}", loss_for=("assistant",)),
        Segment("<|im_end|>\n"),
    ),
    controls=("<|im_start|>", "<|im_end|>"),
    openers=("system", "user"),
    successors={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    closers=("assistant",),
)


def unescape(text: str) -> str:
    """Restore the original role or text from its escaped form."""
    return re.sub(r"\\(.)", lambda match: _UNESCAPED[match[1]], text)


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, position, role, fault, segment, text, loss)``.

    Concatenating the texts by ``position`` and ``segment`` gives the formatted conversation. A turn's ``fault`` is
    ``out of order`` for an invalid role transition, otherwise ``unfinished`` if it is the last turn and its role
    cannot end a conversation, otherwise null. Invalid turns are still formatted.

    Null roles and texts are treated as empty, null turn numbers sort last, and ties are broken by role and
    text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    """
    role = F.col("role")
    fault = F.when(~template.allows(F.col("state"), role), "out of order").when(
        F.col("is_last") & ~role.isin(*template.closers), "unfinished"
    )
    fields = {
        "role": F.replace(template.escape(role), F.lit("\n"), F.lit("\\n")),
        "text": template.escape(F.col("text")),
    }
    segments = [
        F.struct(
            F.lit(index).alias("segment"),
            _render_pattern(segment.pattern, fields).alias("text"),
            role.isin(*segment.loss_for).alias("loss"),
        )
        for index, segment in enumerate(template.segments)
    ]
    return _order_turns(turns).select(
        "conv_id",
        "position",
        "role",
        fault.alias("fault"),
        F.inline(F.array(*segments)),
    )


def audit_conversations(
    segments: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Re-parse and hash formatted conversations to verify that no content was lost or injected.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the loss mask. Digests must be computed sequentially, so
    each conversation streams through a single task, which buffers one turn at a time.
    """
    pattern = template.turn_pattern()

    def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(batches_to_rows(batches), itemgetter(0))
        return rows_to_batches(
            (
                (conv_id, *_audit_conversation(rows, pattern))
                for conv_id, rows in conversations
            ),
            _AUDIT_SCHEMA,
        )

    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position", "segment"
    )
    return sorted_segments.select("conv_id", "text", "loss", "fault").mapInArrow(
        audit_partition, from_arrow_schema(_AUDIT_SCHEMA)
    )


def _order_turns(turns: DataFrame) -> DataFrame:
    """Return each turn with its ``position``, the previous role as ``state``, and an ``is_last`` flag."""
    block_key = F.struct(
        "conv_id", F.floor(F.col("turn") / TURNS_PER_BLOCK).alias("number")
    )
    keyed_turns = turns.select(
        block_key.alias("block"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    conversation_window = Window.partitionBy("block.conv_id").orderBy(
        F.asc_nulls_last("block.number")
    )
    block_summaries = (
        keyed_turns.groupBy("block")
        .agg(
            F.count("*").alias("turns"),
            F.max(F.struct("turn", "role"))["role"].alias("last_role"),
        )
        .select(
            "block",
            F.lag("last_role").over(conversation_window).alias("entry_state"),
            (F.sum("turns").over(conversation_window) - F.col("turns")).alias(
                "turns_before"
            ),
            F.lead("turns").over(conversation_window).isNull().alias("in_last_block"),
        )
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    return keyed_turns.join(block_summaries, "block").select(
        "block.conv_id",
        "role",
        "text",
        (F.col("turns_before") + F.row_number().over(block_window) - 1).alias(
            "position"
        ),
        F.coalesce(F.lag("role").over(block_window), "entry_state").alias("state"),
        (F.col("in_last_block") & F.lead("role").over(block_window).isNull()).alias(
            "is_last"
        ),
    )


def _render_pattern(pattern: str, fields: Mapping[str, Column]) -> Column:
    parts = []
    for literal, field, _, _ in Formatter().parse(pattern):
        parts += [F.lit(literal), fields[field]] if field else [F.lit(literal)]
    return F.concat(*parts)


def _audit_conversation(segments: Iterable[tuple], pattern: re.Pattern) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    num_turns = loss_chars = formatted_chars = 0
    buffer, well_formed = "", True
    for _, text, loss, fault in segments:
        formatted_chars += len(text)
        well_formed &= fault is None
        if loss:
            loss_text = unescape(text)
            loss_chars += len(loss_text)
            loss_digest.update(loss_text.encode())
        buffer += text
        while turn := pattern.match(buffer):
            num_turns += 1
            turns_digest.update(
                f"{unescape(turn['role'])}\n{unescape(turn['text'])}\n".encode()
            )
            buffer = buffer[turn.end() :]
    return (
        num_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
        well_formed,
    )
