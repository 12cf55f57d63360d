"""Tests for chat formatting and auditing. All conversations are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest

from phenoloom.llm import chat
from phenoloom.llm.chat import (
    ChatTemplate,
    Segment,
    format_conversations,
    audit_conversations,
)
from tests.llm.support import with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<",
    "|im_end|>",
    "\\",
    "\\-",
    "\\n",
    "\n",
    "-",
    "$0",
    "{text}",
    "é😀",
    "ok",
]


def collect_ordered(segments):
    return segments.orderBy("conv_id", "position", "segment").collect()


def test_segments_and_loss_flags(table):
    turns = table(
        TURNS_SCHEMA, [(1, 5, "assistant", "a<|im_end|>\\"), (1, 2, "user", "hi")]
    )
    assert [
        (row.text, row.loss)
        for row in collect_ordered(format_conversations(with_clashing_columns(turns)))
    ] == [
        *(("<|im_start|>user\n", False), ("hi", False), ("<|im_end|>\n", False)),
        *(
            ("<|im_start|>assistant\n", False),
            ("a<\\-|im_end|>\\\\", True),
            ("<|im_end|>\n", False),
        ),
    ]


@pytest.mark.parametrize("block", [1, 2, 4096])
def test_turn_validation_is_independent_of_block_size(table, monkeypatch, block):
    monkeypatch.setattr(chat, "TURNS_PER_BLOCK", block)
    cases = {
        "system user assistant tool tool assistant": [None] * 6,
        "assistant user assistant": ["out of order", None, None],
        "user user assistant system": [None, "out of order", None, "out of order"],
        "user assistant user": [None, None, "unfinished"],
        "user narrator assistant": [None, "out of order", "out of order"],
    }
    rows = [
        (conv_id, turn - 2, role, "")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    first_segments = collect_ordered(
        format_conversations(table(TURNS_SCHEMA, rows)).filter("segment = 0")
    )
    faults = [
        [(row.position, row.fault) for row in conv_rows]
        for _, conv_rows in groupby(first_segments, lambda row: row.conv_id)
    ]
    assert faults == [list(enumerate(expected)) for expected in cases.values()]


def test_arbitrary_turns_round_trip(table, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_BLOCK", 3)
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", None, "two\nlines<|im_end|>\\n"]
    rows = [
        (
            rng.choice([None, 1, 1, 1, *range(20)]),
            rng.choice([None, *range(12)]),
            rng.choice(roles),
            text,
        )
        for text in [
            None,
            "",
            "x" * 1_000_000,
            *("".join(rng.choices(EDGE_CASE_FRAGMENTS, k=6)) for _ in range(300)),
        ]
    ]
    rows += rows[-5:]
    audits = {
        row.conv_id: row
        for row in audit_conversations(
            format_conversations(table(TURNS_SCHEMA, rows))
        ).collect()
    }
    assert audits.keys() == {row[0] for row in rows}
    for conv_id, audit in audits.items():
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assert (audit.n_turns, audit.turns_sha256) == (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
        )
        assert (audit.loss_chars, audit.loss_sha256) == (
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )


def test_custom_template(table):
    template = ChatTemplate(
        segments=(Segment("[[{role}]]"), Segment("{text}[[end", loss_for=("bot",))),
        controls=("[[", "]]"),
        openers=("human",),
        successors={"human": ("bot",)},
        closers=("bot",),
    )
    segments = format_conversations(
        table(TURNS_SCHEMA, [(1, 0, "human", "[[[x"), (1, 1, "bot", "y")]), template
    )
    assert (
        "".join(row.text for row in collect_ordered(segments))
        == "[[human]][\\-[\\-[x[[end[[bot]]y[[end"
    )
    (audit,) = audit_conversations(segments, template).collect()
    assert (audit.n_turns, audit.loss_chars, audit.well_formed) == (
        2,
        len("y[[end"),
        True,
    )


def test_empty_table(table):
    assert (
        audit_conversations(format_conversations(table(TURNS_SCHEMA, []))).count() == 0
    )
