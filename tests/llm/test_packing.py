import os
import random
from array import array
from collections import defaultdict
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from phenoloom.llm.packing import (
    HarmonicPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from phenoloom.llm.tokenizing import TextEncoder
from tests.llm.support import DOCS_SCHEMA, generate_text, with_clashing_columns

FRAGMENTS = [
    *"aZ9'.é中😀 \t\n\x0b\x1c\x00\u00a0\u0301\u2003Σİ",
    "'s",
    "the",
    "<|endoftext|>",
    "<|EndOfText|>",
]


def get_tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@cache
def word_tokenizer():
    path = get_tokenizer_path("word_bpe_49k.json")
    return Tokenizer.from_file(path), TextEncoder(Path(path).read_text(), by_word=True)


def make_documents(lengths):
    return [
        Piece(doc_id, length, 0, memoryview(array("I", range(length))))
        for doc_id, length in enumerate(lengths)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(texts):
    tokenizer, encoder = word_tokenizer()
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        list(array("I", token_ids)) for token_ids in encoder(pa.array(texts))
    ] == expected


def test_latin_lowercasing_matches_tokenizer():
    tokenizer, encoder = word_tokenizer()
    code_points = [*range(0x21, 0x7F), *range(0xA1, 0x250), *range(0x2010, 0x2028)]
    text = " ".join(
        f"{chr(code_point)} a{chr(code_point)}B" for code_point in code_points
    )
    assert (
        list(array("I", *encoder(pa.array([text]))))
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 300), max_size=60),
    st.integers(1, 100),
    st.integers(1, 12),
    st.floats(0, 1),
)
def test_packs_each_token_once_without_exceeding_capacity(
    lengths, capacity, num_classes, slack
):
    sequences = list(
        HarmonicPacker(capacity, num_classes, slack).sequences(make_documents(lengths))
    )
    assert all(
        0 < sum(len(piece.ids) for piece in pieces) <= capacity for pieces in sequences
    )
    pieces = [piece for pieces in sequences for piece in pieces]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    tokens = sorted((piece.doc_id, token) for piece in pieces for token in piece.ids)
    assert tokens == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]


def test_size_class_k_packs_k_pieces_per_sequence():
    sequences = HarmonicPacker(capacity=12, slack=1).sequences(
        make_documents([4, 5, 7, 4, 6, 4])
    )
    assert [[len(piece.ids) for piece in pieces] for pieces in sequences] == [
        [7],
        [5, 6],
        [4, 4, 4],
    ]


def test_padding_and_fragmentation_are_low():
    rng = random.Random(0)
    lengths = [1 + int(rng.lognormvariate(6, 1)) for _ in range(3000)]
    sequences = list(HarmonicPacker().sequences(make_documents(lengths)))
    assert sum(lengths) / (2048 * len(sequences)) > 0.985
    assert sum(map(len, sequences)) < 2.2 * len(lengths)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(table, name, by_word):
    rng = random.Random(0)
    texts = {doc_id: generate_text(rng, rng.randrange(60)) for doc_id in range(80)}
    texts |= {80: None, 81: "", 82: generate_text(rng, 30_000), None: "no id"}
    docs = with_clashing_columns(
        table(DOCS_SCHEMA, texts.items())
        .repartition(3, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    pieces = pack_documents(
        docs, get_tokenizer_path(name), 1, HarmonicPacker(capacity=128), by_word
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces, 128, pad_id=7).collect()
    }

    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces.collect(), key=lambda row: row.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += array(
            "I", sequences[piece.sequence_id].token_ids
        )[piece.offset :][: piece.length]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    for row in sequences.values():
        assert list(array("I", row.token_ids)[sum(row.lengths) :]) == [7] * (
            128 - sum(row.lengths)
        )


def test_duplicate_rows_and_empty_table(table):
    path = get_tokenizer_path("word_bpe_49k.json")
    assert (
        pack_documents(table(DOCS_SCHEMA, [(1, "the"), (1, "the")]), path, 1)
        .selectExpr("sum(length)")
        .first()[0]
        == 4
    )
    assert pack_documents(table(DOCS_SCHEMA, []), path, 1).count() == 0
