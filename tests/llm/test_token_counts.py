import os
import random
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from phenoloom.llm.token_counts import PieceCounter, UnigramVocabulary, count_tokens
from phenoloom.llm.words import WordCache
from tests.llm.support import (
    DOCS_SCHEMA,
    count_row_occurrences,
    generate_text,
    with_clashing_columns,
)


def build_full_tokenizer(vocabulary):
    """Build a reference Hugging Face Unigram tokenizer from the vocabulary."""
    max_score = max(vocabulary.scores.values())
    special_tokens = [
        ("<unk>", max_score),
        *((f"<0x{byte:02X}>", max_score) for byte in range(256)),
    ]
    tokenizer = Tokenizer(
        models.Unigram(
            special_tokens + list(vocabulary.scores.items()),
            0,
            vocabulary.byte_fallback,
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@settings(deadline=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=25,
    ),
    st.booleans(),
    st.lists(st.text("abé😀", min_size=1, max_size=14), min_size=5, max_size=10),
)
def test_counts_match_reference_tokenizer_with_tied_scores(
    scores, byte_fallback, words
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    model = build_full_tokenizer(vocabulary).model
    counter = PieceCounter(vocabulary)
    assert [counter.count(word) for word in words] == [
        len(model.tokenize(word)) for word in words
    ]


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert PieceCounter(UnigramVocabulary(scores)).count("abcd") == 3


def test_document_token_counts_match_reference_tokenizer(spark, table, data_dirs):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    edge_cases = [
        None,
        "",
        " ",
        "  two  spaces ",
        "▁own▁▁marks",
        "line\nbreak\x00",
        "𒀀𒀀 unknown",
        "x" * 50_000,
    ]
    rows = [
        *enumerate([*edge_cases, generate_text(random.Random(0), 400_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    rows += (
        spark.read.parquet(f"{data_dirs['small']}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    tokenizer = build_full_tokenizer(vocabulary)
    counts_df = count_tokens(
        with_clashing_columns(table(DOCS_SCHEMA, rows)), vocabulary
    )
    assert count_row_occurrences(counts_df, "doc_id", "n_tokens") == Counter(
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows
    )
    assert count_tokens(table(DOCS_SCHEMA, []), vocabulary).count() == 0


def test_cache_evicts_old_words_and_retains_recently_used_words():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or map(len, words),
        pa.int64(),
        capacity_bytes=50,
    )
    for word in (b"b", b"cc", b"ddd", b"eeee", b"b"):
        assert cache(pa.array([b"a", word], pa.large_binary())).to_pylist() == [
            1,
            len(word),
        ]
    assert (cache_misses.count(b"a"), cache_misses.count(b"b")) == (1, 2)
