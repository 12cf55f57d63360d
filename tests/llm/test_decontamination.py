import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from phenoloom.llm.decontamination import (
    ContaminationConfig,
    decontaminate,
    find_contamination,
)
from phenoloom.llm.suffix_automaton import WindowAutomaton
from phenoloom.llm.window_screen import find_candidate_texts
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    count_row_occurrences,
    generate_text,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
WORDS_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def brute_force_matches(words, items, window_size):
    """Return the word positions covered by a benchmark n-gram and the IDs of the matching items."""
    matched_positions, matched_ids = set(), set()
    for item_id, item_words in items:
        size = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return matched_positions, matched_ids


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(WORDS_STRATEGY, max_size=6),
    st.lists(st.sampled_from([b"a", b"b", b"c", b"x"]), max_size=40),
    st.integers(1, 6),
)
def test_automaton_matches_brute_force(item_texts, words, window_size):
    items = [
        (str(item_id), item_words) for item_id, item_words in enumerate(item_texts)
    ]
    spans, matched_ids, _ = WindowAutomaton(items, window_size).scan(words)
    expected_positions, expected_ids = brute_force_matches(words, items, window_size)
    assert (
        [position for start, end in spans for position in range(start, end)],
        matched_ids,
    ) == (sorted(expected_positions), expected_ids)


@pytest.mark.parametrize(
    "limits",
    [
        ContaminationConfig(),
        ContaminationConfig(shard_bytes=300),
        ContaminationConfig(shard_bytes=500, screen_bytes=8),
    ],
)
def test_contamination_results_are_independent_of_sharding(table, limits):
    rng = random.Random(0)
    items = [(item_id, generate_text(rng, 20)) for item_id in range(7, 13)]
    items += [(13, "Short_item!"), (14, None), (15, "..."), (None, "É x"), items[0]]
    excerpts = [
        " ".join(text.upper().split()[: rng.randrange(11, 21)])
        for _, text in items[:6] * 3
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(400))} {rng.choice(excerpts)}, {rng.choice(excerpts)}"
        for _ in range(40)
    ]
    texts += [
        None,
        "",
        "short item",
        "é x É-X",
        f"{generate_text(rng, 50_000)} {items[0][1]}",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = with_clashing_columns(table(DOCS_SCHEMA, rows))
    results = find_contamination(docs, table(ITEMS_SCHEMA, items), limits).collect()

    assert len(results) == len(rows)
    tokenized_items = [
        ("" if item_id is None else str(item_id), split_words(text))
        for item_id, text in items
    ]
    for row in results:
        words = split_words(dict(rows)[row.doc_id])
        expected_positions, expected_ids = brute_force_matches(
            words, tokenized_items, 13
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(expected_positions),
            sorted(expected_ids),
        )
        assert row.contaminated == (
            bool(expected_positions) and 20 * len(expected_positions) >= len(words)
        )
    assert {row.doc_id: row.longest_match for row in results}[len(texts) - 1] == 20


def test_prefilter_returns_each_matching_text_once_with_few_false_positives(table):
    rng = random.Random(0)
    items = [
        *((item_id, generate_text(rng, 3 + item_id % 30)) for item_id in range(300)),
        (300, None),
        (301, "?"),
    ]
    matching_texts = {
        f"{generate_text(rng, item_id % 3)} {'-'.join(text.upper().split()[-13:])}"
        for item_id, text in items[:300]
    }
    texts = [
        *matching_texts,
        *matching_texts,
        None,
        "",
        *(generate_text(rng, 200) for _ in range(1000)),
    ]
    rng.shuffle(texts)
    candidate_counts = count_row_occurrences(
        find_candidate_texts(
            table(DOCS_SCHEMA, list(enumerate(texts))),
            table(ITEMS_SCHEMA, items),
            13,
            1 << 16,
        ),
        "text",
    )
    assert all(candidate_counts[(text,)] == 1 for text in matching_texts)
    assert len(candidate_counts) < len(matching_texts) + 10


def test_drops_contaminated_documents_and_removes_short_spans(table):
    rows = [
        (1, "Thé answer; " + "x " * 38, 0),
        (2, "é (Thé, ANSWER) " + "x " * 38, 0),
        *[(3, None, None)] * 2,
    ]
    docs = with_clashing_columns(table(f"{DOCS_SCHEMA}, n_chars long", rows))
    clean_df = decontaminate(docs, table(ITEMS_SCHEMA, [(1, "thé answer")]))
    assert_columns_preserved(clean_df, docs)
    assert count_row_occurrences(clean_df, "doc_id", "text", "n_chars") == {
        (2, "é (\n) " + "x " * 38, 82): 1,
        (3, None, None): 2,
    }


def test_empty_tables(table):
    assert (
        find_contamination(
            table(DOCS_SCHEMA, []), table(ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )
    assert (
        decontaminate(table(DOCS_SCHEMA, [(1, "a")]), table(ITEMS_SCHEMA, [])).count()
        == 1
    )
