import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from phenoloom.llm import jaccard, jaccard_candidates, shingles
from phenoloom.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from phenoloom.llm.jaccard_candidates import SimilarityConfig
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    count_row_occurrences,
    find_connected_components,
    generate_text,
    with_clashing_columns,
)

STRICT_SIMILARITY = SimilarityConfig(3, Fraction(9, 10))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2)
        ).split()
    return " ".join(words)


def generate_near_duplicates():
    """Generate star- and chain-shaped clusters with many near-threshold pairs, plus shared passages and edge cases."""
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "a b",
        "A\tb ",
        "b a",
        "É",
        "é",
        "a b c",
        "a\u00a0b",
        "x " * 50,
        "x x x",
    ]
    for num_words in (30, 90, 200):
        variants = [generate_text(rng, num_words)]
        for _ in range(45):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice([variants[0], variants[-1], rng.choice(variants)]),
                    rng.randrange(6),
                )
            )
        texts += variants
    passage = generate_text(rng, 80)
    long_text = generate_text(rng, 40_000)
    texts += [f"{passage} {generate_text(rng, rng.randrange(25))}" for _ in range(40)]
    # These texts are similar to each other but not to their leader, the short prefix they all share.
    shared_prefix = generate_text(rng, 42)
    texts += [
        shared_prefix,
        *(
            f"{shared_prefix} {generate_text(rng, 1 + i % 9)} {passage}"
            for i in range(30)
        ),
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        f"{long_text} {generate_text(rng, 12_000)}",
    ]
    texts += [generate_text(rng, 40, vocabulary=8) for _ in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def brute_force_jaccard(rows, similarity):
    """Return each document's shingle set and the Jaccard similarity of every pair that meets the threshold."""
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - similarity.words + 1))
        shingle_sets[doc_id] = frozenset(
            tuple(words[start : start + similarity.words]) for start in starts
        ) - {()}
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(shingle_sets, 2)
    }
    scores = {
        (a, b): Fraction(n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
        if n
    }
    return shingle_sets, {
        pair: float(score)
        for pair, score in scores.items()
        if score >= similarity.threshold
    }


@pytest.fixture
def counted(monkeypatch):
    """Record the number of candidate pairs whose overlap is computed in each pass."""
    pair_counts, original_links = [], jaccard._links

    def spy_links(pairs, *args):
        pair_counts.append(pairs.count())
        return original_links(pairs, *args)

    monkeypatch.setattr(jaccard, "_links", spy_links)
    return pair_counts


def assert_exact_components(table, similarity):
    rows = generate_near_duplicates()
    shingle_sets, edges = brute_force_jaccard(rows, similarity)
    expected = Counter(
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in find_connected_components(shingle_sets, edges).items()
    )
    components = similarity_components(
        with_clashing_columns(table(DOCS_SCHEMA, rows)), similarity
    )
    assert (
        count_row_occurrences(components, "doc_id", "n_shingles", "component_id")
        == expected
    )


@pytest.mark.parametrize(
    "similarity",
    [STRICT_SIMILARITY, SimilarityConfig(), SimilarityConfig(1, Fraction(1, 2))],
)
def test_components_match_brute_force(table, similarity):
    assert_exact_components(table, similarity)


def test_components_with_shuffle_joins_small_blocks_and_small_bitmaps(
    table, monkeypatch, nothing_is_small, counted
):
    monkeypatch.setattr(jaccard_candidates, "SETS_PER_BLOCK", 5)
    monkeypatch.setattr(shingles, "BITMAP_BITS", 64)
    monkeypatch.setattr(jaccard, "PARTNER_GROWTH", 3)
    assert_exact_components(table, STRICT_SIMILARITY)
    assert len(counted) > 2


def test_finds_all_similar_pairs_of_distinct_shingle_sets(table, monkeypatch):
    monkeypatch.setattr(jaccard_candidates, "SETS_PER_BLOCK", 7)
    rows = generate_near_duplicates()
    shingle_sets, edges = brute_force_jaccard(rows, STRICT_SIMILARITY)
    representatives = {
        doc_id: (
            min(
                other_id
                for other_id in shingle_sets
                if shingle_sets[other_id] == shingle_set
            )
            if shingle_set
            else doc_id
        )
        for doc_id, shingle_set in shingle_sets.items()
    }
    pairs, members = find_similar_pairs(table(DOCS_SCHEMA, rows), STRICT_SIMILARITY)
    assert count_row_occurrences(members, "doc_id", "representative_id") == Counter(
        representatives.items()
    )
    expected = Counter(
        (a, b, score)
        for (a, b), score in edges.items()
        if (representatives[a], representatives[b]) == (a, b)
    )
    assert count_row_occurrences(pairs, "first_id", "second_id", "jaccard") == expected


def test_large_cluster_needs_linear_number_of_comparisons(table, counted):
    rng = random.Random(0)
    base_text = generate_text(rng, 200)
    rows = [(doc_id, f"{base_text} {generate_text(rng, 3)}") for doc_id in range(1500)]
    assert count_row_occurrences(
        similarity_components(table(DOCS_SCHEMA, rows)), "component_id"
    ) == {(0,): len(rows)}
    assert sum(counted) < 2 * len(rows)


def test_large_cluster_just_below_threshold_is_pruned(table, monkeypatch, counted):
    follower_counts = []
    original_close_followers = jaccard.close_followers

    def spy_close_followers(followers, *args):
        follower_counts.append(followers.count())
        return original_close_followers(followers, *args)

    monkeypatch.setattr(jaccard, "close_followers", spy_close_followers)
    rng = random.Random(0)
    passage = generate_text(rng, 204)
    # With 200 shared shingles, two texts meet the threshold if their suffixes total at most 50 words.
    suffix_lengths = [10, 20, 40, *(41 + i % 9 for i in range(1500))]
    rows = [
        (doc_id, " ".join([passage, *(f"{doc_id}.{i}" for i in range(length))]))
        for doc_id, length in enumerate(suffix_lengths)
    ]
    components = similarity_components(table(DOCS_SCHEMA, rows))
    assert count_row_occurrences(components, "doc_id", "component_id") == Counter(
        (doc_id, 0 if doc_id < 3 else doc_id) for doc_id, _ in rows
    )
    assert sum(counted) + sum(follower_counts) < 10


def test_threshold_is_inclusive(table):
    words = [f"w{i}" for i in range(22)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[3:]))]
    components = similarity_components(table(DOCS_SCHEMA, rows), STRICT_SIMILARITY)
    assert count_row_occurrences(components, "doc_id", "component_id").keys() == {
        (1, 1),
        (2, 1),
        (3, 3),
    }


def test_null_and_duplicate_ids(table):
    rng = random.Random(0)
    text_a, text_b, text_c = (generate_text(rng, 100) for _ in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, f"{text_a} x"),
        (None, text_a),
        (3, f"{text_a} y"),
        (3, text_b),
        (4, f"{text_b} z"),
        (None, text_c),
    ]
    docs = with_clashing_columns(table(DOCS_SCHEMA, [*rows, (5, None), (6, None)]))
    deduplicated_df = drop_near_duplicates(docs)
    assert_columns_preserved(deduplicated_df, docs)
    assert count_row_occurrences(deduplicated_df, "doc_id") == {
        (1,): 2,
        (None,): 2,
        (3,): 2,
        (5,): 1,
        (6,): 1,
    }


def test_empty_table(table):
    assert drop_near_duplicates(table(DOCS_SCHEMA, [])).count() == 0
