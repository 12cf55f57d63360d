"""Tests for the toxicity classifier. All toxic words are synthetic."""

import random

import pytest

from phenoloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from phenoloom.llm.toxicity_dictionaries import WindowSizer
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    count_row_occurrences,
    generate_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["blorg", "Snarfle", "grumpkin", "zibbó", "zibbé"]


def text(rng, is_toxic, num_words=150):
    toxic_words = rng.choices(TOXIC_WORDS, k=is_toxic * (2 + num_words // 70))
    words = [*generate_text(rng, num_words).split(), *toxic_words]
    rng.shuffle(words)
    return ", ".join(words)


@pytest.fixture(scope="module")
def training(table):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    rows = [
        (doc_id, text(rng, is_toxic, rng.randrange(20, 400)))
        for doc_id, is_toxic in labels
    ]
    # Hundreds of near-duplicates of one toxic document must not make its non-toxic words score as toxic.
    near_duplicates = [(doc_id, f"{rows[0][1]} {doc_id}") for doc_id in range(400, 700)]
    labels += [(doc_id, 1) for doc_id, _ in near_duplicates]
    edge_case_labels = [(None, 1), (1, None), (5, 0), (700, 0)]
    return table(DOCS_SCHEMA, [*rows, *near_duplicates, (700, None)]), table(
        LABELS_SCHEMA, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(with_clashing_columns(training[0]), training[1])


def test_each_dictionary_compresses_its_own_class_better(model):
    toxic_sizer = WindowSizer(model.dictionaries.toxic)
    ordinary_sizer = WindowSizer(model.dictionaries.ordinary)
    assert toxic_sizer(b"grumpkin") < ordinary_sizer(b"grumpkin")
    assert (
        sum(
            toxic_sizer(b"w%d" % i) - ordinary_sizer(b"w%d" % i)
            for i in range(1000, 1100)
        )
        > 0
    )


def test_classifies_unseen_documents(table, model):
    rng = random.Random(1)
    rows = [
        (doc_id, text(rng, doc_id % 2, rng.randrange(20, 2000)))
        for doc_id in range(200)
    ]
    rows += [
        (200, text(rng, 0, 300_000)),
        (201, f"{text(rng, 0, 100_000)} {text(rng, 1, 200_000)}"),
    ]
    scores = score_toxicity(table(DOCS_SCHEMA, rows), model).collect()
    assert [row.doc_id for row in scores if (row.score >= 0.7) != row.doc_id % 2] == []


def test_keeps_edge_case_rows_unless_toxic(table, model):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "w1 w2"),
        (None, "BLORG w1 snarfle"),
        (3, "!" + "x" * 100_000),
    ]
    docs_df = with_clashing_columns(table(DOCS_SCHEMA, rows))
    filtered_df = drop_toxic(docs_df, model)
    assert_columns_preserved(filtered_df, docs_df)
    assert count_row_occurrences(filtered_df, "doc_id") == {
        (1,): 1,
        (2,): 2,
        (None,): 1,
        (3,): 1,
    }
    assert score_toxicity(table(DOCS_SCHEMA, []), model).count() == 0


def test_sampled_model_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    assert fit_toxicity(docs_df.coalesce(1), labels_df, 200_000) == fit_toxicity(
        docs_df.repartition(5), labels_df, 200_000
    )


@pytest.mark.parametrize(
    ("labels", "low", "high"), [([], 0.5, 0.5), ([(1, 0)], 0, 0.3), ([(1, 1)], 0.7, 1)]
)
def test_missing_classes(table, labels, low, high):
    docs_df = table(DOCS_SCHEMA, [(1, "some words")])
    (row,) = score_toxicity(
        docs_df, fit_toxicity(docs_df, table(LABELS_SCHEMA, labels))
    ).collect()
    assert low <= row.score <= high
