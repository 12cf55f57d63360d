import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from phenoloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicates,
    find_heavy_hitters,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    count_row_occurrences,
    with_clashing_columns,
)

LONG_TEXT = "long text " * 300_000
EDGE_CASE_ROWS = [
    *((1, "Same"), (2, "sAME"), (2, "sAME"), (None, "same")),
    *((3, None), (4, ""), (5, " ")),
    *((6, "École"), (7, "école"), (8, "ÉCOLE")),
    *((9, LONG_TEXT + "a"), (10, LONG_TEXT + "b"), (11, LONG_TEXT + "A")),
    *((None, "nameless"), (None, "Nameless")),
]
SKEWED_ROWS = [
    (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 170}")
    for doc_id in range(100, 700)
]


def normalize_text(text):
    return (text or "").encode().lower()


def compute_expected_rows(rows):
    doc_ids_by_text = {}
    for doc_id, text in rows:
        doc_ids_by_text.setdefault(normalize_text(text), []).append(doc_id)
    return Counter(
        (
            doc_id,
            sha256(text).digest(),
            max(filter(None, doc_ids), default=None),
            len(doc_ids),
        )
        for text, doc_ids in doc_ids_by_text.items()
        for doc_id in doc_ids
    )


@pytest.mark.parametrize("counters", [1, 4, 8192])
def test_duplicate_groups_are_independent_of_heavy_hitter_threshold(table, counters):
    rows = EDGE_CASE_ROWS + SKEWED_ROWS
    docs = with_clashing_columns(table(DOCS_SCHEMA, rows).repartition(5))
    assert count_row_occurrences(
        find_duplicates(docs, counters), "doc_id", "digest", "keep_id", "group_size"
    ) == compute_expected_rows(rows)

    deduplicated_df = drop_exact_duplicates(docs, counters)
    assert_columns_preserved(deduplicated_df, docs)
    actual = Counter(
        (doc_id, sha256(normalize_text(text)).digest())
        for doc_id, text, *_ in deduplicated_df.collect()
    )
    assert actual == Counter(
        {(keep_id, digest) for _, digest, keep_id, _ in compute_expected_rows(rows)}
    )


def test_finds_all_heavy_hitters_with_exact_counts(table):
    rng = random.Random(1)
    keys = (
        [b"a"] * 900
        + [b"b"] * 340
        + [b"c"] * 330
        + [str(rng.random()).encode() for _ in range(1430)]
    )
    rng.shuffle(keys)
    digests = table("doc_id long, digest binary", list(enumerate(keys))).repartition(7)
    heavy_hitters = find_heavy_hitters(digests, len(keys), counters=8)
    assert count_row_occurrences(heavy_hitters, "digest", "group_size").keys() == {
        (b"a", 900),
        (b"b", 340),
    }


def test_heavy_hitter_duplicates_are_filtered_before_shuffle(spark):
    docs = spark.range(1000).select(
        F.col("id").alias("doc_id"), F.expr("string(id % 2) AS text")
    )
    plan = drop_exact_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange hashpartitioning(digest") < plan.index(
        "Filter (isnull(group_size"
    )


def test_empty_table(table):
    assert (
        find_duplicates(table(DOCS_SCHEMA, [])).count()
        == drop_exact_duplicates(table(DOCS_SCHEMA, [])).count()
        == 0
    )
