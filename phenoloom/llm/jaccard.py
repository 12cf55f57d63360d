"""Exact Jaccard similarity join on word shingles, using vertical partitioning (Rong et al., ICDE 2017).

The global shingle ordering is range-partitioned into fragments, which splits each document's set into segments.
A pair's overlap is computed per fragment and then summed, so no row holds two whole documents.

Documents with identical sets are collapsed into one *node*. Overlap is computed only for candidate pairs that pass
the exact filters in :mod:`phenoloom.llm.jaccard_candidates`. Shingles are compared by their 64-bit hashes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from phenoloom.llm.batches import map_texts
from phenoloom.llm.columns import restore_columns, set_aside
from phenoloom.llm.jaccard_candidates import (
    SimilarityConfig,
    close_followers,
    find_isolated_documents,
    neighbourhoods,
)
from phenoloom.llm.shingles import parity_bitmap, shingle_sets
from phenoloom.operators.components import connected_components
from phenoloom.operators.joins import broadcast_if_small, lookup_join, salted_join
from phenoloom.operators.ordering import top_k
from phenoloom.sources.scratch import (
    materialize,
    materialize_with_aggregates,
    self_cleaning,
)

FRAGMENTS = 8
# Factor by which the candidate limit per node grows on each iteration.
PARTNER_GROWTH = 8


class _Corpus(NamedTuple):
    """The ``isolated`` documents, the other documents' node assignments (``members``) and each node's shingles (``sets``)."""

    isolated: DataFrame
    members: DataFrame
    sets: DataFrame


@self_cleaning
def similarity_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into the connected components of their similarity graph.

    Returns ``(doc_id, n_shingles, component_id)`` for every row, where ``component_id`` is the minimum id in the
    component. Pairs that are already connected are skipped, so a large near-duplicate cluster costs about one
    comparison per member. Every pair that could still merge two components is verified.

    A text without words matches nothing. Each row is a separate document, even if its id is duplicated.
    Rows with a null id match like any other, but ``component_id`` is null only if all the component's ids are null.
    """
    corpus = _prepare_corpus(docs, similarity)
    followers = neighbourhoods(corpus.sets, similarity)
    components = connected_components(
        _links(_pair_with_leaders(followers), corpus, similarity)
    )
    max_candidates, has_more_candidates = 1, True
    while has_more_candidates:
        max_candidates *= PARTNER_GROWTH
        with_roots = materialize(
            _with_roots(followers.select("leader", "node"), components)
        )
        candidates = close_followers(
            with_roots, corpus.sets, similarity, max_candidates
        ).distinct()
        pairs, stats = materialize_with_aggregates(
            top_k(candidates, ["b"], ["distance", "a"], max_candidates),
            deepest=F.max("rank"),
        )
        if stats["deepest"] is None:
            break
        has_more_candidates = stats["deepest"] == max_candidates
        edges = _links(_deduplicate_pairs(pairs), corpus, similarity).select("a", "b")
        if not edges.isEmpty():
            components = connected_components(edges.union(components))

    with_roots = materialize(_with_roots(corpus.members, components))
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    labelled = lookup_join(with_roots, component_ids, "root", "left").unionByName(
        corpus.isolated, allowMissingColumns=True
    )
    return labelled.selectExpr(
        "doc_id",
        "bigint(size) AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representative documents, and a mapping from documents to representatives.

    The first DataFrame has ``(first_id, second_id, jaccard)``. The second has ``(doc_id, representative_id)`` for
    every row, where the representative is the minimum id with the same shingle set. Edge cases are handled as in
    :func:`similarity_components`. Prefer that function for clustering: the pair count is quadratic in cluster size.
    """
    corpus = _prepare_corpus(docs, similarity)
    followers = neighbourhoods(corpus.sets, similarity)
    candidates = close_followers(
        followers.selectExpr("leader", "node", "node AS root"),
        corpus.sets,
        similarity,
        None,
    )
    pairs = _deduplicate_pairs(
        _pair_with_leaders(followers).union(candidates.select("a", "b"))
    )
    edges = _links(pairs, corpus, similarity)
    representatives = corpus.members.groupBy("node").agg(F.min("doc_id").alias("name"))
    for side in ("a", "b"):
        edges = lookup_join(edges, representatives.toDF(side, f"{side}_id"), side)
    sorted_ids = F.sort_array(F.array("a_id", "b_id"))
    labelled = lookup_join(corpus.members, representatives, "node", "left").unionByName(
        corpus.isolated, allowMissingColumns=True
    )
    return (
        edges.select(
            sorted_ids[0].alias("first_id"), sorted_ids[1].alias("second_id"), "jaccard"
        ),
        labelled.selectExpr("doc_id", "coalesce(name, doc_id) AS representative_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, returning unchanged the documents whose id is the minimum of a component.

    Filtering is by id, so rows that share an id are kept or dropped together. Rows with a null id and texts
    without words are always kept.
    """
    components = similarity_components(docs, similarity)
    duplicates = (
        components.groupBy("doc_id")
        .agg(F.expr("bool_and(doc_id > component_id) AS dropped"))
        .filter("dropped")
    )
    keyed_docs = set_aside(docs).withColumn("doc_id", F.col("others.doc_id"))
    return restore_columns(
        lookup_join(
            keyed_docs, materialize(duplicates.select("doc_id")), "doc_id", "left_anti"
        ),
        docs.columns,
    )


def _prepare_corpus(docs: DataFrame, similarity: SimilarityConfig) -> _Corpus:
    docs = docs.select("doc_id", "text")
    isolated = materialize(find_isolated_documents(docs, similarity))
    doc_nodes = _assign_node_ids(
        lookup_join(docs, isolated.select("doc_id"), "doc_id", "left_anti"),
        similarity.words,
    )
    sets = doc_nodes.filter("bitmap IS NOT NULL").select(
        "node", "size", "bitmap", "segments"
    )
    return _Corpus(isolated, doc_nodes.select("doc_id", "size", "node"), sets)


@self_cleaning
def _assign_node_ids(docs: DataFrame, words: int) -> DataFrame:
    """Assign each document a ``node`` id, null for an empty set. One row per node keeps ``bitmap`` and ``segments``."""
    pivots = np.array(
        [fragment * 2**64 // FRAGMENTS - 2**63 for fragment in range(1, FRAGMENTS)],
        np.int64,
    )

    def compute_features(texts: pa.Array) -> list[list]:
        sets = shingle_sets(texts, words)
        return [
            list(map(len, sets)),
            [
                xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
                for shingles in sets
            ],
            list(map(parity_bitmap, sets)),
            [
                np.split(shingles, np.searchsorted(shingles, pivots))
                for shingles in sets
            ],
        ]

    features = map_texts(
        docs,
        compute_features,
        "size int, digest binary, bitmap binary, segments array<array<long>>",
    )
    with_row_ids = materialize(
        features.withColumn("row", F.monotonically_increasing_id())
    )
    nodes = materialize(with_row_ids.groupBy("digest").agg(F.min("row").alias("node")))
    per_node_cols = [
        F.when(F.col("row") == F.col("node"), F.col(name)).alias(name)
        for name in ("bitmap", "segments")
    ]
    return lookup_join(with_row_ids, nodes, "digest", "left").select(
        "doc_id", "size", "node", *per_node_cols
    )


@self_cleaning
def _links(
    pairs: DataFrame, corpus: _Corpus, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate node pairs and return ``(a, b, jaccard)`` for those that meet the threshold.

    ``pairs`` must be materialized, and only column ``a`` may be skewed.
    """

    def explode_segments(sets: DataFrame, side: str, *extra_cols: str) -> DataFrame:
        exploded = F.posexplode("segments").alias("fragment", f"{side}_shingles")
        return sets.select(
            side, *extra_cols, F.col("size").alias(f"{side}_size"), exploded
        ).filter(F.size(f"{side}_shingles") > 0)

    candidates = broadcast_if_small(pairs)
    a_segments = explode_segments(
        corpus.sets.withColumnRenamed("node", "a").join(candidates, "a", "left_semi"),
        "a",
    )
    b_segments = explode_segments(
        corpus.sets.withColumnRenamed("node", "b").join(candidates, "b"), "b", "a"
    )
    join_keys = pairs.select(
        "a", F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))).alias("fragment")
    )
    return (
        salted_join(b_segments, a_segments, ["a", "fragment"], keys_like=join_keys)
        .groupBy("a", "b", "a_size", "b_size")
        .agg(
            F.sum(F.size(F.array_intersect("a_shingles", "b_shingles"))).alias(
                "overlap"
            )
        )
        .withColumn("either", F.col("a_size") - F.col("overlap") + F.col("b_size"))
        .filter(similarity.reached(F.col("overlap"), F.col("either")))
        .selectExpr("a", "b", "overlap / either AS jaccard")
    )


def _pair_with_leaders(followers: DataFrame) -> DataFrame:
    """Return the leader-follower pairs that pass the candidate filters."""
    return followers.filter("fits_leader").selectExpr("leader AS a", "node AS b")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate and materialize the pairs, treating ``(a, b)`` and ``(b, a)`` as equal."""
    grouped_pairs = pairs.groupBy(F.least("a", "b"), F.greatest("a", "b"))
    return materialize(
        grouped_pairs.agg(F.min(F.struct("a", "b")).alias("pair")).select("pair.*")
    )


def _with_roots(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(nodes, components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
