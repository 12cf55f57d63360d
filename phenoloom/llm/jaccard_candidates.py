"""Exact filters that prune candidate pairs for the Jaccard join. None of them produces false negatives."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenoloom.llm.batches import map_texts
from phenoloom.llm.shingles import shingle_sets
from phenoloom.operators.joins import (
    add_salt,
    estimate_salt_buckets,
    lookup_join,
    materialize_for_size_estimate,
)
from phenoloom.sources.scratch import materialize, self_cleaning

SETS_PER_BLOCK = 1024

_COUNT_UPPER_BOUND = 2.0**32


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``words``-word shingles have a Jaccard index of at least ``threshold``."""

    words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )

    def reached(self, overlap: Column, total: Column) -> Column:
        """Check whether ``overlap / total`` meets the threshold, using exact integer arithmetic."""
        return (
            overlap.cast("long") * self.threshold.denominator
            >= total.cast("long") * self.threshold.numerator
        )

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that can match a set of ``size``, given ``overlap`` shared shingles."""
        max_union_size = F.floor(
            overlap.cast("long") * self.threshold.denominator / self.threshold.numerator
        )
        return max_union_size - size + overlap


def find_isolated_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(doc_id, size)`` for documents with too many globally unique shingles to match any other document.

    Most shingles in a typical document occur nowhere else, so a prefix of the global ordering is enough to prove
    this, and only that prefix is shuffled. Null and duplicate ids are never returned.
    """
    prefix_fraction = min(1, 2 * (1 - similarity.threshold))
    max_prefix_hash = int(prefix_fraction * (2**64 - 1)) - 2**63

    def extract_prefixes(texts: pa.Array) -> list[list]:
        sets = shingle_sets(texts, similarity.words)
        return [
            list(map(len, sets)),
            [shingles[shingles <= max_prefix_hash] for shingles in sets],
        ]

    unique_shingles = (
        map_texts(docs, extract_prefixes, "size int, head array<long>")
        .select("doc_id", "size", F.explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.max("doc_id").alias("doc_id"),
            F.max("size").alias("size"),
        )
        .filter("holders = 1")
        .select("doc_id", "size")
    )
    return (
        unique_shingles.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("size").alias("size"),
            F.count("size").alias("own"),
            F.count_if(F.isnull("size")).alias("rows"),
        )
        .filter("doc_id IS NOT NULL AND rows = 1")
        .filter(~similarity.reached(F.col("size") - F.col("own"), F.col("size")))
        .select("doc_id", "size")
    )


@self_cleaning
def neighbourhoods(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group candidate sets under leaders and return ``(leader, node, fits_leader)``.

    Any two matching sets either share a leader, or one is the other's leader and ``fits_leader`` is true.

    With each set's shingles sorted by ascending frequency, matching sets share a shingle in their prefixes (the
    prefix filter of Chaudhuri et al., ICDE 2006). Among the sets with a given prefix shingle, the one with the
    highest ``typicality`` is the leader and the rest are its followers, so a near-duplicate cluster produces few
    leaders and about one row per member.

    Two sets have no overlap before their first common shingle, so its position gives an upper bound, ``room``, on
    the size of a matching set (the positional filter of Xiao et al., WWW 2008). A set that is incompatible with
    all the others gets no leader. This prunes groups that share a long passage but differ too much to match.
    """
    postings = sets.select(
        "node", "size", F.explode(F.flatten("segments")).alias("shingle")
    )
    node_window = Window.partitionBy("node")
    frequency_rank = F.row_number().over(
        node_window.orderBy(F.desc("holders"), "shingle")
    )
    rank, size = F.col("rank"), F.col("size")
    prefixes = materialize(
        _with_document_frequency(postings)
        .filter("holders > 1")
        .withColumn("rank", frequency_rank)
        .filter(similarity.reached(rank, size))
        .withColumns(
            {
                "room": similarity.largest_partner(size, rank),
                "typicality": F.sum("holders").over(node_window) / size,
            }
        )
        .select("node", "size", "shingle", "room", "typicality")
    )
    leaders = (
        prefixes.groupBy("shingle")
        .agg(
            F.max(F.struct("typicality", "node", "size", "room"))
            .dropFields("typicality")
            .alias("best"),
            F.min("size").alias("least_size"),
            F.max("room").alias("most_room"),
            F.count("*").alias("holders"),
        )
        .filter("holders > 1 AND least_size <= most_room")
        .drop("holders")
    )
    return (
        lookup_join(prefixes.drop("typicality"), leaders, "shingle")
        .filter("node != best.node AND least_size <= room AND size <= most_room")
        .groupBy(F.col("best.node").alias("leader"), "node")
        .agg(F.expr("bool_or(best.size <= room AND size <= best.room) AS fits_leader"))
    )


def _with_document_frequency(postings: DataFrame) -> DataFrame:
    """Add each shingle's document frequency as ``holders``, in a single shuffle.

    The prefix filter is exact under any ordering shared by all sets. The few hot shingles are therefore salted
    and, instead of an exact count, given a sentinel frequency that sorts them after all the others.
    """
    salt_buckets = estimate_salt_buckets(postings, ["shingle"])
    bucket_frequency = F.count("*").over(Window.partitionBy("shingle", "lane"))
    doc_frequency = F.when(
        salt_buckets > 1, salt_buckets * _COUNT_UPPER_BOUND
    ).otherwise(bucket_frequency)
    return (
        add_salt(postings, salt_buckets)
        .withColumn("holders", doc_frequency)
        .drop("lane")
    )


def close_followers(
    followers: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    most: int | None,
) -> DataFrame:
    """Return ``(a, b, distance)`` for pairs that share a leader, have different roots and pass the bitmap filter.

    ``followers`` has columns ``leader``, ``node`` and ``root``. Followers with a leader's most frequent root need
    not be compared with each other, so the cost scales with the remaining followers. Comparisons are partitioned
    into tiles, each a pair of blocks of sets. A tile emits up to ``most`` nearest candidates ``a`` for each set
    ``b``, or all of them if ``most`` is ``None``.
    """
    top_root = F.max(F.struct("count", "root"))
    block_layouts = (
        followers.groupBy("leader", "root")
        .count()
        .groupBy("leader")
        .agg(
            top_root["root"].alias("core"),
            F.ceil(top_root["count"] / SETS_PER_BLOCK).alias("core_blocks"),
            F.ceil((F.sum("count") - top_root["count"]) / SETS_PER_BLOCK).alias(
                "outer_blocks"
            ),
        )
        .filter("outer_blocks > 0")
    )
    n_outer = F.col("outer_blocks")
    n_core = F.col("core_blocks")
    node_hash = F.xxhash64("node")
    in_core = F.col("root") == F.col("core")
    block_assignments = lookup_join(
        followers, materialize_for_size_estimate(block_layouts), "leader"
    ).select(
        "leader",
        "node",
        "root",
        F.when(in_core, n_outer + F.pmod(node_hash, n_core))
        .otherwise(F.pmod(node_hash, n_outer))
        .alias("block"),
        F.when(in_core, n_outer).otherwise(n_outer + n_core).alias("blocks_to_meet"),
    )
    tiles = (
        block_assignments.join(sets.select("node", "size", "bitmap"), "node")
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks_to_meet") - 1)))
        .withColumns(
            {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
        )
        .groupBy("leader", "low", "high")
    )
    threshold = similarity.threshold
    return tiles.applyInArrow(
        lambda tile: _compare_bitmaps(tile, threshold, most),
        "a long, b long, distance long",
    )


def _compare_bitmaps(tile: pa.Table, threshold: Fraction, most: int | None) -> pa.Table:
    node, root, size, block, low, high = (
        tile[name].to_numpy().astype(np.int64)
        for name in ("node", "root", "size", "block", "low", "high")
    )
    bitmaps = np.frombuffer(b"".join(tile["bitmap"].to_pylist()), np.uint64).reshape(
        len(tile), -1
    )
    # The symmetric difference of two matching sets is at most this fraction of their summed sizes.
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    high_block_rows = np.flatnonzero(block == high)
    results = [np.empty((3, 0), np.int64)]
    for i in np.flatnonzero(block == low):
        candidates = high_block_rows[root[high_block_rows] != root[i]]
        hamming_distance = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        distance = np.maximum(hamming_distance, np.abs(size[candidates] - size[i]))
        in_range = np.flatnonzero(
            distance * max_diff_ratio.denominator
            <= (size[candidates] + size[i]) * max_diff_ratio.numerator
        )
        if len(in_range):
            nearest = in_range[
                np.lexsort((node[candidates[in_range]], distance[in_range]))
            ][:most]
            results.append(
                np.stack(
                    [
                        node[candidates[nearest]],
                        np.full(len(nearest), node[i]),
                        distance[nearest],
                    ]
                )
            )
    return pa.table(list(np.concatenate(results, axis=1)), names=["a", "b", "distance"])
