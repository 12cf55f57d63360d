"""Skew-aware exact deduplication that avoids shuffling the largest duplicate groups.

Misra-Gries summaries find the heavy-hitter digests in one pass. Their exact counts and the ids to keep are then
computed and broadcast, so their duplicates are resolved map-side. Every other digest accounts for at most
``1 / (counters + 1)`` of the rows and is shuffled as usual.

Texts are duplicates if they are identical after ASCII lowercasing. The row with the highest ``doc_id`` in each
group is kept; null ids rank lowest.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from heapq import nlargest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenoloom.llm.batches import map_batches
from phenoloom.llm.columns import ascii_lower, null_to_empty, restore_columns, set_aside
from phenoloom.sources.scratch import materialize, materialize_with_count, self_cleaning

DEFAULT_COUNTERS = 8192


def find_duplicates(docs: DataFrame, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Return ``(doc_id, digest, keep_id, group_size)`` per row, where ``digest`` is the normalized text's SHA-256.

    Null and empty texts form one group. Every occurrence of a duplicate row is reported and counted.
    """
    digests, num_rows = materialize_with_count(_compute_digests(docs))
    heavy_hitters = F.broadcast(
        materialize(find_heavy_hitters(digests, num_rows, counters))
    )
    digest_window = Window.partitionBy("digest")
    infrequent_digests = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(infrequent_digests)
        .select("doc_id", "digest", "keep_id", "group_size")
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Keep exactly one unmodified row per normalized text. Ties on ``doc_id`` are broken by row hash."""
    doc_id = F.col("others.doc_id")
    candidates = (
        set_aside(docs)
        .withColumn("digest", _digest())
        .join(F.broadcast(_find_hot_digests(docs, counters)), "digest", "left")
        .filter(F.col("group_size").isNull() | doc_id.eqNullSafe(F.col("keep_id")))
        .select("others", "text", "digest")
    )
    rank_window = Window.partitionBy("digest").orderBy(
        doc_id.desc(), F.xxhash64(F.col("others").cast("string"), "text")
    )
    return restore_columns(
        candidates.withColumn("rank", F.row_number().over(rank_window)).filter(
            "rank = 1"
        ),
        docs.columns,
    )


def find_heavy_hitters(digests: DataFrame, num_rows: int, counters: int) -> DataFrame:
    """Return ``(digest, keep_id, group_size)`` for all duplicate digests with over ``num_rows / (counters + 1)`` rows.

    The result has at most ``counters`` rows. Merging summaries by summing and keeping the largest counts preserves
    their error bound (Agarwal et al., "Mergeable summaries", PODS 2012).
    """
    summaries = map_batches(
        digests.select("digest"),
        partial(_summarize_partition, counters),
        "digest binary, seen long",
    )
    candidates = (
        summaries.groupBy("digest")
        .agg(F.sum("seen").alias("seen"))
        .orderBy(F.desc("seen"), "digest")
    )
    return (
        digests.join(F.broadcast(candidates.limit(counters)), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1, num_rows // (counters + 1)))
    )


@self_cleaning
def _find_hot_digests(docs: DataFrame, counters: int) -> DataFrame:
    return find_heavy_hitters(*materialize_with_count(_compute_digests(docs)), counters)


def _digest() -> Column:
    return F.unhex(F.sha2(ascii_lower(null_to_empty("text")), 256))


def _compute_digests(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _digest().alias("digest"))


def _summarize_partition(
    counters: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the Misra-Gries summary of one partition, applying decrements once per batch."""
    counts: Counter[bytes] = Counter()
    for batch in batches:
        counts.update(batch["digest"].to_pylist())
        if len(counts) > counters:
            decrement = nlargest(counters + 1, counts.values())[-1]
            counts = Counter(
                {
                    digest: count - decrement
                    for digest, count in counts.items()
                    if count > decrement
                }
            )
    yield pa.record_batch(
        {
            "digest": pa.array(counts.keys(), pa.binary()),
            "seen": pa.array(counts.values(), pa.int64()),
        }
    )
