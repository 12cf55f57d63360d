"""Broadcast and salted joins that handle skewed keys and lookup tables of any size."""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, log2

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoloom.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 10 << 20
_HOT_KEY_SAMPLE = 0.01
# Salt buckets are hash-partitioned, so several per partition are needed to balance the load.
_SALT_BUCKETS_PER_PARTITION = 8
# A stream cannot be sampled for hot keys, so every key gets the same number of salt buckets.
_SALT_BUCKETS_FOR_UNKNOWN_KEYS = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a job.

    A scan is estimated from its file sizes. Spark assumes that filters and aggregations keep every row and that
    joins multiply them, so a derived DataFrame is estimated as small only if its inputs are.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast limit."""
    return estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough; otherwise joins with it shuffle."""
    return F.broadcast(df) if is_broadcastable(df) else df


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to get an accurate size estimate, unless it is already broadcastable."""
    return df if is_broadcastable(df) else materialize(df)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join arbitrarily skewed rows to a lookup table that has few rows per key.

    Small lookups are broadcast; larger ones use :func:`salted_join`. ``how`` must be ``inner`` or a left join type.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how, keys_like)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join that splits hot keys into salt buckets of similar size.

    Only lookup rows for hot keys are replicated across buckets. Hot key detection affects load balance, never the
    result. It requires an extra scan of the keys in ``rows``; if that is expensive, pass a DataFrame with a
    similar key distribution as ``keys_like``.
    """
    key_source = rows if keys_like is None else keys_like
    num_salts = (
        F.lit(_SALT_BUCKETS_FOR_UNKNOWN_KEYS)
        if key_source.isStreaming
        else estimate_salt_buckets(key_source, keys)
    )
    return (
        add_salt(rows, num_salts)
        .join(_replicate_across_salts(lookup, num_salts), [*keys, "lane"], how)
        .drop("lane")
    )


class ReusableLookupJoin:
    """A :func:`lookup_join` that reuses the same materialized rows across multiple lookups.

    For lookups too large to broadcast, the rows are salted and shuffled once, then persisted until :meth:`close`.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows = rows
        self._keys = [key, "lane"]
        self._lanes: Column | None = None
        self._arranged: DataFrame | None = None

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join the rows with a lookup table."""
        if is_broadcastable(lookup):
            return self._rows.join(F.broadcast(lookup), self._keys[0])
        if self._arranged is None:
            self._lanes = estimate_salt_buckets(self._rows, self._keys[:1])
            salted = add_salt(self._rows, self._lanes).repartition(
                get_shuffle_partitions(lookup), *self._keys
            )
            self._arranged = salted.sortWithinPartitions(*self._keys).persist(
                StorageLevel.DISK_ONLY
            )
        return self._arranged.join(
            _replicate_across_salts(lookup, self._lanes), self._keys
        ).drop("lane")

    def close(self) -> None:
        """Unpersist the salted rows."""
        if self._arranged is not None:
            self._arranged.unpersist()


def add_salt(rows: DataFrame, num_salts: Column) -> DataFrame:
    """Add a salt column, ``lane``, with values in ``[0, num_salts)``."""
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    # Hashing the partition ID spreads even duplicate rows across buckets, and is stable across task retries.
    return rows.withColumn(
        "lane", F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_salts)
    )


def _replicate_across_salts(lookup: DataFrame, num_salts: Column) -> DataFrame:
    return lookup.withColumn("lane", F.explode(F.sequence(F.lit(0), num_salts - 1)))


def estimate_salt_buckets(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Estimate salt buckets per key: a power of two proportional to sampled frequency for hot keys, otherwise 1.

    A hot key fills more than one bucket, so there are fewer hot keys than buckets regardless of the row count.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    total_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(rows)
    sample = rows.selectExpr(f"{key_hash} AS key").sample(_HOT_KEY_SAMPLE, seed=0)
    # The rollup's grand total row has a null key and sorts first.
    key_counts = (
        sample.rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .limit(total_buckets + 1)
        .collect()
    )
    hashes_by_exponent = defaultdict(list)
    for key, count in key_counts[1:]:
        bucket_size = max(1, key_counts[0]["count"] / total_buckets)
        if count > bucket_size:
            hashes_by_exponent[ceil(log2(count / bucket_size))].append(key)
    hot_key_cases = [
        F.when(F.expr(f"{key_hash} IN ({', '.join(map(str, hashes))})"), 1 << exponent)
        for exponent, hashes in hashes_by_exponent.items()
    ]
    return F.coalesce(*hot_key_cases, F.lit(1))
