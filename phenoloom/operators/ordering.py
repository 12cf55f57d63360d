"""Row numbering, running totals and top-k, without sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenoloom.sources.scratch import materialize

# monotonically_increasing_id stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, unique_key: str, output_col: str
) -> tuple[DataFrame, int]:
    """Assign consecutive zero-based row numbers in key order. Return the materialized DataFrame and its row count.

    Rows are range-partitioned and sorted, then offset by the total size of the preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(unique_key).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), partition_id)
    return (
        sorted_df.withColumn(
            output_col, offset + F.col(output_col) % (1 << _POSITION_BITS)
        ),
        offsets[-1],
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running total as ``<name>`` and its group total as ``<name>_total``.

    Rows in a group are ordered by ``bucket`` and then by ``order_by``. Each bucket is sorted independently and
    then offset by the totals of preceding buckets. ``df`` is scanned twice, and grouping keys must not be null.
    """
    keys = [*group_cols, "bucket"]
    bucketed = df.withColumns({"bucket": bucket, **measures})
    group_window = Window.partitionBy(*group_cols).orderBy("bucket")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            *(
                (F.sum(name).over(group_window) - F.col(name)).alias(f"{name}_before")
                for name in measures
            ),
            *(
                F.sum(name).over(full_group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumns(
            {name: F.sum(name).over(running_window) for name in measures}
        )
        .join(offsets, keys)
        .withColumns({name: F.col(name) + F.col(f"{name}_before") for name in measures})
        .drop("bucket", *(f"{name}_before" for name in measures))
    )


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a one-based ``rank``.

    For ``k`` up to 1,000, Spark applies the window group limit before the shuffle, so groups can be of any size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
