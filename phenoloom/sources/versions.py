"""Versioned outputs that support atomic replacement and upserts on plain files.

Every write goes to a new numbered sub-folder and becomes visible only once Spark writes its ``_SUCCESS``
marker. A job that fails mid-write therefore leaves the previous version readable, and nothing is overwritten.
Concurrent writers to the same output are not supported.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from phenoloom.sources import files
from phenoloom.sources.tables import create_local_dataframe

FULL = "full"
CHANGES = "changes"
_VERSION_NAME_PATTERN = re.compile(rf"(\d{{12}})-({FULL}|{CHANGES})-[0-9a-f]+")


class Version(NamedTuple):
    """A committed write: either a snapshot (``full``) or a delta (``changes``) on top of earlier versions."""

    number: int
    kind: str
    path: str


class VersionedFolder:
    """A folder whose current state is its latest snapshot plus all subsequent deltas."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def current(self) -> list[Version]:
        """Return the active versions, oldest first, or an empty list if none are committed."""
        committed: dict[int, Version] = {}
        for version in self._newest_first():
            if version.number not in committed and files.is_complete(
                self.spark, version.path
            ):
                committed[version.number] = version
                if version.kind == FULL:
                    break
        return sorted(committed.values())

    def superseded(self) -> list[str]:
        """List superseded and abandoned sub-folders, which a retention policy may delete once no reader uses them."""
        active_versions = self.current()
        latest_number = active_versions[-1].number if active_versions else -1
        return [
            v.path
            for v in self._newest_first()
            if v.number <= latest_number and v not in active_versions
        ]

    def next_number(self) -> int:
        """Return the next version number."""
        active_versions = self.current()
        return active_versions[-1].number + 1 if active_versions else 0

    def write(
        self, writer: DataFrameWriter, kind: str = FULL, number: int | None = None
    ) -> str:
        """Write a version and return its path. If the same ``number`` is retried, only one attempt is read."""
        number = self.next_number() if number is None else number
        path = f"{self.path}/{number:012d}-{kind}-{uuid.uuid4().hex[:12]}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            path
        )
        return path

    def _newest_first(self) -> Iterator[Version]:
        for name in reversed(files.list_children(self.spark, self.path)):
            if match := _VERSION_NAME_PATTERN.fullmatch(name):
                yield Version(int(match[1]), match[2], f"{self.path}/{name}")


def read_parquet_folders(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read Parquet folders as one DataFrame, which is empty if no paths are given."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], schema)
    )


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the Parquet table at ``path`` and return a scan of the new snapshot."""
    spark = df.sparkSession
    snapshot_path = VersionedFolder(spark, path).write(
        df.write.format("parquet").partitionBy(*partition_by)
    )
    return spark.read.schema(df.schema).parquet(snapshot_path)


def get_published_path(spark: SparkSession, path: str) -> str:
    """Return the path of the current version of a snapshot-only output."""
    active_versions = VersionedFolder(spark, path).current()
    if not active_versions:
        raise FileNotFoundError(f"no complete version under {path}")
    return active_versions[0].path


def latest(column: str) -> Column:
    """Return a last-write-wins aggregate, which takes the column's value from the highest version."""
    return F.max_by(column, "version")


class KeyedTable:
    """A merge-on-read Parquet table with one row per key, updated by writing deltas.

    ``merge`` maps each non-key column to the aggregate that resolves duplicate keys at read time, such as
    ``F.max`` or :func:`latest`. Every ``compact_after`` versions, the table is compacted into a new snapshot if
    the deltas total at least a quarter of the base version's size, or if ``compact_after ** 2`` versions have
    accumulated. Compaction therefore has bounded write amplification, or runs only once in that many updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Mapping[str, Callable[[str], Column]],
        compact_after: int = 32,
    ):
        self.folder = VersionedFolder(spark, path)
        self._schema = f"{schema}, deleted boolean, version bigint"
        self._keys = keys
        self._merge = merge
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.folder.current())

    def written_rows(self) -> DataFrame:
        """Read the unmerged rows, each with its ``version`` and ``deleted`` flag."""
        paths = [version.path for version in self.folder.current()]
        return read_parquet_folders(self.folder.spark, paths, self._schema)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the merged table. Key predicates are pushed down to the scan, and ``key_filter`` runs before merging."""
        df = key_filter(self.written_rows()) if key_filter else self.written_rows()
        agg_exprs = [
            agg_func(column).alias(column) for column, agg_func in self._merge.items()
        ]
        merged_df = df.groupBy(*self._keys).agg(
            *agg_exprs, latest("deleted").alias("deleted")
        )
        return merged_df.filter("NOT deleted").drop("deleted")

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df, FULL, self.folder.next_number())

    def upsert(self, df: DataFrame, version: int | None = None) -> int:
        """Upsert rows by key, deleting the keys whose optional ``deleted`` column is true.

        Streaming jobs pass the batch id as ``version``, which makes batch replays idempotent.
        Returns the version written.
        """
        active_versions = self.folder.current()
        latest_number = active_versions[-1].number if active_versions else -1
        version = latest_number + 1 if version is None else version
        if version < latest_number:
            raise ValueError(
                f"{self.folder.path} is at version {latest_number}, which is past {version}"
            )
        if self._is_worth_compacting(active_versions):
            self._write(self.read(), FULL, latest_number)
        self._write(df, CHANGES, version)
        return version

    def _is_worth_compacting(self, versions: list[Version]) -> bool:
        if not versions or len(versions) % self._compact_after:
            return False
        base_size, *delta_sizes = (
            files.get_size_bytes(self.folder.spark, version.path)
            for version in versions
        )
        return (
            4 * sum(delta_sizes) >= base_size or len(versions) >= self._compact_after**2
        )

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        is_deleted = F.col("deleted") if "deleted" in df.columns else F.lit(False)
        versioned_df = df.select(
            *self._keys,
            *self._merge,
            is_deleted.alias("deleted"),
            F.lit(version).cast("long").alias("version"),
        )
        self.folder.write(versioned_df.write.format("parquet"), kind, version)
