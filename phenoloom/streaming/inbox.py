"""Parquet streaming file sources, with support for replaying stored tables."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.concurrency import run_concurrently
from phenoloom.functions.numeric import indicator
from phenoloom.sources import files
from phenoloom.sources.tables import SCHEMAS
from phenoloom.sources.versions import VersionedFolder, get_published_path

DELIVERIES = 3
BATCH_BYTES_PER_CORE = 256 << 20


class Inbox:
    """A landing folder with one sub-folder per table, each scanned recursively for new files.

    Regardless of the backlog, each micro-batch is limited to roughly ``batch_bytes`` per table. The default
    scales with the number of cores in the cluster.
    """

    def __init__(self, spark: SparkSession, path: str, batch_bytes: int | None = None):
        self._spark = spark
        self._path = path
        self._batch_bytes = (
            batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a streaming DataFrame, using its declared schema."""
        folder = f"{self._path}/{table_name}"
        files.make_folder(self._spark, folder)
        reader = self._spark.readStream.schema(SCHEMAS[table_name]).option(
            "maxBytesPerTrigger", self._batch_bytes
        )
        return reader.parquet(folder, recursiveFileLookup=True)

    def replay(
        self,
        tables: Mapping[str, DataFrame],
        on_delivery: Callable[[], None],
        num_deliveries: int = DELIVERIES,
    ) -> None:
        """Deliver stored rows in ``received_at`` ranges with similar row counts, calling ``on_delivery`` after each.

        This backfills a stream in the original arrival order. An interrupted replay resumes with
        the remaining deliveries.
        """
        self._stage(tables, num_deliveries)
        staged_paths = {
            name: get_published_path(self._spark, self._staging(name).path)
            for name in tables
        }
        for delivery_id in range(num_deliveries):
            for name, folder in staged_paths.items():
                partition_path = f"{folder}/delivery={delivery_id}"
                if files.exists(self._spark, partition_path):
                    files.make_folder(self._spark, f"{self._path}/{name}")
                    files.move(
                        self._spark,
                        partition_path,
                        f"{self._path}/{name}/replay-{delivery_id}",
                    )
            on_delivery()

    def _staging(self, table_name: str) -> VersionedFolder:
        return VersionedFolder(self._spark, f"{self._path}/staging/{table_name}")

    def _stage(self, tables: Mapping[str, DataFrame], num_deliveries: int) -> None:
        unstaged_tables = [name for name in tables if not self._staging(name).current()]
        if not unstaged_tables:
            return
        epoch_seconds = F.expr(
            "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', received_at)"
        )
        arrival_times = reduce(
            DataFrame.union,
            (df.select(epoch_seconds.alias("moment")) for df in tables.values()),
        )
        bounds = arrival_times.approxQuantile(
            "moment", [(i + 1) / num_deliveries for i in range(num_deliveries)], 0.01
        )
        delivery_id = sum(
            (indicator(epoch_seconds > bound) for bound in bounds[:-1]), F.lit(0)
        )

        def stage_table(name: str) -> None:
            staged_df = tables[name].withColumn("delivery", delivery_id)
            self._staging(name).write(
                staged_df.write.format("parquet").partitionBy("delivery")
            )

        run_concurrently(self._spark, stage_table, unstaged_tables)
