"""Base class and shared helpers for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from phenoloom.operators.joins import estimate_size_bytes
from phenoloom.operators.records import to_term_events
from phenoloom.sources.tables import read_table
from phenoloom.streaming.inbox import DELIVERIES, Inbox

_INPUT_BYTES_PER_PARTITION = 1 << 30
_STARTUP_LOCK = threading.Lock()

# State never expires, so keep it in RocksDB rather than on the heap, unless the session is configured otherwise.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Incrementally updates the tables under ``path`` from the records that arrive in an :class:`Inbox`.

    Each micro-batch uses its batch id as the table version, so replaying a batch after a failure is
    idempotent. The checkpoint is stored alongside the tables because they are only valid together.
    Rows are not reprocessed when a dictionary or model changes; use a new ``path`` in that case.
    """

    reads: tuple[str, ...] = ("diagnoses", "prescriptions")
    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def changes(self, inbox: Inbox) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, inbox: Inbox, partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        ``trigger`` takes options such as ``availableNow=True`` or ``processingTime='1 minute'``.
        ``partitions`` overrides the session's shuffle partition count. Spark fixes the number of state partitions
        on the first run and never coalesces them, however small they are.
        """
        writer = (
            self.changes(inbox)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self.apply)
        )
        # The query copies the session config at startup.
        with _stream_settings(self.spark, partitions):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def backfill(self, data_dir: str, deliveries: int = DELIVERIES) -> DataFrame:
        """Replay the tables in ``data_dir`` through the job and return the result."""
        inbox = Inbox(self.spark, f"{self.path}/inbox")
        tables = {name: read_table(self.spark, data_dir, name) for name in self.reads}
        input_bytes = sum(estimate_size_bytes(df) for df in tables.values())
        partitions = max(
            self.spark.sparkContext.defaultParallelism,
            input_bytes // _INPUT_BYTES_PER_PARTITION,
        )
        inbox.replay(
            tables,
            lambda: self.start(inbox, partitions, availableNow=True).awaitTermination(),
            deliveries,
        )
        return self.result()


@contextmanager
def _stream_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    partitions_key = "spark.sql.shuffle.partitions"
    with _STARTUP_LOCK:
        original_partitions = spark.conf.get(partitions_key)
        defaults = {
            key: value
            for key, value in _STATE_STORE_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        for key, value in {
            partitions_key: partitions or original_partitions,
            **defaults,
        }.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(partitions_key, original_partitions)
            for key in defaults:
                spark.conf.unset(key)


def read_term_stream(inbox: Inbox) -> DataFrame:
    """Read diagnoses and prescriptions as a single stream of code and drug events."""
    return to_term_events(inbox.stream("diagnoses"), inbox.stream("prescriptions"))
