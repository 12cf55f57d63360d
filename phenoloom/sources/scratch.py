"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage and survives executor loss. It also has a known size, which lets
downstream joins choose between a broadcast and a shuffle based on accurate statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phenoloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_APP_FOLDER_NAME = f"phenoloom-{uuid.uuid4().hex}"

_folders_in_scope: ContextVar[list[str]] = ContextVar("folders_in_scope")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path whose contents are deleted when the application exits."""
    app_folder = f"{_get_checkpoint_dir(spark).rstrip('/')}/{_APP_FOLDER_NAME}"
    fs, hadoop_path = files.resolve_path(spark, app_folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    path = f"{app_folder}/{uuid.uuid4().hex}"
    _folders_in_scope.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders allocated in this context on exit. They must not be read afterwards."""
    scoped_folders: list[str] = []
    token = _folders_in_scope.set(scoped_folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in scoped_folders:
            _remove_folder(spark, folder)


def self_cleaning(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables.

    The function must take a DataFrame or SparkSession argument.
    """

    @wraps(build)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        source = next(
            arg
            for arg in (*args, *kwargs.values())
            if isinstance(arg, DataFrame | SparkSession)
        )
        spark = source if isinstance(source, SparkSession) else source.sparkSession
        result_folder = new_scratch_folder(spark)
        with scratch_scope(spark):
            return _write(build(*args, **kwargs), result_folder)

    return wrapper


def materialize(frame: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and return a scan of the result."""
    return _write(frame, new_scratch_folder(frame.sparkSession), read_as)


def materialize_with_aggregates(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and evaluate aggregates over it in the same pass."""
    return _write_observed(frame, new_scratch_folder(frame.sparkSession), aggregates)


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_aggregates(frame, rows=F.count("*"))
    return materialized_df, metrics["rows"]


class IterationState:
    """Checkpoints the state of an iterative algorithm, retaining only the latest iteration on disk."""

    def __init__(self) -> None:
        self._own_folder: str | None = None

    def advance(
        self, frame: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :func:`materialize_with_aggregates`, but then delete the table returned by the previous call."""
        previous_folder, self._own_folder = self._own_folder, new_scratch_folder(
            frame.sparkSession
        )
        result = _write_observed(frame, self._own_folder, aggregates)
        if previous_folder:
            _remove_folder(frame.sparkSession, previous_folder)
        return result

    def advance_objects(self, spark: SparkSession, objects: RDD) -> RDD:
        """Like :meth:`advance`, but for an RDD of Python objects. Partitioning is not preserved."""
        previous_folder, self._own_folder = self._own_folder, new_scratch_folder(spark)
        objects.saveAsPickleFile(self._own_folder, batchSize=1)
        if previous_folder:
            _remove_folder(spark, previous_folder)
        return spark.sparkContext.pickleFile(self._own_folder)


def _remove_folder(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = files.resolve_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def _write(frame: DataFrame, path: str, read_as: StructType | None = None) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(read_as or frame.schema).parquet(path)


def _write_observed(
    frame: DataFrame, path: str, aggregates: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    if not aggregates:
        return _write(frame, path), {}
    observation = Observation()
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return _write(frame.observe(observation, *agg_exprs), path), observation.get


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="phenoloom-"))
    return sc.getCheckpointDir()
