"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from phenoloom.plans.ingest import extract_catalog
from phenoloom.sources.tables import SCHEMAS

Job = Callable[[SparkSession, str], DataFrame]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using the named input table's schema."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted by non-float columns first so floating-point noise does not affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sort_key_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_key_indices]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order. Doubles use a relative tolerance of 1e-9."""
    assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def read_output_lines(output_dir: str | Path) -> list[str]:
    """Read all lines from a Spark text output directory, in part-file order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def read_report_lines(output_dir: Path) -> list[str]:
    """Read the report lines from a job's output directory, which must contain exactly one completed report."""
    (success_marker,) = output_dir.glob("report/lines/*/_SUCCESS")
    return read_output_lines(success_marker.parent)


class JobResults:
    """Results of running multiple jobs against one data directory.

    Jobs run concurrently because runtime on small inputs is dominated by single-threaded query planning.
    """

    def __init__(self, spark: SparkSession, data_dir: str, jobs: Iterable[Job]):
        with ThreadPoolExecutor(6) as pool:
            self._futures = {
                job: pool.submit(self._run, job, spark, data_dir) for job in jobs
            }

    @staticmethod
    def _run(job: Job, spark: SparkSession, data_dir: str) -> pa.Table:
        # Isolate extract_catalog: it registers a view whose data-derived name may collide with another job's.
        session = spark.newSession() if job is extract_catalog else spark
        return job(session, data_dir).toArrow()

    def __getitem__(self, job: Job) -> pa.Table:
        """Return the job's result, re-raising its exception if it failed."""
        return self._futures[job].result()
