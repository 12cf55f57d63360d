"""Schemas and Parquet readers for the input tables."""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_EVENT_COLUMNS_DDL = (
    "hadm_id bigint, charttime timestamp_ntz, received_at timestamp_ntz"
)
SCHEMAS = {
    "patients": "subject_id string, gender string, dob string",
    "admissions": "subject_id string, admittime string, hadm_id bigint, received_at timestamp_ntz",
    "diagnoses": f"subject_id string, icd9_code string, {_EVENT_COLUMNS_DDL}",
    "prescriptions": f"subject_id string, drug string, {_EVENT_COLUMNS_DDL}",
    "anchors": "phenotype string, anchor string",
    "anchor_edits": "edit_id bigint, phenotype string, anchor string, edit_kind string",
    "imported_weights": "phenotype string, idx int, feature string, weight double",
    "feature_lines": "line_id bigint, line_text string",
    "extract_files": "file_path string, file_text string",
}


class ClinicalTables(NamedTuple):
    """The four raw tables that features are built from."""

    patients: DataFrame
    admissions: DataFrame
    diagnoses: DataFrame
    prescriptions: DataFrame

    def split_at(self, cutoff_date: date) -> tuple[Self, Self]:
        """Split into rows received before ``cutoff_date`` and rows received on or after it.

        Both splits include the full ``patients`` table, which has no ``received_at`` column.
        """
        is_before_cutoff = F.col("received_at") < F.lit(cutoff_date.isoformat()).cast(
            "timestamp_ntz"
        )
        return self._received(is_before_cutoff), self._received(~is_before_cutoff)

    def _received(self, condition: Column) -> Self:
        return self._replace(
            admissions=self.admissions.where(condition),
            diagnoses=self.diagnoses.where(condition),
            prescriptions=self.prescriptions.where(condition),
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that reading it requires no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
