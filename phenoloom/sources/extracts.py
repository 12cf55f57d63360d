"""Ingestion of CSV extracts delivered by clinics, represented as ``(file_path, file_text)`` rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.functions.csv_text import csv_fields, table_name, split_lines
from phenoloom.sources import files
from phenoloom.sources.csv_files import CLINICAL_FILES, quoted
from phenoloom.sources.tables import ClinicalTables
from phenoloom.sources.versions import CHANGES, VersionedFolder, read_parquet_folders

LINES_PER_BLOCK = 10_000

_QUARANTINE = "quarantine"
_HEADERS = "headers"
_LINE_SCHEMA = "file_path string, line_no int, table_name string, status string, fields array<string>, line_text string"


def read_extract_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each non-empty file under ``folder`` as a ``(file_path, file_text)`` row."""
    raw_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return raw_df.select("_metadata.file_path", F.col("value").alias("file_text"))


def build_catalog(extracts: DataFrame) -> DataFrame:
    """Return each file's inferred ``table_name``, its ``header`` and its count of non-empty ``data_lines``."""
    lines = F.col("lines")
    data_lines = F.array_remove(F.slice(lines, 2, F.size(lines)), "")
    return extracts.withColumn("lines", split_lines("file_text")).select(
        "file_path",
        table_name("file_path").alias("table_name"),
        F.get(lines, 0).alias("header"),
        F.size(data_lines).cast("long").alias("data_lines"),
    )


def register_extract(extracts: DataFrame, file_path: str) -> str:
    """Register one file's well-formed lines as a temp view and return the inferred view name."""
    extract = extracts.filter(F.col("file_path") == file_path)
    entry = (
        build_catalog(extract)
        .select("table_name", csv_fields(F.col("header")).alias("names"))
        .first()
    )
    if entry is None:
        raise FileNotFoundError(f"no such extract: {file_path}")
    column_names = entry.names or []
    valid_df = (
        extract.select(F.posexplode(split_lines("file_text")).alias("position", "line"))
        .filter("position > 0 AND line != ''")
        .select(csv_fields(F.col("line")).alias("fields"))
        .filter(F.size("fields") == len(column_names))
    )
    view_df = valid_df.select(
        *(
            F.get("fields", position).alias(name)
            for position, name in enumerate(column_names)
        )
    )
    view_df.createOrReplaceTempView(quoted(entry.table_name))
    return entry.table_name


def parse_extracts(extracts: DataFrame) -> DataFrame:
    """Parse extracts into one row per header or non-empty data line, each with a ``status``.

    The status is ``header``, ``unknown_table``, ``bad_header``, ``malformed`` or ``ok``. An ``ok`` line
    has its table's required ``fields`` in column order; all other lines keep their raw ``line_text``.
    """
    lines = (
        _split_into_line_blocks(_with_column_positions(extracts))
        .select("*", F.posexplode("lines").alias("offset", "line"))
        .withColumn("line_no", F.col("first_line") + F.col("offset"))
        .filter("line_no = 1 OR line != ''")
        .withColumn("cells", csv_fields(F.col("line")))
    )
    status = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.isnull("table_name"), "unknown_table")
        .when(~F.col("header_fits"), "bad_header")
        .when(F.size("cells") == F.col("width"), "ok")
        .otherwise("malformed")
    )
    is_valid = F.col("status") == "ok"
    return lines.withColumn("status", status).select(
        "file_path",
        "line_no",
        "table_name",
        "status",
        F.when(
            is_valid,
            F.transform("positions", lambda position: F.get("cells", position - 1)),
        ).alias("fields"),
        F.when(~is_valid, F.col("line")).alias("line_text"),
    )


def _with_column_positions(extracts: DataFrame) -> DataFrame:
    """Resolve the positions of the required columns from the header, once per file."""
    inferred_name = table_name("file_path")
    split = extracts.select(
        "file_path",
        F.when(inferred_name.isin(*CLINICAL_FILES), inferred_name).alias("table_name"),
        split_lines("file_text").alias("lines"),
    )
    positions = F.transform(
        _required_columns(),
        lambda column: F.array_position("names", column).cast("int"),
    )
    return (
        split.withColumn("names", csv_fields(F.lower(F.get("lines", 0))))
        .withColumns({"positions": positions, "width": F.size("names")})
        .withColumn(
            "header_fits", F.coalesce(F.array_min("positions") > 0, F.lit(False))
        )
        .drop("names")
    )


def _required_columns() -> Column:
    table = F.col("table_name")
    return F.coalesce(
        *(
            F.when(table == name, F.lit(list(columns)))
            for name, columns in CLINICAL_FILES.items()
        )
    )


def _split_into_line_blocks(split: DataFrame) -> DataFrame:
    """Split each file's lines into blocks and repartition, so that large files are parsed in parallel."""
    block_starts = F.sequence(F.lit(1), F.size("lines"), F.lit(LINES_PER_BLOCK))
    return (
        split.withColumn("first_line", F.explode(block_starts))
        .withColumn("lines", F.slice("lines", F.col("first_line"), LINES_PER_BLOCK))
        .repartition("file_path", "first_line")
    )


class ExtractTables:
    """The four raw tables and the quarantine table that extracts are loaded into.

    Each load commits its valid rows, rejected rows and file list atomically. After an interruption, a file is
    therefore either fully loaded and recorded as such, or not loaded at all.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._loads = VersionedFolder(spark, path)

    def load(self, extracts: DataFrame) -> int:
        """Load the files whose paths have not been loaded before, and return the total number of loads."""
        new_extracts = extracts.join(
            self._read(_HEADERS).select("file_path"), "file_path", "left_anti"
        )
        destination = (
            F.when(F.col("status") == "ok", F.col("table_name"))
            .when(F.col("status") == "header", _HEADERS)
            .otherwise(_QUARANTINE)
        )
        routed = parse_extracts(new_extracts).withColumn("destination", destination)
        self._loads.write(
            routed.write.format("parquet").partitionBy("destination"), CHANGES
        )
        return self._loads.next_number()

    def table(self, name: str, after_loads: int = 0) -> DataFrame:
        """Return the valid rows of one table, with the source file path and line number of each."""
        columns = [
            F.get("fields", position).alias(column)
            for position, column in enumerate(CLINICAL_FILES[name])
        ]
        return self._read(name, after_loads=after_loads).select(
            *columns, "file_path", "line_no"
        )

    def clinical(self, after_loads: int = 0) -> ClinicalTables:
        """Return the valid rows as clinical tables for building features, skipping the first ``after_loads`` loads."""
        return ClinicalTables(
            *(self.table(name, after_loads) for name in CLINICAL_FILES)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, with the rejection reason in ``status``."""
        return self._read(_QUARANTINE).drop("fields")

    def outcomes(self) -> DataFrame:
        """Return the load status of every data line."""
        return self._read(*CLINICAL_FILES, _QUARANTINE).drop("line_text")

    def _read(self, *destinations: str, after_loads: int = 0) -> DataFrame:
        partition_dirs = {f"destination={name}" for name in destinations}
        paths = [
            f"{load.path}/{child}"
            for load in self._loads.current()[after_loads:]
            for child in files.list_children(self._spark, load.path)
            if child in partition_dirs
        ]
        return read_parquet_folders(self._spark, paths, _LINE_SCHEMA)
