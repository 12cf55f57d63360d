"""Readers and writers for CSV files with a header row. All columns are read as strings.

Records follow RFC 4180: a quote is escaped by doubling it, and spaces and backslashes are preserved. A record is
*malformed* if its quoting is invalid or its field count differs from the header's. Spark's built-in parser would
silently repair such a record, which could add or drop a label, so this module fails the job or quarantines it.
"""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from phenoloom.concurrency import run_concurrently
from phenoloom.functions.csv_text import csv_fields, split_csv_records, table_name
from phenoloom.sources import files
from phenoloom.sources.tables import (
    SCHEMAS,
    ClinicalTables,
    create_local_dataframe,
    read_table,
)
from phenoloom.sources.versions import publish

# Required columns by clinical file name, in the field order of ClinicalTables.
CLINICAL_FILES = {
    "patients": ("subject_id", "gender", "dob"),
    "admissions": ("subject_id", "admittime"),
    "diagnostics": ("subject_id", "icd9_code"),
    "prescriptions": ("subject_id", "drug"),
}

# Using Unicode noncharacters as delimiters makes Spark return whole lines while still validating each file's header.
_WHOLE_LINE_OPTIONS = {
    "sep": "\uffff",
    "quote": "\ufffe",
    "escape": "\ufffe",
    "header": True,
    "mode": "FAILFAST",
}
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading CSV files.

    By default LF, CRLF and CR all end a record, and files of any size can be split across tasks. ``multiline``
    allows line breaks in quoted fields, but each file must then fit in a single task. If ``quarantine_dir`` is set,
    malformed records are excluded and overwrite a table in that directory named after the source file.
    """

    multiline: bool = False
    quarantine_dir: str | None = None


STRICT_OPTIONS = CsvOptions()


def quoted(name: str) -> str:
    """Escape and quote a string as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    options: CsvOptions = STRICT_OPTIONS,
) -> DataFrame:
    """Read a file or a directory of files with the same header. Empty fields become ``''``; blank lines are skipped.

    ``columns`` selects columns by case-insensitive name, in any order. Raises
    ``FileNotFoundError`` for a missing file and ``ValueError`` for a missing column.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"input file not found: {path}")
    header, records = (
        _read_multiline_records if options.multiline else _read_line_records
    )(spark, path)
    names = next(csv.reader([header]))
    lower_names = [name.lower() for name in names]
    selected_cols = columns or [
        name
        for i, name in enumerate(names)
        if name and lower_names.index(name.lower()) == i
    ]
    if missing_cols := [
        name for name in selected_cols if name.lower() not in lower_names
    ]:
        raise ValueError(
            f"{path} lacks the column(s) {', '.join(missing_cols)}; its header is {names}"
        )

    # The generator blocks predicate pushdown, which would otherwise reparse the record for each filter.
    parsed = records.withColumn(
        "fields", F.explode(F.array(csv_fields(F.col("record"))))
    )
    is_valid = F.size("fields").eqNullSafe(len(names))
    if options.quarantine_dir:
        publish(
            parsed.filter(~is_valid).drop("fields"),
            f"{options.quarantine_dir}/{path.rstrip('/').split('/')[-1]}",
        )
    else:
        error_message = F.format_string(
            "damaged record in %s: %.200s", "file_path", "record"
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
    return parsed.filter(is_valid).select(
        *(F.get("fields", lower_names.index(c.lower())).alias(c) for c in selected_cols)
    )


def _read_line_records(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return the header and a ``(file_path, record)`` DataFrame of the data lines."""
    lines = spark.read.csv(
        path, **_WHOLE_LINE_OPTIONS, enforceSchema=files.is_file(spark, path)
    )
    if not lines.columns:
        return "", create_local_dataframe(spark, [], "file_path string, record string")
    (header,) = lines.columns
    return header, lines.select(
        "_metadata.file_path", F.col(quoted(header)).alias("record")
    )


def _read_multiline_records(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    raw_df = spark.read.text(path, wholetext=True)
    records = raw_df.select(
        "_metadata.file_path",
        F.posexplode(split_csv_records("value")).alias("position", "record"),
    )
    first_row = records.first()
    header = first_row.record if first_row else ""
    header_error = F.raise_error(
        F.format_string(
            "the header does not conform to the other files' in %s", "file_path"
        )
    )
    is_data = (
        F.when(F.col("position") > 0, True)
        .when(F.col("record") == header, False)
        .otherwise(header_error)
    )
    return header, records.filter(is_data).drop("position")


def register_csv(
    spark: SparkSession,
    path: str,
    view: str | None = None,
    options: CsvOptions = STRICT_OPTIONS,
) -> str:
    """Register a CSV file as a temp view and return the view name, which is inferred from the path by default."""
    view = (
        view
        or create_local_dataframe(spark, [(path,)], "path string")
        .select(table_name("path"))
        .first()[0]
    )
    read_csv(spark, path, options=options).createOrReplaceTempView(quoted(view))
    return view


def write_csv(df: DataFrame, path: str) -> CsvOptions:
    """Write CSV files to a new directory and return the :func:`read_csv` options needed to round-trip them."""
    row_text = F.concat_ws("", *map(quoted, df.columns))
    observation = Observation()
    observed = df.observe(
        observation,
        F.count_if(row_text.contains("\n") | row_text.contains("\r")).alias(
            "line_breaks"
        ),
    )
    # Quote single-column output, or an empty field would be written as a blank line.
    observed.write.options(**_DIALECT, quoteAll=len(df.columns) == 1).csv(path)
    return CsvOptions(multiline=observation.get["line_breaks"] > 0)


def read_clinical_csv(
    spark: SparkSession,
    data_dir: str,
    views: Mapping[str, str] | None = None,
    options: CsvOptions = STRICT_OPTIONS,
) -> ClinicalTables:
    """Read the four clinical CSV files in ``data_dir``. ``views`` maps file names to temp view names."""

    def read_file(name: str) -> DataFrame:
        return read_csv(spark, f"{data_dir}/{name}.csv", CLINICAL_FILES[name], options)

    dfs_by_name = dict(
        zip(
            CLINICAL_FILES,
            run_concurrently(spark, read_file, list(CLINICAL_FILES)),
            strict=True,
        )
    )
    for name, view in (views or {}).items():
        dfs_by_name[name].createOrReplaceTempView(quoted(view))
    return ClinicalTables(*dfs_by_name.values())


def write_clinical_csv(tables: ClinicalTables, output_dir: str) -> CsvOptions:
    """Export the four raw tables as the files that :func:`read_clinical_csv` expects; see :func:`write_csv`.

    Rows with a null code or drug are dropped: CSV would read them back as empty strings, which count as features.
    """
    filtered_tables = tables._replace(
        diagnoses=tables.diagnoses.dropna(subset="icd9_code"),
        prescriptions=tables.prescriptions.dropna(subset="drug"),
    )
    dfs_by_name = dict(zip(CLINICAL_FILES, filtered_tables, strict=True))

    def export_table(name: str) -> CsvOptions:
        return write_csv(
            dfs_by_name[name].select(*CLINICAL_FILES[name]), f"{output_dir}/{name}.csv"
        )

    read_options = run_concurrently(
        tables.patients.sparkSession, export_table, list(dfs_by_name)
    )
    return CsvOptions(multiline=any(options.multiline for options in read_options))


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``<name>.parquet``, falling back to its CSV file cast to the declared schema."""
    file_name = dict(zip(ClinicalTables._fields, CLINICAL_FILES, strict=True)).get(
        name, name
    )
    path = f"{data_dir}/{file_name}.csv"
    if files.exists(spark, f"{data_dir}/{name}.parquet") or not files.exists(
        spark, path
    ):
        return read_table(spark, data_dir, name)
    raw_df = read_csv(spark, path)
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[name])
        if field.name in map(str.lower, raw_df.columns)
    ]
    cast_exprs = {
        field.name: F.nullif(field.name, F.lit("")).cast(field.dataType)
        for field in fields
        if field.dataType != StringType()
    }
    return raw_df.select(*(field.name for field in fields)).withColumns(cast_exprs)
