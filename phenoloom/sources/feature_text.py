"""Readers and writers for the feature store interchange format: text lines of ``patient$feature$value``."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.functions.lines import (
    MISSING_NAME,
    has_reserved_chars,
    decimal_number,
    format_feature_line,
    split_feature_line,
)
from phenoloom.sources import files
from phenoloom.sources.scratch import materialize
from phenoloom.sources.versions import VersionedFolder, publish


class TextExport(NamedTuple):
    """Result of a text export: the output directory and the rows rejected for containing reserved characters."""

    lines_path: str
    rejected: DataFrame


def write_feature_text(
    features: DataFrame, path: str, single_file: bool = False
) -> TextExport:
    """Overwrite the export under ``path``, writing text to ``lines`` and rejected rows as Parquet to ``rejected``.

    ``single_file`` coalesces the output to one partition, so use it only for exports that fit on one machine.
    """
    patient_id = F.col("patient_id")
    feature = F.col("feature")
    value = F.col("value")
    flagged = materialize(
        features.withColumn(
            "rejected", has_reserved_chars(patient_id) | has_reserved_chars(feature)
        )
    )
    rejected = publish(flagged.filter("rejected").drop("rejected"), f"{path}/rejected")
    lines = flagged.filter("NOT rejected").select(
        format_feature_line(patient_id, feature, value)
    )
    writer = (lines.coalesce(1) if single_file else lines).write.format("text")
    return TextExport(
        VersionedFolder(features.sparkSession, f"{path}/lines").write(writer), rejected
    )


def read_text_lines(
    spark: SparkSession, path: str, line_ending: str | None = None
) -> DataFrame:
    """Read a file or directory into a ``line_text`` column. By default LF, CRLF and CR all end a line."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"text store not found: {path}")
    return spark.read.text(path, lineSep=line_ending).withColumnRenamed(
        "value", "line_text"
    )


def parse_feature_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and add ``status``, ``patient_id``, ``feature`` and ``value`` columns.

    A ``short`` line has fewer than three fields and gets a placeholder patient and feature with value 0.
    A ``bad_value`` line has a null value. All other lines are ``ok``; fields after the third are ignored.
    """
    is_short = F.size("fields") < 3
    parsed_struct = F.struct(
        F.when(is_short, "short")
        .when(F.isnull("number"), "bad_value")
        .otherwise("ok")
        .alias("status"),
        F.when(is_short, MISSING_NAME)
        .otherwise(F.get("fields", 0))
        .alias("patient_id"),
        F.when(is_short, MISSING_NAME).otherwise(F.get("fields", 1)).alias("feature"),
        F.when(is_short, 0.0).otherwise(F.col("number")).alias("value"),
    )
    return (
        lines.withColumn("fields", split_feature_line("line_text")).withColumn(
            "number", decimal_number(F.get("fields", 2))
        )
        # The generator blocks predicate pushdown, which would otherwise reparse the line several times per filter.
        .select(*lines.columns, F.inline(F.array(parsed_struct)))
    )


def quarantine_bad_values(parsed: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the parsed lines whose value is non-numeric or overflows (e.g. 1e999)."""
    invalid_df = parsed.filter((F.col("status") == "bad_value") | _is_infinite())
    reason = F.when(_is_infinite(), "overflow").otherwise(F.col("status"))
    return publish(invalid_df.withColumn("status", reason).drop("value"), path)


def to_feature_table(parsed: DataFrame) -> DataFrame:
    """Build a feature table from parsed lines with finite values, keeping the maximum per patient and feature."""
    return (
        parsed.filter(~_is_infinite())
        .groupBy("patient_id", "feature")
        .agg(F.max("value").alias("value"))
    )


def _is_infinite() -> Column:
    return F.abs("value") == float("inf")
