"""Column expressions shared by several operators."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with empty strings."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # translate() is slow, so use it only for non-ASCII text.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def set_aside(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in an ``others`` struct to avoid name collisions with an operator's columns."""
    return docs.select(F.struct("*").dropFields("text").alias("others"), "text")


def restore_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Undo :func:`set_aside`, given the original column names."""
    return df.select(
        *(
            name if name == "text" else F.col("others").getField(name).alias(name)
            for name in columns
        )
    )
