"""Helpers for the two text interchange formats: ``patient$feature$value`` and ``(a,b,c)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "$"
# Placeholder for a missing patient or feature name in stores and reports.
MISSING_NAME = "Nan"

_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def format_feature_line(patient_id: Column, feature: Column, value: Column) -> Column:
    """Format a feature as a delimited line. The format has no escaping: see :func:`has_reserved_chars`."""
    return F.concat_ws(SEPARATOR, patient_id, feature, value.cast("string"))


def has_reserved_chars(field: Column) -> Column:
    """Check whether a field contains the separator or a line break, which a feature line cannot represent."""
    return field.contains(SEPARATOR) | field.contains("\n") | field.contains("\r")


def split_feature_line(line: Column | str) -> Column:
    """Split a feature line into fields, dropping trailing empty ones. Always returns at least one field."""
    return F.split(F.rtrim(line, F.lit(SEPARATOR)), "\\" + SEPARATOR)


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double, or return null. A plain cast would also accept 'NaN' and '1d'."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def format_tuple_line(*columns: str) -> Column:
    """Format the given columns as ``(a,b,c)`` without quoting. Nulls are written as ``null``."""
    values = [
        F.coalesce(F.col(column).cast("string"), F.lit("null")) for column in columns
    ]
    return F.concat(F.lit("("), F.concat_ws(",", *values), F.lit(")"))
