"""Normalization and format detection for diagnosis codes and anchors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CODE = "[ve]?[0-9]+"
PLAIN_CODE = rf"\A{_CODE}\z"
DOTTED_CODE = rf"\A{_CODE}\.[0-9]+\z"
CODE_RANGE = rf"\A{_CODE}-{_CODE}\z"


def remove_dots_and_spaces(text: Column | str) -> Column:
    """Remove all dots and spaces from a string."""
    return F.translate(text, ". ", "")


def anchor_form(anchor: Column) -> Column:
    """Classify an anchor's format as ``empty``, ``code``, ``dotted``, ``range`` or ``text``."""
    return (
        F.when(anchor == "", "empty")
        .when(anchor.rlike(PLAIN_CODE), "code")
        .when(anchor.rlike(DOTTED_CODE), "dotted")
        .when(anchor.rlike(CODE_RANGE), "range")
        .otherwise("text")
    )


def common_prefix(first: Column, second: Column) -> Column:
    """Return the longest common prefix of two strings."""
    lengths = F.sequence(F.lit(0), F.length(first))
    matching_lengths = F.filter(
        lengths, lambda length: F.left(first, length) == F.left(second, length)
    )
    return F.left(first, F.array_max(matching_lengths))
