"""Numeric expressions shared by labelling and scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MARGIN_DECIMALS = 6


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def round_margin(margin: Column) -> Column:
    """Round a margin to fixed precision so that ties do not depend on summation order."""
    return F.round(margin, MARGIN_DECIMALS)


def probability(margin: Column | str) -> Column:
    """Convert a margin to a probability using the logistic (sigmoid) function."""
    return 1 / (1 + F.exp(F.negative(margin)))
