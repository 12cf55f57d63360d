"""Date parsing and age calculation for free-text fields in hospital extracts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_DECADE = 3650


def readable_date(text: Column | str) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date of a string, or return null if it is missing or invalid."""
    date_str = F.substring(text, 1, 10)
    # A plain cast would also accept '2021', '2021-3-4' and padded values.
    return F.when(
        date_str.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), date_str.try_cast("date")
    )


def age_in_days(dob: Column | str, admittime: Column | str) -> Column:
    """Return the age at admission in calendar days, or null if either date cannot be parsed."""
    return F.datediff(readable_date(admittime), readable_date(dob))


def decades(days: Column | str) -> Column:
    """Convert days to whole decades, truncating toward zero. Null is treated as 0."""
    return F.call_function(
        "div", F.coalesce(days, F.lit(0)), F.lit(DAYS_PER_DECADE)
    ).cast("int")


def week_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")
