"""Strict CSV parsing as column expressions.

These use regular expressions because ``from_csv`` requires one schema for all rows and accepts malformed quoting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def table_name(path: Column | str) -> Column:
    """Extract the trailing word of a path, ignoring any ``.csv`` suffix. Fall back to the full path."""
    name = F.regexp_extract(path, r"(?<!\w)(\w++)(?:\.csv)?\z", 1)
    return F.coalesce(F.nullif(name, F.lit("")), path)


def split_lines(text: Column | str) -> Column:
    """Split text into lines on LF or CRLF, dropping the line endings."""
    return F.split(text, r"\r?\n")


def split_csv_records(text: Column | str) -> Column:
    """Split file contents into non-blank CSV records, preserving line breaks inside quotes."""
    records = F.regexp_extract_all(
        text, F.lit(r'(?:\A\uFEFF)?+((?:"[^"]*+"|[^"\r\n]++|")++)'), 1
    )
    return F.filter(records, lambda record: record.rlike(r"[^\x00-\x20]"))


def csv_fields(line: Column) -> Column:
    """Parse a CSV line into unquoted fields, or return null if its quoting is malformed."""
    is_well_formed = line.rlike(rf"\A(?>{_FIELD})(?:,(?>{_FIELD}))*+\z")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(is_well_formed, F.transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
