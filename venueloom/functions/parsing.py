"""Strict parsing of sheet values. Spark's casts accept `2020` as a date and `1e3` as a price."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from venueloom.functions.text import is_full_match

INTEGER_PATTERN = "[+-]?[0-9]+"

# Accepted format for each SQL type, matched after trimming.
_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "decimal": rf"{INTEGER_PATTERN}(?:\.[0-9]+)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": "(?i:true|false|1|0|yes|no)",
}


def parse_field(text: Column, sql_type: str) -> Column:
    """Parse a field as `sql_type`, returning null if it is blank, malformed or out of range.

    String fields are returned unchanged.
    """
    if sql_type == "string":
        return text
    pattern = _TYPE_PATTERNS[sql_type.partition("(")[0]]
    return F.when(is_full_match(F.trim(text), pattern), F.trim(text).try_cast(sql_type))
