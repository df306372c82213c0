"""Cleaning and normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_to_null(text: Column | str) -> Column:
    """Trim spaces and convert empty strings to null. Tabs and non-breaking spaces are preserved."""
    return F.nullif(F.trim(text), F.lit(""))


def slugify(text: Column | str) -> Column:
    """Lowercase the text and replace each run of characters outside a-z and 0-9 with a hyphen."""
    return F.regexp_replace(F.lower(text), "[^a-z0-9]+", "-")


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to lowercase letters and digits for matching."""
    return F.regexp_replace(F.lower(name), "[^a-z0-9]+", "")


def normalize_code(code: Column | str) -> Column:
    """Normalize a code to uppercase letters and digits for matching."""
    return F.regexp_replace(F.upper(code), "[^A-Z0-9]+", "")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Anchoring with `$` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")
