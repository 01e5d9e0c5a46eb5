"""Cleansing functions for free text and delimited lists.

Trimming removes spaces (U+0020) only. Tabs, line breaks and non-breaking spaces are preserved.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    ilike,
    isnull,
    lit,
    lower,
    nullif,
    replace,
    split,
    substring_index,
    transform,
    trim,
)


def normalised(text: Column | str) -> Column:
    """Lowercase and trim the text so that case and padding variants compare equal."""
    return lower(trim(text))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def without_commas(text: Column | str) -> Column:
    """Remove commas (thousands separators) from the text."""
    return replace(text, lit(","), lit(""))


def substring_before(text: Column | str, separator: str) -> Column:
    """Return the text before the first separator, or the whole string if there is none."""
    return substring_index(text, separator, 1)


def split_list(text: Column | str, separator: str = ",") -> Column:
    """Split on a literal separator, preserving padding, empty tokens and duplicates."""
    return split(text, re.escape(separator))


def token_list(text: Column | str) -> Column:
    """Split a comma-separated list into normalised, non-empty tokens, preserving order and duplicates."""
    return array_remove(
        transform(split_list(lower(text)), lambda token: trim(token)), ""
    )


def token_set(text: Column | str) -> Column:
    """Split a comma-separated list into distinct, normalised, non-empty tokens."""
    return array_distinct(token_list(text))


def is_missing(text: Column | str, placeholder_pattern: str) -> Column:
    """Check whether the text is null, blank or matches a placeholder's case-insensitive LIKE pattern."""
    return isnull(text) | (trim(text) == "") | ilike(text, lit(placeholder_pattern))
