"""Column expressions for text processing."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    split,
    translate,
    when,
)


def null_to_empty(text: Column) -> Column:
    """Cast to string, replacing null with an empty string."""
    return coalesce(text.cast("string"), lit(""))


def utf8_bytes(text: Column) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # For pure ASCII, ``lower`` is equivalent to ``translate`` and many times faster.
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: Column, separator: str) -> Column:
    """Split text on the ``separator`` regex and drop empty tokens. Null gives an empty array."""
    return array_remove(split(null_to_empty(text), separator), "")


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
