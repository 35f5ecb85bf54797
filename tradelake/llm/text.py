"""Column expressions for splitting text into words and lines."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

# In Java regexes, whitespace is the space plus the characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)


def lines(text: Column | str) -> Column:
    return split(null_to_empty(text), "\n")


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def indexes(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
