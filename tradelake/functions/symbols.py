"""Symbol name cleaning and matching. Case, internal spaces and broker suffixes are all significant."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, lit, nullif

from tradelake.functions.numbers import as_column

# The characters removed by str.strip. U+3000 (ideographic space) is the highest Unicode whitespace code point.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITE_SPACE))


def clean_symbol(symbol: Column | str) -> Column:
    """Trim the symbol, returning null if the result is empty."""
    return nullif(trim_whitespace(symbol), lit(""))


def has_symbol() -> Column:
    return col("symbol") != ""


def matches_group(pattern: str, symbol: Column | str = "symbol") -> Column:
    """Return whether the symbol matches a group pattern like ``*USD*``, where ``*`` is the only wildcard."""
    escaped_pattern = re.sub(r"([\\%_])", r"\\\1", pattern)
    return as_column(symbol).like(escaped_pattern.replace("*", "%"))
