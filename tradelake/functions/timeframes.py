"""Conversions between timeframe names (``H1``), terminal codes (16385) and durations in seconds (3600)."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    try_element_at,
    upper,
    when,
)

from tradelake.functions.numbers import as_column, try_parse_int
from tradelake.functions.symbols import trim_whitespace

Timeframe = int | str

_UNIT_SECONDS = {"M": 60, "H": 3_600, "D": 86_400, "W": 604_800}


def interval_seconds(granularity: str) -> int | None:
    """Return the duration in seconds of a timeframe like ``M5``, or ``None`` for months, which vary in length."""
    match = re.fullmatch(r"([MHDW])([1-9][0-9]*)", granularity)
    return _UNIT_SECONDS[match[1]] * int(match[2]) if match else None


class Timeframes:
    """Registry of known timeframes. There are only a few dozen, so lookups use map literals instead of a join."""

    def __init__(self, names: Mapping[int, str]):
        self._names = dict(sorted(names.items()))
        self._codes = {name.upper(): code for code, name in self._names.items()}

    @property
    def codes(self) -> list[int]:
        return list(self._names)

    def resolve(self, timeframe: Timeframe) -> int:
        """Resolve a timeframe code or case-insensitive name to a known code."""
        text = str(timeframe).strip().upper()
        code = int(text) if re.fullmatch(r"\+?[0-9]+", text) else self._codes.get(text)
        if code not in self._names:
            raise ValueError(
                f"unknown timeframe {timeframe!r}; choose from {', '.join(self._codes)}"
            )
        return code

    def resolve_all(self, timeframes: Iterable[Timeframe] | None) -> list[int]:
        """Resolve timeframes to deduplicated codes in input order; ``None`` selects all known timeframes."""
        codes = (
            self.codes
            if timeframes is None
            else list(dict.fromkeys(map(self.resolve, timeframes)))
        )
        if not codes:
            raise ValueError("at least one timeframe is required")
        return codes

    def length(self, code: int) -> int | None:
        """Return the bar duration in seconds for a known code, or ``None`` for monthly bars."""
        return interval_seconds(self._names[code])

    def granularity(self, code: Column | str = "timeframe") -> Column:
        """Map a code column to timeframe names, casting unknown codes to strings."""
        return coalesce(
            _map_lookup(code, self._names, "string"), as_column(code).cast("string")
        )

    def seconds(self, code: Column | str = "timeframe") -> Column:
        """Map a code column to bar durations in seconds, or null for monthly bars and unknown codes."""
        durations = {
            known_code: duration
            for known_code in self._names
            if (duration := self.length(known_code))
        }
        return _map_lookup(code, durations, "bigint")

    def parse(self, text: Column | str) -> Column:
        """Parse a string like ``h1`` or ``+16385`` into a timeframe code, or null if it is not recognized."""
        text = trim_whitespace(text)
        numeric_code = try_parse_int(text)
        code_from_name = _map_lookup(upper(text), self._codes, "bigint")
        return coalesce(
            code_from_name, when(numeric_code.isin(self.codes), numeric_code)
        )


def _map_lookup(key: Column | str, mapping: Mapping, value_type: str) -> Column:
    if not mapping:
        return lit(None).cast(value_type)
    return try_element_at(
        map_from_arrays(lit([*mapping]), lit([*mapping.values()])), key
    ).cast(value_type)


# Standard trading terminal timeframes. Minute codes equal the number of minutes; hour codes are offset by 16384.
STANDARD_TIMEFRAMES = Timeframes(
    {
        **{
            minutes: f"M{minutes}" for minutes in (1, 2, 3, 4, 5, 6, 10, 12, 15, 20, 30)
        },
        **{16384 + hours: f"H{hours}" for hours in (1, 2, 3, 4, 6, 8, 12)},
        16408: "D1",
        32769: "W1",
        49153: "MN1",
    }
)
