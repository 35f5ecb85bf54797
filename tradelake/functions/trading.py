"""Column expressions for trading terminal rules: sides, spreads, lot steps and filling modes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, lower, try_divide, when

from tradelake.arguments import require_choice
from tradelake.functions.numbers import (
    as_column,
    floor_double,
    is_finite,
    is_valid,
    zero_if_null,
    finite_positive_or_null,
)

BUY, SELL = 0, 1
VOLUME_DECIMALS = 10

# Tick flag masks: INFO is a changed bid (2) or ask (4), TRADE a changed last price (8) or volume (16).
TICK_FLAGS = {"ALL": None, "INFO": 2 | 4, "TRADE": 8 | 16}
_KNOWN_TICK_BITS = 2 | 4 | 8 | 16 | 32 | 64

# Filling modes in fallback order, the bits of a symbol's filling_mode, and its trade_exemode codes.
FILLING_MODES = ("IOC", "FOK", "RETURN")
_FILLING_BITS = {"FOK": 1, "IOC": 2}
_MARKET_EXECUTION = 3
_REQUEST_EXECUTION = 4
_INSTANT_EXECUTION = 5


def has_tick_flags(flags: int | str) -> Column:
    """Check whether a tick has any of ``flags`` set: a bitmask, ``INFO``, ``TRADE``, or ``ALL`` for every tick."""
    name = str(flags).strip().upper()
    if name in TICK_FLAGS:
        mask = TICK_FLAGS[name]
    elif name.isdecimal() and int(name) > 0 and not int(name) & ~_KNOWN_TICK_BITS:
        mask = int(name)
    else:
        raise ValueError(
            f"unknown tick flags {flags!r}; use ALL, INFO, TRADE or a mask of bits 2 to 64"
        )
    return lit(True) if mask is None else col("flags").bitwiseAND(mask) != 0


def side_to_order_type(side: Column | str) -> Column:
    """Map buy/long to ``BUY`` and sell/short to ``SELL``, case-insensitively. Other values become null."""
    side = lower(side)
    return when(side.isin("buy", "long"), BUY).when(side.isin("sell", "short"), SELL)


def choose_by_side(
    order_type: Column | str, buy: Column | str, sell: Column | str
) -> Column:
    """Return ``buy`` for buy orders, ``sell`` for sell orders, and null for any other order type."""
    order_type = as_column(order_type)
    return when(order_type == BUY, as_column(buy)).when(
        order_type == SELL, as_column(sell)
    )


def ticket(number: Column | str) -> Column:
    """Return an order, deal or position ticket, or null if it is 0 or less (the broker sentinel for "none")."""
    return when(as_column(number) > 0, as_column(number))


def spread_ratio(bid: Column | str = "bid", ask: Column | str = "ask") -> Column:
    """Divide the spread by the mid price. Negative for a crossed quote; null unless both prices are valid."""
    bid, ask = as_column(bid), as_column(ask)
    return when(is_valid(bid) & is_valid(ask), try_divide(ask - bid, (ask + bid) / 2))


def normalize_volume(
    volume: Column | str = "volume",
    minimum: Column | str = "volume_min",
    maximum: Column | str = "volume_max",
    step: Column | str = "volume_step",
) -> Column:
    """Round ``volume`` down to the nearest allowed volume, or 0 if there is none or the limits are invalid.

    An invalid maximum means no cap. The 1e-12 tolerance prevents floating-point error from rounding
    a volume that is exactly on a step down to the previous step.
    """
    minimum = finite_positive_or_null(minimum)
    step = finite_positive_or_null(step)
    cap = finite_positive_or_null(maximum)
    capped = least(volume, cap)
    floored = minimum + floor_double((capped - minimum) / step + 1e-12) * step
    is_tradable = is_finite(volume) & step.isNotNull() & (capped >= minimum)
    return zero_if_null(
        when(is_tradable, F.round(least(floored, cap), VOLUME_DECIMALS))
    )


def choose_filling_mode(
    preferred: Sequence[str] = FILLING_MODES, default: str = "IOC"
) -> Column:
    """Return the first mode supported by a symbol's ``filling_mode`` and ``trade_exemode`` columns.

    Tries ``preferred``, then ``default``, then the remaining modes. Metadata that supports no mode is
    treated as unknown, and the first candidate is used as the fallback.
    """
    candidates = list(
        dict.fromkeys(mode.upper() for mode in (*preferred, default, *FILLING_MODES))
    )
    for mode in candidates:
        require_choice("filling mode", mode, FILLING_MODES)
    return coalesce(
        *[when(_supports_filling_mode(mode), mode) for mode in candidates],
        lit(candidates[0]),
    )


def _supports_filling_mode(mode: str) -> Column:
    execution_mode = col("trade_exemode")
    if mode == "RETURN":
        return execution_mode != _MARKET_EXECUTION
    has_mode_bit = col("filling_mode").bitwiseAND(_FILLING_BITS[mode]) != 0
    return has_mode_bit | execution_mode.isin(_REQUEST_EXECUTION, _INSTANT_EXECUTION)
