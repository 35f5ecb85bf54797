"""Validation and rounding for doubles that may be null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nanvl,
    rint,
    signum,
    when,
)

_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite, or null for null input.

    Spark orders NaN above infinity, so a single comparison excludes both.
    """
    return F.abs(value) < math.inf


def is_valid(value: Column | str) -> Column:
    """Return whether a price, volume or rate is finite and positive, or null for null input."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def finite_positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return when(is_valid(value), as_column(value))


def is_positive(value: Column | str) -> Column:
    """Evaluate ``value > 0`` with IEEE 754 semantics: true for positive infinity, false for NaN."""
    return nanvl(value, lit(0.0)) > 0


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def false_if_null(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return coalesce(condition, lit(False))


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. The result is exact over the full ``bigint`` range."""
    value, divisor = as_column(value), lit(divisor)
    return call_function("div", value, divisor) - (value % divisor < 0).cast("int")


def floor_double(value: Column) -> Column:
    """Return the floor as a double. Spark's ``floor`` returns a ``bigint``, which is limited to about 9.2e18."""
    return rint(value) - (rint(value) > value).cast("double")


def try_parse_int(text: Column | str) -> Column:
    """Parse digits with an optional sign and surrounding whitespace as ``bigint``; otherwise return null."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents so that sums do not depend on row order.

    Ties round away from zero. Null, NaN, infinity and amounts that overflow ``bigint`` become 0.
    """
    scaled = as_column(amount) * 100
    # Equivalent to Spark's round, but avoids its slow conversion through a decimal string.
    is_tie = F.abs(scaled - rint(scaled)) == 0.5
    return zero_if_null(
        when(is_tie, scaled + signum(scaled) / 2)
        .otherwise(rint(scaled))
        .try_cast("bigint")
    )


def round_price(price: Column | str, digits: Column | str) -> Column:
    """Round the double's exact value to ``digits`` places (at most 15), ties to even, like Python's ``round``.

    Spark's ``round`` and ``bround`` require a constant scale and use the shortest decimal representation, so they
    round 2.675 (actually 2.67499999...) up to 2.68. Scaling by a power of ten can likewise turn a near tie
    into an exact one. The remainder of two doubles is always exact, so it can detect this case:
    ``scaled % price`` is near zero if scaling rounded up, and near ``price`` if it rounded down.
    """
    price = as_column(price)
    digits = as_column(digits)
    factor = F.pow(lit(10.0), F.abs(digits))
    scales_up = digits >= 0
    scaled = when(scales_up, price * factor).otherwise(price / factor)
    remainder = scaled % price
    tie_breaker = when(
        scales_up, remainder * (2 * F.abs(remainder) - F.abs(price))
    ).otherwise(price - scaled * factor)
    nearest_int = rint(
        scaled
        + when(F.abs(scaled % 1.0) == 0.5, signum(tie_breaker) * 0.5).otherwise(0.0)
    )
    rounded = (
        nearest_int
        / when(scales_up, factor).otherwise(1.0)
        * when(scales_up, 1.0).otherwise(factor)
    )
    return when(F.abs(scaled) >= 2.0**53, price).otherwise(nanvl(rounded, lit(0.0)))
