"""Compute the largest order an account's free margin can cover, within the symbol's volume limits and step size.

Every operator takes ``pairs``, with one row per ``(login, symbol)`` to size. Margin is linear or
piecewise linear in volume, so there is a closed-form solution and no search is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from tradelake.arguments import require_fraction
from tradelake.functions.numbers import (
    finite_or_null,
    floor_double,
    false_if_null,
    is_positive,
    is_valid,
    finite_positive_or_null,
)
from tradelake.functions.trading import VOLUME_DECIMALS
from tradelake.operators.joins import lookup

# Maps each order side to its price column and margin-per-lot column.
_SIDES = {"buy": ("ask", "margin_buy"), "sell": ("bid", "margin_sell")}

# Tiered margins are sums of products; this tolerance keeps floating-point error from costing a whole volume step.
_MARGIN_TOLERANCE = 1e-6


def minimum_margins(
    pairs: DataFrame,
    accounts: DataFrame,
    market: DataFrame,
    preserved_ratio: float = 0.0,
) -> DataFrame:
    """Return the margin for a minimum-size order on each side, and its volume if affordable, otherwise 0."""
    require_fraction(preserved_ratio=preserved_ratio)
    rows = _with_budget(pairs, accounts, market, preserved_ratio)
    return rows.select(
        *pairs.columns,
        col("currency").alias("account_currency"),
        "volume_min",
        *[_minimum_margin(side).alias(f"{side}_margin") for side in _SIDES],
        "available_margin",
        *[_minimum_volume(side).alias(f"{side}_volume") for side in _SIDES],
    )


def size_orders(
    pairs: DataFrame,
    accounts: DataFrame,
    market: DataFrame,
    unit_ratio: float,
    preserved_ratio: float,
) -> DataFrame:
    """Compute the maximum buy and sell volumes that ``unit_ratio`` of the available margin can cover.

    ``preserved_ratio`` is the fraction of free margin held in reserve. A ``unit_ratio`` of 0 requests the
    minimum volume instead. A volume is null if the symbol's limits or quote are missing.
    """
    require_fraction(unit_ratio=unit_ratio, preserved_ratio=preserved_ratio)
    rows = _with_budget(pairs, accounts, market, preserved_ratio)
    rows = rows.withColumn("trade_margin", col("available_margin") * unit_ratio)
    for side in _SIDES:
        if unit_ratio:
            rows = _with_affordable_volume(rows, side)
        else:
            rows = rows.withColumn(f"{side}_volume", _minimum_volume(side))
    return rows.select(
        *pairs.columns,
        "margin_free",
        "available_margin",
        "trade_margin",
        "buy_volume",
        "sell_volume",
    )


def size_tiered_orders(
    pairs: DataFrame, accounts: DataFrame, market: DataFrame, side: str = "buy"
) -> DataFrame:
    """Compute the maximum ``volume`` the full free margin can cover under ``margin_tiers``, and its ``margin``.

    Each tier adds a surcharge to the lots above its ``volume_from``. Pairs that cannot be priced are dropped.
    """
    price, margin_per_lot = (col(name) for name in _SIDES[side])
    can_price = (
        is_valid("margin_free")
        & is_valid("volume_min")
        & is_valid("_step")
        & is_valid(margin_per_lot)
        & is_valid(price)
    )
    valid_tiers = F.filter(
        "margin_tiers",
        lambda tier: is_valid(tier["volume_from"]) & is_valid(tier["surcharge"]),
    )
    budget = col("margin_free") + _MARGIN_TOLERANCE

    def compute_margin(volume: Column) -> Column:
        def add_surcharge(acc: Column, tier: Column) -> Column:
            return acc + tier["surcharge"] * greatest(
                volume - tier["volume_from"], lit(0.0)
            )

        return margin_per_lot * (volume + aggregate("_tiers", lit(0.0), add_surcharge))

    return (
        _with_budget(pairs, accounts, market, preserved_ratio=0.0)
        .filter(can_price)
        .withColumn("_tiers", sort_array(coalesce(valid_tiers, array())))
        .transform(
            _with_max_allowed_volume,
            "volume",
            _tiered_limit(budget / margin_per_lot),
            lambda lots: compute_margin(lots) <= budget,
        )
        .select(*pairs.columns, "volume", compute_margin(col("volume")).alias("margin"))
    )


def _with_budget(
    pairs: DataFrame, accounts: DataFrame, market: DataFrame, preserved_ratio: float
) -> DataFrame:
    free_margin = when(is_positive("margin_free"), col("margin_free")).otherwise(0.0)
    account_margins = accounts.select(
        "login",
        "currency",
        free_margin.alias("margin_free"),
        (free_margin * (1.0 - preserved_ratio)).alias("available_margin"),
    )
    step = when(col("volume_step") != 0, col("volume_step")).otherwise(
        col("volume_min")
    )
    symbol_limits = market.withColumns(
        {"_step": step, "_cap": finite_positive_or_null("volume_max")}
    )
    return lookup(
        lookup(pairs, account_margins, "login", "inner"), symbol_limits, "symbol"
    )


def _minimum_margin(side: str) -> Column:
    price_column, margin_column = _SIDES[side]
    return when(
        isnotnull(price_column),
        finite_positive_or_null("volume_min") * finite_positive_or_null(margin_column),
    )


def _minimum_volume(side: str) -> Column:
    is_affordable = _minimum_margin(side) <= col("available_margin")
    volume = when(is_affordable, col("volume_min")).when(~is_affordable, 0.0)
    return when(~false_if_null(col("volume_min") > col("_cap")), volume)


def _with_affordable_volume(rows: DataFrame, side: str) -> DataFrame:
    price, margin_per_lot = (col(name) for name in _SIDES[side])
    name = f"{side}_volume"
    budget = col("trade_margin")
    has_market_data = (
        false_if_null(is_valid("volume_min") & is_valid("_step"))
        & price.isNotNull()
        & margin_per_lot.isNotNull()
    )
    volume = (
        when(budget == 0, 0.0)
        .when(~has_market_data, None)
        .when(~is_valid(margin_per_lot), 0.0)
        .otherwise(col(name))
    )
    sized = _with_max_allowed_volume(
        rows,
        name,
        try_divide(budget, margin_per_lot),
        lambda lots: lots * margin_per_lot <= budget,
    )
    return sized.withColumn(name, volume)


def _with_max_allowed_volume(
    rows: DataFrame, name: str, limit: Column, fits: Callable[[Column], Column]
) -> DataFrame:
    """Add column ``name`` with the largest allowed volume that satisfies ``fits``: 0 if none does, null if unbounded.

    ``limit`` is the continuous solution. Rounding error can leave the step count derived from it off by one
    in either direction, so the adjacent steps are also checked against ``fits``.
    """
    min_volume = col("volume_min")
    step = col("_step")
    max_volume = col("_cap")

    def steps_to_volume(steps: Column) -> Column:
        return when(steps >= 0, F.round(min_volume + steps * step, VOLUME_DECIMALS))

    def allowed_or_null(volume: Column) -> Column:
        return when(~false_if_null(volume > max_volume) & fits(volume), volume)

    candidates = {"_above": 1.0, "_nearest": 0.0, "_below": -1.0}
    largest_allowed = coalesce(
        *[allowed_or_null(col(candidate)) for candidate in candidates], lit(0.0)
    )
    return (
        rows.withColumn(
            "_steps",
            floor_double(
                finite_or_null(try_divide(least(limit, max_volume) - min_volume, step))
            ),
        )
        .withColumns(
            {
                candidate: steps_to_volume(col("_steps") + offset)
                for candidate, offset in candidates.items()
            }
        )
        .withColumn(name, when(isnotnull("_steps"), largest_allowed))
        .drop("_steps", *candidates)
    )


def _tiered_limit(effective_lots: Column) -> Column:
    """Solve for the volume that equals ``effective_lots`` once tier surcharges are added.

    Tiers are applied in ascending order. Each tier reached raises the marginal cost of the lots above
    its threshold, which scales down that portion of the volume proportionally.
    """

    def apply_tier(acc: Column, tier: Column) -> Column:
        threshold = tier["volume_from"]
        slope = acc["slope"] + tier["surcharge"]
        volume = threshold + (acc["volume"] - threshold) * acc["slope"] / slope
        return when(
            acc["volume"] > threshold,
            struct(volume.alias("volume"), slope.alias("slope")),
        ).otherwise(acc)

    initial_value = struct(effective_lots.alias("volume"), lit(1.0).alias("slope"))
    return aggregate("_tiers", initial_value, apply_tier)["volume"]
