"""Stop-loss and take-profit prices and dry-run order previews. This module never contacts a broker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    struct,
    to_json,
    when,
)

from tradelake.arguments import require_choice
from tradelake.functions.numbers import (
    false_if_null,
    is_positive,
    zero_if_null,
    round_price,
    finite_positive_or_null,
)
from tradelake.functions.symbols import has_symbol
from tradelake.functions.trading import (
    BUY,
    FILLING_MODES,
    choose_by_side,
    choose_filling_mode,
    normalize_volume,
    side_to_order_type,
    ticket,
)
from tradelake.operators.joins import lookup
from tradelake.operators.margin import HOLDING_KEY
from tradelake.operators.selection import Symbols, filter_by_criteria
from tradelake.operators.sizing import size_orders
from tradelake.operators.snapshots import position_sides

# Time in force: until cancelled, for the day, or until a given time or day.
TIME_MODES = ("GTC", "DAY", "SPECIFIED", "SPECIFIED_DAY")

_DEFAULT_DIGITS = 8
_FILLING_RULES = ("filling_mode", "trade_exemode")
_VOLUME_RULES = ("volume_min", "volume_max", "volume_step")
_OMIT_NULLS = {"ignoreNullFields": "true"}


def with_order_limits(
    requests: DataFrame, market: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Add ``entry_price``, ``stop_loss`` and ``take_profit`` from ``side``, ``sl_ratio`` and ``tp_ratio``.

    A ratio of 0 disables that level. ``status`` is ``ok``, ``violation`` for a level closer to the entry
    than the broker allows, or the reason prices are missing: ``bad_ratio``, ``bad_side``, ``no_quote``.
    ``also`` lists extra ``market`` columns to include through the same join.
    """
    ratios = {
        "stop_loss": zero_if_null("sl_ratio"),
        "take_profit": zero_if_null("tp_ratio"),
    }
    order_type = side_to_order_type("side")
    quote = choose_by_side(order_type, "_ask", "_bid")
    error_code = (
        when(
            (least(*ratios.values()) < 0) | (greatest(*ratios.values()) >= 1),
            "bad_ratio",
        )
        .when(order_type.isNull(), "bad_side")
        .when(quote.isNull(), "no_quote")
    )
    entry_price = col("entry_price")
    profit_sign = col("_gain")
    directions = {"stop_loss": -profit_sign, "take_profit": profit_sign}
    raw_levels = {
        name: when(ratio > 0, entry_price * (1 + directions[name] * ratio))
        for name, ratio in ratios.items()
    }
    nearest_distance = least(
        *[
            direction * (col(name) - entry_price)
            for name, direction in directions.items()
        ]
    )
    status = coalesce(
        "_problem",
        when(nearest_distance < col("_least_distance"), "violation"),
        lit("ok"),
    )
    return (
        lookup(requests, _price_rules(market, also), "symbol")
        .withColumns(
            {
                "_problem": error_code,
                "_gain": choose_by_side(order_type, lit(1.0), lit(-1.0)),
            }
        )
        .withColumn("entry_price", when(isnull("_problem"), quote))
        .withColumns(raw_levels)
        .withColumns({name: round_price(name, "_digits") for name in raw_levels})
        .select(
            *requests.columns, *also, status.alias("status"), "entry_price", *raw_levels
        )
    )


def _price_rules(market: DataFrame, also: Sequence[str]) -> DataFrame:
    has_min_distance = (col("trade_stops_level") > 0) & is_positive("point")
    return market.select(
        "symbol",
        *also,
        col("bid").alias("_bid"),
        col("ask").alias("_ask"),
        coalesce(nullif("digits", lit(0)), lit(_DEFAULT_DIGITS)).alias("_digits"),
        when(has_min_distance, col("trade_stops_level") * col("point")).alias(
            "_least_distance"
        ),
    )


def trailing_stops(positions: DataFrame, market: DataFrame, ratio: float) -> DataFrame:
    """Return positions whose stop loss should move to ``new_sl``, trailing the market price by ``ratio``.

    Stops are only tightened. Positions without a ticket, a quote or a known price precision are skipped.
    """
    _validate_distance_ratios(ratio=ratio)
    quotes = market.filter(col("digits") >= 0).select("symbol", "bid", "ask", "digits")
    new_sl = col("new_sl")
    current_sl = col("current_sl")
    is_tighter = choose_by_side("type", new_sl > current_sl, new_sl < current_sl)
    return (
        lookup(positions.filter(col("ticket") > 0), quotes, "symbol", "inner")
        .withColumn(
            "_exact",
            choose_by_side("type", col("bid") * (1 - ratio), col("ask") * (1 + ratio)),
        )
        .withColumns(
            {
                "current_sl": finite_positive_or_null("sl"),
                "new_sl": round_price("_exact", "digits"),
            }
        )
        .filter(isnotnull("_exact") & (current_sl.isNull() | is_tighter))
        .select(*positions.columns, current_sl, new_sl)
    )


def preview_market_orders(
    requests: DataFrame,
    market: DataFrame,
    filling_mode: str | None = None,
    time_mode: str = "GTC",
    deviation: int | None = None,
    comment: str | None = None,
) -> DataFrame:
    """Return a dry-run receipt for each market order, including its ``request`` payload.

    Volume is normalized to the symbol's volume step and ratios are converted to prices. Invalid orders are
    marked ``failed``, with the status from ``with_order_limits`` or ``no_volume`` as the ``reason``.
    """
    require_choice("time mode", time_mode, TIME_MODES)
    priced_df = with_order_limits(
        requests, market, also=[*_VOLUME_RULES, *_FILLING_RULES]
    )
    reason = coalesce(
        nullif("status", lit("ok")), when(col("requested_volume") == 0, "no_volume")
    )
    receipts = priced_df.withColumn("requested_volume", normalize_volume()).select(
        "request_id",
        "login",
        when(reason.isNull(), "dry_run").otherwise("failed").alias("status"),
        reason.alias("reason"),
        "symbol",
        choose_by_side(side_to_order_type("side"), lit("BUY"), lit("SELL")).alias(
            "order_side"
        ),
        "requested_volume",
        col("entry_price").alias("request_price"),
        "stop_loss",
        "take_profit",
        ticket("position_id").alias("position_id"),
        "magic",
        _resolve_filling_mode(filling_mode).alias("order_filling"),
    )
    extra_fields = {
        "magic": col("magic"),
        "sl": col("stop_loss"),
        "tp": col("take_profit"),
        "time": lit(time_mode),
    }
    return receipts.withColumn(
        "request", _market_request(deviation, comment, **extra_fields)
    )


def preview_closes(
    positions: DataFrame,
    market: DataFrame,
    symbols: Symbols | None = None,
    group: str | None = None,
    tickets: Sequence[int] | None = None,
    magic: int | None = None,
    filling_mode: str | None = None,
    deviation: int | None = None,
    comment: str | None = None,
) -> DataFrame:
    """Return a dry-run receipt for closing each selected position, including its ``request`` payload.

    Symbols, a group or tickets are required to avoid closing every position by accident. A position
    without a volume or a quote produces a ``failed`` row and does not affect the others.
    """
    if symbols is None and group is None and not tickets:
        raise ValueError("name the positions to close by symbol, group or ticket")
    selected_df = filter_by_criteria(positions, symbols, group, tickets, magic=magic)
    joined_df = lookup(
        selected_df, market.select("symbol", "bid", "ask", *_FILLING_RULES), "symbol"
    )
    is_long = false_if_null(col("type") == BUY)
    price = when(is_long, col("bid")).otherwise(col("ask"))
    receipts = joined_df.withColumns(
        {
            "status": when(
                price.isNotNull() & finite_positive_or_null("volume").isNotNull(),
                "dry_run",
            ).otherwise("failed"),
            "order_side": when(is_long, "SELL").otherwise("BUY"),
            "requested_volume": zero_if_null(finite_positive_or_null("volume")),
            "request_price": price,
            "position_id": ticket("ticket"),
            "order_filling": _resolve_filling_mode(filling_mode),
        }
    )
    request = _market_request(deviation, comment, magic=lit(magic).cast("bigint"))
    return receipts.withColumn("request", request).drop("bid", "ask", *_FILLING_RULES)


def preview_level_changes(
    positions: DataFrame,
    stop_loss: Column | float | None = None,
    take_profit: Column | float | None = None,
) -> DataFrame:
    """Preview an update to each position's ``sl`` and ``tp``, including the ``request`` payload.

    The broker clears any level omitted from the request, so unspecified levels default to their current
    values. Pass ``F.col("new_sl")`` to apply ``trailing_stops``.
    """
    levels = {"sl": stop_loss, "tp": take_profit}
    updated_df = positions.withColumns(
        {
            name: finite_positive_or_null(coalesce(lit(level).cast("double"), name))
            for name, level in levels.items()
        }
    )
    request = _request_json(
        symbol=col("symbol"), position=col("ticket"), sl=col("sl"), tp=col("tp")
    )
    side = when(col("type") == BUY, "BUY").otherwise("SELL")
    return updated_df.withColumns(
        {"order_side": side, "status": lit("dry_run"), "request": request}
    )


def prepare_trades(
    watchlist: DataFrame,
    accounts: DataFrame,
    positions: DataFrame,
    market: DataFrame,
    unit_ratio: float,
    preserved_ratio: float,
    sl_ratio: float = 0.0,
    tp_ratio: float = 0.0,
    magic: int | None = None,
) -> DataFrame:
    """Build one ``long`` and one ``short`` order per account and held or ``watchlist`` symbol.

    Each includes the account's current ``open_side``, the affordable ``volume``, and stop-loss and take-profit
    prices. ``status`` comes from ``with_order_limits``, or is ``no_volume`` if the order cannot be sized.
    """
    _validate_distance_ratios(sl_ratio=sl_ratio, tp_ratio=tp_ratio)
    holdings = filter_by_criteria(positions, magic=magic).unionByName(
        watchlist.select(*HOLDING_KEY), allowMissingColumns=True
    )
    open_sides = position_sides(holdings.filter(has_symbol())).select(
        *HOLDING_KEY, col("side").alias("open_side")
    )
    sized_df = size_orders(open_sides, accounts, market, unit_ratio, preserved_ratio)
    side_volumes = sized_df.withColumnsRenamed(
        {"buy_volume": "long", "sell_volume": "short"}
    )
    orders = side_volumes.unpivot(
        [*open_sides.columns, "margin_free", "trade_margin"],
        ["long", "short"],
        "side",
        "volume",
    )
    ratios = {"sl_ratio": lit(sl_ratio), "tp_ratio": lit(tp_ratio)}
    priced_df = with_order_limits(orders.withColumns(ratios), market).drop(*ratios)
    has_no_volume = (col("status") == "ok") & (zero_if_null("volume") == 0)
    return priced_df.withColumn(
        "status", when(has_no_volume, "no_volume").otherwise(col("status"))
    )


def _resolve_filling_mode(mode: str | None) -> Column:
    """Return the given filling mode, defaulting to the first one each symbol supports."""
    if mode is None:
        return choose_filling_mode()
    require_choice("filling mode", mode.upper(), FILLING_MODES)
    return lit(mode.upper())


def _market_request(
    deviation: int | None, comment: str | None, **extra_fields: Column
) -> Column:
    """Build the JSON request payload from a dry-run receipt's columns."""
    return _request_json(
        symbol=col("symbol"),
        side=col("order_side"),
        volume=col("requested_volume"),
        price=col("request_price"),
        position=col("position_id"),
        filling=col("order_filling"),
        deviation=lit(deviation).cast("int"),
        comment=lit(comment).cast("string"),
        **extra_fields,
    )


def _request_json(**fields: Column) -> Column:
    return to_json(
        struct(*[value.alias(name) for name, value in fields.items()]), _OMIT_NULLS
    )


def _validate_distance_ratios(**ratios: float) -> None:
    for name, ratio in ratios.items():
        if not 0 <= ratio < 1:
            raise ValueError(f"{name} must be at least 0 and below 1, got {ratio!r}")
