"""Margin used by open positions, and projected margin-to-equity ratios for order requests.

The symbol's per-lot ``margin_buy`` and ``margin_sell`` approximate the broker's margin calculation.
``market`` comes from ``quotes.market_state``, ``accounts`` from ``snapshots.current_accounts`` and ``positions``
from ``snapshots.open_positions``. Margin that cannot be calculated is null, never 0, and does not raise by default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from tradelake.functions.numbers import (
    finite_or_null,
    false_if_null,
    is_positive,
    is_valid,
    zero_if_null,
    finite_positive_or_null,
)
from tradelake.functions.symbols import has_symbol, matches_group
from tradelake.functions.trading import BUY, SELL, choose_by_side, side_to_order_type
from tradelake.operators.joins import lookup
from tradelake.operators.validation import OperatorResult, report_invalid_rows
from tradelake.staging import materialize

HOLDING_KEY = ("login", "symbol")


def held_margin(positions: DataFrame, market: DataFrame) -> DataFrame:
    """Sum buy and sell margin into ``held_margin`` per account and symbol; null if an open side cannot be priced."""
    volumes = positions.groupBy(*HOLDING_KEY).agg(
        F.sum(when(col("type") == BUY, finite_positive_or_null("volume"))).alias(
            "bought"
        ),
        F.sum(when(col("type") == SELL, finite_positive_or_null("volume"))).alias(
            "sold"
        ),
    )

    def calculate_side_margin(volume_col: str, rate_col: str) -> Column:
        return when(isnull(volume_col), 0.0).otherwise(
            col(volume_col) * finite_positive_or_null(rate_col)
        )

    margin = calculate_side_margin("bought", "buy_rate") + calculate_side_margin(
        "sold", "sell_rate"
    )
    return lookup(volumes, _margin_per_lot(market), "symbol").select(
        *HOLDING_KEY, margin.alias("held_margin")
    )


def margin_by_symbol(
    positions: DataFrame, watchlist: DataFrame, market: DataFrame, strict: bool = False
) -> OperatorResult:
    """Return ``margin`` per account and held or ``watchlist`` symbol, and the holdings that cannot be priced.

    Watchlist symbols without positions have a margin of 0. If ``strict`` is set, unpriced holdings raise an error.
    """
    holdings = positions.unionByName(
        watchlist.select(*HOLDING_KEY), allowMissingColumns=True
    ).filter(has_symbol())
    margins = materialize(
        held_margin(holdings, market).withColumnRenamed("held_margin", "margin")
    )
    unpriced_df = margins.filter(isnull("margin")).select(*HOLDING_KEY)
    if strict:
        report_invalid_rows(unpriced_df, "positions that cannot be priced", strict)
    return OperatorResult(margins.filter(isnotnull("margin")), unpriced_df)


def account_margin(
    accounts: DataFrame, positions: DataFrame, market: DataFrame
) -> DataFrame:
    """Sum margin per account. Unpriced symbols are excluded from ``safe_margin`` and make ``strict_margin`` null."""
    totals = (
        held_margin(positions.filter(has_symbol()), market)
        .groupBy("login")
        .agg(
            F.sum("held_margin").alias("total"),
            count_if(isnull("held_margin")).alias("failed"),
        )
    )
    total_margin = zero_if_null("total")
    unpriced_count = zero_if_null("failed")
    return accounts.join(totals, "login", "left").select(
        "login",
        total_margin.alias("safe_margin"),
        when(unpriced_count == 0, total_margin).alias("strict_margin"),
        unpriced_count.alias("failed_symbols"),
    )


def with_order_margin(requests: DataFrame, market: DataFrame) -> DataFrame:
    """Add ``order_margin``: 0 for a request without side or volume, null if it cannot be priced."""
    required_margin = finite_or_null(
        col("volume") * finite_positive_or_null("lot_rate")
    )
    margin = when(_is_order(), required_margin).otherwise(0.0)
    return _with_lot_rate(requests, market).select(
        *requests.columns, margin.alias("order_margin")
    )


def check_funds(
    requests: DataFrame, accounts: DataFrame, market: DataFrame
) -> DataFrame:
    """Check each request independently against its account's free margin and add ``margin_free_after``.

    ``verdict`` is ``ok``, ``no_money``, or a missing-input code: ``no_order``, ``no_price``, ``no_account``.
    """
    joined_df = lookup(
        with_order_margin(requests, market),
        accounts.select("login", "margin_free"),
        "login",
    )
    order_margin = finite_positive_or_null("order_margin")
    remaining_margin = finite_or_null("margin_free") - order_margin
    verdict = (
        when(~_is_order(), "no_order")
        .when(order_margin.isNull(), "no_price")
        .when(remaining_margin.isNull(), "no_account")
        .when(remaining_margin < 0, "no_money")
        .otherwise("ok")
    )
    return joined_df.withColumns(
        {"margin_free_after": remaining_margin, "verdict": verdict}
    ).drop("margin_free")


def account_margin_ratio(
    requests: DataFrame, accounts: DataFrame, market: DataFrame
) -> DataFrame:
    """Calculate (reported account margin + order margin) / equity for each request.

    ``lenient_ratio`` treats a missing account margin as 0. ``strict_ratio`` is null unless both the account
    margin and the order margin are valid.
    """
    joined_df = lookup(
        _with_lot_rate(requests, market),
        accounts.select("login", "margin", "equity"),
        "login",
    )
    order_margin = when(_is_order(), col("volume") * col("lot_rate")).otherwise(0.0)
    ratio = finite_or_null(
        (zero_if_null("margin") + order_margin) / finite_positive_or_null("equity")
    )
    inputs_valid = (col("margin") >= 0) & (~_is_order() | is_valid(order_margin))
    return joined_df.select(
        *requests.columns,
        ratio.alias("lenient_ratio"),
        when(inputs_valid, ratio).alias("strict_ratio"),
    )


def symbol_margin_ratio(
    requests: DataFrame, accounts: DataFrame, positions: DataFrame, market: DataFrame
) -> DataFrame:
    """Calculate (margin held in the symbol + order margin) / equity for each request."""
    exposure_df = _with_exposure(
        requests, accounts, held_margin(positions, market), market
    )
    return exposure_df.withColumn(
        "margin_ratio", _ratio_to_equity(col("held_margin") + col("order_margin"))
    )


def group_margin_ratio(
    requests: DataFrame,
    accounts: DataFrame,
    positions: DataFrame,
    market: DataFrame,
    group: str,
) -> DataFrame:
    """Calculate a symbol group's margin-to-equity ratio if a request adds to or replaces its symbol's positions.

    Holdings that cannot be priced count as 0. A request that is outside the group or cannot be priced
    leaves the group's margin unchanged in both ratios.
    """
    margins = held_margin(positions.filter(matches_group(group)), market).withColumn(
        "held_margin", zero_if_null("held_margin")
    )
    totals = margins.groupBy("login").agg(F.sum("held_margin").alias("group_margin"))
    exposure_df = lookup(
        _with_exposure(requests, accounts, margins, market), totals, "login"
    )
    group_margin = zero_if_null("group_margin")
    order_margin = when(matches_group(group), finite_positive_or_null("order_margin"))
    other_symbols_margin = greatest(group_margin - col("held_margin"), lit(0.0))
    return exposure_df.withColumns(
        {
            "group_margin": group_margin,
            "add_ratio": _ratio_to_equity(group_margin + zero_if_null(order_margin)),
            "replace_ratio": _ratio_to_equity(
                coalesce(other_symbols_margin + order_margin, group_margin)
            ),
        }
    )


def _margin_per_lot(market: DataFrame) -> DataFrame:
    """Return the margin per lot for each side that has a quote."""
    return market.select(
        "symbol",
        when(isnotnull("ask"), col("margin_buy")).alias("buy_rate"),
        when(isnotnull("bid"), col("margin_sell")).alias("sell_rate"),
    )


def _with_lot_rate(requests: DataFrame, market: DataFrame) -> DataFrame:
    rate = choose_by_side(side_to_order_type("side"), "buy_rate", "sell_rate")
    return lookup(requests, _margin_per_lot(market), "symbol").select(
        *requests.columns, rate.alias("lot_rate")
    )


def _with_exposure(
    requests: DataFrame, accounts: DataFrame, margins: DataFrame, market: DataFrame
) -> DataFrame:
    """Add ``order_margin``, ``equity`` and the symbol's ``held_margin``, dropping requests for unknown accounts."""
    joined_df = lookup(
        with_order_margin(requests, market),
        accounts.select("login", "equity"),
        "login",
        "inner",
    )
    joined_df = lookup(joined_df, margins.withColumn("_holds", lit(True)), HOLDING_KEY)
    return joined_df.withColumn(
        "held_margin", when(col("_holds"), col("held_margin")).otherwise(0.0)
    ).drop("_holds")


def _is_order() -> Column:
    return false_if_null(isnotnull("side") & is_positive("volume"))


def _ratio_to_equity(margin: Column) -> Column:
    return margin / finite_positive_or_null("equity")
