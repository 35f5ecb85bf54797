"""Positions, cash flow and P&L from the deal ledger. All operators expect input deduplicated by ticket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    when,
)

from tradelake.functions.numbers import to_cents, false_if_null, is_positive
from tradelake.functions.symbols import has_symbol
from tradelake.functions.trading import BUY, SELL
from tradelake.operators.joins import lookup
from tradelake.operators.ranking import number_rows
from tradelake.operators.selection import Symbols, symbol_table
from tradelake.operators.validation import require_columns
from tradelake.staging import materialize

# Deal entry types: open a position, close it, reverse it, or close it by an opposite position.
ENTRY_IN = 0
ENTRY_OUT = 1
ENTRY_REVERSAL = 2
ENTRY_OUT_BY = 3

# 2^14 registers keep a distinct count within 1% (one standard error) in at most 8 KiB.
_SKETCH_BITS = 14


def is_trade() -> Column:
    return col("type").isin(BUY, SELL)


def is_closing() -> Column:
    return col("entry").isin(ENTRY_OUT, ENTRY_REVERSAL, ENTRY_OUT_BY)


def is_account_event(deals: DataFrame) -> Column:
    """Return a non-null flag for deals that apply to the account rather than a symbol.

    Unlike ``cash_events``, this includes deals of unknown type so that loads do not drop rows. If there is no
    ``type`` column, deals without a symbol are treated as account events.
    """
    if "type" in deals.columns:
        return ~false_if_null(is_trade())
    return ~false_if_null(has_symbol()) if "symbol" in deals.columns else lit(False)


def trade_deals(deals: DataFrame) -> DataFrame:
    """Return buy and sell deals."""
    require_columns(deals, ["type"], "the deal table")
    return deals.filter(is_trade())


def cash_events(deals: DataFrame) -> DataFrame:
    """Return non-trade deals such as deposits, charges and dividends. Deals with a null type are excluded."""
    require_columns(deals, ["type"], "the deal table")
    return deals.filter(~is_trade())


def closing_deals(deals: DataFrame) -> DataFrame:
    """Return the trades that realize P&L and have a symbol."""
    require_columns(deals, ["symbol", "type", "entry", "profit"], "the deal table")
    return deals.filter(is_trade() & is_closing() & has_symbol())


def trade_history(
    deals: DataFrame, symbols: Symbols, include_account_events: bool = True
) -> DataFrame:
    """Return the deals for ``symbols`` and, optionally, all account events, flagged by ``is_account_event``."""
    flagged = deals.withColumn("is_account_event", is_account_event(deals))
    if "symbol" not in deals.columns:
        return flagged
    selected_symbols = materialize(
        symbol_table(deals.sparkSession, symbols)
    ).withColumn("_chosen", lit(True))
    is_selected = col("_chosen") | (col("is_account_event") & include_account_events)
    return (
        lookup(flagged, selected_symbols, "symbol").filter(is_selected).drop("_chosen")
    )


def reconstruct_positions(deals: DataFrame) -> DataFrame:
    """Return one row per fully or partially closed position, with volume-weighted prices and total profit.

    Positions opened before the available history are kept, with null opening fields.
    """
    required_columns = [
        "position_id",
        "symbol",
        "time",
        "type",
        "entry",
        "volume",
        "price",
        "profit",
    ]
    require_columns(deals, required_columns, "the deal table")
    is_entry = col("entry") == ENTRY_IN
    is_exit = is_closing()
    is_reversal = col("entry") == ENTRY_REVERSAL
    volume = col("volume")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0.0))

    def vwap(condition: Column) -> Column:
        total_volume = sum_if(condition, volume)
        return when(
            is_positive(total_volume),
            sum_if(condition, col("price") * volume) / total_volume,
        )

    fills = deals.filter(is_trade() & (col("position_id") != 0))
    positions = fills.groupBy("position_id", "symbol").agg(
        F.min(when(is_entry, col("time"))).alias("open_time"),
        F.max(when(is_exit, col("time"))).alias("close_time"),
        F.min(when(is_entry, col("type"))).alias("direction"),
        sum_if(is_entry, volume).alias("volume_open"),
        sum_if(is_exit, volume).alias("volume_close"),
        sum_if(is_reversal, volume).alias("volume_reversal"),
        vwap(is_entry).alias("open_price"),
        vwap(is_exit).alias("close_price"),
        F.sum("profit").alias("total_profit"),
        count_if(is_reversal).alias("reversal_count"),
        count("*").alias("deals_count"),
        bool_or(is_exit).alias("_closed"),
    )
    return positions.filter("_closed").drop("_closed")


def realized_pnl(deals: DataFrame) -> DataFrame:
    """Compute realized P&L per symbol, before commission, swap and fees."""
    by_symbol = closing_deals(deals).groupBy("symbol")
    return by_symbol.agg(
        F.sum("profit").alias("cumulative_pnl"), count("*").alias("deal_count")
    )


def pnl_ranking(deals: DataFrame) -> DataFrame:
    """Add ``pnl_rank`` to ``realized_pnl``. Ranks on whole cents so that floating-point error cannot break ties."""
    order_by = [F.round("cumulative_pnl", 2).desc_nulls_last(), asc("symbol")]
    return number_rows(realized_pnl(deals), order_by, "pnl_rank")


def trade_stats(deals: DataFrame) -> DataFrame:
    """Compute wins, losses and profit per symbol. Break-even counts as a loss; a null profit counts as neither.

    Without an ``entry`` column, closing deals cannot be identified, so all trades are counted.
    """
    require_columns(deals, ["symbol", "type", "profit"], "the deal table")
    trades = (
        closing_deals(deals)
        if "entry" in deals.columns
        else trade_deals(deals).filter(has_symbol())
    )
    deal_count = count("*")
    win_count = count_if(is_positive("profit"))
    return trades.groupBy("symbol").agg(
        deal_count.alias("total_deals"),
        win_count.alias("winning_deals"),
        count_if(col("profit") <= 0).alias("losing_deals"),
        F.sum("profit").alias("total_profit"),
        avg("profit").alias("avg_profit"),
        F.max("profit").alias("max_profit"),
        F.min("profit").alias("min_profit"),
        (100.0 * win_count / deal_count).alias("win_rate_pct"),
    )


def deal_costs_cents() -> Column:
    """Sum commission, swap and fee in cents, keeping the stored sign (charges are negative)."""
    return to_cents("commission") + to_cents("swap") + to_cents("fee")


def daily_account_pnl(deals: DataFrame) -> DataFrame:
    """Compute realized P&L, costs, cash flow and cumulative net P&L in cents, per account and UTC day."""

    def sum_profit_if(condition: Column) -> Column:
        return F.sum(when(condition, to_cents("profit")).otherwise(0))

    dated_deals = deals.dropna(subset=["time", "type"]).withColumn(
        "deal_date", col("time").cast("date")
    )
    daily_totals = dated_deals.groupBy("login", "deal_date").agg(
        sum_profit_if(is_trade() & is_closing()).alias("realized_cents"),
        F.sum(deal_costs_cents()).alias("cost_cents"),
        sum_profit_if(~is_trade()).alias("cash_cents"),
    )
    # Window partitions stay small: each account has one row per day, regardless of its deal count.
    running_window = Window.partitionBy("login").orderBy("deal_date")
    return daily_totals.withColumn(
        "running_cents",
        F.sum(col("realized_cents") + col("cost_cents")).over(running_window),
    )


def daily_activity(deals: DataFrame) -> DataFrame:
    """Count trades per UTC day, with approximate distinct counts of accounts, positions and accounts to date.

    Distinct counts use HyperLogLog sketches; the cumulative count merges one sketch per day.
    """
    trades = trade_deals(deals).dropna(subset="time")
    daily_stats = trades.groupBy(col("time").cast("date").alias("deal_date")).agg(
        count("*").alias("deal_count"),
        hll_sketch_agg("login", _SKETCH_BITS).alias("accounts"),
        hll_sketch_agg(nullif("position_id", lit(0)), _SKETCH_BITS).alias("positions"),
    )
    sketches = daily_stats.withColumn(
        "accounts_to_date", hll_union_agg("accounts").over(Window.orderBy("deal_date"))
    )
    sketch_columns = ("accounts", "positions", "accounts_to_date")
    return sketches.withColumns(
        {column: hll_sketch_estimate(column) for column in sketch_columns}
    )
