"""Reports on deals and orders: positions, profit, cash flow and reconciliations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradelake.datasets import (
    HISTORY_DEALS,
    HISTORY_ORDERS,
    ORDER_REQUESTS,
    ORDER_SNAPSHOTS,
    POSITION_SNAPSHOTS,
    SNAPSHOT_RUNS,
    TICKS,
    Dataset,
)
from tradelake.functions.symbols import matches_group
from tradelake.functions.times import TimeLike
from tradelake.functions.trading import ticket
from tradelake.jobs.lookups import look_up_records
from tradelake.jobs.views import time_series
from tradelake.operators import deals, reconciliation, scans, snapshots
from tradelake.operators.normalize import to_storage_format
from tradelake.operators.receipts import execution_receipts
from tradelake.operators.selection import Symbols, filter_by_criteria
from tradelake.plans.defaults import DEAL_COLUMNS, ORDER, SYMBOL_GROUP
from tradelake.sources.feed import Feed
from tradelake.sources.stored_feed import Source, open_source


def _read_current_deals(spark: SparkSession, source: Source) -> DataFrame:
    return open_source(spark, source).current(HISTORY_DEALS)


def positions_reconstructed(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct closed and partially closed positions from their deals."""
    return deals.reconstruct_positions(_read_current_deals(spark, source))


def cash_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return deposits, charges and dividends as a time series."""
    events = time_series(deals.cash_events(_read_current_deals(spark, source)))
    return events.select(
        "time", "ticket", "login", "symbol", "type", "profit", "comment"
    )


def trade_deals(spark: SparkSession, source: Source) -> DataFrame:
    """Return buy and sell deals as a time series."""
    trades = time_series(deals.trade_deals(_read_current_deals(spark, source)))
    return trades.drop("comment", "ingest_seq", "received_at", "time_msc", "time_utc")


def symbol_pnl(spark: SparkSession, source: Source) -> DataFrame:
    """Return the profit of each closing deal as a time series."""
    closing_deals = time_series(deals.closing_deals(_read_current_deals(spark, source)))
    return closing_deals.select("time", "ticket", "symbol", "profit", "volume", "price")


def realized_pnl_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank symbols by realized profit."""
    return deals.pnl_ranking(_read_current_deals(spark, source))


def trade_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute win and loss counts, profit and win rate per symbol."""
    return deals.trade_stats(_read_current_deals(spark, source))


def daily_account_pnl(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate profit, costs and cash flow by account and day, with cumulative net trading PnL."""
    return deals.daily_account_pnl(_read_current_deals(spark, source))


def daily_activity_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate distinct counts of the accounts and positions with trades each day."""
    return deals.daily_activity(_read_current_deals(spark, source))


def recent_deals(
    spark: SparkSession,
    source: Source,
    hours: float = 48,
    end: TimeLike = "2025-03-14T12:00",
    symbols: Symbols | None = None,
    group: str | None = None,
) -> DataFrame:
    """Return the deals in a trailing window of ``hours`` ending at ``end``."""
    recent_df = scans.recent_deals(
        open_source(spark, source).read(HISTORY_DEALS), hours=hours, end=end
    )
    return filter_by_criteria(recent_df, symbols, group).select(*DEAL_COLUMNS)


def trade_history_with_account_events(
    spark: SparkSession, source: Source, group: str = SYMBOL_GROUP
) -> DataFrame:
    """Return the deals for a group's listed symbols, plus all account events."""
    feed = open_source(spark, source)
    history = deals.trade_history(
        feed.current(HISTORY_DEALS), feed.listed_symbols().filter(matches_group(group))
    )
    return history.select(*DEAL_COLUMNS, "is_account_event")


def _read_open_position_history(feed: Feed, dataset: Dataset) -> DataFrame:
    positions = snapshots.open_positions(
        feed.read(POSITION_SNAPSHOTS), feed.read(SNAPSHOT_RUNS)
    )
    return snapshots.history_of_positions(feed.current(dataset), positions)


def deals_of_open_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deals for all currently open positions."""
    return _read_open_position_history(
        open_source(spark, source), HISTORY_DEALS
    ).select(*DEAL_COLUMNS, "run_id")


def orders_of_open_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the historical orders for all currently open positions."""
    return to_storage_format(
        _read_open_position_history(open_source(spark, source), HISTORY_ORDERS)
    ).select(*ORDER, "run_id")


def order_fill_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile filled volume between orders and deals."""
    feed = open_source(spark, source)
    return reconciliation.reconcile_fills(
        feed.current(HISTORY_ORDERS), feed.current(HISTORY_DEALS)
    )


def audit_executions(spark: SparkSession, source: Source) -> DataFrame:
    """Check each broker-confirmed fill against the deal and order history."""
    feed = open_source(spark, source)
    receipts = execution_receipts(feed.current(ORDER_REQUESTS))
    return reconciliation.audit_executions(
        receipts, feed.current(HISTORY_DEALS), feed.current(HISTORY_ORDERS)
    )


def lookup_trading_records(
    spark: SparkSession,
    source: Source,
    groups: Sequence[str] = (SYMBOL_GROUP, "#*", "*_M1", "*.r", "*%"),
) -> DataFrame:
    """Look up records by symbol group, by the symbols and positions in order requests, and by pending order ticket."""
    feed = open_source(spark, source)
    requests = feed.read(ORDER_REQUESTS)
    return look_up_records(
        feed,
        symbols=requests.select("symbol"),
        groups=groups,
        tickets=feed.read(ORDER_SNAPSHOTS).select(ticket("ticket")),
        positions=requests.select(ticket("position_id")),
    )


def deal_slippage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each trade's slippage against the quote as of its execution time."""
    feed = open_source(spark, source)
    return reconciliation.deal_slippage(feed.current(HISTORY_DEALS), feed.read(TICKS))


def balance_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile balance changes between snapshots with booked deals to detect gaps in the history."""
    feed = open_source(spark, source)
    return reconciliation.reconcile_balances(
        feed.read(SNAPSHOT_RUNS), feed.current(HISTORY_DEALS)
    )


def open_volume_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the open volume derived from deals with each account's latest snapshot."""
    feed = open_source(spark, source)
    return reconciliation.reconcile_open_volume(
        feed.current(HISTORY_DEALS),
        feed.read(POSITION_SNAPSHOTS),
        feed.read(SNAPSHOT_RUNS),
    )
