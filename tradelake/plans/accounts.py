"""Reports on account snapshots: balances, open positions, drawdown and outages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradelake.datasets import ORDER_SNAPSHOTS, POSITION_SNAPSHOTS, SNAPSHOT_RUNS
from tradelake.functions.times import epoch_seconds
from tradelake.operators import snapshots
from tradelake.operators.selection import Symbols, filter_by_criteria
from tradelake.plans.defaults import STRATEGY_MAGIC, SYMBOL_GROUP
from tradelake.sources.stored_feed import Source, open_source


def _read_runs(spark: SparkSession, source: Source) -> DataFrame:
    return open_source(spark, source).read(SNAPSHOT_RUNS)


def account_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return balance, equity and margin as a time series."""
    return snapshots.record_series(_read_runs(spark, source), "account").drop("server")


def terminal_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return each terminal's connection status and trading permissions as a time series."""
    series = snapshots.record_series(_read_runs(spark, source), "terminal")
    return series.select("time", "run_id", "login", "name", *snapshots.TERMINAL_GAUGES)


def account_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's latest metrics and their snapshot time."""
    overview = snapshots.account_overview(_read_runs(spark, source))
    return overview.select(
        "login",
        "run_id",
        "last_snapshot_ms",
        "balance",
        "equity",
        "margin_free",
        "margin_level",
    )


def equity_drawdown(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the maximum equity drawdown for each account."""
    return snapshots.equity_drawdown(_read_runs(spark, source))


def terminal_outages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the intervals during which a terminal was disconnected from its broker."""
    return snapshots.terminal_outages(_read_runs(spark, source))


def floating_profit(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate unrealized profit by snapshot time and symbol."""
    return snapshots.floating_profit(
        open_source(spark, source).read(POSITION_SNAPSHOTS), _read_runs(spark, source)
    )


def open_positions_now(
    spark: SparkSession,
    source: Source,
    symbols: Symbols | None = None,
    group: str | None = None,
    tickets: Sequence[int] | None = None,
) -> DataFrame:
    """Return the open positions in each account's latest successful snapshot."""
    filtered_df = filter_by_criteria(
        open_source(spark, source).read(POSITION_SNAPSHOTS), symbols, group, tickets
    )
    positions = snapshots.open_positions(filtered_df, _read_runs(spark, source))
    return positions.select(
        "ingest_seq", "login", "run_id", "observed_at", *snapshots.POSITION_COLUMNS
    )


def active_orders_now(
    spark: SparkSession, source: Source, group: str = SYMBOL_GROUP
) -> DataFrame:
    """Return the pending orders for a symbol group in each account's latest successful snapshot."""
    pending = filter_by_criteria(
        open_source(spark, source).read(ORDER_SNAPSHOTS), group=group
    )
    orders = snapshots.filter_to_latest_runs(
        pending, _read_runs(spark, source)
    ).withColumnRenamed("observed_at", "time")
    order_columns = (
        "ticket",
        "symbol",
        "type",
        "state",
        "volume_current",
        "price_open",
        "price_current",
    )
    time_setup = epoch_seconds("time_setup").alias("time_setup")
    return orders.select(
        "ingest_seq", "login", "run_id", "time", *order_columns, time_setup
    )


def position_gauges(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate unrealized profit and open volume by account and symbol."""
    return snapshots.position_gauges(open_positions_now(spark, source))


def position_side(
    spark: SparkSession, source: Source, magic: int = STRATEGY_MAGIC
) -> DataFrame:
    """Classify a strategy's exposure as long, short or neither for each account and symbol."""
    return snapshots.position_sides(open_positions_now(spark, source), magic)
