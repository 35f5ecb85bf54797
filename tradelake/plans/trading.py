"""Margin, order sizing, SL/TP prices, order previews and execution receipts across all accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tradelake.datasets import (
    ORDER_REQUESTS,
    POSITION_SNAPSHOTS,
    SNAPSHOT_RUNS,
    SYMBOLS,
    TICKS,
)
from tradelake.functions.numbers import is_valid
from tradelake.functions.times import TimeLike, utc_literal
from tradelake.functions.trading import choose_filling_mode, normalize_volume
from tradelake.jobs import exports
from tradelake.operators import margin, orders, quotes, sizing, snapshots
from tradelake.operators.joins import lookup
from tradelake.operators.rejections import RejectionModel, with_rejection_label
from tradelake.operators.selection import Symbols, filter_by_criteria, filter_symbols
from tradelake.operators.validation import report_invalid_rows
from tradelake.plans.defaults import STRATEGY_MAGIC, SYMBOL_GROUP
from tradelake.sources.feed import Feed
from tradelake.sources.paths import PathName
from tradelake.sources.stored_feed import Source, open_source
from tradelake.staging import make_scratch_path

PRESERVED_RATIO = 0.2
UNIT_RATIO = 0.5

_LEVEL_CHANGE = (
    "ingest_seq",
    "login",
    "ticket",
    "symbol",
    "order_side",
    "sl",
    "tp",
    "status",
    "request",
)


def _read_market_state(
    feed: Feed, symbols: Symbols | None = None, group: str | None = None
) -> DataFrame:
    return quotes.market_state(
        *(
            filter_by_criteria(feed.read(dataset), symbols, group)
            for dataset in (TICKS, SYMBOLS)
        )
    )


def _read_current_accounts(feed: Feed) -> DataFrame:
    return snapshots.current_accounts(feed.read(SNAPSHOT_RUNS))


def _read_open_positions(feed: Feed) -> DataFrame:
    return snapshots.open_positions(
        feed.read(POSITION_SNAPSHOTS), feed.read(SNAPSHOT_RUNS)
    )


def _read_account_symbol_pairs(feed: Feed) -> DataFrame:
    """Return the distinct (account, symbol) pairs in the order requests."""
    return feed.read(ORDER_REQUESTS).select(*margin.HOLDING_KEY).distinct()


def positions_margin_by_symbol(
    spark: SparkSession,
    source: Source,
    strict: bool = False,
    skipped_path: PathName | None = None,
) -> DataFrame:
    """Compute position margin per account and traded symbol. Unpriced positions are reported separately."""
    feed = open_source(spark, source)
    account_symbols = lookup(
        _read_account_symbol_pairs(feed),
        _read_current_accounts(feed),
        "login",
        "left_semi",
    )
    margins, skipped = margin.margin_by_symbol(
        _read_open_positions(feed), account_symbols, _read_market_state(feed)
    )
    report_invalid_rows(
        skipped, "positions that cannot be priced", strict, skipped_path
    )
    return margins


def account_positions_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each account's position margin as both a strict total and one that skips unpriced symbols."""
    feed = open_source(spark, source)
    return margin.account_margin(
        _read_current_accounts(feed),
        _read_open_positions(feed),
        _read_market_state(feed),
    )


def account_margin_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the account's projected margin-to-equity ratio for each order request."""
    feed = open_source(spark, source)
    ratios = margin.account_margin_ratio(
        feed.current(ORDER_REQUESTS),
        _read_current_accounts(feed),
        _read_market_state(feed),
    )
    return ratios.select("request_id", "login", "lenient_ratio", "strict_ratio")


def order_funds_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each order request's required margin and check it against the account's free margin."""
    feed = open_source(spark, source)
    funds_checks = margin.check_funds(
        feed.current(ORDER_REQUESTS),
        _read_current_accounts(feed),
        _read_market_state(feed),
    )
    return funds_checks.select(
        "request_id", "login", "symbol", "order_margin", "margin_free_after", "verdict"
    )


def symbol_margin_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the symbol's projected margin-to-equity ratio for each order request."""
    feed = open_source(spark, source)
    ratios = margin.symbol_margin_ratio(
        feed.current(ORDER_REQUESTS),
        _read_current_accounts(feed),
        _read_open_positions(feed),
        _read_market_state(feed),
    )
    return ratios.select(
        "request_id", "login", "symbol", "held_margin", "order_margin", "margin_ratio"
    )


def group_margin_ratio(
    spark: SparkSession, source: Source, group: str = SYMBOL_GROUP
) -> DataFrame:
    """Compute a symbol group's margin-to-equity ratio if each order added to or replaced its symbol's positions."""
    feed = open_source(spark, source)
    requests = feed.current(ORDER_REQUESTS)
    ratios = margin.group_margin_ratio(
        requests,
        _read_current_accounts(feed),
        _read_open_positions(feed),
        _read_market_state(feed, group=group),
        group,
    )
    return ratios.select(
        "request_id", "login", "group_margin", "add_ratio", "replace_ratio"
    )


def normalize_order_volumes(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize each requested volume to its symbol's minimum, maximum and step size."""
    feed = open_source(spark, source)
    requests = lookup(
        feed.current(ORDER_REQUESTS),
        quotes.latest_metadata(feed.read(SYMBOLS)),
        "symbol",
    )
    return requests.select(
        "request_id", "symbol", "volume", normalize_volume().alias("normalized_volume")
    )


def minimum_margins(
    spark: SparkSession,
    source: Source,
    preserved_ratio: float = PRESERVED_RATIO,
    symbols: Symbols | None = None,
) -> DataFrame:
    """Compute the minimum order's margin per account and traded symbol, and check it against available margin."""
    feed = open_source(spark, source)
    account_symbols = filter_symbols(_read_account_symbol_pairs(feed), symbols)
    return sizing.minimum_margins(
        account_symbols,
        _read_current_accounts(feed),
        _read_market_state(feed, symbols),
        preserved_ratio,
    )


def margin_and_volume(
    spark: SparkSession,
    source: Source,
    unit_ratio: float = UNIT_RATIO,
    preserved_ratio: float = PRESERVED_RATIO,
) -> DataFrame:
    """Compute the maximum buy and sell volumes affordable with a fraction of each account's free margin."""
    feed = open_source(spark, source)
    return sizing.size_orders(
        _read_account_symbol_pairs(feed),
        _read_current_accounts(feed),
        _read_market_state(feed),
        unit_ratio,
        preserved_ratio,
    )


def tiered_volume_by_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the maximum affordable buy volume under tiered margin rates."""
    feed = open_source(spark, source)
    return sizing.size_tiered_orders(
        _read_account_symbol_pairs(feed),
        _read_current_accounts(feed),
        _read_market_state(feed),
    )


def order_limits(spark: SparkSession, source: Source) -> DataFrame:
    """Compute entry, stop-loss and take-profit prices for each order request."""
    feed = open_source(spark, source)
    limits = orders.with_order_limits(
        feed.current(ORDER_REQUESTS), _read_market_state(feed)
    )
    return limits.select(
        "request_id", "status", "entry_price", "stop_loss", "take_profit"
    )


def trailing_stop_updates(
    spark: SparkSession,
    source: Source,
    ratio: float = 0.01,
    symbols: Symbols | None = None,
) -> DataFrame:
    """Return the open positions whose trailing stop needs updating."""
    feed = open_source(spark, source)
    updates = orders.trailing_stops(
        filter_symbols(_read_open_positions(feed), symbols),
        _read_market_state(feed, symbols),
        ratio,
    )
    return updates.select(
        "ingest_seq", "login", "ticket", "symbol", "type", "current_sl", "new_sl"
    )


def trailing_stop_preview(
    spark: SparkSession, source: Source, ratio: float = 0.01
) -> DataFrame:
    """Preview trailing stop update requests, preserving each position's take profit."""
    feed = open_source(spark, source)
    updates = orders.trailing_stops(
        _read_open_positions(feed), _read_market_state(feed), ratio
    )
    return orders.preview_level_changes(updates, stop_loss=col("new_sl")).select(
        *_LEVEL_CHANGE
    )


def market_order_preview(
    spark: SparkSession, source: Source, filling_mode: str | None = None
) -> DataFrame:
    """Preview each request as a market order at the latest quote, with a failure reason if it cannot be sent."""
    feed = open_source(spark, source)
    return orders.preview_market_orders(
        feed.current(ORDER_REQUESTS), _read_market_state(feed), filling_mode
    ).drop("request")


def close_positions_preview(
    spark: SparkSession, source: Source, group: str = SYMBOL_GROUP
) -> DataFrame:
    """Preview the orders that would close all open positions in a symbol group."""
    path = f"{make_scratch_path(spark, 'export')}/close_preview.parquet"
    return exports.export_close_preview(
        open_source(spark, source), path, group=group
    ).drop("request")


def sltp_change_preview(
    spark: SparkSession, source: Source, magic: int = STRATEGY_MAGIC
) -> DataFrame:
    """Preview the requests that would move the stop loss to break-even on a strategy's profitable positions."""
    positions = filter_by_criteria(
        _read_open_positions(open_source(spark, source)), magic=magic
    )
    changes = orders.preview_level_changes(
        positions, stop_loss=when(is_valid("profit"), col("price_open"))
    )
    return changes.select(*_LEVEL_CHANGE)


def filling_modes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each symbol's order filling mode under both the standard and the fill-or-kill preference."""
    return quotes.latest_metadata(open_source(spark, source).read(SYMBOLS)).select(
        "symbol",
        choose_filling_mode().alias("standard_mode"),
        choose_filling_mode(["FOK"], default="RETURN").alias("fok_first_mode"),
    )


def execution_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the execution result of each order request."""
    path = f"{make_scratch_path(spark, 'export')}/receipts.parquet"
    receipts = exports.export_receipts(open_source(spark, source), path)
    return receipts.drop(
        "login", "symbol", "order_side", "dry_run", "request", "response"
    )


def prepare_trades(
    spark: SparkSession, source: Source, sl_ratio: float = 0.01, tp_ratio: float = 0.02
) -> DataFrame:
    """Build a buy and a sell order, with volume and SL/TP prices, per account and traded symbol."""
    feed = open_source(spark, source)
    state = (
        _read_current_accounts(feed),
        _read_open_positions(feed),
        _read_market_state(feed),
    )
    return orders.prepare_trades(
        _read_account_symbol_pairs(feed),
        *state,
        UNIT_RATIO,
        PRESERVED_RATIO,
        sl_ratio,
        tp_ratio,
    )


def order_rejection_model(
    spark: SparkSession, source: Source, learn_before: TimeLike = "2025-03-12"
) -> DataFrame:
    """Train on requests before ``learn_before`` and predict rejection probabilities for those at or after it."""
    feed = open_source(spark, source)
    labeled_requests = with_rejection_label(feed.current(ORDER_REQUESTS))
    symbol_metadata = feed.read(SYMBOLS)
    is_train = col("time") < utc_literal(learn_before)
    model = RejectionModel.fit(labeled_requests.filter(is_train), symbol_metadata)
    return model.score(
        labeled_requests.filter(~is_train),
        symbol_metadata,
        keep=["request_id", "rejected"],
    )
