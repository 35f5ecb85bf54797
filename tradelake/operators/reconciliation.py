"""Cross-dataset reconciliation checks that detect missing and late-arriving records.

All functions expect ``deals`` and ``orders`` to have one row per ticket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, struct, when

from tradelake.datasets import TICKS, VERSION_COLUMN
from tradelake.functions.numbers import (
    to_cents,
    floor_div,
    false_if_null,
    is_finite,
    zero_if_null,
    finite_positive_or_null,
)
from tradelake.functions.times import SECOND, epoch_micros
from tradelake.functions.trading import choose_by_side
from tradelake.operators.deals import deal_costs_cents, is_trade, trade_deals
from tradelake.operators.joins import lookup
from tradelake.operators.quotes import prune_ticks_for_asof_join
from tradelake.operators.snapshots import (
    account_runs,
    latest_runs,
    filter_to_latest_runs,
    run_timeline,
)
from tradelake.operators.timeline import as_of
from tradelake.staging import materialize

_VOLUME_DECIMALS = 6
_VOLUME_TOLERANCE = 1e-6
_FILL_TOLERANCE = 1e-8


def reconcile_fills(orders: DataFrame, deals: DataFrame) -> DataFrame:
    """Compare each order's reported filled volume with the total volume of its deals."""
    expected_volume = col("expected_volume")
    filled_volume = col("filled_volume")
    expected_fills = orders.select(
        col("ticket").alias("order_ticket"),
        (col("volume_initial") - col("volume_current")).alias("expected_volume"),
        lit(True).alias("_ordered"),
    )
    actual_fills = (
        deals.filter(is_trade() & (col("order_ticket") > 0))
        .groupBy("order_ticket")
        .agg(F.sum("volume").alias("filled_volume"), count("*").alias("fill_count"))
    )
    status = (
        when(isnull("_ordered"), "no_order")
        .when(
            ~false_if_null(is_finite(expected_volume) & is_finite(filled_volume)),
            "unknown",
        )
        .when(F.abs(expected_volume - filled_volume) <= _VOLUME_TOLERANCE, "matched")
        .when(filled_volume < expected_volume, "underfilled")
        .otherwise("overfilled")
    )
    joined_df = expected_fills.join(actual_fills, "order_ticket", "full")
    joined_df = joined_df.withColumns(
        {
            "filled_volume": zero_if_null(filled_volume),
            "fill_count": zero_if_null("fill_count"),
        }
    )
    return joined_df.withColumn("status", status).drop("_ordered")


def audit_executions(
    receipts: DataFrame, deals: DataFrame, orders: DataFrame
) -> DataFrame:
    """Check each broker-confirmed fill against the stored deals (``finding``) and orders (``order_stored``).

    Fill details come only from the broker's reply. Receipts referencing the same deal are checked independently.
    """
    fill_cols = (
        "request_id",
        "login",
        "deal_ticket",
        "order_ticket",
        "filled_volume",
        "filled_price",
    )
    # Materialize first; otherwise predicate pushdown of the status filter would repeat the JSON parsing.
    fills = materialize(receipts.select(*fill_cols, "symbol", "status")).filter(
        "status IN ('filled', 'partial_fill')"
    )
    stored_deals = deals.select(
        col("ticket").alias("deal_ticket"),
        struct("login", "symbol").alias("_trade"),
        finite_positive_or_null("volume").alias("deal_volume"),
        finite_positive_or_null("price").alias("deal_price"),
    )
    stored_orders = orders.select(
        col("ticket").alias("order_ticket"), lit(True).alias("_ordered")
    )
    volume_diff, price_diff = (
        F.abs(col(f"filled_{name}") - col(f"deal_{name}"))
        for name in ("volume", "price")
    )
    finding = (
        when(isnull("deal_ticket"), "no_ticket")
        .when(isnull("_trade"), "deal_missing")
        .when(col("_trade") != struct("login", "symbol"), "other_trade")
        .when(volume_diff > _FILL_TOLERANCE, "volume_differs")
        .when(price_diff > _FILL_TOLERANCE, "price_differs")
        .when(isnull(volume_diff + price_diff), "unverified")
        .otherwise("confirmed")
    )
    return lookup(
        lookup(fills, stored_deals, "deal_ticket"), stored_orders, "order_ticket"
    ).select(
        *fill_cols,
        "deal_volume",
        "deal_price",
        finding.alias("finding"),
        false_if_null(col("_ordered")).alias("order_stored"),
    )


def deal_slippage(deals: DataFrame, ticks: DataFrame) -> DataFrame:
    """Calculate each trade's slippage against the quote at execution time. Positive slippage is unfavorable."""
    trades = materialize(
        trade_deals(deals).select("ticket", "symbol", "time_msc", "type", "price")
    )
    pruned_ticks = prune_ticks_for_asof_join(
        ticks.select(*TICKS.key, VERSION_COLUMN, "bid", "ask"), trades
    )
    joined_df = as_of(trades, pruned_ticks, "symbol", "time_msc", ["bid", "ask"])
    quote = finite_positive_or_null(choose_by_side("type", "state.ask", "state.bid"))
    price = col("price")
    return joined_df.select(
        "ticket",
        "symbol",
        (col("time_msc") - col("state.time_msc")).alias("quote_age_ms"),
        quote.alias("quote_price"),
        choose_by_side("type", price - quote, quote - price).alias("slippage"),
    )


def reconcile_balances(runs: DataFrame, deals: DataFrame) -> DataFrame:
    """Compare the balance change between an account's consecutive runs with the deals booked in between.

    Runs and deals are unioned into one timeline, and each row is backfilled with the next run. Grouping by
    that run then yields exactly the period's deals and the previous run's balance.
    """
    balances = account_runs(runs).filter(is_finite("account.balance"))
    balances = balances.select(
        "login", "observed_at", "run_id", to_cents("account.balance").alias("balance")
    )
    deal_totals = (
        deals.dropna(subset="time")
        .groupBy(_first_visible_second().alias("observed_at"), "login")
        .agg(
            count("*").alias("deals"),
            F.sum(to_cents("profit") + deal_costs_cents()).alias("booked"),
        )
    )
    # Deal totals have a null run_id, so they sort before runs in the same second.
    timeline = run_timeline(
        balances.unionByName(deal_totals, allowMissingColumns=True)
    ).backwards()
    backfilled_df = timeline.preceding(
        "next", when(isnotnull("run_id"), struct("run_id", "balance"))
    ).rows
    change_cents = F.max(col("next.balance") - col("balance"))
    booked_cents = zero_if_null(F.sum("booked"))
    periods = backfilled_df.groupBy(col("next.run_id").alias("run_id"), "login").agg(
        zero_if_null(F.sum("deals")).alias("deal_count"),
        change_cents.alias("change_cents"),
        booked_cents.alias("booked_cents"),
        (change_cents - booked_cents).alias("unexplained_cents"),
    )
    return periods.filter(isnotnull("change_cents"))


def reconcile_open_volume(
    deals: DataFrame, position_snapshots: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compare each open position's net deal volume with its snapshot volume in the account's latest run."""

    def select_signed_volume(df: DataFrame, output_col: str) -> DataFrame:
        valid_df = df.filter(
            is_trade() & (col("position_id") > 0) & is_finite("volume")
        )
        return valid_df.select(
            "login",
            "position_id",
            choose_by_side("type", "volume", -col("volume")).alias(output_col),
        )

    def sum_volume(column: str) -> Column:
        return F.round(zero_if_null(F.sum(column)), _VOLUME_DECIMALS).alias(column)

    snapshot_times = latest_runs(runs).select("login", "observed_at")
    visible_deals = lookup(
        deals,
        snapshot_times,
        "login",
        "left_semi",
        _first_visible_second() <= col("observed_at"),
    )
    snapshot_volumes = select_signed_volume(
        filter_to_latest_runs(position_snapshots, runs), "snapshot_volume"
    )
    combined_df = select_signed_volume(visible_deals, "deal_volume").unionByName(
        snapshot_volumes, allowMissingColumns=True
    )
    net_volumes = combined_df.groupBy("login", "position_id").agg(
        sum_volume("deal_volume"), sum_volume("snapshot_volume")
    )
    open_positions = net_volumes.filter("deal_volume <> 0 OR snapshot_volume <> 0")
    return open_positions.withColumn(
        "agrees", col("deal_volume") == col("snapshot_volume")
    )


def _first_visible_second() -> Column:
    """Round the deal time up to a whole epoch second, the earliest at which a run could observe it."""
    return -floor_div(-epoch_micros("time"), SECOND)
