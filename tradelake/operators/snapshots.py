"""Account state over time, derived from terminal polling runs.

A run whose status is not ``ok`` may hold a partial snapshot, so only successful runs are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnan,
    isnotnull,
    lit,
    max_by,
    struct,
    try_multiply,
    when,
)

from tradelake.functions.numbers import is_finite, zero_if_null
from tradelake.functions.symbols import has_symbol
from tradelake.functions.trading import BUY, SELL
from tradelake.operators.dedup import keep_latest
from tradelake.operators.joins import lookup
from tradelake.operators.selection import filter_by_criteria
from tradelake.operators.timeline import Timeline
from tradelake.operators.validation import require_columns
from tradelake.staging import materialize

# Column names and types guaranteed to be present in a positions DataFrame.
POSITION_COLUMNS = {
    "ticket": "bigint",
    "time": "timestamp_ntz",
    "symbol": "string",
    "type": "int",
    "volume": "double",
    "price_open": "double",
    "sl": "double",
    "tp": "double",
    "price_current": "double",
    "profit": "double",
    "swap": "double",
    "comment": "string",
    "magic": "bigint",
}
ACCOUNT_GAUGES = ("balance", "equity", "margin", "margin_free", "margin_level")
TERMINAL_GAUGES = ("connected", "trade_allowed", "trade_expert")

_SLICE_SECONDS = 3_600


def successful_runs(runs: DataFrame) -> DataFrame:
    require_columns(runs, ["run_id", "observed_at", "status"], "the run table")
    return runs.filter(col("status") == "ok")


def account_runs(runs: DataFrame) -> DataFrame:
    """Return the successful runs with a non-null ``login``."""
    return successful_runs(runs).filter(isnotnull("login"))


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest successful run for each account."""
    return keep_latest(account_runs(runs), ["login"], ["run_id"])


def current_accounts(runs: DataFrame) -> DataFrame:
    """Return ``login`` and the account fields of each latest run; the fields are null if it has no account data."""
    return latest_runs(runs).select("login", "account.*")


def filter_to_latest_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter positions or orders to each account's latest run, adding the run's ``login`` and ``observed_at``."""
    current_runs = materialize(
        latest_runs(runs).select("run_id", "login", "observed_at")
    )
    return lookup(df.drop("login"), current_runs, "run_id", "inner")


def open_positions(position_snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each account's open positions, adding any missing ``POSITION_COLUMNS`` as nulls."""
    missing = {
        name: data_type
        for name, data_type in POSITION_COLUMNS.items()
        if name not in position_snapshots.columns
    }
    conformed = position_snapshots.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in missing.items()}
    )
    return filter_to_latest_runs(conformed, runs)


def history_of_positions(history: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each order or deal that belongs to ``open_positions`` once, with the position snapshot's ``run_id``."""
    position_keys = (
        positions.filter(col("position_id") > 0)
        .select("login", "position_id", "run_id")
        .distinct()
    )
    return lookup(history, position_keys, ["login", "position_id"], "inner")


def snapshot_time_series(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows from all successful runs as a time series, with ``time`` set to the run's ``observed_at``."""
    require_columns(df, ["run_id"], "the snapshot table")
    login_columns = (
        ["login"] if "login" in runs.columns and "login" not in df.columns else []
    )
    run_times = successful_runs(runs).select(
        "run_id", col("observed_at").alias("time"), *login_columns
    )
    return lookup(df.drop("time"), run_times, "run_id", "inner")


def record_series(runs: DataFrame, struct_column: str) -> DataFrame:
    """Flatten the non-null ``account`` or ``terminal`` structs of successful runs, with ``time`` in epoch seconds."""
    populated_runs = successful_runs(runs).filter(isnotnull(struct_column))
    return populated_runs.select(
        col("observed_at").alias("time"), "run_id", "login", f"{struct_column}.*"
    )


def account_overview(runs: DataFrame) -> DataFrame:
    """Return each account's latest metrics, with the snapshot time as ``last_snapshot_ms``."""
    latest = keep_latest(
        record_series(account_runs(runs), "account"), ["login"], ["time", "run_id"]
    )
    return latest.withColumn("last_snapshot_ms", try_multiply("time", lit(1_000)))


def floating_profit(position_snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Sum unrealized profit across accounts by snapshot time and symbol."""
    grouped = snapshot_time_series(position_snapshots, runs).groupBy("time", "symbol")
    return grouped.agg(
        F.sum("profit").alias("profit"), count("*").alias("position_rows")
    )


def position_gauges(positions: DataFrame) -> DataFrame:
    """Sum open profit and volume per account and symbol. Null totals become 0, since a gauge needs a value."""
    totals = [
        zero_if_null(F.sum(column)).alias(column) for column in ("profit", "volume")
    ]
    return positions.groupBy("login", "symbol").agg(*totals)


def account_gauges(runs: DataFrame) -> DataFrame:
    """Return each account's monitoring gauges and failed run count; ``runs`` may be a streaming DataFrame.

    Each gauge reports the latest reading regardless of run status, and is null until the first reading.
    """

    def build_gauges(struct_column: str, fields: tuple[str, ...]) -> list:
        latest = max_by(struct_column, when(isnotnull(struct_column), col("run_id")))
        return [
            when(latest.isNotNull(), zero_if_null(latest[name].cast("double"))).alias(
                name
            )
            for name in fields
        ]

    return (
        runs.filter(isnotnull("login"))
        .groupBy("login")
        .agg(
            *build_gauges("account", ACCOUNT_GAUGES),
            *build_gauges("terminal", TERMINAL_GAUGES),
            count_if(col("status") == "error").alias("failed_runs"),
        )
    )


def position_sides(positions: DataFrame, magic: int | None = None) -> DataFrame:
    """Classify a strategy as ``long`` or ``short`` per account and symbol.

    The side is null when both sides are held or a volume is unknown; volumes are never netted.
    """
    volume = col("volume")
    position_type = col("type")
    buy_volume, sell_volume = (
        zero_if_null(F.sum(when(position_type == side, volume))) for side in (BUY, SELL)
    )
    volumes_known = (
        count_if(position_type.isin(BUY, SELL) & (volume.isNull() | isnan(volume))) == 0
    )
    side = when((buy_volume > 0) & (sell_volume == 0), "long").when(
        (sell_volume > 0) & (buy_volume == 0), "short"
    )
    grouped = (
        filter_by_criteria(positions, magic=magic)
        .filter(has_symbol())
        .groupBy("login", "symbol")
    )
    return grouped.agg(
        buy_volume.alias("buy_volume"),
        sell_volume.alias("sell_volume"),
        when(volumes_known, side).alias("side"),
    )


def run_timeline(runs: DataFrame) -> Timeline:
    """Build a timeline of each account's runs, ordered by observation time."""
    return Timeline.of(runs, ["login"], ["observed_at", "run_id"], _SLICE_SECONDS)


def equity_drawdown(runs: DataFrame) -> DataFrame:
    """Compute each account's maximum equity drawdown, as an amount and as a fraction of the running peak.

    The equity curve is not adjusted for deposits or withdrawals.
    """
    curve = account_runs(runs).select(
        "login", "observed_at", "run_id", "account.equity"
    )
    curve_with_peak = (
        run_timeline(curve.filter(is_finite("equity")))
        .running_max("peak", col("equity"))
        .rows
    )
    drawdown = col("peak") - col("equity")
    return curve_with_peak.groupBy("login").agg(
        count("*").alias("run_count"),
        F.max("equity").alias("peak_equity"),
        F.max(drawdown).alias("max_drawdown"),
        F.max(when(col("peak") > 0, drawdown / col("peak"))).alias(
            "max_drawdown_ratio"
        ),
    )


def terminal_outages(runs: DataFrame) -> DataFrame:
    """Return one row per outage: consecutive runs in which the terminal was disconnected from its broker.

    Disconnected runs are grouped into outages by the next connected run. Ongoing outages have a null
    ``recovered_at``.
    """
    polls = account_runs(runs).select(
        "login", "observed_at", "run_id", "terminal.connected"
    )
    run = struct("observed_at", "run_id")
    timeline = run_timeline(polls.dropna(subset="connected")).backwards()
    polls_with_recovery = timeline.preceding(
        "recovery", when(col("connected"), run)
    ).rows
    first_run = F.min(run)
    recovered_at = col("recovery.observed_at")
    outages = polls_with_recovery.filter("NOT connected").groupBy("login", "recovery")
    return outages.agg(
        first_run["run_id"].alias("first_run_id"),
        first_run["observed_at"].alias("started_at"),
        recovered_at.alias("recovered_at"),
        count("*").alias("run_count"),
        (recovered_at - first_run["observed_at"]).alias("outage_seconds"),
    ).drop("recovery")
