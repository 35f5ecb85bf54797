"""DuckDB reference queries for the account reports."""

from tradelake.plans.common_sql import (
    ACCOUNT_RUNS,
    CURRENT_RUNS,
    IN_GROUP,
    POSITIONS,
    seconds,
)

ACCOUNT_SERIES = """
SELECT observed_at AS time, run_id, login, account.currency, account.balance, account.equity, account.margin,
    account.margin_free, account.margin_level, account.profit, account.leverage
FROM snapshot_runs WHERE status = 'ok' AND account IS NOT NULL
"""

TERMINAL_SERIES = """
SELECT observed_at AS time, run_id, login, terminal.name, terminal.connected, terminal.trade_allowed,
    terminal.trade_expert
FROM snapshot_runs WHERE status = 'ok' AND terminal IS NOT NULL
"""

ACCOUNT_OVERVIEW = f"""
SELECT login, run_id, observed_at * 1000 AS last_snapshot_ms,
    account.balance, account.equity, account.margin_free, account.margin_level
FROM {ACCOUNT_RUNS} WHERE account IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY login ORDER BY observed_at DESC, run_id DESC) = 1
"""

EQUITY_DRAWDOWN = f"""
WITH curve AS (
    SELECT login, account.equity,
        max(account.equity) OVER (PARTITION BY login ORDER BY observed_at, run_id) AS peak
    FROM {ACCOUNT_RUNS} WHERE isfinite(account.equity)
)
SELECT login, count(*) AS run_count, max(equity) AS peak_equity, max(peak - equity) AS max_drawdown,
    max((peak - equity) / if(peak > 0, peak, NULL)) AS max_drawdown_ratio
FROM curve GROUP BY login
"""

TERMINAL_OUTAGES = f"""
WITH polls AS (
    SELECT login, run_id, observed_at, terminal.connected, row_number() OVER walk AS step,
        sum(terminal.connected::INT) OVER walk AS stretch, lead(observed_at) OVER walk AS next_at
    FROM {ACCOUNT_RUNS} WHERE terminal.connected IS NOT NULL
    WINDOW walk AS (PARTITION BY login ORDER BY observed_at, run_id)
)
SELECT login, first(run_id ORDER BY step) AS first_run_id, min(observed_at) AS started_at,
    last(next_at ORDER BY step) AS recovered_at, count(*) AS run_count,
    recovered_at - started_at AS outage_seconds
FROM polls WHERE NOT connected GROUP BY login, stretch
"""

FLOATING_PROFIT = """
SELECT observed_at AS time, symbol, sum(profit) AS profit, count(*) AS position_rows
FROM position_snapshots JOIN snapshot_runs USING (run_id) WHERE status = 'ok' GROUP BY observed_at, symbol
"""

OPEN_POSITIONS_NOW = f"""
SELECT ingest_seq, login, run_id, observed_at, ticket, time, symbol, type, volume, price_open, sl, tp,
    price_current, profit, swap, comment, magic
FROM {POSITIONS}
"""

ACTIVE_ORDERS_NOW = f"""
SELECT ingest_seq, login, run_id, observed_at AS time, ticket, symbol, type, state, volume_current,
    price_open, price_current, {seconds("time_setup")} AS time_setup
FROM order_snapshots JOIN {CURRENT_RUNS} USING (run_id) WHERE {IN_GROUP}
"""

POSITION_GAUGES = f"""
SELECT login, symbol, sum(coalesce(profit, 0)) AS profit, sum(coalesce(volume, 0)) AS volume
FROM {POSITIONS} GROUP BY login, symbol
"""

POSITION_SIDE = f"""
SELECT login, symbol,
    coalesce(sum(volume) FILTER (type = 0), 0) AS buy_volume,
    coalesce(sum(volume) FILTER (type = 1), 0) AS sell_volume,
    CASE WHEN bool_or(type IN (0, 1) AND (volume IS NULL OR isnan(volume))) THEN NULL
        WHEN buy_volume > 0 AND sell_volume = 0 THEN 'long'
        WHEN sell_volume > 0 AND buy_volume = 0 THEN 'short' END AS side
FROM {POSITIONS} WHERE magic = 4100 AND symbol <> '' GROUP BY login, symbol
"""
