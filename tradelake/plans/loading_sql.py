"""DuckDB SQL equivalents of the loading plans."""

from collections.abc import Callable

from tradelake.plans.common_sql import (
    BAR_COLUMNS,
    BARS,
    DEAL_COLUMNS,
    DEALS,
    IS_LISTED,
    ORDERS,
    TICK_COLUMNS,
    TICKS,
    from_epoch_seconds,
    latest_per_key,
)
from tradelake.plans.market_sql import SERIES_OVERVIEW, bar_gaps_sql

_CURSOR_COLUMNS = (
    "coalesce(max(time), '2025-03-14') AS start_time, max(time) IS NULL AS is_fallback"
)
_UPDATE_END_TIMES = [f"TIMESTAMP '2025-03-{day} 12:00'" for day in ("05", "11", "14")]

RATE_CURSORS = f"""
SELECT symbol, timeframe, {_CURSOR_COLUMNS}
FROM (SELECT DISTINCT symbol, unnest((SELECT list(timeframe) FROM timeframes)) AS timeframe FROM symbols)
LEFT JOIN rates USING (symbol, timeframe) GROUP BY symbol, timeframe
"""

LATE_BARS = """
WITH versions AS (
    SELECT *, (open, high, low, close, tick_volume, spread, real_volume) AS bar,
        row_number() OVER arrivals = 1 AS is_new, lag(bar) OVER arrivals AS previous
    FROM rates WINDOW arrivals AS (PARTITION BY symbol, timeframe, time ORDER BY ingest_seq)
), news AS (
    SELECT *, nullif(epoch(max(time) OVER (PARTITION BY symbol, timeframe ORDER BY ingest_seq) - time), 0) AS behind
    FROM versions WHERE bar IS DISTINCT FROM previous
)
SELECT symbol, timeframe, count(*) FILTER (is_new) AS bar_count, count(behind) FILTER (is_new) AS late_bars,
    count(behind) FILTER (NOT is_new) AS late_corrections, max(behind) AS max_seconds_behind
FROM news GROUP BY symbol, timeframe
"""

BACKFILL_HISTORY_GAPS = f"""
WITH gaps AS (
    SELECT *, gap_start - (resumed_at - gap_end) AS paused_at
    FROM {bar_gaps_sql("(FROM rates WHERE received_at <= '2025-03-14 12:00')")}
), added AS (
    SELECT symbol, timeframe, gap_start, count(*) AS bars, sum(tick_volume)::BIGINT AS volume
    FROM gaps JOIN {BARS} USING (symbol, timeframe) WHERE time > paused_at AND time < resumed_at GROUP BY ALL
), remaining AS (
    SELECT symbol, timeframe, gaps.gap_start, count(*) AS parts, sum(rest.missing_intervals)::BIGINT AS missing
    FROM gaps JOIN {bar_gaps_sql("rates")} rest USING (symbol, timeframe)
    WHERE rest.resumed_at > paused_at AND rest.resumed_at <= gaps.resumed_at GROUP BY ALL
)
SELECT symbol, timeframe, gap_start, missing_intervals, coalesce(bars, 0) AS bars_added,
    coalesce(volume, 0) AS tick_volume_added, coalesce(parts, 0) AS gaps_left, coalesce(missing, 0) AS missing_left
FROM gaps LEFT JOIN added USING (symbol, timeframe, gap_start) LEFT JOIN remaining USING (symbol, timeframe, gap_start)
"""

REPORT_FROM_STORE = SERIES_OVERVIEW

DEAL_CURSORS = f"""
SELECT 'symbol' AS cursor_kind, symbol, {_CURSOR_COLUMNS}
FROM (SELECT DISTINCT symbol FROM symbols) LEFT JOIN {DEALS} USING (symbol) GROUP BY symbol
UNION ALL SELECT 'account_events', '', {_CURSOR_COLUMNS} FROM {DEALS} WHERE type NOT IN (0, 1)
UNION ALL SELECT 'shared', '', {_CURSOR_COLUMNS} FROM {DEALS}
"""

COLLECT_HISTORY = f"""
SELECT dataset, symbol, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time
FROM (
    SELECT 'rates' AS dataset, symbol, time FROM {BARS} WHERE timeframe = 1
    UNION ALL SELECT 'ticks', symbol, time FROM {TICKS}
    UNION ALL SELECT 'history_orders', symbol, {from_epoch_seconds("time_setup")} FROM {ORDERS}
    UNION ALL SELECT 'history_deals', symbol, time FROM {DEALS}
    UNION ALL SELECT DISTINCT 'symbols', symbol, TIMESTAMP '2025-03-14 23:00' FROM symbols
)
WHERE {IS_LISTED} AND time BETWEEN '2025-03-04' AND '2025-03-14 23:00' GROUP BY ALL
"""


def _build_update_ctes(
    table: str, key: str, time_expr: str, build_start_sql: Callable[[str, str], str]
) -> str:
    """Build the ``<table>_fetched_<n>`` and ``<table>_stored_<n>`` CTEs for the three update runs.

    ``build_start_sql`` takes the stored table and the run's end time and returns the start time expression
    for each source row (aliased ``seen``). Rows with a null start time are skipped.
    """
    ctes = [f"{table}_stored_0 AS (SELECT * FROM {table} WHERE false)"]
    for run, end in enumerate(_UPDATE_END_TIMES, start=1):
        stored = f"{table}_stored_{run - 1}"
        fetched = f"{table}_fetched_{run}"
        source_sql = latest_per_key(
            key, f"(SELECT * FROM {table} WHERE received_at <= {end})"
        )
        ctes.append(f"""
            {fetched} AS MATERIALIZED (
                SELECT * FROM {source_sql} seen WHERE {time_expr} <= {end} AND {time_expr} >= {build_start_sql(stored, end)}
            ), {table}_stored_{run} AS MATERIALIZED (
                SELECT * FROM {fetched} UNION ALL SELECT * FROM {stored} ANTI JOIN {fetched} USING ({key})
            )""")
    return ", ".join(ctes)


def _newest(stored: str, end: str, condition: str) -> str:
    return f"coalesce((SELECT max(time) FROM {stored} WHERE {condition}), {end} - INTERVAL 24 HOUR)"


def _symbol_cursor_sql(stored: str, end: str) -> str:
    return f"if({IS_LISTED}, {_newest(stored, end, 'symbol = seen.symbol')}, NULL)"


def _series_cursor_sql(stored: str, end: str) -> str:
    cursor = _newest(stored, end, "symbol = seen.symbol AND timeframe = seen.timeframe")
    return f"if({IS_LISTED} AND timeframe IN (SELECT timeframe FROM timeframes), {cursor}, NULL)"


def _deal_cursor_sql(stored: str, end: str) -> str:
    return f"if(type IN (0, 1), {_symbol_cursor_sql(stored, end)}, {_newest(stored, end, 'type NOT IN (0, 1)')})"


def _build_order_update_ctes(lookback_hours: int) -> str:
    def build_start_sql(_stored: str, end: str) -> str:
        return f"if({IS_LISTED}, {end} - INTERVAL {lookback_hours} HOUR, NULL)"

    return _build_update_ctes(
        "history_orders", "ticket", from_epoch_seconds("time_setup"), build_start_sql
    )


_RATE_UPDATE_CTES = _build_update_ctes(
    "rates", "symbol, timeframe, time", "time", _series_cursor_sql
)

UPDATE_RATES = f"WITH {_RATE_UPDATE_CTES} SELECT {BAR_COLUMNS} FROM rates_stored_3"

UPDATE_TICKS = f"""
WITH {_build_update_ctes("ticks", "symbol, time_msc", "time", _symbol_cursor_sql)} SELECT {TICK_COLUMNS} FROM ticks_stored_3
"""

UPDATE_DEALS = f"""
WITH {_build_update_ctes("history_deals", "ticket", "time", _deal_cursor_sql)}
SELECT {DEAL_COLUMNS}, commission, swap, fee FROM history_deals_stored_3
"""

UPDATE_ORDERS = f"""
WITH {_build_order_update_ctes(168)}
SELECT ticket, login, symbol, {from_epoch_seconds("time_setup")} AS time_setup,
    {from_epoch_seconds("time_done")} AS time_done, type, state, volume_initial, volume_current, price_open
FROM history_orders_stored_3
"""

_RUN_COUNTS = " UNION ALL ".join(
    f"""SELECT {end} AS run_end, '{table}' AS dataset,
        (SELECT count(*) FROM {table}_fetched_{run}) AS rows_fetched,
        (SELECT count(*) FROM {table}_stored_{run}) AS rows_stored"""
    for run, end in enumerate(_UPDATE_END_TIMES, start=1)
    for table in ("rates", "history_orders", "history_deals")
)

# The update log, excluding the measured durations.
UPDATE_HISTORY_COUNTS = f"""
WITH {_RATE_UPDATE_CTES}, {_build_order_update_ctes(24)}, {_build_update_ctes("history_deals", "ticket", "time", _symbol_cursor_sql)}
{_RUN_COUNTS}
"""

SNAPSHOT_SYMBOL_METADATA = " UNION ALL ".join(
    f"""
    SELECT symbol, {snapshot_time} AS time, point, digits, trade_contract_size, volume_min, volume_max, volume_step,
        trade_tick_size, trade_tick_value, currency_profit
    FROM (SELECT symbol FROM symbols UNION SELECT symbol FROM ticks)
    LEFT JOIN (
        SELECT * FROM symbols WHERE time <= {snapshot_time}
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, ingest_seq DESC) = 1 AND point <> 0
    ) USING (symbol)"""
    for snapshot_time in (_UPDATE_END_TIMES[0], _UPDATE_END_TIMES[2])
)

RECORD_SNAPSHOTS = f"""
SELECT run_id, observed_at, status, login, (account IS NOT NULL)::BIGINT AS account_rows,
    (SELECT count(*) FROM position_snapshots WHERE run_id = run.run_id AND {IS_LISTED}) AS position_rows,
    (SELECT count(*) FROM order_snapshots WHERE run_id = run.run_id AND {IS_LISTED}) AS order_rows,
    (terminal IS NOT NULL)::BIGINT AS terminal_rows
FROM snapshot_runs run
"""
