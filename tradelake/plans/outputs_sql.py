"""DuckDB SQL equivalents of the exports and dashboard views."""

from tradelake.plans.common_sql import (
    BAR_COLUMNS,
    BARS,
    CURRENT_RUNS,
    DEAL_COLUMNS,
    DEALS,
    IN_GROUP,
    IS_CLOSING_DEAL,
    ORDER,
    ORDERS,
    TICK_COLUMNS,
    TICKS,
    seconds,
)
from tradelake.plans.market_sql import BAR_GAPS, SERIES_CATALOG

_IN_DATE_RANGE = "time BETWEEN '2025-03-04' AND '2025-03-13'"

EXPORT_RATES_RANGE = (
    f"SELECT {BAR_COLUMNS} FROM {BARS} WHERE timeframe = 16385 AND {_IN_DATE_RANGE}"
)

EXPORT_TICKS_RANGE = (
    f"SELECT {TICK_COLUMNS} FROM {TICKS} WHERE flags & 24 <> 0 AND {_IN_DATE_RANGE}"
)

EXPORT_ORDERS_RANGE = f"""
SELECT * FROM (SELECT {ORDER} FROM {ORDERS}) WHERE time_setup BETWEEN '2025-03-04' AND '2025-03-13'
"""

EXPORT_DEALS_FORMATS = f"""
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, {DEAL_COLUMNS}, coalesce(comment, '') AS comment
FROM {DEALS} WHERE {IN_GROUP}
"""

_EXPORTED_HISTORY = {
    "rates": (BARS, "time", seconds("time")),
    "ticks": (TICKS, "time, time_msc", seconds("time")),
    "history_orders": (ORDERS, "time_setup", "time_setup"),
    "history_deals": (DEALS, "time", seconds("time")),
}

EXPORT_HISTORY_IN_TIME_ORDER = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS dataset, row_number() OVER (ORDER BY {sort_keys} NULLS LAST, ingest_seq) AS row_position,
        ingest_seq, symbol, {time_expr} AS time FROM {source}"""
    for name, (source, sort_keys, time_expr) in _EXPORTED_HISTORY.items()
)


def _struct_to_json_sql(struct_col: str, fields: str) -> str:
    pairs = ", ".join(
        f"'{field}', {struct_col}.{field}" for field in sorted(fields.split())
    )
    return f"if({struct_col} IS NULL, NULL, json_object({pairs})::VARCHAR) AS {struct_col}_json"


_ACCOUNT_FIELDS = (
    "server currency balance equity margin margin_free margin_level profit leverage"
)
_TERMINAL_FIELDS = (
    "name connected community_account trade_allowed trade_expert path company language"
)

EXPORT_ACCOUNT_SUMMARY = f"""
SELECT login, run_id, observed_at,
    {_struct_to_json_sql("account", _ACCOUNT_FIELDS)}, {_struct_to_json_sql("terminal", _TERMINAL_FIELDS)}
FROM {CURRENT_RUNS}
"""

HISTORY_GAP_REPORT = f"""
SELECT series_name, symbol, timeframe, granularity, granularity_seconds, gap_start, gap_end, missing_intervals
FROM {BAR_GAPS} JOIN ({SERIES_CATALOG}) USING (symbol, timeframe)
"""

_OK_RUNS = "(SELECT * FROM snapshot_runs WHERE status = 'ok')"
_CLOSING_DEAL_STATS = f"""(
    SELECT symbol, count(*) AS deals, count(*) FILTER (profit > 0 AND NOT isnan(profit)) AS wins
    FROM {DEALS} WHERE {IS_CLOSING_DEAL} GROUP BY symbol
)"""
_SNAPSHOT_RECORDS = f"(SELECT *, NULL::VARCHAR AS symbol FROM {_OK_RUNS})"

# View name -> (time expression, control total measure, source relation).
_VIEWS = {
    "rates": (seconds("time"), "tick_volume", BARS),
    "ticks": (seconds("time"), "volume", TICKS),
    "history_deals": (seconds("time"), "profit", DEALS),
    "history_orders": ("time_setup", "volume_current", ORDERS),
    "trade_deals": (seconds("time"), "profit", f"{DEALS} WHERE type IN (0, 1)"),
    "cash_events": (seconds("time"), "profit", f"{DEALS} WHERE type NOT IN (0, 1)"),
    "symbol_pnl": (seconds("time"), "profit", f"{DEALS} WHERE {IS_CLOSING_DEAL}"),
    "realized_pnl": ("NULL::BIGINT", "deals", _CLOSING_DEAL_STATS),
    "trade_stats": ("NULL::BIGINT", "wins", _CLOSING_DEAL_STATS),
    "account_snapshots": (
        "observed_at",
        "account.equity",
        f"{_SNAPSHOT_RECORDS} WHERE account IS NOT NULL",
    ),
    "terminal_snapshots": (
        "observed_at",
        "terminal.connected",
        f"{_SNAPSHOT_RECORDS} WHERE terminal IS NOT NULL",
    ),
    "position_snapshots": (
        "observed_at",
        "profit",
        f"position_snapshots JOIN {_OK_RUNS} USING (run_id)",
    ),
    "order_snapshots": (
        "observed_at",
        "volume_current",
        f"order_snapshots JOIN {_OK_RUNS} USING (run_id)",
    ),
}

BUILD_DASHBOARD_VIEWS = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS view_name, count(*) AS row_count, min({time_expr}) AS first_time,
        max({time_expr}) AS last_time FROM {source}"""
    for name, (time_expr, _, source) in _VIEWS.items()
)

REFRESH_PUBLISHED_DASHBOARDS = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS view_name, symbol, count(*) AS row_count, max({time_expr}) AS last_time,
        round(coalesce(sum({measure}::DOUBLE) FILTER (isfinite({measure}::DOUBLE)), 0), 4) AS value_sum
    FROM {source} GROUP BY symbol"""
    for name, (time_expr, measure, source) in _VIEWS.items()
)

MARKET_PANEL = f"""
SELECT {seconds("time")} AS time, symbol, timeframe, close, spread, tick_volume, ingest_seq
FROM {BARS} bars WHERE bars.time >= '2025-03-10' AND bars.time < '2025-03-14'
"""
